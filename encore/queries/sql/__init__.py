"""DuckDB reference queries that the tests use to validate the Spark jobs' results.

Each file is one SELECT over the source tables or over other files, referenced by name as tables.
Macros such as `$text(cell)` expand to expressions that clean and parse a column.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
_MISSING_PATTERN = (
    r"|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

CLEANING_MACROS = {
    "trim": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')",
    "text": f"CASE WHEN NOT regexp_full_match($trim(@), '{_MISSING_PATTERN}') THEN $trim(@) END",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "number": f"CASE WHEN regexp_full_match($trim(@), '{_DECIMAL_PATTERN}')"
    " AND isfinite(try_cast($trim(@) AS DOUBLE)) THEN try_cast($trim(@) AS DOUBLE) END",
    "zip": "lpad(left(nullif(regexp_replace($text(@), '[^0-9]', '', 'g'), ''), 5), 5, '0')",
    "season": f"try_cast(regexp_extract($trim(@), '^([0-9]{{1,9}})({_WHITESPACE_PATTERN})?(-|$)', 1) AS INT)",
    "yes_no": "CASE WHEN lower($trim(@)) IN ('yes', 'y', 'true', '1') THEN 1"
    " WHEN lower($trim(@)) IN ('no', 'n', 'false', '0') THEN 0 END",
}


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        return _expand_macros(CLEANING_MACROS[match[1]].replace("@", match[2]))

    return re.sub(r"\$(\w+)\((\w+)\)", expand_match, sql)


def render_statement(name: str) -> str:
    """Render the named query as one statement over the source tables, with dependencies as CTEs."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    dependencies, pending = {}, [name]
    while pending:
        view = pending.pop()
        dependencies[view] = sorted(
            queries.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", queries[view]))
        )
        pending.extend(dep for dep in dependencies[view] if dep not in dependencies)
    sorted_views = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{queries[view]})" for view in sorted_views
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")
