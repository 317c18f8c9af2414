"""Parse individual CSV lines with strict RFC 4180 quoting.

`from_csv` needs one schema for all rows and silently repairs malformed quotes, so it can neither
handle headers that vary between files nor identify which lines to reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes.

    Return null for malformed quoting: quotes must enclose whole fields and be doubled inside them.
    """
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), extracted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from `split_fields`."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
