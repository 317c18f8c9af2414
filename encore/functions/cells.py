"""Parsers for manually entered cell values. Invalid input becomes null instead of raising."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.arithmetic import finite
from encore.functions.literals import collection_literal

# Unicode whitespace, plus the four ASCII separator control characters.
ASCII_WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted boolean strings, in lowercase.
BOOLEAN_VALUES = {
    "yes": 1,
    "y": 1,
    "true": 1,
    "1": 1,
    "no": 0,
    "n": 0,
    "false": 0,
    "0": 0,
}

ZIP_DIGITS = 5

_PADDING_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NUMBER = rf"^{_PADDING_PATTERN}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING_PATTERN}\z"
_SEASON_PATTERN = rf"^{_PADDING_PATTERN}[0-9]{{1,9}}{_PADDING_PATTERN}(?:-|\z)"


def _column(cell: Column | str) -> Column:
    return F.col(cell) if isinstance(cell, str) else cell


def _has_visible_ascii_ends(cell: Column | str) -> Column:
    """Check whether the value starts and ends with visible ASCII. Much cheaper than trimming."""
    last_byte = F.substring(_column(cell).cast("binary"), -1, 1)
    return _column(cell).between("!", "~") & last_byte.between(b"!", b"~")


def _is_ascii(cell: Column | str) -> Column:
    return F.length(cell) == F.octet_length(cell)


def trim_whitespace(cell: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    # Trimming is slower with a larger character set, and most cells are plain ASCII.
    return F.btrim(
        cell, F.when(_is_ascii(cell), ASCII_WHITE_SPACE).otherwise(WHITE_SPACE)
    )


def _cast_if_matches(
    cell: Column | str, pattern: str, digits: Column, data_type: str
) -> Column:
    # Casting already ignores surrounding ASCII whitespace.
    castable = F.when(_is_ascii(cell), digits).otherwise(
        F.btrim(digits, F.lit(WHITE_SPACE))
    )
    return F.when(F.rlike(cell, F.lit(pattern)), castable.cast(data_type))


def text(cell: Column | str) -> Column:
    """Trim text, preserving case. Return null if it is empty or a missing-value marker."""
    value = F.when(_has_visible_ascii_ends(cell), _column(cell)).otherwise(
        trim_whitespace(cell)
    )
    is_missing = F.array_contains(
        collection_literal(MISSING_MARKERS, "array<string>"), value
    )
    # Using the value twice in the condition also makes Spark trim once and reuse the result.
    exceeds_marker_length = F.octet_length(value) > max(map(len, MISSING_MARKERS))
    return F.when(exceeds_marker_length | ~is_missing, value)


def match_key(cell: Column | str) -> Column:
    """Normalize text to a lowercase key for case-insensitive joins."""
    return F.lower(text(cell))


def number(cell: Column | str) -> Column:
    """Parse decimal notation as a finite double; '1,000', '$5', '1d' and 'inf' become null."""
    digits = _column(cell)
    parsed = finite(_cast_if_matches(cell, _NUMBER, digits, "double"))
    # Fast path: most counts and levels are a single digit, which needs no regex or cast.
    position = F.instr(F.lit(string.digits), digits)
    return F.when(
        (F.octet_length(cell) == 1) & (position > 0), position - 1.0
    ).otherwise(parsed)


def zip_code(cell: Column | str) -> Column:
    """Extract the digits of a ZIP code, truncated or left-padded with zeros to five characters."""
    digits = F.regexp_replace(text(cell), "[^0-9]+", "")
    return F.lpad(F.nullif(digits, F.lit("")), ZIP_DIGITS, "0")


def season_year(cell: Column | str) -> Column:
    """Parse a season's start year: 2013 for '2013-2014', '2013 - 14' and '2013'."""
    parsed = _cast_if_matches(
        cell, _SEASON_PATTERN, F.substring_index(cell, "-", 1), "int"
    )
    # Fast path: four characters that cast to 1000 or more are all digits, so no regex is needed.
    year = F.when(
        F.substring(cell, 5, 1) == "-", F.substring(cell, 1, 4).try_cast("int")
    )
    return F.when(year.between(1000, 9999), year).otherwise(parsed)


def yes_no(cell: Column | str) -> Column:
    """Parse any accepted boolean string as 1 (yes) or 0 (no)."""
    boolean_map = collection_literal(BOOLEAN_VALUES, "map<string,int>")
    lookup_keys = (cell, F.lower(trim_whitespace(cell)))
    return F.coalesce(*(F.try_element_at(boolean_map, key) for key in lookup_keys))


def label(outcome: Column) -> Column:
    """Return the outcome if it is 0 or 1, otherwise null."""
    return F.when(outcome.isin(0, 1), outcome)


def lead_name(cell: Column | str) -> Column:
    """Extract the first name from a comma-separated list of performers."""
    return F.nullif(trim_whitespace(F.substring_index(text(cell), ",", 1)), F.lit(""))


def header_name(cell: Column | str) -> Column:
    """Normalize a header field to a column name: ' Account.ID ' becomes 'account_id'."""
    return F.translate(F.lower(trim_whitespace(cell)), ".", "_")
