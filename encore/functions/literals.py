"""Helpers for embedding Python values and identifiers in Spark expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, sent to Spark as one JSON string instead of per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def lookup_by_index(
    values: Mapping[int, object], column: str, data_type: str
) -> Column:
    """Look up a value by a column of small integers. Generated code is independent of `values`."""
    lookup_array = [values.get(index) for index in range(max(values) + 1)]
    return F.get(collection_literal(lookup_array, f"array<{data_type}>"), F.col(column))


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"
