"""Schema operators for normalizing column names, casting types and reshaping DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from encore.errors import InputError
from encore.functions import cells
from encore.functions.arithmetic import finite
from encore.functions.literals import collection_literal, quote_identifier

BYTE_ORDER_MARK = "\ufeff"


def clean_headers(names: Iterable[str], source_name: str = "the table") -> list[str]:
    """Trim and lowercase column names and replace '.' with '_'. Raise if the results collide."""
    normalized = [
        name.removeprefix(BYTE_ORDER_MARK)
        .strip(cells.WHITE_SPACE)
        .lower()
        .replace(".", "_")
        for name in names
    ]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise InputError(f"headers of {source_name} collide once cleaned: {duplicates}")
    return normalized


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    value = F.col(quote_identifier(name))
    if source_type == target_type:
        return value
    if source_type == "string" and target_type in ("double", "int"):
        value, source_type = cells.number(value), "double"
    if source_type in ("double", "float") and target_type != "double":
        # A ZIP or ID stored as 501.0 should become "501", and a label of 0.5 should become null.
        integral = F.when(value == F.rint(value), value.try_cast("bigint")).try_cast(
            target_type
        )
        return (
            F.coalesce(integral, finite(value).cast(target_type))
            if target_type == "string"
            else integral
        )
    return value.try_cast(target_type)


def conform_columns(
    df: DataFrame,
    schema: Mapping[str, str],
    optional: Collection[str] = (),
    renames: Mapping[str, str] | None = None,
    source_name: str = "the table",
) -> DataFrame:
    """Select and cast columns to match `schema`. Missing ones must be optional and become null."""
    source_types = dict(df.dtypes)
    source_cols = dict(zip(clean_headers(df.columns, source_name), df.columns))
    for alias, name in (renames or {}).items():
        if alias in source_cols:
            source_cols.setdefault(name, source_cols[alias])
    missing_cols = [
        name for name in schema if name not in source_cols and name not in optional
    ]
    if missing_cols:
        raise InputError(
            f"{source_name} lacks required columns: {', '.join(missing_cols)}"
        )
    if df.dtypes == list(schema.items()):
        return df

    def conform_column(name: str, target_type: str) -> Column:
        if name not in source_cols:
            return F.lit(None).cast(target_type)
        return _cast_column(
            source_cols[name], source_types[source_cols[name]], target_type
        )

    return df.select(
        [conform_column(name, dtype).alias(name) for name, dtype in schema.items()]
    )


def clean_cells(df: DataFrame) -> DataFrame:
    """Trim strings and replace missing-value markers, NaN and infinities with null."""
    cleaners = {"string": cells.text, "double": finite}
    return df.withColumns(
        {
            name: cleaners[dtype](F.col(quote_identifier(name)))
            for name, dtype in df.dtypes
            if dtype in cleaners
        }
    )


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric features into (`feature`, `value`) rows, retaining the `keep` columns."""
    values_sql = ", ".join(f"double({quote_identifier(name)})" for name in features)
    feature = collection_literal(list(features), "array<string>")[F.col("_at")]
    return df.selectExpr(
        *keep, f"posexplode(array({values_sql})) AS (_at, value)"
    ).select(*keep, feature.alias("feature"), "value")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to Spark."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
