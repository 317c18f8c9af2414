"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.partitioning import find_hot_keys, skew_join
from encore.storage.scratch import releasing_shuffles, scratch_scope

MAX_HEAVY_DETAIL_BYTES = 128 << 20

# Parquet options that limit writer and reader buffering when rows can be megabytes in size.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.dictionary.page.size": 4 << 20,
}


def document_key() -> Column:
    """Return a 16-byte row key from `doc_id` and `text`, usable with duplicate or null ids.

    Identical texts with different ids get different keys, which avoids hot keys in joins.
    """
    hash_input = F.concat_ws(
        ":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"
    )
    return F.unhex(F.md5(hash_input))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "record")
    df = rows.withColumn(temp_col, record)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_findings(documents: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join `findings` on the document key as the struct column `name`, null if unmatched."""
    key = unique_column_name(documents, f"{name}_key")
    fields = [column for column in findings.columns if column != "key"]
    nested_df = findings.select(F.col("key").alias(key), F.struct(*fields).alias(name))
    return (
        documents.withColumn(key, document_key()).join(nested_df, key, "left").drop(key)
    )


def join_large_details(
    rows: DataFrame, details: DataFrame, key: str, size: Column
) -> DataFrame:
    """Run `skew_join` with a broadcast size limit, for keys with many or large detail rows.

    `size` is the size of one detail row in bytes. Details are broadcast for the hottest keys first,
    up to a measured total of `MAX_HEAVY_DETAIL_BYTES`. All other keys use a shuffle join, where
    Spark splits oversized partitions.
    """
    hot_keys = dict(find_hot_keys(rows, key))
    remaining_bytes = MAX_HEAVY_DETAIL_BYTES
    if hot_keys:
        sizes = (
            details.filter(F.col(key).isin(list(hot_keys)))
            .groupBy(key)
            .agg(F.sum(size))
        )
        for hot_key, detail_bytes in sorted(
            sizes.collect(), key=lambda row: -hot_keys[row[key]]
        ):
            if detail_bytes <= remaining_bytes:
                remaining_bytes -= detail_bytes
            else:
                del hot_keys[hot_key]
    return skew_join(rows, details, key, heavy=hot_keys)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often the array functions in `body` reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a job's intermediate tables and shuffle files, cleaning them up on exit.

    Only DataFrames stored with the yielded function are retained.
    """
    with releasing_shuffles(spark), scratch_scope(spark) as save_result:
        yield save_result
