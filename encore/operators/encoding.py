"""Categorical encoding: rare-level grouping, label encoding and one-hot encoding.

Vocabularies stay in DataFrames, so they can be any size. They are materialized before being joined
back: small ones are broadcast, and larger ones are joined without shuffling rows with hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.literals import collection_literal
from encore.operators.ordering import ordinal_rank
from encore.operators.partitioning import look_up
from encore.storage.scratch import materialize

OTHER = "other"


def frequent_levels(
    df: DataFrame, columns: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Count rows per column (`field`) and non-null value (`level`), keeping `n` >= `min_count`."""
    return (
        df.unpivot([], list(columns), "field", "level")
        .filter("level IS NOT NULL")
        .groupBy("field", "level")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def collapse_rare(df: DataFrame, columns: Sequence[str], min_count: int) -> DataFrame:
    """Replace nulls and values that occur in fewer than `min_count` rows with "other"."""
    return collapse_unknown_levels(
        df, columns, materialize(frequent_levels(df, columns, min_count))
    )


def collapse_unknown_levels(
    df: DataFrame, columns: Sequence[str], levels_df: DataFrame
) -> DataFrame:
    """Replace nulls and values missing from a materialized `frequent_levels` table with "other"."""
    collapsed_df = df
    for name in columns:
        frequent_df = levels_df.filter(F.col("field") == name).select(
            F.col("level").alias(name), F.lit(True).alias("_frequent")
        )
        flagged_df = look_up(collapsed_df, frequent_df, name, "left")
        level = F.when(F.col("_frequent"), F.col(name)).otherwise(OTHER)
        collapsed_df = flagged_df.withColumn(name, level).drop("_frequent")
    return collapsed_df.select(df.columns)


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each value (`level`) a 1-based `code` in sort order within its column (`field`).

    All columns are ranked in one pass.
    """
    ranked_df = ordinal_rank(frequent_levels(df, columns).drop("n"), ["field", "level"])
    min_ranks = dict(ranked_df.groupBy("field").min("rank").collect())
    code = (
        F.col("rank")
        - collection_literal(min_ranks, "map<string, bigint>")[F.col("field")]
        + 1
    )
    return ranked_df.select("field", "level", code.cast("int").alias("code"))


def label_encode(
    df: DataFrame, columns: Sequence[str], codes_df: DataFrame | None = None
) -> DataFrame:
    """Add `<column>_enc` using `codes_df` (fitted on `df` by default). Unknown values map to 0."""
    codes_df = label_codes(df, columns) if codes_df is None else codes_df
    encoded_df = df
    for name in columns:
        lookup_df = codes_df.filter(F.col("field") == name).select("level", "code")
        encoded_df = look_up(
            encoded_df, lookup_df.toDF(name, f"{name}_enc"), name, "left"
        )
    code_exprs = [f"coalesce({name}_enc, 0) AS {name}_enc" for name in columns]
    return encoded_df.selectExpr(*df.columns, *code_exprs)


def one_hot(value: Column, levels: Sequence[str], prefix: str) -> dict[str, Column]:
    """Build a 0/1 column `<prefix>_<level>` for each level in a short, fixed list."""
    return {
        f"{prefix}_{level}": value.eqNullSafe(level).cast("int") for level in levels
    }
