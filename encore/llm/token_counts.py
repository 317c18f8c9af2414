"""Exact token statistics from a histogram of tokenized document lengths.

Documents are counted by length with map-side aggregation, so common lengths do not cause skew. A
corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths. Suffix sums over those rows give
totals, quantiles and truncation statistics without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.bpe import Tokenizer
from encore.storage.scratch import materialize

LENGTHS_PER_RANGE = 1024


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative sums over all greater lengths, computed within and then across buckets."""
    bucketed = counts.withColumns(
        {
            "tokens": F.col("n_tokens") * F.col("documents"),
            "range": F.floor(F.col("n_tokens") / LENGTHS_PER_RANGE),
        }
    )
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(*preceding)
    )
    global_window = Window.orderBy(F.desc("range")).rowsBetween(*preceding)
    full_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = ("documents", "tokens")
    bucket_totals = bucketed.groupBy("range").agg(
        F.min("n_tokens").alias("shortest"),
        *(F.sum(name).alias(name) for name in measures),
    )
    bucket_offsets = bucket_totals.select(
        "range",
        F.min("shortest").over(global_window).alias("next_beyond"),
        *(
            F.zeroifnull(F.sum(name).over(global_window)).alias(f"{name}_beyond")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )
    suffix_sums = {
        f"longer_{name}": F.zeroifnull(F.sum(name).over(bucket_window))
        + F.col(f"{name}_beyond")
        for name in measures
    }
    next_length = F.coalesce(F.min("n_tokens").over(bucket_window), "next_beyond")
    result = bucketed.join(bucket_offsets, "range").withColumns(
        {"next_length": next_length, **suffix_sums}
    )
    return result.select(
        "n_tokens",
        "next_length",
        "documents",
        *suffix_sums,
        "total_documents",
        "total_tokens",
    )


def _kept_token_count(limit: Column) -> Column:
    """Return total tokens after truncating to a `limit` between this row's length and the next."""
    return (
        F.col("total_tokens")
        - F.col("longer_tokens")
        + limit * F.col("longer_documents")
    )


def _is_percentile(percent: Column) -> Column:
    """Return whether this row's length is the nearest-rank percentile for `percent`."""
    cumulative = F.col("total_documents") - F.col("longer_documents")
    num_shorter = cumulative - F.col("documents")
    threshold = percent * F.col("total_documents")
    return (100 * cumulative >= threshold) & (
        (100 * num_shorter < threshold) | (num_shorter == 0)
    )


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build a histogram with one row per distinct token length (`n_tokens`) of `text`.

    Each row has the `documents` count, the `next_length`, the suffix sums `longer_documents` and
    `longer_tokens`, the corpus-wide `total_documents` and `total_tokens`, the integer `percentiles`
    at this length, and `truncated_tokens`: the corpus size if texts are truncated to this length.
    Up to `next_length`, each additional token of context adds `longer_documents` to that size.

    All rows are counted, including duplicates. Null and empty texts have length 0, empty input
    gives an empty histogram, and other columns are ignored. Very long texts are encoded in full,
    using roughly 20 times their size in memory.
    """
    lengths = documents.select(tokenizer.count(F.col("text")).alias("n_tokens"))
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    return _with_suffix_sums(counts).withColumns(
        {
            "percentiles": F.filter(F.sequence(F.lit(0), F.lit(100)), _is_percentile),
            "truncated_tokens": _kept_token_count(F.col("n_tokens")),
        }
    )


def length_percentiles(histogram: DataFrame, percents: Sequence[float]) -> DataFrame:
    """Return the nearest-rank percentile of document length (`n_tokens`) for each `percent`."""
    if not all(0 <= percent <= 100 for percent in percents):
        raise InputError("percents must lie in 0..100")
    requested = F.lit(list(map(float, percents))).cast("array<decimal(12, 9)>")
    matched = histogram.withColumn(
        "percent", F.explode(F.filter(requested, _is_percentile))
    )
    return matched.select(F.col("percent").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `kept_tokens`, `lost_tokens` and `truncated_documents` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise InputError("a context limit cannot be negative")
    length = F.col("n_tokens")
    total_docs = F.col("total_documents")
    is_shortest = F.col("documents") + F.col("longer_documents") == total_docs

    def is_in_bin(limit: Column) -> Column:
        below_next = F.coalesce(limit < F.col("next_length"), F.lit(True))
        return below_next & (is_shortest | (limit >= length))

    requested = F.lit(list(limits)).cast("array<bigint>")
    limit = F.col("context_limit")
    kept_tokens = F.when(limit < length, limit * total_docs).otherwise(
        _kept_token_count(limit)
    )
    truncated_docs = F.when(limit < length, total_docs).otherwise(
        F.col("longer_documents")
    )
    return histogram.withColumn(
        "context_limit", F.explode(F.filter(requested, is_in_bin))
    ).select(
        limit,
        kept_tokens.alias("kept_tokens"),
        (F.col("total_tokens") - kept_tokens).alias("lost_tokens"),
        truncated_docs.alias("truncated_documents"),
    )
