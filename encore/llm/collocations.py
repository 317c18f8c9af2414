"""Collocation mining, scoring each phrase by its minimum Dice coefficient over all split points."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.frames import stepwise
from encore.llm.phrase_counts import SHARD_TOKENS, count_phrases
from encore.operators.keyed import top_per_group
from encore.operators.partitioning import skew_join
from encore.storage.scratch import materialize

# A score is the Dice coefficient in millionths.
SCORE_SCALE = 1_000_000
# Each stage of the per-language top-k reduces the candidates by this factor.
RANKING_FAN_IN = 100


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds and limits for collocation mining.

    Attributes:
        min_count: Minimum number of occurrences of a phrase within its language.
        max_words: Maximum phrase length in words.
        absorbing_percent: Drop a phrase if one longer phrase accounts for at least this percentage
            of its occurrences.
        per_language: Maximum number of phrases returned per language.
    """

    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = 80
    per_language: int = 2000

    def __post_init__(self) -> None:
        if min(self.absorbing_percent, self.per_language) < 1:
            raise InputError("absorbing_percent and per_language must be at least 1")


def _key(start: Column | int, length: Column | int) -> Column:
    """Build a join key from a slice of `words` and `lang`. Words contain no spaces or newlines."""
    return F.concat_ws("\n", F.array_join(F.slice("words", start, length), " "), "lang")


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20, 0)")


def score_phrases(
    phrases: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score the multi-word `PhraseCounts.phrases` that are not subsumed by a longer phrase.

    Returns `lang`, `phrase`, its count `a`, and for its lowest-scoring split the `score`, the left
    part's length in words `cut`, and the counts `l` and `r` of both parts. Ties go to the earlier
    split.
    """
    size, cut = F.size("words"), F.col("cut")
    keyed = phrases.withColumn("key", _key(1, size))
    subphrase_keys = (
        F.when((size > length) & (size >= start + length - 1), _key(start, length))
        for length in range(2, config.max_words)
        for start in range(1, config.max_words - length + 2)
    )
    exploded_key = F.explode(
        F.array_compact(F.array(*subphrase_keys).cast("array<string>"))
    ).alias("key")
    longer_counts = (
        phrases.select(exploded_key, "count")
        .groupBy("key")
        .agg(F.max("count").alias("longer"))
    )
    candidates = (
        keyed.filter(size > 1)
        .withColumnRenamed("count", "a")
        .join(longer_counts, "key", "left")
    )
    not_subsumed = 100 * _as_decimal("longer") < config.absorbing_percent * _as_decimal(
        "a"
    )
    splits = candidates.filter(F.isnull("longer") | not_subsumed).select(
        "lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    )
    for side, join_key in (("l", _key(1, cut)), ("r", _key(cut + 1, size))):
        counts = keyed.select("key", F.col("count").alias(side))
        splits = skew_join(
            materialize(splits.withColumn("key", join_key)), counts, "key"
        )
    score = F.call_function(
        "div", 2 * SCORE_SCALE * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    )
    by_phrase = splits.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a")
    min_scores = by_phrase.agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select("lang", "phrase", "a", "weakest.*")


def _ranked(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` rows per language with their `rank`, using a multi-stage salted top-k."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_buckets = math.ceil(scored.count() / limit)
    while (num_buckets := math.ceil(num_buckets / RANKING_FAN_IN)) > 1:
        salted_key = F.struct("lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets)))
        scored = top_per_group(
            scored.withColumn("group", salted_key), "group", order, limit, "rank"
        )
    return top_per_group(scored, "lang", order, limit, "rank")


def mine_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Return the top collocations for each language.

    The columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score` and `cut`. `n` is the
    language's total word count; see `score_phrases` for the rest. Phrases are ranked by descending
    score, then descending count, then byte order. See `count_phrases` for the handling of nulls,
    very long texts, duplicate rows and other columns. The result is empty if no phrase is frequent
    enough.
    """
    with stepwise(documents.sparkSession) as persist_result:
        counts = count_phrases(
            documents, config.min_count, config.max_words, shard_tokens
        )
        top_phrases = _ranked(
            materialize(score_phrases(counts.phrases, config)), config.per_language
        )
        with_totals = top_phrases.withColumn("rank", F.col("rank").cast("bigint")).join(
            counts.totals, "lang"
        )
        return persist_result(
            with_totals.select(
                "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"
            )
        )
