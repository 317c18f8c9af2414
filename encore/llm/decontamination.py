"""Detect benchmark contamination in documents using only built-in Spark functions.

A short item inside a long document has a Jaccard similarity near zero, so matching uses
containment: the fraction of the item's shingles found in the document. Each of the item's smallest
shingle hashes (its bottom-k MinHash) appears in the document with exactly that probability.

Items are partitioned by size. A partition's upper size bound determines a sketch length k greater
than the number of shingles a match may be missing, so every match hits the sketch and there are no
false negatives. A document probes only partitions whose items it is large enough to contain, using
only hashes up to the maximum in their sketches. Candidates are then verified against the actual
shingles, shuffling only the texts that pass a Bloom filter of the candidate keys.

An item with fewer words than a shingle becomes one narrower shingle, in a partition of that width,
and documents are shingled at every width in use. In scripts without spaces, a character is a word.

Shingles shared by many items, such as those of a prompt template, are ranked last. Any k shingles
preserve the guarantee, and a document that quotes the template does not become a candidate for
every item. Items with the same words are deduplicated for the search, and their ids are joined back
after verification.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.frames import (
    document_key,
    join_large_details,
    let,
    unique_column_name,
    stepwise,
    with_findings,
)
from encore.operators.membership import bloom_prefilter
from encore.operators.partitioning import skew_join
from encore.storage.scratch import materialize

# Thai and Lao, Myanmar, Khmer, kana, and the CJK ideograph blocks.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
LETTERS = r"\p{L}\p{M}\p{N}"
# ASCII letters come first because they are much faster to match.
WORD_PATTERN = f"(?:[a-z]++|[{LETTERS}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[{LETTERS}]"

# Approximate size of a sketch entry in a hash table.
ENTRY_BYTES = 80
# Larger indexes fall back to a shuffle join.
MAX_BROADCAST_ENTRIES = 2_000_000
# Shingles that occur in more than this many items are treated as boilerplate.
COMMON_SHINGLE_ITEMS = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle. Case and punctuation are ignored.
        min_percent: Minimum percentage of the item's distinct shingles the document must contain.
        spare_hashes: Extra sketch entries beyond those a match may be missing. A candidate needs
            this many hits, so a common phrase alone is not enough.
        min_item_words: Items with fewer words are skipped. Increase it for benchmarks with
            answers such as "yes", which appear in most documents.
    """

    shingle_words: int = 5
    min_percent: int = 80
    spare_hashes: int = 2
    min_item_words: int = 1

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.spare_hashes, self.min_item_words
        if min(counts) < 1 or not 0 < self.min_percent <= 100:
            raise InputError(
                "counts must be at least 1, and min_percent must lie in 1..100"
            )

    def may_lack(self, shingles: Column) -> Column:
        """Return how many of an item's shingles may be missing from a matching document."""
        return F.floor(shingles.cast("bigint") * (100 - self.min_percent) / 100).cast(
            "int"
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _shingles(
    words: Column, width: Column | int, encode: Callable[[Column], Column]
) -> Column:
    """Apply `encode` to each sliding window of `width` words."""
    count = F.size(words) - width + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())
    return F.transform(starts, lambda start: encode(F.slice(words, start, width)))


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")


def _item_key() -> Column:
    """Build a 16-byte deduplication key from the item's normalized words."""
    return F.unhex(F.md5(_join_words(_extract_words()))).alias("item")


def _with_ranked_hashes(items: DataFrame) -> DataFrame:
    """Sort each item's `hashes` ascending, with common shingles last in order of item frequency."""
    item_hashes = items.select("item", F.explode("hashes").alias("hash"))
    common_hashes = materialize(
        item_hashes.groupBy("hash")
        .count()
        .filter(F.col("count") > COMMON_SHINGLE_ITEMS)
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "hash"))).hash
    common_by_item = (
        skew_join(item_hashes, common_hashes, "hash")
        .groupBy("item")
        .agg(by_frequency.alias("stock"))
    )
    trailing_hashes = F.coalesce("stock", F.array())
    ranked = F.concat(
        F.sort_array(F.array_except("hashes", trailing_hashes)), trailing_hashes
    )
    return (
        items.join(common_by_item, "item", "left")
        .withColumn("hashes", ranked)
        .drop("stock")
    )


def _sketch_benchmark_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute `shingles`, `width`, `partition`, `sketch` and `min_hits` for each distinct item."""
    items = benchmark.select(
        _item_key(), _extract_words().alias("words")
    ).dropDuplicates(["item"])
    words = F.col("words")
    width = F.least(F.size(words), F.lit(rule.shingle_words))
    shingled = items.filter(F.size(words) >= rule.min_item_words).select(
        "item",
        width.alias("width"),
        F.array_distinct(_shingles(words, width, _join_words)).alias("shingles"),
        F.array_distinct(_shingles(words, width, F.xxhash64)).alias("hashes"),
    )
    ranked = _with_ranked_hashes(materialize(shingled))
    size = F.size("shingles")
    # Partition bounds grow by a factor of sqrt(2).
    partition = F.greatest(F.ceil(F.pow(2, F.ceil(2 * F.log2(size)) / 2)), size)
    sketch = F.slice("hashes", 1, rule.may_lack(partition) + rule.spare_hashes)
    return ranked.select(
        "item",
        "shingles",
        "width",
        partition.alias("partition"),
        sketch.alias("sketch"),
        (F.size(sketch) - rule.may_lack(size)).alias("min_hits"),
    )


def _candidates(
    texts: DataFrame,
    items: DataFrame,
    rule: ContainmentRule,
    max_broadcast_entries: int,
) -> DataFrame:
    """Return (`key`, `item`) pairs where the document matches at least `min_hits` sketch hashes."""
    size = F.size("shingles")
    partitions = items.groupBy("width", "partition").agg(
        F.min(size - rule.may_lack(size)).alias("min_shingles"),
        F.max(F.array_max("sketch")).alias("ceiling"),
        F.sum(F.size("sketch")).alias("entries"),
    )
    bounds = partitions.collect()

    def build_probes_for_width(words: Column, width: int) -> Column:
        count = F.size(words) - width + 1
        hashes = _shingles(words, width, F.xxhash64)
        width_bounds = (bound for bound in bounds if bound.width == width)
        max_hashes = F.array(
            *(
                F.when(count >= bound.min_shingles, bound.ceiling)
                for bound in width_bounds
            )
        )
        return let(
            F.array_max(max_hashes),
            lambda max_hash: F.filter(hashes, lambda h: h <= max_hash),
        )

    def build_probes(words: Column) -> Column:
        by_width = (
            build_probes_for_width(words, width)
            for width in {bound.width for bound in bounds}
        )
        return F.array_distinct(F.concat(F.array().cast("array<bigint>"), *by_width))

    index = items.select("item", "min_hits", F.explode("sketch").alias("hash"))
    probes = texts.select(
        "key", F.explode(let(_extract_words(), build_probes)).alias("hash")
    )
    if sum(partition.entries for partition in bounds) <= max_broadcast_entries:
        hits = probes.join(F.broadcast(index), "hash")
    else:
        prefiltered = materialize(bloom_prefilter(probes, index, "hash"))
        hits = join_large_details(prefiltered, index, "hash", F.lit(ENTRY_BYTES))
    hit_counts = hits.groupBy("key", "item", "min_hits").count()
    return hit_counts.filter("count >= min_hits").select("key", "item")


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    max_broadcast_entries: int,
) -> DataFrame:
    items = materialize(_sketch_benchmark_items(benchmark, rule))
    texts = documents.select(document_key().alias("key"), "doc_id", "text")
    candidates = materialize(_candidates(texts, items, rule, max_broadcast_entries))
    shingle_bytes = F.octet_length(F.array_join("shingles", ""))
    items_by_doc = (
        join_large_details(
            candidates, items, "item", shingle_bytes + ENTRY_BYTES * F.col("partition")
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("item", "width", "shingles")).alias("items"))
    )

    def count_overlaps(doc_shingles: Column) -> Column:
        return F.transform(
            "items",
            lambda item: F.struct(
                item["item"].alias("item"),
                F.size(item.shingles).alias("item_shingles"),
                F.size(F.array_intersect(doc_shingles, item.shingles)).alias(
                    "shared_shingles"
                ),
            ),
        )

    def shingle_at_item_widths(words: Column) -> Column:
        widths = F.array_distinct(F.col("items.width"))
        return F.flatten(
            F.transform(widths, lambda width: _shingles(words, width, _join_words))
        )

    doc_shingles = F.array_intersect(
        let(_extract_words(), shingle_at_item_widths), F.flatten("items.shingles")
    )
    items_by_doc = materialize(items_by_doc)
    candidate_docs = bloom_prefilter(texts, items_by_doc, "key").join(
        items_by_doc.hint("shuffle_hash"), "key"
    )
    overlaps = candidate_docs.select(
        "key", "doc_id", F.inline(let(doc_shingles, count_overlaps))
    )
    size = F.col("item_shingles")
    shared = F.col("shared_shingles")
    matched = overlaps.filter(size - shared <= rule.may_lack(size))
    return matched.withColumn("containment", shared / size)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item (`item_id`, `text`) it contains.

    The columns are `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`.

    Texts that are null or have no words never match, on either side. An item shorter than a shingle
    matches wherever its words appear consecutively. Each text, however long, is searched by a single
    task that holds its words in memory. Ids are passed through unchanged, including nulls. Duplicate
    documents are reported once per row, while duplicate items are reported once. If either table is
    empty, so is the result. Other columns are ignored.
    """
    item_ids = benchmark.select(_item_key(), "item_id").distinct()
    metric_columns = ["item_shingles", "shared_shingles", "containment"]
    with stepwise(documents.sparkSession) as persist_result:
        matches = _find_matches(documents, benchmark, rule, max_broadcast_entries).drop(
            "key"
        )
        with_item_ids = join_large_details(
            materialize(matches), item_ids, "item", F.lit(ENTRY_BYTES)
        )
        return persist_result(
            with_item_ids.select("doc_id", "item_id", *metric_columns)
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all columns."""
    with stepwise(documents.sparkSession) as persist_result:
        matches = _find_matches(documents, benchmark, rule, MAX_BROADCAST_ENTRIES)
        contaminated = persist_result(matches.groupBy("key").count())
    match_column = unique_column_name(documents, "found")
    return (
        with_findings(documents, contaminated, match_column)
        .filter(F.isnull(match_column))
        .drop(match_column)
    )
