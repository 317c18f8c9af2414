"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A global suffix array would be eight times the corpus size. Instead, suffixes are partitioned by
anchor (see `segments`), which co-locates identical windows, and each task sorts its own partition:

1. Split texts into segments, storing only their positions and digests.
2. Filter out segments whose anchor occurs once in the corpus, as they cannot contain a repeat.
3. Deduplicate and count identical segments, then fetch the bytes of each distinct segment.
4. Build a suffix array per block of complete anchor groups. A window is repeated if it is a common
   prefix of adjacent suffixes.
5. Split skewed anchors (too many segments for one block, e.g. a common footer) by recursing on
   their segments with longer anchors, up to the window size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from encore.errors import InputError
from encore.llm.batches import (
    Batches,
    flatten_bytes,
    list_array,
    map_batches,
    slice_by_bytes,
    rebatch_by_key,
)
from encore.llm.frames import (
    document_key,
    let,
    unique_column_name,
    stepwise,
    with_findings,
)
from encore.llm.segments import split_segments
from encore.llm.suffix_array import build_lcp_array, build_suffix_array
from encore.operators.partitioning import skew_join
from encore.storage.scratch import materialize

MIN_REPEAT_BYTES = 200
INITIAL_ANCHOR_BYTES = 48
MAX_ANCHOR_SEGMENTS = 2048
SEGMENTS_PER_BLOCK = 512

SPANS = "array<struct<start: int, end: int>>"
_KEYED_SPANS_SCHEMA = f"key binary, spans {SPANS}"
_SEGMENT_SCHEMA = "key binary, start int, length int, anchor bigint, digest binary, copies bigint, places int"


def _segment_batches(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    for batch in batches:
        for texts in slice_by_bytes(batch, batch["data"], limit=2 << 20):
            data, offsets = flatten_bytes(texts["data"])
            segments, view = split_segments(
                data, offsets, window, anchor_bytes
            ), memoryview(data)
            ranges = zip(segments.start.tolist(), segments.end.tolist())
            yield pa.record_batch(
                {
                    "key": texts["key"].take(segments.text),
                    "start": (segments.start - offsets[segments.text]).astype(np.int32),
                    "length": (segments.end - segments.start).astype(np.int32),
                    "anchor": segments.anchor,
                    "digest": [
                        xxh3_128_digest(view[start:end]) for start, end in ranges
                    ],
                    "copies": texts["copies"].take(segments.text),
                    "places": segments.places.astype(np.int32),
                }
            )


def _find_segment_repeats(batches: Batches, window: int) -> Batches:
    """Yield the repeated spans within each segment. Input must be sorted by anchor."""
    for block in rebatch_by_key(batches, "anchor", SEGMENTS_PER_BLOCK):
        data, offsets = flatten_bytes(block["data"])
        segment_ids = np.repeat(np.arange(len(block)), np.diff(offsets))
        is_window_start = np.arange(len(data)) + window <= offsets[1:][segment_ids]
        suffix_array = build_suffix_array(data, window)
        window_ids = np.cumsum(build_lcp_array(data, suffix_array, window) < window)
        copies = (block["copies"].to_numpy()[segment_ids] * is_window_start)[
            suffix_array
        ]
        occurrences = np.bincount(window_ids, copies)[window_ids]
        repeats = np.sort(suffix_array[(copies > 0) & (occurrences > 1)])
        if not len(repeats):
            continue
        run_starts = np.flatnonzero(np.diff(repeats, prepend=-window) >= window)
        first = repeats[run_starts]
        last = repeats[np.append(run_starts[1:], len(repeats)) - 1]
        base = offsets[segment_ids[first]]
        spans = {"start": np.int32(first - base), "end": np.int32(last + window - base)}
        span_offsets = np.searchsorted(first, offsets)
        result = pa.record_batch(
            {"key": block["key"], "spans": list_array(span_offsets, spans)}
        )
        yield result.filter(np.diff(span_offsets) > 0)


def _fetch_distinct_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate segments and fetch their bytes, returning texts keyed by digest."""
    distinct = candidates.groupBy("digest", "anchor", "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("at"),
    )
    segment = F.struct("digest", "anchor", "crowded", "copies", "at.start", "at.length")
    segments_by_text = distinct.groupBy("at.key").agg(
        F.collect_list(segment).alias("wanted")
    )

    def with_bytes(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField("data", data.substr(seg.start + 1, seg.length)),
        )

    joined = texts.select("key", "data").join(
        segments_by_text.hint("shuffle_hash"), "key"
    )
    fetched = joined.dropDuplicates(["key"]).select(
        F.inline(let(F.col("data"), with_bytes))
    )
    return fetched.select(
        F.col("digest").alias("key"), "data", "copies", "anchor", "crowded"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per `key`."""
    starts, ends = F.col("starts"), F.col("ends")
    sorted_bounds = spans.groupBy("key").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    merged = sorted_bounds.withColumns(
        {
            "start": F.filter(
                starts, lambda pos, i: F.nvl(pos > F.get(ends, i - 1), F.lit(True))
            ),
            "end": F.filter(
                ends, lambda pos, i: F.nvl(pos < F.get(starts, i + 1), F.lit(True))
            ),
        }
    )
    return merged.select("key", F.arrays_zip("start", "end").cast(SPANS).alias("spans"))


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, max_segments: int
) -> DataFrame:
    """Return `key` and `spans` for texts (`key`, `data`, `copies`) containing a repeated window."""
    anchor_bytes = min(anchor_bytes, window)
    split = partial(_segment_batches, window=window, anchor_bytes=anchor_bytes)
    with stepwise(texts.sparkSession) as checkpoint:
        segments = materialize(
            map_batches(texts.select("key", "data", "copies"), split, _SEGMENT_SCHEMA)
        )
        anchor_stats = segments.groupBy("anchor").agg(
            F.sum(F.col("copies") * F.col("places")).alias("occurrences"),
            ((F.count("*") > max_segments) & F.lit(anchor_bytes < window)).alias(
                "crowded"
            ),
        )
        repeated_anchors = materialize(
            anchor_stats.filter("occurrences > 1").drop("occurrences")
        )
        candidates = checkpoint(
            skew_join(segments.drop("places"), repeated_anchors, "anchor")
        )

    fetched = materialize(_fetch_distinct_segments(texts, candidates))
    by_anchor = (
        fetched.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    repeats = map_batches(
        by_anchor, partial(_find_segment_repeats, window=window), _KEYED_SPANS_SCHEMA
    )
    if not (skewed := fetched.filter("crowded")).isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(skewed, window, 3 * anchor_bytes, max_segments)
        )

    matched = skew_join(
        candidates, materialize(repeats.toDF("digest", "spans")), "digest"
    )
    spans = matched.select("key", F.col("start").alias("base"), F.inline("spans"))
    return _merge_spans(
        spans.selectExpr("key", "base + start AS start", "base + end AS end")
    )


def _with_spans(
    documents: DataFrame, col_name: str, min_bytes: int, max_segments: int
) -> DataFrame:
    if min_bytes < 1:
        raise InputError("min_bytes must be at least 1")
    texts = documents.filter(F.octet_length("text") >= min_bytes).select(
        document_key().alias("key"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    anchor_bytes = min(INITIAL_ANCHOR_BYTES, (min_bytes + 1) // 2)
    with stepwise(documents.sparkSession) as checkpoint:
        spans = checkpoint(
            _find_repeated_spans(texts, min_bytes, anchor_bytes, max_segments)
        )
    annotated = with_findings(documents, spans, col_name)
    return annotated.withColumn(
        col_name, F.coalesce(F.col(col_name).spans, F.array().cast(SPANS))
    )


def _utf8_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the UTF-8 character boundary nearest to `offset` in the direction of `step`."""
    candidates = [offset + step * distance for distance in range(4)]
    boundaries = [
        F.when(~data.substr(pos + 1, F.lit(1)).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    ]
    return F.coalesce(*boundaries, offset)


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the `text` column with the given spans removed."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _utf8_boundary(data, start, 1)
                end = _utf8_boundary(data, end, -1)
            return data.substr(start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    return let(F.coalesce("text", F.lit("")).cast("binary"), concat_gaps)


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Add `repeated_spans` and `kept_bytes` to documents (`doc_id`, `text`).

    A byte is repeated if it lies in a substring of length `min_bytes` that also occurs elsewhere,
    in the same text or another. All occurrences count, including overlapping ones, and matches
    never cross document boundaries. `repeated_spans` holds the maximal runs of repeated bytes as
    half-open UTF-8 byte ranges, and `kept_bytes` holds the remaining bytes. `max_anchor_segments`
    limits memory per task and does not affect the result.

    All rows are preserved, so empty input gives empty output. Null text is treated as empty. IDs
    may be null or duplicated; a duplicate row counts as another occurrence. Very long texts are
    searched in full, segment by segment. Other columns pass through, but existing `repeated_spans`
    and `kept_bytes` columns are overwritten.
    """
    spans_col = unique_column_name(documents, "spans")
    annotated = _with_spans(documents, spans_col, min_bytes, max_anchor_segments)
    kept_bytes = _remove_spans(F.col(spans_col), whole_characters=False).cast("binary")
    return annotated.withColumns(
        {"repeated_spans": F.col(spans_col), "kept_bytes": kept_bytes}
    ).drop(spans_col)


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans detected by `find_repeats` from each document's `text`.

    Partially covered characters are removed entirely to keep the text valid UTF-8. Documents that
    lose all their text are dropped. Those without repeats, including null and empty texts, are
    unchanged.
    """
    spans_col = unique_column_name(documents, "spans")
    annotated = _with_spans(documents, spans_col, min_bytes, MAX_ANCHOR_SEGMENTS)
    no_repeats = F.size(spans_col) == 0
    text = F.when(no_repeats, F.col("text")).otherwise(
        _remove_spans(F.col(spans_col), True)
    )
    return (
        annotated.withColumn("text", text)
        .filter(no_repeats | (F.col("text") != ""))
        .drop(spans_col)
    )
