import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.llm.batches import flatten_bytes
from encore.llm.repeats import find_repeats, remove_repeats
from encore.llm.segments import split_segments
from encore.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import brute_force_repeats, documents, generate_text
from tests.support import in_order, rows_of

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=60
).map(bytes)


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 70))
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(content, depth):
    data = np.frombuffer(content, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [content[pos : pos + depth] for pos in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(content))) and padded == sorted(
        padded
    )
    expected_lcp = [
        max(n for n in range(min(len(left), len(right)) + 1) if left[:n] == right[:n])
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_every_window_is_in_one_bounded_segment_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(9000, 1, "ab"),
        "a" * 5000,
        "abc" * 900,
        generate_text(3, 2) * 9,
        "x" * 20,
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    segments = split_segments(data, offsets, 20, 10)
    anchors = {}
    window_starts = []
    for start, end, anchor in zip(segments.start, segments.end, segments.anchor):
        for pos in range(start, end - 19):
            assert anchors.setdefault(data[pos : pos + 20].tobytes(), anchor) == anchor
            window_starts.append(pos)
    assert window_starts == [
        pos for low, high in zip(offsets, offsets[1:]) for pos in range(low, high - 19)
    ]
    assert (segments.end - segments.start).max() <= 60 and (
        segments.text == 1
    ).sum() <= 5000 / 20


def test_find_repeats_matches_brute_force(spark):
    passage = generate_text(80, 1)
    footer = generate_text(30, 2)[:190]
    min_length_text = generate_text(60, 3)[:200]
    rows = [
        (1, f"{generate_text(50, 4)} {passage} {generate_text(50, 5)}"),
        (2, passage),
        (3, f"{generate_text(70, 6)} | {generate_text(70, 6)}"),
        (4, "a" * 201),
        (5, "b" * 200),
        (6, "né " * 3000),
        (7, f"<{min_length_text}>"),
        (7, f"[{min_length_text}]"),
        (None, f"({min_length_text[:199]})" + "\0" * 150),
        # These halves would only form a repeat if matches could cross document boundaries.
        (8, generate_text(40, 7) + generate_text(60, 8)[:150]),
        (9, generate_text(60, 8)[150:] + generate_text(40, 9)),
        (10, generate_text(60, 8)[:300]),
        (11, None),
        (12, ""),
        (13, generate_text(60, 10)),
        (13, generate_text(60, 10)),
        (14, generate_text(40_000, 11) + passage[:250]),
        # A footer below the minimum repeat length, frequent enough to exceed max_anchor_segments.
        *(
            (100 + n, f"{generate_text(9, n)}{footer}{generate_text(9, 1000 + n % 25)}")
            for n in range(30)
        ),
    ]
    conflicting_columns = dict.fromkeys(["key", "SPANS", "kept_bytes"], F.lit(1))
    input_df = documents(spark, rows).withColumns(conflicting_columns)
    repeats_df = find_repeats(input_df.repartition(3), max_anchor_segments=4)
    assert repeats_df.columns == [
        "doc_id",
        "text",
        "key",
        "SPANS",
        "kept_bytes",
        "repeated_spans",
    ]
    actual = [
        (*row[:2], list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in repeats_df.collect()
    ]
    expected = brute_force_repeats([text for _, text in rows], 200)
    assert in_order(actual) == in_order(
        (*row, *result) for row, result in zip(rows, expected)
    )


def test_remove_repeats_preserves_valid_utf8_and_drops_fully_repeated_documents(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "é" and "è" share their first byte.
    rows = [(1, "aé-shared-part-éb"), (2, "cĩ-shared-part-èd"), (3, "-shared-part-")]
    rows += [(4, None), (5, "")]
    cleaned_df = remove_repeats(documents(spark, rows), min_bytes=10)
    assert rows_of(cleaned_df) == [(1, "ab"), (2, "cd"), (4, None), (5, "")]


def test_find_repeats_handles_empty_input(spark):
    assert find_repeats(documents(spark, [])).count() == 0
