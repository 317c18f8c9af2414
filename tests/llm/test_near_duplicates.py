import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import near_duplicates
from encore.llm.components import connected_components
from encore.llm.minhash import (
    HASH_UNIVERSE_SIZE,
    MinHashConfig,
    permutations,
    shingle_sets,
    signatures,
)
from encore.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    brute_force_duplicate_groups,
    documents,
    generate_text,
    shingles,
    generate_words,
)
from tests.support import in_order, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE\x0b",
    "É",
    "é",
    "a b a b",
    "a\u00a0b c",
    "x" * 5000,
]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingles_preserve_set_sizes_and_overlaps(width):
    texts = [*EDGE_CASE_TEXTS, generate_text(300, 1, "ab"), generate_text(300, 2, "ab")]
    hash_sets = [set(hashes) for hashes in shingle_sets(pa.array(texts), width)]
    word_sets = [shingles(text, width) for text in texts]
    for hash_set, word_set in zip(hash_sets, word_sets):
        assert [len(hash_set & other) for other in hash_sets] == [
            len(word_set & other) for other in word_sets
        ]
    assert [len(hashes) for hashes in shingle_sets(pa.array([None, ""]), width)] == [
        0,
        0,
    ]


def test_signatures_use_circular_shifts_of_one_permutation_and_estimate_jaccard():
    items = np.random.default_rng(1).integers(0, 1 << 62, 1000)
    initial_permutation, shifted = permutations(0, 2000)
    ranks, (sig_a, sig_b) = shifted[:, 0], signatures(
        [items[:900], items[100:]], 2000, seed=0
    )
    assert np.array_equal(np.sort(ranks), np.arange(HASH_UNIVERSE_SIZE))
    positions = initial_permutation[items[:900] % HASH_UNIVERSE_SIZE]
    assert sig_a.tolist() == [
        ranks[(positions + shift) % HASH_UNIVERSE_SIZE].min() for shift in range(2000)
    ]
    assert (sig_a == sig_b).mean() == pytest.approx(0.8, abs=0.03)


def test_connected_components_of_long_chains(spark):
    edge_ids = spark.range(120).filter("id != 80")
    edges = edge_ids.selectExpr("xxhash64(id) AS node", "xxhash64(id + 1) AS other")
    sizes = connected_components(edges).groupBy("component").count()
    assert rows_of(sizes, "count") == [(40,), (81,)]


def apply_random_edits(words, num_edits, seed):
    edited, rng = list(words), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        edited[i] = f"edit{rng.randrange(3)}"
    return edited


def test_groups_match_all_pairs_comparison(spark):
    # Random walks near the similarity threshold create buckets that hub comparisons cannot resolve.
    variants = [generate_words(60, 1)]
    rng = random.Random(0)
    for seed in range(120):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(1, 5), seed)
        )
    threshold_words = generate_words(11, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        *map(" ".join, variants),
        *[generate_text(40, 3)] * 60,
        " ".join(threshold_words),
        " ".join(threshold_words[:9]),
        " ".join(threshold_words[3:]),
        generate_text(30_000, 4),
        generate_text(27_000, 4),
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (None, generate_text(40, 3)),
        (None, generate_text(9, 5)),
        (ids[20], generate_text(9, 6)),
    ]
    rows.append(rows[30])
    groups = near_duplicate_groups(
        documents(spark, rows), MinHashConfig(shingle_words=2), 4000
    )
    assert rows_of(groups) == in_order(brute_force_duplicate_groups(rows, 2))


@pytest.fixture
def tiles_joined(monkeypatch):
    """Record how many tiles each shingle set in an unresolved bucket is replicated to."""
    original_open_tiles = near_duplicates._open_tiles
    tile_counts = []

    def spy_open_tiles(*args):
        tiled_df = original_open_tiles(*args)
        tile_counts.extend(len(row.tiles) for row in tiled_df.collect())
        return tiled_df

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    return tile_counts


def test_templated_pages_with_boilerplate_are_replicated_to_few_tiles(
    spark, tiles_joined
):
    rng = random.Random(0)
    phrases = [generate_text(10, seed) for seed in range(60)]
    samples = [rng.sample(phrases, 6) for _ in range(600)]
    samples += [[*sample[:5], rng.choice(phrases)] for sample in samples[:60]]
    rows = [
        (doc_id, " ".join([generate_text(120, 500), *sample]))
        for doc_id, sample in enumerate(samples)
    ]
    groups = near_duplicate_groups(documents(spark, rows), block_shingles=8000)
    expected = brute_force_duplicate_groups(rows, 5)
    assert (
        rows_of(groups) == in_order(expected)
        and sum(not row[-1] for row in expected) >= 60
    )
    assert sum(tiles_joined) < 8 * len(rows)


def test_templated_page_pairs_are_pruned_without_losing_matches(spark, tiles_joined):
    suffixes = [generate_text(13 + seed % 5, seed) for seed in range(1, 200)]
    # Add a near duplicate of one page, and a short page that barely matches those with 13-word suffixes.
    suffixes += [f"{suffixes[3]} more", generate_text(11, 0)]
    rows = [
        (doc_id, f"{generate_text(100, 500)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    groups = near_duplicate_groups(documents(spark, rows), block_shingles=4000)
    expected = brute_force_duplicate_groups(rows, 5)
    assert rows_of(groups) == in_order(expected)
    assert sum(not is_kept for *_, is_kept in expected) == 40
    assert np.median(tiles_joined) <= 3


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(100, 1)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (6, "short"),
    ]
    conflicting_cols = {
        "key": F.create_map(F.lit(1), F.lit(2)),
        "place": F.lit("p"),
        "node": F.lit("n"),
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).withColumns(conflicting_cols)
    )
    assert rows_of(deduplicated_df) == [(*row, {1: 2}, "p", "n") for row in rows[2:]]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
