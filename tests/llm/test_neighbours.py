import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import neighbours
from encore.llm.neighbours import CollisionSearchConfig, nearest_neighbours
from encore.llm.vector_regions import shard_by_region, to_matrix
from tests.llm.support import create_df, recall_at_k
from tests.support import rows_of

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_clustered_vectors(count, cluster_size=100, dimension=32):
    rng = np.random.default_rng(count)
    centroids = rng.standard_normal((count // cluster_size, dimension))
    matrix = rng.permutation(centroids.repeat(cluster_size, axis=0))
    matrix += 0.25 * rng.standard_normal(matrix.shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def dealt_rows(spark, matrix, config):
    """Return the vectors sorted by ID with their shard assignments, and the region directory."""
    vectors = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    cells = neighbours._fit_cells(vectors, config)
    sharded_df, directory = shard_by_region(
        neighbours._prepare_vectors(vectors), cells, config.shard_vectors
    )
    return (
        pa.concat_batches(sharded_df.toArrow().sort_by("vec_id").to_batches()),
        directory,
    )


@pytest.mark.parametrize("norm_spread", [0.0, 0.7])
def test_recall_against_brute_force_over_several_shards_and_blocks(spark, norm_spread):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 32)) * rng.lognormal(0, norm_spread, (3000, 1))
    vectors = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    config = CollisionSearchConfig(shard_vectors=1000, block_queries=25)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), 10, config
    ).collect()
    assert len(result) == 600 and recall_at_k(result, matrix, 10) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (6, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = create_df(spark, VECTOR_SCHEMA, rows).withColumns(
        {"score": F.lit("x"), "shard": F.lit(9)}
    )
    queries = vectors.filter("vec_id = 0 OR vec_id >= 6")
    result = nearest_neighbours(vectors, queries, 5)
    assert rows_of(result) == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]


def test_heavily_duplicated_vector_returns_smallest_ids(spark):
    matrix = np.random.default_rng(1).standard_normal((900, 17))
    matrix[::3] = 3 * matrix[0]
    vectors = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    config = CollisionSearchConfig(shard_vectors=200)
    result = nearest_neighbours(vectors, vectors.filter("vec_id = 6"), 4, config)
    assert rows_of(result, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_empty_tables_return_no_neighbours(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_df = create_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_df, 3).count()
        == nearest_neighbours(single_df, empty_df, 3).count()
        == 0
    )


@pytest.mark.parametrize("count", [4000, 16_000])
def test_queries_probe_few_shards_regardless_of_cluster_count(
    spark, monkeypatch, count
):
    probe_counts = []
    original_answers = neighbours._answers

    def spy_answers(sharded_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_answers(sharded_df, probes_df, *args)

    monkeypatch.setattr(neighbours, "_answers", spy_answers)
    matrix = make_clustered_vectors(count)
    vectors = create_df(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    config = CollisionSearchConfig(shard_vectors=1000)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), 10, config
    ).collect()
    assert len(result) == count // 5 and recall_at_k(result, matrix, 10) >= 0.95
    assert sum(probe_counts) <= 1.5 * count / 50


@pytest.mark.parametrize("sample_vectors", [1, 400])
def test_pruning_keeps_shards_with_true_neighbours_for_any_sample_size(
    spark, sample_vectors
):
    matrix = make_clustered_vectors(3000, dimension=6) * np.random.default_rng(
        2
    ).lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0]
    config = CollisionSearchConfig(shard_vectors=100, sample_vectors=sample_vectors)
    rows, directory = dealt_rows(spark, matrix, config)
    shards = rows["shard"].to_numpy()
    scores = matrix[:300] @ matrix.T
    assert len(shards) == 3000 and np.bincount(shards).max() <= 140
    min_scores = np.sort(scores)[:, -10]
    routed = directory.with_reach(
        [rows[:300].append_column("floor", pa.array(min_scores))]
    )
    ranges_by_query = pa.Table.from_batches(routed)["reach"].to_pylist()
    for shard_ranges, query_scores, min_score in zip(
        ranges_by_query, scores, min_scores, strict=True
    ):
        candidates = [
            shard
            for bounds in shard_ranges
            for shard in range(bounds["first"], bounds["last"] + 1)
        ]
        assert set(shards[query_scores >= min_score]) <= set(candidates)
        assert len(set(candidates)) == len(candidates) < len(set(shards))


def test_large_norm_outlier_does_not_defeat_pruning(spark):
    matrix = np.random.default_rng(3).standard_normal((8192, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[0] *= 10
    rows, _ = dealt_rows(spark, matrix, CollisionSearchConfig())
    shards = rows["shard"].to_numpy()
    inliers = rows.filter(shards == shards[1])
    shard = neighbours._ShardIndex(
        inliers["vec_id"].to_numpy(), to_matrix(inliers), CollisionSearchConfig()
    )
    shard.nearest(inliers[:200].append_column("floor", pa.array([-math.inf] * 200)), 20)
    assert len(inliers) == 8191 and shard.verified < 0.2 * 200 * 8191


def test_handles_extreme_norms_and_mismatched_query_type_or_dimension(spark):
    rows = [
        (1, [1e-300, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-5e-324, 0.0]),
        (4, [-2.0, 7.0]),
    ]
    raw_queries = create_df(
        spark, VECTOR_SCHEMA, [(8, [1.0, 0.0]), (9, [1.0, 0.0, 0.0])]
    )
    queries = raw_queries.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )
    result = nearest_neighbours(create_df(spark, VECTOR_SCHEMA, rows), queries, 3)
    assert rows_of(result) == [(8, 1, 2, 1e300), (8, 2, 1, 1e-300), (8, 3, 3, -5e-324)]


@pytest.mark.parametrize("tables", [1, 6, 255, 300])
def test_collision_counts_match_brute_force(tables):
    vectors = np.random.default_rng(tables).standard_normal((201, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shard = neighbours._ShardIndex(
        np.arange(201), vectors, CollisionSearchConfig(tables)
    )
    projections = shard.directions[:, :-1] @ vectors.T
    radius = np.linspace(0.01, 9, 70)
    distances = np.abs(projections[:, :70, None] - projections[:, None])
    expected = (distances <= neighbours.HALF_WIDTH * radius[:, None]).sum(axis=0)
    assert np.array_equal(
        list(shard._collisions(projections[:, :70], radius)), expected
    )


@pytest.mark.parametrize(
    "tables, dimension", [(255, 9), (255, 65), (255, 769), (32, 33)]
)
def test_false_negative_rate_at_search_radius_is_within_configured_bound(
    tables, dimension
):
    offsets = np.random.default_rng(99).standard_normal((dimension, 500))
    offsets /= np.linalg.norm(offsets, axis=0)
    false_negatives = []
    for config in (CollisionSearchConfig(tables, seed=seed) for seed in range(8)):
        collides = (
            np.abs(config.directions(dimension) @ offsets) <= neighbours.HALF_WIDTH
        )
        false_negatives.append(collides.sum(axis=0) < config.threshold(dimension))
    assert config.miss_chance / 10 < np.mean(false_negatives) <= config.miss_chance
