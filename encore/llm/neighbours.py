"""Nearest-neighbour search by inner product, using query-aware locality-sensitive hashing (QALSH).

Each hash table is one random projection of the vectors, stored as a sorted array. A vector collides
with a query in a table if it falls in a window centred on the query's projection. Widening the
windows increases the search radius without rebuilding the tables (virtual rehashing). A vector that
collides in enough tables becomes a candidate and is verified by its exact inner product. The
projections are orthogonalized to reduce the variance of collision counts, and so false positives.

Vectors are partitioned by norm and direction into shards of bounded size. A query first probes its
most promising (home) shard, whose k-th best score becomes a lower bound, `floor`. It then probes
only the shards that can reach that bound, which also limits the search radius. If the vectors are
unclustered and have equal norms, no shard can be pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.llm.batches import map_batches
from encore.llm.frames import stepwise
from encore.llm.vector_regions import (
    SAMPLES_PER_CELL,
    CellQuantizer,
    shard_by_region,
    extend_schema,
    to_matrix,
    rebatch_by_dimension,
    normalize_vectors,
)
from encore.storage.scratch import materialize

# Window half-width per unit of radius; optimal for an approximation ratio of 2.
HALF_WIDTH = 1.36
INITIAL_RADIUS = 0.25
DIAMETER = 2.0
RADIUS_GROWTH_FACTOR = 1.3
SEED_CANDIDATES = 16

# Windows are aligned to pages of the sorted array, so a position fits in one byte.
PAGES = 255
QUERIES_PER_COUNT = 32
QUERIES_PER_PASS = 1024
MAX_TASKS = 1 << 17


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Recall and partitioning settings for the search.

    Attributes:
        tables: Number of hash tables (projections). More tables mean fewer candidates to verify.
        miss_chance: False-negative probability for a vector at the distance of a shard's k-th
            result. The probability is lower for closer vectors.
        shard_vectors: Approximate maximum number of vectors indexed per task.
        block_queries: Approximate maximum number of queries per task. A shard with more queries
            is searched by several tasks.
        cell_vectors: Average number of vectors per quantizer cell, if the sample is large enough.
        sample_vectors: Approximate maximum sample size for fitting cells. All vectors are indexed.
        seed: Random seed for the projections.
    """

    tables: int = 255
    miss_chance: float = 0.05
    shard_vectors: int = 8192
    block_queries: int = 16_384
    cell_vectors: int = 64
    sample_vectors: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shard_vectors,
            self.block_queries,
            self.cell_vectors,
            self.sample_vectors,
        )
        if min(self.tables, *sizes) < 1:
            raise InputError(
                "tables and all numbers of vectors and queries must be at least 1"
            )
        if not 0 < self.miss_chance < 0.5:
            raise InputError("miss_chance must lie between 0 and 0.5")

    def directions(self, dimension: int) -> np.ndarray:
        """Return a random direction per table, scaled so unit vectors project with variance 1.

        The rows are orthogonal, or the columns if there are more tables than dimensions. In that
        case the sum of a vector's squared projections is independent of its direction.
        """
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.tables, dimension)
        )
        u, _, vt = np.linalg.svd(gaussian, full_matrices=False)
        return u @ vt * math.sqrt(max(gaussian.shape))

    def threshold(self, dimension: int) -> int:
        """Return the minimum collision count for a vector to be verified.

        A vector exactly at the search radius rarely falls below it. Its count is modelled as
        binomial, minus the variance explained by the sum of squared projections.
        """
        p_collision = 2 * NormalDist().cdf(HALF_WIDTH) - 1
        correction = 2 * (HALF_WIDTH * NormalDist().pdf(HALF_WIDTH)) ** 2
        variance = p_collision * (1 - p_collision) - correction * min(
            self.tables / dimension, 1
        )
        distribution = NormalDist(
            self.tables * p_collision, math.sqrt(self.tables * variance)
        )
        return max(math.floor(distribution.inv_cdf(self.miss_chance)), 1)


class _TopK(NamedTuple):
    """A query's current top-k results, and the maximum distance on the sphere to a better one."""

    ids: np.ndarray
    scores: np.ndarray
    distance: float


class _ShardIndex:
    """QALSH index holding the sorted projections of one shard's vectors.

    An extra coordinate maps the vectors onto a sphere, which reduces maximum inner product search
    to nearest-neighbour search. `verified` counts the exact inner products computed so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: CollisionSearchConfig
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.verified = 0
        _, norms = normalize_vectors(vectors)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        self.directions = search.directions(augmented.shape[1])
        self.threshold = search.threshold(augmented.shape[1])
        self.sorted = self.directions @ augmented.T
        self.page_size = math.ceil(len(ids) / PAGES)
        self.pages = np.empty(self.sorted.shape, np.uint8)
        for projections, pages in zip(self.sorted, self.pages):
            order = projections.argsort()
            projections[:], pages[order] = (
                projections[order],
                np.arange(len(ids)) // self.page_size,
            )

    def _collisions(self, centres: np.ndarray, radii: np.ndarray):
        """Yield, for each query, the number of tables in which each vector collides with it."""
        starts = np.empty(centres.shape, np.uint8)
        lengths = np.empty(centres.shape, np.uint8)
        for table, projections in enumerate(self.sorted):
            low = projections.searchsorted(centres[table] - HALF_WIDTH * radii)
            high = projections.searchsorted(
                centres[table] + HALF_WIDTH * radii, "right"
            )
            starts[table] = low // self.page_size
            lengths[table] = -(-high // self.page_size) - low // self.page_size
        for batch_start in range(0, len(radii), QUERIES_PER_COUNT):
            batch = np.s_[:, batch_start : batch_start + QUERIES_PER_COUNT, None]
            shape = starts[batch].shape[1], len(self.ids)
            collisions = np.zeros(shape, np.min_scalar_type(len(self.pages)))
            page_offsets = np.empty(shape, np.uint8)
            in_window = page_offsets.view(bool)
            for pages, first_page, page_count in zip(
                self.pages, starts[batch], lengths[batch]
            ):
                # Pages before the window underflow to a large uint8 offset.
                np.less(
                    np.subtract(pages, first_page, out=page_offsets),
                    page_count,
                    out=in_window,
                )
                collisions += in_window.view(np.uint8)
            yield from collisions

    def _distance(self, score: float, query_norm: float) -> float:
        """Convert an inner product score to a distance from the query on the sphere."""
        return math.sqrt(max(2 - 2 * (score / self.scale / query_norm), 0))

    def _search(self, rows: pa.RecordBatch, k: int, start_radius: float) -> list[_TopK]:
        """Expand each query's radius until it covers its `floor` score or its top-k results."""
        queries = to_matrix(rows)
        min_scores = rows["floor"].to_pylist()
        directions, norms = normalize_vectors(queries)
        centres = self.directions[:, :-1] @ directions.T
        unverified = rows["vec_id"].to_numpy()[:, None] != self.ids
        results = [
            _TopK(self.ids[:0], np.empty(0), d)
            for d in map(self._distance, min_scores, norms)
        ]
        # Start at the maximum radius if it is within one expansion, to save a counting pass.
        max_radii = np.fmax([result.distance for result in results], INITIAL_RADIUS)
        radii = dict(
            enumerate(
                np.where(
                    max_radii <= RADIUS_GROWTH_FACTOR * start_radius,
                    max_radii,
                    start_radius,
                )
            )
        )
        while radii:
            active, radii = radii, {}
            counts = self._collisions(
                centres[:, list(active)], np.array([*active.values()])
            )
            for (query, radius), collisions in zip(active.items(), counts):
                candidates = np.flatnonzero(
                    (collisions >= self.threshold) & unverified[query]
                )
                unverified[query, candidates] = False
                products = np.einsum(
                    "ij,j->i", self.vectors.take(candidates, axis=0), queries[query]
                )
                meets_bound = ~(products < min_scores[query])
                ids = np.append(results[query].ids, self.ids[candidates[meets_bound]])
                scores = np.append(results[query].scores, products[meets_bound])
                top_k = np.lexsort((ids, -scores))[:k]
                if len(top_k) == k:
                    min_scores[query] = scores[top_k[-1]]
                distance = self._distance(min_scores[query], norms[query])
                results[query] = _TopK(ids[top_k], scores[top_k], distance)
                if distance > radius and unverified[query].any():
                    radii[query] = min(distance, radius * RADIUS_GROWTH_FACTOR)
        self.verified += np.count_nonzero(~unverified)
        return results

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.Table:
        """Return each query's top-k neighbours with a score of at least its `floor`.

        A few queries run first to estimate the starting radius for the rest.
        """
        results = self._search(queries[:SEED_CANDIDATES], k, INITIAL_RADIUS)
        p75_radius = np.quantile(
            np.fmin([result.distance for result in results], DIAMETER), 0.75
        )
        for batch in rebatch_by_dimension(
            [queries[SEED_CANDIDATES:]], QUERIES_PER_PASS
        ):
            results += self._search(batch, k, max(p75_radius, INITIAL_RADIUS))
        ids, scores, _ = zip(*results)
        return pa.table(
            {
                "query_id": np.repeat(
                    queries["vec_id"].to_numpy(), list(map(len, ids))
                ),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one `vector` per id.

    Single-precision vectors are shuffled as they are, and upcast inside the tasks.
    """
    ((_, dtype),) = rows.select("embedding").dtypes
    vector = F.col("embedding").cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    valid = rows.filter(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("vector")).withColumn(
        "dimension", F.size("vector")
    )


def _fit_cells(vectors: DataFrame, search: CollisionSearchConfig) -> CellQuantizer:
    count = max(vectors.count(), 1)
    sample_size = min(
        SAMPLES_PER_CELL * math.ceil(count / search.cell_vectors), search.sample_vectors
    )
    is_sampled = (
        F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(count)) < sample_size
    )
    return CellQuantizer.fit(_prepare_vectors(vectors.filter(is_sampled)).toArrow())


def _answers(
    dealt: DataFrame, visits: DataFrame, k: int, search: CollisionSearchConfig
) -> DataFrame:
    """Return the top-k results scoring at least `floor` for each (query, `shard`) probe.

    Shards with no probes are not shuffled. Hot shards are replicated once per block of queries.
    """

    def search_block(rows: pa.Table) -> pa.Table:
        rows = pa.concat_batches(rows.sort_by("vec_id").to_batches())
        vectors = rows.filter(rows["floor"].is_null())
        queries = rows.filter(rows["floor"].is_valid())
        if not len(vectors) or not len(queries):
            return pa.table({})
        return _ShardIndex(
            vectors["vec_id"].to_numpy(), to_matrix(vectors), search
        ).nearest(queries, k)

    num_blocks = F.ceil(F.count("*") / search.block_queries).alias("blocks")
    block_counts = materialize(visits.groupBy("shard").agg(num_blocks))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    query_block = F.pmod(F.xxhash64("vec_id", "shard"), "blocks").alias("block")
    replicas = dealt.join(block_counts, "shard").select(*dealt.columns, all_blocks)
    probes = visits.join(block_counts, "shard").select(
        *dealt.columns, query_block, "floor"
    )
    # Blocks are small but compute-heavy, so derive the partition count from the block count.
    num_partitions = min(
        2 * (block_counts.agg(F.sum("blocks")).first()[0] or 1), MAX_TASKS
    )
    combined = replicas.unionByName(probes, allowMissingColumns=True).repartition(
        num_partitions, "shard", "block"
    )
    result_schema = "query_id bigint, vec_id bigint, score double"
    return combined.groupBy("shard", "block").applyInArrow(search_block, result_schema)


def _find_extra_probes(
    queries: DataFrame, home_results: DataFrame, regions_bc: Broadcast, k: int
) -> DataFrame:
    """Return a row per query and non-home `shard` that can reach the home shard's `floor` score."""
    kth_scores = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    with_bounds = queries.join(kth_scores, "vec_id", "left").fillna(-math.inf, "floor")
    schema = extend_schema(
        with_bounds, "reach array<struct<first: bigint, last: bigint>>"
    )
    routed = map_batches(
        with_bounds, lambda rows: regions_bc.value.with_reach(rows), schema
    )
    ranges = materialize(routed).select("*", F.inline("reach")).drop("reach")
    return ranges.withColumn("shard", F.explode(F.sequence("first", "last"))).filter(
        "shard != home"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's approximate top-k neighbours.

    Both inputs need `vec_id` and `embedding` columns. The score is the exact inner product in
    double precision, with ties broken by the smaller id. A query never matches its own id, and
    returns all candidates if there are fewer than k.

    Rows are dropped if the id is null or the vector is null, empty, zero, or has a null or
    non-finite component. Duplicate ids keep the vector that sorts first. Only vectors of the same
    dimension are compared. If either input is empty, the result is empty. Other columns are
    ignored.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    spark = vectors.sparkSession
    with stepwise(spark) as persist_result:
        quantizer = _fit_cells(vectors, search)
        sharded, regions = shard_by_region(
            _prepare_vectors(vectors), quantizer, search.shard_vectors
        )
        regions_bc = spark.sparkContext.broadcast(regions)
        valid_queries = _prepare_vectors(queries).withColumn(
            "draw", F.xxhash64("vec_id")
        )
        schema = extend_schema(valid_queries, "home bigint")
        routed = materialize(
            map_batches(
                valid_queries, lambda rows: regions_bc.value.with_homes(rows, k), schema
            )
        )
        home_probes = routed.withColumns(
            {"shard": F.col("home"), "floor": F.lit(-math.inf)}
        )
        home_results = materialize(_answers(sharded, home_probes, k, search))
        extra_results = _answers(
            sharded, _find_extra_probes(routed, home_results, regions_bc, k), k, search
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = home_results.union(extra_results).withColumn(
            "rank", F.row_number().over(window)
        )
        return persist_result(
            ranked.filter(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )
