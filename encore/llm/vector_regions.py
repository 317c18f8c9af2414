"""Shard vectors by norm and direction so that queries can prune shards.

Directions are clustered into cells around centroids fitted on a bounded sample, and norms are
bucketed into bands. A region (the vectors in one cell and band) lies within a cone of known angle
and length, which bounds its inner product with any query. Cones are computed from all vectors, so
a poor sample widens them and slows the search but does not reduce recall.

Regions are concatenated and split into equal-sized shards. Small regions share a shard, and large
ones span as many shards as needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import Batches, list_array, map_batches
from encore.storage.scratch import materialize

SAMPLES_PER_CELL = 8
KMEANS_ITERATIONS = 2

# Maximum ratio between norms within a band, except in the two outermost bands.
BAND_RATIO = 1.3
BANDS_PER_SIDE = 16

VECTORS_PER_BATCH = 256
# Margin added to every cone to cover floating-point rounding error.
_TOLERANCE = 1e-6
_REGION_KEYS = ["dimension", "band", "cell"]


def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert the `vector` column to a float64 matrix. All vectors must have the same dimension."""
    return (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and norms of nonzero vectors, avoiding overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None]
    scaled_norms = np.linalg.norm(scaled, axis=1)
    return scaled / scaled_norms[:, None], np.nan_to_num(max_abs * scaled_norms)


def rebatch_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int = VECTORS_PER_BATCH
) -> Batches:
    """Split batches so that each has a single `dimension` and at most `max_rows` rows."""
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            yield from (
                group.slice(start, max_rows) for start in range(0, len(group), max_rows)
            )


def _fit_centroids(directions: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means, using farthest-first initialization to keep cones narrow."""
    seeds = []
    max_similarity = np.full(len(directions), -np.inf)
    for _ in range(num_centroids):
        seeds.append(max_similarity.argmin())
        np.maximum(
            max_similarity, directions @ directions[seeds[-1]], out=max_similarity
        )
    centroids = directions[seeds]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in np.array_split(
            directions, math.ceil(len(directions) / VECTORS_PER_BATCH)
        ):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids


def _order_by_nearest_neighbor(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest neighbor so that nearby cells tend to share a shard."""
    order = [0]
    visited = np.zeros(len(centroids), bool)
    while len(order) < len(centroids):
        visited[order[-1]] = True
        order.append(
            np.where(visited, -np.inf, centroids @ centroids[order[-1]]).argmax()
        )
    return centroids[order]


@dataclass(frozen=True)
class CellQuantizer:
    """Cell centroids for each sampled dimension, and the reference norm for band 0."""

    centres: dict[int, np.ndarray]
    usual_length: float

    @classmethod
    def fit(cls, sample: pa.Table) -> CellQuantizer:
        centroids, all_norms = {}, []
        for batch in rebatch_by_dimension(
            sample.sort_by("vec_id").combine_chunks().to_batches(), len(sample)
        ):
            directions, norms = normalize_vectors(to_matrix(batch))
            num_cells = math.ceil(len(batch) / SAMPLES_PER_CELL)
            centroids[directions.shape[1]] = _order_by_nearest_neighbor(
                _fit_centroids(directions, num_cells)
            )
            all_norms += norms.tolist()
        return cls(centroids, np.quantile(all_norms or [1.0], 0.5, method="lower"))

    def cosines(self, directions: np.ndarray) -> np.ndarray:
        """Return each row's cosine similarity to each centroid. Unsampled dimensions get one cell."""
        dimension = directions.shape[1]
        return (directions @ self.centres.get(dimension, np.eye(1, dimension)).T).clip(
            -1, 1
        )

    def place(self, batches: Batches) -> Batches:
        """Add each vector's `band`, `cell`, `length` (norm) and `angle` to the cell's centroid."""
        for batch in rebatch_by_dimension(batches):
            directions, norms = normalize_vectors(to_matrix(batch))
            cosines = self.cosines(directions)
            bands = np.rint(
                (np.log(norms) - math.log(self.usual_length)) / math.log(BAND_RATIO)
            )
            region_columns = {
                "band": np.int32(bands.clip(-BANDS_PER_SIDE, BANDS_PER_SIDE)),
                "cell": np.int32(cosines.argmax(axis=1)),
                "length": norms,
                "angle": np.arccos(cosines.max(axis=1)),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | region_columns
            )


@dataclass(frozen=True)
class RegionIndex:
    """Regions per dimension, in shard order, with their `count`, cone and `first`/`last` shard.

    Each dimension has at most one row per cell and band, regardless of the number of vectors.
    """

    cells: CellQuantizer
    regions: dict[int, np.ndarray]

    def known(self, queries: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield single-dimension query batches with their regions, skipping unindexed dimensions."""
        for batch in rebatch_by_dimension(queries):
            if (regions := self.regions.get(batch["dimension"][0].as_py())) is not None:
                yield batch, regions

    def with_homes(self, queries: Batches, k: int) -> Batches:
        """Add `home`, a shard of the top-scoring region, preferring regions with over k vectors."""
        for batch, regions in self.known(queries):
            candidates = (
                regions[regions["count"] > k] if regions["count"].max() > k else regions
            )
            cosines = self.cells.cosines(normalize_vectors(to_matrix(batch))[0])[
                :, candidates["cell"]
            ]
            best = candidates[(cosines * candidates["length"]).argmax(axis=1)]
            shard_offset = batch["draw"].to_numpy() % (best["last"] - best["first"] + 1)
            yield batch.append_column("home", pa.array(best["first"] + shard_offset))

    def with_reach(self, queries: Batches) -> Batches:
        """Add `reach`, the shard ranges of regions whose score upper bound is at least `floor`."""
        for batch, regions in self.known(queries):
            directions, norms = normalize_vectors(to_matrix(batch))
            angles = np.arccos(self.cells.cosines(directions))[:, regions["cell"]]
            angle_gaps = (angles - regions["angle"] - _TOLERANCE).clip(0, math.pi / 2)
            upper_bounds = (
                (np.cos(angle_gaps) + _TOLERANCE) * regions["length"] * norms[:, None]
            )
            query_index, region_index = np.nonzero(
                ~(upper_bounds < batch["floor"].to_numpy()[:, None])
            )
            first = regions["first"][region_index]
            last = regions["last"][region_index]
            is_range_start = np.ones(len(query_index) + 1, bool)
            is_range_start[1:-1] = (query_index[1:] != query_index[:-1]) | (
                first[1:] > last[:-1] + 1
            )
            offsets = query_index[is_range_start[:-1]].searchsorted(
                np.arange(len(batch) + 1)
            )
            shard_ranges = {
                "first": first[is_range_start[:-1]],
                "last": last[is_range_start[1:]],
            }
            yield batch.append_column("reach", list_array(offsets, shard_ranges))


def _assign_shard_slots(regions: pd.DataFrame, vectors_per_shard: int) -> pd.DataFrame:
    """Assign each region consecutive slots starting at `slot`, with `per_shard` slots per shard.

    Each band starts a new shard and is split evenly across its shards.
    """
    regions = regions.sort_values(_REGION_KEYS, ignore_index=True)
    by_band = regions.groupby(["dimension", "band"])["count"]
    band_size = by_band.transform("sum")
    offset_in_band = by_band.cumsum() - regions["count"]
    num_shards = -(-band_size // vectors_per_shard)
    per_shard = -(-band_size // num_shards)
    slot = (
        num_shards.where(offset_in_band == 0, 0).cumsum() - num_shards
    ) * per_shard + offset_in_band
    last_shard = (slot + regions["count"] - 1) // per_shard
    return regions.assign(
        slot=slot, per_shard=per_shard, first=slot // per_shard, last=last_shard
    )


def extend_schema(df: DataFrame, extra_fields: str) -> str:
    return ", ".join([*(f"{name} {dtype}" for name, dtype in df.dtypes), extra_fields])


def shard_by_region(
    vectors: DataFrame, quantizer: CellQuantizer, vectors_per_shard: int
) -> tuple[DataFrame, RegionIndex]:
    """Materialize (`vec_id`, `vector`, `dimension`) rows, add `shard` and build the region index."""
    spark = vectors.sparkSession
    quantizer_bc = spark.sparkContext.broadcast(quantizer)
    schema = extend_schema(vectors, "band int, cell int, length double, angle double")
    quantized = materialize(
        map_batches(vectors, lambda batches: quantizer_bc.value.place(batches), schema)
    )
    region_stats = quantized.groupBy(_REGION_KEYS).agg(
        F.count("*").alias("count"),
        F.max("length").alias("length"),
        F.max("angle").alias("angle"),
    )
    regions = _assign_shard_slots(region_stats.toArrow().to_pandas(), vectors_per_shard)
    slots = pa.table(regions[[*_REGION_KEYS, "count", "slot", "per_shard"]])
    sharded = quantized.join(
        F.broadcast(spark.createDataFrame(slots)), _REGION_KEYS
    ).select(
        *vectors.columns,
        F.expr("(slot + pmod(xxhash64(vec_id), count)) div per_shard AS shard"),
    )
    regions_by_dim = {
        int(dim): group.to_records(index=False)
        for dim, group in regions.groupby("dimension")
    }
    return sharded, RegionIndex(quantizer, regions_by_dim)
