"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

The groups match those from an all-pairs comparison within each bucket, but buckets are never
expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket member is compared with the bucket's hub, the member with the most collisions across
   all bands. This connects a cluster of near duplicates in linear time.
3. A bucket is revisited only if its non-hub members still span several components. It is split
   into tiles of bounded size, each of which returns a spanning forest of its matches.
4. Pages built from the same template can produce oversized buckets without being near duplicates.
   Prefix filtering re-buckets them by their rarest shingles, at least one of which any matching
   pair must share, and they are compared with each other only within those new buckets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from encore.llm.batches import (
    Batches,
    list_array,
    map_batches,
    counts_to_offsets,
    run_boundaries,
    slice_by_bytes,
    rebatch_by_key,
)
from encore.llm.components import connected_components, relabel
from encore.llm.frames import (
    document_key,
    join_large_details,
    unique_column_name,
    stepwise,
)
from encore.llm.minhash import MinHashConfig, band_buckets, shingle_sets
from encore.operators.partitioning import skew_join
from encore.storage.scratch import materialize

# A tile is a pair of blocks. Each block holds about this many shingles, including a per-node
# overhead for the node's row in the overlap matrix.
BLOCK_SHINGLES = 1 << 19
NODE_SHINGLES = 1 << 9
SHINGLES_PER_PRODUCT = 1 << 10
# Sentinel `side` value for nodes that are compared with each other in other buckets.
SETTLED = b""

_SKETCH_SCHEMA = (
    "key binary, doc_id bigint, n_shingles bigint, node binary, buckets array<bigint>"
)


def _sketch_batches(batches: Batches, minhash: MinHashConfig) -> Batches:
    for batch in batches:
        for rows in slice_by_bytes(batch, batch["text"]):
            sets = shingle_sets(rows["text"], minhash.shingle_words)
            buckets = band_buckets(sets, minhash).ravel()
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "doc_id": rows["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "node": [xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": list_array(
                        np.arange(len(sets) + 1) * minhash.bands, buckets
                    ),
                }
            )


def _shingle_batches(batches: Batches, minhash: MinHashConfig) -> Batches:
    for batch in batches:
        for rows in slice_by_bytes(batch, batch["text"]):
            sets = shingle_sets(rows["text"], minhash.shingle_words)
            shingles = list_array(
                counts_to_offsets(list(map(len, sets))), np.concatenate(sets)
            )
            yield pa.record_batch({"node": rows["node"], "shingles": shingles})


def _intersection_sizes(sets: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only off-diagonal entries are valid, because shingles unique to one set are skipped.
    """
    shingles = sets.flatten().to_numpy()
    order = shingles.argsort()
    doc_freqs = np.diff(run_boundaries(shingles[order]))
    set_ids = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(doc_freqs), SHINGLES_PER_PRODUCT):
        counts = doc_freqs[start : start + SHINGLES_PER_PRODUCT]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        rows = set_ids[offsets[start] : offsets[start + len(counts)]]
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _link_tiles(batches: Batches, minhash: MinHashConfig) -> Batches:
    """For each tile, yield enough edges to connect all components that have matching sets."""
    for tile in rebatch_by_key(batches, "tile"):
        sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(tile["shingles"], sizes)
        components = tile["component"].to_pylist()
        unvisited, edges = np.ones(len(tile), bool), set()
        for root in sorted(range(len(tile)), key=components.__getitem__):
            queue = [root] if unvisited[root] else []
            unvisited[root] = False
            for node in queue:
                is_match = unvisited & minhash.links(overlaps[node], sizes[node], sizes)
                unvisited &= ~is_match
                queue += np.flatnonzero(is_match).tolist()
                if components[node] != components[root]:
                    edges.add((components[node], components[root]))
        if edges:
            yield pa.record_batch(list(map(list, zip(*edges))), names=["node", "other"])


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `n_shingles` and `hub` for buckets with more than one node."""
    exploded = nodes.select(F.explode("buckets").alias("bucket"), "node", "n_shingles")
    counts = materialize(exploded.groupBy("bucket").count().filter("count > 1"))
    collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = materialize(
        skew_join(exploded, counts, "bucket").withColumn("meetings", collisions)
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node")).node.alias("hub")
    )
    return skew_join(members.drop("count", "meetings"), materialize(hubs), "bucket")


def _hub_links(
    spokes: DataFrame, shingles_df: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    pairs = materialize(spokes.select("node", F.col("hub").alias("other")).distinct())
    hubs = shingles_df.toDF("other", "other_shingles")
    candidates = join_large_details(
        pairs, hubs, "other", 8 * F.size("other_shingles").cast("bigint")
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
    is_match = minhash.links(
        overlap, F.size("shingles").cast("bigint"), F.size("other_shingles")
    )
    return candidates.join(shingles_df, "node").filter(is_match)


def _load() -> Column:
    return F.sum(F.col("n_shingles") + NODE_SHINGLES).alias("load")


def _rare_shingle_buckets(nodes: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Re-bucket nodes by their rarest shingles using prefix filtering.

    Matching nodes from different components share a bucket in which their `side` values differ.

    The overlap of two sets is bounded by the rank (`reach`) of their rarest shared shingle in each
    set, ordered most frequent first. For a match, `reach` must be at least the threshold fraction
    of the larger set. In the smaller set, it must be high enough to match a set of equal size
    (`leads`). Two nodes need no comparison in a bucket where neither has `leads` set. Template
    shingles are the most frequent, so they produce no buckets.
    """
    exploded = nodes.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS bucket",
    )
    doc_freqs = materialize(exploded.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    max_overlap = F.col("reach")
    size = F.col("n_shingles")
    members = materialize(
        skew_join(exploded, doc_freqs, "bucket")
        .withColumn("reach", F.row_number().over(frequency_window).cast("bigint"))
        .filter(minhash.links(max_overlap, size, max_overlap))
        .withColumn("leads", minhash.links(max_overlap, size, size))
        .withColumn("party", F.xxhash64("bucket", "component"))
    )
    prefix_index = materialize(
        members.filter("leads").select("party", "leads").distinct()
    )
    flagged = skew_join(members.drop("leads"), prefix_index, "party", "left")
    side = F.when(F.col("leads"), F.col("component")).otherwise(SETTLED).alias("side")
    return flagged.select("bucket", "node", "n_shingles", "component", side)


def _with_sides(
    spokes: DataFrame,
    shingles_df: DataFrame,
    minhash: MinHashConfig,
    block_shingles: int,
) -> DataFrame:
    """Add a `side` column that groups bucket members needing no comparison with each other.

    `side` defaults to the component. A bucket is oversized if it holds more than one block,
    excluding its largest component. All components in oversized buckets are assigned the same side
    and are compared with each other in separate rare-shingle buckets.
    """
    loads = spokes.groupBy("bucket", "component").agg(_load())
    residual_loads = loads.groupBy("bucket").agg(
        (F.sum("load") - F.max("load")).alias("rest")
    )
    oversized_buckets = materialize(
        residual_loads.filter(F.col("rest") > block_shingles)
    )
    if oversized_buckets.isEmpty():
        return spokes.withColumn("side", F.col("component"))
    components = (
        skew_join(spokes, oversized_buckets, "bucket").select("component").distinct()
    )
    components_to_rebucket = materialize(components.withColumn("side", F.lit(SETTLED)))
    flagged = materialize(
        skew_join(spokes, components_to_rebucket, "component", "left")
    )
    nodes = flagged.filter(F.isnotnull("side")).select("node", "component").distinct()
    rebucketed = _rare_shingle_buckets(
        materialize(nodes.join(shingles_df, "node")), minhash
    )
    spokes_with_side = flagged.withColumn("side", F.coalesce("side", "component"))
    return materialize(spokes_with_side.select(rebucketed.columns).union(rebucketed))


def _open_tiles(spokes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles so that any two bucket members with different `side` values share one.

    Returns `node`, `component` and `tiles`. A bucket's largest side gets dedicated blocks, which
    need no comparison with each other.
    """
    side_stats = spokes.groupBy("bucket", "side").agg(
        _load(), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    bucket_stats = side_stats.groupBy("bucket").agg(
        F.bit_xor("roster").alias("roster"),
        F.max(F.struct("load", "side")).side.alias("largest"),
        F.ceil(F.max("load") / block_shingles).alias("major"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("minor"),
    )
    # Deduplicate buckets by membership, since the same nodes often collide in many bands.
    by_membership = bucket_stats.filter("minor > 0").groupBy(
        "roster", "largest", "major", "minor"
    )
    unresolved_buckets = materialize(by_membership.agg(F.min("bucket").alias("bucket")))

    n_major = F.col("major")
    n_minor = F.col("minor")
    node_hash = F.xxhash64("node")
    in_largest = F.col("side") == F.col("largest")
    block = F.when(in_largest, n_minor + F.pmod(node_hash, n_major)).otherwise(
        F.pmod(node_hash, n_minor)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_minor).otherwise(n_minor + n_major) - 1
    )
    tiles = F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.xxhash64(
            "bucket", F.least(block, other), F.greatest(block, other)
        ),
    )
    members = skew_join(spokes, unresolved_buckets, "bucket")
    return members.select("node", "component", tiles.alias("tiles"))


def _build_duplicate_groups(
    documents: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` and `keeper` for each row.

    `keeper` is the key of the group's canonical document.
    """
    texts = documents.select(
        document_key().alias("key"), F.col("doc_id").cast("bigint"), "text"
    )
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, minhash=minhash), _SKETCH_SCHEMA)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("node", "n_shingles")
        .agg(F.min(sort_key).alias("first"), F.first("buckets").alias("buckets"))
    )
    members = materialize(_bucket_members(nodes))

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "first.key", "node"
    )
    node_texts = texts.join(candidates.hint("shuffle_hash"), "key").dropDuplicates(
        ["key"]
    )
    shingle_fn = partial(_shingle_batches, minhash=minhash)
    shingles_df = materialize(
        map_batches(
            node_texts.select("node", "text"),
            shingle_fn,
            "node binary, shingles array<bigint>",
        )
    )

    spokes = members.filter("node != hub").withColumn("component", F.col("node"))
    hub_components = connected_components(_hub_links(spokes, shingles_df, minhash))
    labelled_spokes = materialize(relabel(spokes.drop("hub"), hub_components, heavy={}))
    spokes_with_side = _with_sides(
        labelled_spokes, shingles_df, minhash, block_shingles
    )
    node_tiles = _open_tiles(spokes_with_side, block_shingles)
    tiles = node_tiles.join(shingles_df, "node").selectExpr(
        "explode(tiles) AS tile", "component", "shingles"
    )
    tile_components = connected_components(
        map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile"),
            partial(_link_tiles, minhash=minhash),
            "node binary, other binary",
        )
    )

    singletons = nodes.select("node", "first", F.col("node").alias("component"))
    labels = materialize(
        relabel(
            materialize(relabel(singletons, hub_components, heavy={})), tile_components
        )
    )
    canonical_docs = labels.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_node = skew_join(
        labels.drop("first"), materialize(canonical_docs), "component"
    )
    canonical = F.coalesce("first", sort_key)
    return skew_join(
        sketches.drop("buckets"), canonical_by_node, "node", "left"
    ).select(
        "key",
        "doc_id",
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        canonical.key.alias("keeper"),
    )


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    Two documents match if the Jaccard similarity of their full shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. `block_shingles` bounds memory use per task and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Each row is grouped by
    its own text, so rows that share an id may end up in different groups, and duplicate rows get
    the same result. Rows with a null id are matched normally, but `component_id` is null only if
    every id in the group is null. Very long texts are shingled in full, using about 20 times their
    size in memory. Empty input gives empty output; other columns are ignored.
    """
    with stepwise(documents.sparkSession) as save_result:
        groups = save_result(
            _build_duplicate_groups(documents, minhash, block_shingles).drop(
                "key", "keeper"
            )
        )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept. If several rows share that id, only one of them is kept.
    """
    key = unique_column_name(documents, "key")
    with stepwise(documents.sparkSession) as save_result:
        groups = _build_duplicate_groups(documents, minhash, BLOCK_SHINGLES)
        canonical_keys = save_result(
            groups.filter("key = keeper").select(F.col("key").alias(key))
        )
    keyed_df = documents.withColumn(key, document_key())
    window = Window.partitionBy(key).orderBy(F.xxhash64(F.struct("*").cast("string")))
    rank_col = unique_column_name(keyed_df, "place")
    ranked_df = keyed_df.join(canonical_keys, key, "left_semi").withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(key, rank_col)
