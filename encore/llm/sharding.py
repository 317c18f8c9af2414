"""Sharded corpus storage, with resharding that minimizes data movement.

A shard is a list of Parquet files with rows sorted by text hash. A block is a hash range within a
shard, so it spans few files and co-locates identical texts.

Resharding computes block sizes and solves a minimum-cost flow from current shard sizes to target
capacities. Large blocks follow that flow where capacity allows. The flow is then solved again for
the remaining blocks and capacity, and those blocks are assigned accordingly. Only files containing
a moved block are rewritten. Files are immutable and never deleted: a new manifest lists both the
unchanged and the rewritten files.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.errors import InputError
from encore.llm.flow import Cost, Site, min_cost_transfers
from encore.llm.frames import unique_column_name, with_struct_fields
from encore.storage.locations import Location
from encore.storage.scratch import releasing_shuffles
from encore.storage.store import Store

# Approximate number of blocks to plan over, regardless of corpus size.
PLANNED_BLOCKS = 1 << 15
# A large block exceeds both this multiple of the average size and this share of the smallest shard.
LARGE_BLOCK_FACTOR = 4
LARGE_BLOCK_SHARE = 1 / 256
# Blocks that fit in no shard (e.g. when one text dominates the corpus) are split by document ID.
PIECES = 1 << 10
WHOLE_BLOCK = -1
MAX_BROADCAST_ROWS = 1 << 19

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "shard": pa.int32(), "first_slot": pa.int64()}
)
_MOVES_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "block", "piece", "target"), pa.int32())
)


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


class Block(NamedTuple):
    shard: int
    block: int
    piece: int
    size: int


class MovePlan(NamedTuple):
    """The target shard for each moved block, and the blocks that did not fit in any shard."""

    moves: dict[Block, int]
    unfitted: list[Block]


class ReshardingResult(NamedTuple):
    """Bytes moved per (source, target) shard pair, and counts of rewritten and unchanged files."""

    transfers: dict[tuple[int, int], int]
    rewritten_files: int
    untouched_files: int


def _assign_blocks(
    blocks: Sequence[Block], quotas: dict[int, int]
) -> Iterator[tuple[Block, int]]:
    """Assign one shard's blocks to target shards, matching each quota as closely as possible.

    Large blocks, then the shard's leading blocks, stay in place to limit file rewrites. The rest
    go largest first to the target with the most remaining quota, so the smallest balance the load.
    """
    source = blocks[0].shard
    threshold = max(quotas.values()) / 16
    pending = sorted(
        blocks, key=lambda block: (-max(block.size, threshold), block), reverse=True
    )
    while pending and pending[-1].size <= quotas.get(source, 0):
        quotas[source] -= pending.pop().size
    for block in sorted(pending, key=lambda block: (-block.size, block)):
        target = max(quotas, key=quotas.get)
        quotas[target] -= block.size
        if target != source:
            yield block, target


def _compute_transfers(
    blocks: Sequence[Block],
    capacities: Mapping[int, int],
    cost: Cost | None,
    site: Site | None,
) -> dict[int, Counter]:
    """Run `min_cost_transfers` on per-shard byte totals. With no `cost`, shards share one site."""
    sizes = Counter()
    for block in sorted(blocks):
        sizes[block.shard] += block.size
    if cost is None:
        return min_cost_transfers(
            sizes, capacities, lambda source, target: 1, lambda shard: None
        )
    return min_cost_transfers(sizes, capacities, cost, site or (lambda shard: shard))


def plan_moves(
    blocks: Sequence[Block],
    capacities: Mapping[int, int],
    cost: Cost | None,
    bulky: float,
    site: Site | None = None,
) -> MovePlan:
    """Assign large blocks (over `bulky` bytes) in descending size order, then the remaining ones.

    A large block stays in its current shard if it fits. Otherwise it moves to a shard with enough
    capacity, preferring one where it displaces no other large block, then the highest planned flow
    from its source shard, then the most spare capacity. If it fits nowhere, it goes to the shard
    with the most remaining capacity.
    """
    free_bytes = dict(capacities)
    small_blocks = defaultdict(list)
    plan = MovePlan({}, [])
    pending_bytes = Counter()
    pending_large_bytes = Counter()
    large_blocks = []
    for block in sorted(blocks, key=lambda block: (-block.size, block)):
        pending_bytes[block.shard] += block.size
        pending_large_bytes[block.shard] += block.size if block.size > bulky else 0
        (large_blocks if block.size > bulky else small_blocks[block.shard]).append(
            block
        )
    flows = _compute_transfers(blocks, capacities, cost, site) if large_blocks else {}

    def score_target(block: Block, shard: int) -> tuple:
        if free_bytes[shard] < block.size:
            return False, free_bytes[shard]
        no_eviction = free_bytes[shard] - pending_large_bytes[shard] >= block.size
        flow = min(flows[block.shard][shard], block.size)
        return (
            True,
            shard == block.shard,
            no_eviction,
            flow,
            free_bytes[shard] - pending_bytes[shard],
        )

    for block in large_blocks:
        target = max(free_bytes, key=partial(score_target, block))
        if free_bytes[target] < block.size:
            plan.unfitted.append(block)
        if target != block.shard:
            plan.moves[block] = target
        free_bytes[target] = max(free_bytes[target] - block.size, 0)
        flows[block.shard] -= Counter({target: block.size})
        pending_bytes[block.shard] -= block.size
        pending_large_bytes[block.shard] -= block.size

    remaining = [
        block for shard_blocks in small_blocks.values() for block in shard_blocks
    ]
    for shard, quotas in _compute_transfers(remaining, free_bytes, cost, site).items():
        plan.moves.update(_assign_blocks(small_blocks[shard], quotas))
    return plan


class ShardedCorpus:
    """Documents (`doc_id`, `text`, and any other columns) stored in numbered shards under a folder.

    A document's size is its text's UTF-8 byte length plus one, so null and empty texts have size 1.
    All rows are preserved, including null or duplicate IDs, and texts are never split. Empty input
    produces a corpus with no files. An interrupted job leaves the previous layout intact.
    """

    def __init__(self, folder: Location) -> None:
        self.spark = folder.spark
        self._data = folder / "data"
        self._manifests = Store(folder / "manifest")

    def write(self, documents: DataFrame, shard: Column) -> None:
        """Write documents partitioned by the `shard` expression; null values go to shard 0."""
        rows = documents.select(
            F.coalesce(shard.cast("int"), F.lit(0)).alias("shard"),
            F.shiftrightunsigned(F.xxhash64("text"), 32).alias("text_hash"),
            F.pmod(F.hash("doc_id"), F.lit(PIECES)).alias("piece"),
            (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size"),
            F.struct("*").alias("document"),
        )
        files = self._write_files(
            rows.repartitionByRange("shard", "text_hash", "piece")
        )
        self._manifests.commit(
            {"schema": rows.drop("shard").schema.jsonValue(), "files": files}
        )

    def files(self) -> list[ShardFile]:
        """Return the files in the current manifest, in slot order within each shard."""
        return [ShardFile(*entry) for entry in self._manifests.note()["files"]]

    def read(self) -> DataFrame:
        """Read the documents, adding or overwriting the `size`, `shard` and `slot` columns.

        `slot` is the zero-based row index within a shard, in file order, and requires no shuffle.
        Within a file, rows are sorted by text hash, ID hash and then ID; ties have no defined order.
        """
        rows = self._scan(self.files())
        metadata_col = unique_column_name(rows.select("document.*"), "place")
        unpacked = rows.select(
            "document.*", F.struct("size", "shard", "slot").alias(metadata_col)
        )
        return with_struct_fields(unpacked, F.col(metadata_col)).drop(metadata_col)

    def even_capacities(self, num_shards: int) -> dict[int, int]:
        """Return capacities that distribute the corpus evenly over shards 0 to `num_shards` - 1."""
        if num_shards < 1:
            raise InputError("there must be at least one shard")
        return dict.fromkeys(
            range(num_shards), -(-sum(file.size for file in self.files()) // num_shards)
        )

    def reshard(
        self,
        capacities: Mapping[int, int],
        cost: Cost | None = None,
        num_blocks: int = PLANNED_BLOCKS,
        site: Site | None = None,
    ) -> ReshardingResult:
        """Rebalance the corpus to the given shard capacities in bytes, draining unlisted shards.

        Minimizes bytes moved, unless `cost` gives an integer per-byte transfer cost between shards.
        For thousands of shards, use `site` to map each shard to its rack or zone, and `cost` to
        give the transfer cost between and within sites.

        Blocks move as a unit, so a shard may exceed its capacity by part of a block; increase
        `num_blocks` for finer granularity. Identical texts in a shard share one block. Regardless
        of their count, they stay co-located if any shard can hold them, and are otherwise split by
        document ID.
        """
        if not capacities:
            raise InputError("there must be at least one shard")
        files = self.files()
        blocks_per_shard = max(
            num_blocks // max(len({file.shard for file in files}), 1), 1
        )
        min_capacity = min(filter(None, capacities.values()), default=0)
        avg_block_size = sum(file.size for file in files) / num_blocks
        size_threshold = max(
            LARGE_BLOCK_FACTOR * avg_block_size, LARGE_BLOCK_SHARE * min_capacity
        )
        block_key, blocks = self._measure_blocks(files, blocks_per_shard, to_cut=[])
        plan = plan_moves(blocks, capacities, cost, size_threshold, site)
        if plan.unfitted:
            block_key, blocks = self._measure_blocks(
                files, blocks_per_shard, plan.unfitted
            )
            plan = plan_moves(blocks, capacities, cost, size_threshold, site)
        moves, transfers = plan.moves, Counter()
        for block, target in moves.items():
            transfers[block.shard, target] += block.size
        if not moves:
            return ReshardingResult({}, 0, len(files))

        targets = self._lookup(
            [(*block[:3], target) for block, target in moves.items()], _MOVES_SCHEMA
        )

        def join_targets(input_files: Sequence[ShardFile], how: str) -> DataFrame:
            rows = self._scan(input_files).withColumn("address", block_key)
            keyed = targets.select(
                F.struct("shard", "block", "piece").alias("address"), "target"
            )
            return rows.join(keyed, "address", how)

        affected_paths = {
            row.path
            for row in join_targets(files, "inner").select("path").distinct().collect()
        }
        untouched_files = [file for file in files if file.path not in affected_paths]
        rows = join_targets(
            [file for file in files if file.path in affected_paths], "left"
        )
        resharded = rows.select(
            F.coalesce("target", "shard").alias("shard"), *self._schema().names
        )
        manifest_files = untouched_files + self._write_files(resharded)
        self._manifests.commit(
            {"schema": self._schema().jsonValue(), "files": manifest_files}
        )
        return ReshardingResult(
            dict(transfers), len(affected_paths), len(untouched_files)
        )

    def _measure_blocks(
        self, files: Sequence[ShardFile], blocks_per_shard: int, to_cut: Sequence[Block]
    ) -> tuple[Column, list[Block]]:
        """Return the block key expression and blocks with sizes, splitting those in `to_cut`."""
        block_id = F.shiftright(F.col("text_hash") * blocks_per_shard, 32).cast("int")
        split_ids = [block.shard * blocks_per_shard + block.block for block in to_cut]
        is_split = (F.col("shard").cast("bigint") * blocks_per_shard + block_id).isin(
            split_ids
        )
        piece = F.when(is_split, F.col("piece")).otherwise(WHOLE_BLOCK)
        key_cols = [F.col("shard"), block_id.alias("block"), piece.alias("piece")]
        sizes = self._scan(files).groupBy(*key_cols).sum("size").collect()
        return F.struct(*key_cols), [Block(*row) for row in sizes]

    def _schema(self) -> StructType:
        return StructType.fromJson(self._manifests.note()["schema"])

    def _lookup(self, rows: Sequence[tuple], schema: pa.Schema) -> DataFrame:
        records = [dict(zip(schema.names, row)) for row in rows]
        table = self.spark.createDataFrame(pa.Table.from_pylist(records, schema))
        return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        file_offsets, row_counts = [], Counter()
        for file in files:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        stored = self.spark.read.schema(self._schema()).parquet(
            *(unquote(f.path) for f in files)
        )
        rows = stored.selectExpr(
            "*", "_metadata.file_path AS path", "_metadata.row_index AS slot"
        )
        joined = rows.join(self._lookup(file_offsets, _FILES_SCHEMA), "path")
        return joined.withColumn("slot", F.col("slot") + F.col("first_slot"))

    def _write_files(self, rows: DataFrame) -> list[ShardFile]:
        folder = (self._data / uuid4().hex).path
        ordered = rows.sortWithinPartitions(
            "shard", "text_hash", "piece", "document.doc_id"
        )
        with releasing_shuffles(self.spark):
            ordered.write.partitionBy("shard").parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder)
        files = written.groupBy("shard", "_metadata.file_path").agg(
            F.count("*"), F.sum("size")
        )
        return sorted(ShardFile(*row) for row in files.collect())
