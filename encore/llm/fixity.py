"""Audit a replica of a WARC archive against Merkle trees of the original.

Each file has its own tree. The leaves are record hashes, and each parent node hashes, in order, the
children that start within its offset range. Ranges are fixed, so the trees of two replicas stay
aligned however their records change. The audit compares roots and descends only into mismatched
nodes, so shuffle volume scales with the differences rather than the archive size. Levels are sorted
by file, so when few files differ, scans skip the nodes of most other files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.frames import stepwise
from encore.llm.warc import scan_warc
from encore.storage.locations import Location
from encore.storage.scratch import materialize
from encore.storage.store import Store

# Bytes covered by a node at each level above the leaves. The last level is the root.
RANGE_BYTES = (1 << 18, 1 << 24, 1 << 62)
MAX_BROADCAST_NODES = 100_000
# Maximum number of file names pushed down to the scans. Above this, only the joins filter nodes.
MAX_NAMED_FILES = 1_000

_NODE_KEYS = ["file", "offset"]


def _range_start(width: int) -> Column:
    return F.col("offset") - F.col("offset") % width


@dataclass(frozen=True)
class MerkleTrees:
    """An archive's persisted Merkle trees, with one table per level from the leaves to the roots.

    Each table has `file`, `offset` and `digest`. The first also has the other `scan_warc` columns.
    """

    levels: list[DataFrame]

    @classmethod
    def build(cls, archive: Location, folder: Location) -> MerkleTrees:
        """Hash every byte of the archive and commit the trees to `folder` for later audits."""

        def write_levels(path: str) -> None:
            nodes = scan_warc(archive)
            for level, width in enumerate(RANGE_BYTES):
                nodes.sortWithinPartitions(_NODE_KEYS).write.parquet(
                    f"{path}/level-{level}"
                )
                children = folder.spark.read.schema(nodes.schema).parquet(
                    f"{path}/level-{level}"
                )
                child = F.struct(
                    "offset", F.concat_ws(":", "offset", "digest").alias("entry")
                )
                content = F.concat_ws(
                    " ", F.lit(width), F.sort_array(F.collect_list(child)).entry
                )
                ranges = children.groupBy("file", _range_start(width).alias("offset"))
                nodes = ranges.agg(F.sha2(content, 256).alias("digest"))
            nodes.write.parquet(f"{path}/level-{len(RANGE_BYTES)}")

        Store(folder).commit({"archive": archive.path}, write=write_levels)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> MerkleTrees:
        commit_path = Store(folder).location()
        levels = range(len(RANGE_BYTES) + 1)
        return cls(
            [
                folder.spark.read.parquet(f"{commit_path}/level-{level}")
                for level in levels
            ]
        )

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("file", "digest")


def _file_pushdown_filter(nodes: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches at least the files in `nodes`."""
    files = [
        row.file for row in nodes.select("file").distinct().take(MAX_NAMED_FILES + 1)
    ]
    return F.col("file").isin(files) if len(files) <= MAX_NAMED_FILES else F.lit(True)


def find_suspect_records(
    trusted: MerkleTrees, replica: MerkleTrees
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted and replica records whose ancestor nodes all differ between the trees."""
    trusted_nodes = trusted.levels[-1]
    replica_nodes = replica.levels[-1]
    for level, width in reversed(list(enumerate(RANGE_BYTES))):
        digests_match = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
        compared = (
            trusted_nodes.union(replica_nodes)
            .groupBy(*_NODE_KEYS)
            .agg(digests_match.alias("agrees"))
        )
        mismatched = materialize(
            compared.filter("NOT agrees").selectExpr("file", "offset AS parent")
        )
        file_filter = _file_pushdown_filter(mismatched)
        if mismatched.count() <= MAX_BROADCAST_NODES:
            mismatched = F.broadcast(mismatched)
        trusted_nodes, replica_nodes = (
            trees.levels[level]
            .filter(file_filter)
            .withColumn("parent", _range_start(width))
            .join(mismatched, ["file", "parent"], "left_semi")
            .drop("parent")
            for trees in (trusted, replica)
        )
    return trusted_nodes, replica_nodes


def _find_unmatched_extents(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Return extents with no match at the same offset on the other side, tagged with `is_trusted`.

    `elsewhere` is the offset of the same bytes in the other side's file, or null if there is none.
    """
    combined = trusted.withColumn("is_trusted", F.lit(True)).union(
        replica.withColumn("is_trusted", F.lit(False))
    )
    offset_window = Window.partitionBy("file", "digest", "offset")
    unmatched = combined.withColumn("sides", F.count("*").over(offset_window)).filter(
        "sides = 1"
    )
    copy_number = F.row_number().over(
        Window.partitionBy("file", "digest", "is_trusted").orderBy("offset")
    )
    pair_window = Window.partitionBy("file", "digest", "copy")
    other_offset = F.when(
        F.count("*").over(pair_window) == 2,
        F.sum("offset").over(pair_window) - F.col("offset"),
    )
    return unmatched.withColumn("copy", copy_number).withColumn(
        "elsewhere", other_offset
    )


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per discrepancy between the replica and the trusted archive.

    The columns are `file`, `offset`, `length`, `status`, `record_id`, `url`, `expected_sha256`,
    `found_sha256` and `moved_to`. The status is one of:

        corrupt      the bytes at the record's offset are not a valid record
        altered      its offset holds a valid record with different content
        missing      it has no counterpart, as in a truncated or missing file
        moved        it is unchanged but starts at `moved_to`, so offset indexes cannot find it
        unexpected   the replica has a record or unparseable bytes that are not in the original

    A file with mismatched roots always produces a row. Identical archives, including empty ones,
    produce none.
    """
    with stepwise(trusted.roots.sparkSession) as persist_result:
        extent = F.struct("length", "digest", "record_id", "url")
        is_trusted = F.col("is_trusted")
        unmatched = _find_unmatched_extents(*find_suspect_records(trusted, replica))
        deduplicated = unmatched.filter(is_trusted | F.isnull("elsewhere"))
        by_offset = deduplicated.groupBy(
            *_NODE_KEYS, F.col("elsewhere").alias("moved_to")
        ).agg(
            F.max(F.when(is_trusted, extent)).alias("expected"),
            F.max(F.when(~is_trusted | F.isnotnull("elsewhere"), extent)).alias(
                "found"
            ),
        )
        status = (
            F.when(F.isnotnull("moved_to"), "moved")
            .when(F.isnull("expected"), "unexpected")
            .when(F.isnull("found"), "missing")
            .when(F.isnull("found.record_id"), "corrupt")
            .otherwise("altered")
        )
        metadata = F.coalesce("expected", "found")
        findings = by_offset.select(
            *_NODE_KEYS,
            metadata.length.alias("length"),
            status.alias("status"),
            metadata.record_id.alias("record_id"),
            metadata.url.alias("url"),
            F.col("expected.digest").alias("expected_sha256"),
            F.col("found.digest").alias("found_sha256"),
            "moved_to",
        )
        return persist_result(findings)
