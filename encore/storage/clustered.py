"""Parquet tables clustered by a key, supporting key lookups without a full scan.

Each table stores a zone map, `_ZONES`, next to its data files. It holds the row count and min/max
key of every zone (a contiguous block of rows), with at most `MAX_ZONES` zones plus one per file.
Tasks match any number of lookup keys against the zone map. Only files with a matching zone are
opened, and key range predicates let Parquet skip row groups and pages. Keys spread across all zones
still require a full scan, so a lookup reports its estimated cost before reading any stored rows.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.operators.partitioning import range_partition_by_row_count
from encore.storage.locations import Location

ZONE_MAP_NAME = "_ZONES"
PAGE_ROWS = 512
ROWS_PER_FILE = 2_000_000
MAX_ZONES = 1 << 16

# Maximum key ranges per table in one lookup, and the number of ranges per compiled filter.
MAX_RANGES = 1024
RANGES_PER_SCAN = 32


class LookupResult(NamedTuple):
    """The rows matching a key lookup, and the estimated number of rows scanned to find them."""

    rows: DataFrame
    cost: int


class _Zone(NamedTuple):
    low: Any
    high: Any
    file: str
    rows: int


class _ZoneMatch(NamedTuple):
    """A zone index, with the minimum and maximum lookup keys that fall within that zone."""

    zone: int
    low: Any
    high: Any


def write_clustered(
    rows: DataFrame, key: str, folder: Location, row_count: int = 0
) -> None:
    """Write the rows to a new folder, clustered by `key`, along with their zone map.

    The input is read twice, first to sample the keys. If `row_count` is given, it determines the
    partition count instead of Spark.
    """
    # Salt skewed keys with a hash of the string columns; doubles may differ when a task is retried.
    salt = F.hash(key, *(name for name, dtype in rows.dtypes if dtype == "string"))
    writer = (
        range_partition_by_row_count(rows, [key, salt], row_count)
        .sortWithinPartitions(key)
        .write
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )
    writer.parquet(folder.path)

    written_df = folder.spark.read.schema(rows.schema).parquet(folder.path)
    # Each row takes at least one bit, so the count can be skipped for a small table.
    is_small = 8 * folder.size() <= MAX_ZONES * PAGE_ROWS
    pages_per_zone = (
        1 if is_small else math.ceil(written_df.count() / (MAX_ZONES * PAGE_ROWS))
    )
    zone_index = F.expr(f"_metadata.row_index DIV {pages_per_zone * PAGE_ROWS}")
    rows_by_zone = written_df.filter(F.isnotnull(key)).groupBy(
        "_metadata.file_name", zone_index
    )
    zone_stats = rows_by_zone.agg(F.min(key), F.max(key), F.count("*")).collect()
    zone_map = sorted(
        _Zone(low, high, file, count) for file, _, low, high, count in zone_stats
    )
    (folder / ZONE_MAP_NAME).create_text(json.dumps(zone_map))


def _group_into_ranges(matches: Sequence[_ZoneMatch]) -> list[Sequence[_ZoneMatch]]:
    """Group zone matches into at most `MAX_RANGES` ranges, splitting at the largest gaps."""
    gaps = (
        (curr.zone - prev.zone, i)
        for i, (prev, curr) in enumerate(pairwise(matches), 1)
    )
    splits = sorted(i for gap, i in heapq.nlargest(MAX_RANGES - 1, gaps) if gap > 1)
    return [
        matches[start:end]
        for start, end in pairwise([0, *splits, len(matches)])
        if matches
    ]


@dataclass(frozen=True)
class ClusteredTables:
    """A union of tables written by `write_clustered`."""

    spark: SparkSession
    folders: Sequence[Location]
    key: str
    schema: StructType | str

    @cached_property
    def _zones(self) -> list[list[_Zone]]:
        zone_maps = (
            json.loads((folder / ZONE_MAP_NAME).read_text()) for folder in self.folders
        )
        return [[_Zone(*zone) for zone in zone_map] for zone_map in zone_maps]

    @property
    def row_count(self) -> int:
        """The number of rows with a non-null key, computed without opening any Parquet files."""
        return sum(zone.rows for zone_map in self._zones for zone in zone_map)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose key is in `keys`."""
        return self._scan(self.folders) if keys is None else self.look_up(keys).rows

    def look_up(self, keys: DataFrame) -> LookupResult:
        """Return the rows whose key is in `keys`, along with the estimated scan cost.

        `keys` is evaluated once immediately and again when the resulting rows are computed.
        """
        keys_df = keys.select(self.key).dropna()
        scans, cost = [self._scan([])], 0
        for folder, zone_map, matches in zip(
            self.folders, self._zones, self._hits(keys_df)
        ):
            ranges = _group_into_ranges(matches)
            cost += sum(
                zone.rows
                for span in ranges
                for zone in zone_map[span[0].zone : span[-1].zone + 1]
            )
            for start in range(0, len(ranges), RANGES_PER_SCAN):
                scan_ranges = ranges[start : start + RANGES_PER_SCAN]
                files = sorted(
                    {
                        zone_map[match.zone].file
                        for span in scan_ranges
                        for match in span
                    }
                )
                predicates = (
                    F.col(self.key).between(span[0].low, span[-1].high)
                    for span in scan_ranges
                )
                scan_df = self._scan([folder / name for name in files])
                scans.append(scan_df.filter(reduce(or_, predicates)))
        candidates_df = reduce(lambda acc, df: acc.union(df), scans)
        # Use an inner join, because Spark would repeat a semi join for every scan in the union.
        return LookupResult(
            candidates_df.join(keys_df.distinct(), self.key).select(
                candidates_df.columns
            ),
            cost,
        )

    def _scan(self, paths: Sequence[Location]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(str, paths))

    def _hits(self, keys_df: DataFrame) -> list[list[_ZoneMatch]]:
        """Return the zones of each table that may contain a lookup key.

        Only the minimum and maximum lookup keys per zone are collected to the driver.
        """
        zone_bounds = [
            [(zone.low, zone.high) for zone in zone_map] for zone_map in self._zones
        ]
        broadcast_bounds = self.spark.sparkContext.broadcast(zone_bounds)

        def match_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bound_arrays = [
                np.array(bounds, object).reshape(-1, 2).T
                for bounds in broadcast_bounds.value
            ]
            for batch in batches:
                keys = batch[0].unique().sort()
                sorted_keys = keys.to_numpy(zero_copy_only=False)
                for table_index, (lows, highs) in enumerate(bound_arrays):
                    starts = sorted_keys.searchsorted(lows)
                    ends = sorted_keys.searchsorted(highs, "right")
                    zone_indices = np.flatnonzero(starts < ends)
                    key_bounds = keys.take(starts[zone_indices]), keys.take(
                        ends[zone_indices] - 1
                    )
                    names = ["table", "zone", "low", "high"]
                    yield pa.record_batch(
                        [
                            np.full(len(zone_indices), table_index),
                            zone_indices,
                            *key_bounds,
                        ],
                        names,
                    )

        key_type = keys_df.dtypes[0][1]
        matches_by_table = [[] for _ in zone_bounds]
        matches_df = keys_df.mapInArrow(
            match_zones, f"table bigint, zone bigint, low {key_type}, high {key_type}"
        )
        merged_matches = (
            matches_df.groupBy("table", "zone")
            .agg(F.min("low"), F.max("high"))
            .collect()
        )
        broadcast_bounds.destroy()
        for table_index, *match_fields in sorted(merged_matches):
            matches_by_table[table_index].append(_ZoneMatch(*match_fields))
        return matches_by_table
