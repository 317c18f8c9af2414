"""Exact per-key statistics, including modes and distinct counts, from mergeable value counts.

A value count (tally) records how often a value occurs for a given key and column. Every statistic
is derived from these counts with constant memory per key, whereas `mode` and `collect_set` would
hold all of a key's values. Counts from separate batches merge by addition, so batch, incremental
and streaming jobs share one definition. Keys known to be small are counted within their partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from encore.operators.partitioning import ROWS_PER_TASK, repartition_by_row_count

# Each statistic as an aggregate over distinct values and their counts `n`.
_STATISTIC_SQL = {
    "count": "coalesce(sum(IF({value} IS NULL, 0, n)), 0)",
    "nunique": "count({value})",
    "min": "min({value})",
    "max": "max({value})",
    "sum": "coalesce(sum({value} * n), 0)",
    "mean": "try_divide(sum({value} * n), sum(IF({value} IS NULL, 0, n)))",
    "mode": "min(IF({value} IS NULL, NULL, named_struct('rarity', -n, 'value', {value}))).value",
}


def weighted_statistic(name: str, value: str = "value") -> Column:
    """Aggregate distinct non-null values weighted by `n`. Mode ties resolve to the smallest value."""
    return F.expr(_STATISTIC_SQL[name].format(value=value))


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the counts `n`, grouping by all other columns."""
    group_cols = [name for name in tallies.columns if name != "n"]
    return tallies.groupBy(group_cols).agg(F.sum("n").alias("n"))


def make_value_counter() -> Callable:
    """Create a function that counts a column's values per key within a partition.

    The function is a closure, so executors do not need to import this module. It takes each row's
    key index (below `key_count`), value and optional weight, and returns a function that computes
    a named statistic for every key.
    """

    def count_values(key_indices, key_count, column, weights=None):
        distinct_values = column.unique().drop_null().sort()
        codes = pc.index_in(column, distinct_values).fill_null(-1).to_numpy()
        not_null = codes >= 0
        packed_pairs = (key_indices.astype(np.int64) << 32 | codes)[not_null]
        if weights is None:
            packed_pairs, n = np.unique(packed_pairs, return_counts=True)
        else:
            packed_pairs, inverse = np.unique(packed_pairs, return_inverse=True)
            n = np.bincount(inverse, weights[not_null]).astype(np.int64)
        pair_keys, codes = packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
        distinct_counts = np.bincount(pair_keys, minlength=key_count)
        offsets = np.cumsum(distinct_counts) - distinct_counts
        is_empty = distinct_counts == 0
        counts = np.bincount(pair_keys, n, key_count)

        def take_values(indices):
            return distinct_values.take(
                pc.take(codes, pa.array(indices, mask=is_empty))
            )

        def compute_sums():
            terms = distinct_values.to_numpy()[codes] * n
            totals = np.zeros(key_count, terms.dtype)
            np.add.at(totals, pair_keys, terms)
            return totals

        def compute_modes():
            max_counts = np.zeros(key_count, np.int64)
            mode_indices = np.full(key_count, len(n))
            np.maximum.at(max_counts, pair_keys, n)
            candidates = np.flatnonzero(n == max_counts[pair_keys])
            np.minimum.at(mode_indices, pair_keys[candidates], candidates)
            return take_values(mode_indices)

        statistics = {
            "count": lambda: counts,
            "nunique": lambda: distinct_counts,
            "min": lambda: take_values(offsets),
            "max": lambda: take_values(offsets + distinct_counts - 1),
            "sum": compute_sums,
            "mean": lambda: pa.array(
                compute_sums() / np.maximum(counts, 1), mask=is_empty
            ),
            "mode": compute_modes,
        }
        return lambda stat: statistics[stat]()

    return count_values


@dataclass(frozen=True)
class Summary:
    """Per-key statistics, specified as `{output column: (input column, statistic)}`."""

    key: str
    statistics: Mapping[str, tuple[str, str]]

    def only(self, names: Iterable[str]) -> Summary:
        """Return a summary that computes only the named output columns."""
        selected = set(names)
        return Summary(
            self.key, {k: v for k, v in self.statistics.items() if k in selected}
        )

    def without(self, names: Iterable[str]) -> Summary:
        return self.only(set(self.statistics).difference(names))

    def tally(self, rows: DataFrame) -> DataFrame:
        """Return value counts: the key, the input columns (at most one non-null) and a count `n`."""
        input_cols = list(
            dict.fromkeys(column for column, _ in self.statistics.values())
        )
        # GROUPING SETS would also work, but Spark would lose track of the input partitioning.
        exploded_df = rows.selectExpr(
            "*", f"explode(sequence(0, {len(input_cols) - 1})) AS _input"
        )
        masked_cols = [
            f"IF(_input = {i}, {name}, NULL) AS {name}"
            for i, name in enumerate(input_cols)
        ]
        return merge_tallies(exploded_df.selectExpr(self.key, *masked_cols, "1 AS n"))

    def finish(self, tallies: DataFrame) -> DataFrame:
        """Compute one row of statistics per key from merged value counts."""
        columns = [
            weighted_statistic(stat, col).alias(name)
            for name, (col, stat) in self.statistics.items()
        ]
        return tallies.groupBy(self.key).agg(*columns)

    def gathered(self, rows: DataFrame, partitioned: bool = False) -> DataFrame:
        """Compute the same statistics with `mapInArrow`, loading each partition into memory.

        Set `partitioned` to skip the shuffle when the rows are already partitioned by the key, as
        they are in `aggregate_by_key`.
        """
        key = self.key
        statistics = dict(self.statistics)
        count_values = make_value_counter()
        input_cols = dict.fromkeys(col for col, _ in statistics.values())
        dtypes = dict(rows.dtypes)
        schema = self(rows).schema
        arrow_schema = to_arrow_schema(schema)

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if partition_batches := list(batches):
                table = pa.Table.from_batches(partition_batches)
                keys = table[key].unique()
                key_indices = pc.index_in(table[key], keys).to_numpy()
                stat_fns = {
                    col: count_values(key_indices, len(keys), table[col])
                    for col in input_cols
                }
                columns = [
                    keys,
                    *(stat_fns[col](stat) for col, stat in statistics.values()),
                ]
                yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

        # Adding zero normalizes -0.0 to 0.0, matching Spark's groupBy.
        value_exprs = [
            f"{name} + 0 AS {name}" if dtypes[name] == "double" else name
            for name in input_cols
        ]
        partitioned_df = (
            rows
            if partitioned
            else repartition_by_row_count(rows, [key], rows.count(), ROWS_PER_TASK)
        )
        return partitioned_df.selectExpr(key, *value_exprs).mapInArrow(
            summarize_partition, schema
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.finish(self.tally(rows))
