"""Test helpers for building input tables and comparing results."""

import math
from collections import namedtuple
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from encore.operators.columns import create_small_table
from encore.queries.sql import render_statement
from encore.sources.schemas import SOURCES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}
SPARK_TYPES = {"varchar": "string", "integer": "int"}


def make_source_table(name, records) -> pa.Table:
    """Build a raw source table from partial row dicts. `row_id` defaults to list order."""
    columns = {"row_id": "bigint", **SOURCES[name].columns}
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records_with_ids = [
        {"row_id": row_id, **record} for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(records_with_ids, schema)


def raw(spark, name, records):
    return spark.createDataFrame(make_source_table(name, records))


def write_sources(folder: Path, **records) -> str:
    """Write all sources as Parquet, using empty tables for any that are omitted."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCES:
        pq.write_table(
            make_source_table(name, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def table(spark, schema, *rows):
    return create_small_table(spark, rows, schema)


def rows_of(frame, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return in_order(frame.select(*columns or ["*"]).collect())


def in_order(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_close(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_sql_relation(name, data_dir):
    connection = duckdb.connect()
    for source in SOURCES:
        connection.execute(
            f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'"
        )
    return connection.sql(render_statement(name))


def fetch_sql_rows(name, data_dir) -> list[tuple]:
    """Run the named SQL statement in DuckDB and return its rows as named tuples."""
    relation = _get_sql_relation(name, data_dir)
    return list(map(namedtuple(name, relation.columns)._make, relation.fetchall()))


def assert_matches_sql(frame, name, data_dir):
    """Assert that the DataFrame's schema and rows match the result of the named SQL statement."""
    expected = _get_sql_relation(name, data_dir)
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert frame.dtypes == list(
        zip(expected.columns, types)
    ), f"{frame.dtypes} != {types}"
    assert_close(frame.collect(), expected.fetchall())


def count_scanned_rows(frame) -> int:
    """Execute the DataFrame and count the rows output by its scans. AQE must be disabled."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    )
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def count_shuffled_rows(frame) -> int:
    """Execute the DataFrame and count the shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    frame.collect()
    return sum_shuffle_records(frame._jdf.queryExecution().executedPlan())


def pairwise_auc(scores, labels):
    """Compute AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((diffs > 0).mean() + (diffs == 0).mean() / 2) if diffs.size else None
