"""Tests that source statistics are collected once and reused by every step that sizes its tasks."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from encore.features import table
from encore.features.records import Records
from encore.operators import partitioning
from tests.support import write_sources


def test_feature_table_collects_stats_in_one_pass_per_source(
    spark, awkward, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    scan_counts = Counter()

    def track_scans(action):
        def wrapper(df):
            scan_counts.update(Path(file).stem for file in df.inputFiles())
            return action(df)

        return wrapper

    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, track_scans(getattr(dataframe_cls, name))
        )
    table.candidate_features(Records.open(spark, awkward))
    assert [scan_counts[name] for name in ("accounts", "subscriptions", "tickets")] == [
        1,
        1,
        1,
    ]


def test_key_stats_report_hot_keys_and_total_row_count(
    spark, large_lookups, monkeypatch
):
    key_expr = "IF(id < 2000, 'desk', IF(id < 3000, 'agency', IF(id < 4000, string(id), NULL))) AS key"
    df = spark.range(7000, numPartitions=4).selectExpr(key_expr)
    for max_keys, expected_counts in (
        (5, {"desk": 2000, "agency": 1000}),
        (1, {"desk": 2000}),
    ):
        monkeypatch.setattr(partitioning, "MAX_HEAVY_KEYS", max_keys)
        hot_keys, row_count = partitioning.collect_key_stats(df, F.col("key"))
        assert row_count == 7000 and hot_keys == pytest.approx(expected_counts, rel=0.1)
        assert list(hot_keys) == list(partitioning.find_hot_keys(df, "key"))


def test_row_count_includes_missing_and_duplicate_ids_and_handles_empty_source(
    spark, tmp_path
):
    records = [
        {"row_id": 1, "account_id": account_id}
        for account_id in (None, "", "NA", "a", "a")
    ]
    tables = Records.open(
        spark, write_sources(tmp_path, accounts=records, tickets=records[:3])
    )
    assert tables.patron_rows == 8
    assert (
        tables.heavy_accounts("tickets") == tables.heavy_accounts("subscriptions") == {}
    )
