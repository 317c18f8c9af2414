"""Tests for data skew from a single hot key when lookup tables are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators import partitioning
from encore.operators.encoding import label_encode
from encore.operators.keyed import union_distinct_keys
from encore.queries.places import address_indicators
from encore.sources.exports import parse_files
from tests.support import assert_matches_sql, rows_of, write_sources

pytestmark = pytest.mark.usefixtures("large_lookups")


def count_key_rows_by_partition(df, column, value) -> list[int]:
    rows = df.select(column, F.spark_partition_id()).collect()
    return list(
        Counter(partition_id for key, partition_id in rows if key == value).values()
    )


def test_large_export_is_parsed_in_its_input_partitions(spark):
    lines_df = spark.range(3000, numPartitions=6).selectExpr(
        "id AS row_id",
        "IF(id < 2000, 'huge', string(id DIV 10)) AS file_name",
        "binary(IF(id = 0 OR id >= 2000 AND id % 10 = 0, 'account.id', string(id))) AS raw_line",
    )
    parsed_df = parse_files(lines_df)
    expected_ids = [i for i in range(1, 3000) if i < 2000 or i % 10]
    assert sorted(rows_of(parsed_df, "row_id", "account_id")) == [
        (i, str(i)) for i in expected_ids
    ]
    assert sorted(count_key_rows_by_partition(parsed_df, "file_name", "huge")) == [
        499,
        500,
        500,
        500,
    ]


def test_address_indicators_spread_hot_keys_across_partitions(spark, tmp_path):
    accounts = [
        {
            "account_id": f"a{i}",
            "shipping_city": "Capital" if i % 3 else f"Town {i % 30}",
        }
        for i in range(3000)
    ]
    data_dir = write_sources(tmp_path, accounts=accounts)
    indicators_df = address_indicators(spark, data_dir)
    assert_matches_sql(indicators_df, "address_indicators", data_dir)
    for indicator, account_count in (("city_Capital", 2000), ("zip_other", 3000)):
        rows_per_partition = count_key_rows_by_partition(
            indicators_df, "indicator", indicator
        )
        assert (
            sum(rows_per_partition) == account_count
            and max(rows_per_partition) < account_count / 4
        )


def test_label_encode_keeps_hot_key_spread_across_partitions(spark):
    df = spark.range(3000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'Zoe', 'Anna') AS who"
    )
    assert (
        count_key_rows_by_partition(label_encode(df, ["who"]), "who_enc", 1)
        == [500] * 4
    )


def test_union_distinct_keys_deduplicates_hot_key(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 1000)
    tickets_df = spark.range(3000, numPartitions=4).selectExpr(
        "IF(id < 2, string(id), 'desk') AS key"
    )
    accounts_df = spark.range(3).selectExpr("string(nullif(id, 0)) AS key")
    actual = rows_of(
        union_distinct_keys({"tickets": tickets_df, "accounts": accounts_df}, "key")
    )
    assert actual == [("0", 1, 0), ("1", 1, 1), ("2", 0, 1), ("desk", 1, 0)]
