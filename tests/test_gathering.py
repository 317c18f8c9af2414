"""Tests that parsing and aggregation fast paths match the general implementations."""

import random
from itertools import product

import pytest

from encore.features import affinity, purchases
from encore.features.records import Records
from encore.functions import cells
from encore.operators.partitioning import aggregate_by_key
from tests.support import assert_close, rows_of, table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_non_skewed_buyer_summary_uses_one_shuffle_and_no_collect_list(spark, awkward):
    tickets_df = Records.open(spark, awkward).tickets
    summary = purchases.TICKET_SUMMARY
    buyers_df = purchases.summarize_buyers(tickets_df, summary, 2014)
    assert (
        "collect_list" not in get_executed_plan(buyers_df)
        and get_executed_plan(buyers_df).count("Exchange") == 1
    )
    buyers_with_history = buyers_df.filter("tkt_season_year_count > 0").collect()
    assert_close(
        buyers_with_history,
        purchases.summarize_history(tickets_df, summary, 2014).collect(),
    )


def test_malformed_values_fall_back_to_full_parsing(spark):
    # These malformed values are synthetic test data.
    prefixes = map("".join, product("10+.e -~\x01\xa0\u0663", repeat=4))
    raw_values = [prefix + suffix for prefix in prefixes for suffix in ("", "-14")]

    def compute_expected(value):
        year = value.partition("-")[0].strip()
        return (
            value,
            value.strip() or None,
            int(year) if year.isascii() and year.isdigit() else None,
        )

    df = table(spark, "cell string", *zip(raw_values)).repartition(2)
    parsed_df = df.select("cell", cells.text("cell"), cells.season_year("cell"))
    assert sorted(parsed_df.collect()) == sorted(map(compute_expected, raw_values))


def test_hot_key_split_preserves_input_schema(spark):
    df = spark.range(40).selectExpr("id AS row_id", "string(id % 2) AS key")
    input_schemas = []

    def count_by_key(subset_df):
        input_schemas.append(subset_df.dtypes)
        return subset_df.groupBy("key").count()

    assert rows_of(aggregate_by_key(df, "key", count_by_key, {"0": 1e6})) == [
        ("0", 20),
        ("1", 20),
    ]
    assert input_schemas == [df.dtypes] * 2


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_PROGRAMME_ROWS", "MAX_PROGRAMME_CELLS"]
)
def test_favorites_fall_back_to_aggregation_only_for_large_programmes(
    spark, monkeypatch, exceeded
):
    choice = random.Random(3).choice
    musicians = [None, None, "Anna", "Anne", "Zoe", "Émile"]
    subscription_rows = [
        (str(choice(range(300))), choice("123456"), choice([None, *"nsw"]))
        for _ in range(900)
    ]
    concert_rows = [
        (choice("12345"), choice("nNsS"), choice(musicians)) for _ in range(25)
    ]
    subscriptions_df = table(
        spark,
        "account_id string, season string, location_key string",
        *subscription_rows,
    )
    concerts_df = table(
        spark,
        "season_key string, location string, musician string",
        *concert_rows,
        ("6", "s", None),
        ("6", "S", None),
    ).selectExpr("*", "lower(location) AS location_key")
    if exceeded:
        monkeypatch.setattr(affinity, exceeded, 3)
    actual_df = affinity.favorites(subscriptions_df, concerts_df)
    assert ("Aggregate" in get_executed_plan(actual_df)) == bool(exceeded)
    counts_df = affinity.exposure_tallies(
        subscriptions_df, affinity.build_programme(concerts_df)
    )
    expected_df = affinity.pick_favorites(counts_df)
    assert actual_df.dtypes == expected_df.dtypes and rows_of(actual_df) == rows_of(
        expected_df
    )
