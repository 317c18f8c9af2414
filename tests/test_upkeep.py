"""Tests that incremental table updates match a full rebuild despite retries and failures."""

import operator
from functools import partial

import pytest
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.features import affinity
from encore.features.purchases import SUBSCRIPTION_SUMMARY
from encore.features.records import Records, clean_accounts, clean_subscriptions
from encore.operators.keyed import union_all
from encore.plans import upkeep
from encore.plans.loading import store_purchase_history
from encore.storage import keyed_table
from encore.storage.clustered import ClusteredTables
from tests.support import (
    assert_close,
    assert_matches_sql,
    raw,
    rows_of,
    count_scanned_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def records(spark, awkward):
    return Records.open(spark, awkward)


def make_one_purchase_per_account(spark, num_accounts):
    purchase_df = clean_subscriptions(raw(spark, "subscriptions", [{"season": "2012"}]))
    df = purchase_df.withColumn(
        "account_id", F.expr(f"explode(sequence(1, {num_accounts}))")
    )
    return df.withColumn("account_id", F.col("account_id").cast("string"))


def stop(*_):
    raise RuntimeError("stopped")


def test_batches_apply_once_despite_failures_and_compaction(
    records, awkward, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    filters = {
        "early": "row_id < 90",
        "middle": "row_id BETWEEN 90 AND 999",
        "late": "row_id > 999",
    }
    batches = {
        name: records.subscriptions.filter(predicate)
        for name, predicate in filters.items()
    }
    profiles = upkeep.IncrementalProfile.of_history(folder, SUBSCRIPTION_SUMMARY, 2014)
    profiles.apply(batches["late"], "late")
    before = rows_of(profiles.read())

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(profiles, "_finish", stop)
        profiles.apply(batches["middle"], "middle")
    assert rows_of(profiles.read()) == before

    for name in ("early", "middle", "late"):
        profiles.apply(batches[name], name)
    assert_matches_sql(profiles.read(), "subscription_statistics", awkward)


@pytest.mark.parametrize(
    "kind, accounts",
    [
        ("statistics", "account_id % 4000 = 0"),
        ("favorites", "account_id BETWEEN 30000 AND 33000"),
    ],
)
def test_update_avoids_full_scan(
    spark, records, folder, configure, monkeypatch, kind, accounts
):
    configure({"spark.sql.adaptive.enabled": "false"})
    if kind == "statistics":
        profiles = upkeep.IncrementalProfile.of_history(
            folder, SUBSCRIPTION_SUMMARY, 2014
        )
    else:
        aggregate = partial(
            affinity.exposure_tallies, played=affinity.build_programme(records.concerts)
        )
        profiles = upkeep.IncrementalProfile(folder, aggregate, affinity.pick_favorites)
    initial_df = make_one_purchase_per_account(spark, 60_000)
    profiles.apply(initial_df, "opening")

    original_finish = profiles._finish
    rows_scanned = []

    def spy_finish(counts_df):
        rows_scanned.append(count_scanned_rows(counts_df))
        return original_finish(counts_df)

    monkeypatch.setattr(profiles, "_finish", spy_finish)
    profiles.apply(initial_df.filter(accounts), "later")
    # The new batch's partial aggregates are scanned twice: once for lookup keys and once for data.
    batch_reads = 2 * profiles._tallies.written("later", after="opening").read().count()
    assert (
        0
        < sum(rows_scanned) - batch_reads
        < profiles._tallies.written("later").read().count() / 10
    )


def test_final_aggregation_bounds_partition_size(spark, folder, monkeypatch):
    def add_partition_id(counts_df):
        return counts_df.selectExpr("*", "spark_partition_id() AS task")

    monkeypatch.setattr(upkeep, "TALLIES_PER_TASK", 250)
    profiles = upkeep.IncrementalProfile(folder, lambda df: df, add_partition_id)
    profiles.apply(
        spark.range(4000).selectExpr("string(id) AS account_id", "1L AS n"), "first"
    )
    sizes = [size for _, size in profiles.read().groupBy("task").count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 350


def test_sparse_batches_defer_final_aggregation_until_threshold(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    summary = SUBSCRIPTION_SUMMARY.only(
        ["sub_season_year_count", "sub_season_year_mode"]
    )
    initial_df = make_one_purchase_per_account(spark, 120_000)
    updates_df = initial_df.withColumn("season_year", F.lit(2013))
    first_df, second_df, third_df = (
        updates_df.filter(f"account_id % {step} = 0") for step in (50, 40, 12)
    )

    def open_profiles():
        return upkeep.IncrementalProfile.of_history(folder, summary, 2014)

    def assert_matches_rebuild(*batches):
        result_df = open_profiles().read()
        expected_df = summary(union_all([initial_df, *batches]))
        tables = (
            df.toArrow().sort_by("account_id").to_pydict()
            for df in (result_df, expected_df)
        )
        assert operator.eq(*tables)

    open_profiles().apply(initial_df, "opening")
    (base_layer,), original_scan, scanned_paths = (
        (folder / "tallies/layers").names(),
        ClusteredTables._scan,
        [],
    )

    def spy_scan(tables, paths):
        scanned_paths.extend(map(str, paths))
        return original_scan(tables, paths)

    # With final aggregation disabled, the partial aggregates matched by a lookup cannot be read.
    failing_profiles = open_profiles()
    monkeypatch.setattr(failing_profiles, "_finished", stop)
    failing_profiles.apply(first_df, "first")
    monkeypatch.setattr(ClusteredTables, "_scan", spy_scan)
    for batch_df, name in ((second_df, "second"), (first_df, "first")):
        failing_profiles.apply(batch_df, name)
    assert scanned_paths and not any(base_layer in path for path in scanned_paths)

    with pytest.raises(RuntimeError, match="stopped"):
        failing_profiles.apply(third_df, "third")
    assert open_profiles().last_delivery == "second"
    assert_matches_rebuild(first_df, second_df)

    open_profiles().settle()
    assert open_profiles()._profiles.last_part == "second"
    open_profiles().apply(third_df, "third")
    assert_matches_rebuild(first_df, second_df, third_df)


def test_season_rollover_is_idempotent_and_enforces_order(records, awkward, folder):
    profiles = upkeep.SeasonalTicketProfiles(folder)
    profiles.start(records.tickets, cutoff=2012)
    for out_of_order_season in (2010, 2013):
        with pytest.raises(InputError, match="does not follow"):
            profiles.roll_over(records.tickets, out_of_order_season)
    for season in (2011, 2012, 2013, 2013):
        result_df = profiles.roll_over(records.tickets, season)
    assert_matches_sql(result_df, "ticket_season_rollover", awkward)


def test_backfill_rerun_overwrites_only_requested_snapshot(records, awkward, folder):
    upkeep.backfill_snapshots(records.subscriptions, [2012, 2013], folder)
    corrected_df = records.subscriptions.filter("account_id = 'A1'")
    expected = [
        row
        for row in fetch_sql_rows("season_snapshot_backfill", awkward)
        if row.cutoff == 2012 or (row.cutoff, row.account_id) == (2013, "A1")
    ]
    assert_close(
        upkeep.backfill_snapshots(corrected_df, [2013], folder).collect(), expected
    )


def test_season_filter_reads_single_history_partition(records, folder):
    season_df = store_purchase_history(records, 2014, folder).filter(
        "season_year = 2010"
    )
    files = {row[0] for row in season_df.selectExpr("input_file_name()").collect()}
    assert files and all("season_year=2010" in file for file in files)


def test_merge_fills_nulls_without_overwriting_existing_values(spark, folder):
    def make_accounts(*rows):
        columns = ("account_id", "billing_city", "amount_donated_2013")
        return clean_accounts(
            raw(spark, "accounts", [dict(zip(columns, row)) for row in rows])
        )

    target = upkeep.MergedAccountTable(folder)
    target.open_with(make_accounts(("full", "Alpha", "0"), ("gap", None, "1")))
    updates_df = make_accounts(
        ("full", "Beta", "5"),
        ("gap", "Beta", "5"),
        ("new", None, "5"),
        (None, "X", "1"),
    )
    for batch_df in (updates_df, updates_df, make_accounts(("new", "Gamma", "9"))):
        target.merge(batch_df)
    assert rows_of(
        target.read(), "account_id", "billing_city", "amount_donated_2013", "outcome"
    ) == [
        ("full", "Alpha", 0.0, "kept"),
        ("gap", "Beta", 1.0, "updated"),
        ("new", "Gamma", 5.0, "inserted"),
    ]
