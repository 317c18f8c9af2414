"""Tests that larger inputs increase the partition count while partition sizes stay bounded."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.features import affinity, geography, table
from encore.features.labels import unique_account_labels, requested_accounts
from encore.features.records import Records
from encore.models.boosting import aucs_by_round
from encore.models.folds import assign_stratified_folds
from encore.models.imputation import FillValues, build_scoring_matrix
from encore.models.scaling import Scaler, fit_scaler
from encore.models.trees import Forest
from encore.operators import auc, ordering, partitioning, quantiles
from encore.plans.evaluation import decile_lift
from encore.plans.scoring import (
    load_features,
    read_submission,
    save_features,
    write_submission,
)
from encore.queries import profiles
from encore.storage.scratch import materialize
from tests.support import write_sources


def track_write_partition_sizes(module, monkeypatch) -> Counter:
    sizes = Counter()

    def spy_materialize(df):
        materialized_df = materialize(df.withColumn("task", F.spark_partition_id()))
        sizes.update(row.task for row in materialized_df.select("task").collect())
        return materialized_df.drop("task")

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return sizes


def count_rows_by_partition(df) -> Counter:
    return Counter(row[-1] for row in df.select("*", F.spark_partition_id()).collect())


def make_sequential_accounts(spark, count):
    return spark.range(count).selectExpr(
        "id AS row_id",
        "string(id) AS account_id",
        "int(id % 2) AS label",
        "double(id) AS x",
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 100)


def write_patron_sources(folder, count) -> str:
    rows = [
        {"account_id": f"a{i}", "season": "2010", "label": i % 2} for i in range(count)
    ]
    return write_sources(
        folder,
        accounts=rows[::2],
        subscriptions=rows[1::2],
        tickets=rows,
        train_labels=rows,
    )


@pytest.mark.parametrize("count", [1200, 2400])
def test_feature_block_join_bounds_partition_size(spark, tmp_path, monkeypatch, count):
    records = Records.open(spark, write_patron_sources(tmp_path, count))
    sizes = track_write_partition_sizes(table, monkeypatch)
    monkeypatch.setattr(table, "ROWS_PER_JOIN", 200)
    features = table.candidate_features(
        records, further_blocks=[unique_account_labels(records.labels)]
    )
    assert sizes.total() == count and max(sizes.values()) < 140
    assert features.rows.filter("label = 1 AND sub_counts = 1").count() == count // 2


@pytest.mark.parametrize("count", [1200, 2400])
def test_request_feature_join_bounds_partition_size(spark, small_tasks, count):
    requests_df = make_sequential_accounts(spark, count)
    matrix_df = build_scoring_matrix(
        requests_df.filter("label = 1"), requests_df, {"x": FillValues()}
    )
    assert max(count_rows_by_partition(matrix_df).values()) < 140
    expected = [(str(i), i * (i % 2), i % 2 == 1) for i in range(count)]
    assert sorted(matrix_df.collect()) == sorted(expected)


@pytest.mark.parametrize("count", [1200, 2400])
def test_favorites_bounds_partition_size_with_large_concert_table(
    spark, small_tasks, count
):
    key_exprs = ["string(id % 3) AS location_key", "string(id % 2) AS season"]
    subscriptions_df = spark.range(count).selectExpr(
        "string(id) AS account_id", *key_exprs
    )
    concerts_df = spark.range(1_000_000).selectExpr(
        *key_exprs,
        "season AS season_key",
        "location_key AS location",
        "string(id % 5) AS musician",
    )
    sizes = count_rows_by_partition(affinity.favorites(subscriptions_df, concerts_df))
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("rounds", [40, 60])
def test_per_round_auc_bounds_partition_size(spark, small_tasks, monkeypatch, rounds):
    examples_df = spark.range(60).selectExpr(
        "1 AS fold",
        "array(int(id)) AS bins",
        "1L AS accounts",
        "id DIV 30 AS positives",
    )
    original_in_ranges = auc.in_ranges
    sizes = Counter()

    def spy_in_ranges(*args):
        sizes.update(count_rows_by_partition(original_in_ranges(*args)))
        return original_in_ranges(*args)

    monkeypatch.setattr(auc, "in_ranges", spy_in_ranges)
    aucs = aucs_by_round(
        examples_df, Forest(0.0, [[0, i, 0.0, 1.0] for i in range(rounds)])
    )
    assert aucs == pytest.approx([min(0.5 + (i + 1) / 60, 1) for i in range(rounds)])
    assert max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_save_features_bounds_rows_per_file(spark, small_tasks, folder, count):
    metadata = table.FeatureBasis(2014, False, 0.0, codes=spark.range(1))
    save_features(
        table.FeatureTable(make_sequential_accounts(spark, count), metadata), folder
    )
    rows_per_file_df = (
        load_features(folder)[0].rows.groupBy(F.input_file_name()).count()
    )
    sizes = [size for _, size in rows_per_file_df.collect()]
    assert sum(sizes) == count and max(sizes) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_fold_assignment_bounds_partition_size(spark, small_tasks, monkeypatch, count):
    sizes = track_write_partition_sizes(ordering, monkeypatch)
    rows = assign_stratified_folds(
        make_sequential_accounts(spark, count), "account_id", 5, 42
    ).collect()
    assert set(Counter((row.fold, row.label) for row in rows).values()) == {count // 10}
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_decile_ranking_bounds_partition_size(spark, small_tasks, monkeypatch, count):
    sizes = track_write_partition_sizes(ordering, monkeypatch)
    lift_df = decile_lift(
        make_sequential_accounts(spark, count).withColumnRenamed("x", "predicted")
    )
    assert [row.account_count for row in lift_df.collect()] == [count // 10] * 10
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_patron_ids_and_affinity_codes_bound_partition_size(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(partitioning, "ROWS_PER_SORT", 200)
    data_dir = write_patron_sources(tmp_path, count)
    write_sizes = track_write_partition_sizes(profiles, monkeypatch)
    assert profiles.affinity_codes(spark, data_dir).count() == count
    for sizes in (
        write_sizes,
        count_rows_by_partition(Records.open(spark, data_dir).universe),
    ):
        assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_account_deduplication_bounds_partition_size(
    spark, small_tasks, tmp_path, count
):
    records = Records.open(spark, write_patron_sources(tmp_path, 2 * count))
    sizes = count_rows_by_partition(
        geography.enrich_with_demographics(records.accounts, records.zipcodes)
    )
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_requested_accounts_bounds_partition_size(spark, small_tasks, count):
    sizes = count_rows_by_partition(
        requested_accounts(make_sequential_accounts(spark, count))
    )
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_label_deduplication_bounds_partition_size(spark, small_tasks, count):
    sizes = count_rows_by_partition(
        unique_account_labels(make_sequential_accounts(spark, count))
    )
    assert sizes.total() == count and max(sizes.values()) < 140


@pytest.mark.parametrize("count", [1200, 2400])
def test_submission_bounds_rows_per_file_and_preserves_order(
    spark, small_tasks, folder, count
):
    scores_df = make_sequential_accounts(spark, count).selectExpr(
        "row_id", "account_id id", "x predicted"
    )
    output_df = spark.read.csv(write_submission(scores_df, folder).path, header=True)
    assert (
        max(
            size for _, size in output_df.groupBy(F.input_file_name()).count().collect()
        )
        < 140
    )
    expected = [(i + 1, str(i), i) for i in range(count)]
    assert sorted(read_submission(folder).collect()) == expected


@pytest.mark.parametrize("count", [1200, 2400])
def test_high_cardinality_quantiles_bound_range_size(
    spark, small_tasks, monkeypatch, count
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(quantiles, "materialize", spy_materialize)
    half_range = {"x": (count - 1) / 2}
    assert fit_scaler(make_sequential_accounts(spark, count), ["x"]) == Scaler(
        half_range, half_range
    )
    sizes = Counter(
        row[quantiles.RANGE_COLUMN] for row in materialized_dfs[-1].collect()
    )
    assert sizes.total() == count and max(sizes.values()) < 140
