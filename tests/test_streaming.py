"""Tests that streaming results match batch results, including after a failed batch is replayed."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from encore.features.records import Records
from encore.features.table import FeatureBasis, FeatureTable
from encore.models.ensemble import RidgeBaseline
from encore.models.imputation import FillValues
from encore.models.ridge import Ridge
from encore.models.scaling import Scaler
from encore.plans.scoring import Scorer
from encore.plans.study import Study
from encore.storage import keyed_table
from encore.storage.clustered import ClusteredTables
from encore.streaming.accounts import AddressRepairStream, FirstRecordStream
from encore.streaming.exports import ExportStream
from encore.streaming.purchases import ProfileStream
from encore.streaming.requests import ScoringStream
from tests.support import assert_matches_sql, raw, rows_of, count_scanned_rows

IN_ORDER_BATCH_FILTERS = ["row_id < 2", "row_id BETWEEN 2 AND 18", "row_id > 18"]
REVERSED_BATCH_FILTERS = ["row_id > 250", "row_id BETWEEN 100 AND 250", "row_id < 100"]


@pytest.fixture(scope="module")
def records(spark, awkward):
    return Records.open(spark, awkward)


@pytest.fixture
def feed(spark, records, tmp_path, monkeypatch):
    """Stream a source in three micro-batches, failing the second between its write and commit."""
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 1)
    input_path = str(tmp_path / "inbox")
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return original_foreach_batch(writer, process_then_fail)

    def run_stream(job, source, batch_filters):
        df = records.raw[source]

        def run_batch(batch_filter):
            df.filter(batch_filter).write.mode("append").parquet(input_path)
            job.start(
                spark.readStream.schema(df.schema).parquet(input_path)
            ).awaitTermination()

        run_batch(batch_filters[0])
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_batch(batch_filters[1])
        run_batch(batch_filters[2])
        return job.read()

    return run_stream


def test_late_record_with_lower_row_id_replaces_existing_record(feed, folder, awkward):
    result_df = feed(FirstRecordStream(folder), "accounts", REVERSED_BATCH_FILTERS)
    assert_matches_sql(result_df, "first_account_rows", awkward)


def test_addresses_are_repaired_exactly_once(feed, folder, records, awkward):
    result_df = feed(
        AddressRepairStream(folder, records.zipcodes),
        "accounts",
        REVERSED_BATCH_FILTERS,
    )
    assert_matches_sql(result_df, "account_address_repair", awkward)


def test_ticket_profiles_match_batch_results(feed, folder, awkward):
    result_df = feed(
        ProfileStream.of_tickets(folder, 2014), "tickets", REVERSED_BATCH_FILTERS
    )
    assert_matches_sql(result_df, "ticket_profile", awkward)


def test_subscription_statistics_match_batch_results(feed, folder, awkward):
    result_df = feed(
        ProfileStream.of_subscriptions(folder, 2014),
        "subscriptions",
        REVERSED_BATCH_FILTERS,
    )
    assert_matches_sql(result_df, "subscription_statistics", awkward)


def test_sparse_batch_updates_state_only_for_affected_accounts(
    spark, folder, monkeypatch
):
    purchase_df = raw(spark, "tickets", [{"season": "2012"}])
    job = ProfileStream.of_tickets(folder, 2014)
    input_path = (folder / "inbox").path

    def run_batch(step, price):
        accounts_df = purchase_df.withColumn(
            "id", F.expr(f"explode(sequence(1, 30000, {step}))")
        )
        columns = {"account_id": F.expr("string(id)"), "price_level": F.lit(price)}
        accounts_df.withColumns(columns).write.mode("append").parquet(input_path)
        query = job.start(
            spark.readStream.schema(purchase_df.schema).parquet(input_path)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    with monkeypatch.context() as patch:
        patch.delattr(ClusteredTables, "read")
        assert run_batch(1, "5") == 10 * run_batch(10, "3")
    result_df = (
        job.read().groupBy("tkt_season_year_count", "tkt_price_level_mode").count()
    )
    assert rows_of(result_df) == [(1, 5.0, 27_000), (2, 3.0, 3000)]


def test_account_state_has_one_numeric_row_and_one_row_per_string_value(spark, folder):
    job = ProfileStream.of_tickets(folder, 2014)
    input_path = (folder / "inbox").path
    columns = ("account_id", "season", "price_level", "no_seats", "marketing_source")

    def run_batch(*purchases):
        df = raw(
            spark,
            "tickets",
            [dict(zip(columns, values), row_id=1) for values in purchases],
        )
        df.write.mode("append").parquet(input_path)
        query = job.start(spark.readStream.schema(df.schema).parquet(input_path))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsUpdated

    duplicate = ("a", "2010", "4", "2", "Web")
    blank = ("b", "2012", None, "NA", "")
    assert (
        run_batch(duplicate, duplicate, ("a", "2011", "-0", "-3", "Mail"), blank) == 4
    )
    assert run_batch((None, "2012", "1", "1", "Web"), ("c", "2014"), ("c", None)) == 0
    assert run_batch(("a", "2010", "0.0", "-3", "Mail"), blank) == 3
    assert rows_of(job.read()) == [
        ("a", 4, 2, 2011, 0.0, -2.0, -3.0, None, None, "Mail"),
        ("b", 2, 1, 2012, None, 0.0, None, None, None, None),
    ]


def test_uses_rocksdb_state_store_in_unconfigured_session(spark, folder):
    session = spark.newSession()
    prefix = "spark.sql.streaming.stateStore."
    for name in session.conf.getAll:
        if name.startswith(prefix):
            session.conf.unset(name)
    df = raw(spark, "tickets", [{"account_id": "a", "season": "2012"}] * 2)
    df.write.parquet((folder / "inbox").path)
    job = ProfileStream.of_tickets(folder, 2014)
    query = job.start(
        session.readStream.schema(df.schema).parquet((folder / "inbox").path)
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].customMetrics["rocksdbPutCount"] > 0
    assert rows_of(job.read(), "account_id", "tkt_season_year_count") == [("a", 2)]
    assert not any(name.startswith(prefix) for name in session.conf.getAll)


def test_small_request_batch_scans_few_feature_rows(
    spark, folder, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(100_000).selectExpr("string(id) AS account_id", "double(id) AS x")
    features = FeatureTable(df, FeatureBasis(2014, False, 0.0, codes=spark.range(0)))
    model = RidgeBaseline(
        {"x": FillValues()}, Scaler({"x": 0}, {"x": 1}), Ridge(0.5, {"x": 1})
    )
    Scorer(model, features).save(folder / "model")
    account_ids = range(7, 100_000, 10_000)
    requests_df = raw(
        spark, "score_requests", [{"id": str(i)} for i in (*account_ids, "ghost")]
    )
    requests_df.write.parquet((folder / "inbox").path)
    original_answer, rows_scanned = Scorer.answer, []

    def spy_answer(scorer, batch_df):
        rows_scanned.append(count_scanned_rows(scorer.table.rows))
        return original_answer(scorer, batch_df)

    monkeypatch.setattr(Scorer, "answer", spy_answer)
    job = ScoringStream(folder, folder / "model")
    stream_df = spark.readStream.schema(requests_df.schema).parquet(
        (folder / "inbox").path
    )
    job.start(stream_df).awaitTermination()
    scores = sorted(row.predicted for row in job.read().collect())
    assert (
        scores == [0.5, *(i + 0.5 for i in account_ids)]
        and 0 < sum(rows_scanned) < 10_000
    )


def test_favorites_match_batch_results(feed, folder, records, awkward):
    job = ProfileStream.of_favorites(folder, records.concerts)
    result_df = feed(job, "subscriptions", REVERSED_BATCH_FILTERS)
    assert_matches_sql(result_df, "favorites", awkward)


def test_requests_are_scored_exactly_once(feed, folder, records, awkward):
    study = Study(records)
    Scorer(study.baseline, study.table).save(folder / "model")
    result_df = feed(
        ScoringStream(folder, folder / "model"),
        "score_requests",
        REVERSED_BATCH_FILTERS,
    )
    assert_matches_sql(result_df, "ridge_answers", awkward)


def test_export_headers_persist_across_batches(feed, folder, awkward):
    job = ExportStream(folder)
    assert_matches_sql(
        feed(job, "account_exports", IN_ORDER_BATCH_FILTERS),
        "export_file_tallies",
        awkward,
    )
    assert_matches_sql(job.archive.lines(), "account_export_ingest", awkward)
