"""Queries that clean, filter and audit the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.features import labels, records
from encore.features.records import ACCOUNT, Records
from encore.operators.keyed import union_distinct_keys
from encore.operators.membership import filter_by_keys
from encore.plans import audits
from encore.plans.loading import ExportArchive, store_purchase_history
from encore.settings import DEFAULT_SETTINGS
from encore.sources import exports
from encore.sources.folder import SourceFolder
from encore.storage.scratch import resolve_output_folder


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account records with trimmed text, five-digit ZIPs and numeric donations."""
    return Records.open(spark, data_dir).accounts


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions with a season year, venue key, parsed numeric columns and 0/1 flag."""
    return Records.open(spark, data_dir).subscriptions


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket purchases with a season year, parsed numeric columns and 0/1 flag."""
    return Records.open(spark, data_dir).tickets


def clean_concerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concert's season and venue keys, lead performer and name."""
    return Records.open(spark, data_dir).concerts.drop("location")


def clean_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ZIP records with a five-digit key, a city key and finite numeric values."""
    return Records.open(spark, data_dir).zipcodes


def first_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts, returning the first record and the record count for each."""
    return records.first_account_rows(Records.open(spark, data_dir).accounts)


def account_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account found in account records or purchases, with the sources it appears in."""
    return Records.open(spark, data_dir).universe


def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known account's first valid label and flag conflicting labels."""
    return labels.labelled_accounts(Records.open(spark, data_dir))


def unknown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested IDs that match no known account and therefore have no features."""
    tables = Records.open(spark, data_dir)
    return labels.requested_accounts(tables.requests).join(
        tables.universe, ACCOUNT, "left_anti"
    )


def listed_account_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket purchases for accounts in the training or scoring set."""
    tables = Records.open(spark, data_dir)
    keys_df = union_distinct_keys(
        {"train": tables.labels, "requests": tables.requests}, ACCOUNT
    )
    tickets_df = filter_by_keys(
        tables.tickets, keys_df, ACCOUNT, tables.heavy_accounts("tickets")
    )
    return tickets_df.select(
        "row_id", ACCOUNT, "season_year", "no_seats", "in_train", "in_requests"
    )


def purchase_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all purchases before the target season, partitioned by season."""
    folder = resolve_output_folder(spark, output_dir)
    return store_purchase_history(
        Records.open(spark, data_dir), DEFAULT_SETTINGS.target_season, folder
    )


def export_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's header fields, flagging unknown and duplicate names."""
    lines_df = SourceFolder(spark, data_dir)["account_exports"]
    return exports.explode_header_fields(exports.extract_file_headers(lines_df))


def account_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest export lines, archiving each as a typed record or quarantining it with a reason."""
    archive = ExportArchive(resolve_output_folder(spark, output_dir))
    archive.ingest(SourceFolder(spark, data_dir)["account_exports"])
    return archive.lines()


def source_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and values that cleaning would discard for each parsed column."""
    return audits.audit_values(Records.open(spark, data_dir))


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, orphaned and skewed account IDs for each source."""
    return audits.audit_keys(Records.open(spark, data_dir))


def approx_season_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative distinct buyer counts."""
    return audits.estimate_season_audience(Records.open(spark, data_dir))
