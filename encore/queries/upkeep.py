"""Queries that build, update and return a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.features.records import Records, clean_accounts
from encore.plans import upkeep
from encore.session import run_concurrently
from encore.settings import DEFAULT_SETTINGS
from encore.sources import exports
from encore.storage.scratch import materialize, resolve_output_folder

SNAPSHOT_SEASONS = 6


def account_export_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert export records into the account table, inserting new accounts and filling nulls."""
    tables = Records.open(spark, data_dir)
    account_table = upkeep.MergedAccountTable(resolve_output_folder(spark, output_dir))
    parsed_df, _ = run_concurrently(
        spark,
        lambda: materialize(exports.parse_files(tables.raw["account_exports"])),
        lambda: account_table.open_with(tables.accounts),
    )
    account_table.merge(clean_accounts(exports.get_accepted_records(parsed_df)))
    return account_table.read()


def ticket_season_rollover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ticket profiles with the latest historical season and flag the changed accounts."""
    tickets_df = Records.open(spark, data_dir).tickets
    last_season = DEFAULT_SETTINGS.target_season - 1
    profiles = upkeep.SeasonalTicketProfiles(resolve_output_folder(spark, output_dir))
    profiles.start(tickets_df, cutoff=last_season)
    return profiles.roll_over(tickets_df, last_season)


def season_snapshot_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill per-account subscription snapshots as of the start of each of the last six seasons."""
    cutoffs = [
        DEFAULT_SETTINGS.target_season - offset for offset in range(SNAPSHOT_SEASONS)
    ]
    subscriptions_df = Records.open(spark, data_dir).subscriptions
    return upkeep.backfill_snapshots(
        subscriptions_df, cutoffs, resolve_output_folder(spark, output_dir)
    )
