"""Queries that profile each account by purchases, donations and performer affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.features import affinity, donors, purchases, table
from encore.features.labels import unique_account_labels
from encore.features.records import ACCOUNT, Records
from encore.models.imputation import impute_text
from encore.operators.encoding import label_encode
from encore.operators.keyed import join_to_spine
from encore.operators.partitioning import task_count
from encore.settings import DEFAULT_SETTINGS
from encore.storage.scratch import materialize


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature table, with one row per known account."""
    return table.account_features(Records.open(spark, data_dir)).rows


def subscription_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's subscription recency, frequency and preferences before the target season."""
    tables = Records.open(spark, data_dir)
    hot_keys = tables.heavy_accounts("subscriptions")
    return purchases.subscription_profile(
        tables.subscriptions, DEFAULT_SETTINGS.target_season, hot_keys
    )


def ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's single-ticket purchases before the target season."""
    tables = Records.open(spark, data_dir)
    hot_keys = tables.heavy_accounts("tickets")
    return purchases.ticket_profile(
        tables.tickets, DEFAULT_SETTINGS.target_season, hot_keys
    )


def text_feature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's modal section, package and channel, imputing nulls with training modes."""
    tables = Records.open(spark, data_dir)
    mode_columns = purchases.CATEGORICAL_MODE_COLUMNS
    account_dfs = [
        purchases.summarize_history(
            df, summary.only(mode_columns), DEFAULT_SETTINGS.target_season
        )
        for df, summary in (
            (tables.subscriptions, purchases.SUBSCRIPTION_SUMMARY),
            (tables.tickets, purchases.TICKET_SUMMARY),
        )
    ]
    account_dfs.append(unique_account_labels(tables.labels))
    joined_df = materialize(join_to_spine(tables.universe, account_dfs, ACCOUNT))
    return impute_text(
        joined_df.drop("label"), joined_df.filter("label IS NOT NULL"), mode_columns
    )


def donor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's donations and flag major donors using an exact quantile."""
    accounts_df = Records.open(spark, data_dir).accounts
    threshold = donors.major_donor_threshold(
        accounts_df, DEFAULT_SETTINGS.major_donor_quantile
    )
    return donors.donor_profile(accounts_df, threshold)


def approx_major_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag major donors using an approximate quantile computed in a single pass."""
    accounts_df = Records.open(spark, data_dir).accounts
    threshold = donors.major_donor_threshold(
        accounts_df, DEFAULT_SETTINGS.major_donor_quantile, exact=False
    )
    return donors.donor_profile(accounts_df, threshold).select(
        ACCOUNT,
        "don_amount_lifetime",
        F.lit(threshold).alias("threshold"),
        "is_major_donor",
    )


def concert_performer_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead performers for each season and venue, with their affinity weights."""
    return affinity.build_programme(Records.open(spark, data_dir).concerts).filter(
        "musician IS NOT NULL"
    )


def performer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each subscription to the lead performers for its season and venue."""
    tables = Records.open(spark, data_dir)
    programme_df = affinity.build_programme(tables.concerts)
    exposure_df = affinity.performer_exposure(tables.subscriptions, programme_df)
    return exposure_df.select(
        "row_id", "musician", ACCOUNT, "location_key", "exposures"
    )


def favorite_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead performer with the most exposures for each subscriber."""
    tables = Records.open(spark, data_dir)
    return affinity.favorites(tables.subscriptions, tables.concerts).drop(
        "location_mode"
    )


def favorite_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's top venue for their favorite performer, else their most frequent venue."""
    tables = Records.open(spark, data_dir)
    return affinity.favorites(tables.subscriptions, tables.concerts).drop("exposures")


def affinity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each account's favorite performer and venue, using 0 for missing values."""
    tables = Records.open(spark, data_dir)
    favorites_df = affinity.favorites(tables.subscriptions, tables.concerts).drop(
        "exposures"
    )
    num_partitions = task_count(favorites_df, tables.patron_rows)
    joined_df = materialize(
        join_to_spine(tables.universe, [favorites_df], ACCOUNT, num_partitions)
    )
    return label_encode(joined_df, affinity.FAVORITE_COLUMNS)


def history_only_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute favorites from past seasons only and flag those the remaining sales would change."""
    tables = Records.open(spark, data_dir)
    return affinity.historical_favorites(
        tables.subscriptions, tables.concerts, DEFAULT_SETTINGS.target_season
    )
