"""Queries on addresses and postal areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.features import addresses, geography
from encore.features.geography import INCOME
from encore.features.records import ACCOUNT, Records
from encore.operators.encoding import frequent_levels
from encore.operators.partitioning import look_up
from encore.settings import DEFAULT_SETTINGS
from encore.storage.scratch import materialize, resolve_output_folder
from encore.storage.store import StoredTable


def _load_account_demographics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    tables = Records.open(spark, data_dir)
    enriched_df = geography.enrich_with_demographics(tables.accounts, tables.zipcodes)
    return materialize(enriched_df.select(ACCOUNT, "row_id", *columns))


def preferred_zip_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's fallback ZIP, used when an address has no ZIP."""
    return addresses.preferred_zip_by_city(Records.open(spark, data_dir).zipcodes)


def city_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city from the latest record for each ZIP."""
    return addresses.city_by_zip(Records.open(spark, data_dir).zipcodes)


def zip_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median demographics and derived income ratios for each ZIP."""
    return geography.zip_demographics(Records.open(spark, data_dir).zipcodes)


def account_address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each account record's missing shipping ZIP and city from billing and the postal lookup."""
    tables = Records.open(spark, data_dir)
    return addresses.PostalLookup.of(tables.zipcodes).repair(tables.accounts)


def account_zip_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each account record with demographics from the first matching ZIP record."""
    tables = Records.open(spark, data_dir)
    return geography.enrich_first_match(tables.accounts, tables.zipcodes).selectExpr(
        "row_id",
        ACCOUNT,
        "zip_key",
        "lat",
        "lon",
        "taxreturns AS taxreturnsfiled",
        "pop AS estimatedpopulation",
        "wages AS totalwages",
    )


def account_income_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by the average wage of their postal area."""
    return geography.with_income_rank(
        _load_account_demographics(spark, data_dir, INCOME)
    ).drop("row_id")


def account_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of four equal-sized income tiers and one of four population tiers."""
    demographics_df = _load_account_demographics(spark, data_dir, INCOME, "pop")
    tiers = geography.tiers(demographics_df)
    return demographics_df.withColumns(tiers).select(ACCOUNT, *tiers)


def approx_account_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign income tiers from approximate quantiles, without ranking. Equal incomes share a tier."""
    return geography.with_approx_income_tier(
        _load_account_demographics(spark, data_dir, INCOME)
    ).drop("row_id")


def geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's demographics, income ratios and tier flags, with nulls filled."""
    demographics_df = _load_account_demographics(
        spark, data_dir, *geography.AREA_FEATURES
    )
    tiered_df = demographics_df.withColumns(geography.tiers(demographics_df))
    features = geography.geo_features()
    return tiered_df.withColumns(features).select(ACCOUNT, *features)


def canonical_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent shipping ZIP and city for each account."""
    tables = Records.open(spark, data_dir)
    return addresses.canonical_address(tables.accounts, tables.zipcodes)


def frequent_address_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIPs and cities with enough accounts to get their own indicator."""
    canonical_df = canonical_address(spark, data_dir).toDF(ACCOUNT, "zip", "city")
    levels_df = frequent_levels(
        canonical_df, ["zip", "city"], DEFAULT_SETTINGS.min_level_accounts
    )
    return levels_df.withColumnRenamed("n", "account_count")


def collapsed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ZIP and city, with rare and missing values replaced by "other"."""
    return addresses.address_levels(
        Records.open(spark, data_dir), DEFAULT_SETTINGS.min_level_accounts
    )


def address_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a sparse one-hot encoding of ZIP and city levels, and write the indicator index."""
    active_df = addresses.active_indicators(collapsed_addresses(spark, data_dir))
    index_table = StoredTable(resolve_output_folder(spark, output_dir))
    index_table.write(addresses.index_indicators(active_df))
    return look_up(active_df, index_table.read(), "indicator").select(
        ACCOUNT, "indicator", "indicator_no"
    )
