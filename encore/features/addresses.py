"""Impute shipping addresses from the ZIP code table and encode them as categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, Records
from encore.operators.encoding import collapse_rare
from encore.operators.keyed import join_to_spine, dedup_by_key
from encore.operators.ordering import ordinal_rank
from encore.operators.partitioning import aggregate_by_key
from encore.operators.summaries import Summary
from encore.storage.scratch import materialize

ADDRESS_LEVEL_COLUMNS = ("zip_level", "city_level")
ADDRESS_MODE_SUMMARY = Summary(
    ACCOUNT,
    {name: (name, "mode") for name in ("shipping_zip_imputed", "shipping_city")},
)


def preferred_zip_by_city(zipcodes: DataFrame) -> DataFrame:
    """Select one ZIP per city name, preferring standard, then most frequent, then first seen."""
    candidates = (
        zipcodes.dropna(subset=["city_key", "zip_key"])
        .groupBy("city_key", "is_standard", "zip_key")
        .agg(F.count("*").alias("zip_rows"), F.min("row_id").alias("first_row"))
    )
    top_candidate = F.max(
        F.struct("is_standard", "zip_rows", -F.col("first_row"), "zip_key")
    )
    return candidates.groupBy("city_key").agg(
        top_candidate["zip_key"].alias("preferred_zip"),
        top_candidate["is_standard"].alias("from_standard"),
        top_candidate["zip_rows"].alias("zip_rows"),
    )


def city_by_zip(zipcodes: DataFrame) -> DataFrame:
    """Return the city from each ZIP's latest record, even if it is null."""
    latest_df = dedup_by_key(
        zipcodes.select("zip_key", "row_id", "city"), "zip_key", keep="last"
    )
    return latest_df.withColumnRenamed("row_count", "listing_count")


def _join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    return (
        df.withColumn("_key", key)
        .join(lookup_df.toDF("_key", output_col), "_key", "left")
        .drop("_key")
    )


@dataclass(frozen=True)
class PostalLookup:
    """City-to-ZIP and ZIP-to-city lookup tables, each with two columns and one row per key.

    City names are free text, so the tables have no broadcast hint: Spark broadcasts them while
    the ZIP code table is under the broadcast threshold and uses a shuffle join otherwise.
    """

    zip_of_city: DataFrame
    city_of_zip: DataFrame

    @classmethod
    def of(cls, zipcodes: DataFrame) -> PostalLookup:
        return cls(
            preferred_zip_by_city(zipcodes).select("city_key", "preferred_zip"),
            city_by_zip(zipcodes).select("zip_key", "city"),
        )

    def materialized(self) -> PostalLookup:
        """Return a copy with both lookups materialized, for jobs that reuse them."""
        return PostalLookup(
            materialize(self.zip_of_city), materialize(self.city_of_zip)
        )

    def impute_postal(self, accounts: DataFrame) -> DataFrame:
        """Add `shipping_zip_imputed` and `zip_source`, the column it was derived from."""
        df = _join_lookup(
            accounts, F.lower("shipping_city"), self.zip_of_city, "_by_shipping_city"
        )
        df = _join_lookup(
            df, F.lower("billing_city"), self.zip_of_city, "_by_billing_city"
        )
        fallback_order = {
            "shipping_zip": "shipping_zip",
            "shipping_city": "_by_shipping_city",
            "billing_zip": "billing_zip",
            "billing_city": "_by_billing_city",
        }
        sources = [
            F.when(F.isnotnull(column), source)
            for source, column in fallback_order.items()
        ]
        return df.select(
            *accounts.columns,
            F.coalesce(*fallback_order.values()).alias("shipping_zip_imputed"),
            F.coalesce(*sources, F.lit("none")).alias("zip_source"),
        )

    def backfill_city(self, imputed_df: DataFrame) -> DataFrame:
        """Fill `shipping_city` from the billing city, the imputed ZIP or the billing ZIP."""
        df = _join_lookup(
            imputed_df,
            F.col("shipping_zip_imputed"),
            self.city_of_zip,
            "_by_imputed_zip",
        )
        df = _join_lookup(df, F.col("billing_zip"), self.city_of_zip, "_by_billing_zip")
        city = F.coalesce(
            "shipping_city", "billing_city", "_by_imputed_zip", "_by_billing_zip"
        )
        return df.withColumn("shipping_city", city).select(imputed_df.columns)

    def repair(self, accounts: DataFrame) -> DataFrame:
        """Return each record's imputed shipping address. Supports batch and streaming input."""
        return self.backfill_city(self.impute_postal(accounts)).select(
            "row_id", ACCOUNT, "shipping_zip_imputed", "zip_source", "shipping_city"
        )


def canonical_address(accounts: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Return each account's most frequent imputed ZIP and city, computed independently."""
    lookup = PostalLookup.of(zipcodes)
    return aggregate_by_key(
        accounts, ACCOUNT, lambda df: ADDRESS_MODE_SUMMARY(lookup.repair(df))
    )


def address_levels(tables: Records, min_accounts: int) -> DataFrame:
    """Return every patron's `zip_level` and `city_level`, collapsing rare values to "other"."""
    canonical_df = canonical_address(tables.accounts, tables.zipcodes)
    levels_df = join_to_spine(tables.universe, [canonical_df], ACCOUNT).toDF(
        ACCOUNT, *ADDRESS_LEVEL_COLUMNS
    )
    return collapse_rare(materialize(levels_df), ADDRESS_LEVEL_COLUMNS, min_accounts)


def indicator_of(level: str) -> Column:
    """Build the indicator name for a row's value in one of the `ADDRESS_LEVEL_COLUMNS`."""
    return F.concat(F.lit(level.removesuffix("level")), level)


def active_indicators(levels_df: DataFrame) -> DataFrame:
    """Return a sparse one-hot encoding, with one row per account and active `indicator`."""
    indicators = F.array(*map(indicator_of, ADDRESS_LEVEL_COLUMNS))
    return levels_df.withColumn("indicator", F.explode(indicators)).drop(
        *ADDRESS_LEVEL_COLUMNS
    )


def indicator_columns(levels_df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map each indicator in `names` that is active for any account to a column name.

    Indicators are free text and may differ only in case, so the columns are numbered instead.
    """
    active_df = active_indicators(levels_df.select(*ADDRESS_LEVEL_COLUMNS)).filter(
        F.col("indicator").isin(list(names))
    )
    active_names = sorted(row.indicator for row in active_df.distinct().collect())
    return {name: f"indicator_{i}" for i, name in enumerate(active_names)}


def with_indicators(levels_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a 0/1 column for each of the `indicator_columns`."""

    def build_flag(name: str) -> Column:
        prefix, _, level = name.partition("_")
        return (F.col(f"{prefix}_level") == level).cast("int")

    return levels_df.select(
        "*", *(build_flag(name).alias(column) for name, column in columns.items())
    )


def index_indicators(active_df: DataFrame) -> DataFrame:
    """Assign each distinct indicator a zero-based `indicator_no`: ZIPs first, then cities."""
    sort_keys = [F.col("indicator").startswith("city_"), "indicator"]
    ranked_df = ordinal_rank(active_df.select("indicator").distinct(), sort_keys)
    return ranked_df.selectExpr("indicator", "int(rank - 1) AS indicator_no")
