"""Geographic features from an account's ZIP code: population, income and coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.features.addresses import PostalLookup
from encore.features.records import ACCOUNT
from encore.functions.arithmetic import safe_divide
from encore.operators.encoding import one_hot
from encore.operators.keyed import dedup_by_key
from encore.operators.ordering import (
    UNKNOWN_TIER,
    ordinal_rank,
    quantile_tier,
    tier_by_cuts,
)
from encore.operators.partitioning import KeyStats, reduce_by_key
from encore.operators.quantiles import median_by_key, approx_quantiles
from encore.session import run_concurrently

INCOME = "zip_avg_wage_per_return"
ZIP_METRIC_COLUMNS = ("pop", "wages", "taxreturns", "lat", "lon")
RATIOS = {
    INCOME: ("wages", "taxreturns"),
    "zip_taxreturns_per_capita": ("taxreturns", "pop"),
    "zip_wages_per_capita": ("wages", "pop"),
}
AREA_FEATURES = ("pop", "wages", "taxreturns", *RATIOS, "lat", "lon")

INCOME_TIERS = ("low", "mid", "high", "very_high")
POPULATION_TIERS = ("rural", "suburban", "urban", "dense_urban")

# Maps each tier column to its source metric and tier labels.
TIERS = {"income_tier": (INCOME, INCOME_TIERS), "pop_tier": ("pop", POPULATION_TIERS)}


def zip_demographics(zipcodes: DataFrame) -> DataFrame:
    """Return one row per ZIP with the median of each metric and the ratios of those medians."""
    return (
        median_by_key(zipcodes, "zip_key", ZIP_METRIC_COLUMNS)
        .withColumns(
            {name: safe_divide(*operands) for name, operands in RATIOS.items()}
        )
        .select("zip_key", *AREA_FEATURES)
    )


def _join_zip_metrics(
    accounts: DataFrame, zipcodes: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    imputed_df = PostalLookup.of(zipcodes).impute_postal(accounts)
    # Safe to broadcast at any input size: five-digit ZIPs cap the table at 100,000 narrow rows.
    return imputed_df.withColumnRenamed("shipping_zip_imputed", "zip_key").join(
        F.broadcast(metrics_df), "zip_key", "left"
    )


def enrich_first_match(accounts: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Add each account record's imputed `zip_key` and the metrics from that ZIP's first record."""
    metrics_df = dedup_by_key(zipcodes, "zip_key").select(
        "zip_key", *ZIP_METRIC_COLUMNS
    )
    return _join_zip_metrics(accounts, zipcodes, metrics_df)


def enrich_with_demographics(
    accounts: DataFrame, zipcodes: DataFrame, key_stats: KeyStats | None = None
) -> DataFrame:
    """Join each account's first record to the demographics of its imputed ZIP, null if unknown."""
    deduped_df = reduce_by_key(
        accounts, ACCOUNT, lambda df: dedup_by_key(df, ACCOUNT), key_stats
    )
    return _join_zip_metrics(deduped_df, zipcodes, zip_demographics(zipcodes))


def with_income_rank(enriched_df: DataFrame) -> DataFrame:
    """Add an ascending 1-based `income_rank`, breaking ties by `row_id`; null if income is null."""
    ranked_df = ordinal_rank(
        enriched_df, [F.asc_nulls_last(INCOME), "row_id"], "income_rank"
    )
    return ranked_df.withColumn(
        "income_rank", F.when(F.isnotnull(INCOME), F.col("income_rank"))
    )


def income_tier(enriched_df: DataFrame) -> Column:
    """Bucket accounts into four equal-sized income tiers, breaking ties by `row_id`.

    Computing the tier boundaries scans `enriched_df`, so it should be materialized.
    """
    return quantile_tier(enriched_df, INCOME, "row_id", INCOME_TIERS)


def population_tier(enriched_df: DataFrame) -> Column:
    """Bucket accounts by ZIP population, in the same way as `income_tier`."""
    return quantile_tier(enriched_df, "pop", "row_id", POPULATION_TIERS)


def with_approx_income_tier(enriched_df: DataFrame) -> DataFrame:
    """Add approximate quartile boundaries `cut_1` to `cut_3` and the resulting `income_tier`.

    Rows are not ranked, so equal incomes share a tier and tiers can differ in size.
    """
    probabilities = [i / len(INCOME_TIERS) for i in range(1, len(INCOME_TIERS))]
    cuts = enriched_df.agg(approx_quantiles(INCOME, probabilities)).first()[0] or [
        None
    ] * len(probabilities)
    return enriched_df.withColumns(
        {f"cut_{i}": F.lit(cut).cast("double") for i, cut in enumerate(cuts, start=1)}
    ).withColumn("income_tier", tier_by_cuts(F.col(INCOME), cuts, INCOME_TIERS))


def tiers(enriched_df: DataFrame) -> dict[str, Column]:
    """Build the `income_tier` and `pop_tier` expressions concurrently."""
    income, population = run_concurrently(
        enriched_df.sparkSession,
        lambda: income_tier(enriched_df),
        lambda: population_tier(enriched_df),
    )
    return {"income_tier": income, "pop_tier": population}


def tier_floors(tiered_df: DataFrame) -> DataFrame:
    """Return the `lowest` value per tier column (`field`) and `tier`, for accounts with `tiers`."""
    tier_structs = (
        F.expr(f"struct('{name}' AS field, {name} AS tier, {metric} AS value)")
        for name, (metric, _) in TIERS.items()
    )
    unpivoted_df = tiered_df.select(F.inline(F.array(*tier_structs))).filter(
        F.col("tier") != UNKNOWN_TIER
    )
    return unpivoted_df.groupBy("field", "tier").agg(F.min("value").alias("lowest"))


def with_stored_tiers(
    enriched_df: DataFrame, stored_tiers_df: DataFrame, lower_bounds_df: DataFrame
) -> DataFrame:
    """Add the `tiers` columns using stored per-account tiers and their `tier_floors`.

    Previously ranked accounts keep their tiers. Others get the highest tier whose lower bound is
    at or below their value, falling back to the lowest tier. A metric with no stored tiers stays
    "unknown" for all accounts.
    """
    lower_bounds = {
        (field, tier): value for field, tier, value in lower_bounds_df.collect()
    }

    def assign_tier(name: str) -> Column:
        metric, labels = TIERS[name]
        if (name, labels[0]) not in lower_bounds:
            return F.when(F.isnotnull("row_id"), UNKNOWN_TIER)
        tier = F.when(F.isnotnull(metric), labels[0])
        for label in (label for label in labels[1:] if (name, label) in lower_bounds):
            tier = F.when(F.col(metric) >= lower_bounds[name, label], label).otherwise(
                tier
            )
        return tier

    lookup_df = stored_tiers_df.select(ACCOUNT, F.struct(*TIERS).alias("_ranked"))
    stored_tiers = F.col("_ranked")
    tier_exprs = {
        name: F.when(stored_tiers.isNull(), assign_tier(name)).otherwise(
            stored_tiers[name]
        )
        for name in TIERS
    }
    return (
        enriched_df.join(lookup_df, ACCOUNT, "left")
        .withColumns(tier_exprs)
        .drop("_ranked")
    )


def area_features() -> dict[str, Column]:
    """Build the ZIP-level feature expressions for enriched accounts, filling nulls with 0."""
    return {name: F.coalesce(name, F.lit(0.0)) for name in AREA_FEATURES}


def tier_flags() -> dict[str, Column]:
    """One-hot encode the `tiers` columns. A missing value has no tier, so no flag is set."""
    return {
        **one_hot(F.col("income_tier"), (*INCOME_TIERS, UNKNOWN_TIER), "inc_tier"),
        **one_hot(F.col("pop_tier"), (*POPULATION_TIERS, UNKNOWN_TIER), "pop_tier"),
    }


def geo_features() -> dict[str, Column]:
    """Combine the area features and tier flags, for enriched accounts with `tiers` columns."""
    return area_features() | tier_flags()
