"""Purchase features before a cutoff season: recency, frequency, price, seats and preferences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, history_before
from encore.functions.arithmetic import months_since
from encore.operators.keyed import union_all
from encore.operators.partitioning import HotKeys, aggregate_by_key
from encore.operators.summaries import Summary

SUBSCRIPTION_SUMMARY = Summary(
    ACCOUNT,
    {
        "sub_season_year_max": ("season_year", "max"),
        "sub_season_year_min": ("season_year", "min"),
        "sub_season_year_count": ("season_year", "count"),
        "sub_season_year_nunique": ("season_year", "nunique"),
        "sub_season_year_mode": ("season_year", "mode"),
        "sub_price_level_mean": ("price_level", "mean"),
        "sub_price_level_max": ("price_level", "max"),
        "sub_price_level_min": ("price_level", "min"),
        "sub_no_seats_mean": ("no_seats", "mean"),
        "sub_no_seats_sum": ("no_seats", "sum"),
        "sub_location_nunique": ("location", "nunique"),
        "sub_section_mode": ("section", "mode"),
        "sub_package_mode": ("package", "mode"),
        "sub_multiple_subs_num_mode": ("multiple_subs_num", "mode"),
    },
)

# Analyst-facing aliases for some of the subscription statistics.
SUBSCRIPTION_ALIASES = {
    "sub_total_seats": "sub_no_seats_sum",
    "sub_avg_price": "sub_price_level_mean",
    "sub_counts": "sub_season_year_count",
    "sub_freq_location": "sub_location_nunique",
    "sub_freq_section": "sub_section_mode",
    "sub_freq_package": "sub_package_mode",
    "sub_freq_season": "sub_season_year_mode",
    "sub_freq_subscribers": "sub_multiple_subs_num_mode",
}

TICKET_SUMMARY = Summary(
    ACCOUNT,
    {
        "tkt_season_year_count": ("season_year", "count"),
        "tkt_season_year_nunique": ("season_year", "nunique"),
        "tkt_season_year_max": ("season_year", "max"),
        "tkt_price_level_mode": ("price_level", "mode"),
        "tkt_no_seats_sum": ("no_seats", "sum"),
        "tkt_no_seats_mode": ("no_seats", "mode"),
        "tkt_set_mode": ("concert_set", "mode"),
        "tkt_multiple_tickets_num_mode": ("multiple_tickets_num", "mode"),
        "tkt_marketing_source_mode": ("marketing_source", "mode"),
    },
)

CATEGORICAL_MODE_COLUMNS = (
    "sub_section_mode",
    "sub_package_mode",
    "tkt_marketing_source_mode",
)


def summarize_history(
    purchases: DataFrame, summary: Summary, cutoff: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Aggregate purchases for seasons before `cutoff` into one row per account."""
    return aggregate_by_key(
        purchases, ACCOUNT, lambda df: summary(history_before(df, cutoff)), hot_keys
    )


def summarize_buyers(
    purchases: DataFrame,
    summary: Summary,
    cutoff: int,
    hot_keys: HotKeys | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute `summarize_history` plus null rows for buyers without history, in a single pass."""
    summary_with_count = Summary(
        ACCOUNT, {**summary.statistics, "_history": ("season_year", "count")}
    )
    input_cols = dict.fromkeys(
        column for column, _ in summary_with_count.statistics.values()
    )
    masked_cols = {
        name: F.expr(f"IF(season_year < {cutoff}, {name}, NULL)") for name in input_cols
    }
    all_buyers_df = aggregate_by_key(
        purchases,
        ACCOUNT,
        lambda df: summary_with_count(df.withColumns(masked_cols)),
        hot_keys,
        gathering=lambda df: summary_with_count.gathered(
            df.withColumns(masked_cols), partitioned=True
        ),
        row_count=row_count,
    )
    stat_exprs = [
        f"IF(_history > 0, {name}, NULL) AS {name}" for name in summary.statistics
    ]
    return all_buyers_df.selectExpr(ACCOUNT, *stat_exprs)


def with_recency(stats_df: DataFrame, cutoff: int) -> DataFrame:
    """Add recency columns and analyst-facing aliases to the subscription statistics."""
    return stats_df.withColumns(
        {
            "sub_last_season": F.col("sub_season_year_max"),
            "sub_months_since_last": months_since(F.col("sub_season_year_max"), cutoff),
            **{
                k: F.col(v)
                for k, v in SUBSCRIPTION_ALIASES.items()
                if v in stats_df.columns
            },
        }
    )


def subscription_profile(
    subscriptions: DataFrame, cutoff: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute per-account subscription statistics, including the `with_recency` columns."""
    stats_df = summarize_history(subscriptions, SUBSCRIPTION_SUMMARY, cutoff, hot_keys)
    return with_recency(stats_df, cutoff)


def ticket_profile(
    tickets: DataFrame, cutoff: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute per-account single-ticket statistics."""
    return summarize_history(tickets, TICKET_SUMMARY, cutoff, hot_keys)


def union_purchases(subscriptions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union subscription and ticket purchases, tagging each row with its `source`."""
    common_cols = ["row_id", ACCOUNT, "season_year", "price_level", "no_seats"]
    return union_all(
        df.select(F.lit(source).alias("source"), *common_cols)
        for source, df in (("subscriptions", subscriptions), ("tickets", tickets))
    )


def season_totals(subscriptions: DataFrame) -> DataFrame:
    """Compute additive totals per account and season, which roll up to any cutoff's snapshot."""
    return (
        subscriptions.dropna(subset=[ACCOUNT, "season_year"])
        .groupBy(ACCOUNT, "season_year")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("no_seats").alias("seats"),
            F.sum("price_level").alias("price_sum"),
            F.count("price_level").alias("prices"),
        )
    )


def season_snapshots(totals: DataFrame, cutoffs: Iterable[int]) -> DataFrame:
    """Build point-in-time snapshots of each account's subscriptions before each cutoff season."""
    last_season = F.max("season_year")
    return (
        totals.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter("season_year < cutoff")
        .groupBy("cutoff", ACCOUNT)
        .agg(
            F.sum("purchases").alias("sub_counts"),
            F.count("*").alias("sub_season_year_nunique"),
            last_season.alias("sub_last_season"),
            months_since(last_season, F.col("cutoff")).alias("sub_months_since_last"),
            F.coalesce(F.sum("seats"), F.lit(0.0)).alias("sub_total_seats"),
            F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("sub_avg_price"),
        )
    )
