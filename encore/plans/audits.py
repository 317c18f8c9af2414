"""Data quality reports on the source tables, to review before building features."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.features.purchases import union_purchases
from encore.features.records import ACCOUNT, Records
from encore.functions import cells
from encore.functions.arithmetic import finite
from encore.operators.keyed import key_counts, union_all
from encore.sources.schemas import DONATION_COLUMNS, POSTAL_NUMERIC_COLUMNS

Parser = Callable[[Column], Column]

PARSED_COLUMNS: dict[str, dict[str, Parser]] = {
    "accounts": {
        **dict.fromkeys(("shipping_zip_code", "billing_zip_code"), cells.zip_code),
        **dict.fromkeys(DONATION_COLUMNS, cells.number),
    },
    "subscriptions": {
        "season": cells.season_year,
        **dict.fromkeys(("price_level", "no_seats", "subscription_tier"), cells.number),
        "multiple_subs": cells.yes_no,
    },
    "tickets": {
        "season": cells.season_year,
        **dict.fromkeys(("concert_set", "price_level", "no_seats"), cells.number),
        "multiple_tickets": cells.yes_no,
    },
    "concerts": {"season": cells.season_year},
    "zipcodes": {
        "zipcode": cells.zip_code,
        **dict.fromkeys(POSTAL_NUMERIC_COLUMNS, finite),
    },
    "train_labels": {"label": cells.label},
}

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def _audit_columns(raw_df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    dtypes = dict(raw_df.dtypes)
    row_count = F.count("*")

    def build_column_metrics(name: str, parse: Parser) -> Column:
        value = (
            cells.text(name) if dtypes[name] == "string" else F.nanvl(name, F.lit(None))
        )
        non_null_count = F.count(value)
        valid_count = F.count(parse(F.col(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("missing_count"),
            valid_count.alias("valid_count"),
            (non_null_count - valid_count).alias("unreadable_count"),
        )

    metrics = F.array(
        [build_column_metrics(name, parse) for name, parse in parsers.items()]
    )
    return raw_df.agg(metrics.alias("columns")).select(F.inline("columns"))


def audit_values(cleaned: Records) -> DataFrame:
    """Count the missing, valid and unparseable values in each parsed column."""
    return union_all(
        _audit_columns(cleaned.raw[source], parsers).select(
            F.lit(source).alias("source"), "*"
        )
        for source, parsers in PARSED_COLUMNS.items()
    )


def audit_keys(cleaned: Records) -> DataFrame:
    """Report null, duplicate and orphaned account ids and key skew per source, in one shuffle."""
    tables = {
        "accounts": cleaned.accounts,
        "subscriptions": cleaned.subscriptions,
        "tickets": cleaned.tickets,
        "train_labels": cleaned.labels,
        "score_requests": cleaned.requests,
    }
    has_id, zero = F.isnotnull(ACCOUNT), F.lit(0)

    def build_key_metrics(source: str) -> Column:
        row_count = F.col(source)
        return F.struct(
            F.lit(source).alias("source"),
            F.coalesce(F.sum(row_count), zero).alias("row_count"),
            F.coalesce(F.sum(F.when(~has_id, row_count)), zero).alias(
                "missing_id_rows"
            ),
            F.count_if(has_id & (row_count > 0)).alias("distinct_ids"),
            F.count_if(has_id & (row_count > 1)).alias("repeated_ids"),
            F.count_if(has_id & (row_count > 0) & (F.col("accounts") == 0)).alias(
                "ids_without_account"
            ),
            F.coalesce(F.max(F.when(has_id, row_count)), zero).alias("largest_id_rows"),
        )

    metrics = F.array([build_key_metrics(source) for source in tables])
    return (
        key_counts(tables, ACCOUNT)
        .agg(metrics.alias("sources"))
        .select(F.inline("sources"))
    )


def estimate_season_audience(cleaned: Records) -> DataFrame:
    """Count each season's purchases and estimate its distinct and cumulative distinct buyers.

    Each task emits only one fixed-size HyperLogLog sketch per season, and the window runs over
    the merged sketches.
    """
    cumulative_window = Window.orderBy("season_year").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        union_purchases(cleaned.subscriptions, cleaned.tickets)
        .dropna(subset=[ACCOUNT, "season_year"])
        .groupBy("season_year")
        .agg(
            F.count("*").alias("purchase_rows"),
            F.hll_sketch_agg(ACCOUNT, SKETCH_BITS).alias("ids"),
        )
        .select(
            "season_year",
            "purchase_rows",
            F.hll_sketch_estimate("ids").alias("season_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
                "accounts_so_far"
            ),
        )
    )
