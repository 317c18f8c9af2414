"""Clean and cast the source tables. Cleaning never drops rows or imputes values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import cells
from encore.functions.arithmetic import finite
from encore.operators.keyed import dedup_by_key, union_distinct_keys
from encore.operators.partitioning import KeyStats, HotKeys, collect_key_stats
from encore.sources.folder import SourceFolder
from encore.sources.schemas import DONATION_COLUMNS
from encore.storage.locations import PathLike

ACCOUNT = "account_id"


def _text_columns(*names: str) -> list[Column]:
    return [cells.text(name).alias(name) for name in names]


def _numeric_columns(*names: str) -> list[Column]:
    return [cells.number(name).alias(name) for name in names]


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Return account records with trimmed text, five-digit ZIPs and numeric donations."""
    return raw.select(
        "row_id",
        *_text_columns(ACCOUNT),
        cells.zip_code("shipping_zip_code").alias("shipping_zip"),
        *_text_columns("shipping_city"),
        cells.zip_code("billing_zip_code").alias("billing_zip"),
        *_text_columns("billing_city"),
        *_numeric_columns(*DONATION_COLUMNS),
    )


def clean_subscriptions(raw: DataFrame) -> DataFrame:
    """Return subscriptions with a season year, a hall join key, numeric columns and a 0/1 flag."""
    return raw.select(
        "row_id",
        *_text_columns(ACCOUNT, "season"),
        cells.season_year("season").alias("season_year"),
        *_text_columns("location"),
        cells.match_key("location").alias("location_key"),
        *_text_columns("section", "package"),
        *_numeric_columns("price_level", "no_seats", "subscription_tier"),
        cells.yes_no("multiple_subs").alias("multiple_subs_num"),
    )


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Return single-ticket purchases with a season year, numeric columns and a 0/1 flag."""
    return raw.select(
        "row_id",
        *_text_columns(ACCOUNT),
        cells.season_year("season").alias("season_year"),
        *_text_columns("location"),
        *_numeric_columns("concert_set", "price_level", "no_seats"),
        cells.yes_no("multiple_tickets").alias("multiple_tickets_num"),
        *_text_columns("marketing_source"),
    )


def clean_concerts(raw: DataFrame) -> DataFrame:
    """Return each concert's lead performer, name and join keys to subscriptions."""
    return raw.select(
        "row_id",
        cells.text("season").alias("season_key"),
        cells.match_key("location").alias("location_key"),
        cells.lead_name("who").alias("musician"),
        cells.text("concert_name").alias("concert"),
        *_text_columns("location"),
    )


def clean_zipcodes(raw: DataFrame) -> DataFrame:
    """Return ZIP code records with five-digit keys, short column names and finite metrics."""
    zip_type = cells.match_key("zipcodetype")
    return raw.select(
        "row_id",
        cells.zip_code("zipcode").alias("zip_key"),
        *_text_columns("city"),
        cells.match_key("city").alias("city_key"),
        F.coalesce(zip_type.rlike(r"standard|^s\z"), F.lit(False)).alias("is_standard"),
        finite(F.col("estimatedpopulation")).alias("pop"),
        finite(F.col("totalwages")).alias("wages"),
        finite(F.col("taxreturnsfiled")).alias("taxreturns"),
        finite(F.col("lat")).alias("lat"),
        finite(F.col("lon")).alias("lon"),
    )


def clean_labels(raw: DataFrame) -> DataFrame:
    """Return training labels, with values other than 0 or 1 set to null."""
    return raw.select(
        "row_id", *_text_columns(ACCOUNT), cells.label(F.col("label")).alias("label")
    )


def clean_requests(raw: DataFrame) -> DataFrame:
    """Return scoring requests, with the requested id as `account_id`."""
    return raw.select("row_id", cells.text("id").alias(ACCOUNT))


def first_account_rows(accounts: DataFrame) -> DataFrame:
    """Return each account's first record and its `record_count`. Also supports streaming input."""
    value_cols = [name for name in accounts.columns if name not in (ACCOUNT, "row_id")]
    deduped_df = dedup_by_key(accounts, ACCOUNT)
    return deduped_df.selectExpr(
        ACCOUNT, "row_id", "row_count AS record_count", *value_cols
    )


def history_before(purchases: DataFrame, cutoff: int) -> DataFrame:
    """Filter purchases to seasons that start before `cutoff`, excluding unparseable seasons."""
    return purchases.filter(F.col("season_year") < cutoff)


class Records:
    """Cleaned views of the raw source tables, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, raw: SourceFolder | Mapping[str, DataFrame]
    ) -> None:
        self.spark = spark
        self.raw = raw
        self._censuses: dict[str, KeyStats] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: PathLike) -> Records:
        return cls(spark, SourceFolder(spark, folder))

    def census(self, source: str) -> KeyStats:
        """Compute and cache a source's hot keys and row count. Only sampled ids are cleaned."""
        if source not in self._censuses:
            self._censuses[source] = collect_key_stats(
                self.raw[source], cells.text(ACCOUNT)
            )
        return self._censuses[source]

    def heavy_accounts(self, source: str) -> HotKeys:
        """Return a source's hot keys: the accounts with a large share of its rows."""
        return self.census(source).heavy

    @cached_property
    def accounts(self) -> DataFrame:
        return clean_accounts(self.raw["accounts"])

    @cached_property
    def subscriptions(self) -> DataFrame:
        return clean_subscriptions(self.raw["subscriptions"])

    @cached_property
    def tickets(self) -> DataFrame:
        return clean_tickets(self.raw["tickets"])

    @cached_property
    def concerts(self) -> DataFrame:
        return clean_concerts(self.raw["concerts"])

    @cached_property
    def zipcodes(self) -> DataFrame:
        return clean_zipcodes(self.raw["zipcodes"])

    @cached_property
    def labels(self) -> DataFrame:
        return clean_labels(self.raw["train_labels"])

    @cached_property
    def requests(self) -> DataFrame:
        return clean_requests(self.raw["score_requests"])

    @cached_property
    def patron_rows(self) -> int:
        """Total number of account and purchase rows, an upper bound on the number of patrons."""
        return sum(
            self.census(name).row_count
            for name in ("accounts", "subscriptions", "tickets")
        )

    @cached_property
    def universe(self) -> DataFrame:
        """All distinct patrons in account records or purchases, with the sources they appear in."""
        tables = {
            "accounts": self.accounts,
            "subscriptions": self.subscriptions,
            "tickets": self.tickets,
        }
        return union_distinct_keys(tables, ACCOUNT)
