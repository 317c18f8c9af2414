"""The account feature table: one row per known patron.

It is built in two phases. First, a single job computes and materializes the per-account features.
Every feature block is aggregated to one row per account before it is joined, which avoids key skew,
and the set of patrons is derived from the blocks themselves. Then the features that depend on other
accounts (major donor flag, tiers, codes and levels) are added to the materialized table.

An account missing from a block's source has null in all of that block's columns, 0 as its
affinity codes and "other" as its address levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.features import addresses, affinity, geography, purchases
from encore.features.donors import donor_features, major_donor_threshold
from encore.features.records import ACCOUNT, Records
from encore.operators.encoding import (
    frequent_levels,
    collapse_unknown_levels,
    label_codes,
    label_encode,
)
from encore.operators.partitioning import repartition_by_row_count
from encore.session import run_concurrently
from encore.settings import DEFAULT_SETTINGS, Settings
from encore.sources.schemas import DONATION_COLUMNS
from encore.storage.clustered import ClusteredTables
from encore.storage.scratch import materialize

# Source rows per join task. In the worst case, every row belongs to a different account.
ROWS_PER_JOIN = 1_000_000

_FIRST_RECORD_COLUMNS = ("row_id", *DONATION_COLUMNS, *geography.AREA_FEATURES)


@dataclass(frozen=True)
class FeatureBasis:
    """The settings and fitted state needed to rebuild the features consistently.

    Attributes:
        codes: The `label_codes` of the favorite performer and hall.
        levels: The `frequent_levels` of ZIP and city. Like `tiers` and `tier_floors`, it is None
            for a table that only has the candidate features.
        tiers: Both tiers of every account that had a record.
        tier_floors: The minimum value in each tier.
        indicators: The column of each address indicator used by a model.
    """

    target_season: int
    history_only_affinity: bool
    major_donor_threshold: float
    codes: DataFrame
    levels: DataFrame | None = None
    tiers: DataFrame | None = None
    tier_floors: DataFrame | None = None
    indicators: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FeatureTable:
    """Features and their metadata. Rows that were read from storage can be looked up in `stored`."""

    rows: DataFrame
    basis: FeatureBasis
    stored: ClusteredTables | None = None

    def narrowed_to(self, accounts: DataFrame) -> FeatureTable:
        """Return a table with at least these accounts' rows, pruning the scan where possible."""
        return (
            FeatureTable(self.stored.read(accounts), self.basis)
            if self.stored
            else self
        )


def _build_base_features(
    records: Records,
    config: Settings | FeatureBasis,
    excluded_columns: Sequence[str],
    further_blocks: Sequence[DataFrame] = (),
) -> DataFrame:
    cutoff = config.target_season
    source_row_count = records.patron_rows

    def join_on_account(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        left, right = (
            repartition_by_row_count(df, [ACCOUNT], source_row_count, ROWS_PER_JOIN)
            for df in (left, right)
        )
        return left.join(right, ACCOUNT, how)

    def build_subscription_features() -> DataFrame:
        df = records.subscriptions
        skewed_accounts = records.heavy_accounts("subscriptions")
        row_count = records.census("subscriptions").row_count
        summary = purchases.SUBSCRIPTION_SUMMARY.without(excluded_columns)
        stats_df = purchases.summarize_buyers(
            df, summary, cutoff, skewed_accounts, row_count
        )
        profile_df = purchases.with_recency(stats_df, cutoff)
        affinity_cutoff = cutoff if config.history_only_affinity else None
        favorites_df = affinity.favorites(
            df, records.concerts, affinity_cutoff, skewed_accounts, row_count
        )
        return join_on_account(profile_df, favorites_df.drop("exposures"), "left")

    def build_ticket_features() -> DataFrame:
        df = records.tickets
        skewed_accounts = records.heavy_accounts("tickets")
        row_count = records.census("tickets").row_count
        summary = purchases.TICKET_SUMMARY.without(excluded_columns)
        return purchases.summarize_buyers(
            df, summary, cutoff, skewed_accounts, row_count
        )

    def enrich_accounts() -> DataFrame:
        table_stats = records.census("accounts")
        return geography.enrich_with_demographics(
            records.accounts, records.zipcodes, table_stats
        )

    subscriptions_df, tickets_df, accounts_df = run_concurrently(
        records.spark,
        build_subscription_features,
        build_ticket_features,
        enrich_accounts,
    )
    buyers_df = join_on_account(subscriptions_df, tickets_df, "full")
    patrons_df = join_on_account(
        buyers_df, accounts_df.select(ACCOUNT, *_FIRST_RECORD_COLUMNS), "full"
    )
    base_df = patrons_df.select(
        *patrons_df.drop(*affinity.FAVORITE_COLUMNS).columns, *affinity.FAVORITE_COLUMNS
    )
    for block_df in further_blocks:
        base_df = join_on_account(base_df, block_df, "left")
    return materialize(base_df)


def _build_features_and_threshold(
    records: Records,
    settings: Settings,
    excluded_columns: Sequence[str],
    further_blocks: Sequence[DataFrame],
) -> tuple[DataFrame, float]:
    return run_concurrently(
        records.spark,
        lambda: _build_base_features(
            records, settings, excluded_columns, further_blocks
        ),
        lambda: major_donor_threshold(records.accounts, settings.major_donor_quantile),
    )


def _fit_feature_metadata(
    base_df: DataFrame, settings: Settings, threshold: float
) -> FeatureBasis:
    codes_df = label_codes(base_df, affinity.FAVORITE_COLUMNS)
    return FeatureBasis(
        settings.target_season, settings.history_only_affinity, threshold, codes_df
    )


def _finished(
    base_df: DataFrame, metadata: FeatureBasis, area_features: Mapping[str, Column]
) -> DataFrame:
    """Add label codes and replace the first-record columns with features (null if no record)."""
    encoded_df = label_encode(base_df, affinity.FAVORITE_COLUMNS, metadata.codes)
    features = {**donor_features(metadata.major_donor_threshold), **area_features}
    start = encoded_df.columns.index("row_id")
    derived = [
        F.when(F.isnotnull("row_id"), value).alias(name)
        for name, value in features.items()
    ]
    before = encoded_df.columns[:start]
    after = encoded_df.columns[start + len(_FIRST_RECORD_COLUMNS) :]
    return encoded_df.select(*before, *derived, *after)


def candidate_features(
    records: Records,
    settings: Settings = DEFAULT_SETTINGS,
    further_blocks: Sequence[DataFrame] = (),
) -> FeatureTable:
    """Build the 44 numeric candidate features, along with the labels of the affinity codes.

    This skips the categorical modes, tier flags and address levels of `account_features`, which
    avoids any global sort of the accounts. `further_blocks` are joined in the first phase.
    """
    base_df, threshold = _build_features_and_threshold(
        records, settings, purchases.CATEGORICAL_MODE_COLUMNS, further_blocks
    )
    metadata = _fit_feature_metadata(base_df, settings, threshold)
    return FeatureTable(
        _finished(base_df, metadata, geography.area_features()), metadata
    )


def _most_frequent_address(records: Records) -> DataFrame:
    address_df = addresses.canonical_address(records.accounts, records.zipcodes)
    return address_df.toDF(ACCOUNT, *addresses.ADDRESS_LEVEL_COLUMNS)


def build_features_from_metadata(records: Records, metadata: FeatureBasis) -> DataFrame:
    """Build the numeric features for new records using previously fitted metadata.

    If the metadata has tiers and address levels, the result includes them with their flags and
    indicators. Nothing is fitted, so no account's features depend on another account's rows.
    """
    if metadata.levels is None:
        base_df = _build_base_features(
            records, metadata, purchases.CATEGORICAL_MODE_COLUMNS
        )
        return _finished(base_df, metadata, geography.area_features())
    base_df = _build_base_features(
        records,
        metadata,
        purchases.CATEGORICAL_MODE_COLUMNS,
        [_most_frequent_address(records)],
    )
    collapsed_df = collapse_unknown_levels(
        base_df, addresses.ADDRESS_LEVEL_COLUMNS, metadata.levels
    )
    tiered_df = geography.with_stored_tiers(
        collapsed_df, metadata.tiers, metadata.tier_floors
    )
    features_df = _finished(tiered_df, metadata, geography.geo_features())
    return addresses.with_indicators(features_df, metadata.indicators)


def account_features(
    records: Records,
    settings: Settings = DEFAULT_SETTINGS,
    further_blocks: Sequence[DataFrame] = (),
) -> FeatureTable:
    """Build all features: subscriptions, tickets, donations, area, tiers, affinity, address levels."""
    blocks = [_most_frequent_address(records), *further_blocks]
    base_df, threshold = _build_features_and_threshold(records, settings, (), blocks)

    def collapse_rare_levels() -> tuple[DataFrame, DataFrame]:
        frequent_df = frequent_levels(
            base_df, addresses.ADDRESS_LEVEL_COLUMNS, settings.min_level_accounts
        )
        levels_df = materialize(frequent_df)
        return (
            collapse_unknown_levels(
                base_df, addresses.ADDRESS_LEVEL_COLUMNS, levels_df
            ),
            levels_df,
        )

    metadata, (collapsed_df, levels_df), tier_columns = run_concurrently(
        records.spark,
        lambda: _fit_feature_metadata(base_df, settings, threshold),
        collapse_rare_levels,
        lambda: geography.tiers(base_df),
    )
    tiered_df = base_df.filter("row_id IS NOT NULL").withColumns(tier_columns)
    tier_floors_df = geography.tier_floors(tiered_df)
    account_tiers_df = tiered_df.select(ACCOUNT, *tier_columns)
    metadata = replace(
        metadata, levels=levels_df, tiers=account_tiers_df, tier_floors=tier_floors_df
    )
    features_df = _finished(
        collapsed_df.withColumns(tier_columns), metadata, geography.geo_features()
    )
    return FeatureTable(features_df.drop(*tier_columns), metadata)
