"""Affinity features: each subscriber's top performer and hall by exposure count.

A subscription is *exposed* to every lead performer who played its hall in its season. Seasons are
joined on their text and halls case-insensitively. A performer is counted once per distinct
spelling of the hall in the concerts table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from encore.features.records import ACCOUNT, history_before
from encore.operators.columns import create_small_table
from encore.operators.partitioning import HotKeys, aggregate_by_key
from encore.operators.summaries import merge_tallies, make_value_counter
from encore.storage.scratch import materialize

FAVORITE_COLUMNS = ("musician_mode", "location_mode")

# Size limits for sending the full programme to every task: rows, and musician-by-slot matrix cells.
MAX_PROGRAMME_ROWS = 20_000
MAX_PROGRAMME_CELLS = 2_000_000

_CONCERT_JOIN_KEYS = ["season_key", "location_key"]

# Encode a name's leading bytes as an integer that is non-decreasing in name sort order.
_NAME_PREFIX_BYTES = 3
_NAME_PREFIX_SQL = (
    f"bigint(conv(hex(rpad(binary(musician), {_NAME_PREFIX_BYTES})), 16, 10))"
)


def build_programme(concerts: DataFrame) -> DataFrame:
    """Return lead performers (null if unnamed) per season and hall, weighted by `spellings`."""
    return (
        concerts.dropna(subset=_CONCERT_JOIN_KEYS)
        .groupBy(*_CONCERT_JOIN_KEYS, "musician")
        .agg(F.count_distinct("location").alias("spellings"))
    )


def performer_exposure(subscriptions: DataFrame, played: DataFrame) -> DataFrame:
    """Return one row per subscription and matching programme `musician`, with its `exposures`.

    A subscription that matches no concert has one exposure to a null musician.
    """
    return (
        subscriptions.filter(F.isnotnull(ACCOUNT))
        .withColumnRenamed("season", "season_key")
        .join(played, _CONCERT_JOIN_KEYS, "left")
        .withColumn("exposures", F.coalesce("spellings", F.lit(1)))
    )


def _aggregate_exposures(exposures_df: DataFrame) -> DataFrame:
    return merge_tallies(
        exposures_df.selectExpr(ACCOUNT, "musician", "location_key", "exposures AS n")
    )


def exposure_tallies(subscriptions: DataFrame, played: DataFrame) -> DataFrame:
    """Count exposures `n` per account, musician and hall. Counts are additive across batches."""
    return _aggregate_exposures(performer_exposure(subscriptions, played))


def _top_musician_and_hall(tallies: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Return each account's top `musician` and `hall`, as one struct per count column.

    Rows with a null count are excluded from that column's ranking.
    """

    def top_by_count(count_col: str, name_col: str, *extra_cols: Column) -> Column:
        sort_key = F.struct(
            F.isnull(name_col),
            (-F.col(count_col)).alias("rarity"),
            name_col,
            *extra_cols,
        )
        return F.min(F.when(F.isnotnull(count_col), sort_key))

    per_musician_df = tallies.groupBy(ACCOUNT, "musician").agg(
        *(F.sum(c).alias(c) for c in counts),
        *(
            top_by_count(c, "location_key")["location_key"].alias(f"{c}_hall")
            for c in counts
        ),
    )
    agg_exprs = (
        top_by_count(c, "musician", F.col(f"{c}_hall").alias("hall")).alias(c)
        for c in counts
    )
    return per_musician_df.groupBy(ACCOUNT).agg(*agg_exprs)


def pick_favorites(tallies: DataFrame) -> DataFrame:
    """Return each account's top musician, with that musician's `exposures` and top hall.

    Nulls sort last, so a null musician is only selected if the account has no named musician.
    That group then holds all of the account's exposures, so its hall is the overall mode.
    Ties are broken by ascending name.
    """
    return _top_musician_and_hall(tallies, ["n"]).select(
        ACCOUNT,
        F.col("n.musician").alias("musician_mode"),
        F.when(F.isnull("n.musician"), 0)
        .otherwise(-F.col("n.rarity"))
        .alias("exposures"),
        F.col("n.hall").alias("location_mode"),
    )


def candidate_exposure_counts(subscriptions: DataFrame, played: DataFrame) -> DataFrame:
    """Return `exposure_tallies` for musicians sharing a name prefix with the account's favorite.

    Spark needs a sort aggregate to find the smallest string, but uses a hash aggregate for
    numbers. Finding the favorite's numeric prefix first leaves few rows to sort.
    """
    prefixed_df = played.withColumn("initials", F.expr(_NAME_PREFIX_SQL))
    grouped = performer_exposure(subscriptions, prefixed_df).groupBy(
        ACCOUNT, "musician", "initials"
    )
    score = F.sum("exposures") * 256**_NAME_PREFIX_BYTES - F.col("initials")
    scores_df = grouped.agg(score.alias("merit"))
    top_prefix_df = scores_df.groupBy(ACCOUNT).agg(
        F.max_by("initials", "merit").alias("best")
    )
    exposures_df = performer_exposure(
        subscriptions.join(top_prefix_df.hint("shuffle_hash"), ACCOUNT), prefixed_df
    )
    return _aggregate_exposures(exposures_df.filter("initials <=> best"))


def _fits_in_task(played: Sequence[Row]) -> bool:
    slots = {(row.season_key, row.location_key) for row in played}
    cell_count = len(slots) * len({row.musician for row in played})
    return len(played) <= MAX_PROGRAMME_ROWS and cell_count <= MAX_PROGRAMME_CELLS


def _compute_favorites_by_partition(
    subscriptions: DataFrame, played: Sequence[Row]
) -> DataFrame:
    """Compute the equivalent of `pick_favorites(exposure_tallies(...))` within each partition.

    `subscriptions` must be partitioned by account. Each task processes one musician at a time, so
    it holds a few numbers per subscription in memory rather than a count per account and musician.
    """
    musicians = [None, *sorted({row.musician for row in played} - {None})]
    musician_ids = {name: i for i, name in enumerate(musicians)}
    slot_keys = sorted({(row.season_key, row.location_key) for row in played})
    slot_ids = {key: i for i, key in enumerate(slot_keys, start=1)}
    # Exposures by musician and (season, hall) slot. Slot 0 means no matching concert, which counts
    # as one exposure to the null musician.
    weights = np.zeros((len(musicians), len(slot_keys) + 1))
    count_values = make_value_counter()
    weights[0, 0] = 1
    for season, hall, musician, spellings in played:
        weights[musician_ids[musician], slot_ids[season, hall]] = spellings

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        table = pa.Table.from_batches(partition_batches)
        accounts = table[ACCOUNT].unique()
        slots = table["slot"].fill_null(0).to_numpy()
        account_indices = (
            pc.index_in(table[ACCOUNT], accounts).to_numpy().astype(np.int64)
        )
        favorite_ids, max_exposures = np.zeros((2, len(accounts)), np.int64)
        for musician_id in range(1, len(musicians)):
            exposures = np.bincount(account_indices, weights[musician_id].take(slots))
            is_new_max = exposures > max_exposures
            favorite_ids[is_new_max], max_exposures[is_new_max] = (
                musician_id,
                exposures[is_new_max],
            )
        n = weights[favorite_ids[account_indices], slots]
        hall_stats = count_values(
            account_indices[n > 0],
            len(accounts),
            table["location_key"].filter(n > 0),
            n[n > 0],
        )
        columns = [
            accounts,
            pa.array(musicians, pa.string()).take(favorite_ids),
            max_exposures,
            hall_stats("mode"),
        ]
        yield pa.record_batch(
            columns, [ACCOUNT, "musician_mode", "exposures", "location_mode"]
        )

    slot_lookup_df = create_small_table(
        subscriptions.sparkSession,
        ((*key, slot_id) for key, slot_id in slot_ids.items()),
        "season string, location_key string, slot bigint",
    )
    joined_df = subscriptions.join(
        F.broadcast(slot_lookup_df), ["season", "location_key"], "left"
    )
    schema = f"{ACCOUNT} string, musician_mode string, exposures bigint, location_mode string"
    return joined_df.select(ACCOUNT, "location_key", "slot").mapInArrow(
        process_partition, schema
    )


def favorites(
    subscriptions: DataFrame,
    concerts: DataFrame,
    cutoff: int | None = None,
    heavy: HotKeys | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Compute each subscriber's favorites over all seasons, or only those before `cutoff`."""
    # Materialize the programme so Spark broadcasts it based on its actual size and the
    # subscriptions keep their partitioning.
    programme_df = materialize(build_programme(concerts))
    programme_rows = programme_df.limit(MAX_PROGRAMME_ROWS + 1).collect()

    def apply_cutoff(df: DataFrame) -> DataFrame:
        return df if cutoff is None else history_before(df, cutoff)

    def aggregate_favorites(df: DataFrame) -> DataFrame:
        return pick_favorites(exposure_tallies(apply_cutoff(df), programme_df))

    def aggregate_partitioned(df: DataFrame) -> DataFrame:
        if _fits_in_task(programme_rows):
            return _compute_favorites_by_partition(apply_cutoff(df), programme_rows)
        return pick_favorites(candidate_exposure_counts(apply_cutoff(df), programme_df))

    return aggregate_by_key(
        subscriptions,
        ACCOUNT,
        aggregate_favorites,
        heavy,
        gathering=aggregate_partitioned,
        row_count=row_count,
    )


def historical_favorites(
    subscriptions: DataFrame, concerts: DataFrame, cutoff: int
) -> DataFrame:
    """Compute each subscriber's favorites before `cutoff` and compare them with all-time favorites.

    `differs` flags a mismatch, showing where sales from the cutoff onward leak into the features.
    Both periods are aggregated in one pass, so the subscriptions are shuffled and joined once.
    """
    programme_df = build_programme(concerts)

    def aggregate_favorites(df: DataFrame) -> DataFrame:
        exposures_df = performer_exposure(df, programme_df)
        counts_df = exposures_df.groupBy(ACCOUNT, "musician", "location_key").agg(
            F.sum("exposures").alias("ever"),
            F.sum(F.when(F.col("season_year") < cutoff, F.col("exposures"))).alias(
                "past"
            ),
        )
        return _top_musician_and_hall(counts_df, ["ever", "past"])

    return aggregate_by_key(subscriptions, ACCOUNT, aggregate_favorites).selectExpr(
        ACCOUNT,
        "past.musician AS musician_mode",
        "past.hall AS location_mode",
        "NOT (past.musician <=> ever.musician AND past.hall <=> ever.hall) AS differs",
    )
