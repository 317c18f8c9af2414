"""Incremental maintenance of persisted per-account tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.features import purchases
from encore.features.records import ACCOUNT, history_before
from encore.operators.keyed import dedup_by_key
from encore.operators.partitioning import aggregate_by_key
from encore.operators.summaries import Summary, merge_tallies
from encore.session import map_concurrently
from encore.storage.clustered import ClusteredTables, LookupResult
from encore.storage.keyed_table import KeyedTable
from encore.storage.locations import Location
from encore.storage.scratch import materialize
from encore.storage.store import StoredTable

Transform = Callable[[DataFrame], DataFrame]

# Lookup budget: the maximum read amplification (stored rows read per incoming partial aggregate),
# and a row count whose read cost is small compared with job startup overhead.
MAX_REREAD = 10
SMALL_LOOKUP_ROWS = 100_000

# Final aggregation does not fan out rows, so a task can handle more partial aggregates than purchases.
TALLIES_PER_TASK = 1_000_000


class IncrementalProfile:
    """A persisted table of exact per-account statistics, updated incrementally from batches of rows.

    `partial_agg` reduces rows to additive counts `n`, and `final_agg` turns an account's counts into
    its profile. A batch's partial aggregates are written first. To finalize the batch, the partial
    aggregates of only the affected accounts are looked up by key range, and their profiles are
    recomputed and upserted.

    For a small batch with scattered keys, that lookup would scan most of the table. If it would read
    more than `max_read_amplification` stored rows per incoming partial aggregate, the batch is
    deferred until enough batches accumulate to justify one pass. Total work therefore scales with
    the size of the batches, not of the table. `read` stays exact in the meantime: it recomputes the
    pending accounts on the fly, at the cost of that lookup.
    """

    def __init__(
        self,
        folder: Location,
        partial_agg: Transform,
        final_agg: Transform,
        max_read_amplification: float = MAX_REREAD,
    ) -> None:
        self._tallies = KeyedTable(folder / "tallies", ACCOUNT, merge_tallies)
        self._profiles = KeyedTable(folder / "profiles", ACCOUNT)
        self._last_waiting = folder / "WAITING"
        self._tally = partial_agg
        self._finish = final_agg
        self._max_reread = max_read_amplification

    @classmethod
    def of_history(
        cls, folder: Location, summary: Summary, cutoff: int
    ) -> IncrementalProfile:
        """Create a profile table that summarizes incoming purchases from seasons before `cutoff`."""
        return cls(
            folder,
            lambda rows: summary.tally(history_before(rows, cutoff)),
            summary.finish,
        )

    def apply(self, rows: DataFrame, batch_id: str) -> None:
        """Merge a batch idempotently: each `batch_id` is counted only once."""
        self._catch_up()
        if not self._tallies.has(batch_id):
            self._tallies.write(aggregate_by_key(rows, ACCOUNT, self._tally), batch_id)
            self._catch_up()
        self._tallies.compact()
        self._profiles.compact()

    def settle(self) -> None:
        """Upsert the profiles of all pending accounts regardless of cost, e.g. before many reads."""
        if (latest_batch_id := self.last_delivery) != self._profiles.last_part:
            self._profiles.write(
                self._finished(self._unsettled(latest_batch_id).rows), latest_batch_id
            )

    @property
    def last_delivery(self) -> str | None:
        """The ID of the last merged batch, whether finalized or pending."""
        pending_batch_id = (
            self._last_waiting.read_text() if self._last_waiting.exists() else None
        )
        return max(
            self._profiles.last_part, pending_batch_id, key=self._tallies.version_of
        )

    def read(self) -> DataFrame:
        """Return the profiles as of the last completed merge."""
        stored_df = self._profiles.read()
        latest_batch_id = self.last_delivery
        if latest_batch_id == self._profiles.last_part:
            return stored_df
        changed_keys_df = (
            self._waiting(latest_batch_id).read().select(ACCOUNT).distinct()
        )
        recomputed_df = self._finished(self._unsettled(latest_batch_id).rows)
        return recomputed_df.unionByName(
            stored_df.join(changed_keys_df, ACCOUNT, "left_anti")
        )

    def _catch_up(self) -> None:
        """Finalize or defer the last aggregated batch. This also recovers from an interrupted merge."""
        if (batch_id := self._tallies.last_part) == self.last_delivery:
            return
        if (partials_df := self._worth_finishing(batch_id)) is None:
            self._last_waiting.replace_text(batch_id)
        else:
            self._profiles.write(self._finished(partials_df), batch_id)

    def _worth_finishing(self, batch_id: str) -> DataFrame | None:
        """Return the partial aggregates needed to finalize the batch, or None if over the read budget."""
        pending = self._waiting(batch_id)
        finalized_batch_id = self._profiles.last_part
        if finalized_batch_id is None:
            return pending.read()
        read_budget = max(self._max_reread * pending.row_count, SMALL_LOOKUP_ROWS)
        # Keys that were already deferred are known to be scattered, so avoid a lookup on every batch.
        if (
            finalized_batch_id != self.last_delivery
            and self._tallies.written(batch_id).row_count > read_budget
        ):
            return None
        lookup = self._unsettled(batch_id)
        return lookup.rows if lookup.cost <= read_budget else None

    def _waiting(self, batch_id: str) -> ClusteredTables:
        return self._tallies.written(batch_id, after=self._profiles.last_part)

    def _unsettled(self, batch_id: str) -> LookupResult:
        """Look up all partial aggregates through `batch_id` for accounts whose stored profile is stale."""
        return self._tallies.written(batch_id).look_up(self._waiting(batch_id).read())

    def _finished(self, partials_df: DataFrame) -> DataFrame:
        def merge_and_finalize(rows: DataFrame) -> DataFrame:
            return self._finish(merge_tallies(rows))

        return aggregate_by_key(
            partials_df, ACCOUNT, merge_and_finalize, rows_per_task=TALLIES_PER_TASK
        )


class SeasonalTicketProfiles:
    """Persisted ticket profiles whose cutoff advances one season at a time."""

    def __init__(self, folder: Location) -> None:
        summary = purchases.TICKET_SUMMARY
        self._profiles = IncrementalProfile(folder, summary.tally, summary.finish)

    @property
    def cutoff(self) -> int | None:
        """The first season excluded from the profiles. Each batch uses its cutoff as its ID."""
        latest_batch_id = self._profiles.last_delivery
        return None if latest_batch_id is None else int(latest_batch_id)

    def start(self, tickets: DataFrame, cutoff: int) -> None:
        """Initialize the profiles from all seasons before `cutoff`, unless profiles already exist."""
        if self.cutoff is None:
            self._profiles.apply(history_before(tickets, cutoff), str(cutoff))

    def roll_over(self, tickets: DataFrame, season: int) -> DataFrame:
        """Merge the next season and return all profiles with their merge `outcome`.

        Reapplying the latest season is a no-op. Skipping a season or going back raises `InputError`.
        """
        if self.cutoff not in (season, season + 1):
            raise InputError(
                f"season {season} does not follow the stored cutoff {self.cutoff}"
            )
        self._profiles.apply(
            tickets.filter(F.col("season_year") == season), str(season + 1)
        )
        self._profiles.settle()
        outcome = (
            F.when(F.col("tkt_season_year_max") < season, "kept")
            .when(F.col("tkt_season_year_nunique") == 1, "inserted")
            .otherwise("updated")
        )
        return self._profiles.read().withColumn("outcome", outcome)


def backfill_snapshots(
    subscriptions: DataFrame, cutoffs: Iterable[int], folder: Location
) -> DataFrame:
    """Write or overwrite the snapshot for each cutoff, and return all snapshots in `folder`."""
    totals_df = materialize(purchases.season_totals(subscriptions))
    table = StoredTable(folder)

    def write_snapshot(cutoff: int) -> None:
        table.write(purchases.season_snapshots(totals_df, [cutoff]), f"cutoff-{cutoff}")

    map_concurrently(folder.spark, set(cutoffs), write_snapshot)
    return table.read()


class MergedAccountTable:
    """A persisted table with one row per account, keeping the first non-null value of each column.

    `outcome` is "kept" for an account unchanged since the initial load, "updated" for one
    that had a null filled by a later record, and "inserted" for an account added after that load.
    """

    def __init__(self, folder: Location) -> None:
        self._table = KeyedTable(folder, ACCOUNT)

    @staticmethod
    def _condensed(accounts: DataFrame) -> DataFrame:
        return dedup_by_key(accounts, ACCOUNT, keep="first_present").drop(
            "row_id", "row_count"
        )

    def open_with(self, accounts: DataFrame) -> None:
        """Overwrite the table with an initial load of cleaned account records."""
        initial_df = self._condensed(accounts).withColumn("outcome", F.lit("kept"))
        self._table.write(initial_df, afresh=True)

    def merge(self, accounts: DataFrame) -> None:
        """Insert new accounts and fill nulls in existing ones. Only changed rows are written."""
        incoming_df = self._condensed(accounts)
        value_cols = [name for name in incoming_df.columns if name != ACCOUNT]
        update_condition = " OR ".join(
            f"isnull(old.{name}) AND isnotnull(new.{name})" for name in value_cols
        )
        changes_df = (
            incoming_df.alias("new")
            .join(self._table.read(keys=accounts).alias("old"), ACCOUNT, "left")
            .filter(f"old.outcome IS NULL OR {update_condition}")
            .selectExpr(
                ACCOUNT,
                *(f"coalesce(old.{name}, new.{name}) AS {name}" for name in value_cols),
                "IF(old.outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
            )
        )
        self._table.write(changes_df)
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()
