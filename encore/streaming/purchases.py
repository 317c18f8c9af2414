"""Streaming aggregation of ticket and subscription purchases, with cost proportional to batch size.

An exact mode requires a count for every value an account has ever had. These counts live in Spark's
state store, so a micro-batch looks up only the entries it updates, however its accounts are
distributed. Seasons, price levels, seats and sets have low cardinality, so all of an account's
numeric aggregates share one state entry. Free text can differ in every purchase, so each text value
has its own entry. Map-side partial aggregation keeps a skewed account from overloading one task.

Counts only increase, so a text column's mode is either the previous mode or a value whose count
changed. Each micro-batch therefore writes one partial aggregate per account (`standings`), computed
from its updated entries alone. Partial aggregates are merged by keeping the top-ranked candidate,
so no batch needs the output of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.features import affinity
from encore.features.purchases import SUBSCRIPTION_SUMMARY, TICKET_SUMMARY
from encore.features.records import (
    ACCOUNT,
    clean_subscriptions,
    clean_tickets,
    history_before,
)
from encore.operators.summaries import Summary
from encore.plans.upkeep import Transform
from encore.storage.keyed_table import KeyedTable
from encore.storage.locations import Location
from encore.storage.scratch import materialize
from encore.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch

# SQL aggregate template for each per-account statistic. Adding zero normalizes -0.0 to 0.0.
_AGGREGATE_TEMPLATES = {
    "count": "count({})",
    "min": "min({})",
    "max": "max({})",
    "sum": "coalesce(sum({}), 0)",
    "mean": "avg({})",
    "mode": "mode({} + 0, true)",
    "nunique": "bigint(size(collect_set({} + 0)))",
}


@dataclass(frozen=True)
class _SummaryAggregator:
    """Computes a `Summary` of purchases before `cutoff`. `texts` lists its free-text input columns."""

    clean: Transform
    summary: Summary
    cutoff: int
    texts: Sequence[str]

    def _of_text(self, *kinds: str) -> dict[str, str]:
        statistics = self.summary.statistics.items()
        return {
            name: column
            for name, (column, kind) in statistics
            if kind in kinds and column in self.texts
        }

    def counts(self, purchases: DataFrame) -> DataFrame:
        """Count rows per account and text value. The `input` = -1 row holds the other `totals`."""
        history_df = history_before(self.clean(purchases), self.cutoff).filter(
            F.isnotnull(ACCOUNT)
        )
        text_indices = (
            F.when(F.isnotnull(column), i) for i, column in enumerate(self.texts)
        )
        exploded_df = history_df.withColumn(
            "input", F.explode(F.array(F.lit(-1), *text_indices))
        )
        exploded_df = exploded_df.filter("input IS NOT NULL").withColumn(
            "batch_time", F.current_timestamp()
        )
        text_keys = (
            F.expr(f"IF(input = {i}, {column}, NULL) _{column}")
            for i, column in enumerate(self.texts)
        )
        remaining_summary = self.summary.without(self._of_text("mode", "nunique"))
        totals = [
            F.expr(
                _AGGREGATE_TEMPLATES[kind].format(f"IF(input = -1, {value}, NULL)")
            ).alias(name)
            for name, (value, kind) in remaining_summary.statistics.items()
        ]
        aggregates = [F.count("*").alias("n"), F.struct(*totals).alias("totals")]
        if self._of_text("nunique"):
            aggregates.append(
                (F.min("batch_time") == F.max("batch_time")).alias("is_new")
            )
        return exploded_df.groupBy(ACCOUNT, "input", *text_keys).agg(*aggregates)

    def standings(self, updates_df: DataFrame) -> DataFrame:
        mode_template = (
            "IF(_{1} IS NULL, NULL, struct(-n AS rarity, _{1} AS value)) AS {0}"
        )
        distinct_template = "bigint(is_new AND _{1} IS NOT NULL) AS {0}"
        candidates_df = updates_df.selectExpr(
            ACCOUNT,
            "IF(input = -1, struct(n, totals), NULL) AS latest",
            *starmap(mode_template.format, self._of_text("mode").items()),
            *starmap(distinct_template.format, self._of_text("nunique").items()),
        )
        return self.merge(candidates_df)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(ACCOUNT).agg(
            F.max("latest").alias("latest"),
            *(F.min(name).alias(name) for name in self._of_text("mode")),
            *(F.sum(name).alias(name) for name in self._of_text("nunique")),
        )

    def finish(self, merged_df: DataFrame) -> DataFrame:
        field_paths = {
            name: f"latest.totals.{name}" for name in self.summary.statistics
        }
        field_paths |= {name: f"{name}.value" for name in self._of_text("mode")}
        field_paths |= {name: name for name in self._of_text("nunique")}
        return merged_df.select(
            ACCOUNT, *(F.col(path).alias(name) for name, path in field_paths.items())
        )


@dataclass(frozen=True)
class _FavoritesAggregator:
    """Computes favorite performers and halls against a static `affinity.build_programme` result."""

    played: DataFrame

    def counts(self, subscriptions: DataFrame) -> DataFrame:
        """Count exposures per account and musician, and find each pair's most frequent hall."""
        exposures_df = affinity.performer_exposure(
            clean_subscriptions(subscriptions), self.played
        )
        exploded_df = exposures_df.withColumn(
            "exposure", F.expr("explode(sequence(1, exposures))")
        )
        return exploded_df.groupBy(ACCOUNT, "musician").agg(
            F.count("*").alias("n"),
            F.mode("location_key", deterministic=True).alias("hall"),
        )

    def standings(self, updates_df: DataFrame) -> DataFrame:
        rank_expr = "struct(musician IS NULL AS is_unnamed, -n AS rarity, musician, hall) AS best"
        return self.merge(updates_df.selectExpr(ACCOUNT, rank_expr))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(ACCOUNT).agg(F.min("best").alias("best"))

    def finish(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.selectExpr(
            ACCOUNT,
            "best.musician AS musician_mode",
            "IF(best.is_unnamed, 0, -best.rarity) AS exposures",
            "best.hall AS location_mode",
        )


class ProfileStream:
    """Incrementally updates a table of account profiles from a stream of raw purchases."""

    def __init__(
        self, folder: Location, kind: _SummaryAggregator | _FavoritesAggregator
    ) -> None:
        self._folder, self._kind = folder, kind
        self._table = KeyedTable(folder / "standings", ACCOUNT, kind.merge)

    @classmethod
    def of_tickets(cls, folder: Location, cutoff: int) -> ProfileStream:
        """Create a stream that aggregates tickets from the seasons before `cutoff`."""
        text_columns = ["marketing_source"]
        return cls(
            folder,
            _SummaryAggregator(clean_tickets, TICKET_SUMMARY, cutoff, text_columns),
        )

    @classmethod
    def of_subscriptions(cls, folder: Location, cutoff: int) -> ProfileStream:
        """Create a stream that aggregates subscriptions from the seasons before `cutoff`."""
        text_columns = ["location", "section", "package"]
        aggregator = _SummaryAggregator(
            clean_subscriptions, SUBSCRIPTION_SUMMARY, cutoff, text_columns
        )
        return cls(folder, aggregator)

    @classmethod
    def of_favorites(cls, folder: Location, concerts: DataFrame) -> ProfileStream:
        """Create a stream that derives favorite performers and halls from subscriptions."""
        return cls(
            folder,
            _FavoritesAggregator(materialize(affinity.build_programme(concerts))),
        )

    def start(
        self, raw_purchases: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch(
            self._kind.counts(raw_purchases), self._folder, trigger, self._store
        )

    def _store(self, updates_df: DataFrame, batch_id: str) -> None:
        if self._table.has(batch_id):
            # A replayed batch is already stored, but must be consumed to advance the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._table.write(self._kind.standings(updates_df), batch_id)
        self._table.compact()

    def read(self, accounts: DataFrame | None = None) -> DataFrame:
        """Return the current profiles, optionally filtered to the accounts in `accounts`."""
        return self._kind.finish(self._table.read(accounts))
