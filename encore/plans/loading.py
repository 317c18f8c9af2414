"""Ingest source files and account exports into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.features.purchases import union_purchases
from encore.features.records import Records, history_before
from encore.operators.columns import clean_cells
from encore.operators.keyed import union_all
from encore.session import run_concurrently, map_concurrently
from encore.sources import exports
from encore.sources.folder import SourceFolder
from encore.sources.schemas import PATRON_SOURCES
from encore.storage.locations import Location
from encore.storage.scratch import materialize
from encore.storage.store import StoredTable


def load_sources(sources: SourceFolder, folder: Location) -> dict[str, DataFrame]:
    """Write the seven sources with cleaned headers and values, and return the tables by name."""
    # Fail fast on a missing source, before any table is written.
    for name in PATRON_SOURCES:
        sources.locate(name)

    def load_source(name: str) -> DataFrame:
        table = StoredTable(folder / name)
        table.write(clean_cells(sources[name]))
        return table.read()

    return map_concurrently(sources.spark, PATRON_SOURCES, load_source)


def store_purchase_history(
    cleaned: Records, cutoff: int, folder: Location
) -> DataFrame:
    """Write all purchases before `cutoff`, partitioned by season to allow partition pruning."""
    history = history_before(
        union_purchases(cleaned.subscriptions, cleaned.tickets), cutoff
    )
    table = StoredTable(folder)
    # Rebalance to avoid small files from late-arriving rows while still splitting large seasons.
    table.write(history.hint("rebalance", "season_year"), partition_by=["season_year"])
    return table.read().select(history.columns)


class ExportArchive:
    """Stores typed records parsed from account export files and quarantines invalid lines."""

    LINE = ["file_name", "row_id"]

    def __init__(self, folder: Location) -> None:
        self.accepted = StoredTable(folder / "accepted")
        self.quarantine = StoredTable(folder / "quarantine")

    def ingest(self, lines: DataFrame) -> None:
        """Parse complete files and append the lines that are not already archived."""
        parsed = materialize(exports.parse_files(lines))
        run_concurrently(
            lines.sparkSession,
            lambda: self._add_new(self.accepted, exports.get_accepted_records(parsed)),
            lambda: self._add_new(self.quarantine, exports.get_rejected_lines(parsed)),
        )

    def _add_new(self, table: StoredTable, rows: DataFrame) -> None:
        if table.current():
            rows = rows.join(table.read(), self.LINE, "left_anti").select(rows.columns)
        table.add(rows)

    def lines(self) -> DataFrame:
        """Return every archived line with its `status`. Rejected lines have null account columns."""
        accepted = self.accepted.read().selectExpr("*", f"'{exports.OK}' AS status")
        rejected = self.quarantine.read().withColumnRenamed("reason", "status")
        return union_all([accepted, rejected]).select(
            "row_id", "file_name", "status", *exports.ACCOUNT_COLUMNS
        )
