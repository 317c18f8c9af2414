"""Quarantine malformed CSV records so that a few bad rows do not fail a large job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.errors import InputError
from encore.sources.csv_files import CsvScan
from encore.storage.locations import Location
from encore.storage.store import StoredTable


class Quarantine:
    """A stored table of the records rejected by the latest scan of each source.

    A source with more than `max_records` rejected records fails validation. The records are still
    written in that case, so they can all be fixed at once.
    """

    def __init__(self, folder: Location, max_records: int = 0) -> None:
        self._table = StoredTable(folder)
        self._max_records = max_records

    def screen(self, source: str, scan: CsvScan) -> DataFrame:
        """Quarantine the scan's rejected records under the source name and return the valid ones."""
        if scan.rejected_count or self._table.has(source):
            self._table.write(
                scan.rejected.select(F.lit(source).alias("source"), "*"), source
            )
        if scan.rejected_count > self._max_records:
            raise InputError(
                f"{scan.complaint()}; {source} has {scan.rejected_count} bad records where"
                f" {self._max_records} are allowed, and {self._table.folder} lists them"
            )
        return scan.records

    def read(self) -> DataFrame:
        """Return the quarantined records: `source`, then the columns of `CsvScan.rejected`."""
        return self._table.read()

    def counts(self) -> dict[str, int]:
        """Return the number of quarantined records per source, omitting sources with none."""
        if not self._table.current():
            return {}
        return dict(sorted(self.read().groupBy("source").count().collect()))
