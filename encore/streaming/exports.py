"""Streaming ingestion of account export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.loading import ExportArchive
from encore.session import run_concurrently
from encore.sources import exports
from encore.storage.keyed_table import KeyedTable
from encore.storage.locations import Location
from encore.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch


def _count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    is_ok = F.col("status") == exports.OK
    return parsed_df.groupBy("file_name").agg(
        F.count_if(is_ok).alias("ok_lines"),
        F.count_if(~is_ok).alias("rejected_lines"),
        F.count_if(is_ok & F.isnull("account_id")).alias("missing_id_lines"),
        F.coalesce(F.sum("amount_donated_lifetime"), F.lit(0.0)).alias(
            "lifetime_total"
        ),
    )


def _added_up(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in tallies.columns[1:])
    )


class ExportStream:
    """Loads incoming export lines into `archive` and maintains running totals per file.

    A file's lines must arrive in order. Its header is stored for use in later micro-batches.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self.archive = ExportArchive(folder)
        self._layouts = KeyedTable(folder / "layouts", "file_name")
        self._tallies = KeyedTable(folder / "tallies", "file_name", _added_up)

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch(lines, self._folder, trigger, self._load)

    def _load(self, lines: DataFrame, batch_id: str) -> None:
        headers_df = exports.extract_file_headers(lines)
        if self._layouts.last_part:
            headers_df = headers_df.join(
                self._layouts.read(keys=lines), "file_name", "left_anti"
            )
        self._layouts.write_once(exports.build_file_layouts(headers_df), batch_id)

        parsed_df = exports.parse_lines(lines, self._layouts.read(keys=lines)).persist()
        try:
            run_concurrently(
                lines.sparkSession,
                lambda: self.archive.accepted.write_once(
                    exports.get_accepted_records(parsed_df), batch_id
                ),
                lambda: self.archive.quarantine.write_once(
                    exports.get_rejected_lines(parsed_df), batch_id
                ),
                lambda: self._tallies.write_once(
                    _count_lines_by_file(parsed_df), batch_id
                ),
            )
        finally:
            parsed_df.unpersist()
        self._layouts.compact()
        self._tallies.compact()

    def read(self) -> DataFrame:
        """Return per-file totals of accepted, rejected and missing-ID lines and lifetime donations."""
        return self._tallies.read()
