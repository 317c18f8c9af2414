"""Streaming address repair and deduplication of account records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from encore.features.addresses import PostalLookup
from encore.features.records import ACCOUNT, clean_accounts, first_account_rows
from encore.storage.keyed_table import KeyedTable
from encore.storage.locations import Location
from encore.storage.store import StoredTable
from encore.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch


class AddressRepairStream:
    """Appends each incoming record's repaired shipping address to a stored table."""

    def __init__(self, folder: Location, zipcodes: DataFrame) -> None:
        self._folder = folder
        self._directory = PostalLookup.of(zipcodes).materialized()
        self._table = StoredTable(folder / "addresses")

    def start(
        self, raw_accounts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        repaired_df = self._directory.repair(clean_accounts(raw_accounts))
        return start_foreach_batch(
            repaired_df, self._folder, trigger, self._table.write_once
        )

    def read(self) -> DataFrame:
        return self._table.read()


class FirstRecordStream:
    """Deduplicates accounts, keeping the record with the lowest `row_id` regardless of arrival order.

    Spark's state store holds one row per account, and each micro-batch upserts the rows it changed.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._table = KeyedTable(folder / "accounts", ACCOUNT)

    def start(
        self, raw_accounts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        deduplicated_df = first_account_rows(clean_accounts(raw_accounts))
        return start_foreach_batch(deduplicated_df, self._folder, trigger, self._upsert)

    def _upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        # Rewrite replayed batches: the state store only advances when the batch is consumed.
        # The shuffle lets the write sample and then sort the rows with a single pass over the state.
        self._table.write(updates_df.hint("rebalance"), batch_id)
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()
