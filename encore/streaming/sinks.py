"""Helpers for starting streaming queries that write to a directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from encore.session import STATE_OPTIONS
from encore.storage.locations import Location

Trigger = Mapping[str, Any]

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_query_start_lock = Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_OPTIONS` to the session. A query copies them on start."""
    with _query_start_lock:
        missing_keys = [
            key for key in STATE_OPTIONS if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, STATE_OPTIONS[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: Location,
    trigger: Trigger,
    handler: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch's new or updated rows and its name.

    A batch replayed after a restart has the same rows and name, so a handler that stores it
    under that name gets exactly-once semantics. State is kept on the executors' disks unless
    the session configures its own state store.
    """
    with _use_state_store_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", (folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )
