"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from encore.errors import InputError
from encore.storage.locations import Location, PathLike

CHECKPOINT_OPTION = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)

# Per-session stack of cleanup option values to restore, one per active `releasing_shuffles` call.
_pending_cleanup: dict[SparkSession, list[str]] = {}
_pending_cleanup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_OPTION, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise InputError(
            f"set {CHECKPOINT_OPTION} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> Location:
    folder = Location(spark, parent) / f"encore-{uuid4().hex}"
    folder.create_temporary_folder()
    return folder


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's folder on shared storage, which is deleted on exit."""
    return _get_application_folder(spark, get_shared_folder(spark))


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return an unused path on shared storage, cleaned up with the current scope or application."""
    return (_scope.get() or get_application_folder(spark)) / uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Create a dedicated scratch folder for a job and delete it when the context exits.

    Yields a function that materializes a result in the parent scope, where it stays readable.
    """
    parent_folder = _scope.get() or get_application_folder(spark)
    with (parent_folder / uuid4().hex).as_temporary_folder() as scope_folder:
        token = _scope.set(scope_folder)
        try:
            yield lambda rows: _stored(rows, parent_folder / uuid4().hex)
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each query instead of waiting for garbage collection.

    For jobs that materialize every step, this limits peak disk usage to one step's shuffle files.
    The option is session-wide, so when jobs overlap, the last one to finish restores it.
    """
    with _pending_cleanup_lock:
        _pending_cleanup.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_OPTION)
        )
        spark.conf.set(SHUFFLE_CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        with _pending_cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_OPTION, _pending_cleanup[spark].pop())


def resolve_output_folder(spark: SparkSession, path: PathLike | None) -> Location:
    """Return the given folder, or a temporary scratch folder if `path` is None."""
    return new_scratch_folder(spark) if path is None else Location(spark, path)


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes an iteration's rows, then deletes the previous table."""
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                folder = stack.enter_context(
                    new_scratch_folder(spark).as_temporary_folder()
                )
                return _stored(rows, folder / "rows")

        yield materialize_iteration


def materialize(rows: DataFrame, options: Mapping[str, int] | None = None) -> DataFrame:
    """Compute the rows once and store them as a Parquet table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning and has a known size, which Spark uses
    to decide whether to broadcast it in a join. `options` are passed to the writer.
    """
    return _stored(rows, new_scratch_folder(rows.sparkSession), **options or {})


def _stored(rows: DataFrame, folder: Location, **options: int) -> DataFrame:
    rows.write.options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
