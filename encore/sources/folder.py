"""Load raw Parquet or CSV source tables from an input folder."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from encore.errors import InputError
from encore.operators.columns import conform_columns
from encore.sources.csv_files import read_csv, scan_csv
from encore.sources.quarantine import Quarantine
from encore.sources.schemas import SOURCES
from encore.storage.locations import Location, PathLike
from encore.storage.store import Store


class SourceFolder:
    """Lazy loader for `<name>.parquet` or `<name>.csv`: `SourceFolder(spark, dir)["tickets"]`.

    Either may be a file or a folder of files. Parquet sources must include a `row_id`. The
    output of `load_sources` is also a valid input folder.

    `single_line` lists the CSV sources without multiline fields. Spark can split their files
    across tasks; other CSV files are each read by a single task. Malformed CSV records go to
    `quarantine`; if none is provided, any malformed record raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        single_line: Collection[str] = (),
        quarantine: Quarantine | None = None,
    ) -> None:
        if unknown_sources := sorted(set(single_line) - set(SOURCES)):
            raise InputError(f"there are no such sources: {', '.join(unknown_sources)}")
        self.spark = spark
        self.quarantine = quarantine
        self._single_line = single_line
        # Loaded tables are reused, so they must not be tied to the first caller's scratch scope.
        self._context = copy_context()
        self.folder = Location(spark, folder)
        self._tables: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in SOURCES}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._tables:
                self._tables[name] = self._context.copy().run(self._open, name)
        return self._tables[name]

    def locate(self, name: str) -> Location:
        stems = filter(None, (name, SOURCES[name].other_name))
        file_names = [
            f"{stem}.{extension}" for stem in stems for extension in ("parquet", "csv")
        ]
        for file_name in file_names:
            if (self.folder / file_name).exists():
                return self.folder / file_name
        if (store := Store(self.folder / name)).has():
            return store.location()
        raise InputError(
            f"{self.folder} has no {name} source (tried {', '.join(file_names)})"
        )

    def fingerprint(self, names: Iterable[str]) -> str:
        """Hash the sources' file metadata to detect changes without reading any data."""
        file_metadata = sorted(
            entry for name in names for entry in self.locate(name).file_stamps()
        )
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def _open(self, name: str) -> DataFrame:
        source = SOURCES[name]
        location = self.locate(name)
        csv_args = (
            self.spark,
            location,
            source.encoding,
            name not in self._single_line,
        )
        if not location.path.endswith(".csv"):
            df = self.spark.read.parquet(location.path)
        elif self.quarantine:
            df = self.quarantine.screen(name, scan_csv(*csv_args))
        else:
            df = read_csv(*csv_args)
        columns = {"row_id": "bigint", **source.columns}
        return conform_columns(
            df, columns, source.optional, source.renames, location.path
        )
