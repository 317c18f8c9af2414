"""Atomic commits and idempotent writes, so results stay readable if a job fails midway.

Every write goes to a new numbered folder and is committed only once a pointer file references it:

    scores/CURRENT               "00000001-whole"
    scores/parts/march           "00000002-march"
    scores/00000001-whole/       part-*.parquet, _COMMIT
    scores/00000002-march/       part-*.parquet, _COMMIT
    scores/00000003-april/       part-*.parquet            (uncommitted, so ignored)

The suffix after the number identifies the part that the commit holds, and `_COMMIT` contains its
JSON metadata. A commit supersedes earlier commits of the same part, and a `whole` commit supersedes
all earlier commits. Pointers have fixed paths, so write cost does not grow with the number of
commits and any program can resolve them. Data is never modified in place or deleted. A store
supports a single writer job at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from encore.errors import InputError
from encore.storage.locations import Location

DEFAULT_PART = "whole"
POINTER_FILE = "CURRENT"
COMMIT_MARKER = "_COMMIT"

_PART_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"
_commit_number_lock = Lock()


def validate_part_name(part: str) -> str:
    """Return the part name, or raise `InputError` if it is not safe to use as a file name."""
    if not re.fullmatch(_PART_NAME_PATTERN, part):
        raise InputError(
            f"{part!r} may only have letters, digits and, after one, '.', '_' and '-'"
        )
    return part


def _read_text_or_empty(file: Location) -> str:
    return file.read_text() if file.exists() else ""


class Store:
    """A folder of commits, each holding arbitrary files and JSON metadata."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def _pointer(self, part: str) -> Location:
        return self.folder / (
            POINTER_FILE
            if part == DEFAULT_PART
            else f"parts/{validate_part_name(part)}"
        )

    def _commit_of(self, part: str) -> str:
        """Return the name of the part's current commit, or an empty string if there is none."""
        name = _read_text_or_empty(self._pointer(part))
        return (
            name
            if part == DEFAULT_PART
            or name > _read_text_or_empty(self._pointer(DEFAULT_PART))
            else ""
        )

    def has(self, part: str = DEFAULT_PART) -> bool:
        return bool(self._commit_of(part))

    def current(self) -> dict[str, Location]:
        """Return the current commit folder for each part, oldest first."""
        parts = [
            name
            for name in (self.folder / "parts").names()
            if re.fullmatch(_PART_NAME_PATTERN, name)
        ]
        commits = {
            part: _read_text_or_empty(self._pointer(part))
            for part in (DEFAULT_PART, *parts)
        }
        active_parts = (
            part
            for part, name in commits.items()
            if name and name >= commits[DEFAULT_PART]
        )
        return {
            part: self.folder / commits[part]
            for part in sorted(active_parts, key=commits.get)
        }

    def superseded(self) -> list[Location]:
        """List superseded and incomplete commit folders, which the owner may delete between runs."""
        active_paths = {folder.path for folder in self.current().values()}
        commits = (
            self.folder / name
            for name in self.folder.names()
            if re.match(r"\d{8}-", name)
        )
        return [folder for folder in commits if folder.path not in active_paths]

    def location(self, part: str = DEFAULT_PART) -> Location:
        """Return the part's current commit folder."""
        if not (name := self._commit_of(part)):
            raise InputError(f"{self.folder} holds no finished {part!r}")
        return self.folder / name

    def note(self, part: str = DEFAULT_PART) -> Any:
        return json.loads((self.location(part) / COMMIT_MARKER).read_text())

    def commit(
        self,
        metadata: Any,
        part: str = DEFAULT_PART,
        write: Callable[[str], None] | None = None,
    ) -> Location:
        """Call `write` on a new commit folder, save the metadata, then update the part's pointer."""
        pointer = self._pointer(part)
        counter_file = self.folder / "_STARTED"
        with _commit_number_lock:
            commit_number = 1 + int(_read_text_or_empty(counter_file) or 0)
            counter_file.replace_text(str(commit_number))
        name = f"{commit_number:08d}-{part}"
        if write:
            write((self.folder / name).path)
        (self.folder / name / COMMIT_MARKER).create_text(json.dumps(metadata))
        pointer.replace_text(name)
        return self.folder / name


class StoredTable(Store):
    """A Parquet table stored as commits and read as the union of its parts."""

    def write(
        self, df: DataFrame, part: str = DEFAULT_PART, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite one part, or by default the whole table, with `df`."""
        if partition_by and part != DEFAULT_PART:
            raise ValueError("only a whole table can be partitioned by columns")
        writer = df.write.partitionBy(*partition_by)
        self.commit({"schema": df.schema.jsonValue()}, part, writer.parquet)

    def add(self, df: DataFrame) -> None:
        """Append `df` as a new part with a generated name."""
        self.write(df, uuid4().hex)

    def write_once(self, df: DataFrame, part: str) -> None:
        """Write a part unless it already exists."""
        if not self.has(part):
            self.write(df, part)

    def read(self) -> DataFrame:
        """Read the table as of its latest completed commit."""
        folders = list(self.current().values())
        if not folders:
            raise InputError(f"{self.folder} holds no finished table")
        schema = StructType.fromJson(
            json.loads((folders[-1] / COMMIT_MARKER).read_text())["schema"]
        )
        return self.folder.spark.read.schema(schema).parquet(*map(str, folders))
