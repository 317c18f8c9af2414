"""A stored table designed for frequent small writes, with lookups and compaction by key.

Every write adds a layer clustered by key, so a lookup opens only a few of its files:

    tallies/layers/<version>-<id>/   part-*.parquet, _ZONES
    tallies/manifest/                the layers that make up the table
    tallies/written/march            the version in which a part was written

Once there are too many layers, compaction merges only the most recent ones. Data is never modified
in place or deleted. A table supports a single writer job at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.errors import InputError
from encore.storage.clustered import ClusteredTables, write_clustered
from encore.storage.locations import Location
from encore.storage.store import Store, validate_part_name

MAX_LAYERS = 16


@dataclass(frozen=True)
class _Manifest:
    """Table metadata. `layers` lists layer names, oldest first; the rest describes the last write."""

    layers: Sequence[str] = ()
    version: int = 0
    part: str | None = None
    layer: str | None = None
    schema: dict | None = None


class KeyedTable:
    """A table with upsert semantics: a write replaces all older rows with the same `key`.

    If `merge` is given, rows are appended instead and combined by that function.
    """

    def __init__(
        self,
        folder: Location,
        key: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._folder = folder
        self._key = key
        self._merge = merge
        self._manifests = Store(folder / "manifest")

    def _manifest(self) -> _Manifest:
        return (
            _Manifest(**self._manifests.note())
            if self._manifests.has()
            else _Manifest()
        )

    @property
    def last_part(self) -> str | None:
        return self._manifest().part

    def has(self, part: str) -> bool:
        """Return whether the part has ever been written."""
        return (
            part == self.last_part
            or (self._folder / "written" / validate_part_name(part)).exists()
        )

    def version_of(self, part: str | None) -> int:
        """Return the 1-based version in which an existing part was written, or 0 for None."""
        if part is None:
            return 0
        if part == (manifest := self._manifest()).part:
            return manifest.version
        return int((self._folder / "written" / validate_part_name(part)).read_text())

    def write(
        self, rows: DataFrame, part: str | None = None, afresh: bool = False
    ) -> None:
        """Add a layer, optionally as a named part. With `afresh`, it replaces all earlier layers."""
        previous = self._manifest()
        part = validate_part_name(part or uuid4().hex)
        # The manifest records the latest part, so the previous part needs a marker file only now.
        if previous.part:
            (self._folder / "written" / previous.part).replace_text(
                str(previous.version)
            )
        layer = self._write_layer(rows, previous.version + 1)
        layers = [layer] if afresh else [*previous.layers, layer]
        manifest = _Manifest(
            layers, previous.version + 1, part, layer, rows.schema.jsonValue()
        )
        self._manifests.commit(asdict(manifest))

    def write_once(self, rows: DataFrame, part: str) -> None:
        if not self.has(part):
            self.write(rows, part)

    def written(self, until: str, after: str | None = None) -> ClusteredTables:
        """Return the layers up to and including part `until`, starting after part `after` if given.

        A compacted layer takes the version of the latest write it contains.
        """
        manifest = self._manifest()
        versions = range(self.version_of(after) + 1, self.version_of(until) + 1)
        layers = [
            name for name in manifest.layers if int(name.split("-")[0]) in versions
        ]
        return self._tables(manifest, layers)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally filtered to the keys in `keys`."""
        manifest = self._manifest()
        return self._combined(manifest, manifest.layers, keys)

    def compact(self) -> None:
        """Merge the newest layers if there are over `MAX_LAYERS`, stopping at a much larger one."""
        manifest = self._manifest()
        if len(manifest.layers) <= MAX_LAYERS:
            return
        sizes = [self._layer(name).size() for name in manifest.layers]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        rows = self._combined(manifest, manifest.layers[start:])
        layer = self._write_layer(rows, manifest.version)
        self._manifests.commit(
            asdict(replace(manifest, layers=[*manifest.layers[:start], layer]))
        )

    def superseded(self) -> list[Location]:
        """List merged or uncommitted layers and old manifests, which the owner may delete."""
        manifest = self._manifest()
        unreferenced = set((self._folder / "layers").names()) - {
            manifest.layer,
            *manifest.layers,
        }
        return [*map(self._layer, sorted(unreferenced)), *self._manifests.superseded()]

    def _combined(
        self, manifest: _Manifest, layers: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        if len(layers) <= 1 or self._merge:
            rows = self._tables(manifest, layers).read(keys)
            return self._merge(rows) if len(layers) > 1 else rows
        # The base (oldest) layer is the large one, so keep it out of the window sort.
        base_df = self._tables(manifest, layers[:1]).read(keys)
        updates_df = self._tables(manifest, layers[1:], versioned=True).read(keys)
        version_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(F.desc("_version"))
        )
        latest_df = (
            updates_df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )
        return latest_df.unionByName(base_df.join(updates_df, self._key, "left_anti"))

    def _layer(self, name: str) -> Location:
        return self._folder / f"layers/{name}"

    def _tables(
        self, manifest: _Manifest, layers: Sequence[str], versioned: bool = False
    ) -> ClusteredTables:
        if manifest.schema is None:
            raise InputError(f"{self._folder} holds no finished table")
        folders = list(map(self._layer, layers))
        schema = StructType.fromJson(manifest.schema)
        if versioned:
            schema.add("_version", "integer")
        return ClusteredTables(self._folder.spark, folders, self._key, schema)

    def _write_layer(self, rows: DataFrame, version: int) -> str:
        name = f"{version:08d}-{uuid4().hex}"
        write_clustered(
            rows.withColumn("_version", F.lit(version)), self._key, self._layer(name)
        )
        return name
