"""Running NumPy code on Arrow batches inside tasks, a bounded slice at a time."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.storage.scratch import get_application_folder

# Work arrays are tens of times larger than their text, and should stay in the processor's cache.
SLICE_BYTES = 256 << 10
ROWS_PER_BATCH = 4096

Batches = Iterator[pa.RecordBatch]


@cache
def _ship_library(context: SparkContext) -> None:
    """Make this package importable in tasks, whether or not executors have it installed."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        pending = [("encore", files("encore"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    shipped = get_application_folder(SparkSession.active()) / "encore-tasks.zip"
    shipped.create_bytes(content.getvalue())
    context.addPyFile(shipped.path)


def ship_library() -> None:
    _ship_library(SparkSession.active().sparkContext)


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`mapInArrow` for a function of this package."""
    ship_library()
    return rows.mapInArrow(lambda batches: transform(batches), schema)


def map_to_rows(
    rows: DataFrame, transform: Callable[[Batches], Iterator[tuple]], schema: str
) -> DataFrame:
    """`map_batches` for a function that yields its results one tuple at a time."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batched(batches: Batches) -> Batches:
        results = transform(batches)
        while some := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*some))), schema=fields)

    return map_batches(rows, batched, schema)


def map_column(
    values: Column,
    transform: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """One result per value, from a function that may cut the batches as it likes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transform(batches)

    ship_library()
    # The mark keeps Catalyst from copying the call into every filter and field that reads it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def slice_by_bytes(
    batch, texts: pa.Array | None = None, limit: int = SLICE_BYTES
) -> Iterator:
    """Cut an array of texts, or a batch beside one, into runs of whole rows of about `limit`."""
    sizes = pc.binary_length(batch if texts is None else texts).fill_null(0).to_numpy()
    for start, end in pairwise(run_boundaries(np.cumsum(sizes) // limit)):
        yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1
) -> Batches:
    """Re-cut batches that are sorted by `key` into batches of whole groups and about `rows`."""
    held, count, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = run_boundaries(keys)[int(keys[0] == last_key) : -1]
        start = 0
        while (at := np.searchsorted(group_starts, start + rows - count)) < len(
            group_starts
        ):
            yield pa.concat_batches(
                [*held, batch.slice(start, group_starts[at] - start)]
            )
            held, count, start = [], 0, group_starts[at]
        held.append(batch.slice(start))
        count = count + len(batch) - start
        last_key = keys[-1]
    if count:
        yield pa.concat_batches(held)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the length of the array."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def counts_to_offsets(counts) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by their total."""
    return np.concatenate([[0], counts], dtype=np.int64, casting="unsafe").cumsum()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and the offsets between them."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def interleave_runs(
    first: np.ndarray,
    first_edges: np.ndarray,
    second: np.ndarray,
    second_edges: np.ndarray,
) -> np.ndarray:
    """The equally many runs of two arrays in turn, starting with one of the first."""
    both = np.empty(len(first) + len(second), first.dtype)
    both[np.arange(len(first)) + second_edges[:-1].repeat(np.diff(first_edges))] = first
    both[np.arange(len(second)) + first_edges[1:].repeat(np.diff(second_edges))] = (
        second
    )
    return both


def memoised_flat_map(
    runs: Sequence[tuple[pa.Array, np.ndarray]],
    work_out: Callable[[pa.Array], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """Work out a list for each distinct key once, and join the lists of each row's keys.

    A run of rows is given as all its keys and the offsets between the rows.
    """
    keys = pa.concat_arrays([own for own, _ in runs]).dictionary_encode()
    results = work_out(keys.dictionary)
    starts = counts_to_offsets([len(own) for own, _ in runs])
    for (start, end), (_, offsets) in zip(pairwise(starts), runs):
        taken = results.take(keys.indices[start:end])
        yield list_array(taken.offsets.to_numpy()[offsets], taken.values)


def byte_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Byte strings cut from an array's bytes, which are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Lists cut from an array, or lists of structs cut from a dict of arrays."""
    if isinstance(values, dict):
        values = struct_array(**values)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
