import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.batches import flatten_bytes, slice_by_bytes, rebatch_by_key
from encore.llm.hashing import range_hashes, rolling_hashes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatching_never_splits_a_key_group(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    chunks = [
        chunk["key"].to_pylist()
        for chunk in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(chunks, []) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in zip(chunks, chunks[1:])
    )
    assert all(len(chunk) - chunk.count(chunk[-1]) < target_rows for chunk in chunks)


def test_slicing_preserves_rows_and_nulls_flatten_to_zero_bytes():
    texts = pa.array(["ab", None, "", "é" * 9, "c"])
    slices = list(slice_by_bytes(texts, limit=4))
    assert len(slices) > 1 and pa.concat_arrays(slices) == texts
    data, offsets = flatten_bytes(texts.slice(1))
    assert data.tobytes() == ("é" * 9 + "c").encode() and offsets.tolist() == [
        0,
        0,
        0,
        18,
        19,
    ]
    assert list(slice_by_bytes(texts.slice(0, 0))) == []


def test_hashes_are_equal_iff_bytes_are_equal():
    data = np.random.default_rng(0).integers(0, 2, 3000, np.uint8)
    for width in (1, 7, 8, 9, 17, 48):
        starts = np.arange(len(data) - width + 1)
        windows = [data[start : start + width].tobytes() for start in starts]
        for hashes in (
            rolling_hashes(data, width),
            range_hashes(data, starts, starts + width),
        ):
            assert (
                len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))
            )
