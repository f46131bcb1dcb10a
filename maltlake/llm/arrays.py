"""Convert between Arrow and NumPy inside Spark tasks, in size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices of similar total size. A slice exceeds ``target_size`` by at most its first row's size."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    thresholds = np.linspace(0, ends[-1], max(1, -(-ends[-1] // target_size)) + 1)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(ends, thresholds, side="right"), len(sizes)]
    )
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def split_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split non-null ``texts`` into slices of roughly equal byte size."""
    return split_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_texts(
    arrays: Iterable[pa.Array], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Rebatch arrays of non-null texts by byte size, since Spark batches by row count."""
    for texts in arrays:
        for row_slice in split_by_bytes(texts, target_bytes):
            yield texts[row_slice]


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by the byte size of their non-null ``text`` column."""
    for batch in batches:
        for row_slice in split_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def unpack_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null ``texts``, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary array from the segments of ``data``, or from matrix rows if ``offsets`` is None."""
    data, offsets = _flatten_matrix(data) if offsets is None else (data, offsets)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split unpacked texts at byte ``positions``. Return the non-empty parts and each text's offset into them."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[positions] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of non-null ``lists``, and the list offsets."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists))
    )


def pack_lists(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list array from the segments of ``values``, or from matrix rows if ``offsets`` is None."""
    values, offsets = _flatten_matrix(values) if offsets is None else (values, offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key spans two batches. Each key's rows must fit in memory."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_key_start:
            yield rows[:last_key_start]
        pending = rows[last_key_start:]
    if pending:
        yield pending


def _flatten_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
