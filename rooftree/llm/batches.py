"""Utilities for processing Arrow batches and NumPy arrays inside Spark tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text a task processes at a time. Kept small because intermediate arrays are many times the input size.
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With Spark's default, every running task holds 64 MB batches off-heap in both the JVM and the Python worker.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF,
        spark.conf.get(_MAX_BATCH_BYTES_CONF, str(2 * SLICE_BYTES)),
    )


def iter_text_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield slices of about `SLICE_BYTES`, replacing nulls with empty strings. Individual texts are never split."""
    for batch in batches:
        texts = batch.fill_null("")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(end_offsets // SLICE_BYTES)), len(texts)]
        ):
            yield texts[start:end]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Reduce each run with `ufunc` and broadcast the result to every element of the run."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        dtype=np.int64,
        count=len(strings) + 1,
        offset=8 * strings.offset,
    )
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive groups of records, of the given `sizes`, into one binary value each to shuffle fewer rows.

    Values are laid out by byte plane (all first bytes, then all second bytes, etc.), which compresses much better.
    """
    packed = np.empty(records.nbytes, dtype=np.uint8)
    itemsize = records.itemsize
    for plane, indices in zip(
        records.view(np.uint8).reshape(-1, itemsize).T,
        _iter_byte_plane_indices(sizes, itemsize),
    ):
        packed[indices] = plane
    offsets = np.append(0, np.cumsum(sizes) * itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    )


def unpack_records(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    packed, offsets = get_string_buffers(values)
    records = np.empty(len(packed) // dtype.itemsize, dtype=dtype)
    itemsize = dtype.itemsize
    sizes = np.diff(offsets) // itemsize
    for plane, indices in zip(
        records.view(np.uint8).reshape(-1, itemsize).T,
        _iter_byte_plane_indices(sizes, itemsize),
    ):
        plane[:] = packed[indices]
    return records


def _iter_byte_plane_indices(sizes: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    strides = np.repeat(sizes, sizes)
    indices = np.arange(len(strides)) + np.repeat(np.cumsum(sizes) - sizes, sizes) * (
        itemsize - 1
    )
    for _ in range(itemsize):
        yield indices
        indices = indices + strides
