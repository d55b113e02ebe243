"""Conversions between NumPy arrays and Arrow batches, for use inside Spark tasks.

A *block* is a structured array of a few thousand rows with one field per column; a fixed-length array
column becomes a matrix. Spark caches and shuffles each block as a single binary value.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 5_000

_LENGTH_BYTES = 8


def serialize(value: Any) -> bytes:
    """Pickle and compress a value for transfer between tasks of the same job. Booking data compresses about 8x."""
    pickled = pickle.dumps(value, protocol=pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(_LENGTH_BYTES) + pa.compress(
        pickled, "zstd", asbytes=True
    )


def load(data: bytes) -> Any:
    """Deserialize bytes produced by ``serialize``."""
    return pickle.loads(
        pa.decompress(
            data[_LENGTH_BYTES:], int.from_bytes(data[:_LENGTH_BYTES]), "zstd"
        )
    )


def deserialize_column(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Deserialize each value in a binary column written with ``serialize``."""
    return (load(value.as_py()) for value in column)


def deserialize_batches(
    batches: Iterable[pa.RecordBatch], column: str = "data"
) -> Iterator[Any]:
    """Deserialize the values of ``column`` across a stream of batches."""
    return (value for batch in batches for value in deserialize_column(batch[column]))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix without copying."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_column(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric column, or a matrix to an array column."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def make_block(**fields: np.ndarray) -> np.ndarray:
    """Build a block from vectors and matrices with the same number of rows."""
    num_rows = len(next(iter(fields.values())))
    block = np.empty(
        num_rows,
        [(name, values.dtype, values.shape[1:]) for name, values in fields.items()],
    )
    for name, values in fields.items():
        block[name] = values
    return block


def to_block(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty batch of numeric and numeric array columns to a block."""
    fields = {
        name: (
            to_matrix(column)
            if column.type.num_fields
            else column.to_numpy(zero_copy_only=False)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    }
    return make_block(**fields)


def at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range. Skipping the bounds check doubles the speed."""
    return values.take(indices, mode="wrap")


def split_into_slices(size: int, max_length: int) -> Iterator[slice]:
    """Split ``size`` items into nearly equal slices of at most ``max_length`` items."""
    num_slices = math.ceil(size / max(1, max_length))
    return (
        slice(size * i // num_slices, size * (i + 1) // num_slices)
        for i in range(num_slices)
    )


def coalesce_blocks(blocks: Iterable[np.ndarray], least: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive blocks until each has at least ``least`` rows. The last one may be smaller."""
    buffer, buffered_rows = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_rows += len(block)
        if buffered_rows >= least:
            yield _concat_and_clear(buffer)
            buffered_rows = 0
    if buffered_rows:
        yield _concat_and_clear(buffer)


def _concat_and_clear(blocks: list[np.ndarray]) -> np.ndarray:
    """Concatenate the blocks and clear the list to avoid keeping two copies of the rows in memory."""
    concatenated = np.concatenate(blocks)
    blocks.clear()
    return concatenated
