"""Vectorized word splitting and hashing over batches of texts held as byte arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from stayrisk.session import ship_package

# Process texts in chunks of about this size to limit the size of temporary arrays. A text is never split.
CHUNK_BYTES = 1 << 20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~make_byte_mask(b" \t\n\v\f\r")
# Every byte of a multi-byte character counts as a letter.
LETTERS_AND_DIGITS = np.array(
    [value > 127 or chr(value).isalnum() for value in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class HashSequences:
    """A ragged array of 64-bit hashes, where text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-hash ``weights`` within each text."""
        non_empty = self.sizes > 0
        sums = np.add.reduceat(weights, self.bounds[:-1][non_empty])
        totals = np.zeros(len(non_empty), sums.dtype)
        totals[non_empty] = sums
        return totals

    def shingles(self, width: int) -> HashSequences:
        """Hash each sliding window of ``width`` values. A shorter sequence gives one shingle, an empty one none."""
        sizes = self.sizes
        counts = np.where(sizes >= width, sizes - width + 1, sizes > 0)
        starts = sizes_to_offsets(sizes + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], sizes)] = self.values
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        return HashSequences(
            mix64(window_hashes[concat_ranges(starts[:-1], counts)]),
            sizes_to_offsets(counts),
        )

    def distinct(self) -> HashSequences:
        """Deduplicate each text's hashes and sort them in ascending order."""
        values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return HashSequences(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )


@dataclass(frozen=True)
class WordHashes(HashSequences):
    """Each text's word hashes in order, with the byte offset and length of each word."""

    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in one contiguous buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | list[str]) -> TextBatch:
        """Create a batch as a view over the given strings, which must not contain nulls."""
        strings = pa.array(strings, pa.large_string())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.bounds), pa.py_buffer(self.data)
        )

    def runs(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
        """Yield consecutive chunks of whole texts, each about ``chunk_bytes`` in size."""
        split_points = [
            0,
            *(np.flatnonzero(np.diff(self.bounds[:-1] // chunk_bytes)) + 1),
            len(self),
        ]
        for start, end in zip(split_points, split_points[1:]):
            bounds = self.bounds[start : end + 1]
            yield TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def translated(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a 256-byte lookup table."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def words(self, alphabet: np.ndarray = NOT_SPACE) -> WordHashes:
        """Split each text into maximal runs of bytes from ``alphabet`` and hash them."""
        in_word = self.translated(alphabet)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
        return WordHashes(
            self.hashed(starts, lengths),
            np.searchsorted(starts, self.bounds),
            starts,
            lengths,
        )

    def hashed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each byte span, reading it in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        u64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = (
            mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        num_extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, num_extra_blocks)
        offsets = 8 * concat_ranges(1, num_extra_blocks)
        blocks = (
            u64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(num_extra_blocks)[:-1],
        )
        return mix64(hashes)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def map_text_batches(
    documents_df: DataFrame,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` in an Arrow UDF that returns one value per row. Other columns stay in the JVM."""
    ship_package(documents_df.sparkSession)

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in TextBatch.of(strings).runs(chunk_bytes)]
        )

    return arrow_udf(apply, return_type)(text_or_empty())


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any existing columns with those names."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
