"""Pack tokenized documents into fixed-size windows using sum-of-squares bin packing (Csirik et al. 2006).

An array counts the open windows at each fill level, and each incoming piece is assigned to the level that
minimizes the sum of squared counts. This keeps a few windows open at every level, so most pieces find an
exact fit. Windows still open at the end of the stream are filled with tokens from the emptiest ones.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from stayrisk.llm.texts import TextBatch, sizes_to_offsets, concat_ranges, text_or_empty
from stayrisk.llm.tokens import Encoder, default_vocabulary_path
from stayrisk.session import ship_package

DEFAULT_WINDOW_SIZE = 1024
DOCUMENTS_PER_STREAM = 16_384
MAX_PADDING = 16

_CHUNK_BYTES = 4 << 20
_STREAM_BITS = 32
# Open windows buffer their ids in memory. A stream skewed by duplicate rows flushes them at this limit and continues.
_MAX_OPEN_TOKENS = 32 << 20
_PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids_crc32",
    "sequence_id",
    "offset",
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class WindowPacker:
    """Online bin packer for one stream. Windows are numbered from 0, and only open ones are tracked."""

    def __init__(self, size: int) -> None:
        self.size, self.opened = size, 0
        self.counts = np.zeros(size + 1, np.int64)
        self.waiting: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a window and return the window id and offset. Ties go to the fullest window."""
        level = self._best_level(length) if length < self.size else 0
        if level:
            window = self.waiting[level].pop()
            self.counts[level] -= 1
        else:
            window, self.opened = self.opened, self.opened + 1
        if level + length < self.size:
            self.waiting[level + length].append(window)
            self.counts[level + length] += 1
        return window, level

    def _best_level(self, length: int) -> int:
        # Incrementing a count n adds 2n + 1 to the sum; decrementing subtracts 2n - 1. Empty and full windows are excluded.
        cost_delta = 2 * self.counts[length:] + 1
        cost_delta[-1] = 0
        source_counts = self.counts[1 : len(cost_delta)]
        cost_delta[1:] += np.where(source_counts > 0, 1 - 2 * source_counts, 1 << 60)
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_stream(
    pieces: Iterable[Piece], window: int, max_padding: int, max_open: int
) -> Iterator[list[Piece]]:
    """Yield each window's pieces as soon as it is full, buffering at most ``max_open`` windows."""
    packer = WindowPacker(window)
    open_windows = defaultdict(list)
    for piece in pieces:
        window_id, offset = packer.place(len(piece.ids))
        open_windows[window_id].append(piece)
        if offset + len(piece.ids) == window:
            yield open_windows.pop(window_id)
        if len(open_windows) >= max_open:
            yield from _fill_and_close_windows(
                open_windows.values(), window, max_padding
            )
            packer = WindowPacker(window)
            open_windows = defaultdict(list)
    yield from _fill_and_close_windows(open_windows.values(), window, max_padding)


def pack_documents(
    documents: DataFrame,
    vocabulary: str | Path | None = None,
    window: int = DEFAULT_WINDOW_SIZE,
    separator: int = 0,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and its ``offset`` in that sequence.

    A document is encoded as its token ids followed by ``separator``, ``doc_tokens`` in total. It starts as one
    piece if it fits a window; otherwise it is split into full windows and a remainder. A piece has ``length`` ids
    beginning at ``start``, stored in ``ids`` as little-endian 32-bit integers with the checksum ``ids_crc32``.

    Pieces are hash-partitioned into independent streams and sorted by hash, so the result does not depend on
    input partitioning or retries. When a stream's windows are flushed, all but one are filled to within
    ``max_padding`` tokens, with at most one extra split each; ``max_padding=window`` disables these splits.

    A null or empty text is encoded as just the separator. Every row is packed, including those with null or
    duplicate ids. Other columns are ignored, and empty input yields no pieces.
    """
    if max_padding < 0:
        raise ValueError(f"The padding cannot be limited to {max_padding} tokens.")
    if window < 1 or not 0 <= separator < 1 << 32:
        raise ValueError(
            "The window must hold a token, and the separator must be an unsigned 32-bit id."
        )
    spark = documents.sparkSession
    ship_package(spark)
    encoder = Encoder(vocabulary or default_vocabulary_path())
    narrow = np.min_scalar_type(max(encoder.largest_id, separator))
    num_streams = max(1, math.ceil(documents.count() / documents_per_stream))

    tokenize_and_split = partial(
        _pieces, spark.sparkContext.broadcast(encoder), window, separator, narrow
    )
    pieces = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    schema = ", ".join(
        [*(f"{name} bigint" for name in _PLACEMENT_COLUMNS), "ids binary"]
    )
    return (
        pieces.withColumn("arrival", xxhash64(*pieces.columns))
        .withColumn("stream", expr(f"int(pmod(arrival, {num_streams}))"))
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions("stream", "arrival")
        .select("stream", *pieces.columns)
        .mapInArrow(partial(_pack_batches, window, max_padding, narrow), schema)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = DEFAULT_WINDOW_SIZE, padding: int = 0
) -> DataFrame:
    """Return one row per ``pack_documents`` sequence, with ``doc_ids``, piece ``lengths`` and concatenated ``ids``.

    The ids are padded to the window size, unless the token count is a power of two.
    """
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concat_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    size = f"int(4 * IF(bit_count(tokens) = 1, tokens, {window}))"
    padded_expr = (
        f"rpad({concat_expr}, {size}, X'{padding.to_bytes(4, 'little').hex()}')"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_parts, F.sum("length").alias("tokens")
    )
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        f"{padded_expr} AS ids",
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive slices of the given lengths, one binary value per slice."""
    offsets = pa.array(sizes_to_offsets(lengths) * ids.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )


def _pieces(
    encoder: Broadcast,
    window: int,
    separator: int,
    narrow: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them into pieces. Ids use the smallest dtype that fits, to reduce shuffle size."""
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["text"]).runs(_CHUNK_BYTES):
            encoded = [
                encoder.value.encode(texts[i].decode(errors="replace"))
                for i in range(len(texts))
            ]
            offsets = sizes_to_offsets(
                np.array([len(token_ids) for token_ids in encoded])
            )
            ids = np.insert(
                np.concatenate(encoded, dtype="<u4"), offsets[1:], separator
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            starts = window * concat_ranges(0, piece_counts)
            lengths = np.minimum(window, doc_lengths[doc_indices] - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + doc_indices),
                    "start": starts,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": _to_binary_array(ids.astype(narrow), lengths),
                }
            )
            row_offset += len(texts)


def _fill_and_close_windows(
    open_windows: Iterable[list[Piece]], window: int, max_padding: int
) -> Iterator[list[Piece]]:
    """Flush open windows, fullest first, filling gaps over ``max_padding`` from the emptiest remaining window."""

    def get_free_space(pieces: list[Piece]) -> int:
        return window - sum(len(piece.ids) for piece in pieces)

    pending = deque(sorted(open_windows, key=get_free_space))
    while pending:
        fullest = pending.popleft()
        free_space = get_free_space(fullest)
        while pending and free_space > max_padding:
            piece = pending[-1].pop()
            fullest.append(piece._replace(ids=piece.ids[:free_space]))
            if len(piece.ids) > free_space:
                pending[-1].append(
                    piece._replace(
                        start=piece.start + free_space, ids=piece.ids[free_space:]
                    )
                )
            elif not pending[-1]:
                pending.pop()
            free_space -= len(fullest[-1].ids)
        yield fullest


def _pack_batches(
    window: int, max_padding: int, narrow: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack sorted streams. A sequence id has the stream id in its high bits and the output order in its low bits."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for stream_id, stream_rows in groupby(rows, itemgetter(0)):
        pieces = (
            Piece(*metadata, np.frombuffer(ids, narrow))
            for _, *metadata, ids in stream_rows
        )
        sequences = pack_stream(
            pieces, window, max_padding, math.ceil(_MAX_OPEN_TOKENS / window)
        )
        yield from map(
            _to_piece_batch,
            batched(
                enumerate(sequences, stream_id << _STREAM_BITS),
                _CHUNK_BYTES // (4 * window) + 1,
            ),
        )


def _to_piece_batch(numbered: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows, payloads = [], []
    for sequence_id, pieces in numbered:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            payloads.append(ids.astype("<u4").tobytes())
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    zlib.crc32(payloads[-1]),
                    sequence_id,
                    offset,
                )
            )
            offset += len(ids)
    int_columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.record_batch(
        [*int_columns, pa.array(payloads, pa.binary())], [*_PLACEMENT_COLUMNS, "ids"]
    )
