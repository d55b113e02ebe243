"""Tests for tokenizer parity, sum-of-squares bin packing and the document packing round trip."""

import zlib
from collections import Counter
from operator import length_hint

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayrisk.llm import queries
from stayrisk.llm.corpus import load
from stayrisk.llm.packing import (
    MAX_PADDING,
    Piece,
    WindowPacker,
    pack_documents,
    pack_stream,
    assemble_sequences,
)
from stayrisk.llm.tokens import Encoder, default_vocabulary_path
from tests.llm.helpers import table

FRAGMENTS = [*" \n\t\u00a0\u2003\x1ca'é世.", "  ", "the", "'s", "12", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(default_vocabulary_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_vocabulary_path())


def assert_valid_packing(pieces_pdf, window_size=1024):
    """Assert that each sequence is contiguous and fits the window, then return the padding fraction."""
    pieces_pdf = pieces_pdf.sort_values(["sequence_id", "offset"])
    lengths = pieces_pdf.groupby("sequence_id")["length"]
    assert (lengths.cumsum() - pieces_pdf["length"]).equals(
        pieces_pdf["offset"]
    ) and lengths.sum().max() <= window_size
    return 1 - lengths.sum().mean() / window_size


@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
        "".join
    )
)
@settings(max_examples=300, deadline=None)
def test_rank_based_bpe_matches_reference_tokenizer(encoder, plain_ids, text):
    assert encoder.ranks and encoder.encode(text).tolist() == plain_ids(text)


def test_falls_back_to_reference_tokenizer_when_rank_based_bpe_is_unsupported(
    encoder, plain_ids
):
    assert encoder.encode(" " * 1_200_000 + "a").tolist() == plain_ids(
        " " * 1_200_000 + "a"
    )
    path = default_vocabulary_path().with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path)).encode("Two Words", add_special_tokens=False).ids
    )
    assert Encoder(path).encode("Two Words").tolist() == expected


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels, window, length):
        level_counts = Counter((fill_levels + Counter({window: length})).values())
        return sum(count**2 for level, count in level_counts.items() if level < 12)

    packer, fill_levels = WindowPacker(12), Counter()
    for length in lengths:
        min_cost = min(
            sum_of_squares(fill_levels, option, length)
            for option in [*fill_levels, "new"]
            if fill_levels[option] + length <= 12
        )
        window, offset = packer.place(length)
        assert (offset, sum_of_squares(fill_levels, window, length)) == (
            fill_levels[window],
            min_cost,
        ) and offset + length <= 12
        fill_levels[window] += length


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(0, 12))
def test_pack_stream_preserves_tokens_and_leaves_at_most_one_underfilled_window(
    lengths, max_padding
):
    input_pieces = [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]
    windows = list(pack_stream(input_pieces, 12, max_padding, max_open=100))
    fill_levels = [sum(len(piece.ids) for piece in window) for window in windows]
    assert (
        all(0 < level <= 12 for level in fill_levels)
        and sum(12 - level > max_padding for level in fill_levels) <= 1
    )
    pieces = sorted(
        (piece for window in windows for piece in window), key=lambda piece: piece[:2]
    )
    assert all(piece.start == piece.ids[0] for piece in pieces) and len(pieces) <= len(
        lengths
    ) + len(windows)
    assert [(p.doc_id, n) for p in pieces for n in p.ids] == [
        (p.doc_id, n) for p in input_pieces for n in p.ids
    ]


def test_pack_stream_bounds_open_windows_when_none_fill_up():
    input_pieces = iter([Piece(None, 0, 7, np.arange(7))] * 1_200)
    windows = pack_stream(input_pieces, 12, max_padding=0, max_open=120)
    first_window = next(windows)
    assert length_hint(input_pieces) == 1_080
    assert [
        sum(len(piece.ids) for piece in window) for window in (first_window, *windows)
    ] == [12] * 700


@pytest.mark.parametrize("max_padding", [MAX_PADDING, 1024])
def test_packing_round_trips_regardless_of_partitioning(
    spark, data_dir, plain_ids, max_padding
):
    documents_df = load(spark, data_dir, "documents")
    options = {"documents_per_stream": 70, "max_padding": max_padding}
    packed_df, repacked_df = (
        pack_documents(df, **options)
        for df in (documents_df, documents_df.repartition(5))
    )
    assert sorted(packed_df.collect()) == sorted(repacked_df.collect())
    pieces_pdf = packed_df.toPandas().sort_values(["doc_id", "start"])
    assert_valid_packing(pieces_pdf)
    assert pieces_pdf.ids_crc32.tolist() == list(map(zlib.crc32, pieces_pdf.ids))
    for row in documents_df.collect():
        doc_pieces = pieces_pdf[pieces_pdf.doc_id == row.doc_id]
        expected = [*plain_ids(row.text), 0]
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == expected
        assert set(doc_pieces.doc_tokens) == {
            len(expected)
        } and doc_pieces.start.equals(doc_pieces.length.cumsum() - doc_pieces.length)
        assert max_padding < 1024 or doc_pieces.start.tolist() == list(
            range(0, len(expected), 1024)
        )


def test_padding_and_document_split_rates_are_low(spark, large_dir):
    pieces_pdf = queries.packed_pieces(spark, large_dir).toPandas()
    assert assert_valid_packing(pieces_pdf) < 0.002
    assert (
        pieces_pdf.doc_id[pieces_pdf.start % 1024 > 0].nunique()
        < 0.05 * pieces_pdf.doc_id.nunique()
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces_df = pack_documents(
        table(spark, [" a" * 7, " a" * 9]), window=12, separator=70_000
    )
    rows = sorted(
        assemble_sequences(pieces_df, window=12, padding=9).collect(),
        key=lambda row: row.doc_ids,
    )
    assert [(row.doc_ids, row.lengths) for row in rows] == [([0], [8]), ([1], [10])]
    unpadded, padded = (np.frombuffer(row.ids, "<u4").tolist() for row in rows)
    assert (unpadded, padded) == ([257] * 7 + [70_000], [257] * 9 + [70_000, 9, 9])


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, plain_ids):
    expected = Counter()
    for row in odd_documents.collect():
        expected[row.doc_id] += len(plain_ids(row.text)) + 1
    pieces = pack_documents(odd_documents).toArrow()
    assert_valid_packing(pieces.to_pandas())
    assert (
        dict(
            zip(
                *pieces.group_by("doc_id")
                .aggregate([("length", "sum")])
                .to_pydict()
                .values()
            )
        )
        == expected
    )
    assert pack_documents(no_documents).isEmpty()
