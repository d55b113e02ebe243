"""Tests comparing vectorized tokenization, shingling and batching with plain Python."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stayrisk.llm.texts import TextBatch
from tests.llm.helpers import shingles

TEXTS = st.lists(st.text("abAB\x00é \n\t ", max_size=60), max_size=6)


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    word_hashes = TextBatch.of(texts).words()
    expected_words = [word for text in texts for word in text.encode().split()]
    assert word_hashes.sizes.tolist() == [len(text.encode().split()) for text in texts]
    assert (
        len(set(zip(expected_words, word_hashes.values)))
        == len(set(expected_words))
        == len(set(word_hashes.values))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual = TextBatch.of(texts).lowered().words().shingles(width).distinct()
    expected = [shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert len(np.unique(actual.values)) == len(set().union(*expected))


@given(TEXTS, st.integers(1, 50))
def test_chunking_does_not_split_texts(texts, chunk_size):
    assert [
        chunk[i].decode()
        for chunk in TextBatch.of(texts).runs(chunk_size)
        for i in range(len(chunk))
    ] == texts
