"""Tests comparing the compiled automata with Python's re module. All credentials here are fake test data."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from stayrisk.llm.automaton import compile_anchored, compile_start_finder
from stayrisk.llm.corpus import load
from tests.helpers import column

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:A)", r"\x63", ""]),
    lambda inner: st.one_of(
        st.tuples(inner, st.sampled_from(["", "|"]), inner).map("".join),
        st.tuples(
            inner.map("({})".format),
            st.sampled_from("* + ? {2} {0,2} {2,} {0}".split()),
        ).map("".join),
    ),
    max_leaves=5,
)
FRAGMENTS = """token ToKen api_key apikey passwd secret = : " ' AKIA ABCDEFG12 deadbeef 0123456789 é 😀 ſecret ghp_
               :// @ eyJ . xoxb-""".split()


@given(PATTERNS, st.text("abc", max_size=7))
@settings(max_examples=300, deadline=None)
def test_automata_match_python_regex(pattern, text):
    expected_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert list(compile_anchored(pattern).match_ends(text.encode(), 0)) == expected_ends
    if not re.fullmatch(pattern, ""):
        finder = compile_start_finder(["cc", pattern])
        match_masks = finder.accepted[
            finder.trace(np.frombuffer(text.encode(), np.uint8)[::-1])
        ][::-1]
        assert (match_masks >> 1).tolist() == [
            bool(re.match(pattern, text[start:])) for start in range(len(text))
        ]


def test_automata_are_minimal():
    assert [
        len(compile_anchored(pattern).accepted)
        for pattern in ("(a|b)*abb", "(a*b*)*ab{2}", "a|a|aa*")
    ] == [5, 5, 3]


@pytest.mark.parametrize(
    "pattern", ["^a", "a+?", "(?=a)a", r"(a)\1", r"\ba", "é", "a*"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_start_finder([pattern])
