"""Encode texts as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from contextlib import suppress
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenization regex, and the printable bytes that map to themselves in its vocabulary files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


def default_vocabulary_path() -> Path:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """A serializable tokenizer, so executors do not need access to the vocabulary file.

    Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same ids five times faster.
    """

    def __init__(self, vocabulary_path: str | Path) -> None:
        self.definition = Path(vocabulary_path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self.definition)
        self.largest_id = max(tokenizer.get_vocab().values())
        self.special = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self.ranks = (
            _build_mergeable_ranks(tokenizer)
            if _is_tiktoken_compatible(tokenizer, json.loads(self.definition))
            else None
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text, without adding special tokens."""
        if self.ranks:
            # tiktoken's regex engine fails on very long runs of whitespace; fall back to tokenizers in that case.
            with suppress(ValueError):
                return self._by_rank(text, allowed_special="all")
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _by_rank(self) -> Callable[..., np.ndarray]:
        encoding = tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )
        return encoding.encode_to_numpy

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_tiktoken_compatible(tokenizer: Tokenizer, config: dict) -> bool:
    """Return whether this is plain byte-level BPE with ids in merge order and tokens that encode to themselves.

    Under these conditions, merging the adjacent pair with the lowest id is equivalent to applying the merge list.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    has_token_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        has_token_flags
        or any(options)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    vocab_matches_merges = len(regular_tokens) == 256 + len(
        merged_ids
    ) and merged_ids == sorted(merged_ids)
    return vocab_matches_merges and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
    )


def _build_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int]:
    non_printable_bytes = (value for value in range(256) if value not in _VISIBLE_BYTES)
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    special_tokens = tokenizer.get_added_tokens_decoder()
    vocab = tokenizer.get_vocab().items()
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab
        if token_id not in special_tokens
    }
