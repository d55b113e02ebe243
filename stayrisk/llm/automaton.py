"""Minimal byte-level DFAs compiled from regular expressions.

Patterns may use literals, escapes, character classes, ``.``, groups, ``(?i:...)``, ``|``, ``*``, ``+``, ``?``
and counted repetition. They are parsed into a position automaton (Glushkov 1961), determinized by subset
construction and minimized by partition refinement (Moore 1956).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 256
_QUANTIFIER_BOUNDS = {"*": (0, None), "+": (1, None), "?": (0, 1)}
_TOKEN_PATTERN = re.compile(
    r"\((?:\?i?:)?|\{[\d,]+\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|.",
    re.DOTALL,
)
_UNSUPPORTED_SYNTAX = re.compile(r"[*+?^$]|\{.+|\\[0-9AbBZ]")


@dataclass(frozen=True, eq=False)
class Automaton:
    """A table-driven DFA with start state 0. Bit ``i`` of ``accepted`` is set for states that accept pattern ``i``."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepted: np.ndarray

    def trace(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. If the
        previous lane ended in a different state, the lane is rerun from that state until it converges with
        its earlier trace, usually within one word.
        """
        classes = np.zeros(-(-len(data) // _LANE_BYTES) * _LANE_BYTES, np.uint8)
        classes[: len(data)] = self.byte_classes.take(data)
        steps = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        num_classes = self.transitions.shape[1]
        table = self.transitions.ravel()

        states = np.full(steps.shape, -1, np.int32)
        entry_states = np.zeros(steps.shape[1], np.int32)
        lanes = slice(None)
        while len(current := entry_states[lanes]):
            for step, symbols in enumerate(steps):
                current = table.take(current * num_classes + symbols[lanes])
                if np.array_equal(current, states[step, lanes]):
                    break
                states[step, lanes] = current
            lanes = np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1
            entry_states[lanes] = states[-1, lanes - 1]
        return states.T.ravel()[: len(data)]

    def match_ends(self, text: bytes, start: int) -> Iterator[int]:
        """Yield the end offset of every match that begins at ``start``, in ascending order."""
        transitions, accepted, is_live = self._plain
        state = 0
        for offset in range(start, len(text) + 1):
            if accepted[state]:
                yield offset
            if (
                offset == len(text)
                or not is_live[state := transitions[state][text[offset]]]
            ):
                return

    @cached_property
    def _plain(self) -> tuple[list, ...]:
        is_live = (self.accepted != 0) | (
            self.transitions != np.arange(len(self.accepted))[:, None]
        ).any(axis=1)
        return (
            self.transitions[:, self.byte_classes].tolist(),
            self.accepted.tolist(),
            is_live.tolist(),
        )


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the full matches of ``pattern``."""
    nfa = _PositionAutomaton()
    fragment = nfa.parse(pattern)
    final_positions = fragment.last | {0} if fragment.empty else fragment.last
    return _determinize(
        nfa.symbols, {**nfa.follow, 0: fragment.first}, [final_positions]
    )


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a single reverse DFA that scans a text backwards and accepts wherever a match of any pattern starts."""
    nfa = _PositionAutomaton()
    fragments = [nfa.parse(pattern) for pattern in patterns]
    if not 0 < len(fragments) <= MAX_PATTERNS or any(
        fragment.empty for fragment in fragments
    ):
        raise ValueError(
            f"Give 1 to {MAX_PATTERNS} patterns, none of which matches the empty text."
        )
    predecessors = defaultdict(
        set, {0: {0}.union(*(fragment.last for fragment in fragments))}
    )
    for position, successors in nfa.follow.items():
        for successor in successors:
            predecessors[successor].add(position)
    return _determinize(
        nfa.symbols, predecessors, [fragment.first for fragment in fragments]
    )


class _Fragment(NamedTuple):
    """A parsed subpattern: whether it matches the empty string, and its first and last position sets."""

    empty: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _PositionAutomaton:
    """A Glushkov NFA that stores the accepted bytes and follow set of each position. Position 0 is the start."""

    def __init__(self) -> None:
        self.symbols = [[True] * 256]
        self.follow: dict[int, set[int]] = defaultdict(set)

    def parse(self, pattern: str) -> _Fragment:
        if not pattern.isascii():
            raise ValueError(
                f"Patterns work on bytes; write other characters as escapes: {pattern}"
            )
        re.compile(pattern.encode())
        return self._group([*_TOKEN_PATTERN.findall(pattern), ")"], 0, re.NOFLAG)[0]

    def _group(
        self, tokens: list[str], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        branches = [_Fragment()]
        while tokens[index] != ")":
            if tokens[index] == "|":
                branches = [*branches, _Fragment()]
                index = index + 1
            else:
                fragment, index = self._repeated(tokens, index, flags)
                branches[-1] = self._then(branches[-1], fragment)
        empty, first, last = zip(*branches)
        return (
            _Fragment(any(empty), frozenset().union(*first), frozenset().union(*last)),
            index + 1,
        )

    def _repeated(
        self, tokens: list[str], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        fragment, next_index = self._atom(tokens, index, flags)
        if bounds := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", tokens[next_index]):
            min_count = int(bounds[1])
            max_count = (
                int(bounds[3]) if bounds[3] else None if bounds[2] else min_count
            )
        elif tokens[next_index] in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[tokens[next_index]]
        else:
            return fragment, next_index
        copies = [
            fragment,
            *(
                self._atom(tokens, index, flags)[0]
                for _ in range((max_count or min_count) - 1)
            ),
        ][:max_count]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        optional = reduce(
            lambda acc, copy: self._then(copy, acc)._replace(empty=True),
            copies[min_count:][::-1],
            _Fragment(),
        )
        return reduce(self._then, [*copies[:min_count], optional]), next_index + 1

    def _atom(
        self, tokens: list[str], index: int, flags: re.RegexFlag
    ) -> tuple[_Fragment, int]:
        token = tokens[index]
        if token.startswith("("):
            return self._group(
                tokens,
                index + 1,
                flags | (re.IGNORECASE if "i" in token else re.NOFLAG),
            )
        if _UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(
                f"Anchors, look-arounds, back-references and lazy repeats are not supported: {token}"
            )
        byte_pattern = re.compile(token.encode(), flags)
        self.symbols.append(
            [bool(byte_pattern.fullmatch(bytes([value]))) for value in range(256)]
        )
        position = frozenset([len(self.symbols) - 1])
        return _Fragment(False, position, position), index + 1

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in head.last:
            self.follow[position] |= tail.first
        first = head.first | tail.first if head.empty else head.first
        return _Fragment(
            head.empty and tail.empty,
            first,
            head.last | tail.last if tail.empty else tail.last,
        )


def _determinize(
    symbols: list[list[bool]], follow: dict, final_sets: Sequence[frozenset[int]]
) -> Automaton:
    """Convert the NFA to a minimal DFA, using subset construction over byte equivalence classes."""
    classes, byte_classes = np.unique(np.array(symbols).T, axis=0, return_inverse=True)
    positions_by_class = [frozenset(np.flatnonzero(row).tolist()) for row in classes]
    subsets = [frozenset([0])]
    state_ids = {frozenset([0]): 0}
    transitions = []
    for subset in subsets:
        reachable = frozenset().union(
            *(follow.get(position, ()) for position in subset)
        )
        targets = [reachable & positions for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; replace counted repeats by open ones."
            )
        transitions.append([state_ids[target] for target in targets])
    accepted = [
        sum(1 << i for i, final_set in enumerate(final_sets) if final_set & subset)
        for subset in subsets
    ]
    return _minimize(
        byte_classes.astype(np.uint8), np.array(transitions), np.array(accepted)
    )


def _minimize(
    byte_classes: np.ndarray, transitions: np.ndarray, accepted: np.ndarray
) -> Automaton:
    """Minimize a DFA by partitioning states on their accepted patterns and transitions until a fixed point."""
    groups, num_groups = accepted, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_groups:
            break
        num_groups = len(representatives)
    retained_states = np.sort(representatives)
    new_state_ids = np.searchsorted(retained_states, representatives).astype(np.int32)[
        groups
    ]
    return Automaton(
        byte_classes,
        new_state_ids[transitions[retained_states]],
        accepted[retained_states],
    )
