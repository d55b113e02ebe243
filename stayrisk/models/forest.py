"""Decision tree ensemble stored as flat arrays, with scoring and exact Shapley values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from stayrisk.models.base import MatrixClassifier
from stayrisk.operators.arrays import at, split_into_slices

_TREE_BATCH_SIZE = 16
_EXPLAIN_BATCH_SIZE = 192


class _Level(NamedTuple):
    """The nodes at one depth of a tree, left children first, each with its parent's split.

    Each row gets two flags per node, indicating whether its ``slot`` value is within the ``bounds`` set by
    the path's splits on that slot: one excluding the parent's split and one including it. At each quadrature
    point, ``factors`` maps these flags and a constant to the path weight multiplier, and ``credits`` maps
    the flags to the slot's contribution.
    """

    slot: np.ndarray
    bounds: np.ndarray
    factors: np.ndarray
    credits: np.ndarray
    splits: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class Forest(MatrixClassifier):
    """A tree ensemble with one array entry per node; ``roots`` holds the index of each tree's root.

    A row goes ``left`` if its ``slot`` value is at most ``threshold``. A leaf points to itself as both
    children and predicts its ``cancel_share``. ``cover`` is the training weight that reached a node.
    The score is the mean prediction over all trees.
    """

    roots: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    cancel_share: np.ndarray

    @classmethod
    def joined(cls, forests: Sequence[Forest]) -> Self:
        """Concatenate the trees of several forests into one forest."""
        offsets = np.cumsum([0, *(len(forest.slot) for forest in forests)])

        def concat_field(name: str) -> np.ndarray:
            is_node_index = name in ("roots", "left", "right")
            return np.concatenate(
                [
                    getattr(forest, name) + is_node_index * offset
                    for forest, offset in zip(forests, offsets)
                ]
            )

        return cls(*(concat_field(field.name) for field in fields(cls)))

    @cached_property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.left != self.right

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        nodes, depth = self.roots, 0
        while len(nodes := nodes[self.is_split[nodes]]):
            nodes = np.concatenate([self.left[nodes], self.right[nodes]])
            depth = depth + 1
        return depth

    @cached_property
    def used_slots(self) -> list[int]:
        """Indices of the slots used in at least one split."""
        return np.unique(self.slot[self.is_split]).tolist()

    @cached_property
    def base_value(self) -> float:
        """The expected score with no slots observed, taking the cover-weighted mean of the children at each split."""
        expected = self.cancel_share
        left_fraction = self.cover[self.left] / (
            self.cover[self.left] + self.cover[self.right]
        )
        for _ in range(self.depth):
            expected = (
                left_fraction * expected[self.left]
                + (1 - left_fraction) * expected[self.right]
            )
        return float(expected[self.roots].mean())

    @cached_property
    def _children(self) -> np.ndarray:
        return np.column_stack([self.left, self.right]).ravel()

    def scores(self, slots: np.ndarray) -> np.ndarray:
        flat_values = np.ascontiguousarray(slots).ravel()
        row_offsets = np.arange(len(slots)) * slots.shape[1]
        total = np.zeros(len(slots))
        for tree_slice in split_into_slices(len(self.roots), _TREE_BATCH_SIZE):
            nodes = np.repeat(self.roots[tree_slice, None], len(slots), axis=1)
            for _ in range(self.depth):
                goes_right = at(flat_values, at(self.slot, nodes) + row_offsets) > at(
                    self.threshold, nodes
                )
                nodes = at(self._children, 2 * nodes + goes_right)
            for leaves in nodes:
                total += at(self.cancel_share, leaves)
        return total / len(self.roots)

    def contributions(self, slots: np.ndarray) -> np.ndarray:
        """Compute exact path-dependent Shapley values (Lundberg et al. 2020), with one column per slot.

        If each slot is observed with probability t, a leaf's weight is a product of one factor per slot on its
        path, each linear in t. A slot's Shapley value is the integral over t of its partial derivative (Owen 1972).
        Weights are propagated down each tree and summed back up, vectorized over a level and a batch of rows.
        """
        shap_values = np.zeros(slots.shape)
        for row_slice in split_into_slices(len(slots), _EXPLAIN_BATCH_SIZE):
            columns = np.ascontiguousarray(slots[row_slice].T)
            for levels in self._levels:
                shap_values[row_slice] += _compute_tree_shap(levels, columns).T
        return shap_values / len(self.roots)

    @cached_property
    def _levels(self) -> list[list[_Level]]:
        # Gauss-Legendre quadrature is exact here because the integrands are polynomials of degree less than the depth.
        points, weights = np.polynomial.legendre.leggauss(max(1, (self.depth + 1) // 2))
        return [
            list(self._descend(root, (points + 1) / 2, weights / 2))
            for root in self.roots
        ]

    def _descend(
        self, root: int, points: np.ndarray, weights: np.ndarray
    ) -> Iterator[_Level]:
        # Track, per node and slot, the path's lower and upper bounds and the fraction of cover within them.
        nodes = np.array([root])
        path_state = np.tile([-np.inf, np.inf, 1.0], (1, self.slot.max() + 1, 1))
        while len(splits := np.flatnonzero(self.is_split[nodes])):
            parents = np.tile(nodes[splits], 2)
            is_left = np.arange(2 * len(splits)) < len(splits)
            nodes = np.where(is_left, self.left[parents], self.right[parents])
            path_state = path_state[np.tile(splits, 2)]
            state_index = np.arange(len(nodes)), self.slot[parents]
            before = path_state[state_index]
            low = np.where(
                is_left, before[:, 0], np.maximum(before[:, 0], self.threshold[parents])
            )
            high = np.where(
                is_left, np.minimum(before[:, 1], self.threshold[parents]), before[:, 1]
            )
            cover_fraction = self.cover[nodes] / (
                self.cover[self.left[parents]] + self.cover[self.right[parents]]
            )
            after = path_state[state_index] = np.column_stack(
                [low, high, before[:, 2] * cover_fraction]
            )

            old_cover, new_cover = before[:, 2:], after[:, 2:]
            old_factor = old_cover + (1 - old_cover) * points
            new_factor = new_cover + (1 - new_cover) * points
            first_miss_factor = new_cover * (1 - points) / old_factor
            prior_miss_factor = np.broadcast_to(
                cover_fraction[:, None], old_factor.shape
            )
            factors = np.stack(
                [
                    first_miss_factor - prior_miss_factor,
                    points / old_factor,
                    prior_miss_factor,
                ],
                axis=2,
            )
            credits = [
                1 / (points - 1) - (1 - old_cover) / old_factor,
                (1 - new_cover) / new_factor - 1 / (points - 1),
            ]
            bounds = np.stack([before[:, :2].T, after[:, :2].T], axis=2)[..., None]
            child_splits = np.flatnonzero(self.is_split[nodes])
            values = self.cancel_share[nodes, None, None]
            yield _Level(
                state_index[1],
                bounds,
                factors,
                np.stack(credits, axis=1) * weights,
                child_splits,
                values,
            )


def _compute_tree_shap(levels: Sequence[_Level], columns: np.ndarray) -> np.ndarray:
    """Compute the Shapley values for one tree. Like ``columns``, the result has one row per slot."""
    parent_weights, visited = np.ones((1, 1, 1)), []
    for level in levels:
        values = columns[level.slot, None]
        in_bounds = np.ones((len(level.slot), 3, columns.shape[1]))
        in_bounds[:, :2] = (values > level.bounds[0]) & (values <= level.bounds[1])
        weights = level.factors @ in_bounds
        weights[: len(parent_weights)] *= parent_weights
        weights[len(parent_weights) :] *= parent_weights
        parent_weights = weights[level.splits]
        visited.append((level, in_bounds[:, :2], weights))

    shap_values = np.zeros(columns.shape)
    child_sums = 0.0
    for level, in_bounds, sums in reversed(visited):
        sums *= level.values
        sums[level.splits] = child_sums
        child_sums = sums[: len(sums) // 2] + sums[len(sums) // 2 :]
        unique_slots, inverse = np.unique(level.slot, return_inverse=True)
        shap_values[unique_slots] += np.eye(len(unique_slots))[:, inverse] @ np.einsum(
            "nsr,nsr->nr", level.credits @ sums, in_bounds
        )
    return shap_values
