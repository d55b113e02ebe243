"""Binary hash codes for vectors, learned by iterative quantisation (ITQ; Gong and Lazebnik 2011).

Vectors are centered, projected onto their principal components and rotated to lie close to the vertices of
a hypercube, which makes the bits balanced and stable. Several randomly initialized rotations are concatenated
into one long code, which is split into one key per hash table (multi-index hashing; Norouzi et al. 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MAX_KEY_BITS = 32
_MAX_COMPONENTS = 64


@dataclass(frozen=True, eq=False)
class BinaryHasher:
    """Hashes centered unit vectors by the signs of their projections onto ``planes``, shaped (dim, table, bit)."""

    center: np.ndarray
    planes: np.ndarray

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary codes as a boolean array shaped (vector, table, bit)."""
        return np.tensordot(unit_vectors - self.center, self.planes, axes=1) > 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's integer hash key for each table."""
        return self.bits(unit_vectors) @ (1 << np.arange(self.planes.shape[2]))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_itq_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = 20
) -> np.ndarray:
    """Fit an ITQ rotation from a random start, alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def fit_binary_hasher(
    unit_vectors: np.ndarray, min_cosine: float, tables: int, recall: float, seed: int
) -> BinaryHasher:
    """Fit the hasher on half of a sample and tune the key width on the other half.

    Each validation vector is paired with a synthetic neighbor at exactly ``min_cosine``. The key width is
    the largest at which a ``recall`` fraction of these pairs collide in at least one table. In the worst
    case the width is zero and all vectors collide.
    """
    rng = np.random.default_rng(seed)
    train = unit_vectors[::2]
    validation = unit_vectors[1::2]
    center = train.mean(axis=0)
    centered = train - center
    axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -_MAX_COMPONENTS:]
    projected = centered @ axes
    num_bits = tables * _MAX_KEY_BITS
    rotations = [
        fit_itq_rotation(projected, rng)
        for _ in range(math.ceil(num_bits / axes.shape[1]))
    ]
    full_hasher = BinaryHasher(
        center,
        (axes @ np.hstack(rotations))[:, :num_bits].reshape(
            len(center), tables, _MAX_KEY_BITS
        ),
    )

    bit_matches = full_hasher.bits(validation) == full_hasher.bits(
        _sample_neighbors_at_cosine(validation, centered, min_cosine, rng)
    )
    collisions = np.logical_and.accumulate(bit_matches, axis=2).any(axis=1).sum(axis=0)
    return BinaryHasher(
        center,
        full_hasher.planes[
            :, :, : np.count_nonzero(collisions >= max(1, recall * len(validation)))
        ],
    )


def _sample_neighbors_at_cosine(
    unit_vectors: np.ndarray,
    centered: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Generate one neighbor per vector at the given cosine similarity, offset in a direction sampled from the data."""
    directions = centered[
        rng.integers(len(centered), size=len(unit_vectors))
    ] + 1e-6 * rng.normal(size=unit_vectors.shape)
    directions -= unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-300)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * directions
