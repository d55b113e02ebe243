"""Fast similarity sketching of sets (Dahlgaard, Knudsen and Thorup 2017) and LSH banding.

Each of the first ``num_bins`` passes hashes every element to one of ``num_bins`` bins, and a bin keeps the
minimum hash from the earliest pass that hits it. If bin ``j`` is still empty, an extra pass fills it by
sending all elements there. As a result, every bin is filled, two sketches match in a bin with probability
equal to the Jaccard similarity, and the fraction of matches obeys Chernoff bounds. A large set fills
its bins in the first pass, costing one hash per element where MinHash needs ``num_bins``.
"""

from __future__ import annotations

import numpy as np

from stayrisk.llm.texts import (
    GOLDEN_GAMMA,
    HashSequences,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

EMPTY_BIN = np.uint64((1 << 64) - 1)

_VALUE_BITS = np.uint64(48)
_VALUE_MASK = np.uint64((1 << 48) - 1)


def compute_similarity_sketches(sets: HashSequences, num_bins: int) -> np.ndarray:
    """Return one sketch of ``num_bins`` values per set. Only empty sets are left with ``EMPTY_BIN`` values."""
    sketches = np.full((len(sets.sizes), num_bins), EMPTY_BIN)
    pending = np.flatnonzero(sets.sizes)
    passes_done = 0
    while len(pending) and passes_done < num_bins:
        # Later passes cannot change a filled bin, so they can run in batches that double in size.
        passes = np.arange(passes_done, min(num_bins, 2 * passes_done + 1))
        set_ids, hashes, ranks = _rehash_elements(
            sets, np.repeat(pending, len(passes)), np.tile(passes, len(pending))
        )
        bins = (hashes % np.uint64(num_bins)).astype(np.int64)
        np.minimum.at(sketches.reshape(-1), set_ids * num_bins + bins, ranks)
        pending = pending[(sketches[pending] == EMPTY_BIN).any(axis=1)]
        passes_done = passes_done + len(passes)

    rows, bins = np.nonzero(sketches[pending] == EMPTY_BIN)
    _, _, ranks = _rehash_elements(sets, pending[rows], num_bins + bins)
    sketches[pending[rows], bins] = np.minimum.reduceat(
        ranks, sizes_to_offsets(sets.sizes[pending[rows]])[:-1]
    )
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal bands and hash each, salted by position so bands get distinct keys."""
    salts = np.arange(1, sketches.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(sketches + salts)
        .reshape(len(sketches), num_bands, len(salts) // num_bands)
        .sum(axis=2)
    )


def _rehash_elements(
    sets: HashSequences, set_ids: np.ndarray, passes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rehash each selected set for its pass, returning per-element set ids, hashes and ranks that sort by pass first."""
    sizes = sets.sizes[set_ids]
    pass_ids = np.repeat(passes.astype(np.uint64), sizes)
    hashes = mix64(
        sets.values[concat_ranges(sets.bounds[set_ids], sizes)]
        + pass_ids * GOLDEN_GAMMA
    )
    return (
        np.repeat(set_ids, sizes),
        hashes,
        (pass_ids << _VALUE_BITS) | (hashes & _VALUE_MASK),
    )
