"""Synthetic corpus generators and reference implementations for testing the corpus operators."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# All output and intermediate column names used by the operators.
COLLIDING_COLUMN_NAMES = """
    block bucket component_id count entities fingerprint ids kept label length node other predicted probability salt
    sampled score secrets shard signatures size slot start stream strength tokens topic word words
""".split()


def table(spark, texts, num_partitions=3):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts})
    ).repartition(num_partitions)


def generate_text(rng: np.random.Generator, num_words: int) -> str:
    """Generate synthetic text that mixes English stop words with random words."""
    stop_words = rng.choice(["the", "of", "and", "to", "in", "is"], num_words)
    random_words = [
        f"w{''.join(chr(97 + int(digit)) for digit in str(n))}"
        for n in rng.integers(3_000, size=num_words)
    ]
    return " ".join(np.where(rng.random(num_words) < 0.3, stop_words, random_words))


def perturb_text(rng: np.random.Generator, text: str, num_edits: int) -> str:
    """Replace or drop ``num_edits`` randomly chosen words."""
    words = text.split()
    for index in rng.choice(len(words), num_edits, replace=False):
        words[index] = rng.choice(["", f"x{rng.integers(50)}"])
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts with many similarities near 0.8: variants, an edit chain, exact duplicates and boilerplate."""
    rng = np.random.default_rng(seed)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(40):
        edit_chain.append(perturb_text(rng, edit_chain[-1], 1))
    variants = [perturb_text(rng, base_text, rng.integers(1, 6)) for _ in range(150)]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(rng, rng.integers(3, 60))}" for _ in range(80)
    ]
    texts = [
        *variants,
        *edit_chain,
        *boilerplate_texts,
        *[variants[0]] * 100,
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    return rng.permutation(texts).tolist()


def shingles(text: str | None, width: int) -> set:
    """Return the distinct shingles of ``width`` words; a shorter, non-blank text yields a single shingle."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def smallest_reachable(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, found by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(sets_by_id: dict[int, set], min_percent: int) -> dict:
    """Compute connected components by thresholding the Jaccard similarity of all pairs of non-empty sets."""
    pairs = combinations([key for key, members in sets_by_id.items() if members], 2)
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(sets_by_id[a] & sets_by_id[b])
        >= min_percent * len(sets_by_id[a] | sets_by_id[b])
    )
    return smallest_reachable(sets_by_id, edges)


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
