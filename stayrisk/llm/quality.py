"""Score document quality with a Bradley-Terry model (Bradley and Terry 1952), thresholded at a corpus quantile.

A document's strength is a linear function of its text features, and the probability that it is preferred to
another is the logistic function of their strength difference. The weights are learned from preference pairs.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from stayrisk.functions.sql import literal, literal_at, with_columns
from stayrisk.functions.values import logistic, random_long
from stayrisk.llm.common_words import COMMON_WORDS
from stayrisk.llm.corpus import MAX_LABELLED, sample_labelled_documents
from stayrisk.llm.texts import (
    LETTERS_AND_DIGITS,
    NOT_SPACE,
    HashSequences,
    TextBatch,
    make_byte_mask,
    map_text_batches,
)
from stayrisk.operators.arrays import to_column
from stayrisk.operators.blocks import CachedBlocks
from stayrisk.operators.calibration import Sigmoid, fit_sigmoid
from stayrisk.operators.frames import broadcast_if_small, window_clause
from stayrisk.operators.newton import cross_entropy, loss_gradient_hessian, minimize
from stayrisk.operators.quantiles import exact_quantiles
from stayrisk.operators.sampling import class_sizes
from stayrisk.schema import SEED
from stayrisk.session import materialize

SCORE_THRESHOLD = 0.3

_LOG_ODDS_THRESHOLD = math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = (
    make_byte_mask(string.ascii_uppercase.encode()),
    make_byte_mask(string.digits.encode()),
    make_byte_mask(_PUNCTUATION),
    NOT_SPACE & ~LETTERS_AND_DIGITS & ~make_byte_mask(_PUNCTUATION),
)
_NOT_NEWLINE = ~make_byte_mask(b"\n")
_COMMON_WORD_HASHES = np.sort(TextBatch.of(list(COMMON_WORDS)).words().values)


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one feature row per text. Features lie roughly between 0 and 1, and are 0 for an empty text.

    The features are the fractions of uppercase letters, digits, punctuation, other symbols and common words;
    the fractions of duplicate words, trigrams and lines; and the logs of text, mean word and mean line length.
    """
    characters = HashSequences(texts.data, texts.bounds)
    words = texts.lowered().words()
    lines = texts.words(_NOT_NEWLINE)

    def mean(totals: np.ndarray, items: HashSequences) -> np.ndarray:
        return totals / np.maximum(items.sizes, 1)

    is_common = (
        _COMMON_WORD_HASHES.take(
            np.searchsorted(_COMMON_WORD_HASHES, words.values), mode="clip"
        )
        == words.values
    )
    return np.column_stack(
        [
            *(
                mean(characters.totals(texts.translated(byte_mask)), characters)
                for byte_mask in _BYTE_CLASSES
            ),
            mean(words.totals(is_common), words),
            *(
                mean(items.sizes - items.distinct().sizes, items)
                for items in (words, words.shingles(3), lines)
            ),
            np.log1p(words.sizes) / 10,
            np.log1p(mean(words.totals(words.lengths), words)) / 10,
            np.log1p(mean(words.sizes, lines)) / 10,
        ]
    )


@dataclass(frozen=True, eq=False)
class Ranker:
    """Linear model that computes a document's strength from the output of ``extract_text_features``."""

    weights: np.ndarray

    def with_strength(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``strength``, computed from the full text only. Null text is treated as empty."""
        return documents.withColumn(
            "strength", map_text_batches(documents, self._strengths, "double")
        )

    def _strengths(self, texts: TextBatch) -> pa.Array:
        return pa.array((extract_text_features(texts) * self.weights).sum(axis=1))


@dataclass(frozen=True)
class QualityModel:
    """A ranker and a calibration sigmoid that maps strength to the probability that a document is good."""

    ranker: Ranker
    chance: Sigmoid

    def cut(self, documents: DataFrame, reject_share: float | None = None) -> float:
        """Return the strength cutoff: the exact quantile below which ``reject_share`` of all documents fall.

        ``reject_share`` defaults to the fraction of documents with a calibrated probability below
        ``SCORE_THRESHOLD``, so a clean corpus does not lose its lowest-ranked documents.
        """
        strengths = materialize(self.ranker.with_strength(documents).select("strength"))
        below_threshold_expr = (
            f"int({self.chance.of('strength')} < {literal(SCORE_THRESHOLD)})"
        )
        reject_expr = (
            below_threshold_expr
            if reject_share is None
            else literal(float(reject_share))
        )
        summary = strengths.selectExpr(
            "count(*)", f"round(sum({reject_expr}))", "min(strength)", "max(strength)"
        )
        num_docs, num_rejected, min_strength, max_strength = summary.first()
        calibrated_cutoff = (
            _LOG_ODDS_THRESHOLD - self.chance.intercept
        ) / self.chance.slope
        if not num_rejected:
            return (
                min(calibrated_cutoff, min_strength) if num_docs else calibrated_cutoff
            )
        if num_rejected >= num_docs:
            return max(calibrated_cutoff, math.nextafter(max_strength, math.inf))
        return exact_quantiles(
            strengths, ["strength"], [(num_rejected - 0.5) / (num_docs - 1)]
        )["strength"][0]

    def classify(
        self, documents: DataFrame, reject_share: float | None = None
    ) -> DataFrame:
        """Add or replace ``strength``, ``score`` and ``predicted``, which is 1 at or above the cutoff.

        The score increases with strength from 0 to 1 and equals ``SCORE_THRESHOLD`` at the cutoff. Documents tied
        at the cutoff pass. A model that learned no signal scores every document 0.5 and predicts 1.
        """
        ranked = self.ranker.with_strength(documents)
        if self.chance.slope <= 0:
            return with_columns(ranked, {"score": "0.5D", "predicted": "1"})
        margin = f"(strength - {literal(self.cut(documents, reject_share))})"
        raw_score = logistic(
            f"{literal(self.chance.slope)} * {margin} + {literal(_LOG_ODDS_THRESHOLD)}"
        )
        # Clamp so that floating-point rounding cannot push a score across the threshold.
        min_pass_score = literal(SCORE_THRESHOLD)
        max_fail_score = literal(math.nextafter(SCORE_THRESHOLD, 0))
        score = f"IF({margin} >= 0, greatest({raw_score}, {min_pass_score}), least({raw_score}, {max_fail_score}))"
        return with_columns(
            ranked, {"score": score, "predicted": f"int({margin} >= 0)"}
        )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, penalty: float = 1e-3
) -> Ranker:
    """Fit a ranker by minimizing logistic loss on the feature differences of ``winner_id``/``loser_id`` pairs.

    Pairs that reference an unknown document are ignored, and rows that share an id are deduplicated to one
    text. If there are no pairs, all weights are 0.
    """
    differences = materialize(
        _compute_feature_differences(
            documents, materialize(preferences.select("winner_id", "loser_id"))
        )
    )
    initial_weights = np.zeros(extract_text_features(TextBatch.of([""])).shape[1])
    num_pairs = differences.count()
    if not num_pairs:
        return Ranker(initial_weights)
    ridge = penalty * np.eye(len(initial_weights))

    with CachedBlocks.of(differences, num_pairs) as blocks:

        def evaluate(weights: np.ndarray) -> tuple[np.ndarray, ...]:
            def evaluate_block(block: np.ndarray) -> list[np.ndarray]:
                logits = block["difference"] @ weights
                return loss_gradient_hessian(
                    block["difference"], np.ones(len(block)), *cross_entropy(logits, 1)
                )

            loss, gradient, hessian = blocks.sum(evaluate_block)
            return (
                loss + weights @ ridge @ weights / 2,
                gradient[:-1] + ridge @ weights,
                hessian[:-1, :-1] + ridge,
            )

        return Ranker(
            minimize(evaluate, initial_weights, max_steps=100, tolerance=1e-4)
        )


def preferences_from_labels(
    labels: DataFrame, pairs_per_document: int = 2, seed: int = SEED
) -> DataFrame:
    """Build preference pairs from the output of ``sample_labelled_documents``.

    Each document is paired with ``pairs_per_document`` random documents of the opposite label. Label 1 wins.
    """
    class_counts = class_sizes(labels)
    indexed = labels.selectExpr(
        "doc_id",
        "label",
        f"row_number() {window_clause(['label'], 'doc_id')} - 1 AS seat",
    )
    replicated = labels.selectExpr(
        "doc_id", "label", f"explode(sequence(1, {pairs_per_document})) AS turn"
    )
    random_index_expr = f"pmod({random_long('doc_id, turn', 'opponent', seed)}, greatest(1, {literal_at(class_counts, '1 - label')}))"
    pair_keys = replicated.selectExpr(
        "doc_id AS challenger", "1 - label AS label", f"{random_index_expr} AS seat"
    )
    return pair_keys.join(indexed, ["label", "seat"]).selectExpr(
        "IF(label = 1, doc_id, challenger) AS winner_id",
        "IF(label = 1, challenger, doc_id) AS loser_id",
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> QualityModel:
    """Train on at most ``max_labelled`` documents that have a ``label``: 1 for good quality and 0 for poor."""
    sample = sample_labelled_documents(documents, labels, max_labelled)
    ranker = fit_ranker(documents, preferences_from_labels(sample))
    if not ranker.weights.any():
        return QualityModel(ranker, Sigmoid(0.0, 0.0))
    labelled = ranker.with_strength(
        documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    return QualityModel(
        ranker,
        fit_sigmoid(materialize(labelled.selectExpr("strength AS score", "label"))),
    )


def _compute_feature_differences(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_ids = materialize(
        pairs.selectExpr("explode(array(winner_id, loser_id)) AS doc_id").distinct()
    )
    paired_docs = documents.select("doc_id", "text").join(
        broadcast_if_small(paired_ids), "doc_id", "left_semi"
    )
    features_col = map_text_batches(
        paired_docs,
        lambda texts: to_column(extract_text_features(texts)),
        "array<double>",
    )
    features = materialize(
        paired_docs.select("doc_id", features_col.alias("values"))
        .groupBy("doc_id")
        .agg(F.max("values"))
    )
    return (
        pairs.join(features.toDF("winner_id", "better"), "winner_id")
        .join(features.toDF("loser_id", "worse"), "loser_id")
        .selectExpr(
            "zip_with(better, worse, (a, b) -> a - b) AS difference",
            "xxhash64(winner_id, loser_id) AS draw",
        )
    )
