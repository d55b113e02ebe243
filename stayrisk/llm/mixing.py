"""Resample a corpus to target proportions of sources, languages and topics.

Spark sums the tokens for every combination of source, language and topic. Raking (iterative proportional
fitting) on that table yields one factor per value, at any cardinality. A document's sampling probability is
the product of its values' factors, capped at 1.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, md5

from stayrisk.functions.sql import (
    literal,
    to_aliased_columns,
    literal_at,
    quoted,
    with_columns,
)
from stayrisk.functions.values import random_uniform
from stayrisk.llm import raking
from stayrisk.llm.texts import (
    TextBatch,
    map_text_batches,
    to_struct_array,
    with_struct_fields,
)
from stayrisk.operators.frames import MAX_BROADCAST_ROWS, melt, create_local_df
from stayrisk.schema import SEED
from stayrisk.session import materialize

_MIN_CONTENT_WORD_BYTES = 7

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the values of one column.

    ``weights`` sets the targets explicitly and need not be normalized; unlisted values are excluded from the
    mixture. Otherwise the targets are the observed proportions raised to ``exponent``: 1 preserves them and
    0 makes them uniform. In that case null is treated as a regular value.
    """

    column: str
    weights: Mapping[str, float] | None = None
    exponent: float = 0.5

    @property
    def key(self) -> str:
        """SQL expression that hashes this column of the ``document`` alias into a bounded-length join key."""
        return f"coalesce(md5(string(document.{quoted(self.column)})), '')"


DEFAULT_MARGINS = (Margin("source"), Margin("lang", exponent=0.7), Margin("topic"))


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling factors for a corpus.

    ``factors`` holds the ``documents`` count and ``log_factor`` per margin index (``place``) and ``value``.
    For each margin, values with more than ``common_above`` documents are broadcast; 0 broadcasts all values.
    ``gap`` is the largest difference between an expected proportion and its target. It is near 0 unless the
    targets conflict.
    """

    margins: Sequence[Margin]
    factors: DataFrame
    common_above: Sequence[int]
    gap: float

    def draw(self, documents: DataFrame, seed: int = SEED) -> DataFrame:
        """Add or replace ``probability`` and ``sampled``. Only joining the factors of rare values needs a shuffle.

        Sampling hashes ``doc_id``, so it is stable across retries and rows with equal or null ids share a draw.
        Values not seen during fitting get a factor of 1, or 0 if the margin has explicit weights.
        """
        joined_df = documents.drop("probability").alias("document")
        log_factor_exprs = []
        for margin_idx, margin in enumerate(self.margins):
            margin_factors = self.factors.filter(f"place = {margin_idx}")
            common_factors = margin_factors.filter(
                f"documents > {self.common_above[margin_idx]}"
            ).select("value", "log_factor")
            joined_df = _join_factors(
                joined_df, broadcast(common_factors), f"common_{margin_idx}", margin.key
            )
            factor_cols = [f"common_{margin_idx}.log_factor"]
            if self.common_above[margin_idx]:
                # Salt the join key of already matched rows with their id, so that hot values do not cause skew.
                join_key = f"IF({factor_cols[0]} IS NULL, {margin.key}, string(xxhash64(document.doc_id)))"
                joined_df = _join_factors(
                    joined_df,
                    margin_factors.select("value", "log_factor").hint("merge"),
                    f"rare_{margin_idx}",
                    join_key,
                )
                factor_cols.append(f"rare_{margin_idx}.log_factor")
            log_factor_exprs.append(
                f"coalesce({', '.join(factor_cols)}, {literal(-math.inf if margin.weights else 0.0)})"
            )
        weighted_df = joined_df.selectExpr(
            "document.*",
            f"exp(least(0D, {' + '.join(log_factor_exprs)})) AS probability",
        )
        return with_columns(
            weighted_df,
            {"sampled": f"{random_uniform('doc_id', 'mixture', seed)} < probability"},
        )


def with_tokens_and_topic(documents: DataFrame) -> DataFrame:
    """Add or replace ``tokens`` (the word count) and ``topic``, for a corpus without topic labels.

    The topic is the argmax of eight fixed random projections of the document's long words, so documents with
    similar vocabulary tend to share a topic. It is null if there are no long words. Null text is treated as empty.
    """
    profile_col = map_text_batches(
        documents, _compute_tokens_and_topic, "struct<tokens: bigint, topic: bigint>"
    )
    return with_struct_fields(documents, profile_col, "tokens", "topic")


def fit_mixture(
    documents: DataFrame,
    margins: Sequence[Margin] = DEFAULT_MARGINS,
    keep_share: float = 0.5,
    few: int = MAX_BROADCAST_ROWS,
) -> Mixture:
    """Fit sampling factors by raking to the margins' targets, retaining ``keep_share`` of all ``tokens``.

    Documents are never upsampled, so a value with too few tokens is kept in full and the other values cover
    the shortfall. Null and negative token counts are treated as 0. A corpus with no tokens is kept in full.

    Up to ``few`` combinations are raked in memory, and up to ``few`` values per margin are broadcast. Larger
    inputs fall back to distributed joins, with the same result.
    """
    if not margins or few < 1 or not 0 < keep_share <= 1:
        raise ValueError(
            "Give a margin, a positive number of rows that count as few, and a share in (0, 1]."
        )
    if not all(
        0 <= weight < math.inf
        for margin in margins
        for weight in (margin.weights or {}).values()
    ):
        raise ValueError("Target weights must be finite and not negative.")
    key_exprs = {
        f"value_{margin_idx}": margin.key for margin_idx, margin in enumerate(margins)
    }
    keyed_df = documents.alias("document").select(
        *to_aliased_columns({**key_exprs, "tokens": "greatest(double(tokens), 0D)"})
    )
    cells_df = materialize(
        keyed_df.groupBy(*key_exprs).agg(
            *to_aliased_columns({"tokens": "sum(tokens)", "documents": "count(*)"})
        )
    )
    values_df = materialize(_compute_target_weights(cells_df, list(key_exprs), margins))

    agg_exprs = {
        "n_values": "count(*)",
        "cells": "sum(cells)",
        "documents": "sum(documents)",
    }
    margin_stats = (
        values_df.groupBy("place").agg(*to_aliased_columns(agg_exprs)).collect()
    )
    common_above = [0] * len(margins)
    for row in margin_stats:
        common_above[row.place] = row.documents // few if row.n_values > few else 0
    rake_fn = (
        raking.rake_in_place
        if any(row.cells > few for row in margin_stats)
        else raking.rake_fetched
    )
    factors, max_error = rake_fn(
        cells_df.drop("documents"),
        list(key_exprs),
        raking.with_targets(values_df, keep_share),
    )
    if max_error > 1e-3:
        _log.warning(
            "The targets of the mix cannot all be met; a share is off by %.4f.",
            max_error,
        )
    return Mixture(tuple(margins), factors, common_above, max_error)


def _compute_target_weights(
    cells_df: DataFrame, key_cols: Sequence[str], margins: Sequence[Margin]
) -> DataFrame:
    """Return the totals and the unnormalized target weight (``wish``) for each value of each margin."""
    agg_exprs = {
        "tokens": "sum(tokens)",
        "documents": "sum(documents)",
        "cells": "count(*)",
    }
    values_df = (
        melt(cells_df, key_cols, ["tokens", "documents"])
        .groupBy("place", "value")
        .agg(*to_aliased_columns(agg_exprs))
    )
    weight_rows = [
        (margin_idx, str(value), float(weight))
        for margin_idx, margin in enumerate(margins)
        for value, weight in (margin.weights or {}).items()
    ]
    weights_df = create_local_df(
        cells_df.sparkSession, weight_rows, "place int, value string, weight double"
    )
    exponent_expr = f"double({literal_at([None if margin.weights else margin.exponent for margin in margins], 'place')})"
    weighted_df = values_df.join(
        weights_df.withColumn("value", md5("value")), ["place", "value"], "left"
    )
    target_expr = (
        f"coalesce(weight, IF(tokens > 0, pow(tokens, {exponent_expr}), NULL), 0D)"
    )
    return with_columns(weighted_df, {"wish": target_expr}).drop("weight")


def _join_factors(
    df: DataFrame, factors: DataFrame, alias: str, join_key: str
) -> DataFrame:
    """Left join the factors under their own alias to avoid name collisions with document columns."""
    return df.join(factors.alias(alias), expr(f"{join_key} = {alias}.value"), "left")


def _compute_tokens_and_topic(texts: TextBatch) -> pa.Array:
    words = texts.lowered().words()
    is_long = words.lengths >= _MIN_CONTENT_WORD_BYTES
    # Each of the eight bytes of a word's hash is its coordinate on one topic axis.
    topic_scores = [
        words.totals((coords - 127.5) * is_long)
        for coords in words.values.view(np.uint8).reshape(-1, 8).T
    ]
    return to_struct_array(
        tokens=words.sizes,
        topic=pa.array(
            np.argmax(topic_scores, axis=0), mask=words.totals(is_long) == 0
        ),
    )
