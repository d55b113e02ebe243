"""Iterative proportional fitting (Deming and Stephan 1940), with each cell capped at its available tokens.

A cell is one combination of margin values. Its row holds those values in the non-null ``keys`` columns and its
token count in ``tokens``. In the values table, ``place`` is the index of the margin that ``value`` belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stayrisk.functions.sql import literal, to_aliased_columns, literal_at, with_columns
from stayrisk.llm.grouping import with_group_aggregates
from stayrisk.operators.frames import melt, materialize_to_scratch
from stayrisk.session import materialize

_TOLERANCE = 1e-6
# Treat the targets as infeasible once this many iterations reduce the residual by less than this fraction.
_PATIENCE, _PROGRESS = 10, 0.01


def with_targets(values: DataFrame, keep_share: float) -> DataFrame:
    """Add ``target`` by splitting the token budget within each margin in proportion to ``wish``, capped at ``tokens``.

    The budget is ``keep_share`` of all tokens, or less if a margin's values with a positive ``wish`` have fewer.
    """
    budget_col = expr(
        f"least({literal(float(keep_share))} * sum(tokens), sum(IF(wish > 0, tokens, 0)))"
    )
    budgets = dict(values.groupBy("place").agg(budget_col).collect())
    budget = min(budgets.values(), default=0.0)
    levels = [0.0] * max(1, len(budgets))
    while True:
        is_capped = f"tokens / wish <= {literal_at(levels, 'place')}"
        level_aggs = {
            "level": f"try_divide({literal(budget)} - sum(IF({is_capped}, tokens, 0)), sum(IF({is_capped}, 0, wish)))",
            "next_exhausted": f"min(IF({is_capped}, NULL, tokens / wish))",
        }
        active_margins = (
            values.filter("wish > 0")
            .groupBy("place")
            .agg(*to_aliased_columns(level_aggs))
            .dropna()
            .collect()
        )
        for margin in active_margins:
            levels[margin.place] = max(levels[margin.place], margin.level)
        if all(margin.level <= margin.next_exhausted for margin in active_margins):
            return with_columns(
                values,
                {"target": f"least(tokens, wish * {literal_at(levels, 'place')})"},
            )


def rake(
    codes: Sequence[np.ndarray], tokens: np.ndarray, targets: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], float]:
    """Fit the marginal totals to their targets and return the per-value log factors and the relative residual.

    ``codes`` holds each cell's value index in each margin. Cells are capped at their ``tokens``, so any shortfall
    is redistributed to cells below their cap. Factors are kept in log space because they diverge without bound
    when the targets are infeasible.
    """
    log_factors = [np.zeros(len(target)) for target in targets]
    target_total = targets[0].sum() or 1.0

    def compute_marginals(margin_idx: int) -> list[np.ndarray]:
        """Return the expected tokens per value, summed over all cells and over uncapped cells only."""
        rates = np.exp(
            np.minimum(
                0, sum(log_factor[code] for log_factor, code in zip(log_factors, codes))
            )
        )
        return [
            np.bincount(
                codes[margin_idx], tokens * rates * mask, len(targets[margin_idx])
            )
            for mask in (1, rates < 1)
        ]

    residuals: list[float] = []
    while not _should_stop(residuals):
        # Adjust the first margin last so that it takes precedence when targets conflict.
        for margin_idx, target in reversed(list(enumerate(targets))):
            fitted, uncapped = compute_marginals(margin_idx)
            adjustable = np.where((fitted < target) & (uncapped > 0), uncapped, fitted)
            with np.errstate(divide="ignore", invalid="ignore"):
                log_factors[margin_idx] += np.where(
                    fitted > 0,
                    np.log(adjustable - fitted + target) - np.log(adjustable),
                    0,
                )
        max_error = max(
            np.abs(compute_marginals(i)[0] - target).max(initial=0)
            for i, target in enumerate(targets)
        )
        residuals.append(float(max_error / target_total))
    return log_factors, residuals[-1]


def rake_fetched(
    cells: DataFrame, keys: Sequence[str], values: DataFrame
) -> tuple[DataFrame, float]:
    """Rake on the driver and return the values with ``log_factor`` and the residual. The cells must fit in memory."""
    cells, values_table = cells.toArrow().sort_by(
        [(key, "ascending") for key in keys]
    ), values.toArrow().sort_by("value")
    margins = [
        values_table.filter(pc.field("place") == margin_idx)
        for margin_idx in range(len(keys))
    ]
    codes = [
        pc.index_in(cells[key], margin["value"].combine_chunks()).to_numpy()
        for key, margin in zip(keys, margins)
    ]
    log_factors, residual = rake(
        codes,
        cells["tokens"].to_numpy(),
        [margin["target"].to_numpy() for margin in margins],
    )
    factors_table = pa.concat_tables(margins).append_column(
        "log_factor", pa.array(np.concatenate(log_factors))
    )
    return values.sparkSession.createDataFrame(factors_table), residual


def rake_in_place(
    cells: DataFrame, keys: Sequence[str], values: DataFrame
) -> tuple[DataFrame, float]:
    """Distributed ``rake_fetched`` for any number of cells: each step is a grouped sum followed by a salted join."""
    target_total = (
        values.filter("place = 0").selectExpr("sum(target)").first()[0] or 1.0
    )
    for margin_idx, key in enumerate(keys):
        margin_df = values.filter(f"place = {margin_idx}").selectExpr(
            f"value AS {key}", "target"
        )
        union_df = cells.unionByName(margin_df, allowMissingColumns=True)
        with_target_df = with_group_aggregates(
            union_df, key, {f"{key}_target": "max(target)"}, salt_by=", ".join(keys)
        )
        cells = materialize(
            with_target_df.filter("target IS NULL")
            .drop("target")
            .withColumn(f"{key}_log", lit(0.0))
        )

    rate = f"exp(least(0D, {' + '.join(f'{key}_log' for key in keys)}))"
    marginal_aggs = {
        "reached": f"sum(tokens * {rate})",
        "spare": f"sum(IF({rate} < 1, tokens * {rate}, 0))",
    }
    margin_structs = [
        f"struct({key} AS value, {key}_target AS target, {key}_log AS log)"
        for key in keys
    ]
    factor_aggs = {
        "log_factor": "max(value.log)",
        "missed": "abs(sum(given) - max(value.target))",
    }
    residuals: list[float] = []
    while not _should_stop(residuals):
        for key in reversed(keys):
            with_marginals_df = with_group_aggregates(
                cells, key, marginal_aggs, salt_by=", ".join(keys)
            )
            adjustable = f"IF(reached < {key}_target AND spare > 0, spare, reached)"
            log_step = f"coalesce(ln({adjustable} - reached + {key}_target), double('-inf')) - ln({adjustable})"
            updated_df = with_columns(
                with_marginals_df,
                {f"{key}_log": f"{key}_log + IF(reached > 0, {log_step}, 0)"},
            )
            cells = materialize(updated_df.drop(*marginal_aggs))
        cells = materialize_to_scratch(cells, keys[0])
        melted_df = melt(
            with_columns(cells, {"given": f"tokens * {rate}"}),
            margin_structs,
            ["given"],
        )
        factors_df = melted_df.groupBy("place", col("value.value").alias("value")).agg(
            *to_aliased_columns(factor_aggs)
        )
        residuals.append(
            (factors_df.selectExpr("max(missed)").first()[0] or 0.0) / target_total
        )
    return (
        materialize(values.join(factors_df.drop("missed"), ["place", "value"])),
        residuals[-1],
    )


def _should_stop(residuals: Sequence[float]) -> bool:
    """Return whether the per-iteration residuals have converged or stalled."""
    stalled = (
        len(residuals) > _PATIENCE
        and not residuals[-1] < (1 - _PROGRESS) * residuals[-1 - _PATIENCE]
    )
    return stalled or bool(residuals and residuals[-1] <= _TOLERANCE)
