"""Apply business rules to scored bookings.

All operators are projections, so they need no shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from stayrisk.functions import rules
from stayrisk.functions.rules import Rule
from stayrisk.functions.sql import case_when, literal, lookup, with_columns
from stayrisk.functions.values import (
    to_finite_double,
    clamp,
    normalize_deposit_type,
    safe_divide,
    trim_or_default,
    truncate,
)

ROOM_REVENUE = "(avg_price_per_room * total_nights)"

# Temporary columns, dropped before the result is returned.
_TEMP_COLUMNS = {
    name: f"_rule_{name}"
    for name in (*rules.RULE_INPUTS, "past", "cancel_ratio", "start", "early", "final")
}


def _fact_exprs(df: DataFrame, probability: str) -> dict[str, str]:
    """Build the rule input expressions: trim strings, truncate counts and default null or missing numbers to 0."""
    dtypes = dict(df.dtypes)

    def numeric_expr(column: str) -> str:
        return (
            f"coalesce({to_finite_double(column, dtypes[column])}, 0D)"
            if column in dtypes
            else "0D"
        )

    def text_expr(column: str) -> str:
        return column if column in dtypes else "''"

    facts = {
        name: truncate(numeric_expr(column))
        for name, column in rules.RULE_INPUTS.items()
    }
    if rules.RULE_INPUTS["nights"] not in dtypes:
        facts["nights"] = truncate(
            f"{numeric_expr('no_of_weekend_nights')} + {numeric_expr('no_of_week_nights')}"
        )
    past_bookings = f"{facts['cancels']} + {facts['stays']}"
    return facts | {
        "price": numeric_expr(rules.RULE_INPUTS["price"]),
        "segment": trim_or_default(
            text_expr(rules.RULE_INPUTS["segment"]),
            "",
            rules.VOLATILE_MARKETS + rules.STABLE_MARKETS,
        ),
        "deposit": normalize_deposit_type(text_expr(rules.RULE_INPUTS["deposit"])),
        "past": past_bookings,
        "cancel_ratio": safe_divide(facts["cancels"], past_bookings),
        "start": f"nanvl({probability}, NULL)",
    }


def _apply_stages(
    df: DataFrame, *stages: Mapping[str, str], probability: str = "probability"
) -> DataFrame:
    """Add columns stage by stage. Expressions reference rule inputs and earlier temporary columns as ``{name}``."""
    combined_sql = " ".join(expr for stage in stages for expr in stage.values())
    facts = {
        name: expr
        for name, expr in _fact_exprs(df, probability).items()
        if f"{{{name}}}" in combined_sql
    }
    for stage in (facts, *stages):
        df = with_columns(
            df,
            {
                _TEMP_COLUMNS.get(name, name): expr.format(**_TEMP_COLUMNS)
                for name, expr in stage.items()
            },
        )
    return df.drop(*_TEMP_COLUMNS.values())


def _rule_amount_expr(group: Iterable[Rule], otherwise: float = 0.0) -> str:
    branches = (
        (r.condition, r.amount if isinstance(r.amount, str) else literal(r.amount))
        for r in group
    )
    return case_when(branches, literal(otherwise))


def _group_code_exprs(groups: Iterable[Iterable[Rule]]) -> list[str]:
    return [
        case_when((rule.condition, literal(rule.code)) for rule in group)
        for group in groups
    ]


def _rule_code_exprs(independent_rules: Iterable[Rule]) -> list[str]:
    return _group_code_exprs([rule] for rule in independent_rules)


def _concat_codes(codes: Sequence[str]) -> str:
    return f"concat_ws(',', {', '.join(codes)})"


def _clamp_probability(probability: str) -> str:
    return clamp(probability, rules.LOWEST, rules.HIGHEST)


def _null_if_unscored(output_exprs: Mapping[str, str]) -> dict[str, str]:
    """Set outputs to null for unscored bookings, so they cannot be mistaken for real decisions."""
    return {
        name: f"IF({{start}} IS NULL, NULL, {expr})"
        for name, expr in output_exprs.items()
    }


def _adjusted_probability_expr(probability: str) -> str:
    """Chain the adjustments. Each references the running value once, so the expression grows linearly with the rules."""
    for group in rules.ADJUSTMENTS:
        probability = _clamp_probability(f"{probability} + {_rule_amount_expr(group)}")
    return probability


_RAISED_PROBABILITY = f"greatest({_clamp_probability('{start}')}, {_rule_amount_expr(rules.HISTORY_UPLIFTS)})"
_GUARDED_PROBABILITY = f"least({_RAISED_PROBABILITY}, {_rule_amount_expr([rules.GOOD_HISTORY], otherwise=1.0)})"
_HISTORY_FLOOR = (
    f"greatest(0D, {', '.join(map(_rule_amount_expr, rules.HISTORY_FLOORS))})"
)
_NEEDS_EARLY_REVIEW = f"{rules.BALANCED_HISTORY.condition} AND {_RAISED_PROBABILITY} BETWEEN {' AND '.join(map(literal, rules.EARLY_REVIEW_RANGE))}"
_HISTORY_CODES = _group_code_exprs(
    [
        *rules.HISTORY_FLOORS,
        rules.HISTORY_UPLIFTS,
        [rules.BALANCED_HISTORY],
        [rules.GOOD_HISTORY],
    ]
)
_ADJUSTMENT_CODES = _group_code_exprs(rules.ADJUSTMENTS)


def apply_guardrails(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Apply only the guest-history rules.

    Adds ``guarded_probability``, ``history_floor``, ``early_review`` and ``reasons``. The floor is not
    yet applied to ``guarded_probability``.
    """
    output_exprs = {
        "guarded_probability": _GUARDED_PROBABILITY,
        "history_floor": _HISTORY_FLOOR,
        "early_review": _NEEDS_EARLY_REVIEW,
        "reasons": _concat_codes(_HISTORY_CODES),
    }
    return _apply_stages(df, _null_if_unscored(output_exprs), probability=probability)


def apply_adjustments(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Apply only the booking adjustments, clamping after each. Adds ``adjusted_probability`` and ``reasons``."""
    output_exprs = {
        "adjusted_probability": _adjusted_probability_expr(
            _clamp_probability("{start}")
        ),
        "reasons": _concat_codes(_ADJUSTMENT_CODES),
    }
    return _apply_stages(df, _null_if_unscored(output_exprs), probability=probability)


def apply_decision_rules(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Apply all rules. Adds ``adjusted_probability``, ``band`` and comma-separated ``reasons``."""
    final_probability = f"IF({_NEEDS_EARLY_REVIEW}, {_GUARDED_PROBABILITY}, greatest({_adjusted_probability_expr(_GUARDED_PROBABILITY)}, {_HISTORY_FLOOR}))"
    bands = [
        ("{early}", literal(rules.MANUAL_REVIEW)),
        (f"{{final}} >= {literal(rules.HIGH_RISK_FROM)}", literal(rules.HIGH_RISK)),
        (f"{{final}} <= {literal(rules.LOW_RISK_UP_TO)}", literal(rules.LOW_RISK)),
    ]
    output_exprs = {
        "adjusted_probability": "{final}",
        "band": case_when(bands, literal(rules.MANUAL_REVIEW)),
        "reasons": _concat_codes(
            [
                *_HISTORY_CODES,
                *(f"IF({{early}}, NULL, {code})" for code in _ADJUSTMENT_CODES),
            ]
        ),
    }
    return _apply_stages(
        df,
        {"early": _NEEDS_EARLY_REVIEW, "final": final_probability},
        _null_if_unscored(output_exprs),
        probability=probability,
    )


def with_decision_labels(decisions_df: DataFrame) -> DataFrame:
    """Add the user-facing labels ``final_label``, ``likely_outcome`` and ``confidence``."""
    outcomes = [
        ("{p} >= 0.5D", "'Likely Canceled'"),
        ("{p} < 0.5D", "'Likely Not Canceled'"),
    ]
    confidence_tiers = [
        ("{p} >= 0.4D AND {p} <= 0.6D", "'borderline'"),
        ("{p} <= 0.15D OR {p} >= 0.85D", "'confident'"),
        ("{p} IS NOT NULL", "'moderate'"),
    ]
    label_exprs = {
        "final_label": lookup("band", rules.FINAL_LABELS),
        "likely_outcome": case_when(outcomes).format(p="adjusted_probability"),
        "confidence": case_when(confidence_tiers).format(p="adjusted_probability"),
    }
    return with_columns(decisions_df, label_exprs)


def with_warnings(df: DataFrame) -> DataFrame:
    """Add comma-separated ``warnings`` for implausible values, and their ``warning_count``."""
    count_expr = " + ".join(f"int({rule.condition})" for rule in rules.WARNINGS)
    return _apply_stages(
        df,
        {
            "warnings": _concat_codes(_rule_code_exprs(rules.WARNINGS)),
            "warning_count": count_expr,
        },
    )


def with_rationale(decisions_df: DataFrame) -> DataFrame:
    """Add ``risk_up`` and ``risk_down``: the first five risk-increasing and risk-decreasing factors, respectively."""
    rules_by_column = {
        "risk_up": rules.RISK_INCREASING_RULES,
        "risk_down": rules.RISK_DECREASING_RULES,
    }
    return _apply_stages(
        decisions_df,
        {
            name: f"substring_index({_concat_codes(_rule_code_exprs(factor_rules))}, ',', {rules.MAX_DISPLAYED_FACTORS})"
            for name, factor_rules in rules_by_column.items()
        },
    )
