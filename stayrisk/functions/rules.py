"""Business rules that turn a model score into a decision, defined as tables of conditions and amounts.

Conditions are SQL templates whose placeholders are the aliases in ``RULE_INPUTS``. Each rule has a
reason code that is reported with the decision.
"""

from __future__ import annotations

from typing import NamedTuple

from stayrisk.functions.sql import literals


class Rule(NamedTuple):
    """A business rule with a reason code, a SQL condition and an amount."""

    code: str
    condition: str
    amount: float | str = 0.0


# Maps placeholders to booking columns. ``past`` (cancels + stays) and ``cancel_ratio`` are derived from these.
RULE_INPUTS = {
    "cancels": "no_of_previous_cancellations",
    "stays": "no_of_previous_bookings_not_canceled",
    "repeated": "repeated_guest",
    "lead": "lead_time",
    "requests": "no_of_special_requests",
    "parking": "required_car_parking_space",
    "changes": "booking_changes",
    "waited": "days_in_waiting_list",
    "adults": "no_of_adults",
    "children": "no_of_children",
    "nights": "total_nights",
    "price": "avg_price_per_room",
    "segment": "market_segment_type",
    "deposit": "deposit_type",
}

HIGH_RISK = "High Risk"
MANUAL_REVIEW = "Manual Review"
LOW_RISK = "Low Risk"
HIGH_RISK_FROM, LOW_RISK_UP_TO = 0.60, 0.40

# Adjusted probabilities are clamped to this range.
LOWEST, HIGHEST = 0.01, 0.99

VOLATILE_MARKETS = ("Groups", "Online TA")
STABLE_MARKETS = ("Direct", "Corporate", "Complementary")

_IS_VOLATILE_MARKET = f"{{segment}} IN ({literals(VOLATILE_MARKETS)})"
_IS_STABLE_MARKET = f"{{segment}} IN ({literals(STABLE_MARKETS)})"

# Lower bounds on the final probability, based on guest history. The first match in each group applies.
HISTORY_FLOORS = (
    (
        Rule(
            "no_kept_stays",
            "{stays} = 0 AND {cancels} >= 1",
            "least(0.78D + 0.025D * {cancels}, 0.96D)",
        ),
        Rule(
            "cancels_exceed_stays",
            "{cancels} > {stays}",
            "least(0.48D + 0.03D * ({cancels} - {stays}) + 0.01D * {cancels}, 0.90D)",
        ),
    ),
    (Rule("repeat_canceller", "{stays} = 0 AND {cancels} >= 3", 0.88),),
    (
        Rule("cancels_6", "{stays} = 0 AND {cancels} >= 6", 0.93),
        Rule("cancels_4", "{stays} = 0 AND {cancels} >= 4", 0.90),
        Rule("cancels_2", "{stays} = 0 AND {cancels} >= 2", 0.82),
    ),
)

# Lower bounds on the probability before adjustments, based on guest history.
HISTORY_UPLIFTS = (
    Rule(
        "ratio_high", "{past} >= 4 AND {cancel_ratio} >= 0.75D AND {repeated} = 0", 0.78
    ),
    Rule(
        "ratio_moderate",
        "{past} >= 4 AND {cancel_ratio} >= 0.5D AND {cancel_ratio} < 0.75D",
        0.62,
    ),
)

# A balanced history with a probability in this range short-circuits to manual review, skipping all later rules.
BALANCED_HISTORY = Rule("history_even", "{past} >= 4 AND abs({cancels} - {stays}) <= 1")
EARLY_REVIEW_RANGE = (0.35, 0.75)

# A good history caps the probability before adjustments.
GOOD_HISTORY = Rule(
    "history_good", "{past} >= 3 AND {cancel_ratio} <= 0.33D AND {stays} >= 2", 0.35
)

# Additive probability adjustments, applied group by group. The first match in each group applies.
ADJUSTMENTS = (
    (
        Rule("lead_very_long", "{lead} >= 180", +0.12),
        Rule("lead_long", "{lead} >= 90", +0.07),
        Rule("lead_short", "{lead} <= 7", -0.08),
    ),
    (
        Rule("segment_volatile", _IS_VOLATILE_MARKET + " AND {repeated} = 0", +0.07),
        Rule("segment_stable", _IS_STABLE_MARKET, -0.05),
    ),
    (
        Rule("no_requests", "{requests} = 0", +0.05),
        Rule("many_requests", "{requests} >= 2", -0.08),
    ),
    (Rule("parking", "{parking} >= 1", -0.12),),
    (
        Rule("non_refundable", "{deposit} = 'Non Refund'", -0.06),
        Rule("refundable", "{deposit} = 'Refundable'", +0.05),
        Rule("no_deposit_180", "{deposit} = 'No Deposit' AND {price} >= 180", +0.03),
    ),
    (
        Rule("refundable_220", "{deposit} = 'Refundable' AND {price} >= 220", +0.10),
        Rule("refundable_180", "{deposit} = 'Refundable' AND {price} >= 180", +0.07),
        Rule("refundable_120", "{deposit} = 'Refundable' AND {price} >= 120", +0.04),
        Rule(
            "non_refundable_180", "{deposit} = 'Non Refund' AND {price} >= 180", -0.02
        ),
    ),
    (Rule("repeat_guest", "{repeated} = 1", -0.12),),
    (Rule("long_stay", "{nights} >= 7", +0.04),),
    (
        Rule("many_changes", "{changes} >= 4", +0.06),
        Rule("some_changes", "{changes} >= 1", +0.03),
    ),
    (
        Rule("long_wait", "{waited} >= 30", +0.03),
        Rule("some_wait", "{waited} >= 7", +0.015),
    ),
)

# Checks that flag unusual values. Warnings never affect the decision.
WARNINGS = (
    Rule("many_children", "{children} > {adults} + 4"),
    Rule("long_lead", "{lead} > 365"),
    Rule("high_price", "{price} > 350"),
    Rule("many_cancellations", "{cancels} > {stays} + 20"),
)

# Human-readable risk factors shown to staff, in priority order.
MAX_DISPLAYED_FACTORS = 5
RISK_INCREASING_RULES = (
    Rule("lead_long", "{lead} >= 90"),
    Rule("segment_volatile", _IS_VOLATILE_MARKET),
    Rule("refundable", "{deposit} = 'Refundable'"),
    Rule("no_deposit_180", "{deposit} = 'No Deposit' AND {price} >= 180"),
    Rule("refundable_180", "{deposit} = 'Refundable' AND {price} >= 180"),
    Rule("many_cancels", "{cancels} >= 3"),
    Rule("cancels_exceed_stays", "{cancels} > {stays}"),
    Rule("no_requests", "{requests} = 0"),
    Rule("long_stay", "{nights} >= 7"),
    Rule("very_high", "adjusted_probability >= 0.8D"),
)
RISK_DECREASING_RULES = (
    Rule("lead_short", "{lead} <= 7"),
    Rule("segment_stable", _IS_STABLE_MARKET),
    Rule("non_refundable", "{deposit} = 'Non Refund'"),
    Rule("non_refundable_180", "{deposit} = 'Non Refund' AND {price} >= 180"),
    Rule("many_stays", "{stays} >= 3"),
    Rule("stays_exceed_cancels", "{stays} > {cancels}"),
    Rule("repeat_guest", "{repeated} = 1"),
    Rule("many_requests", "{requests} >= 2"),
    Rule("parking", "{parking} >= 1"),
    Rule("very_low", "adjusted_probability <= 0.2D"),
)

# Label shown to front desk staff for each risk band.
FINAL_LABELS = {
    HIGH_RISK: "Canceled Risk",
    MANUAL_REVIEW: "Manual Review + Call Guest",
    LOW_RISK: "Likely Stable",
}
