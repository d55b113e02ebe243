"""DuckDB reference SQL for the scoring and decision queries. Expects views named after the tables."""

from __future__ import annotations

from stayrisk.plans.preparation_sql import VALID_FORMS, strip
from stayrisk.plans.profiles_sql import unpivot_numeric_sql, unpivot_categorical_sql
from stayrisk.plans.segments_sql import FORM_SEGMENTS


def slot_values_sql(numeric_query: str, categorical_query: str) -> str:
    """Build SQL for each saved slot's ``slot_value`` and log-odds ``term``, from queries with one row per ``id`` and feature."""
    return f"""
    WITH listed AS (SELECT slot, unnest(codes, max_depth := 2) FROM model_slots)
    SELECT id, feature, model_slots.slot,
           CASE kind WHEN 'num' THEN number
                     WHEN 'low_cat' THEN (given.category IS NOT DISTINCT FROM model_slots.category)::DOUBLE
                     ELSE coalesce(own.code, other.code) END AS slot_value,
           weight * (slot_value - slot_mean) / slot_scale AS term
    FROM (({numeric_query}) UNION ALL BY NAME ({categorical_query})) AS given JOIN model_slots USING (feature)
    LEFT JOIN listed AS own ON own.slot = model_slots.slot AND own.category = given.category
    LEFT JOIN (FROM listed WHERE category = 'Other') AS other ON other.slot = model_slots.slot
    """


INTERCEPT = "(SELECT weight * (1 - slot_mean) / slot_scale FROM model_slots WHERE kind = 'intercept')"

_UNSCORED_SLOTS = slot_values_sql(
    unpivot_numeric_sql("unscored", "id"), unpivot_categorical_sql("unscored", "id")
)


def logistic_scores_sql(query: str) -> str:
    """Build SQL that adds the saved logistic model's ``model_probability`` to each row of ``query``."""
    return f"""
    WITH unscored AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({query}))
    SELECT * EXCLUDE (id) FROM unscored JOIN (
        SELECT id, 1 / (1 + exp(least(-list_sum(list_sort(list(term))) - {INTERCEPT}, 700))) AS model_probability
        FROM ({_UNSCORED_SLOTS}) GROUP BY id
    ) USING (id)
    """


def forest_scores_sql(query: str) -> str:
    """Build SQL that adds the saved forest model's ``model_probability`` to each row of ``query``."""
    return f"""
    WITH RECURSIVE unscored AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({query})),
    encoded AS MATERIALIZED ({_UNSCORED_SLOTS}),
    nodes AS (SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, max_depth := 2) FROM forest_trees),
    walk AS (
        SELECT id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node FROM unscored
        UNION ALL
        SELECT id, tree_id, IF(slot_value <= threshold, left_child, right_child)
        FROM walk JOIN nodes USING (tree_id, node) JOIN encoded USING (id, slot)
    )
    SELECT * EXCLUDE (id) FROM unscored JOIN (
        SELECT id, avg(cancel_share) AS model_probability
        FROM walk JOIN nodes USING (tree_id, node) WHERE left_child IS NULL GROUP BY id
    ) USING (id)
    """


def _rule_when_clause(condition: str, amount: str, reason_code: str) -> str:
    return (
        f"WHEN {condition} THEN {{amount: ({amount})::DOUBLE, code: '{reason_code}'}}"
    )


def _apply_adjustments_sql(base_probability: str) -> str:
    amounts_expr = f"list_prepend({base_probability}, [step.amount FOR step IN steps])"
    return f"list_reduce({amounts_expr}, lambda p, amount: greatest(0.01, least(0.99, p + amount)))"


def decision_rules_sql(scored_query: str) -> str:
    """Build SQL that adds the result of each rule stage to ``scored_query``, which must include ``model_probability``."""
    return f"""
    WITH facts AS (
        SELECT *, greatest(0.01, least(0.99, model_probability)) AS clamped,
               trunc(no_of_previous_cancellations) AS c, trunc(no_of_previous_bookings_not_canceled) AS n,
               c + n AS t, IF(t = 0, 0, c / t) AS r, trunc(repeated_guest) AS repeated, avg_price_per_room AS price,
               {strip("market_segment_type")} AS market
        FROM ({scored_query})
    ), matched AS (
        SELECT *, list_filter([
            CASE {_rule_when_clause("n = 0 AND c >= 1", "least(0.78 + 0.025 * c, 0.96)", "no_kept_stays")}
                 {_rule_when_clause("c > n", "least(0.48 + 0.03 * (c - n) + 0.01 * c, 0.90)", "cancels_exceed_stays")} END,
            CASE {_rule_when_clause("n = 0 AND c >= 3", "0.88", "repeat_canceller")} END,
            CASE {_rule_when_clause("n = 0 AND c >= 6", "0.93", "cancels_6")} {_rule_when_clause("n = 0 AND c >= 4", "0.90", "cancels_4")}
                 {_rule_when_clause("n = 0 AND c >= 2", "0.82", "cancels_2")} END
        ], lambda hit: hit IS NOT NULL) AS floors, list_filter([
            CASE {_rule_when_clause("lead_time >= 180", "0.12", "lead_very_long")} {_rule_when_clause("lead_time >= 90", "0.07", "lead_long")}
                 {_rule_when_clause("lead_time < 8", "-0.08", "lead_short")} END,
            CASE {_rule_when_clause("market IN ('Groups', 'Online TA') AND repeated = 0", "0.07", "segment_volatile")}
                 {_rule_when_clause("market IN ('Direct', 'Corporate', 'Complementary')", "-0.05", "segment_stable")} END,
            CASE {_rule_when_clause("trunc(no_of_special_requests) = 0", "0.05", "no_requests")}
                 {_rule_when_clause("no_of_special_requests >= 2", "-0.08", "many_requests")} END,
            CASE {_rule_when_clause("required_car_parking_space >= 1", "-0.12", "parking")} END,
            CASE {_rule_when_clause("deposit_type = 'Non Refund'", "-0.06", "non_refundable")}
                 {_rule_when_clause("deposit_type = 'Refundable'", "0.05", "refundable")}
                 {_rule_when_clause("deposit_type = 'No Deposit' AND price >= 180", "0.03", "no_deposit_180")} END,
            CASE {_rule_when_clause("deposit_type = 'Refundable' AND price >= 220", "0.10", "refundable_220")}
                 {_rule_when_clause("deposit_type = 'Refundable' AND price >= 180", "0.07", "refundable_180")}
                 {_rule_when_clause("deposit_type = 'Refundable' AND price >= 120", "0.04", "refundable_120")}
                 {_rule_when_clause("deposit_type = 'Non Refund' AND price >= 180", "-0.02", "non_refundable_180")} END,
            CASE {_rule_when_clause("repeated = 1", "-0.12", "repeat_guest")} END,
            CASE {_rule_when_clause("total_nights >= 7", "0.04", "long_stay")} END,
            CASE {_rule_when_clause("booking_changes >= 4", "0.06", "many_changes")}
                 {_rule_when_clause("booking_changes >= 1", "0.03", "some_changes")} END,
            CASE {_rule_when_clause("days_in_waiting_list >= 30", "0.03", "long_wait")}
                 {_rule_when_clause("days_in_waiting_list >= 7", "0.015", "some_wait")} END
        ], lambda hit: hit IS NOT NULL) AS steps,
        t >= 4 AND r >= 0.75 AND repeated = 0 AS ratio_high, t >= 4 AND r >= 0.5 AND r < 0.75 AS ratio_moderate,
        t >= 4 AND abs(c - n) <= 1 AS history_even, t >= 3 AND r <= 0.33 AND n >= 2 AS history_good
        FROM facts
    ), guarded AS (
        SELECT *, greatest(clamped, IF(ratio_high, 0.78, 0), IF(ratio_moderate, 0.62, 0)) AS raised,
               history_even AND raised BETWEEN 0.35 AND 0.75 AS early_review,
               IF(history_good, least(raised, 0.35), raised) AS guarded_probability,
               greatest(0, list_max([hit.amount FOR hit IN floors])) AS history_floor,
               concat_ws(',', nullif(array_to_string([hit.code FOR hit IN floors], ','), ''),
                         IF(ratio_high, 'ratio_high', NULL), IF(ratio_moderate, 'ratio_moderate', NULL),
                         IF(history_even, 'history_even', NULL), IF(history_good, 'history_good', NULL))
                   AS history_reasons,
               coalesce(array_to_string([step.code FOR step IN steps], ','), '') AS step_reasons
        FROM matched
    ), adjusted AS (
        SELECT *, {_apply_adjustments_sql("clamped")} AS stepped_probability,
               IF(early_review, guarded_probability, greatest({_apply_adjustments_sql("guarded_probability")}, history_floor))
                   AS adjusted_probability
        FROM guarded
    )
    SELECT *, CASE WHEN early_review THEN 'Manual Review' WHEN adjusted_probability >= 0.6 THEN 'High Risk'
                   WHEN adjusted_probability <= 0.4 THEN 'Low Risk' ELSE 'Manual Review' END AS band,
           trim(history_reasons || ',' || IF(early_review, '', step_reasons), ',') AS reasons,
           price * total_nights AS revenue
    FROM adjusted
    """


def deposit_scenarios_sql(query: str) -> str:
    """Build SQL that repeats each row of ``query`` per deposit policy and recomputes the deposit features."""
    return f"""
    SELECT * REPLACE (policy AS deposit_type,
                      (policy = 'Refundable')::INT AS has_refundable_deposit,
                      (policy = 'Non Refund')::INT AS has_non_refundable_deposit,
                      IF(policy = 'Refundable', avg_price_per_room, 0) AS refundable_price_signal,
                      IF(policy = 'Non Refund', avg_price_per_room, 0) AS non_refundable_price_signal)
    FROM (SELECT *, unnest(['No Deposit', 'Refundable', 'Non Refund']) AS policy FROM ({query}))
    """


_PREDICTION_COLUMNS = "form_id, model_probability AS cancellation_probability, (model_probability >= 0.5)::INT AS prediction"

LOGISTIC_SCORES = (
    f"SELECT {_PREDICTION_COLUMNS} FROM ({logistic_scores_sql(VALID_FORMS)})"
)

FOREST_SCORES = f"SELECT {_PREDICTION_COLUMNS} FROM ({forest_scores_sql(VALID_FORMS)})"

FORM_DECISIONS = f"""
SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day
FROM ({decision_rules_sql(logistic_scores_sql(VALID_FORMS))})
"""

LATEST_SESSION_FORMS = f"""
FROM ({FORM_DECISIONS}) QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY submitted_at DESC, form_id DESC) = 1
"""

HISTORY_GUARDRAILS = f"""
SELECT form_id, guarded_probability, history_floor, early_review, history_reasons AS reasons FROM ({FORM_DECISIONS})
"""

RISK_ADJUSTMENTS = f"""
SELECT form_id, stepped_probability AS adjusted_probability, step_reasons AS reasons FROM ({FORM_DECISIONS})
"""

RISK_DECISIONS = f"SELECT form_id, model_probability, adjusted_probability, band, reasons FROM ({FORM_DECISIONS})"

LABELLED_DECISIONS = f"""
SELECT *, CASE band WHEN 'High Risk' THEN 'Canceled Risk' WHEN 'Low Risk' THEN 'Likely Stable'
                    ELSE 'Manual Review + Call Guest' END AS final_label,
       IF(adjusted_probability >= 0.5, 'Likely Canceled', 'Likely Not Canceled') AS likely_outcome
FROM ({RISK_DECISIONS})
"""

INPUT_WARNINGS = f"""
SELECT form_id, array_to_string(hits, ',') AS warnings, len(hits)::INT AS warning_count
FROM (SELECT form_id, list_where(['many_children', 'long_lead', 'high_price', 'many_cancellations'],
                                 [no_of_children > no_of_adults + 4, lead_time > 365, avg_price_per_room > 350,
                                  no_of_previous_cancellations > no_of_previous_bookings_not_canceled + 20]) AS hits
      FROM ({VALID_FORMS}))
WHERE len(hits) > 0
"""

DESK_REVIEWS = f"""
SELECT decisions.*,
       CASE WHEN adjusted_probability BETWEEN 0.4 AND 0.6 THEN 'borderline'
            WHEN adjusted_probability <= 0.15 OR adjusted_probability >= 0.85 THEN 'confident'
            ELSE 'moderate' END AS confidence,
       coalesce(warnings, '') AS warnings, segment_name
FROM ({LABELLED_DECISIONS}) AS decisions
LEFT JOIN ({INPUT_WARNINGS}) USING (form_id) JOIN ({FORM_SEGMENTS}) USING (form_id)
"""

RISK_RATIONALE = f"""
SELECT form_id,
       array_to_string(list_where(
           ['lead_long', 'segment_volatile', 'refundable', 'no_deposit_180', 'refundable_180', 'many_cancels',
            'cancels_exceed_stays', 'no_requests', 'long_stay', 'very_high'],
           [lead_time >= 90, market IN ('Online TA', 'Groups'), deposit_type = 'Refundable',
            deposit_type = 'No Deposit' AND price >= 180, deposit_type = 'Refundable' AND price >= 180, c >= 3,
            c > n, no_of_special_requests = 0, total_nights >= 7, adjusted_probability >= 0.8])[:5], ',') AS risk_up,
       array_to_string(list_where(
           ['lead_short', 'segment_stable', 'non_refundable', 'non_refundable_180', 'many_stays',
            'stays_exceed_cancels', 'repeat_guest', 'many_requests', 'parking', 'very_low'],
           [lead_time <= 7, market IN ('Direct', 'Corporate', 'Complementary'), deposit_type = 'Non Refund',
            deposit_type = 'Non Refund' AND price >= 180, n >= 3, n > c, repeated = 1, no_of_special_requests >= 2,
            required_car_parking_space >= 1, adjusted_probability <= 0.2])[:5], ',') AS risk_down
FROM ({FORM_DECISIONS})
"""

_REPRICED_FORMS = f"""
SELECT * REPLACE (unnest(list_distinct([greatest(20, round_even(avg_price_per_room * factor, 0))
                                        FOR factor IN [0.75, 1, 1.25, 1.5]])) AS avg_price_per_room)
FROM ({VALID_FORMS})
"""

PRICE_SCENARIOS = f"""
SELECT form_id, deposit_type, avg_price_per_room, model_probability AS raw_probability,
       adjusted_probability AS final_probability
FROM ({decision_rules_sql(logistic_scores_sql(deposit_scenarios_sql(_REPRICED_FORMS)))})
"""

DAILY_BAND_TOTALS = f"""
SELECT submitted_day, hotel, band, count(*) AS forms, sum(revenue) AS room_revenue,
       sum(revenue * adjusted_probability) AS revenue_at_risk
FROM ({FORM_DECISIONS}) GROUP BY ALL
"""
