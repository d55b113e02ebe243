"""DuckDB SQL versions of the management reports, run against views named after the source tables."""

from stayrisk.plans.decisions_sql import (
    LATEST_SESSION_FORMS,
    decision_rules_sql,
    logistic_scores_sql,
    deposit_scenarios_sql,
)
from stayrisk.plans.preparation_sql import BOOKINGS_WITH_FEATURES
from stayrisk.plans.segments_sql import SEGMENT_ASSIGNMENTS

_BOOKING_DECISIONS = decision_rules_sql(logistic_scores_sql(BOOKINGS_WITH_FEATURES))

REVENUE_AT_RISK = f"""
SELECT market AS market_segment_type, band, count(*) AS bookings, avg(adjusted_probability) AS mean_probability,
       sum(revenue) AS room_revenue, sum(revenue * adjusted_probability) AS revenue_at_risk
FROM ({_BOOKING_DECISIONS}) GROUP BY market, band
"""

DEPOSIT_POLICY_IMPACT = f"""
SELECT market AS market_segment_type, policy, count(*) AS bookings, avg(adjusted_probability) AS mean_probability,
       count(*) FILTER (band = 'High Risk') AS high_risk_bookings, count(*) FILTER (band <> own_band) AS band_changes,
       sum((1 - adjusted_probability) * revenue) AS expected_revenue
FROM ({decision_rules_sql(logistic_scores_sql(deposit_scenarios_sql(BOOKINGS_WITH_FEATURES)))})
JOIN (SELECT booking_id, band AS own_band FROM ({_BOOKING_DECISIONS})) USING (booking_id)
GROUP BY market, policy
"""

_LOGGED_PREDICTIONS = f"""
SELECT facts.* EXCLUDE (label), trial_id, logged.label, prediction,
       IF(NOT isnan(probability), probability, prediction) AS model_probability
FROM holdout_scores AS logged JOIN ({BOOKINGS_WITH_FEATURES}) AS facts USING (booking_id)
"""

RULE_OUTCOMES = f"""
SELECT trial_id, band, count(*) AS scored_rows, avg(label) AS cancel_rate,
       avg(adjusted_probability) AS mean_probability,
       count(*) FILTER (overturned AND prediction <> label) AS corrected,
       count(*) FILTER (overturned AND prediction = label) AS spoiled
FROM (SELECT *, (adjusted_probability >= 0.5)::INT <> prediction AS overturned FROM ({decision_rules_sql(_LOGGED_PREDICTIONS)}))
GROUP BY trial_id, band
"""

AGENT_PROFILES = f"""
WITH sold AS (
    FROM ({_BOOKING_DECISIONS}) JOIN ({SEGMENT_ASSIGNMENTS}) USING (booking_id)
    JOIN (SELECT booking_id, agent AS agency FROM bookings WHERE agent IS NOT NULL) USING (booking_id)
), main AS (
    SELECT agency, cluster AS main_cluster FROM sold GROUP BY agency, cluster
    QUALIFY row_number() OVER (PARTITION BY agency ORDER BY count(*) DESC, cluster) = 1
)
SELECT agency AS agent, count(*) AS bookings, avg(label) AS cancel_rate, median(lead_time) AS median_lead_time,
       count(*) FILTER (band = 'High Risk') AS high_risk_bookings,
       sum(adjusted_probability * revenue) AS revenue_at_risk, main_cluster
FROM sold JOIN main USING (agency) GROUP BY agency, main_cluster
"""

CALL_QUEUE = f"""
SELECT hotel, submitted_day, form_id, band, adjusted_probability, adjusted_probability * revenue AS revenue_at_risk,
       row_number() OVER (PARTITION BY hotel, submitted_day ORDER BY revenue_at_risk DESC, form_id)::INT AS rank
FROM ({LATEST_SESSION_FORMS}) WHERE band <> 'Low Risk' QUALIFY rank <= 10
"""
