"""DuckDB SQL versions of the baseline and local effect queries, run against views named after the source tables."""

from stayrisk.plans.decisions_sql import INTERCEPT, slot_values_sql
from stayrisk.plans.profiles_sql import UNPIVOTED_INPUTS_CTE

BASELINE_BOOKING = f"""
WITH {UNPIVOTED_INPUTS_CTE}
SELECT feature, coalesce(category, 'Unknown') AS baseline_text, NULL::DOUBLE AS baseline_number
FROM roles LEFT JOIN (FROM ranked WHERE rank = 1) USING (feature)
UNION ALL
SELECT feature, NULL, IF(feature LIKE '%price%' OR feature LIKE '%ratio', median, round_even(median, 0)) FROM profile
"""

_FORM_SLOTS = slot_values_sql(
    "SELECT *, form_id AS id FROM new_numbers", "SELECT *, form_id AS id FROM new_texts"
)
_BASELINE_SLOTS = slot_values_sql(
    "SELECT 0 AS id, feature, baseline_number AS number FROM typical WHERE baseline_text IS NULL",
    "SELECT 0 AS id, feature, baseline_text AS category FROM typical WHERE baseline_text IS NOT NULL",
)

LOCAL_EFFECTS = f"""
WITH typical AS ({BASELINE_BOOKING}), {UNPIVOTED_INPUTS_CTE},
own AS ({_FORM_SLOTS}),
odds AS (SELECT id AS form_id, sum(term) + {INTERCEPT} AS log_odds FROM own GROUP BY id),
swaps AS (
    SELECT own.id AS form_id, own.feature, sum(swapped.term - own.term) AS change
    FROM own JOIN ({_BASELINE_SLOTS}) AS swapped USING (slot) GROUP BY ALL
)
SELECT form_id, feature, 1 / (1 + exp(least(-log_odds, 700))) AS probability,
       probability - 1 / (1 + exp(least(-log_odds - coalesce(change, 0), 700))) AS effect
FROM (FROM new_numbers UNION ALL BY NAME FROM new_texts)
JOIN odds USING (form_id) LEFT JOIN swaps USING (form_id, feature)
"""
