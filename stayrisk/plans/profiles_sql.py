"""DuckDB SQL versions of the profiling queries, run against views named after the source tables."""

from __future__ import annotations

from stayrisk.plans.preparation_sql import (
    BOOKINGS_WITH_FEATURES,
    VALID_FORMS,
    expand_template,
)
from stayrisk.schema import NUMERIC_INPUTS, TEXT_INPUTS


def unpivot_numeric_sql(table: str, passthrough_cols: str) -> str:
    """Return SQL that unpivots the table's numeric inputs into ``feature`` and ``number`` columns."""
    return f"""SELECT {passthrough_cols}, unnest({list(NUMERIC_INPUTS)}) AS feature,
                      unnest([{expand_template("@::DOUBLE", NUMERIC_INPUTS)}]) AS number FROM {table}"""


def unpivot_categorical_sql(table: str, passthrough_cols: str) -> str:
    """Return SQL that unpivots the table's categorical inputs into ``feature`` and ``category`` columns."""
    return f"""SELECT {passthrough_cols}, unnest({list(TEXT_INPUTS)}) AS feature,
                      unnest([{expand_template("@", TEXT_INPUTS)}]) AS category FROM {table}"""


UNPIVOTED_INPUTS_CTE = f"""
history AS ({BOOKINGS_WITH_FEATURES}),
forms AS ({VALID_FORMS}),
past_numbers AS ({unpivot_numeric_sql("history", "booking_id, label")}),
past_texts AS ({unpivot_categorical_sql("history", "booking_id, label")}),
new_numbers AS ({unpivot_numeric_sql("forms", "form_id")}),
new_texts AS ({unpivot_categorical_sql("forms", "form_id")}),
ranked AS (
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category)::INT AS rank,
           category, count(*) AS bookings
    FROM past_texts WHERE category IS NOT NULL GROUP BY feature, category
), profile AS (
    SELECT feature, min(number) AS min_value, quantile_cont(number, 0.01) AS q01, median(number) AS median,
           quantile_cont(number, 0.99) AS q99, max(number) AS max_value
    FROM past_numbers GROUP BY feature
), roles AS (
    SELECT feature, IF(count(DISTINCT category) > 10, 'high', 'low') AS role,
           count(DISTINCT category) AS distinct_values
    FROM past_texts GROUP BY feature
)
"""

FEATURE_ROLES = f"WITH {UNPIVOTED_INPUTS_CTE} FROM roles UNION ALL SELECT feature, 'numeric', NULL FROM profile"

NUMERIC_PROFILE = f"WITH {UNPIVOTED_INPUTS_CTE} FROM profile"

TOP_VALUES = f"WITH {UNPIVOTED_INPUTS_CTE} FROM ranked WHERE rank <= 10"

OPTION_LISTS = f"""
WITH {UNPIVOTED_INPUTS_CTE}
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category)::INT AS position
FROM ranked WHERE feature NOT IN ('arrival_month_name', 'country', 'agent', 'lead_time_bucket')
"""

INTAKE_SUPPORT = f"""
WITH {UNPIVOTED_INPUTS_CTE}
SELECT feature, count(*) AS forms, count(*) FILTER (number NOT BETWEEN q01 AND q99) AS unusual_forms,
       count(*) FILTER (number NOT BETWEEN min_value AND max_value) AS unseen_forms
FROM new_numbers JOIN profile USING (feature) GROUP BY feature
UNION ALL
SELECT feature, count(*), count(*) FILTER (rank IS NULL OR rank > 10), count(*) FILTER (rank IS NULL)
FROM new_texts LEFT JOIN ranked USING (feature, category) GROUP BY feature
"""

CANCELLATION_PATTERNS = f"""
WITH {UNPIVOTED_INPUTS_CTE}, grouped AS (
    SELECT feature, '' AS category, number, label,
           10 * (rank() OVER (PARTITION BY feature ORDER BY number) - 1) // (SELECT count(*) FROM history) AS bin
    FROM past_numbers
    UNION ALL
    SELECT feature, coalesce(category, ''), NULL, label, 0 FROM past_texts
)
SELECT feature, category, bin::INT AS bin, min(number) AS min_value, max(number) AS max_value, count(*) AS bookings,
       sum(label)::BIGINT AS canceled, count(*) / (SELECT count(*) FROM history) AS booking_share,
       avg(label) AS cancel_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM history) AS lift
FROM grouped GROUP BY feature, category, bin
"""

INPUT_CORRELATIONS = f"""
WITH {UNPIVOTED_INPUTS_CTE}, cells AS (
    SELECT booking_id, feature, number FROM past_numbers UNION ALL SELECT booking_id, 'label', label FROM history
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       IF(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number), NULL)
           AS correlation
FROM cells a JOIN cells b ON a.booking_id = b.booking_id AND a.feature < b.feature GROUP BY ALL
"""
