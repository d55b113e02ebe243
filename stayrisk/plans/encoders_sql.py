"""DuckDB SQL versions of the encoder queries, run against views named after the source tables."""

from __future__ import annotations

from stayrisk.plans.preparation_sql import expand_template
from stayrisk.plans.profiles_sql import UNPIVOTED_INPUTS_CTE
from stayrisk.schema import FORM_FIELDS, MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS

_FORM_TEXT_FIELDS = [name for name in FORM_FIELDS if name in TEXT_INPUTS]
_FORM_NUMERIC_FIELDS = [name for name in FORM_FIELDS if name not in TEXT_INPUTS]
_MODE = "coalesce((SELECT category FROM ranked WHERE feature = '@' AND rank = 1), 'Unknown')"

IMPUTED_FORMS = f"""
WITH {UNPIVOTED_INPUTS_CTE}
SELECT form_id,
       ({expand_template("(nullif(raw.@, '') IS NULL)::INT", _FORM_TEXT_FIELDS, " + ")}
        + {expand_template("(isfinite(raw.@) IS NOT TRUE)::INT", _FORM_NUMERIC_FIELDS, " + ")}) AS filled_fields,
       {expand_template(f"coalesce(nullif(@, ''), {_MODE}) AS @", _FORM_TEXT_FIELDS)},
       {expand_template("IF(isfinite(@), @::DOUBLE, (SELECT median FROM profile WHERE feature = '@')) AS @", _FORM_NUMERIC_FIELDS)}
FROM (SELECT DISTINCT * FROM intake_forms) AS raw
"""

FITTED_ENCODERS = f"""
{UNPIVOTED_INPUTS_CTE},
totals AS (SELECT count(*) AS size, avg(label) AS prior FROM history),
scaling AS (
    SELECT feature, avg(number) AS mean, IF(min(number) = max(number), 1, stddev_pop(number)) AS deviation
    FROM past_numbers GROUP BY feature
), filled_texts AS (
    SELECT booking_id, label, feature, role, coalesce(past_texts.category, modes.category, 'Unknown') AS category
    FROM past_texts JOIN roles USING (feature) LEFT JOIN (FROM ranked WHERE rank = 1) AS modes USING (feature)
), kept AS (
    SELECT feature, role, category FROM filled_texts GROUP BY ALL
    HAVING role = 'low' OR count(*) >= (SELECT greatest(10, size * 3 // 1000) FROM totals)
), narrowed AS (
    SELECT seen.*, CASE WHEN kept.category IS NOT NULL OR seen.category = 'Unknown' THEN seen.category
                        WHEN role = 'low' THEN 'Unknown' ELSE 'Other' END AS narrow
    FROM (FROM filled_texts
          UNION ALL BY NAME SELECT new_texts.*, role FROM new_texts JOIN roles USING (feature)) AS seen
    LEFT JOIN kept USING (feature, role, category)
), rates AS (
    SELECT feature, narrow, count(label) AS training_rows, coalesce(avg(label), 0) AS rate,
           IF(training_rows = 0, 0, 1 / (1 + exp(-(training_rows - 20) / 10))) AS trust
    FROM narrowed WHERE role = 'high' GROUP BY feature, narrow
), codes AS (
    SELECT *, trust * rate + (1 - trust) * (SELECT prior FROM totals) AS code FROM rates
), slots AS (
    SELECT booking_id, form_id, label, 0 AS block, feature, 'num__' || feature AS slot,
           (number - mean) / deviation AS slot_value
    FROM (FROM past_numbers UNION ALL BY NAME FROM new_numbers) JOIN scaling USING (feature)
    UNION ALL
    SELECT booking_id, form_id, label, 1, feature, 'low_cat__' || feature || '_' || kept.category,
           (narrow = kept.category)::DOUBLE
    FROM narrowed JOIN kept USING (feature, role) WHERE role = 'low'
    UNION ALL
    SELECT booking_id, form_id, label, 2, feature, 'high_cat__' || feature, code
    FROM narrowed JOIN codes USING (feature, narrow)
)
"""

FOLDED_CATEGORIES = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, feature, category, narrow AS folded FROM narrowed WHERE form_id IS NOT NULL AND role = 'high'
"""

CLOSED_CATEGORIES = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, feature, category, narrow AS closed FROM narrowed WHERE form_id IS NOT NULL AND role = 'low'
"""

SCALED_NUMERIC_FEATURES = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, {expand_template("max(slot_value) FILTER (feature = '@') AS @", NUMERIC_INPUTS)}
FROM slots WHERE form_id IS NOT NULL GROUP BY form_id
"""

ONE_HOT_FLAGS = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, feature, max(narrow) FILTER (narrow = kept.category) AS hot_category,
       list((narrow = kept.category)::INT ORDER BY kept.category) AS flags
FROM narrowed JOIN kept USING (feature, role) WHERE form_id IS NOT NULL AND role = 'low' GROUP BY form_id, feature
"""

TARGET_ENCODINGS = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, feature, narrow AS folded, training_rows, code
FROM narrowed JOIN codes USING (feature, narrow) WHERE form_id IS NOT NULL
"""

FEATURE_VECTORS = f"""
WITH {FITTED_ENCODERS}
SELECT form_id, slot, slot_value,
       row_number() OVER (PARTITION BY form_id
                          ORDER BY block, list_position({list(MODEL_INPUTS)}, feature), slot)::INT - 1 AS position
FROM slots WHERE form_id IS NOT NULL
"""
