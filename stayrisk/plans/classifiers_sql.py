"""DuckDB reference SQL for the closed-form classifier query. Expects views named after the tables."""

from stayrisk.plans.encoders_sql import FITTED_ENCODERS

NAIVE_BAYES_SCORES = f"""
WITH {FITTED_ENCODERS},
spreads AS (SELECT var_pop(slot_value) AS variance FROM slots WHERE label IS NOT NULL GROUP BY slot),
normals AS (
    SELECT slot, 2 * label - 1 AS side, avg(slot_value) AS center,
           var_pop(slot_value) + 1e-8 * (SELECT max(variance) FROM spreads) AS variance
    FROM slots WHERE label IS NOT NULL GROUP BY slot, label
), odds AS (
    SELECT form_id, (SELECT ln(prior / (1 - prior)) FROM totals)
                    - fsum(side * (ln(variance) + (slot_value - center) ^ 2 / variance)) / 2 AS log_odds
    FROM slots JOIN normals USING (slot) WHERE form_id IS NOT NULL GROUP BY form_id
)
SELECT *, greatest(1e-6, least(1 - 1e-6, 1 / (1 + exp(least(-log_odds, 700))))) AS probability,
       (probability >= 0.5)::INT AS prediction
FROM odds
"""
