"""DuckDB SQL versions of the evaluation queries, run against views named after the source tables."""

from stayrisk.plans.decisions_sql import forest_scores_sql, logistic_scores_sql
from stayrisk.plans.preparation_sql import BOOKINGS_WITH_FEATURES, strip

_COUNTS = """
count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
"""
_RATES = """
avg((label = prediction)::INT) AS accuracy, coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
coalesce(avg(prediction) FILTER (label = 1), 0) AS recall
"""
_SPECIFICITY = "coalesce(avg(1 - prediction) FILTER (label = 0), 0) AS specificity"
_F1 = "coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1_score"

_CLIPPED_SCORES = """
SELECT *, coalesce(isnan(probability), true) AS stood_in,
       greatest(1e-6, least(1 - 1e-6, IF(stood_in, prediction, probability))) AS score
FROM holdout_scores
"""

TRIAL_CONFUSION = f"""
SELECT trial_id, {_COUNTS}, count(*) AS total, {_RATES}, {_SPECIFICITY} FROM holdout_scores GROUP BY trial_id
"""

METRICS_BY_MARKET = f"""
SELECT trial_id, coalesce(nullif({strip("bookings.market_segment")}, ''), 'Unknown') AS market_segment,
       count(*) AS scored_rows, {_RATES}, {_F1}
FROM holdout_scores LEFT JOIN bookings USING (booking_id) GROUP BY 1, 2
"""

ROC_AUC_SCORES = f"""
SELECT trial_id, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
       (sum(label * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY trial_id ORDER BY score)
                + (count(*) OVER (PARTITION BY trial_id, score) - 1) / 2 AS midrank FROM ({_CLIPPED_SCORES}))
GROUP BY trial_id
"""

PROBABILITY_LOSSES = f"""
SELECT trial_id, count(*) AS scored_rows, count(*) FILTER (stood_in) AS fallback_rows,
       -avg(label * ln(score) + (1 - label) * ln(1 - score)) AS log_loss, avg((score - label) ^ 2) AS brier_score
FROM ({_CLIPPED_SCORES}) GROUP BY trial_id
"""


def _min_max_scale_sql(metric: str) -> str:
    min_expr = f"min({metric}) OVER run"
    max_expr = f"max({metric}) OVER run"
    return f"coalesce(({metric} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 1)"


LEADERBOARD = f"""
WITH measured AS (
    SELECT benchmark_trials.*, accuracy, precision, recall, f1_score, roc_auc, log_loss, brier_score
    FROM benchmark_trials
    JOIN (SELECT trial_id, {_RATES}, {_F1} FROM holdout_scores GROUP BY trial_id) USING (trial_id)
    JOIN ({ROC_AUC_SCORES}) USING (trial_id) JOIN ({PROBABILITY_LOSSES}) USING (trial_id)
    WHERE roc_auc IS NOT NULL
), weighed AS (
    SELECT *, round(0.14 * {_min_max_scale_sql("accuracy")} + 0.10 * {_min_max_scale_sql("precision")} + 0.10 * {_min_max_scale_sql("recall")}
                    + 0.22 * {_min_max_scale_sql("f1_score")} + 0.24 * {_min_max_scale_sql("roc_auc")} + 0.08 * {_min_max_scale_sql("-log_loss")}
                    + 0.07 * {_min_max_scale_sql("-brier_score")} + 0.02 * {_min_max_scale_sql("-train_time_seconds")}
                    + 0.03 * {_min_max_scale_sql("-inference_time_ms_per_100")}, 6) AS composite_score
    FROM measured WINDOW run AS (PARTITION BY run_id)
)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY composite_score DESC, roc_auc DESC, f1_score DESC,
                             accuracy DESC, model_name, trial_id)::INT AS rank
FROM weighed
"""

METRIC_LEADERS = f"""
SELECT run_id, metric, trial_id, model_name, best_value, rank = 1 AS is_champion
FROM (SELECT *, unnest(['composite_score', 'roc_auc', 'f1_score', 'accuracy']) AS metric,
             unnest([composite_score, roc_auc, f1_score, accuracy]) AS best_value FROM ({LEADERBOARD}))
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY best_value DESC, rank) = 1
"""

SAVED_MODEL_CONFUSION = f"""
WITH scored AS (
    SELECT 'Logistic Regression' AS model_name, * FROM ({logistic_scores_sql(BOOKINGS_WITH_FEATURES)})
    UNION ALL
    SELECT 'Random Forest', * FROM ({forest_scores_sql(BOOKINGS_WITH_FEATURES)})
)
SELECT model_name, hotel, {_COUNTS}, {_RATES}, {_SPECIFICITY}
FROM (SELECT *, (model_probability >= 0.5)::INT AS prediction FROM scored) GROUP BY model_name, hotel
"""
