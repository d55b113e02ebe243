"""DuckDB SQL for the one sampling query that uses no randomness, over views named after the input tables."""

BALANCED_WEIGHTS = """
WITH labelled AS (
    SELECT booking_id,
           IF(is_canceled IN (0, 1), is_canceled,
              (SELECT (count(*) FILTER (is_canceled = 1) >= count(*) FILTER (is_canceled = 0))::INT FROM bookings))
               AS label
    FROM bookings
)
SELECT *, (SELECT count(*) / count(DISTINCT label) FROM labelled) / count(*) OVER (PARTITION BY label) AS weight
FROM labelled
"""
