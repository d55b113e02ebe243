"""DuckDB SQL for the queries on saved segments, over views named after the input tables."""

from __future__ import annotations

from stayrisk.plans.preparation_sql import (
    BOOKINGS_WITH_FEATURES,
    VALID_FORMS,
    expand_template,
)
from stayrisk.schema import SEGMENT_INPUTS

_SCALED_FEATURE_TEMPLATE = """(@ - (SELECT input_mean FROM segment_centers WHERE feature = '@'))
             / (SELECT input_scale FROM segment_centers WHERE feature = '@')"""

_CENTERS = f"""
SELECT list(center ORDER BY number) FROM (
    SELECT number, list(coordinate ORDER BY list_position({list(SEGMENT_INPUTS)}, feature)) AS center
    FROM (SELECT feature, unnest(centers) AS coordinate, unnest(range(len(centers))) AS number FROM segment_centers)
    GROUP BY number
)
"""


def assign_cluster_sql(query: str) -> str:
    """Build SQL that adds the nearest saved ``cluster`` and the ``distance`` to it to each row of ``query``."""
    return f"""
    SELECT * EXCLUDE (scaled, centers, distances), list_min(distances) AS distance,
           list_position(distances, distance) - 1 AS cluster
    FROM (SELECT *, [list_distance(scaled, center) FOR center IN centers] AS distances
          FROM (SELECT *, [{expand_template(_SCALED_FEATURE_TEMPLATE, SEGMENT_INPUTS)}] AS scaled, ({_CENTERS}) AS centers FROM ({query})))
    """


_CLUSTERED_BOOKINGS = assign_cluster_sql(BOOKINGS_WITH_FEATURES)

SEGMENT_ASSIGNMENTS = (
    f"SELECT booking_id, cluster, distance FROM ({_CLUSTERED_BOOKINGS})"
)

ENRICHED_BOOKINGS = f"SELECT * EXCLUDE (label, cluster, distance), cluster AS guest_cluster FROM ({_CLUSTERED_BOOKINGS})"

SEGMENT_PROFILES = f"""
SELECT cluster, count(*) AS cluster_size,
       round_even(count(*) / sum(count(*)) OVER () * 10000, 0) / 10000 AS cluster_share,
       {expand_template("round_even(avg(@) * 100, 0) / 100 AS @", SEGMENT_INPUTS)}
FROM ({_CLUSTERED_BOOKINGS}) GROUP BY cluster
"""

_NAMED_PROFILES = f"""
WITH described AS (
    SELECT *,
           CASE WHEN (no_of_previous_bookings_not_canceled >= 0.5 OR repeated_guest >= 0.35)
                     AND no_of_special_requests >= 0.7 THEN 'Loyal Planned Guests'
                WHEN historical_cancellation_ratio >= 0.35 OR no_of_previous_cancellations >= 0.3
                     THEN 'Repeat Cancellation Risk'
                WHEN has_refundable_deposit >= 0.35 AND (booking_changes >= 0.6 OR days_in_waiting_list >= 5)
                     THEN 'Flexible Change-Prone Guests'
                WHEN has_non_refundable_deposit >= 0.35 AND no_of_special_requests >= 0.7 THEN 'Committed Rate Guests'
                WHEN lead_time >= 90 AND no_of_special_requests <= 0.7 THEN 'Early Uncertain Bookers'
                WHEN avg_price_per_room >= 120 AND total_guests >= 2.2 THEN 'Premium Group Stays'
                WHEN total_nights >= 4 THEN 'Extended Stay Guests'
                WHEN required_car_parking_space >= 0.5 THEN 'Drive-In Practical Guests'
                ELSE 'Core Standard Bookers' END AS base_name,
           CASE WHEN repeated_guest >= 0.5 THEN 'repeat-heavy'
                WHEN has_non_refundable_deposit >= 0.4 THEN 'non-refundable'
                WHEN has_refundable_deposit >= 0.4 THEN 'refundable'
                WHEN required_car_parking_space >= 0.5 THEN 'parking-led'
                WHEN lead_time >= 120 THEN 'long-lead'
                ELSE 'cluster-' || cluster END AS qualifier
    FROM ({SEGMENT_PROFILES})
)
SELECT cluster, cluster_size, cluster_share, base_name,
       base_name || IF(count(*) OVER (PARTITION BY base_name) > 1, ' (' || qualifier || ')', '') AS segment_name
FROM described
"""

SEGMENT_NAMES = f"SELECT cluster, base_name, segment_name FROM ({_NAMED_PROFILES})"

FORM_SEGMENTS = f"""
SELECT form_id, cluster, coalesce(segment_name, 'Cluster ' || cluster) AS segment_name, cluster_size, cluster_share
FROM ({assign_cluster_sql(VALID_FORMS)}) LEFT JOIN ({_NAMED_PROFILES}) USING (cluster)
"""

SEGMENT_CANCELLATIONS = f"""
SELECT cluster, coalesce(season_category, 'Unknown') AS season, segment_name, count(*) AS bookings,
       sum(label)::BIGINT AS canceled, avg(label) AS cancel_rate,
       sum(avg_price_per_room * total_nights) AS room_revenue,
       sum(label * avg_price_per_room * total_nights) AS lost_revenue
FROM ({_CLUSTERED_BOOKINGS}) JOIN ({_NAMED_PROFILES}) USING (cluster) GROUP BY ALL
"""
