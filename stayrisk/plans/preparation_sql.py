"""DuckDB SQL versions of the preparation queries, run against views named after the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from stayrisk.functions.dates import MONTHS
from stayrisk.schema import (
    BOOKING_COLUMNS,
    CANONICAL_NAMES,
    FORM_FIELDS,
    MODEL_INPUTS,
    TEXT_COLUMNS,
)

_WHITESPACE_PATTERN = r"[\s\x0B\x{85}\p{Z}]"
_MONTHS = str(list(MONTHS))
_SOURCE_NAMES = {canonical: source for source, canonical in CANONICAL_NAMES.items()}
_NUMERIC_COLUMNS = [name for name in BOOKING_COLUMNS if name not in TEXT_COLUMNS]
_FORM_NUMERIC_FIELDS = [name for name in FORM_FIELDS if name not in TEXT_COLUMNS]
_LONG_LAYOUT_ONLY_COLUMNS = (
    "hotel",
    "arrival_month_name",
    "arrival_week_number",
    "country",
    "distribution_channel",
    "booking_changes",
    "deposit_type",
    "agent",
    "days_in_waiting_list",
    "customer_type",
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def strip(expr: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _impute_columns_sql(columns: Iterable[str]) -> str:
    mode_subquery = (
        "(SELECT @ FROM raw WHERE @ <> '' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    )
    text_template = f"coalesce(nullif(@, ''), {mode_subquery}, 'Unknown')"
    numeric_template = "coalesce(@, (SELECT median(@) FROM raw), 0)"
    return ", ".join(
        f"{text_template if name in TEXT_COLUMNS else numeric_template} AS @".replace(
            "@", name
        )
        for name in columns
    )


_LONG_LAYOUT = f"""
SELECT booking_id,
       CASE is_canceled WHEN 1 THEN 'Canceled' WHEN 0 THEN 'Not_Canceled' END AS booking_status,
       {strip("arrival_date_month")} AS arrival_month_name,
       list_position({_MONTHS}, arrival_month_name)::DOUBLE AS arrival_month,
       hotel, meal AS type_of_meal_plan, country, market_segment AS market_segment_type, distribution_channel,
       reserved_room_type AS room_type_reserved, deposit_type, agent::VARCHAR AS agent, customer_type,
       {", ".join(
           f"CASE WHEN isfinite(@) THEN @::DOUBLE END AS {name}".replace("@", _SOURCE_NAMES.get(name, name))
           for name in _NUMERIC_COLUMNS if name != "arrival_month"
       )}
FROM bookings
"""

_SHORT_LAYOUT = f"""
SELECT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @::DOUBLE END AS @", (n for n in _NUMERIC_COLUMNS if n not in _LONG_LAYOUT_ONLY_COLUMNS))})
FROM reservations
"""

COMBINED_LAYOUTS = f"""
SELECT layout, booking_ref, {expand_template("@", BOOKING_COLUMNS)}
FROM (SELECT 'long' AS layout, booking_id::VARCHAR AS booking_ref, * FROM ({_LONG_LAYOUT})
      UNION ALL BY NAME
      SELECT 'short' AS layout, * FROM ({_SHORT_LAYOUT}))
"""

_IMPUTED_COLUMNS = [name for name in BOOKING_COLUMNS if name != "arrival_month_name"]

CLEAN_BOOKINGS = f"""
WITH raw AS ({_LONG_LAYOUT}), filled AS (SELECT booking_id, {_impute_columns_sql(_IMPUTED_COLUMNS)} FROM raw)
SELECT * REPLACE (trunc(arrival_month)::INT AS arrival_month,
                  coalesce(nullif({strip("deposit_type")}, ''), 'No Deposit') AS deposit_type),
       CASE WHEN filled.arrival_month >= 1 THEN {_MONTHS}[trunc(filled.arrival_month)::INT] END AS arrival_month_name
FROM filled
"""

CLEAN_RESERVATIONS = f"""
WITH raw AS ({_SHORT_LAYOUT}),
     filled AS (SELECT booking_ref, {_impute_columns_sql(n for n in BOOKING_COLUMNS if n not in _LONG_LAYOUT_ONLY_COLUMNS)} FROM raw)
SELECT * REPLACE (trunc(arrival_month)::INT AS arrival_month),
       CASE WHEN filled.arrival_month >= 1 THEN {_MONTHS}[trunc(filled.arrival_month)::INT] END AS arrival_month_name,
       'No Deposit' AS deposit_type
FROM filled
"""

_MISSING_TEXT_TEMPLATE = """
SELECT '@' AS column_name, count(*) - count(nullif(@, '')) AS missing_rows, missing_rows / count(*) AS missing_share,
       coalesce((SELECT @ FROM raw WHERE @ <> '' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1), 'Unknown') AS fill_text,
       NULL::DOUBLE AS fill_number
FROM raw
"""
_MISSING_NUMERIC_TEMPLATE = "SELECT '@', count(*) - count(@), 1 - count(@) / count(*), NULL, coalesce(median(@), 0) FROM raw"

MISSING_VALUES = f"""
WITH raw AS ({_LONG_LAYOUT})
{expand_template(_MISSING_TEXT_TEMPLATE, (name for name in _IMPUTED_COLUMNS if name in TEXT_COLUMNS), " UNION ALL ")}
UNION ALL {expand_template(_MISSING_NUMERIC_TEMPLATE, _NUMERIC_COLUMNS, " UNION ALL ")}
"""

STATUS_LABELS = f"""
SELECT booking_ref, status AS booking_status,
       CASE status WHEN 'Canceled' THEN 1 WHEN 'Not_Canceled' THEN 0 END AS label, label IS NOT NULL AS is_valid
FROM (SELECT booking_ref, {strip("booking_status")} AS status FROM ({CLEAN_RESERVATIONS}))
"""

_DEPOSIT_FEATURES = """
(deposit_type = 'Refundable')::INT AS has_refundable_deposit,
(deposit_type = 'Non Refund')::INT AS has_non_refundable_deposit,
avg_price_per_room * has_refundable_deposit AS refundable_price_signal,
avg_price_per_room * has_non_refundable_deposit AS non_refundable_price_signal
"""

_GUEST_FEATURES = """
no_of_adults::DOUBLE + no_of_children AS total_guests,
coalesce(no_of_children > 0, false)::INT AS is_family,
no_of_weekend_nights::DOUBLE + no_of_week_nights AS total_nights,
CASE WHEN total_nights <= -1 THEN NULL WHEN total_nights <= 1 THEN 'Very Short' WHEN total_nights <= 4 THEN 'Short'
     WHEN total_nights <= 8 THEN 'Medium' WHEN total_nights > 8 THEN 'Long' END AS stay_duration_category,
CASE WHEN lead_time <= -1 THEN NULL WHEN lead_time <= 7 THEN 'Immediate' WHEN lead_time <= 30 THEN 'Short'
     WHEN lead_time <= 90 THEN 'Medium' WHEN lead_time <= 180 THEN 'Long' WHEN lead_time > 180 THEN 'Very Long'
     END AS lead_time_bucket,
coalesce(no_of_previous_cancellations, 0)::DOUBLE + coalesce(no_of_previous_bookings_not_canceled, 0)
    AS historical_booking_count,
coalesce(no_of_previous_cancellations, 0) / coalesce(nullif(historical_booking_count, 0), 1)
    AS historical_cancellation_ratio,
coalesce(no_of_previous_bookings_not_canceled, 0) / coalesce(nullif(historical_booking_count, 0), 1)
    AS historical_non_cancellation_ratio,
coalesce(no_of_previous_bookings_not_canceled, 0)::DOUBLE - coalesce(no_of_previous_cancellations, 0)
    AS net_retention_score
"""

_ARRIVAL_FEATURES = """
coalesce(CASE WHEN arrival_year BETWEEN 1678 AND 2261 AND arrival_year % 1 = 0 AND arrival_date % 1 = 0
              THEN isodow(try(make_date(arrival_year::INT, arrival_month::INT, arrival_date::INT))) - 1 END,
         0)::INT AS arrival_weekday,
(arrival_weekday IN (4, 5))::INT AS is_weekend_arrival,
(11 - arrival_weekday) % 7 AS days_until_weekend
"""

RESERVATION_FEATURES = (
    f"SELECT booking_ref, {_GUEST_FEATURES}, {_ARRIVAL_FEATURES} FROM reservations"
)

BOOKINGS_WITH_FEATURES = f"""
SELECT *, (booking_status = 'Canceled')::INT AS label, {_DEPOSIT_FEATURES}, {_GUEST_FEATURES}, {_ARRIVAL_FEATURES},
       CASE WHEN arrival_month IN (12, 1, 2) THEN 'Winter' WHEN arrival_month IN (3, 4, 5) THEN 'Spring'
            WHEN arrival_month IN (6, 7, 8) THEN 'Summer' WHEN arrival_month IN (9, 10, 11) THEN 'Autumn'
            END AS season_category
FROM ({CLEAN_BOOKINGS})
"""

FEATURE_SNAPSHOT = f"SELECT booking_id, label, {expand_template('@', MODEL_INPUTS)} FROM ({BOOKINGS_WITH_FEATURES})"

ALIGNED_RESERVATIONS = f"""
SELECT booking_ref, {expand_template("@", MODEL_INPUTS)}
FROM (SELECT *, {_DEPOSIT_FEATURES}, {_GUEST_FEATURES},
             {expand_template("'Unknown' AS @", ["hotel", "distribution_channel", "customer_type", "country", "agent"])},
             0::DOUBLE AS booking_changes, 0::DOUBLE AS days_in_waiting_list
      FROM ({CLEAN_RESERVATIONS}))
"""

_NORMALIZE_FIELD_TEMPLATE = f"coalesce(nullif({strip('@')}, ''), IF('@' = 'deposit_type', 'No Deposit', 'Unknown')) AS @"
_INVALID_FIELD_TEMPLATE = "IF(@ >= ('@' = 'no_of_adults')::INT, NULL, '@')"

_VALIDATED_FORMS = f"""
SELECT * REPLACE (IF(upper(country) = 'UNKNOWN', 'Unknown', upper(replace(country, 'ß', 'ss'))) AS country),
       concat_ws(',', {expand_template(_INVALID_FIELD_TEMPLATE, _FORM_NUMERIC_FIELDS)}) AS bad_fields, bad_fields = '' AS is_valid
FROM (SELECT DISTINCT * REPLACE ({expand_template(_NORMALIZE_FIELD_TEMPLATE, (name for name in FORM_FIELDS if name in TEXT_COLUMNS))},
                                 IF(isfinite(avg_price_per_room), avg_price_per_room, NULL) AS avg_price_per_room)
      FROM intake_forms)
"""

NORMALIZED_FORMS = (
    f"SELECT * EXCLUDE (session_id, submitted_at) FROM ({_VALIDATED_FORMS})"
)

VALID_FORMS = f"""
SELECT *, {_DEPOSIT_FEATURES}, {_GUEST_FEATURES}
FROM (SELECT * REPLACE ({expand_template("@::DOUBLE AS @", _FORM_NUMERIC_FIELDS)}) FROM ({_VALIDATED_FORMS}) WHERE is_valid)
"""

FORM_FEATURES = f"SELECT form_id, {expand_template('@', MODEL_INPUTS)}, total_guests FROM ({VALID_FORMS})"

_PARSED_LINES_CTE = f"""
WITH split AS (
    SELECT *, [IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_lines
), headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min([{strip("f")} FOR f IN fields], line_no) AS names
    FROM split GROUP BY file_name
)
SELECT *, line_no > header_no AND line_text <> '' AS is_data FROM split JOIN headers USING (file_name)
"""

EXPORT_AUDIT = f"""
SELECT file_name,
       CASE WHEN 'booking_status' IN names THEN 'short' WHEN 'is_canceled' IN names THEN 'long'
            ELSE 'unlabelled' END AS layout,
       len(names)::INT AS header_fields, 'deposit_type' IN names AS has_deposit,
       count(*) FILTER (is_data AND len(fields) = len(names)) AS good_lines,
       count(*) FILTER (line_no > header_no AND NOT is_data) AS empty_lines,
       count(*) FILTER (is_data AND len(fields) < len(names)) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > len(names)) AS long_lines
FROM ({_PARSED_LINES_CTE}) GROUP BY file_name, names
"""

MALFORMED_LINES = f"""
SELECT file_name, line_no, line_text, len(line.fields)::INT AS fields, len(names)::INT AS header_fields
FROM ({_PARSED_LINES_CTE}) AS line WHERE is_data AND len(line.fields) <> len(names)
"""

_SELECTED_FIELDS = ", ".join(
    f"texts[coalesce(list_position(names, '{name}'), list_position(names, '{_SOURCE_NAMES.get(name)}'))] AS {name}"
    for name in ("booking_ref", "is_canceled", *BOOKING_COLUMNS)
)
_PARSE_DOUBLE_TEMPLATE = rf"TRY_CAST(regexp_extract({strip('@')}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"

KEYED_EXPORT_ROWS = f"""
WITH good AS (
    SELECT *, [IF(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f) FOR f IN fields] AS texts
    FROM ({_PARSED_LINES_CTE}) WHERE is_data AND len(fields) = len(names)
), picked AS (
    SELECT file_name || ':' || line_no AS row_key, file_name, names, {_SELECTED_FIELDS} FROM good
), typed AS (
    SELECT * REPLACE ({expand_template(f"IF(isfinite({_PARSE_DOUBLE_TEMPLATE}), {_PARSE_DOUBLE_TEMPLATE}, NULL) AS @", ["is_canceled", *_NUMERIC_COLUMNS])},
                      {strip("arrival_month_name")} AS arrival_month_name, regexp_replace(agent, '[.]0$', '') AS agent)
    FROM picked
)
SELECT * EXCLUDE (names, is_canceled) REPLACE (
    CASE WHEN 'booking_status' IN names THEN booking_status
         WHEN is_canceled = 1 THEN 'Canceled' WHEN is_canceled = 0 THEN 'Not_Canceled' END AS booking_status,
    IF('arrival_month' IN names, arrival_month, list_position({_MONTHS}, arrival_month_name)) AS arrival_month)
FROM typed
"""
