"""Convert raw bookings from either source schema to the canonical schema, impute missing values and add labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from stayrisk.functions.dates import month_name, month_number
from stayrisk.functions.sql import (
    array,
    literal,
    lookup,
    to_aliased_columns,
    literal_at,
    quoted,
    with_columns,
)
from stayrisk.functions.values import (
    WHITE_SPACE,
    to_finite_double,
    normalize_deposit_type,
    null_if_empty,
    safe_divide,
    trim_whitespace,
)
from stayrisk.operators.profiling import split_by_type, top_values
from stayrisk.operators.quantiles import exact_medians
from stayrisk.schema import (
    BOOKING_COLUMNS,
    CANCELED,
    CANONICAL_NAMES,
    NOT_CANCELED,
    STATUS_COLUMN,
    TEXT_COLUMNS,
    UNKNOWN,
)
from stayrisk.session import run_in_parallel

FillValues = Mapping[str, str | float]


class InvalidStatusError(ValueError):
    """Raised when a booking status is neither Canceled nor Not_Canceled."""


def canonical_name(source_name: str) -> str:
    """Return the canonical name of a source column; unknown names are only trimmed."""
    name = source_name.strip(WHITE_SPACE)
    return CANONICAL_NAMES.get(name, name)


def status_from_flag(is_canceled: str) -> str:
    """Return an expression that maps a 0/1 flag to a booking status, and any other value to null."""
    return (
        f"CASE {is_canceled} WHEN 1 THEN '{CANCELED}' WHEN 0 THEN '{NOT_CANCELED}' END"
    )


def normalize_agent_code(expr: str) -> str:
    """Return an expression that strips the ``.0`` suffix that spreadsheet exports append to agent codes."""
    return (
        f"IF(endswith({expr}, '.0'), substring({expr}, 1, length({expr}) - 2), {expr})"
    )


def canonicalize(raw_df: DataFrame) -> DataFrame:
    """Rename and cast columns from either source schema to the canonical schema, without cleaning values.

    The status and month number are derived if the source lacks them. Numeric columns are cast to finite
    doubles or null. Non-booking columns pass through.
    """
    df = raw_df.toDF(*map(canonical_name, raw_df.columns))
    dtypes = dict(df.dtypes)
    column_exprs = {
        name: (
            f"string({name})"
            if name in TEXT_COLUMNS
            else to_finite_double(name, dtypes[name])
        )
        for name in BOOKING_COLUMNS
        if name in dtypes
    }
    if dtypes.get("agent") in ("string", "float", "double"):
        column_exprs["agent"] = normalize_agent_code("string(agent)")
    if "arrival_month_name" in dtypes:
        column_exprs["arrival_month_name"] = trim_whitespace(
            "string(arrival_month_name)"
        )
        # Trimming is slow and rarely needed, so look up the untrimmed name first.
        raw_lookup = month_number("string(arrival_month_name)")
        trimmed_lookup = month_number(column_exprs["arrival_month_name"])
        column_exprs.setdefault(
            "arrival_month", f"coalesce({raw_lookup}, {trimmed_lookup})"
        )
    if "is_canceled" in dtypes:
        column_exprs.setdefault(
            "booking_status",
            status_from_flag(to_finite_double("is_canceled", dtypes["is_canceled"])),
        )
    return with_columns(df, column_exprs)


def add_missing_columns(canonical_df: DataFrame) -> DataFrame:
    """Add any missing booking columns as typed nulls."""
    missing_columns = [
        name for name in BOOKING_COLUMNS if name not in canonical_df.columns
    ]
    return with_columns(
        canonical_df,
        {
            n: "string(NULL)" if n in TEXT_COLUMNS else "double(NULL)"
            for n in missing_columns
        },
    )


def missing_to_null_exprs(df: DataFrame, fill_values: FillValues) -> dict[str, str]:
    """Return expressions that convert missing values to null, for each column that has a fill value.

    Empty strings count as missing, as does anything in a numeric column that is not a finite number.
    """
    dtypes = dict(df.dtypes)
    return {
        name: (
            null_if_empty(f"string({quoted(name)})")
            if isinstance(fill, str)
            else to_finite_double(quoted(name), dtypes[name])
        )
        for name, fill in fill_values.items()
        if name in dtypes
    }


def compute_fill_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | float]:
    """Compute the mode of each string column (default Unknown) and the exact median of the others (default 0)."""
    numeric_columns, text_columns = split_by_type(df, columns)
    medians, modes = run_in_parallel(
        df.sparkSession,
        lambda: exact_medians(df, numeric_columns),
        lambda: _compute_modes(df, text_columns),
    )
    return {
        name: (
            modes.get(name, UNKNOWN) if name in text_columns else medians.get(name, 0.0)
        )
        for name in columns
    }


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    normalized_df = df.select(
        *to_aliased_columns({name: null_if_empty(quoted(name)) for name in columns})
    )
    return {
        row.feature: row.category
        for row in top_values(normalized_df, columns, limit=1).collect()
    }


def impute_missing(
    df: DataFrame, fill_values: FillValues, count_as: str | None = None
) -> DataFrame:
    """Impute missing values; if set, ``count_as`` names an output column with the number imputed per row."""
    nullable_exprs = missing_to_null_exprs(df, fill_values)
    column_exprs = {
        name: f"coalesce({expr}, {literal(fill_values[name])})"
        for name, expr in nullable_exprs.items()
    }
    if count_as:
        column_exprs[count_as] = (
            " + ".join(f"int({expr} IS NULL)" for expr in nullable_exprs.values())
            or "0"
        )
    return with_columns(df, column_exprs)


def _imputable_columns(canonical_df: DataFrame) -> list[str]:
    """List the booking columns to impute, excluding the month name, which is derived from the imputed month number."""
    return [
        name
        for name in BOOKING_COLUMNS
        if name in canonical_df.columns and name != "arrival_month_name"
    ]


def clean(canonical_df: DataFrame) -> DataFrame:
    """Impute every booking column from full-table statistics, and normalize months and deposit types.

    Fill values are inlined as literals, so the result is a projection with no shuffle. No rows are
    dropped. Select the required columns first to avoid computing unused fill values.
    """
    imputed_df = impute_missing(
        canonical_df,
        compute_fill_values(canonical_df, _imputable_columns(canonical_df)),
    )
    deposit_expr = (
        "deposit_type" if "deposit_type" in canonical_df.columns else "string(NULL)"
    )
    column_exprs = {}
    if "arrival_month" in canonical_df.columns:
        column_exprs["arrival_month"] = "try_cast(arrival_month AS INT)"
        column_exprs["arrival_month_name"] = month_name(column_exprs["arrival_month"])
    return with_columns(
        imputed_df,
        {**column_exprs, "deposit_type": normalize_deposit_type(deposit_expr)},
    )


def missing_value_report(canonical_df: DataFrame) -> DataFrame:
    """Report each booking column's missing count and share, and the fill value that ``clean`` uses."""
    fill_values = compute_fill_values(canonical_df, _imputable_columns(canonical_df))
    missing_counts = array(
        f"count_if({expr} IS NULL)"
        for expr in missing_to_null_exprs(canonical_df, fill_values).values()
    )
    text_fills = [
        fill if isinstance(fill, str) else None for fill in fill_values.values()
    ]
    numeric_fills = [
        None if isinstance(fill, str) else fill for fill in fill_values.values()
    ]
    return (
        canonical_df.agg(
            *to_aliased_columns({"bookings": "count(*)", "missing": missing_counts})
        )
        .select("bookings", posexplode("missing"))
        .selectExpr(
            f"{literal_at(fill_values, 'pos')} AS column_name",
            "col AS missing_rows",
            f"{safe_divide('col', 'bookings')} AS missing_share",
            f"string({literal_at(text_fills, 'pos')}) AS fill_text",
            f"double({literal_at(numeric_fills, 'pos')}) AS fill_number",
        )
    )


def encode_label(
    df: DataFrame, strict: bool = False, target: str = STATUS_COLUMN
) -> DataFrame:
    """Add ``label``: 1 for Canceled, 0 for Not_Canceled, and null for any other trimmed status.

    Any other ``target`` column is cast to an integer, which must be 0 or 1. In strict mode, a null label
    raises ``InvalidStatusError``.
    """
    target_expr = quoted(target)
    if target == STATUS_COLUMN:
        df = with_columns(df, {target: trim_whitespace(target_expr)})
        label_expr = lookup(target_expr, {CANCELED: 1, NOT_CANCELED: 0})
    else:
        label_expr = f"CASE try_cast(try_cast({target_expr} AS DOUBLE) AS INT) WHEN 1 THEN 1 WHEN 0 THEN 0 END"
    if strict and (
        invalid_row := df.filter(f"{label_expr} IS NULL")
        .selectExpr(target_expr)
        .first()
    ):
        raise InvalidStatusError(
            f"Cannot tell whether a booking with {target} {invalid_row[0]!r} was canceled."
        )
    return with_columns(df, {"label": label_expr})
