"""Column profiling for the booking history, and checks of new bookings against those profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, spark_partition_id

from stayrisk.functions.sql import (
    array,
    literal,
    to_aliased_columns,
    literal_at,
    quoted,
)
from stayrisk.functions.values import to_finite_double
from stayrisk.operators.frames import (
    melt,
    with_row_number,
    create_local_df,
    top_n_per_group,
)
from stayrisk.operators.quantiles import exact_quantiles
from stayrisk.session import materialize

LOW_CARDINALITY_LIMIT = 10
TOP_VALUES_LIMIT = 10

# Maps each numeric profile statistic to its quantile probability.
PROFILE_QUANTILES = {
    "min_value": 0.0,
    "q01": 0.01,
    "median": 0.5,
    "q99": 0.99,
    "max_value": 1.0,
}


def split_by_type(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``columns`` into numeric and categorical; any non-string column is treated as numeric."""
    dtypes = dict(df.dtypes)
    categorical_cols = [name for name in columns if dtypes[name] == "string"]
    return [name for name in columns if name not in categorical_cols], categorical_cols


def value_counts(
    df: DataFrame, columns: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Count ``bookings`` and sum the ``summed`` columns per ``feature`` and ``category``, including nulls."""
    return (
        melt(df, [f"string({quoted(name)})" for name in columns], keep=summed)
        .groupBy("place", "value")
        .agg(
            *to_aliased_columns(
                {
                    "bookings": "count(*)",
                    **{name: f"sum({quoted(name)})" for name in summed},
                }
            )
        )
        .selectExpr(
            f"{literal_at(columns, 'place')} AS feature",
            "value AS category",
            "bookings",
            *map(quoted, summed),
        )
    )


def top_values(
    df: DataFrame, columns: Sequence[str], limit: int = TOP_VALUES_LIMIT
) -> DataFrame:
    """Return the most frequent non-null values of each column; ties go to the smaller value."""
    counts_df = value_counts(df, columns).filter("category IS NOT NULL")
    ranked_df = top_n_per_group(
        counts_df, ["feature"], "bookings DESC, category", limit
    )
    return ranked_df.select("feature", "rank", "category", "bookings")


def feature_roles(
    df: DataFrame, columns: Sequence[str], limit: int = LOW_CARDINALITY_LIMIT
) -> DataFrame:
    """Classify each column as ``numeric``, or as ``low`` or ``high`` cardinality by its exact distinct count."""
    numeric_cols, categorical_cols = split_by_type(df, columns)
    features_df = create_local_df(
        df.sparkSession,
        [(name, None if name in numeric_cols else 0) for name in columns],
        "feature string, found bigint",
    )
    if categorical_cols:
        features_df = features_df.union(
            value_counts(df, categorical_cols).selectExpr(
                "feature", "bigint(category IS NOT NULL)"
            )
        )
    role_expr = f"CASE WHEN sum(found) IS NULL THEN 'numeric' WHEN sum(found) > {limit} THEN 'high' ELSE 'low' END"
    return features_df.groupBy("feature").agg(
        *to_aliased_columns({"role": role_expr, "distinct_values": "sum(found)"})
    )


def build_option_lists(
    df: DataFrame,
    columns: Sequence[str],
    fallbacks: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return the distinct non-null values of each column with their ``position`` in ascending order.

    A column that is missing or has no values uses its list from ``fallbacks``, in the order given.
    """
    existing_cols = [name for name in columns if name in df.columns]
    fallback_df = create_local_df(
        df.sparkSession,
        [
            (name, value, position)
            for name in columns
            for position, value in enumerate((fallbacks or {}).get(name, ()), 1)
        ],
        "feature string, category string, position int",
    )
    if not existing_cols:
        return fallback_df
    values_df = (
        value_counts(df, existing_cols)
        .filter("category IS NOT NULL")
        .select("feature", "category")
    )
    partitioned_df = materialize(
        values_df.repartitionByRange("feature", "category").withColumn(
            "bucket", spark_partition_id()
        )
    )
    options_df = with_row_number(partitioned_df, ["feature"], "category").selectExpr(
        "feature", "category", "int(position)"
    )
    return (
        options_df.union(
            fallback_df.join(
                partitioned_df.select("feature").distinct(), "feature", "anti"
            )
        )
        if fallbacks
        else options_df
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact min, max, median and 1% and 99% quantiles of each column that has a finite value."""
    quantiles = exact_quantiles(df, columns, list(PROFILE_QUANTILES.values()))
    schema = "feature string, " + ", ".join(
        f"{name} double" for name in PROFILE_QUANTILES
    )
    return create_local_df(
        df.sparkSession, [(name, *values) for name, values in quantiles.items()], schema
    )


def approx_numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    accuracy: int = 4000,
) -> DataFrame:
    """Compute a numeric profile per group in a single pass, using mergeable fixed-size sketches.

    Row counts, minimums and maximums are exact. Quantiles have a rank error of at most about
    ``1 / accuracy``, and distinct counts have a standard error below 1%.
    """
    dtypes = dict(df.dtypes)
    numeric_df = df.select(
        *group_cols,
        *to_aliased_columns(
            {name: to_finite_double(quoted(name), dtypes[name]) for name in columns}
        ),
    )
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same value.
    profiles_expr = array(
        f"""struct({literal(name)} AS feature, min({value}) AS min_value, max({value}) AS max_value,
                   percentile_approx({value}, array(0.01D, 0.5D, 0.99D), {accuracy}) AS quantiles,
                   hll_sketch_estimate(hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value} + 0D)), 14))
                       AS distinct_values)"""
        for name, value in zip(columns, map(quoted, columns))
    )
    return (
        numeric_df.groupBy(*group_cols)
        .agg(*to_aliased_columns({"bookings": "count(*)", "profiles": profiles_expr}))
        .select(*group_cols, "bookings", inline("profiles"))
        .select(
            *group_cols,
            "feature",
            "bookings",
            "min_value",
            *to_aliased_columns(
                {"q01": "quantiles[0]", "median": "quantiles[1]", "q99": "quantiles[2]"}
            ),
            "max_value",
            "distinct_values",
        )
    )


def check_feature_support(
    history_df: DataFrame, forms_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per feature, the forms whose value is unusual or unseen relative to the booking history.

    A numeric value is unusual outside the 1% to 99% quantile range and unseen outside the min-max range.
    A category is unusual if it is not among the ten most frequent and unseen if no past booking has it.
    """
    numeric_cols, categorical_cols = split_by_type(history_df, columns)
    flags_df = create_local_df(
        history_df.sparkSession,
        [(name, 0, False, False) for name in columns],
        "feature string, forms bigint, unusual boolean, unseen boolean",
    )
    if numeric_cols:
        flags_df = flags_df.unionByName(
            _check_numeric_support(history_df, forms_df, numeric_cols)
        )
    if categorical_cols:
        flags_df = flags_df.unionByName(
            _check_categorical_support(history_df, forms_df, categorical_cols)
        )
    agg_exprs = {
        "forms": "sum(forms)",
        "unusual_forms": "sum(IF(unusual, forms, 0))",
        "unseen_forms": "sum(IF(unseen, forms, 0))",
    }
    return flags_df.groupBy("feature").agg(*to_aliased_columns(agg_exprs))


def _check_numeric_support(
    history_df: DataFrame, forms_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    quantiles = exact_quantiles(history_df, columns, [0.0, 0.01, 0.99, 1.0])
    min_expr, q01_expr, q99_expr, max_expr = (
        literal_at(bounds, "place")
        for bounds in zip(*(quantiles.get(name, [None] * 4) for name in columns))
    )
    return melt(forms_df, [f"double({quoted(name)})" for name in columns]).selectExpr(
        f"{literal_at(columns, 'place')} AS feature",
        "1L AS forms",
        f"value < {q01_expr} OR value > {q99_expr} AS unusual",
        f"value < {min_expr} OR value > {max_expr} AS unseen",
    )


def _check_categorical_support(
    history_df: DataFrame, forms_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    join_keys = ["feature", "category"]
    history_counts_df = value_counts(history_df, columns).filter("category IS NOT NULL")
    top_values_df = top_n_per_group(
        history_counts_df, ["feature"], "bookings DESC, category", TOP_VALUES_LIMIT
    ).drop("bookings")
    return (
        value_counts(forms_df, columns)
        .withColumnRenamed("bookings", "forms")
        .join(history_counts_df, join_keys, "left")
        .join(top_values_df, join_keys, "left")
        .selectExpr(
            "feature", "forms", "rank IS NULL AS unusual", "bookings IS NULL AS unseen"
        )
    )
