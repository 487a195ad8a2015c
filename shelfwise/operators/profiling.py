"""Descriptive statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    covar_pop,
    covar_samp,
    inline,
    kurtosis,
    lit,
    regr_intercept,
    regr_slope,
    skewness,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
)

from shelfwise.functions.numeric import finite_or_null
from shelfwise.operators.quantiles import distribution, quantile_discrete
from shelfwise.operators.reshape import to_long


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, even for an empty table: counts, mean, stddev, min, max and exact quartiles.

    Null, NaN and infinite values count as `missing` and are excluded from all other statistics.
    """
    finite_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    moments = finite_df.agg(array(*map(_moments, columns)).alias("columns")).select(
        inline("columns")
    )
    quartiles = (
        distribution(
            to_long(finite_df, [], columns, "column_name", "value"),
            ["column_name"],
            "value",
        )
        .groupBy("column_name")
        .agg(
            *(
                quantile_discrete(percent).alias(f"p{percent}")
                for percent in (25, 50, 75)
            )
        )
    )
    return moments.join(quartiles, "column_name", "left").select(
        "column_name",
        "n",
        "missing",
        "mean",
        "stddev",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )


def _moments(name: str) -> Column:
    return struct(
        lit(name).alias("column_name"),
        count(name).alias("n"),
        (count("*") - count(name)).alias("missing"),
        avg(name).alias("mean"),
        stddev_samp(name).alias("stddev"),
        F.min(name).alias("min_value"),
        F.max(name).alias("max_value"),
    )


def describe_relationship(
    df: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute the moments of `y` and its linear regression on `x` per group; undefined statistics are null."""
    return df.groupBy(*by).agg(
        count("*").alias("n"),
        avg(y).alias("mean_y"),
        var_samp(y).alias("var_y"),
        skewness(y).alias("skewness_y"),
        kurtosis(y).alias("kurtosis_y"),
        covar_samp(x, y).alias("covariance"),
        # `corr` raises an error for a constant column in ANSI mode.
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)).alias("correlation"),
        regr_slope(y, x).alias("slope"),
        regr_intercept(y, x).alias("intercept"),
    )
