"""Preprocessing for numeric and categorical features. Fitted parameters are DataFrames, so they can be saved."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from shelfwise.functions.numeric import finite_or_null, ratio_or_zero
from shelfwise.operators import quantiles
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.reshape import to_long
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def explode_features(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `features` into rows with a 1-based `feature` index and its value `x`, keeping `extra_cols`."""
    exploded = points.select(*extra_cols, posexplode("features").alias("feature", "x"))
    return exploded.withColumn("feature", col("feature") + 1)


def zero_constant_features(points: DataFrame) -> DataFrame:
    """Set constant features to 0, since solvers can mistake rounding error in their variance for signal."""
    flags = (
        explode_features(points)
        .groupBy("feature")
        .agg((F.min("x") < F.max("x")).cast("double").alias("factor"))
    )
    mask = flags.agg(
        sort_array(collect_list(struct("feature", "factor")))["factor"]
    ).scalar()
    masked = zip_with("features", "_factors", lambda x, factor: x * factor)
    return (
        points.withColumn("_factors", mask)
        .withColumn("features", masked)
        .drop("_factors")
    )


def fit_scalers(points: DataFrame) -> DataFrame:
    """Compute the per-feature statistics for all four scalers in a single pass."""
    quartiles = percentile_approx("x", [0.25, 0.75], QUANTILE_ACCURACY)
    return (
        explode_features(points)
        .groupBy("feature")
        .agg(
            stddev_samp("x").alias("deviation"),
            F.min("x").alias("least"),
            F.max("x").alias("greatest"),
            (quartiles[1] - quartiles[0]).alias("quartile_range"),
        )
    )


def scale_features(points: DataFrame, scaler_stats: DataFrame) -> DataFrame:
    """Add four scaled versions of `features`: `standard`, `min_max`, `max_abs` and `robust`.

    Only `min_max` shifts the values. A feature with zero scale maps to 0.5 for `min_max` and 0 for the others.
    """
    scalers: dict[str, Callable[[Column, Column], Column]] = {
        "standard": lambda x, fit: ratio_or_zero(x, fit["deviation"]),
        "min_max": _min_max_scale,
        "max_abs": lambda x, fit: ratio_or_zero(
            x, greatest(-fit["least"], fit["greatest"])
        ),
        "robust": lambda x, fit: ratio_or_zero(x, fit["quartile_range"]),
    }
    stats_array = scaler_stats.agg(
        sort_array(collect_list(struct(*scaler_stats.columns)))
    ).scalar()
    scaled = {
        name: zip_with("features", "_fitted", scaler)
        for name, scaler in scalers.items()
    }
    return points.withColumn("_fitted", stats_array).withColumns(scaled).drop("_fitted")


def _min_max_scale(x: Column, fit: Column) -> Column:
    return coalesce(
        try_divide(x - fit["least"], fit["greatest"] - fit["least"]), lit(0.5)
    )


def fit_quantile_cuts(df: DataFrame, value_col: str, n_bins: int) -> DataFrame:
    """Return one row with the distinct edges (`cuts`) of `n_bins` approximate quantile bins, ignoring nulls."""
    bin_edges = percentile_approx(
        value_col, [i / n_bins for i in range(1, n_bins)], QUANTILE_ACCURACY
    )
    return df.agg(array_distinct(bin_edges).alias("cuts"))


def bin_number(value: Column, bin_edges: Column) -> Column:
    """Return the bin index (the number of `bin_edges` at or below `value`), or null if `value` is null."""
    return when(
        value.isNotNull(), array_size(F.filter(bin_edges, lambda edge: edge <= value))
    )


def fit_fill_values(
    df: DataFrame, strategies: Mapping[str, Literal["mean", "median", "mode"]]
) -> DataFrame:
    """Compute one row of imputation values from each column's finite values. Medians are exact lower medians."""
    finite_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in strategies)
    )
    statistics = (
        quantiles.distribution(
            to_long(finite_df, [], list(strategies), "column", "value"),
            ["column"],
            "value",
        )
        .groupBy("column")
        .agg(
            (F.sum(col("value") * col("count")) / F.max("n")).alias("mean"),
            quantiles.quantile_discrete(50).alias("median"),
            quantiles.mode().alias("mode"),
        )
    )
    return statistics.agg(
        *(
            F.max(when(col("column") == name, col(strategy))).alias(name)
            for name, strategy in strategies.items()
        )
    )


def fill_missing(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Impute null, NaN and infinite values using `fit_fill_values` output, counting them per row in `n_missing`."""
    fill_map = fill_values.first().asDict()
    n_missing = sum(finite_or_null(name).isNull().cast("int") for name in fill_map)
    imputed_cols = {
        name: coalesce(finite_or_null(name), lit(value))
        for name, value in fill_map.items()
    }
    return df.withColumns({**imputed_cols, "n_missing": n_missing})


def index_by_frequency(
    value_counts: DataFrame, value_col: str, frequency_col: str, index: str
) -> DataFrame:
    """Add a 0-based `index` to distinct values by descending frequency, breaking ties by ascending value."""
    with_sort_key = materialize(value_counts, "frequencies").withColumn(
        "_rarity", -col(frequency_col)
    )
    ranked = scan(with_sort_key, [], ["_rarity", value_col], _place=row_number())
    return ranked.select(*value_counts.columns, (col("_place") - 1).alias(index))


@dataclass(frozen=True)
class Formula:
    """An R-style model formula of the form `label ~ first + second + ...`."""

    label: str
    terms: Sequence[str]

    @classmethod
    def parse(cls, text: str) -> Formula:
        label, _, rhs = text.partition("~")
        names = [name.strip() for name in (label, *rhs.split("+"))]
        if not all(name.isidentifier() for name in names):
            raise ValueError(f"not of the form 'label ~ a + b': {text}")
        return cls(names[0], names[1:])

    def categories(self, df: DataFrame) -> list[str]:
        """Return the categorical terms, i.e. those that are string columns in `df`."""
        return [
            name
            for name in self.terms
            if isinstance(df.schema[name].dataType, StringType)
        ]


def fit_categories(df: DataFrame, column: str) -> DataFrame:
    """Build a lookup table mapping each distinct value of a string column to a frequency-ordered `{column}_index`."""
    indexed = index_by_frequency(df.groupBy(column).count(), column, "count", "index")
    return indexed.select(column, col("index").cast("int").alias(f"{column}_index"))


def design_matrix(
    df: DataFrame, formula: Formula, category_lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an index column per categorical term and assemble all terms into a numeric `design` array.

    Categorical terms are one-hot encoded, dropping the last category. Rows with unseen categories are filtered out.
    """
    term_arrays = []
    for name in formula.terms:
        if name in category_lookups:
            df = salted_join(df, category_lookups[name], [name])
            term_arrays.append(
                _one_hot_encode(
                    col(f"{name}_index"), category_lookups[name].count() - 1
                )
            )
        else:
            term_arrays.append(
                col(name)
                if isinstance(df.schema[name].dataType, ArrayType)
                else array(name)
            )
    return df.withColumn(
        "design", concat(*(term.cast("array<double>") for term in term_arrays))
    )


def _one_hot_encode(index: Column, width: int) -> Column:
    return transform(
        array_repeat(index, width),
        lambda category_index, position: category_index == position,
    )
