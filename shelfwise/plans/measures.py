"""Profiles, moments and exact totals of numeric columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    get,
    grouping,
    lit,
    nullifzero,
    product,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.functions.numeric import (
    exact_sum,
    is_finite,
    is_positive,
    sum_of_squares_or_null,
    weighted_geometric_mean,
)
from shelfwise.operators.profiling import describe_relationship, profile_columns
from shelfwise.operators.reshape import to_long
from shelfwise.sources.tables import read_table

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_MONEY_TYPE = "decimal(24,2)"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order line measures: counts, mean, dispersion, min, max and exact quartiles."""
    return profile_columns(read_table(spark, data_dir, "lineitem"), LINE_MEASURES)


def unpivot_line_measures(
    spark: SparkSession, data_dir: str, keep_nulls: bool = False
) -> DataFrame:
    """Unpivot order lines to long format, with one row per line and measure."""
    lines = read_table(spark, data_dir, "lineitem")
    return to_long(
        lines,
        ["l_orderkey", "l_linenumber"],
        LINE_MEASURES,
        "measure",
        "amount",
        keep_nulls,
    )


def moments_and_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target's moments and its least-squares regression on the fourth feature, per segment."""
    points = read_table(spark, data_dir, "labeled_points").withColumn(
        "x", get("features", 3)
    )
    return describe_relationship(
        points.filter(is_finite("x") & is_finite("target")), ["segment"], "x", "target"
    )


def custom_aggregate_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted geometric mean of durations per segment, per class and overall."""
    points = read_table(spark, data_dir, "labeled_points").filter(
        is_positive("duration") & is_positive("weight")
    )
    agg_exprs = [
        count("*").alias("n"),
        weighted_geometric_mean("duration", "weight").alias("geometric_mean"),
    ]
    level = when(grouping("segment") == 0, "segment").otherwise("class").alias("level")
    grouped = points.groupingSets(
        [["segment"], ["class_label"]], "segment", "class_label"
    ).agg(level, *agg_exprs)
    # Aggregate the overall row separately because a grouping set would omit it for empty input.
    overall = points.agg(lit("all").alias("level"), *agg_exprs)
    all_levels = grouped.unionByName(overall, allowMissingColumns=True)
    return all_levels.select("level", "segment", "class_label", "n", "geometric_mean")


def decimal_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decimal totals per order, rounding net half to even and tax half away from zero.

    Lines with a null or out-of-range amount are counted as skipped.
    """
    lines = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey",
        *(col(name).try_cast("decimal(12,2)").alias(name) for name in LINE_MEASURES),
    )
    quantity, price, discount, tax_rate = map(col, LINE_MEASURES)
    is_valid = (
        quantity.isNotNull()
        & price.isNotNull()
        & discount.between(0, 1)
        & tax_rate.between(0, 1)
    )
    net = when(is_valid, bround(price * (1 - discount), 2).cast("decimal(12,2)"))
    totals = (
        lines.withColumn("net", net)
        .groupBy("l_orderkey")
        .agg(
            count("net").alias("usable_lines"),
            (count("*") - count("net")).alias("skipped_lines"),
            zeroifnull(F.sum("net")).cast(_MONEY_TYPE).alias("net_total"),
            zeroifnull(F.sum(F.round(col("net") * tax_rate, 2)))
            .cast(_MONEY_TYPE)
            .alias("tax_total"),
            F.sum(when(is_valid, quantity)).alias("quantity"),
        )
    )
    derived_cols = {
        "gross_total": (col("net_total") + col("tax_total")).cast(_MONEY_TYPE),
        "net_per_unit": _divide_to_four_places(
            col("net_total"), nullifzero("quantity")
        ),
    }
    return totals.withColumns(derived_cols).drop("quantity")


def _divide_to_four_places(dividend: Column, divisor: Column) -> Column:
    """Divide scale-2 decimals and round once to four places, half away from zero.

    Spark rounds a decimal quotient to fit its type, so double rounding can be off by one in the last digit.
    Subtracting the remainder beyond the fifth decimal place first makes the division exact.
    """
    remainder = dividend % (divisor * lit("0.00001").cast("decimal(5,5)"))
    return F.round((dividend - remainder) / divisor, 4).cast("decimal(28,4)")


def overflow_safe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals in cents (null on overflow) and the discount factor product per supplier and line status."""
    price = col("l_extendedprice")
    quantity = col("l_quantity")
    discount = col("l_discount")
    amount = when(
        (F.abs(price) < 1e8) & (F.abs(quantity) < 1e8),
        F.round(price * quantity * 100).cast("bigint"),
    )
    total = exact_sum("amount").try_cast("bigint")
    sum_of_squares = sum_of_squares_or_null("amount")
    discount_product = product(when(discount.between(0, 1), 1 - discount))
    lines = read_table(spark, data_dir, "lineitem").withColumn("amount", amount)
    return lines.groupBy("l_suppkey", "l_linestatus").agg(
        count("amount").alias("n_amounts"),
        total.alias("total"),
        sum_of_squares.alias("total_squares"),
        ((count("amount") > 0) & (total.isNull() | sum_of_squares.isNull())).alias(
            "overflowed"
        ),
        try_divide(exact_sum("amount").cast("double"), count("amount")).alias(
            "mean_amount"
        ),
        when(discount_product < 1e-300, 0.0)
        .otherwise(discount_product)
        .alias("discount_product"),
    )
