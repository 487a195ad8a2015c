"""Reports comparing the store, web and catalog sales channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    grouping_id,
    lit,
    size,
    when,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import in_years
from shelfwise.plans.sales.star import (
    CHANNEL_FLAGS,
    StarSchema,
    revenue,
    ship_month,
    is_in_channel,
)

_STORE_AND_WEB = ("store", "web")


def _filter_lines_by_channel(star: StarSchema, *channels: str) -> DataFrame:
    return star.lines().filter(
        col("l_returnflag").isin([CHANNEL_FLAGS[channel] for channel in channels])
    )


def channel_growth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose web spending grew faster than their store spending year over year."""
    star = StarSchema(spark, data_dir)
    yearly_spend = (
        _filter_lines_by_channel(star, *_STORE_AND_WEB)
        .groupBy("l_orderkey")
        .agg(
            *(
                F.sum(when(is_in_channel(channel), revenue())).alias(channel)
                for channel in _STORE_AND_WEB
            )
        )
        .join(star.orders().filter(not_null("o_custkey", "o_orderdate")), "l_orderkey")
        .groupBy("o_custkey", F.year("o_orderdate").alias("first_year"))
        .agg(*(F.sum(channel).alias(channel) for channel in _STORE_AND_WEB))
    )
    next_year_window = (
        Window.partitionBy("o_custkey").orderBy("first_year").rangeBetween(1, 1)
    )

    def compute_growth(channel: str) -> Column:
        spend = col(channel)
        return when(spend > 0, F.max(spend).over(next_year_window) / spend).alias(
            f"{channel}_growth"
        )

    growth_ratios = yearly_spend.select(
        "o_custkey", "first_year", *map(compute_growth, _STORE_AND_WEB)
    )
    return growth_ratios.filter(F.round("web_growth", 9) > F.round("store_growth", 9))


def channel_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (customer, order date) pairs by the exact combination of channels used."""
    star = StarSchema(spark, data_dir)
    flags = {f"in_{channel}": is_in_channel(channel) for channel in CHANNEL_FLAGS}
    return (
        _filter_lines_by_channel(star, *CHANNEL_FLAGS)
        .groupBy("l_orderkey")
        .agg(*(bool_or(condition).alias(name) for name, condition in flags.items()))
        .join(star.orders().filter(not_null("o_custkey", "o_orderdate")), "l_orderkey")
        .groupBy("o_custkey", col("o_orderdate").cast("date"))
        .agg(*(bool_or(name).alias(name) for name in flags))
        .groupBy(*flags)
        .agg(count("*").alias("customer_days"))
    )


def cumulative_channel_lead(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Return the days in `year` on which a part's cumulative web sales exceeded its cumulative store sales."""
    price = col("l_extendedprice")
    daily_sales = (
        _filter_lines_by_channel(StarSchema(spark, data_dir), *_STORE_AND_WEB)
        .filter(
            in_years("l_shipdate", year, year)
            & col("l_partkey").isNotNull()
            & price.isNotNull()
        )
        .groupBy("l_partkey", col("l_shipdate").cast("date").alias("day"))
        .agg(
            *(
                F.sum(when(is_in_channel(channel), price)).alias(channel)
                for channel in _STORE_AND_WEB
            )
        )
    )
    cumulative_window = Window.partitionBy("l_partkey").orderBy("day")
    totals = [
        F.sum(channel).over(cumulative_window).alias(f"{channel}_total")
        for channel in ("web", "store")
    ]
    return daily_sales.select("l_partkey", "day", *totals).filter(
        F.round("web_total", 2) > F.round("store_total", 2)
    )


def cross_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up November 2001 sales of parts sold in every channel during 1999-2001.

    Only (channel, type, brand) groups whose sales exceed the mean line price for those years are included.
    """
    star = StarSchema(spark, data_dir)
    price = col("l_extendedprice")
    channel_flag = col("l_returnflag")
    lines = _filter_lines_by_channel(star, *CHANNEL_FLAGS).filter(
        in_years("l_shipdate", 1999, 2001) & price.isNotNull()
    )
    channel_counts = lines.groupBy("l_partkey").agg(
        size(collect_set(channel_flag)).alias("channels")
    )
    channel = coalesce(
        *(when(is_in_channel(name), name) for name in CHANNEL_FLAGS)
    ).alias("channel")
    hierarchy = ["channel", "p_type", "p_brand"]
    agg_exprs = [
        F.sum("total_sales").alias("total_sales"),
        F.sum("n_lines").alias("n_lines"),
    ]
    return (
        lines.filter(ship_month() == lit("2001-11-01").cast("date"))
        .groupBy("l_partkey", channel)
        .agg(F.sum(price).alias("total_sales"), count("*").alias("n_lines"))
        .join(channel_counts.filter(col("channels") == len(CHANNEL_FLAGS)), "l_partkey")
        .join(star.parts(), "l_partkey")
        .groupBy(*hierarchy)
        .agg(*agg_exprs)
        .filter(col("total_sales") > lines.agg(avg(price)).scalar())
        .rollup(*hierarchy)
        .agg(bit_count(grouping_id()).alias("level"), *agg_exprs)
        .select("level", *hierarchy, "total_sales", "n_lines")
    )


def store_and_remote_customers(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Count customers per market segment who bought both in store and by web or catalog in `year`."""
    star = StarSchema(spark, data_dir)
    return (
        _filter_lines_by_channel(star, *CHANNEL_FLAGS)
        .filter(in_years("l_shipdate", year, year))
        .groupBy("l_orderkey")
        .agg(
            bool_or(is_in_channel("store")).alias("in_store"),
            bool_or(~is_in_channel("store")).alias("remote"),
        )
        .join(star.orders(), "l_orderkey")
        .groupBy("o_custkey")
        .agg((bool_or("in_store") & bool_or("remote")).alias("uses_both"))
        .filter("uses_both")
        .join(star.customers(), "o_custkey")
        .groupBy("c_mktsegment")
        .agg(count("*").alias("customers"), avg("c_acctbal").alias("mean_balance"))
    )
