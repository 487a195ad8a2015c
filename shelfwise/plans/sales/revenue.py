"""Revenue and profit reports."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    expr,
    map_from_entries,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import timestamp_literal
from shelfwise.plans.sales.star import StarSchema, revenue, ship_month

# (brand, max size, min quantity, max quantity) filters used by `brand_size_revenue`.
_BRAND_OFFERS = (
    ("Brand#12", 5, 1, 11),
    ("Brand#23", 10, 10, 20),
    ("Brand#34", 15, 20, 30),
)
_WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def pricing_summary(
    spark: SparkSession, data_dir: str, last_day: str = "1998-09-02"
) -> DataFrame:
    """Summarize quantity, price, discount and tax by return flag and status for lines shipped through `last_day`."""
    lines = (
        StarSchema(spark, data_dir)
        .lines()
        .filter(
            col("l_shipdate") < timestamp_literal(last_day) + expr("INTERVAL 1 DAY")
        )
    )
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        F.sum("l_extendedprice").alias("sum_base_price"),
        F.sum(revenue()).alias("sum_disc_price"),
        F.sum(revenue() * (1 + col("l_tax"))).alias("sum_charge"),
        avg("l_quantity").alias("avg_qty"),
        avg("l_extendedprice").alias("avg_price"),
        avg("l_discount").alias("avg_disc"),
        count("*").alias("count_order"),
    )


def discount_revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly revenue gain from removing discounts, for four discount and quantity bands."""
    discount = col("l_discount")
    quantity = col("l_quantity")
    band = (
        when(discount.between(0.01, 0.03) & (quantity < 25), 1)
        .when(discount.between(0.04, 0.06) & quantity.between(26, 35), 2)
        .when(discount.between(0.05, 0.07) & quantity.between(36, 40), 3)
        .when(discount.between(0.05, 0.07) & (quantity < 24), 4)
    )
    # Filter on the outer bounds of all bands so the predicate can be pushed down to the scan.
    lines = (
        StarSchema(spark, data_dir)
        .lines()
        .filter(discount.between(0.01, 0.07) & (quantity <= 40))
    )
    return (
        lines.filter(band.isNotNull())
        .groupBy(band.alias("band"), year("l_shipdate").alias("ship_year"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(col("l_extendedprice") * discount).alias("revenue"),
            avg("l_extendedprice").alias("mean_price"),
            count_distinct("l_extendedprice").alias("distinct_prices"),
        )
    )


def brand_size_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue of lines matching any of the brand, size and quantity filters."""
    star = StarSchema(spark, data_dir)
    predicates = [
        (col("p_brand") == brand)
        & col("p_size").between(1, max_size)
        & col("l_quantity").between(min_qty, max_qty)
        for brand, max_size, min_qty, max_qty in _BRAND_OFFERS
    ]
    lines = star.join_lines(star.lines(), l_partkey=star.parts()).filter(
        functools.reduce(operator.or_, predicates)
    )
    return lines.agg(count("*").alias("n_lines"), F.sum(revenue()).alias("revenue"))


def promotion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of monthly revenue that comes from promotional parts."""
    star = StarSchema(spark, data_dir)
    parts = star.parts().select(
        "l_partkey", col("p_type").startswith("PROMO").alias("promoted")
    )
    return (
        star.join_lines(star.lines().filter(not_null("l_shipdate")), l_partkey=parts)
        .groupBy(ship_month().alias("ship_month"))
        .agg(
            F.sum(revenue()).alias("revenue"),
            zeroifnull(F.sum(when(col("promoted"), revenue()))).alias("promo_revenue"),
        )
        .withColumn(
            "promo_percent", try_divide(100 * col("promo_revenue"), col("revenue"))
        )
    )


def nation_trade_volume(
    spark: SparkSession, data_dir: str, region: str = "ASIA"
) -> DataFrame:
    """Compute yearly revenue between the supplier and customer nations of a region, from 1992 to 1997."""
    star = StarSchema(spark, data_dir)
    is_domestic = (col("supplier_nation") == col("customer_nation")).alias("domestic")
    lines = star.join_lines(
        star.lines(),
        l_suppkey=star.supplier_nations(region),
        l_orderkey=star.regional_orders(region, 1992, 1997),
    )
    grouped = lines.groupBy(
        "supplier_nation", "customer_nation", "order_year", is_domestic
    )
    return grouped.agg(F.sum(revenue()).alias("revenue"))


def supplier_nation_market_share(
    spark: SparkSession,
    data_dir: str,
    region: str = "AMERICA",
    part_type: str = "ECONOMY",
) -> DataFrame:
    """Compute each supplier nation's market share for a region and part type, in 1995 and 1996."""
    star = StarSchema(spark, data_dir)
    lines = star.join_lines(
        star.lines(),
        l_partkey=star.parts().filter(col("p_type") == part_type),
        l_orderkey=star.regional_orders(region, 1995, 1996),
        l_suppkey=star.supplier_nations(),
    )
    nation_revenue = lines.groupBy("order_year", "supplier_nation").agg(
        F.sum(revenue()).alias("revenue")
    )
    market_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    return nation_revenue.withColumn(
        "market_share", try_divide(col("revenue"), market_revenue)
    )


def profit_by_nation_and_brand(
    spark: SparkSession, data_dir: str, region: str = "AMERICA"
) -> DataFrame:
    """Compute intra-region revenue and profit in 1997 and 1998, by supplier nation and brand.

    A supplier's unit cost for a part is estimated as the lowest unit price they ever charged for it.
    """
    star = StarSchema(spark, data_dir)
    offer_keys = ["l_partkey", "l_suppkey"]
    quantity = col("l_quantity")
    suppliers = star.supplier_nations(region)
    orders = star.regional_orders(region, 1997, 1998)
    hot_keys = star.hot_line_keys(l_suppkey=suppliers, l_orderkey=orders)
    lines = star.join_lines(star.lines(), hot=hot_keys, l_suppkey=suppliers)
    costs = (
        lines.filter(quantity > 0)
        .groupBy(*offer_keys)
        .agg(F.min(col("l_extendedprice") / quantity).alias("cost"))
    )
    sales = (
        star.join_lines(lines, hot=hot_keys, l_orderkey=orders)
        .groupBy(*offer_keys, "order_year", "supplier_nation")
        .agg(
            F.sum(revenue()).alias("revenue"),
            # A line contributes to profit only if both its revenue and quantity are non-null.
            F.sum(when(quantity.isNotNull(), revenue())).alias("costed_revenue"),
            F.sum(when(revenue().isNotNull(), quantity)).alias("costed_units"),
        )
    )
    profit = col("costed_revenue") - col("cost") * col("costed_units")
    return (
        sales.join(costs, offer_keys, "left")
        .join(star.parts(), "l_partkey")
        .groupBy("order_year", "supplier_nation", "p_brand")
        .agg(F.sum("revenue").alias("revenue"), F.sum(profit).alias("profit"))
    )


def weekday_sales_year_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each weekday's sales by those of the same weekday 53 weeks later, returning one row per week."""
    day = col("l_shipdate").cast("date")
    weekly_sales = (
        StarSchema(spark, data_dir)
        .lines()
        .filter(day.isNotNull() & col("l_extendedprice").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.sum("l_extendedprice").alias("sales"))
        .withColumn("weekday", dayofweek("day") - 1)
        .groupBy(date_sub("day", "weekday").alias("week_start"))
        .agg(map_from_entries(collect_list(struct("weekday", "sales"))).alias("sales"))
    )
    next_year = weekly_sales.select(
        date_sub("week_start", 53 * 7).alias("week_start"), col("sales").alias("later")
    )
    ratios = [
        try_divide(col("sales")[i], col("later")[i]).alias(name)
        for i, name in enumerate(_WEEKDAYS)
    ]
    return weekly_sales.join(next_year, "week_start").select("week_start", *ratios)
