"""Sales reports on orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    last_day,
    lit,
    trunc,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import in_years, timestamp_literal
from shelfwise.operators.compare import with_match_count
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.plans.sales.star import StarSchema, revenue


def top_unshipped_orders(
    spark: SparkSession,
    data_dir: str,
    segment: str = "BUILDING",
    day: str = "1995-03-15",
) -> DataFrame:
    """Return a market segment's top 10 orders placed before `day`, ranked by revenue shipped after it."""
    star = StarSchema(spark, data_dir)
    customers = star.customers().filter(col("c_mktsegment") == segment)
    orders = star.join_orders(
        star.orders().filter(col("o_orderdate") < timestamp_literal(day)), customers
    )
    unshipped = star.lines().filter(
        col("l_shipdate") >= timestamp_literal(day) + expr("INTERVAL 1 DAY")
    )
    return (
        unshipped.groupBy("l_orderkey")
        .agg(F.sum(revenue()).alias("revenue"))
        .join(orders, "l_orderkey")
        .select("o_orderkey", "o_orderdate", "revenue")
        .orderBy(F.round("revenue", 4).desc(), "o_orderdate", "o_orderkey")
        .limit(10)
    )


def large_orders(
    spark: SparkSession, data_dir: str, quantity: float = 300
) -> DataFrame:
    """Return the top 100 orders by total price among those with more than `quantity` units."""
    star = StarSchema(spark, data_dir)
    orders = (
        star.lines()
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("total_quantity"), count("*").alias("n_lines"))
        .filter(col("total_quantity") > quantity)
        .join(star.orders(), "l_orderkey")
    )
    return (
        star.join_orders(orders, star.customers())
        .select(
            "o_orderkey",
            "c_custkey",
            "c_name",
            "o_orderdate",
            "o_totalprice",
            "total_quantity",
            "n_lines",
        )
        .orderBy(desc("o_totalprice"), asc_nulls_last("o_orderdate"), "o_orderkey")
        .limit(100)
    )


def shipping_delay_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, late orders (any line delayed over 60 days) and lines per delay bucket, by order priority."""
    star = StarSchema(spark, data_dir)
    orders = star.orders().select("l_orderkey", "o_orderdate", "o_orderpriority")
    delay = datediff("l_shipdate", "o_orderdate")
    delay_buckets = {
        "up_to_30": delay <= 30,
        "from_31_to_60": delay.between(31, 60),
        "from_61_to_90": delay.between(61, 90),
        "from_91_to_120": delay.between(91, 120),
        "over_120": delay > 120,
    }
    shipped = (
        star.join_lines(star.lines(), l_orderkey=orders)
        .groupBy("l_orderkey", "o_orderpriority")
        .agg(
            (F.max(delay) > 60).cast("int").alias("late_orders"),
            *(
                count_if(condition).alias(name)
                for name, condition in delay_buckets.items()
            ),
        )
    )
    placed = orders.select("o_orderpriority", lit(1).alias("n_orders"))
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_orders", "late_orders", *delay_buckets)
    ]
    return (
        placed.unionByName(shipped, allowMissingColumns=True)
        .groupBy("o_orderpriority")
        .agg(*agg_exprs)
    )


def customer_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed, including customers with no orders."""
    star = StarSchema(spark, data_dir)
    order_counts = with_match_count(
        star.customers(), "o_custkey", star.orders(), "o_custkey", "order_count"
    )
    return order_counts.groupBy("order_count").agg(count("*").alias("customers"))


def idle_wealthy_customers(
    spark: SparkSession, data_dir: str, since: str = "2001-01-01"
) -> DataFrame:
    """Summarize, per nation, customers above the mean positive balance with no orders on or after `since`."""
    star = StarSchema(spark, data_dir)
    balance = col("c_acctbal")
    mean_balance = star.customers().filter(balance > 0).agg(avg(balance)).scalar()
    active = (
        star.orders()
        .filter(col("o_orderdate") >= timestamp_literal(since))
        .select("o_custkey")
        .distinct()
    )
    return (
        star.customers()
        .filter(balance > mean_balance)
        .join(active, "o_custkey", "left_anti")
        .groupBy("c_nationkey")
        .agg(count("*").alias("customers"), F.sum(balance).alias("total_balance"))
    )


def returned_item_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by returned revenue for each order quarter."""
    star = StarSchema(spark, data_dir)
    customer_returns = (
        star.lines()
        .filter(col("l_returnflag") == "R")
        .groupBy("l_orderkey")
        .agg(F.sum(revenue()).alias("revenue"))
        .join(star.orders().filter(not_null("o_orderdate")), "l_orderkey")
        .groupBy(
            trunc(col("o_orderdate").cast("date"), "quarter").alias("quarter_start"),
            "o_custkey",
        )
        .agg(F.sum("revenue").alias("revenue"))
        .join(star.customers_with_nation(), "o_custkey")
    )
    ranked = top_per_group(
        customer_returns,
        ["quarter_start"],
        [F.round("revenue", 4).desc(), "c_custkey"],
        20,
    )
    return ranked.select(
        "quarter_start", "rank", "c_custkey", "c_name", "n_name", "revenue"
    )


def returns_above_group_average(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Find customers whose total returns in `year` are more than 20% above their nation's mean."""
    star = StarSchema(spark, data_dir)
    customer_returns = (
        star.lines()
        .filter((col("l_returnflag") == "R") & in_years("l_shipdate", year, year))
        .filter(col("l_extendedprice").isNotNull())
        .groupBy("l_orderkey")
        .agg(F.sum("l_extendedprice").alias("returned"))
        .join(star.orders(), "l_orderkey")
        .groupBy("o_custkey")
        .agg(F.sum("returned").alias("total_return"))
        .join(star.customers().filter(col("c_nationkey").isNotNull()), "o_custkey")
    )
    nation_means = customer_returns.groupBy("c_nationkey").agg(
        avg("total_return").alias("nation_mean")
    )
    return (
        salted_join(
            customer_returns,
            nation_means,
            ["c_nationkey"],
            keys_from=star.customers(),
            spread_by=["c_custkey"],
        )
        .filter(col("total_return") > 1.2 * col("nation_mean"))
        .select("c_custkey", "c_nationkey", "total_return", "nation_mean")
    )


def big_basket_customers(
    spark: SparkSession, data_dir: str, least_lines: int = 8, most_lines: int = 12
) -> DataFrame:
    """Count orders with between `least_lines` and `most_lines` lines (inclusive) per customer."""
    star = StarSchema(spark, data_dir)
    return (
        star.lines()
        .groupBy("l_orderkey")
        .agg(count("*").alias("n_lines"))
        .filter(col("n_lines").between(least_lines, most_lines))
        .join(star.orders(), "l_orderkey")
        .groupBy("o_custkey")
        .agg(count("*").alias("baskets"), F.max("n_lines").alias("largest_basket"))
        .join(star.customers(), "o_custkey")
        .select("c_custkey", "c_name", "baskets", "largest_basket")
    )


def split_orders_without_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly count and revenue of multi-supplier orders with no returns."""
    star = StarSchema(spark, data_dir)
    is_split_no_returns = (F.min("l_suppkey") < F.max("l_suppkey")) & (
        count_if(col("l_returnflag") == "R") == 0
    )
    return (
        star.lines()
        .groupBy("l_orderkey")
        .agg(
            is_split_no_returns.alias("clean_split"), F.sum(revenue()).alias("revenue")
        )
        .filter("clean_split")
        .join(star.orders(), "l_orderkey")
        .groupBy(F.year("o_orderdate").alias("order_year"))
        .agg(count("*").alias("n_orders"), F.sum("revenue").alias("revenue"))
    )


def returned_then_rebought(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Summarize parts that a customer returned, then repurchased that month or in the next `months` calendar months.

    Lines are aggregated per customer, part and day. Each return is checked only against the next purchase,
    and each purchase only against the most recent return.
    """
    star = StarSchema(spark, data_dir)
    day = col("day")
    orders = star.orders().filter(not_null("o_custkey", "o_orderdate"))
    lines = star.lines().filter(
        not_null("l_partkey") & col("l_returnflag").isin("R", "A", "N")
    )
    daily = (
        star.join_lines(lines, l_orderkey=orders)
        .withColumns(
            {
                "day": col("o_orderdate").cast("date"),
                "is_return": col("l_returnflag") == "R",
            }
        )
        .groupBy("o_custkey", "l_partkey", "day", "is_return")
        .agg(count("*").alias("lines"), F.sum("l_extendedprice").alias("value"))
    )
    # Sort purchases before returns within a day so that a same-day purchase doesn't count as a repurchase.
    window = Window.partitionBy("o_custkey", "l_partkey")
    is_return = col("is_return")
    last_return = F.max(when(is_return, day)).over(window.orderBy("day", "is_return"))
    next_purchase = F.min(when(~is_return, day)).over(
        window.orderBy(desc("day"), desc("is_return"))
    )
    matched = daily.withColumn(
        "paired", next_purchase <= last_day(add_months(last_return, months))
    ).filter("paired")
    agg_exprs = (
        F.sum(when(condition, col(measure))).alias(f"{prefix}_{measure}")
        for measure in ("lines", "value")
        for prefix, condition in (("returned", is_return), ("rebought", ~is_return))
    )
    return matched.groupBy("l_partkey").agg(
        count_distinct("o_custkey").alias("customers"), *agg_exprs
    )
