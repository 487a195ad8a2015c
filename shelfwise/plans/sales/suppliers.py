"""Supplier pricing, stock and returns reports. An offer is a (part, supplier) pair found in the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    expr,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import in_years, timestamp_literal
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.plans.sales.star import StarSchema, revenue

_OFFER_KEYS = ["l_partkey", "l_suppkey"]
_STOCKED_SIZES = (3, 9, 14, 19, 23, 36, 45, 49)


def _aggregate_offers(lines: DataFrame) -> DataFrame:
    """Return each offer's minimum line price as `cost` and total quantity as `stock`."""
    grouped = lines.filter(not_null(*_OFFER_KEYS)).groupBy(*_OFFER_KEYS)
    return grouped.agg(
        F.min("l_extendedprice").alias("cost"), F.sum("l_quantity").alias("stock")
    )


def cheapest_supplier(
    spark: SparkSession, data_dir: str, region: str = "EUROPE", size: int = 15
) -> DataFrame:
    """Find a region's cheapest suppliers for each part of the given size; return the top 100 by account balance."""
    star = StarSchema(spark, data_dir)
    lines = star.join_lines(
        star.lines(), "left_semi", l_partkey=star.parts().filter(col("p_size") == size)
    )
    priced_offers = _aggregate_offers(lines).filter(col("cost").isNotNull())
    offers = salted_join(
        priced_offers,
        star.suppliers_with_nation(region),
        ["l_suppkey"],
        keys_from=star.lines(),
    )
    return (
        top_per_group(offers, ["l_partkey"], ["cost"], 1, keep_ties=True)
        .select(
            col("l_partkey").alias("p_partkey"),
            "s_suppkey",
            "s_name",
            "n_name",
            "s_acctbal",
            "cost",
        )
        .orderBy(
            desc("s_acctbal"),
            *map(asc_nulls_last, ("n_name", "s_name", "p_partkey", "s_suppkey")),
        )
        .limit(100)
    )


def top_supplier(
    spark: SparkSession, data_dir: str, quarter_start: str = "1996-01-01"
) -> DataFrame:
    """Return the supplier with the highest revenue in a quarter, including ties."""
    star = StarSchema(spark, data_dir)
    ship_date = col("l_shipdate")
    start = timestamp_literal(quarter_start)
    totals = (
        star.lines()
        .filter((ship_date >= start) & (ship_date < start + expr("INTERVAL 3 MONTH")))
        .groupBy("l_suppkey")
        .agg(F.sum(revenue()).alias("total_revenue"))
        .join(star.suppliers(), "l_suppkey")
        .select("s_suppkey", "s_name", "total_revenue")
    )
    rounded_revenue = F.round("total_revenue", 4)
    return totals.filter(rounded_revenue == totals.agg(F.max(rounded_revenue)).scalar())


def important_stock_parts(
    spark: SparkSession, data_dir: str, share: float = 0.0001
) -> DataFrame:
    """Return the parts that account for more than `share` of the stock value held by a nation's suppliers."""
    star = StarSchema(spark, data_dir)
    stock_values = (
        salted_join(
            _aggregate_offers(star.lines()),
            star.suppliers_with_nation(),
            ["l_suppkey"],
            keys_from=star.lines(),
        )
        .groupBy("n_name", "l_partkey")
        .agg(F.sum(col("cost") * col("stock")).alias("stock_value"))
    )
    thresholds = stock_values.groupBy("n_name").agg(
        (F.sum("stock_value") * share).alias("threshold")
    )
    with_thresholds = salted_join(
        stock_values,
        thresholds,
        ["n_name"],
        keys_from=star.suppliers_with_nation(),
        spread_by=["l_partkey"],
    )
    return with_thresholds.filter(col("stock_value") > col("threshold")).drop(
        "threshold"
    )


def supplier_counts_by_part_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct suppliers by brand, type and stocked size, excluding those with a known negative balance."""
    star = StarSchema(spark, data_dir)
    stocked_parts = star.parts().filter(col("p_size").isin(*_STOCKED_SIZES))
    lines = star.join_lines(
        star.lines().filter(not_null("l_suppkey")), l_partkey=stocked_parts
    )
    return (
        star.join_lines(
            lines, "left_anti", l_suppkey=star.suppliers().filter(col("s_acctbal") < 0)
        )
        .groupBy("p_brand", "p_type", "p_size")
        .agg(count_distinct("l_suppkey").alias("suppliers"))
    )


def overstocked_suppliers(
    spark: SparkSession, data_dir: str, prefix: str = "red", year: int = 1996
) -> DataFrame:
    """Find suppliers whose open quantity of a part with the given name prefix exceeds half its shipments in `year`."""
    star = StarSchema(spark, data_dir)
    quantity = col("l_quantity")
    return (
        star.join_lines(
            star.lines(),
            "left_semi",
            l_partkey=star.parts().filter(col("p_name").startswith(prefix)),
        )
        .groupBy(*_OFFER_KEYS)
        .agg(
            zeroifnull(F.sum(when(col("l_linestatus") == "O", quantity))).alias(
                "stock"
            ),
            F.sum(when(in_years("l_shipdate", year, year), quantity)).alias("shipped"),
        )
        .filter(col("stock") > col("shipped") / 2)
        .groupBy("l_suppkey")
        .agg(count("*").alias("excess_parts"))
        .join(star.suppliers_with_nation(), "l_suppkey")
        .select("s_suppkey", "s_name", "n_name", "excess_parts")
    )


def sole_returning_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 suppliers by returned lines in completed multi-supplier orders where only they had returns.

    The conditions "another supplier exists" and "no other supplier had a return" are derived from each order's
    min and max supplier IDs, which avoids two self-joins on the lines.
    """
    star = StarSchema(spark, data_dir)
    return_suppkey = when(col("l_returnflag") == "R", col("l_suppkey"))
    has_sole_return_supplier = (F.min("l_suppkey") < F.max("l_suppkey")) & (
        F.min(return_suppkey) == F.max(return_suppkey)
    )
    return (
        star.lines()
        .groupBy("l_orderkey")
        .agg(
            when(has_sole_return_supplier, F.min(return_suppkey)).alias("at_fault"),
            count(return_suppkey).alias("n"),
        )
        .filter(col("at_fault").isNotNull())
        .join(
            star.orders().filter(col("o_orderstatus") == "F"), "l_orderkey", "left_semi"
        )
        .groupBy(col("at_fault").alias("l_suppkey"))
        .agg(F.sum("n").alias("n_lines"))
        .join(star.suppliers(), "l_suppkey")
        .select("s_suppkey", "s_name", "n_lines")
        .orderBy(desc("n_lines"), asc_nulls_last("s_name"), "s_suppkey")
        .limit(100)
    )
