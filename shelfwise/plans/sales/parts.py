"""Sales reports on individual parts and product lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    count,
    grouping_id,
    lag,
    lead,
    posexplode,
    sort_array,
    std,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import in_years
from shelfwise.operators.skew import salted_join
from shelfwise.operators.topk import top_per_group
from shelfwise.plans.sales.star import StarSchema, revenue, ship_month
from shelfwise.workspace import materialize

_YEARS_OF_HISTORY = 7


def small_quantity_revenue(
    spark: SparkSession, data_dir: str, brand: str = "Brand#23"
) -> DataFrame:
    """Compute a brand's mean yearly revenue from lines below 20% of their part's mean quantity."""
    star = StarSchema(spark, data_dir)
    quantity = col("l_quantity")
    per_quantity = (
        star.join_lines(
            star.lines(),
            "left_semi",
            l_partkey=star.parts().filter(col("p_brand") == brand),
        )
        .filter(quantity.isNotNull())
        .groupBy("l_partkey", quantity)
        .agg(count("*").alias("n"), F.sum("l_extendedprice").alias("price"))
    )
    per_quantity = materialize(per_quantity, "quantities")
    mean_quantities = per_quantity.groupBy("l_partkey").agg(
        (F.sum(quantity * col("n")) / F.sum("n")).alias("usual")
    )
    return (
        per_quantity.join(mean_quantities, "l_partkey")
        .filter(5 * quantity < col("usual"))
        .agg(
            zeroifnull(F.sum("n")).alias("n_lines"),
            (F.sum("price") / _YEARS_OF_HISTORY).alias("avg_yearly"),
        )
    )


def volatile_demand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parts whose ordered quantities have a coefficient of variation above 1 in two consecutive months."""
    quantity = col("l_quantity")
    volatile_months = (
        StarSchema(spark, data_dir)
        .lines()
        .filter(not_null("l_partkey", "l_shipdate"))
        .groupBy("l_partkey", ship_month().alias("month_start"))
        .agg(
            avg(quantity).alias("mean_quantity"),
            try_divide(std(quantity), avg(quantity)).alias("variation"),
        )
        .filter(F.round("variation", 9) > 1)
    )
    window = Window.partitionBy("l_partkey").orderBy("month_start")
    lead_cols = {
        "next_month": lead("month_start").over(window),
        "next_mean": lead("mean_quantity").over(window),
        "next_variation": lead("variation").over(window),
    }
    is_consecutive = col("next_month") == add_months("month_start", 1)
    return (
        volatile_months.withColumns(lead_cols).filter(is_consecutive).drop("next_month")
    )


def monthly_sales_deviation(
    spark: SparkSession, data_dir: str, year: int = 1999
) -> DataFrame:
    """Return monthly sales per type and brand deviating over 10% from the year's mean, with previous and next sales."""
    star = StarSchema(spark, data_dir)
    product_line = ["p_type", "p_brand"]
    monthly_sales = (
        star.join_lines(
            star.lines(), l_partkey=star.parts().filter(not_null(*product_line))
        )
        .filter(not_null("l_shipdate", "l_extendedprice"))
        .groupBy(*product_line, ship_month().alias("month_start"))
        .agg(F.sum("l_extendedprice").alias("month_sales"))
    )
    sales = col("month_sales")
    mean = col("year_mean")
    in_year = F.year("month_start") == year
    window = Window.partitionBy(*product_line)
    window_cols = {
        "year_mean": avg(when(in_year, sales)).over(window),
        "previous_sales": lag(sales).over(window.orderBy("month_start")),
        "next_sales": lead(sales).over(window.orderBy("month_start")),
    }
    return monthly_sales.withColumns(window_cols).filter(
        in_year & (mean > 0) & (F.abs(sales - mean) > 0.1 * mean)
    )


def best_and_worst_parts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` parts by mean revenue per line, joined on rank."""
    star = StarSchema(spark, data_dir)
    part_means = (
        star.lines()
        .filter(revenue().isNotNull())
        .groupBy("l_partkey")
        .agg(avg(revenue()).alias("mean"))
        .join(star.parts(), "l_partkey")
    )

    def rank_parts(prefix: str, descending: bool) -> DataFrame:
        # Bitwise NOT reverses the key's order, so ties break on the lowest key in both sort directions.
        sort_key = struct(
            F.round("mean", 8), bitwise_not("p_partkey") if descending else "p_partkey"
        )
        top_k = part_means.orderBy(sort_key.desc() if descending else sort_key).limit(k)
        parts = collect_list(struct(sort_key, "p_partkey", "p_name", "mean"))
        sorted_parts = top_k.agg(sort_array(parts, asc=not descending).alias("parts"))
        return sorted_parts.select(posexplode("parts").alias("at", "part")).select(
            (col("at") + 1).alias("rank"),
            col("part.p_partkey").alias(f"{prefix}_partkey"),
            col("part.p_name").alias(f"{prefix}_name"),
            col("part.mean").alias(f"{prefix}_mean"),
        )

    return rank_parts("best", descending=True).join(
        rank_parts("worst", descending=False), "rank"
    )


def ranked_sales_rollup(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Roll up a year's sales by type, brand and part, keeping the top 100 (with ties) under each parent."""
    star = StarSchema(spark, data_dir)
    hierarchy = ["p_type", "p_brand", "p_partkey"]
    totals = (
        star.lines()
        .filter(in_years("l_shipdate", year, year))
        .groupBy("l_partkey")
        .agg(F.sum(zeroifnull("l_extendedprice")).alias("sales"))
        .join(star.parts(), "l_partkey")
        .rollup(*hierarchy)
        .agg(
            bit_count(grouping_id()).alias("level"), F.sum("sales").alias("total_sales")
        )
    )
    level = col("level")
    parent = {
        "parent_type": when(level <= 1, col("p_type")),
        "parent_brand": when(level == 0, col("p_brand")),
    }
    order_by = [F.round("total_sales", 2).desc()]
    ranked = top_per_group(
        totals.withColumns(parent), ["level", *parent], order_by, 100, keep_ties=True
    )
    return ranked.select("level", *hierarchy, "total_sales", "rank")


def part_share_of_type(
    spark: SparkSession, data_dir: str, year: int = 1999
) -> DataFrame:
    """Compute each part's revenue in `year` as a percentage of the total for its part type."""
    star = StarSchema(spark, data_dir)
    per_part = (
        star.lines()
        .filter(in_years("l_shipdate", year, year))
        .groupBy("l_partkey")
        .agg(F.sum(revenue()).alias("revenue"))
        .join(star.parts().filter(not_null("p_type")), "l_partkey")
        .select("p_type", "p_partkey", "revenue")
    )
    per_type = per_part.groupBy("p_type").agg(F.sum("revenue").alias("of_type"))
    percent = try_divide(100 * col("revenue"), col("of_type")).alias("percent_of_type")
    return salted_join(per_part, per_type, ["p_type"], keys_from=star.parts()).select(
        *per_part.columns, percent
    )
