"""The sales star schema and column expressions shared across reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, trunc, year

from shelfwise.functions.temporal import in_years
from shelfwise.operators.skew import HotKeys, salted_join
from shelfwise.session import fits_broadcast, inputs_fit_broadcast
from shelfwise.sources.tables import read_table

# Maps each sales channel to the l_returnflag value that represents it.
CHANNEL_FLAGS = {"store": "A", "web": "N", "catalog": "R"}


def revenue() -> Column:
    """Return an order line's revenue net of discount."""
    return col("l_extendedprice") * (1 - col("l_discount"))


def ship_month() -> Column:
    """Return the ship date truncated to the first day of the month."""
    return trunc(col("l_shipdate").cast("date"), "month")


def is_in_channel(channel: str) -> Column:
    """Return a predicate matching lines in the given sales channel."""
    return col("l_returnflag") == CHANNEL_FLAGS[channel]


@dataclass(frozen=True)
class StarSchema:
    """Reads and joins the sales tables in a directory. Dimension keys are also exposed under their foreign key names."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lines(self) -> DataFrame:
        """Read order lines. They have no primary key, so `place_in_file` distinguishes exact duplicates."""
        return self._read("lineitem").withColumn(
            "place_in_file", col("_metadata.row_index")
        )

    def orders(self) -> DataFrame:
        """Read orders, joinable to lines on `l_orderkey`."""
        return self._read("orders").withColumn("l_orderkey", col("o_orderkey"))

    def parts(self) -> DataFrame:
        """Read parts, joinable to lines on `l_partkey`."""
        return self._read("part").withColumn("l_partkey", col("p_partkey"))

    def suppliers(self) -> DataFrame:
        """Read suppliers, joinable to lines on `l_suppkey`."""
        return self._read("supplier").withColumn("l_suppkey", col("s_suppkey"))

    def customers(self) -> DataFrame:
        """Read customers, joinable to orders on `o_custkey`."""
        return self._read("customer").withColumn("o_custkey", col("c_custkey"))

    def nations(self, region: str | None = None) -> DataFrame:
        """Read nations, optionally filtered by region."""
        nations = self._read("nation")
        if region is None:
            return nations
        selected_region = self._read("region").filter(col("r_name") == region)
        return nations.join(
            selected_region, col("n_regionkey") == col("r_regionkey"), "left_semi"
        )

    def suppliers_with_nation(self, region: str | None = None) -> DataFrame:
        """Inner join suppliers to their nation, optionally filtered by region."""
        return self._with_nation(self.suppliers(), "s_nationkey", region)

    def customers_with_nation(self, region: str | None = None) -> DataFrame:
        """Inner join customers to their nation, optionally filtered by region."""
        return self._with_nation(self.customers(), "c_nationkey", region)

    def supplier_nations(self, region: str | None = None) -> DataFrame:
        """Return (l_suppkey, supplier_nation), optionally filtered by region."""
        return self.suppliers_with_nation(region).select(
            "l_suppkey", col("n_name").alias("supplier_nation")
        )

    def regional_orders(
        self, region: str, first_year: int, last_year: int
    ) -> DataFrame:
        """Return (l_orderkey, order_year, customer_nation) for orders by a region's customers in the year range."""
        orders = self.orders().filter(in_years("o_orderdate", first_year, last_year))
        return self.join_orders(orders, self.customers_with_nation(region)).select(
            "l_orderkey",
            year("o_orderdate").alias("order_year"),
            col("n_name").alias("customer_nation"),
        )

    def hot_line_keys(self, **lookups: DataFrame) -> dict[str, HotKeys]:
        """Find the hot join keys for each lookup too large to broadcast, in a single pass over the lines."""
        shuffle_keys = [
            key for key, lookup in lookups.items() if not _is_broadcastable(lookup)
        ]
        return dict(
            zip(
                shuffle_keys,
                HotKeys.find_each(self.lines(), [[key] for key in shuffle_keys]),
                strict=True,
            )
        )

    def join_lines(
        self,
        lines: DataFrame,
        how: str = "inner",
        hot: dict[str, HotKeys] | None = None,
        **lookups: DataFrame,
    ) -> DataFrame:
        """Join order lines to each lookup in turn. Each keyword is the join key and must be unique in its lookup.

        Lookups derived from small tables are broadcast; the remaining joins salt the `hot` keys.
        """
        hot = self.hot_line_keys(**lookups) if hot is None else hot
        for key, lookup in lookups.items():
            if key in hot:
                lines = hot[key].join(
                    lines, lookup, [key], how, spread_by=["place_in_file"]
                )
            else:
                lines = lines.join(broadcast(lookup), key, how)
        return lines

    def join_orders(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        """Join order-level rows to customers, broadcasting if possible and salting hot customer keys otherwise."""
        if _is_broadcastable(customers):
            return orders.join(broadcast(customers), "o_custkey")
        return salted_join(
            orders,
            customers,
            ["o_custkey"],
            keys_from=self.orders(),
            spread_by=["o_orderkey"],
        )

    def _with_nation(
        self, df: DataFrame, nation_key: str, region: str | None
    ) -> DataFrame:
        return salted_join(
            df,
            self.nations(region).withColumnRenamed("n_nationkey", nation_key),
            [nation_key],
        )


def _is_broadcastable(lookup: DataFrame) -> bool:
    return inputs_fit_broadcast(lookup) or fits_broadcast(lookup)
