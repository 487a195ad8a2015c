"""Time-ordered matching of rows between two tables, for keys with any number of rows.

Both tables are unioned into one timeline, over which `scan` computes running counts. The counts then serve as
join keys, which avoids both a per-key cross join and processing all of a key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    when,
)

from shelfwise.functions import not_null
from shelfwise.operators.ordered import running_max, running_sum, scan
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize


def latest_before(
    queries: DataFrame, history: DataFrame, key_col: str, k: int
) -> DataFrame:
    """As-of join each query row to the `k` latest history rows with the same key and a strictly earlier timestamp.

    Both inputs have columns (id, `key_col`, ts) with unique ids, and `history` also has a `found` column.
    Returns (id, `key_col`, rank, found). Rank 1 is the latest match, with ties broken by highest id. A query with
    no match, such as one with a null key or timestamp, gets a single row with rank 0.
    """
    if k < 1:
        raise ValueError("k must be positive")
    timeline = _union_timeline(
        first=queries, second=history.filter(not_null(key_col, "ts"))
    )
    numbered = scan(
        timeline, [key_col], ["ts", "is_second", "id"], number=running_sum("is_second")
    )
    numbered = materialize(numbered.drop("ts"), "timeline")
    ranks = explode(sequence(least("number", lit(1)), least("number", lit(k))))
    probes = numbered.filter("is_second = 0").drop("found").withColumn("rank", ranks)
    probes = probes.withColumn(
        "number", when(col("rank") > 0, col("number") + 1 - col("rank"))
    )
    numbered_history = numbered.filter("is_second = 1").select(
        key_col, "number", "found"
    )
    matches = salted_join(probes, numbered_history, [key_col, "number"], "left")
    return matches.select("id", key_col, col("rank").cast("int"), "found")


def match_fifo(takers: DataFrame, offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match each taker, in FIFO order, to the earliest unmatched offer at or before its timestamp.

    Both inputs have non-null columns (id, `keys`, ts). Returns (`keys`, taker_id, offer_id), including unmatched
    rows with a null id for the other side.

    The running count of unmatched takers equals the running maximum of the offer shortfall. A taker is matched if
    it does not raise that maximum, and the nth matched taker is paired with the nth offer.
    """
    order = ["ts", "is_second", "id"]
    is_taker = col("is_second")
    counts = {"n_takers": running_sum(is_taker), "n_offers": running_sum(1 - is_taker)}
    events = materialize(
        scan(_union_timeline(first=offers, second=takers), keys, order, **counts),
        "timeline",
    )
    shortfall = col("n_takers") - col("n_offers")
    demand = scan(
        events.filter(is_taker == 1), keys, order, highest=running_max(shortfall)
    )
    n_matched = col("n_takers") - greatest("highest", lit(0))
    demand = materialize(
        demand.select(*keys, "id", "n_takers", n_matched.alias("ticket")), "queue"
    )
    matched = (
        demand.filter("ticket > 0")
        .groupBy(*keys, "ticket")
        .agg(min_by("id", "n_takers").alias("taker_id"))
    )

    supply = events.filter(is_taker == 0).select(
        *keys, col("n_offers").alias("ticket"), col("id").alias("offer_id")
    )
    unmatched = demand.select(*keys, col("id").alias("taker_id")).join(
        matched, "taker_id", "left_anti"
    )
    paired = supply.join(matched, [*keys, "ticket"], "left").select(
        *keys, "taker_id", "offer_id"
    )
    return paired.unionByName(unmatched, allowMissingColumns=True)


def _union_timeline(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union both tables, adding an `is_second` flag used to sort `first` before `second` on timestamp ties."""
    first = first.withColumn("is_second", lit(0))
    second = second.withColumn("is_second", lit(1))
    return first.unionByName(second, allowMissingColumns=True)
