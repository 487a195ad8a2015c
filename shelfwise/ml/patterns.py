"""Frequent itemset, association rule and sequential pattern mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from shelfwise.functions.arrays import sorted_set
from shelfwise.ml.sequences import mine_sequential_patterns
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize


def _min_support_count(min_support: float, n: int) -> int:
    return math.ceil(Fraction(str(min_support)) * n)


def _mllib_min_support(min_support: float, n: int) -> float:
    """Adjust `min_support` so that MLlib derives the correct minimum count.

    MLlib computes ceil(minSupport * n), which is sensitive to floating-point error: 0.07 * 100 exceeds 7.
    """
    return max(_min_support_count(min_support, n) - 0.5, 0) / max(n, 1)


def find_itemsets(baskets: DataFrame, items_col: str, min_support: float) -> DataFrame:
    """Return (items, baskets, support) for each itemset with support of at least `min_support`."""
    transactions = baskets.filter(col(items_col).isNotNull()).select(
        sorted_set(items_col).alias("items")
    )
    n = transactions.count()
    raw_itemsets = (
        FPGrowth(minSupport=_mllib_min_support(min_support, n))
        .fit(transactions)
        .freqItemsets
    )
    itemsets = raw_itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
    return materialize(itemsets.withColumn("support", col("baskets") / n), "itemsets")


def find_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Generate single-consequent association rules that meet `min_confidence` from `find_itemsets` output."""
    antecedents = itemsets.select(
        col("items").alias("antecedent"), col("baskets").alias("with_antecedent")
    )
    consequents = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("consequent"), col("support").alias("base_rate")
    )
    confidence = col("baskets") / col("with_antecedent")
    return (
        itemsets.withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_except("items", array("consequent")))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .filter(confidence >= min_confidence)
        .withColumns({"confidence": confidence, "lift": confidence / col("base_rate")})
        .select("antecedent", "consequent", "support", "confidence", "lift")
    )


def suggest_items(
    baskets: DataFrame, key_col: str, items_col: str, rules: DataFrame
) -> DataFrame:
    """Recommend items not already in a basket, using the rules whose antecedent the basket contains.

    Returns (`key_col`, consequent, confidence). Each antecedent's first item is the join key, so a rule is
    only checked against baskets containing that item.
    """
    exploded = baskets.select(key_col, sorted_set(items_col).alias("held")).withColumn(
        "item", explode("held")
    )
    rule_applies = (size(array_except("antecedent", "held")) == 0) & ~array_contains(
        "held", col("consequent")
    )
    matched = salted_join(
        exploded, rules.withColumn("item", col("antecedent")[0]), ["item"]
    ).filter(rule_applies)
    return matched.groupBy(key_col, "consequent").agg(
        F.max("confidence").alias("confidence")
    )


def find_sequences(
    events: DataFrame,
    actor_col: str,
    period_col: str,
    item_col: str,
    min_support: float,
    max_items: int,
) -> DataFrame:
    """Return (pattern, actors) for each sequential pattern whose support across actors meets `min_support`.

    Each actor's events are aggregated into one itemset per period, ordered by period.
    """
    if min_support < 0 or max_items < 1:
        raise ValueError(
            "min_support must not be negative, and max_items must be positive"
        )
    itemsets = events.groupBy(actor_col, period_col).agg(
        collect_set(item_col).alias("items")
    )
    ordered_itemsets = sort_array(collect_list(struct(period_col, "items")))["items"]
    sequences = materialize(
        itemsets.groupBy(actor_col).agg(ordered_itemsets.alias("sequence")), "sequences"
    )
    return mine_sequential_patterns(
        sequences, _min_support_count(min_support, sequences.count()), max_items
    )
