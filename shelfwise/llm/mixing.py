"""Mix sources according to target weights, without sorting or shuffling the documents.

Each source is repeated for as many full epochs as fit its target. The remainder is sampled from its documents with the
lowest hashes. The hash cutoff comes from a histogram of word counts by source and hash bucket, in which only the
boundary bucket is refined. Every budget uses the same hashes, so a smaller mix is a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.llm.rows import (
    number_rows,
    restore_columns,
    row_key,
    stash_columns,
    word_count,
)
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch, materialize

_HASH_BITS, _BUCKET_BITS = 60, 12


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return (source, weight), assigning `cycle` weights round-robin to sources in code point order, nulls last."""
    with Scratch(docs.sparkSession, "source-weights") as scratch:
        sources = scratch.store(
            docs.select("source", col("source").isNull().alias("unnamed")).distinct()
        )
        ranked = scan(sources, [], ["unnamed", "source"], rank=row_number())
        weight = lit([float(weight) for weight in cycle])[
            ((col("rank") - 1) % len(cycle)).cast("int")
        ]
        return scratch.keep(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return (budget, source, source_size, target, epochs, cutoff, n_tied, seed), one row per budget and source.

    A budget is a fraction of the total word count, allocated according to the (source, weight) table. Each target is
    capped at `max_epochs` times its source's size; the excess is redistributed, and is lost only when every source is
    capped. Documents are never split, and the boundary document is included if that gets closer to the target.

    A null source is treated like any other. Sources with no positive weight or no words get a target of zero.
    Duplicate rows share a hash. If that hash equals the `cutoff`, only `n_tied` of them are sampled, so each source
    still ends up within half a document of its target.
    """
    with Scratch(docs.sparkSession, "mix-plan") as scratch:
        key = struct("source").alias("key")
        sample_hash = _draw(lit(seed), row_key()).alias("hash")
        doc_sizes = scratch.store(
            docs.select(key, word_count().alias("size"), sample_hash)
        )
        histogram = scratch.store(
            _histogram(doc_sizes, ["key"], _HASH_BITS - _BUCKET_BITS)
        )
        source_weights = (
            weights.filter("weight > 0")
            .groupBy(key)
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        source_sizes = histogram.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = scratch.store(
            source_sizes.join(source_weights, "key", "left").fillna(0.0, ["weight"])
        )

        targets = reduce(
            DataFrame.unionByName,
            (_allocate_targets(sources, budget, max_epochs) for budget in set(budgets)),
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = targets.withColumn("epochs", epochs.cast("int"))
        remainders = targets.select(
            "key", "budget", F.expr("target - epochs * source_size").alias("wanted")
        )
        cutoffs = _find_cutoffs(doc_sizes, histogram.join(remainders, "key"), scratch)
        plan = targets.join(cutoffs, ["key", "budget"], "left").fillna(
            0, ["cutoff", "n_tied"]
        )
        plan = plan.select(
            "budget",
            "key.source",
            "source_size",
            "target",
            "epochs",
            "cutoff",
            "n_tied",
        )
        return scratch.keep(plan.withColumn("seed", lit(seed)))


def count_copies(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add each row's number of `copies` in the mix for `budget`, along with its source's `source_size` and `target`."""
    return restore_columns(
        docs, _with_copies(docs, plan, budget), "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each row of `docs` as many times as the plan specifies for `budget`."""
    repeats = explode(array_repeat(lit(0), col("copies")))
    return restore_columns(
        docs, _with_copies(docs, plan, budget).withColumn("turn", repeats)
    )


def _with_copies(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    budget_plan = plan.filter(col("budget") == budget).withColumn(
        "key", struct("source")
    )
    rows = stash_columns(docs, struct("source").alias("key"), row_key().alias("row"))
    joined = salted_join(rows, budget_plan, ["key"], "left", spread_by=["row"])
    sample_hash = _draw(col("seed"), col("row"))

    def get_copy_count(is_sampled: Column) -> Column:
        return coalesce(col("epochs") + is_sampled.cast("int"), lit(0))

    with_counts = joined.withColumn(
        "copies", get_copy_count(sample_hash < col("cutoff"))
    )
    if budget_plan.filter("n_tied > 0").isEmpty():
        return with_counts
    is_tied = coalesce((col("n_tied") > 0) & (sample_hash == col("cutoff")), lit(False))
    tied = number_rows(with_counts.filter(is_tied), ["source"]).withColumn(
        "copies", get_copy_count(F.expr("number < n_tied"))
    )
    return with_counts.filter(~is_tied).unionByName(
        materialize(tied.drop("number"), "tied-rows")
    )


def _draw(seed: Column, row: Column) -> Column:
    return shiftrightunsigned(xxhash64(seed.cast("bigint"), row), 64 - _HASH_BITS)


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources use the remaining budget."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    rate, n_capped = 0.0, None
    while True:
        is_capped = weight * rate > cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        stats = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if stats[0] == n_capped or stats[1] is None:
            return sources.withColumns(
                {"budget": lit(float(budget)), "target": least(weight * rate, cap)}
            )
        n_capped, rate = stats[0], max(rate, stats[1])


def _histogram(
    doc_sizes: DataFrame, group_cols: Sequence[str], shift: int
) -> DataFrame:
    buckets = doc_sizes.groupBy(*group_cols, shiftright("hash", shift).alias("bucket"))
    sample_hash = when(col("size") > 0, col("hash"))
    aggs = {
        "size": F.sum("size"),
        "n": count(sample_hash),
        "lowest": F.min(sample_hash),
        "highest": F.max(sample_hash),
    }
    return buckets.agg(*(expr.alias(name) for name, expr in aggs.items()))


def _find_cutoffs(
    doc_sizes: DataFrame, histogram: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (key, budget, cutoff, n_tied) by refining a histogram whose `wanted` column is the word count to sample."""
    cutoffs = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        preceding_size = F.sum("size").over(
            Window.partitionBy("key", "budget").orderBy("bucket")
        ) - col("size")
        remaining = histogram.withColumn("wanted", col("wanted") - preceding_size)
        boundary = scratch.store(remaining.filter("wanted > 0 AND wanted <= size"))
        resolved = boundary.filter("lowest = highest").withColumn(
            "taken", F.expr("floor(wanted * n / size + 0.5D)")
        )
        cutoffs.append(
            resolved.selectExpr(
                "key", "budget", "lowest + taken DIV n AS cutoff", "taken % n AS n_tied"
            )
        )
        unresolved = boundary.filter("lowest < highest").select(
            "key", "budget", "bucket", "wanted"
        )
        if unresolved.isEmpty():
            break
        boundary_docs = doc_sizes.withColumn("bucket", shiftright("hash", shift)).join(
            unresolved, ["key", "bucket"]
        )
        histogram = _histogram(
            boundary_docs, ["key", "budget", "wanted"], shift - _BUCKET_BITS
        )
    return reduce(DataFrame.unionByName, cutoffs)
