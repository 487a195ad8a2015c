"""Point-in-interval joins and interval overlap counts.

When only counts are needed, a sweep line replaces the join: a hot key's overlapping pairs grow
quadratically with its row count, but its sweep events grow only linearly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shelfwise.functions import not_null
from shelfwise.functions.temporal import time_bucket
from shelfwise.operators.ordered import fill_backward, running_sum, scan
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize

# Sort order of sweep events with equal timestamps.
_BEFORE, _PROBE, _AFTER = 0, 1, 2


def _event(ts: Column, phase: int, **deltas: Column) -> Column:
    return struct(
        ts.alias("_at"),
        lit(phase).alias("_phase"),
        *(delta.alias(name) for name, delta in deltas.items()),
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    by: Sequence[str],
    ts: str,
    start: str,
    end: str,
    slot: timedelta,
) -> DataFrame:
    """Join each point to the intervals [start, end] with the same key that contain it.

    Each interval is exploded into the time buckets of width `slot` that it overlaps, which turns the range condition
    into an equi-join and spreads a hot key across buckets. Choose a `slot` close to the typical interval length.
    """
    bucketed = intervals.filter(col(start) <= col(end)).withColumn(
        "_slot", explode(sequence(time_bucket(start, slot), time_bucket(end, slot)))
    )
    joined = points.withColumn("_slot", time_bucket(ts, slot)).join(
        bucketed, [*by, "_slot"]
    )
    return joined.filter(col(ts).between(col(start), col(end))).drop("_slot")


def count_overlaps(
    intervals: DataFrame, by: Sequence[str], row_id: str, start: str, end: str
) -> DataFrame:
    """Add `overlapping`: the number of other intervals [start, end) with the same key that overlap this one.

    This counts the intervals that start before this one ends, minus those that end at or before its start.
    Intervals must not be empty, and `row_id` must be unique.
    """
    endpoints = array(_event(col(end), _BEFORE), _event(col(start), _AFTER))
    is_start = col("_phase") == _AFTER
    scanned = scan(
        intervals.select("*", inline(endpoints)),
        by,
        ["_at", "_phase", row_id],
        _started=running_sum(is_start.cast("int")),
        _ended=running_sum((~is_start).cast("int")),
    )
    signed_count = when(is_start, -col("_ended")).otherwise(col("_started"))
    return scanned.groupBy(*intervals.columns).agg(
        (F.sum(signed_count) - 1).alias("overlapping")
    )


def trailing_counts(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    row_id: str,
    span: timedelta,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each named condition, count the matching rows with the same key in the trailing window [ts - span, ts].

    Both bounds are inclusive, so rows with equal timestamps get equal counts.
    """
    deltas = {
        f"_{name}": when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }
    events = array(
        _event(col(ts), _BEFORE, **deltas),
        _event(col(ts), _PROBE, **{name: lit(0) for name in deltas}),
        _event(
            col(ts) + lit(span),
            _AFTER,
            **{name: -delta for name, delta in deltas.items()},
        ),
    )
    totals = {name: running_sum(f"_{name}") for name in conditions}
    scanned = scan(
        df.select("*", inline(events)), by, ["_at", "_phase", row_id], **totals
    )
    return scanned.filter(col("_phase") == _PROBE).select(*df.columns, *conditions)


def activity_after(
    triggers: DataFrame,
    points: DataFrame,
    *,
    by: Sequence[str],
    trigger_id: str,
    start: str,
    ts: str,
    actor: str,
    span: timedelta,
) -> DataFrame:
    """For each trigger, aggregate the points with the same key in [start, start + span).

    Adds `points` (row count), `actors` (exact distinct count of non-null `actor`) and `first_point` (earliest `ts`).
    Equivalently, a point counts towards the triggers that start in (ts - span, ts].
    """
    points = salted_join(
        points.filter(not_null(*by, ts)),
        triggers.select(*by).distinct(),
        by,
        "left_semi",
    )
    counts_by_ts = points.groupBy(*by, ts).agg(count("*").alias("n"))
    point_events = array(
        _event(col(ts) - lit(span), _AFTER, _points=col("n")),
        _event(col(ts), _AFTER, _points=-col("n")),
    )
    actor_events = array(
        _event(col("after"), _AFTER, _actors=lit(1)),
        _event(col("until"), _AFTER, _actors=lit(-1)),
    )
    events = (
        triggers.withColumns({"_at": col(start), "_phase": lit(_PROBE)})
        .unionByName(
            counts_by_ts.select(*by, inline(point_events)), allowMissingColumns=True
        )
        .unionByName(
            _actor_coverage_ranges(points, by, ts, actor, span).select(
                *by, inline(actor_events)
            ),
            allowMissingColumns=True,
        )
    )
    scanned = scan(
        materialize(events, "sweep"),
        by,
        ["_at", "_phase", trigger_id],
        points=running_sum(zeroifnull("_points")),
        actors=running_sum(zeroifnull("_actors")),
        next_point=fill_backward(when(col("_points") < 0, col("_at"))),
    )
    first_point = when(col("points") > 0, col("next_point")).alias("first_point")
    return scanned.filter(col("_phase") == _PROBE).select(
        *triggers.columns, "points", "actors", first_point
    )


def _actor_coverage_ranges(
    points: DataFrame, by: Sequence[str], ts: str, actor: str, span: timedelta
) -> DataFrame:
    """Return, per actor, the disjoint ranges (after, until] of start times whose window contains one of its points.

    The points in one time bucket of width `span` form a single range, so an actor has at most one row per bucket.
    """
    ranges = (
        points.filter(col(actor).isNotNull())
        .groupBy(*by, actor, time_bucket(ts, span).alias("slot"))
        .agg((F.min(ts) - lit(span)).alias("after"), F.max(ts).alias("until"))
    )
    previous_end = lag("until").over(Window.partitionBy(*by, actor).orderBy("slot"))
    return ranges.withColumn("after", greatest("after", previous_end))
