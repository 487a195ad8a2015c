"""Tests for streaming state decay and eviction: drifting clusters, multi-stream watermarks and skewed joins."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from shelfwise.session import create_small_dataframe
from shelfwise.streaming import queries
from shelfwise.streaming.attribution import attribute_reviews, find_hot_keys
from shelfwise.streaming.drift import ClusterState, HalfLife, track_drifting_clusters
from shelfwise.streaming.feeds import Replay, run_replay
from shelfwise.streaming.jobs import BatchLog, JobPaths, read_state
from shelfwise.streaming.multi_feed import FeedCounter
from tests.support import assert_rows_equal, complete_points, collect_rows


def minute(n: float) -> datetime:
    return datetime(2024, 3, 10) + timedelta(minutes=n)


def run_and_fail_after_append(monkeypatch, job) -> None:
    """Run the job and inject a failure after a batch's first table is appended, before the batch is checkpointed."""
    original_append = BatchLog.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(BatchLog, "append", append_then_fail)
        job.run_available()


def test_centers_track_drift_and_batch_replay_is_idempotent(spark, monkeypatch):
    rows = [
        (0, [2.0]),
        (0, [4.0]),
        (1, [math.nan]),
        (1, [1.0, 1.0]),
        (2, [0.0]),
        (2, [9.0]),
        (3, [20.0]),
    ]
    source = Replay(
        create_small_dataframe(spark, rows, "no int, features array<double>"), col("no")
    )
    job = track_drifting_clusters(
        source.stream(),
        [[0], [0]],
        HalfLife(1),
        JobPaths.scratch(spark, "drift"),
        col("no"),
    )
    source.deliver()
    run_and_fail_after_append(monkeypatch, job)
    high_center = (0.5 * 3.001 + 9) / 1.5
    low_center = 0.5 * 2.999 / 1.5
    expected = [
        (0, 0, 2, 1.0, [3.001]),
        (0, 1, 0, 1.0, [2.999]),
        (2, 0, 1, 1.5, [high_center]),
        (2, 1, 1, 1.5, [low_center]),
    ]
    expected += [
        (3, 0, 1, 1.75, [(0.75 * high_center + 20) / 1.75]),
        (3, 1, 0, 0.75, [low_center]),
    ]
    assert_rows_equal(run_replay(job, source), expected)


def test_empty_cluster_decays_and_is_replaced_by_splitting_largest():
    clusters = ClusterState(
        np.array([[50.0], [0.0], [10.0]]), np.array([1.0, 1.0, 1.0])
    )
    counts = np.array([0, 10, 20])
    sums = np.array([[0.0], [0.0], [200.0]])
    assert clusters.after(counts, sums, HalfLife(math.inf)).weights.tolist() == [
        1,
        11,
        21,
    ]
    assert clusters.after(counts, sums, HalfLife(15, "points")).weights.tolist() == [
        0.25,
        10.25,
        20.25,
    ]
    split = clusters.after(counts, sums, HalfLife(1, "points"))
    assert split.centers.ravel() == pytest.approx(
        [9.999, 0, 10.001]
    ) and split.weights == pytest.approx([10, 10, 10])


def test_streaming_clusters_match_numpy_reference(spark, awkward_dir):
    points, features = complete_points(awkward_dir, "class_label IN (0, 1, 2)")
    batches, centers, weights, expected = (
        3 * points.class_label + points.point_id % 3,
        np.zeros((2, 10)),
        [0, 0],
        [],
    )
    for batch in sorted(set(batches)):
        batch_features = features[batches == batch]
        nearest = ((batch_features[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        counts = np.bincount(nearest, minlength=2).tolist()
        for i in np.flatnonzero(counts):
            feature_sum = batch_features[nearest == i].sum(axis=0)
            centers[i] = (weights[i] / 2 * centers[i] + feature_sum) / (
                weights[i] / 2 + counts[i]
            )
        weights = [weight / 2 + count for weight, count in zip(weights, counts)]
        if min(weights) < 1e-8 * max(weights):
            largest = np.argmax(weights)
            centers[[largest, 1 - largest]], weights = (
                centers[largest] + [[0.001], [-0.001]],
                [sum(weights) / 2] * 2,
            )
        expected += [
            (int(batch), i, counts[i], weights[i], centers[i].tolist()) for i in (0, 1)
        ]
    assert_rows_equal(queries.stream_drifting_clusters(spark, awkward_dir), expected)


def test_stalled_feed_keeps_windows_open_with_min_watermark_and_drops_rows_with_max(
    spark, monkeypatch
):
    rows_by_feed = {
        "fast": [(0, minute(5)), (1, minute(70)), (1, None), (2, minute(190))],
        "slow": [(0, minute(20)), (3, minute(30)), (3, minute(30)), (3, minute(185))],
    }
    sources = {
        name: Replay(
            create_small_dataframe(spark, rows, "no int, ts timestamp_ntz"),
            col("no"),
            scheduled=range(4),
        )
        for name, rows in rows_by_feed.items()
    }
    watermark_delays = {"fast": timedelta(minutes=10), "slow": timedelta(minutes=66)}
    counter = FeedCounter(
        spark,
        JobPaths.scratch(spark, "feeds"),
        watermark_delays,
        policies=["min", "max"],
    )
    job = counter.follow({name: source.stream() for name, source in sources.items()})
    for batch in range(2):
        assert all([source.deliver() for source in sources.values()])
        run_and_fail_after_append(monkeypatch, job) if batch else job.run_available()
    totals = run_replay(job, *sources.values())

    # Per batch: closed windows, open windows, dropped rows.
    reports = {
        "min": [(0, 1, 0), (0, 2, 0), (0, 3, 0), (1, 2, 0)],
        "max": [(0, 1, 0), (1, 1, 0), (1, 1, 0), (0, 1, 2)],
    }
    assert_rows_equal(
        counter.reports(),
        [
            (i, policy, *counts)
            for policy, batch_counts in reports.items()
            for i, counts in enumerate(batch_counts)
        ],
    )
    first_hour = totals.filter("feed = 'slow' AND hour(window_start) = 0").drop(
        "feed", "window_start"
    )
    assert_rows_equal(first_hour, [("min", 3, 3, 0), ("max", 3, 1, 2)])
    closed_windows = (
        counter.settled()
        .filter("policy = 'max' AND fate = 'closed'")
        .drop("policy", "fate")
    )
    assert_rows_equal(
        closed_windows,
        [
            ("fast", minute(0), 1, 1),
            ("slow", minute(0), 1, 1),
            ("fast", minute(60), 1, 2),
        ],
    )


def test_only_hot_key_is_salted_and_its_views_are_not_replicated(spark):
    def make_events_df(id_col, rows):
        rows = [
            (event_id, user_id, 1, minute(offset), minute(offset), batch)
            for event_id, user_id, offset, batch in rows
        ]
        schema = f"{id_col} bigint, user_id bigint, doc_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, no int"
        return create_small_dataframe(spark, rows, schema)

    views = make_events_df(
        "msg_id",
        [(n, 7, 39, 0) for n in range(40)] + [(n, n, 39, 0) for n in range(40, 120)],
    )
    reviews = make_events_df(
        "review_id", [(0, 50, 1, 0), (1, 7, 41, 1), (2, 7, 55, 1), (3, 50, 39.5, 1)]
    )
    sources = [Replay(df, col("no")) for df in (reviews, views)]
    paths = JobPaths.scratch(spark, "join")
    args = (
        *(source.stream() for source in sources),
        timedelta(minutes=10),
        timedelta(hours=1),
        paths,
    )
    assert all([source.deliver() for source in sources])
    attribute_reviews(*args, find_hot_keys(views)).run_available()

    state_rows = collect_rows(
        read_state(spark, paths, joinSide="right").select(
            "value.view_user_id", "partition_id"
        )
    )
    assert (
        len(state_rows) == 120
        and len({partition_id for user_id, partition_id in state_rows if user_id == 7})
        > 1
    )
    # No hot keys are passed on restart, so the job must reuse those from the first run.
    joined = run_replay(attribute_reviews(*args), *sources).select(
        "review_id", "msg_id"
    )
    assert_rows_equal(
        joined, [(0, None), *((1, n) for n in range(40)), (2, None), (3, 50)]
    )
    assert (
        read_state(spark, paths, joinSide="left").filter("value.review_id = 3").count()
        == 1
    )
