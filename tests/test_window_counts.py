"""Tests that windowed counts per key retain state only for open windows between micro-batches."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.streaming import clicks
from shelfwise.streaming.aggregates import WindowConfig
from shelfwise.streaming.feeds import run_replay
from shelfwise.streaming.jobs import BatchLog, JobPaths
from tests.support import assert_rows_equal
from tests.test_streaming import make_replay, second


def build_page_counts_job(spark, paths, slide_seconds, *batches):
    source = make_replay(
        spark,
        "arrived_at timestamp_ntz, url string",
        *([(second(offset), "/") for offset in batch] for batch in batches)
    )
    window_config = WindowConfig(
        timedelta(seconds=10), timedelta(seconds=slide_seconds)
    )
    return clicks.count_page_views(source.stream(), window_config, paths), source


def counted(arrivals, window_starts):
    view_counts = Counter(
        start
        for start in window_starts
        for arrival in arrivals
        if start <= arrival < start + 10
    )
    return [(second(start), "/", n) for start, n in view_counts.items()]


def test_batch_writes_closed_windows(spark):
    paths = JobPaths.scratch(spark, "pages")
    arrivals = range(0, 1000, 3)
    job, source = build_page_counts_job(spark, paths, 2, arrivals)
    results = run_replay(job, source)
    log = BatchLog(spark, paths.output)
    assert_rows_equal(results, counted(arrivals, range(-10, 1000, 2)))
    assert_rows_equal(log.read(results.schema), counted(arrivals, range(-10, 990, 2)))
    assert log.read_last("count bigint", "open").count() == 5


@pytest.mark.parametrize("after_writing", [False, True])
def test_recovers_open_windows_after_failure(spark, monkeypatch, after_writing):
    job, source = build_page_counts_job(
        spark,
        JobPaths.scratch(spark, "pages"),
        4,
        [0, 1.5, 14],
        [14, 15, 23],
        [24.5, 60],
    )
    original_append = BatchLog.append

    def failing_append(log, df, batch_id, **kwargs):
        if after_writing or batch_id != 1:
            original_append(log, df, batch_id, **kwargs)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(BatchLog, "append", failing_append)
        run_replay(job, source)
    assert_rows_equal(
        run_replay(job, source),
        counted([0, 1.5, 14, 14, 15, 23, 24.5, 60], range(-12, 64, 4)),
    )


def test_counts_late_view_only_in_open_windows_with_warning(spark):
    job, source = build_page_counts_job(
        spark, JobPaths.scratch(spark, "pages"), 2, [21], [15]
    )
    with pytest.warns(UserWarning, match="dropped"):
        assert_rows_equal(run_replay(job, source), counted([15, 21], range(12, 22, 2)))
