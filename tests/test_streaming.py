"""Tests for streaming jobs: failure recovery, late data, and results that cannot be expressed in SQL."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from shelfwise.session import create_small_dataframe
from shelfwise.streaming import clicks, queries, words
from shelfwise.streaming.aggregates import WindowConfig
from shelfwise.streaming.attribution import attribute_reviews
from shelfwise.streaming.dedup import append_deduplicated
from shelfwise.streaming.feeds import Replay, run_replay
from shelfwise.streaming.jobs import BatchLog, JobPaths, read_state
from shelfwise.streaming.sessions import track_sessions
from shelfwise.warehouse.catalog import Namespace
from tests.support import (
    assert_rows_equal,
    complete_points,
    r_squared,
    collect_rows,
    select,
    to_sorted_pandas,
    write_tables,
)

TEN_SECONDS = timedelta(seconds=10)


def second(offset: float) -> datetime:
    return datetime(2024, 3, 10, 2) + timedelta(seconds=offset)


def make_replay(spark, schema, *batches):
    rows = [(batch_no, *row) for batch_no, batch in enumerate(batches) for row in batch]
    return Replay(
        create_small_dataframe(spark, rows, f"batch_no int, {schema}"), col("batch_no")
    )


@pytest.fixture
def folders(tmp_path):
    return JobPaths(str(tmp_path / "checkpoint"), str(tmp_path / "output"))


@pytest.mark.parametrize("crash_after_writing", [False, True])
def test_word_counts_recover_from_mid_batch_failure(
    spark, folders, monkeypatch, crash_after_writing
):
    source = make_replay(spark, "text string", [("x hello",)], [("x  y",)])
    initial_df = create_small_dataframe(
        spark, [("hello", 1)], "word string, count bigint"
    )
    original_append = BatchLog.append

    def failing_append(log, df, batch_id):
        if crash_after_writing:
            original_append(log, df, batch_id)
        raise RuntimeError("stopped")

    source.deliver()
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(BatchLog, "append", failing_append)
        words.running_word_counts(source.stream(), initial_df, folders).run_available()
    results = run_replay(
        words.running_word_counts(source.stream(), initial_df, folders), source
    )
    assert_rows_equal(results, [("hello", 2), ("x", 2), ("", 1), ("y", 1)])


def test_job_runs_with_processing_time_trigger(spark, folders):
    source = make_replay(spark, "text string", [("a x",)], [("x",), (None,)])
    job = words.count_words(source.stream(), folders, excluded=["a"])
    query = job.start(every="100 milliseconds")
    try:
        while source.deliver():
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.results(), [("x", 2, 1)])


def test_rejects_slide_longer_than_window():
    with pytest.raises(ValueError):
        WindowConfig(TEN_SECONDS, slide=2 * TEN_SECONDS)


def test_late_event_merges_word_sessions(spark, folders):
    source = make_replay(
        spark,
        "ts timestamp_ntz, text string",
        [(second(0), "w"), (second(20), "w w")],
        [(second(10), "w")],
    )
    assert_rows_equal(
        run_replay(
            words.sessionize_words(source.stream(), TEN_SECONDS, folders), source
        ),
        [("w", second(0), second(30), 30_000, 4)],
    )


def test_emits_only_finalized_word_sessions_with_watermark(spark, folders):
    source = make_replay(
        spark,
        "ts timestamp_ntz, text string",
        *([(second(offset), "w")] for offset in (0, 100, 101, 5)),
    )
    job = words.sessionize_words(
        source.stream(), TEN_SECONDS, folders, lateness=TEN_SECONDS
    )
    assert_rows_equal(
        run_replay(job, source), [("w", second(0), second(10), 10_000, 1)]
    )


def test_reader_session_spans_multiple_batches(spark, folders):
    batches = [
        [(0, 1, 7), (1, 2, None)],
        [(10, 1, 7), (12, 1, 8)],
        [(22, 1, 8), (32.001, 1, 7)],
    ]
    schema = "arrived_at timestamp_ntz, user_id bigint, doc_id bigint, ts timestamp_ntz"
    source = make_replay(
        spark,
        schema,
        *(
            [(second(offset), user, doc, None) for offset, user, doc in rows]
            for rows in batches
        ),
    )
    sessions = run_replay(
        track_sessions(source.stream(), TEN_SECONDS, folders), source
    ).drop("first_ts", "last_ts")
    expected = [(1, 0, 22, 4, 2), (2, 1, 1, 1, 0), (1, 32.001, 32.001, 1, 1)]
    assert_rows_equal(
        sessions,
        [
            (user, second(start), second(end), *counts)
            for user, start, end, *counts in expected
        ],
    )
    assert (
        BatchLog(spark, folders.output).read_last("user_id bigint", "open").count() == 1
    )


def test_review_attribution_waits_for_lagging_view_stream(spark, folders):
    def make_source(id_column, *batches):
        rows = (
            [
                (event_id, second(ts), second(arrival), user, 7)
                for event_id, ts, arrival, user in batch
            ]
            for batch in batches
        )
        return make_replay(
            spark,
            f"{id_column} bigint, ts timestamp_ntz, arrived_at timestamp_ntz, user_id bigint, doc_id bigint",
            *rows,
        )

    reviews = make_source(
        "review_id",
        [(1, 10, 10, 1), (2, 10, 10, None), (3, 10, 71, 1), (4, 5000, 5000, 1)],
    )
    views = make_source(
        "msg_id",
        [(10, 120, 60, 2)],
        [(11, 120, 60, 2)],
        [(12, 0, 60, 1), (13, 10.001, 60, 1)],
    )
    job = attribute_reviews(
        reviews.stream(), views.stream(), TEN_SECONDS, timedelta(minutes=1), folders
    )
    joined = run_replay(job, reviews, views).select("review_id", "msg_id", "lag_ms")
    assert_rows_equal(joined, [(1, 12, 10_000), (2, None, None), (4, None, None)])


def test_closed_windows_are_written_once_and_evicted_from_state(spark, folders):
    on_time_rows = [(second(1),), (second(2),)]
    future_rows = [(second(100),)]
    late_rows = [(second(3),)]
    source = make_replay(
        spark, "ts timestamp_ntz", on_time_rows + future_rows, future_rows, late_rows
    )
    results = run_replay(
        clicks.view_counts(
            source.stream(), WindowConfig(TEN_SECONDS), TEN_SECONDS, folders
        ),
        source,
    )
    assert_rows_equal(
        results, [(second(0), second(10), 2), (second(100), second(110), 2)]
    )
    assert_rows_equal(
        BatchLog(spark, folders.output).read(results.schema),
        [(second(0), second(10), 2)],
    )
    assert read_state(spark, folders).count() == 1


def test_counts_all_views_within_watermark(spark, data_dir):
    bounds = select(
        data_dir,
        """SELECT time_bucket(INTERVAL 10 MINUTE, ts), count(*) FILTER (ts >= newest - INTERVAL 10 MINUTE), count(*)
        FROM (SELECT ts, max(ts) OVER (ORDER BY arrived_at) AS newest FROM page_views WHERE ts IS NOT NULL)
        GROUP BY 1""",
    )
    window_counts = Counter()
    for start, _, views in collect_rows(
        queries.stream_watermark_counts(spark, data_dir)
    ):
        assert start not in window_counts
        window_counts[start] = views
    assert all(
        on_time <= window_counts[start] <= total for start, on_time, total in bounds
    )


def test_passes_result_rows_to_custom_writer(spark, folders):
    source = make_replay(
        spark,
        "arrived_at timestamp_ntz, text string",
        [(second(0), "other"), (second(61), "the the"), (second(62), "The")],
    )
    match_count = spark.sparkContext.accumulator(0)
    run_replay(
        words.count_matching_lines(
            {"lines": source.stream()},
            "the",
            folders,
            lambda row: match_count.add(row.matches),
        ),
        source,
    )
    assert match_count.value == 2


def test_deduplication_keeps_one_source_row_per_view(spark, data_dir):
    source_rows = set(
        select(
            data_dir,
            "SELECT view_id, msg_id, ts, user_id, doc_id, url, status FROM page_views",
        )
    )
    stored_rows = collect_rows(queries.stream_dedup_to_table(spark, data_dir))
    assert set(stored_rows) <= source_rows
    assert sorted(row[0] for row in stored_rows) == sorted(
        {row[0] for row in source_rows}
    )


def test_deduplicated_table_is_readable_as_stream(spark, folders, tmp_path):
    source = make_replay(
        spark,
        "key int, id int, text string",
        [(1, row_id, "x") for row_id in range(50)] + [(2, 50, "x")],
    )
    table = Namespace.open(spark).table("unique_rows")
    run_replay(
        append_deduplicated(source.stream(), "key", "id", table, folders), source
    )
    downstream_job = words.count_words(
        spark.readStream.table(table),
        JobPaths(str(tmp_path / "follow"), str(tmp_path / "counts")),
    )
    downstream_job.run_available()
    assert_rows_equal(downstream_job.results(), [("x", 2, 0)])


def student_t_two_sided_p_value(t, dof):
    grid = np.linspace(0, abs(t), 20_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * scale * np.trapezoid((1 + grid**2 / dof) ** (-(dof + 1) / 2), grid)


def test_streaming_ab_test_matches_batch_welch_t_test(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT arrived_at::DATE, in_test, dwell FROM page_views "
        "WHERE in_test IS NOT NULL AND isfinite(dwell) AND dwell >= 0",
    )
    expected = []
    for cutoff in {day for day, _, _ in rows}:
        control, treatment = (
            np.array(
                [
                    dwell
                    for day, group, dwell in rows
                    if day <= cutoff and group == variant
                ]
            )
            for variant in (False, True)
        )
        se_squared = [group.var(ddof=1) / len(group) for group in (control, treatment)]
        t = (treatment.mean() - control.mean()) / math.sqrt(sum(se_squared))
        dof = sum(se_squared) ** 2 / (
            se_squared[0] ** 2 / (len(control) - 1)
            + se_squared[1] ** 2 / (len(treatment) - 1)
        )
        p = round(student_t_two_sided_p_value(t, dof), 6)
        expected.append(
            (
                cutoff,
                len(control),
                control.mean(),
                len(treatment),
                treatment.mean(),
                t,
                dof,
                p,
                p < 0.05,
            )
        )
    assert_rows_equal(queries.stream_ab_test(spark, data_dir), expected)


def test_streaming_ab_test_returns_null_statistics_for_zero_variance(spark, tmp_path):
    days = [datetime(2024, 3, day) for day in (8, 8, 9, 9, 10)]
    views = [
        {"arrived_at": day, "in_test": i > 2, "dwell": 0.1}
        for i, day in enumerate(days)
    ]
    null_stats = [None] * 4
    assert_rows_equal(
        queries.stream_ab_test(spark, write_tables(tmp_path, page_views=views)).drop(
            "day"
        ),
        [
            (2, 0.1, 0, None, *null_stats),
            (3, 0.1, 1, 0.1, *null_stats),
            (3, 0.1, 2, 0.1, *null_stats),
        ],
    )


def test_progress_is_recorded_for_every_day(spark, data_dir):
    seen_users, expected = set(), []
    for batch_id, (users,) in enumerate(
        select(
            data_dir,
            "SELECT list(user_id) FROM page_views GROUP BY arrived_at::DATE ORDER BY arrived_at::DATE",
        )
    ):
        seen_users.update(users)
        expected.append((batch_id, len(users), len(set(users)), len(seen_users)))
    assert_rows_equal(
        queries.stream_progress_report(spark, data_dir)
        .where("duration_ms >= 0")
        .drop("duration_ms"),
        expected,
    )


def test_online_kmeans_accounts_for_all_points(spark, data_dir):
    _, x = complete_points(data_dir)
    clusters = to_sorted_pandas(queries.stream_kmeans(spark, data_dir), "cluster")
    centers = np.stack(clusters.center)
    assert list(clusters.cluster) == [0, 1] and clusters.weight.sum() == len(x)
    np.testing.assert_allclose(
        np.average(centers, axis=0, weights=clusters.weight), x.mean(axis=0)
    )
    assert ((x[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum() <= 0.92 * (
        (x - x.mean(axis=0)) ** 2
    ).sum()


def test_online_models_predict_held_out_points(spark, data_dir):
    predictions = dict(
        list(
            to_sorted_pandas(
                queries.stream_online_regression(spark, data_dir), "point_id"
            ).groupby("model")
        )
    )
    for name, valid_filter in {
        "linear": "isfinite(target)",
        "logistic": "label IN (0, 1)",
    }.items():
        assert list(predictions[name].point_id) == list(
            complete_points(data_dir, f"point_id % 10 >= 7 AND {valid_filter}")[
                0
            ].point_id
        )
    assert (
        r_squared(predictions["linear"].actual, predictions["linear"].prediction) >= 0.7
    )
    assert (
        predictions["logistic"].actual == predictions["logistic"].prediction
    ).mean() >= 0.75


def test_batch_writes_only_updated_partial_sessions(spark, folders):
    initial_batch = [(second(30 * i), f"word{i}") for i in range(200)]
    source = make_replay(
        spark, "ts timestamp_ntz, text string", initial_batch, [(second(3), "word0")]
    )
    sessions = run_replay(
        words.sessionize_words(source.stream(), TEN_SECONDS, folders), source
    )
    assert_rows_equal(
        sessions.where("n_events > 1"), [("word0", second(0), second(13), 13_000, 2)]
    )
    assert_rows_equal(
        BatchLog(spark, folders.output)
        .read("batch_id bigint")
        .groupBy("batch_id")
        .count(),
        [(0, 200), (1, 1)],
    )


def test_counts_pre_epoch_rows_with_arbitrary_window_duration(spark, folders):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 45),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    source = make_replay(
        spark, "ts timestamp_ntz", [(timestamps[0],)], [(timestamps[1],)] * 2
    )
    job = clicks.view_counts(
        source.stream(), WindowConfig(timedelta(seconds=7)), TEN_SECONDS, folders
    )
    expected = [
        (datetime(1969, 12, 31, 23, 59, 39), 1),
        (datetime(1969, 12, 31, 23, 59, 53), 2),
    ]
    assert_rows_equal(run_replay(job, source).select("window_start", "views"), expected)


def test_batch_log_reads_from_compacted_tables(spark, folders):
    log = BatchLog(spark, folders.output, fan_in=2)
    for batch_id in [*range(7), 3]:
        log.append(create_small_dataframe(spark, [(batch_id,)], "n int"), batch_id)
    df = log.read("n int")
    assert_rows_equal(df, [(n,) for n in range(7)])
    assert len({path.rpartition("/")[0] for path in df.inputFiles()}) == 3
    assert_rows_equal(log.read_last("n int"), [(6,)])


def test_drops_rows_for_closed_window_with_warning(spark, folders):
    source = make_replay(
        spark, "ts timestamp_ntz", *([(second(offset),)] for offset in (100, 101, 5))
    )
    with pytest.warns(UserWarning, match="after their window had closed"):
        counts = run_replay(
            clicks.view_counts(
                source.stream(), WindowConfig(TEN_SECONDS), TEN_SECONDS, folders
            ),
            source,
        )
    assert_rows_equal(counts.select("window_start", "views"), [(second(100), 2)])
