"""Test log, file, profiling, feature and streaming jobs on small inputs with hand-computed expected results."""

import hashlib
import math
from datetime import date, datetime

from shelfwise.logs import queries as logs
from shelfwise.ml.queries import analysis, features, text
from shelfwise.plans import accounts, enrichment, histories, measures, traffic
from shelfwise.search import queries as search
from shelfwise.sources import queries as sources
from shelfwise.streaming import queries as streaming
from shelfwise.warehouse import queries as warehouse
from tests.test_worked_examples import (
    LEXICON,
    make_arrival_event,
    articles,
    at,
    make_records,
)

HOUR, DAY = 3600, 86_400
RUN_LOGS = make_records(
    "file_name line_no line",
    ("a-timings-100.5.log", 1, '"local-search-job-2cores-512mb","rank","8"'),
    ("a-timings-100.5.log", 2, '"local-search-job-2cores-512mb","rank","4.0"\r'),
    ("b-timings-200.log", 1, "local-search-job-4cores-512mb,rank,2,extra"),
    ("c-timings-900.log", 1, '"local-search-job-4cores-512mb","rank","slow"'),
    ("combined-1.log", 1, '"local-search-job-1cores-512mb","rank","99"'),
)
ACCESS_LOG = make_records(
    "line_id line",
    (
        1,
        '10.0.0.1 - "ann" [01/Mar/2024:00:30:00 +0200] "GET /" 200 4000000000 "-" "app"',
    ),
    (2, '10.0.0.1 - "ann" [30/Feb/2024:00:30:00 +0200] "GET /" 200 7 "-" "app"'),
    (3, '10.0.0.2 - "-" [10/Mar/2024:02:30:00 +0000] "GET /a" 404 - "/b" "app" more'),
    (4, "junk"),
)


def pad_to_ten(*values):
    return [*map(float, values), *[0.0] * (10 - len(values))]


def test_combined_log_name_includes_timestamp_of_file_without_valid_lines(check):
    slow_job = "local-search-job-2cores-512mb"
    fast_job = "local-search-job-4cores-512mb"
    output_name = "combined-100-900.csv"
    expected = [
        ("a-timings-100.5.log", 1, slow_job, "rank", "100.5", 2, 512, 8.0, output_name),
        ("a-timings-100.5.log", 2, slow_job, "rank", "100.5", 2, 512, 4.0, output_name),
        ("b-timings-200.log", 1, fast_job, "rank", "200", 4, 512, 2.0, output_name),
    ]
    check(logs.run_log_combine, expected, run_logs=RUN_LOGS)


def test_speedup_is_relative_to_lowest_core_count(check):
    expected = [
        ("rank", 2, 512, 2, 6.0, 4.0, 8.0, 1.0),
        ("rank", 4, 512, 1, 2.0, 2.0, 2.0, 3.0),
    ]
    check(logs.run_log_scaling, expected, run_logs=RUN_LOGS)


def test_rollup_groups_anonymous_and_malformed_requests_under_null_key(check):
    expected = [
        ("10.0.0.1", '"ann"', "GET /", 2, 4_000_000_007),
        (None, None, None, 2, 0),
    ]
    check(logs.access_log_rollup, expected, access_log=ACCESS_LOG)


def test_ingest_stores_requests_by_utc_date(check):
    leap_day_ts = datetime(2024, 2, 29, 22, 30)
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    expected = [
        (
            1,
            "10.0.0.1",
            "ann",
            leap_day_ts,
            leap_day_ts.date(),
            "GET /",
            200,
            4_000_000_000,
            None,
            "app",
        ),
        (
            3,
            "10.0.0.2",
            None,
            dst_gap_ts,
            dst_gap_ts.date(),
            "GET /a",
            404,
            None,
            "/b",
            "app",
        ),
    ]
    check(logs.access_log_ingest, expected, access_log=ACCESS_LOG)


def test_whole_file_read_preserves_blank_lines_and_carriage_returns(check):
    lines = make_records(
        "file_name line_no line", ("a.log", 2, ""), ("a.log", 1, "é\r")
    )
    expected = [("a.log", 5, 2, hashlib.sha256("é\r\n\n".encode()).hexdigest())]
    check(sources.whole_file_inventory, expected, run_logs=lines)


def test_round_trip_distinguishes_null_from_empty_string_in_all_formats(check):
    texts = [None, "", ' "a",\\\r\n😀 ']
    digests = [
        (None, None),
        *((len(body), hashlib.md5(body.encode()).hexdigest()) for body in texts[1:]),
    ]
    formats = "parquet", "orc", "json", "csv", "sequence"
    expected = [
        (fmt, doc_id, None, None, *digest)
        for fmt in formats
        for doc_id, digest in enumerate(digests, 1)
    ]
    check(sources.file_formats_round_trip, expected, articles=articles(*texts))


def test_sparse_vector_load_counts_all_zero_vectors(check):
    points = make_records(
        "point_id label features",
        (1, 1, pad_to_ten(-2)),
        (2, 1, pad_to_ten(0.5)),
        (3, 1, pad_to_ten()),
        (4, None, pad_to_ten(9)),
    )
    expected = [
        (1, 1, 3, 2, 2.5),
        *((1, feature, 3, 0, 0.0) for feature in range(2, 11)),
    ]
    check(sources.sparse_vector_text_load, expected, labeled_points=points)


def test_sql_report_requires_known_reader_known_article_and_valid_rating(check):
    reviews = make_records(
        "user_id doc_id rating",
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 2),
        (3, 1, 1),
        (1, 1, 6),
        (9, 1, 1),
    )
    readers = make_records("user_id country", (1, ""), (2, ""), (3, None))
    expected = [("", None, 3, 2, 4.0), (None, None, 1, 1, 1.0)]
    check(
        warehouse.sql_script_report,
        expected,
        reviews=reviews,
        readers=readers,
        articles=articles("x"),
    )


def test_recoverable_word_count_tracks_dropped_words_across_restart(check):
    lines = ["a Cat  b", None, "Cat cat", "c"]
    reviews = [
        make_arrival_event(i * HOUR, review_id=i, text=line)
        for i, line in enumerate(lines)
    ]
    check(
        streaming.stream_word_count_recoverable,
        [("Cat", 2, 3), ("cat", 1, 3), ("", 1, 3)],
        reviews=reviews,
    )


def test_log_grep_is_case_sensitive_and_counts_each_line_once(check):
    access_log = [
        {"arrived_at": at(seconds), "line": line}
        for seconds, line in [(0, "other the"), (59, "The"), (60, "the")]
    ]
    reviews = [
        make_arrival_event(59.999, text="bathe"),
        make_arrival_event(120, text=None),
    ]
    check(
        streaming.stream_log_grep,
        [(at(0), 1, 1, 2), (at(60), 1, 0, 1)],
        access_log=access_log,
        reviews=reviews,
    )


def test_gap_of_exactly_thirty_minutes_is_not_flagged_as_inactivity(check):
    views = [
        make_arrival_event(seconds, zip_code=code)
        for seconds, code in [(0, 1), (1800, 1), (0, 2), (1801, 2), (0, 3)]
    ]
    check(streaming.stream_silent_zip_codes, [(2, at(0)), (3, at(0))], page_views=views)


def test_normalizes_reader_names_and_emails(check):
    readers = make_records(
        "user_id full_name email handle",
        (1, " éVA \t de  LUNE", "eva@Host.Example", "Evan"),
        (2, " \t", "a@b@c", "twelve_chars"),
    )
    expected = [
        (1, "Éva De Lune", "ÉDL", True, "host.example", 2, "Evan******"),
        (2, None, None, False, None, None, "twelve_cha"),
    ]
    check(accounts.reader_text_cleanup, expected, readers=readers)


def test_last_setting_value_overrides_default(check):
    readers = make_records(
        "user_id invited_by interests settings",
        (1, 2, ["b", "😀", None, "b"], "theme=red;=x;plain;theme=a=b;Z="),
        (2, 9, ["b"], None),
    )
    expected = [
        (1, ["b", "😀"], ["b"], ["😀"], 2, ["Z", "mail", "theme"], ["", "on", "a=b"]),
        (2, ["b"], [], ["b"], 1, ["mail", "theme"], ["on", "light"]),
    ]
    check(accounts.reader_lists_and_settings, expected, readers=readers)


def test_calendar_fields_use_reader_time_zone(check):
    reviews = [
        {
            "review_id": 1,
            "user_id": 1,
            "ts": datetime(2024, 2, 1, 3),
            "arrived_at": datetime(2024, 2, 1, 2, 59),
        }
    ]
    readers = [{"user_id": 1, "home": {"time_zone": "America/New_York"}}]
    dates = date(2024, 1, 31), date(2024, 2, 29), date(2024, 2, 5)
    expected = [
        (
            1,
            "America/New_York",
            datetime(2024, 1, 31, 22),
            -300,
            3,
            5,
            1,
            *dates,
            "2024-01-31 22:00",
            -60_000,
        )
    ]
    check(enrichment.local_time_calendar, expected, reviews=reviews, readers=readers)


def test_joins_reviews_to_visit_active_at_review_time(check):
    visit_starts = enumerate((0, HOUR))
    views = [
        make_arrival_event(seconds, msg_id=i, view_id=i, user_id=1, url=f"/{i}")
        for i, seconds in visit_starts
    ]
    reviews = [
        make_arrival_event(seconds, review_id=i, user_id=1)
        for i, seconds in enumerate((-1, 599, 601, HOUR))
    ]
    expected = [(1, 1, 1, "/0", 599_000), (3, 1, 2, "/1", 0)]
    check(histories.reviews_within_visits, expected, page_views=views, reviews=reviews)


def test_reach_counts_distinct_readers_over_rolling_seven_day_window(check):
    views = [
        make_arrival_event(day * DAY, user_id=user_id)
        for day, user_id in [(0, -1), (0, -1), (0, 2**40), (6, 2**40), (7, 3)]
    ]
    expected = [
        (at(0).date(), 2, 2),
        (at(6 * DAY).date(), 1, 2),
        (at(7 * DAY).date(), 1, 2),
    ]
    check(traffic.daily_reach, expected, page_views=views)


def test_morning_evening_ratio_is_null_without_evening_views(check):
    views = [
        make_arrival_event(hours * HOUR, zip_code=1) for hours in (8, 9.99, 10, 19, 21)
    ] + [make_arrival_event(8 * HOUR)]
    check(
        traffic.morning_evening_ratio,
        [(1, 2, 1, 2.0), (None, 1, 0, None)],
        page_views=views,
    )


def test_moments_and_regression_for_collinear_and_single_point_segments(check):
    rows = [("a", pad_to_ten(0, 0, 0, x), 2.0 * x + 1) for x in (0, 1, 2)] + [
        ("a", pad_to_ten(), math.nan),
        (None, pad_to_ten(), 4.0),
    ]
    expected = [
        ("a", 3, 3.0, 4.0, 0.0, -1.5, 2.0, 1.0, 2.0, 1.0),
        (None, 1, 4.0, *[None] * 7),
    ]
    check(
        measures.moments_and_regression,
        expected,
        labeled_points=make_records("segment features target", *rows),
    )


def test_weights_affect_mean_but_not_norms(check):
    points = make_records(
        "features weight",
        (pad_to_ten(-3), 1.0),
        (pad_to_ten(4), 6.0),
        (pad_to_ten(99), 0.0),
    )
    zero_feature_rows = [
        (feature, 2, 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0) for feature in range(2, 11)
    ]
    expected = [(1, 2, 3.0, 24.5, 0.5, 2, -3.0, 4.0, 7.0, 5.0), *zero_feature_rows]
    check(analysis.weighted_vector_summary, expected, labeled_points=points)


def test_imputes_missing_values_with_mean_lower_median_and_smallest_mode(check):
    rows = [(1, 1.0, 9.0, 5.0), (2, 4.0, 0.0, 2.0), (3, math.inf, None, math.nan)]
    expected = [(*rows[0], 0), (*rows[1], 0), (3, 2.5, 0.0, 2.0, 3)]
    check(
        features.feature_imputation,
        expected,
        labeled_points=make_records("point_id target duration weight", *rows),
    )


def test_one_hot_encoding_drops_least_frequent_segment(check):
    rows = (
        (point_id, segment, 7, pad_to_ten(2)) for point_id, segment in enumerate("bbaB")
    )
    points = make_records("point_id segment hour_of_day features", *rows)
    encodings = {"b": (0, [1.0, 0.0]), "B": (1, [0.0, 1.0]), "a": (2, [0.0, 0.0])}
    expected = [
        (
            point_id,
            encodings[segment][0],
            segment,
            None,
            [*encodings[segment][1], 7.0, *pad_to_ten(2)],
        )
        for point_id, segment in enumerate("bbaB")
    ]
    check(features.category_design_matrix, expected, labeled_points=points)


def test_dct_of_constant_vector_has_one_nonzero_coefficient(check):
    polynomial_terms = [-2.0, 4.0, -8.0, -2.0, 4.0, -8.0, 4.0, -8.0, -8.0]
    expected = [
        (
            1,
            [-0.1] * 10,
            [-2.0 * i for i in range(10)],
            pad_to_ten(round(-2 * math.sqrt(10), 9)),
            polynomial_terms,
            [4.0] * 9,
        )
    ]
    points = make_records("point_id features", (1, [-2.0] * 10), (2, [1.0]))
    check(features.vector_transforms, expected, labeled_points=points)


def test_naive_bayes_uses_prior_for_unseen_terms_and_breaks_ties_by_category_order(
    check,
):
    rows = make_records(
        "doc_id text category", (1, "cat cat", "b"), (2, "the dog", "a")
    )
    rows += make_records("doc_id text category", (6, "cat cat", "a"), (7, "eel", None))
    expected = [
        (6, "a", "b", math.log(1 / 2 * (3 / 4) ** 2)),
        (7, None, "a", math.log(1 / 2)),
    ]
    check(text.article_category_bayes, expected, articles=rows, lexicon=LEXICON)
