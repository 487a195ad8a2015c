"""Sketches stay within their error bounds, and samples are unbiased and reproducible."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, rand

from shelfwise.operators import sampling
from shelfwise.operators.deadline import estimate_totals
from shelfwise.operators.sketches import adaptive_histogram
from shelfwise.plans import estimates
from shelfwise.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    read_published_table,
    collect_rows,
    select,
    to_sorted_pandas,
)

VALID_DWELL_FILTER = "isfinite(dwell) AND dwell >= 0"


def test_distinct_reader_estimates_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact = select(
        data_dir,
        "SELECT arrived_at::DATE AS day, zip_code, count(*), count(DISTINCT user_id) FROM page_views "
        "WHERE user_id IS NOT NULL AND zip_code IS NOT NULL GROUP BY ROLLUP (day, zip_code)",
    )
    estimated = {
        (day, zip_code): (level, n_rows, n_users)
        for level, day, zip_code, n_rows, n_users in collect_rows(
            estimates.approx_distinct_readers(spark, data_dir)
        )
    }
    assert len(estimated) == len(exact)
    for day, zip_code, n_rows, n_users in exact:
        level = "all" if day is None else "day" if zip_code is None else "day_zip"
        assert estimated[day, zip_code] == (
            level,
            n_rows,
            pytest.approx(n_users, rel=0.05),
        )


def test_quantiles_are_within_their_rank_error(spark, data_dir):
    values = dict(
        select(
            data_dir,
            f"SELECT zip_code, list(dwell ORDER BY dwell) FROM page_views WHERE {VALID_DWELL_FILTER} GROUP BY 1",
        )
    )
    rows = collect_rows(estimates.approx_dwell_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(values)
    for zip_code, percent, n, estimate in rows:
        min_rank = math.ceil(n * percent / 100 - 0.001 * n - 1)
        max_rank = math.floor(n * percent / 100 + 0.001 * n + 1)
        assert (
            n == len(values[zip_code])
            and estimate in values[zip_code][max(min_rank - 1, 0) : max_rank]
        )


def test_view_frequencies_never_underestimate_and_rarely_exceed_error_bound(
    spark, data_dir
):
    view_counts = Counter(
        dict(
            select(data_dir, "SELECT doc_id, count(doc_id) FROM page_views GROUP BY 1")
        )
    )
    result_pdf = to_sorted_pandas(estimates.approx_view_frequencies(spark, data_dir))
    overcount = result_pdf.estimate - result_pdf.doc_id.map(view_counts)
    assert len(result_pdf) == select(data_dir, "SELECT count(*) FROM articles")[0][0]
    assert (result_pdf.total_views == view_counts.total()).all() and (
        overcount >= 0
    ).all()
    assert (overcount <= 0.001 * view_counts.total()).mean() >= 0.99


def test_all_heavy_hitters_are_reported(spark, awkward_dir):
    reported = collect_rows(estimates.approx_frequent_values(spark, awkward_dir))
    for column in ("user_id", "doc_id", "zip_code"):
        frequencies = dict(
            select(
                awkward_dir,
                f"SELECT {column}, count(*) / sum(count(*)) OVER () FROM page_views GROUP BY 1",
            )
        )
        values = [value for name, value in reported if name == column]
        assert (
            {value for value, frequency in frequencies.items() if frequency > 0.01}
            - {None}
            <= set(values)
            <= frequencies.keys() - {None}
        )
        assert len(values) == len(set(values)) <= 100


def test_histogram_approximates_data_distribution(spark, data_dir):
    values = np.ravel(
        select(data_dir, "SELECT target FROM labeled_points WHERE isfinite(target)")
    )
    bins = to_sorted_pandas(estimates.approx_histogram(spark, data_dir), "center")
    expected_heights = np.bincount(
        np.abs(values[:, None] - bins.center.to_numpy()).argmin(axis=1), minlength=10
    )
    assert list(bins.bin) == list(range(1, 11)) and bins.height.sum() == len(values)
    assert np.average(bins.center, weights=bins.height) == pytest.approx(values.mean())
    assert np.abs(bins.height - expected_heights).max() <= 0.1 * len(values) + 2


def test_low_cardinality_histogram_has_one_bin_per_value(spark):
    df = create_small_dataframe(spark, [(2.0,), (-1.0,), (2.0,)], "x double")
    assert_rows_equal(adaptive_histogram(df, "x", 10), [(1, -1.0, 1.0), (2, 2.0, 2.0)])
    assert_rows_equal(adaptive_histogram(df.limit(0), "x", 10), [])


def test_totals_are_exact_when_scan_finishes_before_deadline(spark, data_dir):
    (exact,) = select(
        data_dir,
        f"SELECT count(*), sum(dwell), avg(dwell) FROM page_views WHERE {VALID_DWELL_FILTER}",
    )
    expected = [
        (measure, value, value, value, 1.0)
        for measure, value in zip(("count", "sum", "mean"), exact)
    ]
    assert_rows_equal(
        estimates.approx_totals_within_deadline(spark, data_dir, seconds=600), expected
    )


def test_confidence_intervals_contain_exact_totals_when_deadline_expires(
    spark, tmp_path
):
    folder = str(tmp_path / "a folder")
    spark.range(0, 40_000, numPartitions=40).select(rand(1).alias("x")).write.parquet(
        folder
    )
    df = spark.read.parquet(folder).where("x > 0.25")
    exact = dict(
        zip(("count", "sum", "mean"), df.agg(count("x"), F.sum("x"), avg("x")).first())
    )
    for measure, _, low, high, share_read in collect_rows(
        estimate_totals(df, "x", seconds=0, confidence=0.999)
    ):
        assert (
            0 < share_read < 1
            and 0.9 * exact[measure]
            < low
            < exact[measure]
            < high
            < 1.1 * exact[measure]
        )


def test_stratified_sample_matches_per_class_fractions(spark, data_dir):
    sizes = dict(
        select(data_dir, "SELECT class_label, count(*) FROM labeled_points GROUP BY 1")
    )
    sampled = Counter(
        label
        for _, label, _ in collect_rows(estimates.stratified_sample(spark, data_dir))
    )
    assert sampled.keys() == {0, 1, 2}
    for label, fraction in {0: 0.1, 1: 0.6, 2: 0.3}.items():
        assert abs(sampled[label] - sizes[label] * fraction) <= 4 * math.sqrt(
            sizes[label] * fraction * (1 - fraction)
        )


@pytest.mark.parametrize("fraction", [0.1, 3.0])
def test_resample_counts_follow_poisson_distribution(spark, fraction):
    histogram = dict(
        collect_rows(
            sampling.resample_rows(spark.range(50_000), ["id"], fraction, seed=3)
            .groupBy("copies")
            .count()
        )
    )
    for n_copies in (1, 2, 3):
        expected = (
            50_000 * math.exp(-fraction) * fraction**n_copies / math.factorial(n_copies)
        )
        assert abs(histogram[n_copies] - expected) <= 4 * math.sqrt(expected)


def test_page_views_are_sampled_at_given_rate(spark, data_dir):
    expected = 0.1 * select(data_dir, "SELECT count(*) FROM page_views")[0][0]
    assert abs(
        to_sorted_pandas(
            estimates.sample_with_replacement(spark, data_dir)
        ).copies.sum()
        - expected
    ) <= 4 * math.sqrt(expected)


def test_split_depends_on_seed_not_partitioning(spark):
    def collect_splits(n_partitions, seed):
        return sorted(
            collect_rows(
                sampling.assign_split(
                    spark.range(0, 500, 1, n_partitions), ["id"], {"a": 1, "b": 2}, seed
                )
            )
        )

    assert (
        collect_splits(1, seed=1)
        == collect_splits(7, seed=1)
        != collect_splits(1, seed=2)
    )


def test_random_split_writes_complete_disjoint_sets(spark, data_dir, tmp_path):
    splits = to_sorted_pandas(
        estimates.random_split(spark, data_dir, str(tmp_path)), "point_id"
    )
    assert [(point,) for point in splits.point_id] == select(
        data_dir, "SELECT point_id FROM labeled_points ORDER BY 1"
    )
    n_train = read_published_table(spark, tmp_path, "points/split=train").count()
    assert (
        n_train
        == (splits.split == "train").sum()
        == len(splits) - (splits.split == "test").sum()
    )
    assert abs(n_train - 0.7 * len(splits)) <= 4 * math.sqrt(0.21 * len(splits))
