"""Edge cases for inputs large enough to change a job's execution plan, or smaller than it was designed for."""

import time
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import IllegalArgumentException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shelfwise.functions import privacy, profiles
from shelfwise.ml import neighbours, similarity, topics
from shelfwise.ml.isotonic import find_pool_starts
from shelfwise.ml.metrics import silhouette_report
from shelfwise.ml.queries import regressors, text
from shelfwise.ml.training import fit_with_restarts
from shelfwise.operators.deadline import estimate_totals
from shelfwise.operators.skew import HotKeys
from shelfwise.plans.sales import revenue
from shelfwise.session import scoped_settings, create_small_dataframe
from shelfwise.sources import filesystem
from shelfwise.sources.queries import topic_offset_replay
from shelfwise.warehouse.catalog import Namespace
from shelfwise.warehouse.daily import DailyPartitionedTable
from shelfwise.warehouse.layouts import save_bucketed
from shelfwise.workspace import job_scope, materialize
from tests.support import assert_rows_equal, data_folder, collect_rows, write_tables


def test_topics_cover_every_term_of_a_large_vocabulary(spark):
    terms = "transform(sequence(0, 699), n -> named_struct('term', concat(id, '-', n), 'tf', 1L)) AS term_counts"
    model = topics.fit_topics(
        topics.BlockedCorpus.of(spark.range(100).selectExpr("id AS doc_id", terms)),
        3,
        iterations=1,
    )
    n_terms, total = model.agg(
        count("*"), F.sum(expr("weights[0] + weights[1] + weights[2]"))
    ).first()
    assert n_terms == 70_000 and total == pytest.approx(
        70_000 * (1 + 3 * topics.TERM_PRIOR)
    )
    assert [
        len(row.top_terms) for row in topics.describe_topics(model, 3).collect()
    ] == [3, 3, 3]


def test_silhouette_report_is_independent_of_block_size(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 2)).tolist()
    points = create_small_dataframe(
        spark,
        [(i % 37, vector) for i, vector in enumerate(vectors)],
        "c int, features array<double>",
    )
    assert_rows_equal(
        silhouette_report(points, "c", 2, per_block=5),
        collect_rows(silhouette_report(points, "c", 2)),
    )


def test_cells_are_split_beyond_sampled_depth(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 100)
    monkeypatch.setattr(neighbours, "SAMPLED_DEPTH", 1)
    vectors = np.random.default_rng(0).normal(size=(800, 3))
    points = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, features array<double>"
    )
    actual = dict(
        collect_rows(
            neighbours.nearest_neighbours(points, k=1, radius=9).select(
                "id", "neighbour_id"
            )
        )
    )
    expected = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort()[:, 1]
    assert (
        np.mean([actual[i] == neighbour_id for i, neighbour_id in enumerate(expected)])
        > 0.98
    )
    cell_counts = (
        neighbours._bisect_cells(points.withColumn("cell", lit(3)), 3)
        .groupBy("cell")
        .count()
    )
    assert_rows_equal(cell_counts, [(6, 400), (7, 400)])


def test_bucket_self_join_deduplicates_pairs(spark):
    members = [
        (member, bucket)
        for bucket in range(40)
        for member in range(12)
        if (member + bucket) % 7
    ]
    pairs = similarity._self_join_buckets(
        create_small_dataframe(spark, [*members, (99, 77)], "id bigint, bucket bigint")
    )
    assert_rows_equal(pairs, combinations(range(12), 2))


def test_hot_key_threshold_depends_on_shuffle_partitions(spark):
    df = materialize(
        spark.range(100_000).selectExpr("if(id < 60, -1, id) AS key"), "keys"
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert HotKeys.find(df, ["key"]).salts == (16,)


@pytest.mark.parametrize("n_training", [1, 2, 9])
def test_tuned_regression_predicts_with_few_training_rows(
    spark, tmp_path, n_training, recwarn
):
    points = [
        {"point_id": i, "features": [float(i)] * 10, "target": 1.0 + i}
        for i in [*range(n_training), 9]
    ]
    ((point_id, _, prediction, *_),) = collect_rows(
        regressors.linear_regression_tuned(
            spark, write_tables(tmp_path, labeled_points=points)
        )
    )
    assert point_id == 9 and prediction == pytest.approx(
        10 if n_training > 1 else 1, rel=0.5
    )


def test_cross_validation_handles_two_training_articles(spark, tmp_path):
    articles = [
        {"doc_id": i, "text": word, "featured": int(word == "up")}
        for i, word in [(1, "up"), (3, "no"), (9, "up")]
    ]
    predictions = text.text_classifier_cross_validated(
        spark, write_tables(tmp_path, articles=articles)
    )
    assert_rows_equal(predictions.select("doc_id", "prediction"), [(9, 1)])


def test_fit_with_restarts_tolerates_one_failed_attempt(spark):
    class FlakyEstimator:
        seed = "seed"

        def fit(self, df, params):
            if params["seed"] == 1:
                raise IllegalArgumentException("the matrix is singular")
            return params

    with pytest.warns(UserWarning, match="1 of 3 fits failed"):
        assert fit_with_restarts(
            FlakyEstimator(), spark.range(1), lambda model: model["seed"], seed=1
        ) == {"seed": 2}
    with pytest.raises(IllegalArgumentException):
        fit_with_restarts(FlakyEstimator(), spark.range(1), len, seed=1, starts=1)


@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(-20, 20)), min_size=1, max_size=25
    )
)
def test_isotonic_pools_match_minimax_formula(points):
    n, total = np.array(points, float).T
    starts = find_pool_starts(n, total)
    fitted = np.repeat(
        np.add.reduceat(total, starts) / np.add.reduceat(n, starts),
        np.diff(starts, append=len(n)),
    )
    ends = range(1, len(n) + 1)
    minimax = [
        max(
            min(total[a:b].sum() / n[a:b].sum() for b in ends[i:]) for a in range(i + 1)
        )
        for i in range(len(n))
    ]
    np.testing.assert_allclose(fitted, minimax, atol=1e-9)


def test_single_large_file_is_partially_scanned_under_tight_deadline(spark, tmp_path):
    values = np.random.default_rng(0).random(400_000)
    pq.write_table(
        pa.table({"x": values}), tmp_path / "one.parquet", row_group_size=1000
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        rows = collect_rows(
            estimate_totals(
                spark.read.parquet(str(tmp_path / "one.parquet")),
                "x",
                0,
                confidence=0.9999,
            )
        )
    exact = {"count": len(values), "sum": values.sum(), "mean": values.mean()}
    assert all(
        share_read < 1 and low <= exact[measure] <= high
        for measure, _, low, high, share_read in rows
    )


def test_scan_that_exceeds_deadline_is_cancelled(spark):
    stall_start = time.time() + 4

    def delay_batches(batches):
        time.sleep(1.5 if time.time() < stall_start else 60)
        yield from batches

    slow_df = spark.range(0, 400, numPartitions=400).mapInArrow(
        delay_batches, "id bigint"
    )
    assert (
        collect_rows(estimate_totals(slow_df, "id", seconds=9))[0][-1] < 1
        and time.time() < stall_start + 30
    )


def test_replace_days_preserves_other_partitions_of_preexisting_table(spark):
    table = DailyPartitionedTable(spark, Namespace.open(spark).table("made_elsewhere"))
    spark.sql(
        f"CREATE TABLE {table.name} (n int) USING parquet PARTITIONED BY (day date)"
    )
    spark.sql(
        f"INSERT INTO {table.name} VALUES (1, DATE '2024-01-01'), (2, DATE '2024-01-02'), (3, DATE '2024-01-03')"
    )
    other_partition_files = {
        path for path in table.read().inputFiles() if "day=2024-01-02" not in path
    }
    table.replace_days(
        create_small_dataframe(spark, [(9, date(2024, 1, 2))], "n int, day date")
    )
    assert_rows_equal(table.read().select("n"), [(1,), (9,), (3,)])
    assert other_partition_files < set(table.read().inputFiles())
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def test_retried_topic_load_does_not_publish_duplicates(spark, tmp_path):
    first, retry = (
        collect_rows(topic_offset_replay(spark, data_folder("sf0.001"), str(tmp_path)))
        for _ in range(2)
    )
    assert first and len(retry) == len(first)


def test_bucket_file_count_is_independent_of_input_partitions(spark):
    table = Namespace.open(spark).table("bucketed")
    save_bucketed(spark.range(0, 5000, numPartitions=16), table, "id", 16)
    assert len(spark.table(table).inputFiles()) == 16


@pytest.mark.parametrize(
    "query",
    [
        revenue.nation_trade_volume,
        revenue.supplier_nation_market_share,
        revenue.profit_by_nation_and_brand,
    ],
)
def test_line_items_are_scanned_for_hot_keys_once(
    spark, data_dir, without_broadcast, monkeypatch, query
):
    line_item_scans = []

    def record_scan(df, key_sets):
        line_item_scans.append("l_quantity" in df.columns)
        return [HotKeys()] * len(key_sets)

    monkeypatch.setattr(HotKeys, "find_each", record_scan)
    query(spark, data_dir)
    assert sum(line_item_scans) == 1


def test_job_scope_deletes_only_its_own_scratch_tables(spark):
    outside_df = materialize(spark.range(1), "outside")
    with job_scope(spark):
        path = materialize(spark.range(1), "inside").inputFiles()[0]
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path) and outside_df.count() == 1


def test_query_plans_do_not_expose_encryption_key(spark, capsys):
    # Dummy key for testing.
    key = bytes(range(32))
    spark.range(1).select(privacy.encrypt(col("id").cast("string"), key)).explain(
        extended=True
    )
    plans = capsys.readouterr().out
    assert "aes" in plans.lower() and key.hex() not in plans.lower()


def test_simple_profiles_are_parsed_natively_and_match_strict_parser(spark):
    simple = [
        "<profile></profile>",
        '<profile level="3"><bio> a &amp;amp; é\n&lt; </bio><badge points="4">x</badge><bio>second</bio></profile>',
        '<profile level=""><bio></bio><bio>b</bio><badge points="9"></badge>'
        "<badge>null</badge><badge></badge></profile>",
        '<profile level="1234567890"><badge points="x">&amp; &gt;</badge><badge points="007"> 1.50 </badge></profile>',
    ]
    edge_cases = [
        "<profile><bio> </bio></profile>",
        "<profile><bio>a<b>c</b></bio></profile>",
        "<profile>",
        "",
        None,
    ]
    df = create_small_dataframe(
        spark, [(xml,) for xml in simple + edge_cases], "xml string"
    )
    for xml, parsed in collect_rows(df.select("xml", profiles.parse_profile("xml"))):
        assert parsed == dict.fromkeys(parsed) | profiles._read_profile(xml)
    assert_rows_equal(
        df.filter(col("xml").rlike(f"^{profiles._SIMPLE_PROFILE_PATTERN}$")),
        [(xml,) for xml in simple],
    )
