"""Tests for jobs whose persisted output is read by a later run: models, tuned parameters, histories and topics."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from shelfwise.cli import main
from shelfwise.ml.queries.regressors import sql_feature_model_scoring
from shelfwise.ml.sql_features import fit_with_features, publish_model
from shelfwise.session import create_small_dataframe
from shelfwise.sources.queries import topic_offset_replay
from shelfwise.sources.topic import Topic
from shelfwise.warehouse.history import read_collection_as_of
from shelfwise.warehouse.queries import article_version_history
from tests.support import (
    assert_rows_equal,
    complete_points,
    read_published_table,
    select,
    write_tables,
)


def test_reloaded_model_predictions_match_least_squares(spark, awkward_dir):
    points, features = complete_points(awkward_dir)
    v1, v2 = features[:, 3], features[:, 4]
    design_matrix = np.column_stack([np.ones(len(v1)), v1, v1 + v2, v1 * v2])
    train_mask = ((points.point_id % 10 < 7) & np.isfinite(points.target)).to_numpy()
    predictions = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], points.target[train_mask])[0]
    )
    expected_by_id = dict(
        zip(
            points.point_id,
            zip(
                train_mask.tolist(), *design_matrix.T[2:].tolist(), predictions.tolist()
            ),
        )
    )
    ids = select(awkward_dir, "SELECT point_id FROM labeled_points")
    expected = [
        (point_id, *expected_by_id.get(point_id, (False, None, None, None)))
        for (point_id,) in ids
    ]
    assert_rows_equal(
        sql_feature_model_scoring(spark, awkward_dir), expected, tolerance=1e-8
    )


def test_separate_run_scores_unlabeled_rows(spark, tmp_path):
    # The two features are collinear, so the least-squares solution is not unique.
    statement = "SELECT *, length(word) AS n, 2 * length(word) AS twice FROM __THIS__"
    df = create_small_dataframe(
        spark,
        [("a", 3.0), ("ab", 5.0), ("abcd", 9.0), ("abc", math.inf)],
        "word string, y double",
    )
    publish_model(
        spark,
        fit_with_features(df, statement, ["n", "twice"], "y"),
        f"{tmp_path}/model",
    )
    create_small_dataframe(spark, [("xyz",), (None,)], "word string").write.parquet(
        f"{tmp_path}/raw"
    )
    main(["score", f"{tmp_path}/model", f"{tmp_path}/raw", f"{tmp_path}/out"])
    assert_rows_equal(
        read_published_table(spark, tmp_path / "out", "rows"),
        [("xyz", 3, 6, 7.0), (None,) * 4],
        tolerance=1e-6,
    )

    untrained_model = fit_with_features(df, statement, ["n"], "y", trains="false")
    assert_rows_equal(untrained_model.transform(df).select("prediction"), [(None,)] * 4)
    labeled_df = df.selectExpr("word", "int(y > 6) AS long")
    classifier = fit_with_features(
        labeled_df, statement, ["n"], "long", learner=LogisticRegression(maxIter=5)
    )
    assert_rows_equal(
        classifier.transform(labeled_df).drop("word", "n", "twice"),
        [(0, 0.0), (1, 1.0)] * 2,
    )


def test_version_history_supports_point_in_time_reads(spark, tmp_path):
    timestamps = [datetime(2024, 3, day, 12) for day in (8, 9, 10)]
    change_feed = [
        (1, "upsert", 0, "outranked"),
        (2, "upsert", 0, "edited"),
        (3, "delete", 1, None),
        (4, "upsert", 2, "back"),
    ]
    changes = [
        {
            "change_id": change_id,
            "doc_id": 1,
            "op": op,
            "changed_at": timestamps[day],
            "text": text,
        }
        for change_id, op, day, text in [
            *change_feed,
            change_feed[1],
            (5, "UPSERT", 2, "misspelt"),
        ]
    ]
    input_dir = write_tables(
        tmp_path, articles=[{"doc_id": 1, "text": "first"}], article_changes=changes
    )
    history = article_version_history(spark, input_dir, f"{tmp_path}/history").drop(
        "doc_id", "category"
    )
    versions = [
        (1, None, None, timestamps[0], "first"),
        (2, 2, *timestamps[:2], "edited"),
        (3, 4, timestamps[2], None, "back"),
    ]
    assert_rows_equal(history, versions)
    for as_of, texts in {
        "2000-01-01": ["first"],
        timestamps[0]: ["edited"],
        timestamps[1]: [],
        timestamps[2]: ["back"],
    }.items():
        assert_rows_equal(
            read_collection_as_of(spark, f"{tmp_path}/history", as_of),
            [(1, text, None) for text in texts],
        )


def test_replay_publishes_new_rows_at_same_path_and_skips_retries(spark, tmp_path):
    for msg_id in (1, 1, 2):
        input_dir = write_tables(
            tmp_path,
            page_views=[{"msg_id": msg_id, "arrived_at": datetime(2024, 3, msg_id)}],
        )
        topic_offset_replay(spark, input_dir, f"{tmp_path}/topics")
    assert Topic(spark, f"{tmp_path}/topics", "views", partitions=8).read().count() == 2
