"""Tests for feature preprocessing, statistics and pattern mining against reference implementations."""

import itertools
import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from shelfwise.ml.neighbours import nearest_neighbours
from shelfwise.ml.patterns import find_itemsets
from shelfwise.ml.preprocessing import Formula
from shelfwise.ml.queries import analysis, evaluation, features
from shelfwise.session import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    complete_points,
    read_published_table,
    collect_rows,
    select,
    to_sorted_pandas,
    write_tables,
)


def normalize_signs(vectors):
    return np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )


def test_hashed_features_depend_only_on_input_columns(spark, data_dir):
    hashed_by_id = {
        point_id: fields
        for point_id, *fields in collect_rows(features.hashed_features(spark, data_dir))
    }
    points = select(
        data_dir,
        "SELECT point_id, segment, hour_of_day, observed, if(isfinite(weight), weight, 0) FROM labeled_points",
    )
    assert len(hashed_by_id) == len(points)
    indices_by_input = defaultdict(set)
    for point_id, *categories, weight in points:
        indices, values, total = hashed_by_id[point_id]
        assert indices == sorted(set(indices)) and all(
            0 <= index < 2**18 for index in indices
        )
        assert sorted(values) == sorted(
            [1.0 for category in categories if category is not None]
            + ([weight] if weight else [])
        )
        assert total == pytest.approx(sum(values))
        indices_by_input[*categories, bool(weight)].add(tuple(indices))
    assert all(
        len(distinct_indices) == 1 for distinct_indices in indices_by_input.values()
    )


def test_feature_scaling(spark, data_dir):
    _, x = complete_points(data_dir)
    result = to_sorted_pandas(features.feature_scaling(spark, data_dir), "point_id")
    np.testing.assert_allclose(np.stack(result.standard), x / x.std(axis=0, ddof=1))
    np.testing.assert_allclose(
        np.stack(result.min_max), (x - x.min(axis=0)) / np.ptp(x, axis=0)
    )
    np.testing.assert_allclose(np.stack(result.max_abs), x / np.abs(x).max(axis=0))
    q1_bounds = np.quantile(x, [0.247, 0.253], axis=0)
    q3_bounds = np.quantile(x, [0.747, 0.753], axis=0)
    for i, scaled in enumerate(np.stack(result.robust).T):
        iqr = np.abs(x[:, i]).sum() / np.abs(scaled).sum() if scaled.any() else 0
        assert (
            q3_bounds[0, i] - q1_bounds[1, i] - 1e-9
            <= iqr
            <= q3_bounds[1, i] - q1_bounds[0, i] + 1e-9
        )


def test_scaling_and_pca_handle_single_vector(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, labeled_points=[{"point_id": 1, "features": [0.1] * 9 + [0.0]}]
    )
    assert_rows_equal(
        features.feature_scaling(spark, input_dir),
        [(1, [0.0] * 10, [0.5] * 10, [1.0] * 9 + [0.0], [0.0] * 10)],
    )
    assert_rows_equal(features.principal_components(spark, input_dir), [])


def test_feature_binning(spark, data_dir):
    result = to_sorted_pandas(features.feature_binning(spark, data_dir), "point_id")
    x = np.array(
        select(data_dir, "SELECT features[4] FROM labeled_points ORDER BY point_id"),
        dtype=float,
    ).ravel()
    assert result[~np.isfinite(x)].drop(columns="point_id").isna().all(axis=None)
    result = result[np.isfinite(x)]
    x = x[np.isfinite(x)]
    assert (result.above == (x > 0.5)).all() and (
        result.bucket == np.digitize(x, [-0.5, 0, 0.5])
    ).all()
    assert result.tercile.iloc[np.argsort(x)].is_monotonic_increasing
    np.testing.assert_allclose(
        result.tercile.value_counts(normalize=True), [1 / 3] * 3, atol=0.005
    )


def test_formula_parses_label_and_terms():
    assert Formula.parse("y ~ a+ b") == Formula("y", ["a", "b"])
    with pytest.raises(ValueError):
        Formula.parse("y = a * b")


def test_feature_selection_publishes_selected_features(spark, data_dir, tmp_path):
    scores = to_sorted_pandas(
        features.feature_selection(spark, data_dir, str(tmp_path)), "feature"
    )
    _, x = complete_points(data_dir, "class_label IS NOT NULL")
    reduced = to_sorted_pandas(
        read_published_table(spark, tmp_path, "reduced_vectors"), "point_id"
    )
    np.testing.assert_array_equal(
        np.stack(reduced.features), x[:, scores.high_variance | scores.best]
    )


def test_principal_components(spark, data_dir):
    _, x = complete_points(data_dir)
    _, singular_values, components = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    result = to_sorted_pandas(
        features.principal_components(spark, data_dir), "point_id"
    )
    np.testing.assert_allclose(
        np.stack(result.projection), x @ normalize_signs(components[:3]).T, atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained[0], singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_singular_value_decomposition(spark, data_dir, tmp_path):
    valid_filter = (
        "len([x FOR x IN embedding IF isfinite(x)]) = 64 AND len(embedding) = 64"
    )
    matrix = np.array(
        [
            row[0]
            for row in select(
                data_dir,
                f"SELECT embedding FROM embeddings WHERE {valid_filter} ORDER BY vec_id",
            )
        ]
    )
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    right_vectors = normalize_signs(right_vectors[:5])
    assert_rows_equal(
        features.singular_value_decomposition(spark, data_dir, str(tmp_path)),
        zip(range(1, 6), singular_values, right_vectors.tolist()),
    )
    left_vectors = np.stack(
        to_sorted_pandas(
            read_published_table(spark, tmp_path, "left_vectors"), "vec_id"
        ).left_vector
    )
    np.testing.assert_allclose(
        left_vectors * singular_values[:5], matrix @ right_vectors.T, atol=1e-9
    )


def test_nearest_points_has_high_recall(spark, data_dir):
    points, x = complete_points(data_dir)
    vectors_by_id = dict(zip(points.point_id, x))
    expected_pairs = set()
    for point_id, vector in vectors_by_id.items():
        distances = np.linalg.norm(x - vector, axis=1)
        neighbours = sorted(
            zip(distances[distances < 1.5], points.point_id[distances < 1.5])
        )
        expected_pairs.update(
            [
                (point_id, other_id)
                for _, other_id in neighbours
                if other_id != point_id
            ][:2]
        )
    result = to_sorted_pandas(
        features.nearest_points(spark, data_dir), "point_id", "distance", "neighbour_id"
    )
    pairs = list(zip(result.point_id, result.neighbour_id))
    assert len(expected_pairs - set(pairs)) <= 0.15 * len(expected_pairs)
    np.testing.assert_allclose(
        result.distance,
        [np.linalg.norm(vectors_by_id[a] - vectors_by_id[b]) for a, b in pairs],
    )
    assert (result.distance < 1.5).all() and (
        result["rank"] == result.groupby("point_id").cumcount() + 1
    ).all()


def test_duplicate_vectors_are_nearest_neighbours(spark):
    rows = [(point_id, [0.0, 0.0]) for point_id in range(10, 60)] + [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [9.0, 9.0]),
    ]
    result_df = nearest_neighbours(
        create_small_dataframe(spark, rows, "id bigint, features array<double>"),
        k=2,
        radius=1.5,
    )
    duplicate_pairs = [
        (point_id, neighbour_id, 0.0, rank)
        for point_id in range(10, 60)
        for rank, neighbour_id in enumerate(
            [other_id for other_id in (10, 11, 12) if other_id != point_id][:2], start=1
        )
    ]
    assert_rows_equal(
        result_df,
        [
            *duplicate_pairs,
            (1, 2, 0.0, 1),
            (1, 10, 1.0, 2),
            (2, 1, 0.0, 1),
            (2, 10, 1.0, 2),
        ],
    )


def chi_square_p_value(statistic, dof):
    grid = np.linspace(statistic, statistic + 2000, 400_001)
    log_density = (
        (dof / 2 - 1) * np.log(grid)
        - grid / 2
        - dof / 2 * math.log(2)
        - math.lgamma(dof / 2)
    )
    return np.trapezoid(np.exp(log_density), grid)


def test_chi_square_tests(spark, data_dir):
    expected = []
    for column in ("segment", "hour_of_day"):
        pairs = pd.DataFrame(
            select(data_dir, f"SELECT {column}, class_label FROM labeled_points")
        ).dropna()
        contingency_table = pd.crosstab(pairs[0], pairs[1]).to_numpy()
        row_totals = contingency_table.sum(axis=1)
        for test_name, observed_counts, expected_counts, dof in (
            (
                "independence",
                contingency_table,
                np.outer(row_totals, contingency_table.sum(axis=0)) / len(pairs),
                (len(row_totals) - 1) * (contingency_table.shape[1] - 1),
            ),
            ("uniform", row_totals, row_totals.mean(), len(row_totals) - 1),
        ):
            statistic = (
                (observed_counts - expected_counts) ** 2 / expected_counts
            ).sum()
            expected.append(
                (
                    column,
                    test_name,
                    len(pairs),
                    statistic,
                    dof,
                    round(chi_square_p_value(statistic, dof), 6),
                )
            )
    most_significant = min(expected[::2], key=lambda row: row[5])
    assert_rows_equal(
        analysis.chi_square_tests(spark, data_dir),
        [(*row, row is most_significant) for row in expected],
        tolerance=2e-6,
    )


def test_chi_square_tests_on_empty_input(spark, empty_dir):
    cases = itertools.product(("segment", "hour_of_day"), ("independence", "uniform"))
    expected = [
        (*case, 0, 0.0, 0, 1.0, case == ("segment", "independence")) for case in cases
    ]
    assert_rows_equal(analysis.chi_square_tests(spark, empty_dir), expected)


def test_normality_test(spark, data_dir):
    _, x = complete_points(data_dir)
    n, expected = len(x), []
    for feature, values in enumerate(np.sort(x, axis=0).T, start=1):
        normal_cdf = np.array([NormalDist().cdf(value) for value in values])
        ks_statistic = max(
            (np.arange(1, n + 1) / n - normal_cdf).max(),
            (normal_cdf - np.arange(n) / n).max(),
        )
        expected.append((feature, n, ks_statistic, ks_statistic * math.sqrt(n) > 1.358))
    assert_rows_equal(analysis.normality_test(spark, data_dir), expected)


def test_silhouette_matches_brute_force(spark, tmp_path):
    labels = np.array([0] * 20 + [5] * 12 + [-3] + [7] * 3)
    x = np.random.default_rng(0).normal(size=(len(labels), 10)) + labels[:, None] / 4
    x[-3:] = 0.0
    points = [
        {"point_id": i, "features": x[i].tolist(), "class_label": int(label)}
        for i, label in enumerate(labels)
    ]
    invalid_points = [
        {"point_id": 100, "features": [0.0] * 10},
        {"point_id": 101, "features": [1.0], "class_label": 0},
    ]
    distances = ((x[:, None] - x) ** 2).sum(axis=2)
    scores = np.zeros(len(x))
    for i, label in enumerate(labels):
        if (labels == label).sum() > 1:
            intra_distance = distances[i, labels == label].sum() / (
                (labels == label).sum() - 1
            )
            inter_distance = min(
                distances[i, labels == other_label].mean()
                for other_label in set(labels) - {label}
            )
            scores[i] = (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    expected = [
        (
            label,
            mask.sum(),
            scores[mask].mean(),
            x[mask].var(axis=0).sum() * mask.sum(),
            scores.mean(),
        )
        for label, mask in ((label, labels == label) for label in set(labels))
    ]
    assert_rows_equal(
        evaluation.cluster_silhouette(
            spark, write_tables(tmp_path, labeled_points=points + invalid_points)
        ),
        expected,
    )


def test_silhouette_of_a_single_cluster_is_null(spark, tmp_path):
    points = [
        {"point_id": i, "features": [float(i)] * 10, "class_label": 1} for i in range(2)
    ]
    result_df = evaluation.cluster_silhouette(
        spark, write_tables(tmp_path, labeled_points=points)
    )
    assert_rows_equal(result_df, [(1, 2, None, 5.0, None)])


def test_itemset_min_support_is_inclusive(spark):
    baskets_df = create_small_dataframe(
        spark,
        [(["a", "a", None],)] * 7 + [([],)] * 93 + [(None,)],
        "tags array<string>",
    )
    assert_rows_equal(find_itemsets(baskets_df, "tags", 0.07), [(["a"], 7, 0.07)])


def test_association_rules_suggest_only_new_tags(spark, data_dir, tmp_path):
    rules = collect_rows(analysis.association_rules(spark, data_dir, str(tmp_path)))
    expected = {
        (user_id, consequent)
        for user_id, tags in select(
            data_dir,
            "SELECT user_id, interests FROM readers WHERE interests IS NOT NULL",
        )
        for antecedent, consequent, *_ in rules
        if set(antecedent) <= set(tags) and consequent not in tags
    }
    assert_rows_equal(
        read_published_table(spark, tmp_path, "suggestions").drop("confidence"),
        expected,
    )


def test_frequent_sequences_match_an_exhaustive_search(spark, tmp_path):
    rng = np.random.default_rng(1)
    start = pd.Timestamp("2024-01-01")
    events = [
        {
            "event_id": i,
            "user_id": [None, *range(6)][rng.integers(7)],
            "ts": (
                (start + pd.Timedelta(hours=int(rng.integers(96)))).to_pydatetime()
                if i % 20
                else None
            ),
            "event_type": ["a", "B", "b", None][rng.integers(4)],
        }
        for i in range(90)
    ]
    histories = defaultdict(set)
    for event in events:
        if None not in event.values():
            histories[event["user_id"]].add((event["ts"].date(), event["event_type"]))
    users_by_pattern = defaultdict(set)
    for user, history in histories.items():
        for size in range(1, 6):
            for subsequence in itertools.combinations(sorted(history), size):
                days = itertools.groupby(subsequence, key=lambda entry: entry[0])
                users_by_pattern[
                    tuple(tuple(event_type for _, event_type in day) for _, day in days)
                ].add(user)
    expected = [
        (pattern, len(users))
        for pattern, users in users_by_pattern.items()
        if 2 * len(users) >= len(histories)
    ]
    assert_rows_equal(
        analysis.frequent_sequences(spark, write_tables(tmp_path, events=events)),
        expected,
    )
