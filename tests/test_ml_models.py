"""Tests for trained models, evaluated on holdout data or against reference solutions."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel

from shelfwise.ml import ratings as rating_model
from shelfwise.ml.inner_product import top_k_inner_product
from shelfwise.ml.isotonic import predict_isotonic, fit_isotonic
from shelfwise.ml.queries import classifiers, clusters, recommendations, regressors
from shelfwise.session import create_small_dataframe
from shelfwise.sources.snapshots import current_version
from tests.support import (
    assert_rows_equal,
    complete_points,
    read_published_table,
    r_squared,
    select,
    to_sorted_pandas,
    write_tables,
)

HOLDOUT_FILTER = "point_id % 10 >= 7"
RATINGS_SQL = """
    SELECT user_id, doc_id, max(review_id) AS review_id, arg_max(rating, review_id) AS rating
    FROM reviews
    WHERE user_id IS NOT NULL AND doc_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY user_id, doc_id
"""


def get_predictions_by_model(predictions_df, data_dir, valid_filter):
    """Return predictions by model name, asserting that each model covers exactly the valid holdout points."""
    predictions = dict(
        list(to_sorted_pandas(predictions_df, "point_id").groupby("model"))
    )
    for name, rows in predictions.items():
        condition = (
            valid_filter[name] if isinstance(valid_filter, dict) else valid_filter
        )
        assert list(rows.point_id) == list(
            complete_points(data_dir, f"{HOLDOUT_FILTER} AND {condition}")[0].point_id
        )
    return predictions


def test_gradient_descent_matches_numpy_reference(spark, data_dir):
    points, x = complete_points(data_dir, "label IN (0, 1)")
    y = 2.0 * points.label.to_numpy() - 1
    weights = np.zeros(10)
    with np.errstate(over="ignore"):
        for _ in range(10):
            weights -= ((1 / (1 + np.exp(-y * (x @ weights))) - 1) * y) @ x
    assert_rows_equal(
        classifiers.logistic_gradient_descent(spark, data_dir),
        enumerate(weights, start=1),
        tolerance=1e-7,
    )


def test_linear_classifiers_predict_with_their_saved_coefficients(
    spark, data_dir, tmp_path
):
    predictions = get_predictions_by_model(
        classifiers.linear_classifiers(spark, data_dir, str(tmp_path)),
        data_dir,
        "label IN (0, 1)",
    )
    _, x = complete_points(data_dir, f"{HOLDOUT_FILTER} AND label IN (0, 1)")
    for name, model_class in {
        "logistic": LogisticRegressionModel,
        "svm": LinearSVCModel,
    }.items():
        rows = predictions[name]
        saved_model = model_class.load(
            f"{current_version(spark, str(tmp_path))}/models/{name}"
        )
        assert (rows.prediction == rows.label).mean() >= 0.74
        assert (rows.prediction == (rows.margin > 0)).all()
        np.testing.assert_allclose(
            rows.margin,
            x @ saved_model.coefficients.toArray() + saved_model.intercept,
            atol=1e-9,
        )
    objective = to_sorted_pandas(
        read_published_table(spark, tmp_path, "logistic_objective"), "iteration"
    ).objective
    assert objective.is_monotonic_decreasing and len(objective) > 1


def test_multiclass_classifiers_are_accurate(spark, data_dir, tmp_path):
    result_df = classifiers.multiclass_classifiers(spark, data_dir, str(tmp_path))
    predictions = get_predictions_by_model(
        result_df, data_dir, "class_label IN (0, 1, 2)"
    )
    for name, min_accuracy in {
        "multinomial": 0.7,
        "one_vs_rest": 0.8,
        "perceptron": 0.8,
    }.items():
        assert (
            predictions[name].prediction == predictions[name].class_label
        ).mean() >= min_accuracy, name
    assert read_published_table(spark, tmp_path, "training_report").count() == 9


def test_tree_classifiers_are_accurate_and_report_their_error(
    spark, data_dir, tmp_path
):
    predictions = get_predictions_by_model(
        classifiers.tree_classifiers(spark, data_dir, str(tmp_path)),
        data_dir,
        "label IN (0, 1)",
    )
    error_rates = {
        name: (rows.prediction != rows.label).mean()
        for name, rows in predictions.items()
    }
    assert (
        set(error_rates) == {"tree", "forest", "boosted"}
        and max(error_rates.values()) <= 0.2
    ), error_rates
    assert_rows_equal(
        read_published_table(spark, tmp_path, "test_errors"), error_rates.items()
    )


def test_tree_regressors_explain_most_of_the_variance(spark, data_dir):
    predictions = get_predictions_by_model(
        regressors.tree_regressors(spark, data_dir), data_dir, "isfinite(target)"
    )
    scores = {
        name: r_squared(rows.target, rows.prediction)
        for name, rows in predictions.items()
    }
    assert (
        set(scores) == {"tree", "forest", "boosted"} and min(scores.values()) >= 0.7
    ), scores


def test_factorization_machine_classifier_and_regressor_are_accurate(spark, data_dir):
    valid_filters = {"classifier": "label IN (0, 1)", "regressor": "isfinite(target)"}
    predictions = get_predictions_by_model(
        regressors.factorization_machines(spark, data_dir), data_dir, valid_filters
    )
    assert (
        predictions["classifier"].prediction == predictions["classifier"].actual
    ).mean() >= 0.78
    assert (
        r_squared(predictions["regressor"].actual, predictions["regressor"].prediction)
        >= 0.6
    )


def test_tuned_regression_selects_params_with_lowest_validation_error(
    spark, data_dir, tmp_path
):
    result = to_sorted_pandas(
        regressors.linear_regression_tuned(spark, data_dir, str(tmp_path))
    )
    grid_results = to_sorted_pandas(
        read_published_table(spark, tmp_path, "settings"), "mse"
    )
    param_cols = ["penalty", "has_intercept", "l1_share"]
    assert len(grid_results) == 12 and (
        result[param_cols] == grid_results.loc[0, param_cols]
    ).all(axis=None)
    assert (result.point_id % 10 == 9).all() and r_squared(
        result.target, result.prediction
    ) >= 0.83


def test_generalized_linear_model_matches_ridge_solution(spark, data_dir, tmp_path):
    points, x = complete_points(data_dir, "isfinite(target)")
    y = points.target.to_numpy()
    centred = x - x.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred / len(y) + 0.3 / y.std() * np.diag(x.var(axis=0)),
        centred.T @ y / len(y),
    )
    intercept = y.mean() - x.mean(axis=0) @ coefficients
    deviances = ((y - x @ coefficients - intercept) ** 2).sum(), (
        (y - y.mean()) ** 2
    ).sum()
    expected = [
        (term, value, *deviances)
        for term, value in enumerate([intercept, *coefficients])
    ]
    assert_rows_equal(
        regressors.generalized_linear_model(spark, data_dir, str(tmp_path)), expected
    )
    report = to_sorted_pandas(read_published_table(spark, tmp_path, "report"))
    np.testing.assert_allclose(
        report.t_value, report.coefficient / report.standard_error
    )
    assert report.p_value.between(0, 1).all() and np.isfinite(report.aic).all()


def test_survival_regression_maximizes_likelihood(spark, data_dir):
    points, x = complete_points(
        data_dir, "isfinite(duration) AND duration > 0 AND observed IS NOT NULL"
    )
    result = to_sorted_pandas(
        regressors.survival_regression(spark, data_dir), "point_id"
    )
    z = np.log(points.duration / result.prediction) / result.scale
    observed = points.observed.astype(float)
    gradient = [
        *((observed - np.exp(z)) @ np.column_stack([np.ones(len(x)), x])),
        (observed * (1 + z) - z * np.exp(z)).sum(),
    ]
    assert np.abs(gradient).max() / len(x) < 1e-3
    np.testing.assert_allclose(
        result.q30, result.prediction * (-np.log(0.7)) ** result.scale
    )


def fit_isotonic_regression(totals):
    """Fit by the minimax formula: value i is the max over start <= i of the min over end >= i of mean(start..end)."""
    cum_counts, cum_sums = (
        np.concatenate([[0], np.cumsum(column)]) for column in zip(*totals, strict=True)
    )
    fitted = np.full(len(totals), -np.inf)
    for start in range(len(totals)):
        means = (cum_sums[start + 1 :] - cum_sums[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def test_isotonic_regression_matches_the_minimax_formula(spark, data_dir):
    totals = select(
        data_dir,
        "SELECT features[4] AS x, count(*), sum(target) FROM labeled_points "
        "WHERE isfinite(x) AND isfinite(target) GROUP BY x ORDER BY x",
    )
    fitted = fit_isotonic_regression([row[1:] for row in totals])
    assert_rows_equal(
        regressors.isotonic_regression(spark, data_dir),
        [(x, n, y) for (x, n, _), y in zip(totals, fitted)],
    )


def test_isotonic_pools_merge_across_blocks(spark):
    totals = [(float(x), 1, -400.0 if x == 45 else float(x)) for x in range(80)]
    totals_df = create_small_dataframe(
        spark, totals, "x double, n bigint, total double"
    )
    fitted_df = predict_isotonic(
        totals_df.select("x"), fit_isotonic(totals_df, pools_per_block=30)
    )
    assert_rows_equal(
        fitted_df, zip(range(80), fit_isotonic_regression([row[1:] for row in totals]))
    )


@pytest.mark.parametrize(
    ("query", "k", "center_slack", "cost_share"),
    [
        (clusters.kmeans_clusters, 2, 0.05, 0.9),
        (clusters.bisecting_clusters, 4, 0.1, 0.72),
    ],
)
def test_clusters_are_compact_and_centers_match_means(
    spark, data_dir, query, k, center_slack, cost_share
):
    _, x = complete_points(data_dir)
    result = to_sorted_pandas(query(spark, data_dir), "point_id")
    np.testing.assert_allclose(
        result.squared_distance, ((x - np.stack(result.center)) ** 2).sum(axis=1)
    )
    assert set(result.cluster) == set(range(k))
    assert (
        result.squared_distance.sum() <= cost_share * ((x - x.mean(axis=0)) ** 2).sum()
    )
    for _, members in result.groupby("cluster"):
        center_error = np.linalg.norm(
            x[members.index].mean(axis=0) - members.center.iloc[0]
        )
        assert center_error <= center_slack * np.sqrt(result.squared_distance.mean())


@pytest.mark.parametrize(
    "query", [clusters.kmeans_clusters, clusters.bisecting_clusters]
)
def test_duplicate_vectors_share_one_cluster(spark, tmp_path, query):
    input_dir = write_tables(
        tmp_path,
        labeled_points=[{"point_id": i, "features": [0.5] * 10} for i in range(4)],
    )
    assert_rows_equal(
        query(spark, input_dir), [(i, 0, [0.5] * 10, 0.0) for i in range(4)]
    )


def gaussian_density(x, mean, covariance):
    distances = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(covariance), x - mean)
    return np.exp(-distances / 2) / np.sqrt(np.linalg.det(2 * np.pi * covariance))


def test_gaussian_mixture_has_higher_likelihood_than_single_gaussian(
    spark, data_dir, tmp_path
):
    x = complete_points(data_dir)[1][:, :3]
    components = to_sorted_pandas(
        clusters.gaussian_mixture(spark, data_dir, str(tmp_path))
    )
    mixture_density = sum(
        row.weight * gaussian_density(x, row.mean, row.covariance.reshape(3, 3))
        for row in components.itertuples()
    )
    baseline_density = gaussian_density(x, x.mean(axis=0), np.cov(x.T, ddof=0))
    assert np.log(mixture_density).mean() - np.log(baseline_density).mean() >= 0.25
    np.testing.assert_allclose(
        components.weight @ np.stack(components["mean"]), x.mean(axis=0), atol=1e-6
    )
    memberships = np.stack(
        to_sorted_pandas(
            read_published_table(spark, tmp_path, "memberships")
        ).memberships
    )
    np.testing.assert_allclose(memberships.sum(axis=1), np.ones(len(x)))


def test_recommendations_match_top_k_scores_from_saved_factors(
    spark, data_dir, tmp_path
):
    result = to_sorted_pandas(
        recommendations.article_recommendations(spark, data_dir, str(tmp_path)),
        "user_id",
        "rank",
    )
    rated = result.dropna(subset="rating")
    assert sorted(zip(rated.user_id, rated.doc_id, rated.rating)) == sorted(
        (user_id, doc_id, rating)
        for user_id, doc_id, _, rating in select(data_dir, RATINGS_SQL)
    )
    assert np.sqrt(((rated.score - rated.rating) ** 2).mean()) <= rated.rating.std() / 2

    users = to_sorted_pandas(
        read_published_table(spark, tmp_path, "user_factors"), "user_id"
    )
    articles = to_sorted_pandas(
        read_published_table(spark, tmp_path, "article_factors"), "doc_id"
    )
    scores = np.stack(users.factors) @ np.stack(articles.factors).T
    np.testing.assert_allclose(
        result.dropna(subset="rank").score, -np.sort(-scores)[:, :10].ravel()
    )
    top_readers = to_sorted_pandas(
        read_published_table(spark, tmp_path, "readers_per_article"), "doc_id", "rank"
    )
    np.testing.assert_allclose(top_readers.score, -np.sort(-scores.T)[:, :10].ravel())


@pytest.mark.parametrize(("n_candidates", "per_block"), [(60, 25), (4, 2)])
def test_top_k_inner_product_is_exact_across_blocks(spark, n_candidates, per_block):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(30, 3))
    candidates = rng.normal(size=(n_candidates, 3))
    result = top_k_inner_product(
        create_small_dataframe(
            spark, enumerate(queries.tolist()), "seeker bigint, factors array<double>"
        ),
        create_small_dataframe(
            spark,
            enumerate(candidates.tolist(), start=2**60),
            "candidate bigint, factors array<double>",
        ),
        k=5,
        per_block=per_block,
    )
    top_indices = np.argsort(-queries @ candidates.T)[:, :5]
    expected = [
        (
            query_idx,
            2**60 + int(candidate_idx),
            float(queries[query_idx] @ candidates[candidate_idx]),
            rank,
        )
        for query_idx, row in enumerate(top_indices)
        for rank, candidate_idx in enumerate(row, start=1)
    ]
    assert_rows_equal(result.best, expected)


def test_rating_prediction_outperforms_mean_baseline(spark, data_dir):
    ratings = select(data_dir, RATINGS_SQL)
    train_rows = [row for row in ratings if row[2] % 5]
    users = {row[0] for row in train_rows}
    articles = {row[1] for row in train_rows}
    result = to_sorted_pandas(
        recommendations.rating_prediction_implicit(spark, data_dir)
    )
    assert sorted(result.review_id) == sorted(
        r for u, d, r, _ in ratings if r % 5 == 0 and u in users and d in articles
    )
    baseline_mse = (
        (result.rating - np.mean([row[3] for row in train_rows])) ** 2
    ).mean()
    assert (
        np.sqrt(((result.rating - result.prediction) ** 2).mean() / baseline_mse) <= 0.9
    )
    assert result.prediction.between(0, 5).all()


@pytest.mark.parametrize(
    "query",
    [
        classifiers.tree_classifiers,
        clusters.kmeans_clusters,
        regressors.generalized_linear_model,
    ],
)
def test_empty_training_data_warns_and_returns_no_rows(spark, empty_dir, query):
    with pytest.warns(UserWarning, match="too few usable training rows"):
        assert_rows_equal(query(spark, empty_dir), [])


@pytest.mark.parametrize(
    ("n_points", "slope"), [(40, 2.0), (40, 0.0), (3, 2.0), (1, 0.0)]
)
def test_constant_features_and_targets_yield_zero_coefficients(
    spark, tmp_path, n_points, slope
):
    points = [
        {"features": [float(x)] + [0.1] * 9, "target": 0.7 + slope * x}
        for x in range(n_points)
    ]
    result = to_sorted_pandas(
        regressors.generalized_linear_model(
            spark, write_tables(tmp_path, labeled_points=points)
        ),
        "term",
    )
    ridge_slope = slope and slope / (1 + 0.3 / (slope * np.arange(n_points).std()))
    intercept = 0.7 + (slope - ridge_slope) * (n_points - 1) / 2
    np.testing.assert_allclose(
        result.coefficient, [intercept, ridge_slope] + [0] * 9, atol=1e-9
    )


def test_implicit_feedback_reduces_training_error(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    pairs = [
        (user, doc)
        for user in range(60)
        for doc in range(20)
        if rng.random() < 0.3 + 0.5 * ((user + doc) % 2)
    ]
    ratings_df = create_small_dataframe(
        spark,
        [(*pair, 1 + 4 * (sum(pair) % 2)) for pair in pairs],
        "user_id long, doc_id long, rating int",
    )

    def compute_training_mse(run_name: str) -> float:
        predictions = to_sorted_pandas(
            rating_model.RatingModel.fit(
                ratings_df, str(tmp_path / run_name), rank=2
            ).predict(ratings_df)
        )
        return ((predictions.rating - predictions.prediction) ** 2).mean()

    mse_with_feedback = compute_training_mse("with")
    monkeypatch.setattr(rating_model, "_SIGNAL_SHRINKAGE", 1e18)
    assert mse_with_feedback < 0.99 * compute_training_mse("without")
