"""Regression queries on the labelled points."""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException, UnsupportedOperationException
from pyspark.ml import Pipeline, regression
from pyspark.ml.classification import FMClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, sqrt

from shelfwise.functions.numeric import is_finite, is_positive
from shelfwise.ml.isotonic import predict_isotonic, fit_isotonic
from shelfwise.ml.preprocessing import zero_constant_features
from shelfwise.ml.sql_features import fit_with_features, publish_model, score_table
from shelfwise.ml.training import (
    ParamGrid,
    as_vectors,
    empty_if_untrainable,
    fit_and_save,
    materialize_training_data,
    is_training_row,
    split_by_hash,
    union_by_model,
    train_test_split,
    with_vector_indexer,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources.tables import N_FEATURES, read_complete_points, read_table
from shelfwise.workspace import materialize, new_scratch_folder, publishing, store

INTERACTION_FEATURES = f"""
SELECT *, v1 + v2 AS v3, v1 * v2 AS v4
FROM (
    SELECT *,
        size(features) = {N_FEATURES} AND forall(features, x -> abs(x) < double('Infinity')) AS usable,
        if(usable, features[3], NULL) AS v1,
        if(usable, features[4], NULL) AS v2
    FROM __THIS__
)
"""


def _read_regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_complete_points(spark, data_dir)
        .filter(is_finite("target"))
        .select("point_id", "features", "target")
    )


@empty_if_untrainable("model string, point_id bigint, target double, prediction double")
def tree_regressors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test targets with a decision tree, a random forest and gradient-boosted trees, and save each RMSE."""
    train, test = train_test_split(_read_regression_points(spark, data_dir))
    params = {"labelCol": "target", "minInstancesPerNode": 5, "seed": 1}
    estimators = {
        "tree": regression.DecisionTreeRegressor(maxDepth=8, **params),
        "forest": regression.RandomForestRegressor(
            numTrees=10, maxDepth=8, featureSubsetStrategy="0.7", **params
        ),
        "boosted": regression.GBTRegressor(
            maxIter=10, maxDepth=4, stepSize=0.5, **params
        ),
    }
    with publishing(spark, output, "tree-regressors") as folder:
        models = fit_and_save(
            {
                name: (with_vector_indexer(est), train)
                for name, est in estimators.items()
            },
            folder,
        )
        scored = union_by_model(
            models,
            lambda model: model.transform(test).select(
                "point_id", "target", "prediction"
            ),
        )
        predictions = store(scored, folder, "predictions")
        rmse = sqrt(avg((col("prediction") - col("target")) ** 2)).alias("test_rmse")
        store(predictions.groupBy("model").agg(rmse), folder, "test_errors")
    return predictions


@empty_if_untrainable("model string, point_id bigint, actual double, prediction double")
def factorization_machines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test labels and targets with factorisation machines on features min-max scaled to [0, 1]."""
    points = read_complete_points(spark, data_dir)
    params = {
        "featuresCol": "scaled",
        "labelCol": "actual",
        "factorSize": 4,
        "maxIter": 60,
        "seed": 1,
    }
    model_specs = {
        "classifier": (
            FMClassifier(stepSize=0.3, **params),
            col("label").isin(0, 1),
            "label",
        ),
        "regressor": (
            regression.FMRegressor(stepSize=0.5, **params),
            is_finite("target"),
            "target",
        ),
    }
    training_tasks, test_sets = {}, {}
    for name, (estimator, is_valid, label) in model_specs.items():
        examples = points.filter(is_valid).select(
            "point_id", "features", col(label).cast("double").alias("actual")
        )
        train, test_sets[name] = train_test_split(examples)
        training_tasks[name] = (
            Pipeline(
                stages=[
                    MinMaxScaler(inputCol="features", outputCol="scaled"),
                    estimator,
                ]
            ),
            train,
        )
    with publishing(spark, output, "factorization-machines") as folder:
        models = fit_and_save(training_tasks, folder)
    classifier_predictions, regressor_predictions = (
        model.transform(test_sets[name]).select(
            lit(name).alias("model"), "point_id", "actual", "prediction"
        )
        for name, model in models.items()
    )
    return classifier_predictions.union(regressor_predictions)


@empty_if_untrainable(
    "point_id bigint, target double, prediction double, penalty double, has_intercept boolean, l1_share double"
)
def linear_regression_tuned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search twelve elastic-net configurations on a validation split and predict test targets with the best."""
    train, test = train_test_split(_read_regression_points(spark, data_dir), tenths=9)
    lr = regression.LinearRegression(labelCol="target")
    grid = ParamGrid(
        {
            lr.regParam: [0.1, 0.01],
            lr.fitIntercept: [False, True],
            lr.elasticNetParam: [0.0, 0.5, 1.0],
        }
    )
    evaluator = RegressionEvaluator(labelCol="target", metricName="mse")
    best_params, mse_scores = grid.search(
        lr, evaluator, [split_by_hash(train, "point_id", 0.8)]
    )
    best_model = lr.fit(train, best_params)
    with publishing(spark, output, "tuned-regression") as folder:
        schema = "penalty double, has_intercept boolean, l1_share double, mse double"
        store(grid.report(spark, mse_scores, schema), folder, "settings")
        best_model.save(f"{folder}/model")
    return best_model.transform(test).select(
        "point_id",
        "target",
        "prediction",
        lit(best_model.getRegParam()).alias("penalty"),
        lit(best_model.getFitIntercept()).alias("has_intercept"),
        lit(best_model.getElasticNetParam()).alias("l1_share"),
    )


@empty_if_untrainable(
    "term int, coefficient double, deviance double, null_deviance double"
)
def generalized_linear_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    family: str = "gaussian",
    link: str = "identity",
    penalty: float = 0.3,
) -> DataFrame:
    """Fit an L2-regularised GLM and return its coefficients and deviance; term 0 is the intercept.

    The saved report also includes each term's standard error, t-value and p-value, and the model's AIC.
    """
    estimator = regression.GeneralizedLinearRegression(
        labelCol="target", family=family, link=link, regParam=penalty
    )
    model = estimator.fit(
        materialize_training_data(
            as_vectors(zero_constant_features(_read_regression_points(spark, data_dir)))
        )
    )
    summary = model.summary
    # MLlib lists the intercept last.
    terms = [*range(1, model.numFeatures + 1), 0]
    coefficients = [*model.coefficients, model.intercept]
    term_stats = create_small_dataframe(
        spark,
        zip(terms, coefficients, *_significance(summary, len(terms)), strict=True),
        "term int, coefficient double, standard_error double, t_value double, p_value double",
    )
    model_stats = {
        "deviance": summary.deviance,
        "null_deviance": summary.nullDeviance,
        "aic": summary.aic,
    }
    report = term_stats.withColumns(
        {name: lit(value) for name, value in model_stats.items()}
    )
    with publishing(spark, output, "linear-model") as folder:
        model.save(f"{folder}/model")
        return store(report, folder, "report").select(
            "term", "coefficient", "deviance", "null_deviance"
        )


def _significance(
    summary: regression.GeneralizedLinearRegressionTrainingSummary, n_terms: int
) -> list[list]:
    """Return standard errors, t-values and p-values, or nulls if undefined due to too few rows or collinearity."""
    try:
        return [summary.coefficientStandardErrors, summary.tValues, summary.pValues]
    except (IllegalArgumentException, UnsupportedOperationException):
        return [[None] * n_terms] * 3


@empty_if_untrainable(
    "point_id bigint, prediction double, q30 double, q60 double, scale double"
)
def survival_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a Weibull AFT model to censored durations and predict each point's characteristic life and two quantiles."""
    points = read_complete_points(spark, data_dir).filter(
        is_positive("duration") & col("observed").isNotNull()
    )
    survival_df = as_vectors(points).select(
        "point_id", "features", "duration", col("observed").cast("double")
    )
    model = regression.AFTSurvivalRegression(
        labelCol="duration",
        censorCol="observed",
        quantileProbabilities=[0.3, 0.6],
        quantilesCol="quantiles",
    ).fit(materialize_training_data(survival_df))
    with publishing(spark, output, "survival-model") as folder:
        model.save(f"{folder}/model")
    quantiles = vector_to_array(col("quantiles"))
    return model.transform(survival_df).select(
        "point_id",
        "prediction",
        quantiles[0].alias("q30"),
        quantiles[1].alias("q60"),
        lit(model.scale).alias("scale"),
    )


def isotonic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an isotonic regression of the target on the fourth feature and predict at each distinct feature value."""
    points = read_table(spark, data_dir, "labeled_points").withColumn(
        "x", get("features", 3)
    )
    grouped = points.filter(is_finite("x") & is_finite("target")).groupBy("x")
    totals = materialize(
        grouped.agg(count("*").alias("n"), F.sum("target").alias("total")), "totals"
    )
    with publishing(spark, output, "isotonic") as folder:
        steps = store(fit_isotonic(totals), folder, "steps")
    return predict_isotonic(totals.select("x", "n"), steps)


def sql_feature_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a SQL feature transform and a least-squares fit as one model, then reload it to score the raw points."""
    output = output or new_scratch_folder(spark, "sql-model")
    is_train = is_training_row("point_id")
    points = read_table(spark, data_dir, "labeled_points")
    model = fit_with_features(
        points, INTERACTION_FEATURES, ["v1", "v3", "v4"], "target", is_train
    )
    publish_model(spark, model, f"{output}/model")
    scored = score_table(
        spark,
        f"{output}/model",
        f"{data_dir}/labeled_points.parquet",
        f"{output}/scored",
    )
    used_in_training = (
        is_train & is_finite("target") & is_finite("v3") & is_finite("v4")
    )
    return scored.select(
        "point_id", used_in_training.alias("trained"), "v3", "v4", "prediction"
    )
