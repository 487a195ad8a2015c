"""Classification jobs that use a 70/30 train/test split of the labelled points."""

from __future__ import annotations

from pyspark.ml import Model, Pipeline, classification
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from shelfwise.ml.descent import fit_logistic_regression
from shelfwise.ml.metrics import class_report
from shelfwise.ml.training import (
    empty_if_untrainable,
    fit_and_save,
    union_by_model,
    train_test_split,
    with_vector_indexer,
    with_label_metadata,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources.tables import N_FEATURES, read_complete_points
from shelfwise.workspace import publishing, store

_N_CLASSES = 3


def _read_labelled_points(
    spark: SparkSession, data_dir: str, label_col: str, n_classes: int
) -> DataFrame:
    points = read_complete_points(spark, data_dir).filter(
        col(label_col).between(0, n_classes - 1)
    )
    return with_label_metadata(
        points.select("point_id", "features", label_col), label_col, n_classes
    )


def _predict(model: Model, points: DataFrame, label_col: str) -> DataFrame:
    return model.transform(points).select(
        "point_id", label_col, col("prediction").cast("int")
    )


def logistic_gradient_descent(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Return logistic regression weights after `iterations` steps of batch gradient descent on all labelled points."""
    weights = fit_logistic_regression(
        _read_labelled_points(spark, data_dir, "label", 2), N_FEATURES, iterations
    )
    return create_small_dataframe(
        spark, enumerate(weights.tolist(), start=1), "feature int, weight double"
    )


@empty_if_untrainable(
    "model string, point_id bigint, label int, margin double, prediction int"
)
def linear_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an elastic-net logistic regression and a linear SVM, and return their test margins and predictions."""
    train, test = train_test_split(_read_labelled_points(spark, data_dir, "label", 2))
    tasks = {
        "logistic": (
            classification.LogisticRegression(regParam=0.3, elasticNetParam=0.8),
            train,
        ),
        "svm": (classification.LinearSVC(regParam=0.1, maxIter=30), train),
    }
    with publishing(spark, output, "linear-classifiers") as output_dir:
        models = fit_and_save(tasks, output_dir)
        history = enumerate(models["logistic"].summary.objectiveHistory)
        store(
            create_small_dataframe(spark, history, "iteration int, objective double"),
            output_dir,
            "logistic_objective",
        )

    def score(model: Model) -> DataFrame:
        margin = vector_to_array(col("rawPrediction"))[1]
        prediction = (margin > 0).cast("int").alias("prediction")
        return model.transform(test).select(
            "point_id", "label", margin.alias("margin"), prediction
        )

    return union_by_model(models, score)


@empty_if_untrainable("model string, point_id bigint, class_label int, prediction int")
def multiclass_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train softmax regression, one-vs-rest and multilayer perceptron models, and return their test predictions."""
    label_col = "class_label"
    train, test = train_test_split(
        _read_labelled_points(spark, data_dir, label_col, _N_CLASSES)
    )
    mlp = classification.MultilayerPerceptronClassifier(
        featuresCol="scaled",
        labelCol=label_col,
        layers=[N_FEATURES, 5, 4, _N_CLASSES],
        maxIter=40,
        seed=1,
    )
    estimators = {
        "multinomial": classification.LogisticRegression(
            labelCol=label_col, family="multinomial", regParam=0.3, elasticNetParam=0.8
        ),
        "one_vs_rest": classification.OneVsRest(
            labelCol=label_col,
            classifier=classification.LogisticRegression(maxIter=20),
            parallelism=_N_CLASSES,
        ),
        "perceptron": Pipeline(
            stages=[
                StandardScaler(withMean=True, inputCol="features", outputCol="scaled"),
                mlp,
            ]
        ),
    }

    def build_training_report(model: Model) -> DataFrame:
        return class_report(
            _predict(model, train, label_col), label_col, "prediction", _N_CLASSES
        )

    with publishing(spark, output, "multiclass-classifiers") as output_dir:
        models = fit_and_save(
            {name: (estimator, train) for name, estimator in estimators.items()},
            output_dir,
        )
        store(
            union_by_model(models, build_training_report), output_dir, "training_report"
        )
    return union_by_model(models, lambda model: _predict(model, test, label_col))


@empty_if_untrainable("model string, point_id bigint, label int, prediction int")
def tree_classifiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train decision tree, random forest and GBT models, save their test errors and return their test predictions."""
    train, test = train_test_split(_read_labelled_points(spark, data_dir, "label", 2))
    estimators = {
        "tree": classification.DecisionTreeClassifier(
            maxDepth=6, minInstancesPerNode=5, seed=1
        ),
        "forest": classification.RandomForestClassifier(
            numTrees=10, maxDepth=7, minInstancesPerNode=3, seed=1
        ),
        "boosted": classification.GBTClassifier(
            maxIter=10, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=1
        ),
    }
    with publishing(spark, output, "tree-classifiers") as output_dir:
        models = fit_and_save(
            {
                name: (with_vector_indexer(est), train)
                for name, est in estimators.items()
            },
            output_dir,
        )
        predictions = store(
            union_by_model(models, lambda model: _predict(model, test, "label")),
            output_dir,
            "predictions",
        )
        error_rate = avg((col("prediction") != col("label")).cast("int")).alias(
            "test_error"
        )
        store(predictions.groupBy("model").agg(error_rate), output_dir, "test_errors")
    return predictions
