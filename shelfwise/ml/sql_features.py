"""Pipeline models that embed their feature engineering as SQL, so they can score raw rows wherever they are loaded.

The SQL statement refers to its input as __THIS__. The saved model contains only built-in MLlib stages, so any Spark
application can load it with `PipelineModel.load`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwise.functions.numeric import is_finite
from shelfwise.sources import snapshots
from shelfwise.workspace import Scratch


def fit_with_features(
    df: DataFrame,
    statement: str,
    input_cols: Sequence[str],
    label_col: str,
    trains: Column | str = "true",
    learner: Predictor | None = None,
) -> PipelineModel:
    """Fit a pipeline that applies `statement` and adds a `prediction` of `label_col` from the resulting `input_cols`.

    Training uses the transformed rows that match the `trains` filter and have finite inputs and a finite label.
    `learner` defaults to ordinary least squares with an intercept. The prediction is null for rows with a null or
    non-finite input, and for all rows if the training set was empty. Scoring does not require the label column
    unless the statement references it.
    """
    if not input_cols:
        raise ValueError("name at least one input")
    input_exprs = {
        f"_input_{i}": f"CAST(`{name}` AS double)" for i, name in enumerate(input_cols)
    }
    all_finite = " AND ".join(
        f"abs({expr}) < double('Infinity')" for expr in input_exprs.values()
    )
    # MLlib rejects missing values, so zero-fill incomplete rows for scoring and set their predictions to null after.
    filled_inputs = ", ".join(
        f"if({all_finite}, {expr}, 0) AS {name}" for name, expr in input_exprs.items()
    )
    feature_stages = [
        SQLTransformer(statement=statement),
        SQLTransformer(statement=f"SELECT *, {filled_inputs} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="_vector"),
    ]
    features_df = PipelineModel(feature_stages).transform(df)
    label = col(label_col).cast("double")
    if "prediction" in map(str.lower, features_df.columns):
        raise ValueError("the statement must not return a column named prediction")
    with Scratch(df.sparkSession, "examples") as scratch:
        valid_df = features_df.filter(trains).filter(
            F.expr(all_finite) & is_finite(label)
        )
        train_df = scratch.store(valid_df.select("_vector", label.alias("_label")))
        if train_df.isEmpty():
            null_predictor = SQLTransformer(
                statement="SELECT *, CAST(NULL AS double) AS prediction FROM __THIS__"
            )
            return PipelineModel([feature_stages[0], null_predictor])
        learner = (learner or LinearRegression(solver="normal", tol=1e-12)).copy()
        model = (
            learner.setFeaturesCol("_vector")
            .setLabelCol("_label")
            .setPredictionCol("_estimate")
            .fit(train_df)
        )
        temp_cols = [*input_exprs, *model.transform(train_df).drop("_label").columns]
    output_sql = f"SELECT * EXCEPT ({', '.join(temp_cols)}), if({all_finite}, _estimate, NULL) AS prediction FROM __THIS__"
    return PipelineModel([*feature_stages, model, SQLTransformer(statement=output_sql)])


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, including its SQL, to the `model` folder of a new snapshot version at `path`."""
    with snapshots.new_version(spark, path) as folder:
        model.save(f"{folder}/model")


def score_table(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Score a Parquet table with the model at `model_path`, then publish the result to `output_path` and return it."""
    model = PipelineModel.load(f"{snapshots.current_version(spark, model_path)}/model")
    return snapshots.publish(
        model.transform(spark.read.parquet(input_path)), output_path
    )
