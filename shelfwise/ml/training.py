"""Training MLlib models on part of a table, trying settings, and scoring the rest."""

from __future__ import annotations

import functools
import itertools
import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import IllegalArgumentException, UnknownException
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfwise.session import clone_session, create_small_dataframe
from shelfwise.workspace import new_scratch_folder


class NothingToLearn(ValueError):
    """A model was to be fitted on too few rows."""


def require_rows(rows: DataFrame, at_least: int = 1) -> DataFrame:
    """Return `rows` if there are enough to learn from; MLlib's own errors don't name the cause."""
    if len(rows.select(lit(1)).take(at_least)) < at_least:
        raise NothingToLearn("there are too few usable training rows")
    return rows


def with_label_metadata(rows: DataFrame, label: str, n_classes: int) -> DataFrame:
    """Declare a label's classes, which spares MLlib a pass and keeps one that no training row has."""
    return rows.withMetadata(
        label, {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def empty_if_untrainable(schema: str) -> Callable:
    """Let a query warn and return no rows of its `schema` when it has nothing to learn from."""

    def decorate(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(query)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except NothingToLearn as problem:
                warnings.warn(f"{query.__name__}: {problem}", stacklevel=2)
                return create_small_dataframe(spark, [], schema)

        return run

    return decorate


def is_training_row(key: str, tenths: int = 7) -> Column:
    """Whether a row trains, by the last digit of its id. A row stays on its side as the table grows."""
    return pmod(key, lit(10)) < tenths


def as_vectors(points: DataFrame) -> DataFrame:
    """Turn `features` into MLlib's vector type."""
    return points.withColumn("features", array_to_vector(col("features")))


def materialize_training_data(rows: DataFrame) -> DataFrame:
    """Store training rows once, and read them through a session of their own.

    A fitted classifier keeps hold of its session. In Spark 4.1 it then cannot be sent to executors if
    that session has ever used an `Observation`, which the caller's may have.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "training-rows")
    rows.write.parquet(folder)
    return require_rows(clone_session(spark).read.schema(rows.schema).parquet(folder))


def split_by_hash(
    rows: DataFrame, key: str, share: float
) -> tuple[DataFrame, DataFrame]:
    """About `share` of the rows by a hash of `key`, and the rest. Neither side is empty: a lone row is on both."""
    drawn = xxhash64(key)
    lowest, highest = require_rows(rows).agg(F.min(drawn), F.max(drawn)).first()
    if lowest == highest:
        return rows, rows
    cut = min(max(int((share - 0.5) * 2**64), lowest), highest - 1)
    return rows.filter(drawn <= cut), rows.filter(drawn > cut)


def train_test_split(points: DataFrame, tenths: int = 7) -> tuple[DataFrame, DataFrame]:
    """Labelled points as MLlib vectors, split by `point_id`."""
    vectors = as_vectors(points)
    trains = is_training_row("point_id", tenths)
    return materialize_training_data(vectors.filter(trains)), vectors.filter(~trains)


def with_vector_indexer(tree: Estimator, max_values: int = 4) -> Pipeline:
    """A tree learner that takes features with few distinct values as categories instead of numbers."""
    indexer = VectorIndexer(
        maxCategories=max_values,
        inputCol="features",
        outputCol="indexed",
        handleInvalid="keep",
    )
    return Pipeline(stages=[indexer, tree.setFeaturesCol("indexed")])


def _fit_in_parallel(
    spark: SparkSession, fit: Callable[..., Model], cases: Sequence
) -> list[Model]:
    """Run fits at the same time, since an iterative one leaves the cluster idle between its passes."""
    with ThreadPoolExecutor(len(cases)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(fit), case) for case in cases
        ]
        return [future.result() for future in running]


def _try_fit_in_parallel(
    spark: SparkSession, attempt: Callable, cases: Sequence
) -> list:
    """`_side_by_side` for alternatives: one on which the solver fails gives a warning and None, unless all fail."""
    failures = []

    def guarded(case):
        try:
            return attempt(case)
        except (Py4JJavaError, IllegalArgumentException, UnknownException) as failure:
            failures.append(failure)
            return None

    results = _fit_in_parallel(spark, guarded, cases)
    if len(failures) == len(cases):
        raise failures[0]
    if failures:
        warnings.warn(
            f"{len(failures)} of {len(cases)} fits failed: {str(failures[0])[:300]}",
            stacklevel=3,
        )
    return results


def fit_and_save(
    tasks: Mapping[str, tuple[Estimator, DataFrame]], folder: str
) -> dict[str, Model]:
    """Fit each named estimator on its rows and save it as `folder`/models/NAME."""

    def fit(name: str) -> Model:
        estimator, rows = tasks[name]
        model = estimator.fit(rows)
        model.save(f"{folder}/models/{name}")
        return model

    _, any_rows = next(iter(tasks.values()))
    return dict(
        zip(
            tasks,
            _fit_in_parallel(any_rows.sparkSession, fit, list(tasks)),
            strict=True,
        )
    )


def fit_with_restarts(
    estimator: Estimator,
    rows: DataFrame,
    cost: Callable[[Model], float],
    seed: int,
    starts: int = 3,
) -> Model:
    """Fit from several seeds and keep the model of least `cost`, since one start can end in a poor optimum."""

    def fit(start: int) -> Model:
        return estimator.fit(rows, {estimator.seed: seed + start})

    return min(
        filter(None, _try_fit_in_parallel(rows.sparkSession, fit, range(starts))),
        key=cost,
    )


def union_by_model(
    models: Mapping[str, Model], score: Callable[[Model], DataFrame]
) -> DataFrame:
    """The rows that `score` gives for each model, under a leading column with the `model`'s name."""
    scored = [
        score(model).select(lit(name).alias("model"), "*")
        for name, model in models.items()
    ]
    return functools.reduce(DataFrame.union, scored)


@dataclass(frozen=True)
class ParamGrid:
    """The values to try for some parameters of an estimator, in every combination."""

    options: Mapping[Param, Sequence]

    def settings(self) -> list[dict[Param, object]]:
        return [
            dict(zip(self.options, values, strict=True))
            for values in itertools.product(*self.options.values())
        ]

    def search(
        self,
        estimator: Estimator,
        evaluator: Evaluator,
        splits: Sequence[tuple[DataFrame, DataFrame]],
    ) -> tuple[dict[Param, object], list[float]]:
        """The best combination, and each one's mean score over (fit, validate) splits; NaN if it can't be fitted."""

        def score(setting: dict[Param, object]) -> float:
            return fmean(
                evaluator.evaluate(estimator.fit(seen, setting).transform(unseen))
                for seen, unseen in splits
            )

        settings = self.settings()
        scores = _try_fit_in_parallel(splits[0][0].sparkSession, score, settings)
        pick = max if evaluator.isLargerBetter() else min
        best = pick(
            (at for at, value in enumerate(scores) if value is not None),
            key=scores.__getitem__,
        )
        return settings[best], [
            math.nan if value is None else value for value in scores
        ]

    def report(
        self, spark: SparkSession, scores: Sequence[float], schema: str
    ) -> DataFrame:
        """One row per combination: its values, followed by its score."""
        rows = [
            (*setting.values(), score)
            for setting, score in zip(self.settings(), scores, strict=True)
        ]
        return create_small_dataframe(spark, rows, schema)
