"""Full-batch gradient descent for logistic regression."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.ml.linalg import sigmoid, sum_batches


def fit_logistic_regression(
    points: DataFrame, size: int, iterations: int, learning_rate: float = 1.0
) -> np.ndarray:
    """Fit weights to (features, label) rows with 0/1 labels in `iterations` full passes, starting from zero.

    Each pass subtracts `learning_rate` times the summed gradient. There is no intercept or regularization.
    """
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    examples = points.select(
        "features", (2.0 * col("label") - 1).alias("sign")
    ).persist()
    weights = np.zeros(size)
    try:
        for _ in range(iterations):
            weights = weights - learning_rate * sum_batches(
                examples, functools.partial(_gradient, weights), (size,)
            )
    finally:
        examples.unpersist()
    return weights


def _gradient(
    weights: np.ndarray, features: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    return (-sigmoid(-signs * (features @ weights)) * signs) @ features
