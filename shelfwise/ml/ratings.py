"""Rating prediction with biases, latent factors and implicit feedback, based on SVD++ (Koren, 2008).

    rating = mean + user bias + article bias + article factors . (user factors + implicit feedback)

The implicit feedback term is the sum of the implicit factors (`signal`) of the articles a user rated, divided by
the square root of their count. Components are fitted sequentially, each on the residuals of the previous ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    zip_with,
)

from shelfwise.functions.arrays import dot
from shelfwise.ml.factors import SaltedRatingJoins, factorize
from shelfwise.workspace import materialize, store

_BIAS_PASSES = 3
# Pseudo-counts: shrink estimates as if each user or article had this many extra ratings with zero residual.
_BIAS_SHRINKAGE = 2.0
_SIGNAL_SHRINKAGE = 25.0
_FACTOR_PENALTY = 0.3


@dataclass(frozen=True)
class RatingModel:
    """Fitted parameters: `users` (user_id, baseline, taste) and `articles` (doc_id, article_bias, factors, signal).

    `baseline` is the global mean plus the user bias; `taste` is the user factors plus the implicit feedback term.
    """

    users: DataFrame
    articles: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, folder: str, rank: int = 10) -> RatingModel:
        """Fit the model on one (user_id, doc_id, rating) row per user-article pair and save it to `folder`."""
        joins = SaltedRatingJoins.of(ratings)
        users, articles = _fit_biases(ratings, joins)
        residual = col("rating") - col("baseline") - col("article_bias")
        with_biases = joins.attach(ratings, users, articles)
        residuals = materialize(
            with_biases.select("user_id", "doc_id", residual.alias("rating")),
            "residuals",
        )
        user_factors, article_factors = factorize(
            residuals, joins, rank, _FACTOR_PENALTY, iterations=5
        )
        user_factors = user_factors.withColumnRenamed("factors", "own")
        implicit_factors = _fit_signals(
            joins.attach(residuals, user_factors, article_factors), joins, rank
        )
        feedback = (
            joins.attach(residuals, articles=implicit_factors)
            .groupBy("user_id")
            .agg(_vector_sum("signal", rank, divisor=sqrt(count("*"))).alias("implied"))
        )
        user_vector = zip_with("own", "implied", lambda x, y: x + y).alias("taste")
        users = (
            users.join(user_factors, "user_id")
            .join(feedback, "user_id")
            .select("user_id", "baseline", user_vector)
        )
        articles = articles.join(article_factors, "doc_id").join(
            implicit_factors, "doc_id"
        )
        return cls(store(users, folder, "users"), store(articles, folder, "articles"))

    def predict(
        self, pairs: DataFrame, lowest: float = 1, highest: float = 5
    ) -> DataFrame:
        """Add a `prediction` clipped to the rating scale, dropping rows with a cold-start user or article."""
        raw_prediction = col("baseline") + col("article_bias") + dot("taste", "factors")
        prediction = least(greatest(raw_prediction, lit(lowest)), lit(highest))
        matched_pairs = SaltedRatingJoins.of(pairs).attach(
            pairs, self.users, self.articles
        )
        return matched_pairs.select(*pairs.columns, prediction.alias("prediction"))


def _fit_biases(
    ratings: DataFrame, joins: SaltedRatingJoins
) -> tuple[DataFrame, DataFrame]:
    mean = ratings.agg(avg("rating")).first()[0]

    def regularized_mean(value: Column) -> Column:
        return F.sum(value) / (count("*") + _BIAS_SHRINKAGE)

    with_baseline = ratings.withColumn("baseline", lit(mean))
    for _ in range(_BIAS_PASSES):
        article_bias = regularized_mean(col("rating") - col("baseline"))
        articles = with_baseline.groupBy("doc_id").agg(
            article_bias.alias("article_bias")
        )
        user_bias = regularized_mean(col("rating") - mean - col("article_bias"))
        users = (
            joins.attach(ratings, articles=articles)
            .groupBy("user_id")
            .agg((user_bias + mean).alias("baseline"))
        )
        users = materialize(users, "user-biases")
        with_baseline = joins.attach(ratings, users)
    return users, materialize(articles, "article-biases")


def _fit_signals(fitted: DataFrame, joins: SaltedRatingJoins, rank: int) -> DataFrame:
    """Fit each article's implicit factors to the factorisation residuals with one damped Newton step from zero."""
    residuals = fitted.withColumn("error", col("rating") - dot("own", "factors"))
    user_gradients = residuals.groupBy("user_id").agg(
        _vector_sum(
            "factors", rank, weight=col("error"), divisor=sqrt(count("*"))
        ).alias("pull"),
        # All of a user's articles are updated simultaneously, so each uses the user's total curvature.
        F.sum(dot("factors", "factors")).alias("curvature"),
    )
    implicit_factors = _vector_sum(
        "pull", rank, divisor=F.sum("curvature") + _SIGNAL_SHRINKAGE
    ).alias("signal")
    with_gradients = joins.attach(fitted.select("user_id", "doc_id"), user_gradients)
    return materialize(
        with_gradients.groupBy("doc_id").agg(implicit_factors), "signals"
    )


def _vector_sum(
    vector_col: str, size: int, divisor: Column, weight: Column | float = 1.0
) -> Column:
    return array(*(F.sum(col(vector_col)[i] * weight) / divisor for i in range(size)))
