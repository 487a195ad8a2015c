"""Recommendations and rating predictions from the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfwise.functions.arrays import dot
from shelfwise.ml.cosine import top_k_similar_articles
from shelfwise.ml.factors import SaltedRatingJoins, factorize
from shelfwise.ml.inner_product import top_k_inner_product
from shelfwise.ml.ratings import RatingModel
from shelfwise.ml.training import empty_if_untrainable
from shelfwise.operators.topk import latest_per_key
from shelfwise.sources.tables import read_table
from shelfwise.workspace import materialize, publishing, store

_RATING_KEYS = ["user_id", "doc_id"]


def _read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each user-article pair."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", *_RATING_KEYS, "rating"
    )
    valid_reviews = reviews.dropna().filter(col("rating").between(1, 5))
    return materialize(
        latest_per_key(valid_reviews, _RATING_KEYS, ["review_id"]).select(
            *reviews.columns
        ),
        "ratings",
    )


@empty_if_untrainable(
    "user_id bigint, doc_id bigint, rating int, score double, rank int"
)
def article_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Score every rated user-article pair and rank the top `k` articles for each user.

    Also saves the latent factors and the top `k` users for each article.
    """
    ratings = _read_latest_ratings(spark, data_dir).drop("review_id")
    joins = SaltedRatingJoins.of(ratings)
    users, articles = factorize(ratings, joins, rank=10, penalty=0.01, iterations=5)
    with publishing(spark, output, "recommendations") as folder:
        store(users, folder, "user_factors")
        store(articles, folder, "article_factors")
        store(
            top_k_inner_product(articles, users, k).best, folder, "readers_per_article"
        )
        recommendations = store(
            top_k_inner_product(users, articles, k).best, folder, "articles_per_reader"
        )
    scored = joins.attach(ratings, users.toDF("user_id", "taste"), articles).withColumn(
        "fit", dot("taste", "factors")
    )
    pairs = scored.join(recommendations, _RATING_KEYS, "full")
    return pairs.select(
        *_RATING_KEYS, "rating", coalesce("score", "fit").alias("score"), "rank"
    )


@empty_if_untrainable(
    "review_id bigint, user_id bigint, doc_id bigint, rating int, prediction double"
)
def rating_prediction_implicit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a 20% holdout of the ratings with a model that uses each user's rated articles as implicit feedback."""
    ratings = _read_latest_ratings(spark, data_dir)
    is_test = col("review_id") % 5 == 0
    with publishing(spark, output, "rating-model") as folder:
        model = RatingModel.fit(ratings.filter(~is_test).drop("review_id"), folder)
    return model.predict(ratings.filter(is_test))


def co_rated_articles(
    spark: SparkSession, data_dir: str, k: int = 10, min_cosine: float = 0.1
) -> DataFrame:
    """Return each article's top `k` neighbours with a rating-vector cosine similarity of at least `min_cosine`."""
    return top_k_similar_articles(
        _read_latest_ratings(spark, data_dir).drop("review_id"), k, min_cosine
    )
