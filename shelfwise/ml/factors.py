"""Matrix factorization of (user_id, doc_id, rating) rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.ml.training import require_rows
from shelfwise.operators.ordered import row_number, scan
from shelfwise.operators.skew import HotKeys
from shelfwise.session import estimate_num_partitions
from shelfwise.workspace import materialize


@dataclass(frozen=True)
class SaltedRatingJoins:
    """Joins ratings to per-user and per-article tables, salting hot keys to reduce skew."""

    users: HotKeys
    articles: HotKeys

    @classmethod
    def of(cls, ratings: DataFrame) -> SaltedRatingJoins:
        return cls(
            HotKeys.find(ratings, ["user_id"]), HotKeys.find(ratings, ["doc_id"])
        )

    def attach(
        self,
        df: DataFrame,
        users: DataFrame | None = None,
        articles: DataFrame | None = None,
    ) -> DataFrame:
        """Inner join `df` to each of the given tables."""
        if users is not None:
            df = self.users.join(df, users, ["user_id"])
        return df if articles is None else self.articles.join(df, articles, ["doc_id"])


def factorize(
    ratings: DataFrame,
    joins: SaltedRatingJoins,
    rank: int,
    penalty: float,
    iterations: int = 10,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Fit an alternating least squares (ALS) model and return (user_id, factors) and (doc_id, factors).

    MLlib only accepts 32-bit ids, so user and article ids are first mapped to integer indices.
    """
    user_index = _index_ids(ratings, "user_id", "user")
    article_index = _index_ids(ratings, "doc_id", "item")
    indexed_ratings = require_rows(
        materialize(joins.attach(ratings, user_index, article_index), "ratings")
    )
    n_blocks = estimate_num_partitions(indexed_ratings)
    als = ALS(
        rank=rank,
        regParam=penalty,
        maxIter=iterations,
        seed=seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    )
    model = als.fit(indexed_ratings)

    def restore_ids(factors: DataFrame, id_index: DataFrame) -> DataFrame:
        id_col, index_col = id_index.columns
        joined = id_index.join(factors.withColumnRenamed("id", index_col), index_col)
        return materialize(
            joined.select(
                id_col, col("features").cast("array<double>").alias("factors")
            ),
            "factors",
        )

    return restore_ids(model.userFactors, user_index), restore_ids(
        model.itemFactors, article_index
    )


def _index_ids(ratings: DataFrame, id_col: str, index_col: str) -> DataFrame:
    indexed = scan(
        materialize(ratings.select(id_col).distinct(), "ids"),
        [],
        [id_col],
        place=row_number(),
    )
    return materialize(
        indexed.select(id_col, col("place").cast("int").alias(index_col)), "id-numbers"
    )
