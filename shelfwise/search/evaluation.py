"""Relevance judgement validation and ranking quality metrics."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, log2, row_number, when

from shelfwise.operators.skew import salted_join
from shelfwise.workspace import materialize


def validate_judgements(
    qrels: DataFrame, articles: DataFrame, queries: DataFrame
) -> DataFrame:
    """One row per distinct (doc_id, query_id): its `copies` and a `verdict`, 'ok' if it can be used."""
    known_articles = articles.select("doc_id", lit(True).alias("article_exists"))
    known_queries = queries.select("query_id", lit(True).alias("query_exists"))
    verdict = (
        when(col("doc_id").isNull() | col("query_id").isNull(), "null_id")
        .when(col("article_exists").isNull(), "unknown_article")
        .when(col("query_exists").isNull(), "unknown_query")
        .otherwise("ok")
    )
    pairs = qrels.groupBy("doc_id", "query_id").agg(count("*").alias("copies"))
    pairs = salted_join(pairs, known_articles, ["doc_id"], "left", keys_from=qrels)
    pairs = salted_join(pairs, known_queries, ["query_id"], "left", keys_from=qrels)
    return pairs.select("doc_id", "query_id", "copies", verdict.alias("verdict"))


def get_relevant_pairs(judgements: DataFrame) -> DataFrame:
    """The usable (doc_id, query_id) pairs among checked judgements."""
    return judgements.filter(col("verdict") == "ok").select("doc_id", "query_id")


def write_judgements(judgements: DataFrame, output_dir: str) -> DataFrame:
    """Write the `relevance` and `relevance_quarantine` tables and return the materialized judgements."""
    judgements = materialize(judgements, "judgements")
    get_relevant_pairs(judgements).write.parquet(f"{output_dir}/relevance")
    judgements.filter(col("verdict") != "ok").write.parquet(
        f"{output_dir}/relevance_quarantine"
    )
    return judgements


def query_metrics(
    ranking: DataFrame, relevant_pairs: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision, recall, reciprocal rank, average precision and NDCG at `k` for each judged query.

    `ranking` holds (query_id, rank, doc_id) and `relevant_pairs` holds distinct (doc_id, query_id). A judged
    query with no relevant results scores 0.
    """
    rank = col("rank")
    hits = (
        ranking.filter(rank <= k)
        .join(relevant_pairs, ["query_id", "doc_id"], "left_semi")
        .withColumn(
            "hit_no", row_number().over(Window.partitionBy("query_id").orderBy("rank"))
        )
        .groupBy("query_id")
        .agg(
            count("*").alias("hits"),
            F.max(1 / rank).alias("reciprocal_rank"),
            F.sum(col("hit_no") / rank).alias("precision_sum"),
            F.sum(1 / log2(rank + 1)).alias("gain"),
        )
    )
    max_hits = least("relevant", lit(k))
    ideal_dcg = lit(list(itertools.accumulate(1 / math.log2(i + 2) for i in range(k))))
    return (
        relevant_pairs.groupBy("query_id")
        .agg(count("*").alias("relevant"))
        .join(hits, "query_id", "left")
        .fillna(0, ["hits", "reciprocal_rank", "precision_sum", "gain"])
        .select(
            "query_id",
            "relevant",
            "hits",
            (col("hits") / k).alias(f"precision_at_{k}"),
            (col("hits") / col("relevant")).alias(f"recall_at_{k}"),
            "reciprocal_rank",
            (col("precision_sum") / max_hits).alias("average_precision"),
            (col("gain") / ideal_dcg[max_hits - 1]).alias(f"ndcg_at_{k}"),
        )
    )
