"""Tune BM25 parameters on half of the judged queries and evaluate them on the held-out half."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, explode, lit, pmod, sequence, struct, when

from shelfwise.search.analyzer import Analyzer
from shelfwise.search.evaluation import query_metrics
from shelfwise.search.index import InvertedIndex
from shelfwise.search.ranking import (
    Bm25,
    rank_top_k_per_model,
    extract_query_terms,
    get_postings,
)
from shelfwise.session import create_small_dataframe
from shelfwise.sources import filesystem, snapshots
from shelfwise.workspace import materialize, store

QUALITY_SCHEMA = "setting int, k1 double, b double, tuning_ndcg double, held_out_ndcg double, chosen boolean"
# NDCG scores are rounded before comparison so that floating-point summation order cannot break a tie.
QUALITY_DECIMALS = 9


def compare_models(
    index: InvertedIndex,
    queries: DataFrame,
    qrels: DataFrame,
    analyzer: Analyzer,
    models: Sequence[Bm25],
) -> DataFrame:
    """Return one `QUALITY_SCHEMA` row per model, numbered from 1, with its mean NDCG@10 on each query split.

    Judged queries with an even id form the tuning set; the rest are held out. The first model with the best tuning
    NDCG is marked `chosen`, or none if the tuning set is empty. All models are ranked in a single job, so the index
    is read and shuffled only once.
    """
    if not models:
        raise ValueError("give at least one model")
    qrels = materialize(qrels, "relevant")
    collection_stats = index.statistics()
    terms = extract_query_terms(
        queries.join(qrels.select("query_id").distinct(), "query_id"), analyzer
    )

    def add_model_to_query_id(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "query_id", struct("model", col("query_id").alias("id"))
        ).drop("model")

    def mean_ndcg(parity: int) -> Column:
        return avg(when(pmod("query_id.id", lit(2)) == parity, col("ndcg_at_10")))

    ranking = rank_top_k_per_model(
        get_postings(index, terms), terms, collection_stats, 10, models
    )
    model_qrels = qrels.withColumn(
        "model", explode(sequence(lit(0), lit(len(models) - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the replicated qrels.
    metrics = query_metrics(
        add_model_to_query_id(ranking),
        add_model_to_query_id(model_qrels).hint("merge"),
        k=10,
    )
    means = {
        i: scores
        for i, *scores in metrics.groupBy("query_id.model")
        .agg(mean_ndcg(0), mean_ndcg(1))
        .collect()
    }

    candidates = [
        i for i, (tuning_ndcg, _) in sorted(means.items()) if tuning_ndcg is not None
    ]
    best_idx = max(
        candidates, key=lambda i: round(means[i][0], QUALITY_DECIMALS), default=None
    )
    rows = [
        (i + 1, model.k1, model.b, *means.get(i, (None, None)), i == best_idx)
        for i, model in enumerate(models)
    ]
    return create_small_dataframe(queries.sparkSession, rows, QUALITY_SCHEMA)


def write_tuning_results(results: DataFrame, folder: str) -> DataFrame:
    """Write and return the `qualities` table, saving the chosen or default BM25 parameters to constants.json."""
    best_row = results.filter("chosen").first()
    model = Bm25(best_row.k1, best_row.b) if best_row else Bm25()
    filesystem.write_text(
        results.sparkSession, f"{folder}/constants.json", json.dumps(asdict(model))
    )
    return store(results, folder, "qualities")


def read_tuned_model(spark: SparkSession, location: str | None) -> Bm25:
    """Load the latest tuned model published at `location`, or the default model if `location` is None."""
    if location is None:
        return Bm25()
    version = snapshots.current_version(spark, location)
    return Bm25(**json.loads(filesystem.read_text(spark, f"{version}/constants.json")))
