"""End-to-end search job: index the collection, rank articles for every query and report retrieval quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct, zeroifnull

from shelfwise.logs.timer import RunTimer
from shelfwise.search.analyzer import Analyzer
from shelfwise.search.evaluation import (
    validate_judgements,
    query_metrics,
    get_relevant_pairs,
    write_judgements,
)
from shelfwise.search.index import InvertedIndex, build_index, read_index, write_index
from shelfwise.search.ranking import rank_articles
from shelfwise.sources import snapshots
from shelfwise.sources.tables import read_table
from shelfwise.workspace import new_scratch_folder, store


def search_job_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the index, rank and evaluate; return one row of index sizes and mean retrieval metrics.

    The tables lengths, postings, relevance, relevance_quarantine, rankings, query_metrics and summary are
    published atomically as one version of `output`/results, so an interrupted run publishes nothing. Step
    durations are logged to `output`/timings.
    """
    output = output or new_scratch_folder(spark, "search-job")
    articles = read_table(spark, data_dir, "articles")
    queries = read_table(spark, data_dir, "search_queries")
    qrels = read_table(spark, data_dir, "qrels")
    analyzer = Analyzer.from_lexicon(read_table(spark, data_dir, "lexicon"))

    timer = RunTimer(spark, "search")
    with snapshots.new_version(spark, f"{output}/results") as version_dir:
        with timer.measure("build_index"):
            index = build_index(articles, analyzer)
        with timer.measure("store_index"):
            write_index(index, version_dir)
        with timer.measure("store_relevance"):
            judgements = write_judgements(
                validate_judgements(qrels, articles, queries), version_dir
            )
        with timer.measure("rank_queries"):
            ranking = store(
                rank_articles(read_index(spark, version_dir), queries, analyzer),
                version_dir,
                "rankings",
            )
        with timer.measure("evaluate"):
            metrics = store(
                query_metrics(ranking, get_relevant_pairs(judgements)),
                version_dir,
                "query_metrics",
            )
            summary = store(_summarize(index, metrics), version_dir, "summary")
    timer.write(f"{output}/timings")
    return summary


def _summarize(index: InvertedIndex, metrics: DataFrame) -> DataFrame:
    vocabulary_stats = index.vocabulary().agg(
        struct(
            count("*").alias("n_terms"),
            zeroifnull(F.sum("doc_freq")).alias("n_postings"),
        )
    )
    mean_metrics = metrics.agg(
        count("*").alias("judged_queries"),
        avg("precision_at_10").alias("precision_at_10"),
        avg("recall_at_10").alias("recall_at_10"),
        avg("reciprocal_rank").alias("mrr"),
    )
    index_sizes = {
        "n_articles": index.lengths.agg(count("*")).scalar(),
        "vocabulary": vocabulary_stats.scalar(),
    }
    return mean_metrics.withColumns(index_sizes).select(
        "n_articles", "vocabulary.*", *mean_metrics.columns
    )
