"""Search job steps that can run independently against a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.search.evaluation import (
    validate_judgements,
    query_metrics,
    get_relevant_pairs,
    write_judgements,
)
from shelfwise.search.ranking import Bm25, rank_articles
from shelfwise.search.tuning import (
    compare_models,
    read_tuned_model,
    write_tuning_results,
)
from shelfwise.session import repartition_to_cores
from shelfwise.sources.tables import read_table
from shelfwise.workspace import materialize, new_scratch_folder, publishing


def _read_validated_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_judgements(
        *(
            read_table(spark, data_dir, name)
            for name in ("qrels", "articles", "search_queries")
        )
    )


def search_relevance_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid relevance pairs, quarantine invalid ones, and return every pair's validation result."""
    with publishing(spark, output, "relevance") as output_dir:
        return write_judgements(_read_validated_judgements(spark, data_dir), output_dir)
