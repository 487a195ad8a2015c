"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing, sharding.

Each stage consumes the full output of the previous one. All stages but the last preserve their input columns, and
empty input produces empty output. See `shelfwise.llm` for how the operators handle edge-case rows.

    spark-submit corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import kneser_ney
from shelfwise.llm.decontamination import drop_leaks
from shelfwise.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from shelfwise.llm.near_copies import drop_near_duplicates
from shelfwise.llm.perplexity import drop_high_perplexity, trusted_documents
from shelfwise.llm.queries import N_SHARDS
from shelfwise.llm.sharding import assign_shards, write_shards
from shelfwise.llm.tables import read_corpus_table
from shelfwise.session import build_session
from shelfwise.workspace import LoopState, job_scope, publishing


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on the trusted documents."""
    with kneser_ney.train(
        trusted_documents(docs, read_corpus_table(spark, sf_dir, "labels"))
    ) as model:
        return drop_high_perplexity(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights that cycle through 1, 2, 3 (null source last)."""
    return mix_sources(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns to every row, including duplicates."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = LoopState(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = state.save(stage(spark, docs, sf_dir))
    return docs


def publish_shards(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Run the pipeline, publish its shards as the next version of `output_dir`, and return their path."""
    with job_scope(spark), publishing(spark, output_dir, "shards") as version_dir:
        write_shards(run(spark, sf_dir), f"{version_dir}/shards")
    return f"{version_dir}/shards"


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output")
    options = parser.parse_args()
    print(
        publish_shards(build_session("corpus-pipeline"), options.tables, options.output)
    )
