"""Full-table queries that run each corpus operator with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from shelfwise.llm import kneser_ney
from shelfwise.llm.alignment import (
    align_tokens,
    count_links,
    format_alignment,
    score_links,
)
from shelfwise.llm.decontamination import flag_leaks
from shelfwise.llm.line_templates import drop_template_lines
from shelfwise.llm.main_text import (
    load_labelled_pages,
    extract_main_text,
    train_block_tree,
)
from shelfwise.llm.minhash import group_by_minhash
from shelfwise.llm.mixing import count_copies, assign_cyclic_weights, plan_mix
from shelfwise.llm.near_copies import find_near_duplicate_groups
from shelfwise.llm.perplexity import classify_quality, trusted_documents
from shelfwise.llm.personal_data import RECOGNIZERS, find_personal_data
from shelfwise.llm.quality_rules import apply_quality_rules
from shelfwise.llm.repeats import remove_duplicate_substrings
from shelfwise.llm.rows import text_or_empty, word_count
from shelfwise.llm.sharding import assign_shards
from shelfwise.llm.stratified_search import StratifiedIndex
from shelfwise.llm.tables import read_corpus_table
from shelfwise.llm.vocabularies import Vocabulary
from shelfwise.workspace import Scratch

N_SHARDS = 24
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a trigram model trained on trusted documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    with kneser_ney.train(trusted_documents(docs, labels)) as model:
        classified = classify_quality(docs, model)
    return classified.select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        "kept",
        "held_out_perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the high-confidence kinds."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    high_confidence_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.firm
    ]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
        (size("spans") > 0).alias("has_personal_data"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def texts_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    cleaned = drop_template_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    tree = train_block_tree(load_labelled_pages(spark))
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and rule results; `base_failed` flags documents that are too short or too repetitive."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", lit(["n_words", "repeat_word_ratio"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed = count_copies(docs, plan_mix(docs, assign_cyclic_weights(docs))).withColumn(
        "size", word_count()
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies").alias("taken"),
        "copies",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, and add a checksum of its text."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    id_columns = {"items": "item_ids", "short_items": "short_item_ids"}
    items = (
        array_join(col(ids).cast("array<string>"), ",").alias(name)
        for name, ids in id_columns.items()
    )
    return flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "reparameterised", *items
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by corpus frequency.

    Vocabulary files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabularies = (Vocabulary.read(vocab_dir / name) for name in ALIGNED_VOCABULARIES)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = when(
        col("n_groups") > 0, sha2(format_alignment("alignment"), 256)
    ).otherwise("")
    with Scratch(spark, "alignments") as scratch:
        aligned = scratch.store(align_tokens(docs, *vocabularies).drop("text"))
        scored = score_links(
            aligned.withColumn("groups_sha256", digest), count_links(aligned)
        )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard threshold of 0.8 on word bigrams, and flag each group's representative."""
    grouped = group_by_minhash(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=2
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by integer BM25 score."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return StratifiedIndex.build(docs).search(benchmark, k=10)
