"""A quality classifier that drops documents with unusually high perplexity under a model of trusted text.

The model is stored as a table sharded by key. Each block of documents looks up its n-gram counts from the shards
and computes probabilities locally. To avoid leakage, a trusted text's own counts are subtracted before it is
classified, so the thresholds do not depend on how much of the corpus is trusted.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm import ragged
from shelfwise.llm.count_table import decode_responses
from shelfwise.llm.exchange import (
    BLOCK_BYTES,
    choose_num_partitions,
    choose_num_passes,
    cap_duplicates,
)
from shelfwise.llm.kneser_ney import (
    STATISTICS,
    TOTAL,
    WORD_BYTES,
    Ngrams,
    NgramModel,
    Smoothing,
    held_out_statistics,
)
from shelfwise.llm.rows import (
    ROW_KEY_DDL,
    attach_salted,
    keyed_texts,
    restore_columns,
    row_key,
    stash_columns,
    total_text_bytes,
)
from shelfwise.operators.skew import salted_join
from shelfwise.workspace import Scratch

# Lookup requests and responses take about five times a text's stored size, so a corpus is scored in this many slices.
SLICES = 10
# Broadcast up to this many trusted ids (about 64 MB as a hash table). Above that, use a shuffle join.
_MAX_BROADCAST_IDS = 2_000_000
# Quantiles are read from a histogram of log perplexities with this many bins per nat.
_BINS_PER_NAT = 1000
# Many near-duplicates can put both quantiles in one bin, so their distance is floored at a quarter of a nat.
_MIN_DISTANCE = _BINS_PER_NAT // 4
# Temporary arrays take on the order of 100 bytes per symbol, so score in batches of about this many symbols.
_SYMBOLS_PER_BATCH = 1 << 15
_SCORES_SCHEMA = (
    f"{ROW_KEY_DDL}, n_words bigint, perplexity double, held_out_perplexity double"
)


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that `labels` (doc_id, quality, toxic) marks as high quality and does not flag as toxic."""
    ids = labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def score_perplexity(
    docs: DataFrame, model: NgramModel, slices: int = SLICES
) -> DataFrame:
    """Add `n_words`, `perplexity` and `held_out_perplexity`. Both perplexities are null for a text without words.

    Held-out perplexity uses the same discounts but excludes every copy of the text from the training counts. For
    unseen texts, the two are equal. Each of the `slices` rescans `docs` and scores a subset; more slices trade
    extra reads for less scratch space and do not affect the result.
    """
    with Scratch(docs.sparkSession, "perplexity") as scratch:
        return attach_salted(docs, scratch.keep(_scores(docs, model, slices, scratch)))


def classify_quality(
    docs: DataFrame,
    model: NgramModel,
    quantile: float = 0.75,
    margin: float = 3.0,
    slices: int = SLICES,
) -> DataFrame:
    """Add the `score_perplexity` columns, the `threshold` for the row's `lang`, and a `kept` flag.

    Each language's threshold is the `quantile` of its documents' log held-out perplexities, plus `margin` times that
    quantile's distance from the median. A zero margin rejects a fixed fraction of each language; a positive one
    rejects only outliers, so a clean corpus loses very few rows. Identical texts count once, and ties at the
    threshold are kept. A null or blank text has no perplexity and is rejected. A null language gets its own threshold.
    """
    decisions, row_keys = _compute_decisions(docs, model, quantile, margin, slices)
    return restore_columns(
        docs,
        _join_decisions(docs, decisions, row_keys, "left"),
        *decisions.drop(*row_keys.columns).columns,
    )


def drop_high_perplexity(
    docs: DataFrame,
    model: NgramModel,
    quantile: float = 0.75,
    margin: float = 3.0,
    slices: int = SLICES,
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with only their original columns."""
    decisions, row_keys = _compute_decisions(docs, model, quantile, margin, slices)
    with Scratch(docs.sparkSession, "surprising") as scratch:
        rejected = scratch.keep(decisions.where("NOT kept").select(*row_keys.columns))
    return restore_columns(docs, _join_decisions(docs, rejected, row_keys, "left_anti"))


def _decision_keys() -> list[Column]:
    """Return the join keys for decisions. Wrapping the language in a struct makes the join null-safe."""
    return [row_key().alias("row"), struct("lang").alias("language")]


def _join_decisions(
    docs: DataFrame, decisions: DataFrame, row_keys: DataFrame, how: str
) -> DataFrame:
    keyed_docs = stash_columns(
        docs, *_decision_keys(), spark_partition_id().alias("origin")
    )
    return salted_join(
        keyed_docs,
        decisions,
        row_keys.columns,
        how,
        keys_from=row_keys,
        spread_by=["origin"],
    )


def _compute_decisions(
    docs: DataFrame, model: NgramModel, quantile: float, margin: float, slices: int
) -> tuple[DataFrame, DataFrame]:
    """Return the decision for each distinct (row, language), and those two key columns for all input rows."""
    with Scratch(docs.sparkSession, "quality") as scratch:
        scores = _scores(docs, model, slices, scratch)
        row_keys = scratch.keep(docs.select(*_decision_keys()))
        binned = scores.withColumn(
            "bin", ceil(log("held_out_perplexity") * _BINS_PER_NAT)
        )
        scored = scratch.store(row_keys.distinct().join(binned, "row"))
        texts = (
            scored.where(col("bin").isNotNull())
            .select("language", "bin", "row.text_hash")
            .distinct()
        )
        thresholds = scratch.store(_language_thresholds(texts, quantile, margin))
        decision_cols = {
            "threshold": exp(col("limit") / _BINS_PER_NAT),
            "kept": coalesce(col("bin") <= col("limit"), lit(False)),
        }
        decisions = salted_join(
            scored, thresholds, ["language"], "left", spread_by=["row"]
        ).withColumns(decision_cols)
        return scratch.keep(decisions.drop("bin", "limit")), row_keys


def _language_thresholds(texts: DataFrame, quantile: float, margin: float) -> DataFrame:
    """Return (language, limit), where `limit` is the highest bin to keep, based on the histogram of `texts`."""
    window = Window.partitionBy("language")
    histogram = texts.groupBy("language", "bin").count()
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    median_bin, quantile_bin = (
        F.min(when(col("reached") >= q, col("bin"))) for q in (0.5, quantile)
    )
    limit = (
        quantile_bin + margin * greatest(quantile_bin - median_bin, lit(_MIN_DISTANCE))
    ).alias("limit")
    return histogram.withColumn("reached", cdf).groupBy("language").agg(limit)


def _scores(
    docs: DataFrame, model: NgramModel, slices: int, scratch: Scratch
) -> DataFrame:
    """Score each distinct row (see `_SCORES_SCHEMA`). A slice's shuffle data is released once its scores are stored."""
    spark = docs.sparkSession
    order = model.order
    smoothing = model.smoothing
    texts = cap_duplicates(keyed_texts(docs))
    total_bytes = total_text_bytes(texts)
    slices = choose_num_passes(spark, total_bytes, slices)
    n_blocks = slices * choose_num_partitions(spark, total_bytes / slices, BLOCK_BYTES)
    model.counts.make_room(order * total_bytes / slices / WORD_BYTES)
    schema = to_arrow_schema(StructType.fromDDL(_SCORES_SCHEMA))

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(_deduplicate_rows(block), responses, order, smoothing).cast(
            schema
        )

    def score_slice(slice_id: int) -> DataFrame:
        block_id = pmod(xxhash64("row"), lit(n_blocks))
        lookup_df, scoring_df = (
            texts.withColumn("node", block_id).where(col("node") % slices == slice_id)
            for _ in range(2)
        )
        responses = model.counts.look_up(
            lookup_df.groupBy("node"),
            partial(_block_lookup_keys, order=order),
            STATISTICS,
        )
        return (
            scoring_df.groupBy("node")
            .cogroup(responses.groupBy("node"))
            .applyInArrow(score_group, _SCORES_SCHEMA)
        )

    return reduce(
        DataFrame.unionByName,
        [scratch.store(score_slice(slice_id)) for slice_id in range(slices)],
    )


def _deduplicate_rows(block: pa.Table) -> pa.Table:
    keys = block.select(["row"]).flatten()
    grouped = keys.append_column("place", [np.arange(len(block))]).group_by(
        keys.column_names, use_threads=False
    )
    return block.take(grouped.aggregate([("place", "min")])["place_min"])


def _block_lookup_keys(block: pa.Table, order: int) -> np.ndarray:
    return _ngram_lookup_keys(Ngrams.of(block["text"], order))


def _ngram_lookup_keys(ngrams: Ngrams) -> np.ndarray:
    return np.concatenate((ngrams.text_keys(), *ngrams.keys[1:]))


def _score_block(
    block: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    ngrams = Ngrams.of(block["text"], order)
    counts, key_indices = decode_responses(_ngram_lookup_keys(ngrams), responses)
    n_copies, key_indices = counts[TOTAL, key_indices[: len(block)]], key_indices[
        len(block) :
    ].reshape(order, -1)
    n_symbols = np.diff(ngrams.offsets)
    counts_by_key = np.ascontiguousarray(counts.T)

    def compute_log_probs(text_indices: np.ndarray, held_out: bool) -> np.ndarray:
        positions = ragged.concat_ranges(
            ngrams.offsets[text_indices], n_symbols[text_indices]
        )
        batch_ngrams = Ngrams(
            ngrams.keys.take(positions, axis=1),
            ragged.offsets_of(n_symbols[text_indices]),
        )
        root = np.broadcast_to(
            np.array(smoothing.root)[:, None], (len(STATISTICS), len(positions))
        )
        statistics = [
            root,
            *(
                counts_by_key.take(order_indices[positions], axis=0).T
                for order_indices in key_indices
            ),
        ]
        if held_out:
            statistics = held_out_statistics(
                batch_ngrams, statistics, n_copies[text_indices]
            )
        return smoothing.log_probabilities(batch_ngrams, statistics)

    log_probs = np.empty(len(block))
    columns = {"row": block["row"], "n_words": n_symbols - (order - 1)}
    for name, text_indices in {
        "perplexity": np.arange(len(block)),
        "held_out_perplexity": np.flatnonzero(n_copies),
    }.items():
        for start, end in pairwise(
            ragged.run_offsets(
                ragged.offsets_of(n_symbols[text_indices])[:-1] // _SYMBOLS_PER_BATCH
            )
        ):
            log_probs[text_indices[start:end]] = compute_log_probs(
                text_indices[start:end], held_out=name != "perplexity"
            )
        columns[name] = pa.array(
            np.exp(-log_probs / n_symbols), mask=columns["n_words"] == 0
        )
    return pa.table(columns)
