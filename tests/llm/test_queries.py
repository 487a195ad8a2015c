"""Tests for the queries and pipeline on the smallest sample dataset, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.llm import queries
from shelfwise.llm.tables import SCHEMAS
from shelfwise.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_untouched,
    documents,
    make_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    data_folder,
    collect_rows,
    select,
    to_sorted_pandas,
)


@pytest.fixture(scope="module")
def tables():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(tables):
    return select(tables, "SELECT doc_id, text FROM documents ORDER BY doc_id")


@pytest.fixture(scope="module")
def no_rows(tables, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet").slice(0, 0),
            empty_dir / f"{name}.parquet",
        )
    return str(empty_dir)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_perplexities_match_full_reference_model(spark, tables, texts):
    trusted_ids_sql = (
        "SELECT doc_id FROM labels WHERE quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    trusted_texts = [
        text
        for (text,) in select(
            tables, f"SELECT text FROM documents WHERE doc_id IN ({trusted_ids_sql})"
        )
    ]
    reference = brute_force.KneserNey(trusted_texts, 3)
    scored_df = queries.perplexity_verdicts(spark, tables).select(
        "doc_id", "perplexity"
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, reference.perplexity(text)) for doc_id, text in texts],
        tolerance=1e-5,
    )


def test_quality_stage_learns_from_singleton_ngrams(spark, tmp_path):
    words = TextGenerator().vocabulary
    trusted_texts = [" ".join(words[i : i + 50]) for i in range(0, 2000, 50)]
    labels = {"doc_id": range(40), "quality": [1] * 40, "toxic": [0] * 40}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    excerpts = [" ".join(words[i + 5 : i + 45]) for i in range(0, 2000, 50)]
    # Synthetic junk: in-vocabulary words in an order that appears in no trusted text.
    eval_rows = enumerate([*excerpts, " ".join(reversed(words[5:45]))], start=40)
    docs_df = documents(
        spark, [*((i, text, "xx") for i, text in enumerate(trusted_texts)), *eval_rows]
    )
    filtered_df = corpus_pipeline.keep_fluent(spark, docs_df, str(tmp_path))
    assert_rows_equal(filtered_df.select("doc_id"), [(i,) for i in range(80)])


def test_pii_counts_and_digests_match_brute_force(spark, tables, texts):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_high_confidence_pii(text)
        counts = Counter(span[0] for span in spans)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            counts["email"],
            counts["ip"],
            counts["card"],
            counts["phone"],
            sha256(serialised_spans.encode()),
        )

    pii_df = queries.personal_data_spans(spark, tables)
    assert_rows_equal(
        pii_df.drop("spans", "scores", "has_personal_data"),
        [build_expected_row(*doc) for doc in texts],
    )
    assert pii_df.where("has_personal_data != (spans != '')").isEmpty()


def test_repeated_passage_digests_match_brute_force(spark, tables, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(removed),
            sha256(retained_bytes),
        )
        for (doc_id, text), (retained_bytes, removed) in zip(
            texts, brute_force.without_repeats([doc[1] for doc in texts], 200)
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, tables), expected)


def test_quality_rule_results_agree_with_labels(spark, tables, texts):
    result_pdf = to_sorted_pandas(
        queries.quality_rule_verdicts(spark, tables), "doc_id"
    ).set_index("doc_id")
    counts = [brute_force.rule_counts(text) for _, text in texts]
    assert result_pdf.base_failed.tolist() == [
        n < 20 or 100 * n_repeated > 30 * n for n, *_, n_repeated in counts
    ]
    assert not (result_pdf.base_failed & result_pdf.kept).any()
    labels = select(tables, "SELECT doc_id, quality FROM labels")
    assert sum(
        result_pdf.kept[doc_id] == quality for doc_id, quality in labels
    ) > 0.9 * len(labels)


def test_shard_rows_include_checksum(spark, tables, texts):
    sharded_df = queries.balanced_shards(spark, tables).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert_rows_equal(
        sharded_df,
        [
            (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in texts
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.perplexity_verdicts,
        queries.personal_data_spans,
        queries.near_copy_components,
        queries.texts_without_template_lines,
        queries.repeated_passages,
        queries.page_main_texts,
        queries.quality_rule_verdicts,
        queries.source_mix,
        queries.balanced_shards,
        queries.benchmark_leaks,
        queries.token_alignments,
        queries.minhash_components,
        queries.benchmark_neighbours,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_every_stage_takes_effect_with_edge_case_rows(spark, tables):
    rows = select(
        tables, "SELECT doc_id, text, lang, source FROM documents"
    ) + make_edge_case_rows(TextGenerator(), long_words=3000)
    labels = dict(select(tables, "SELECT doc_id, quality FROM labels"))
    high_quality_row = next(row for row in rows if labels.get(row[0]) == 1)
    results = [
        documents(
            spark, [*rows, high_quality_row, (None, high_quality_row[1], None, None)]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], tables), "stage"))
        assert_extra_columns_untouched(results[-1])
    assert all(df.columns == results[0].columns for df in results[:-1])
    _, fluent, deduplicated, decontaminated, mixed, sharded = (
        collect_rows(df.select("doc_id", "text")) for df in results
    )

    label_counts = Counter(labels.get(doc_id) for doc_id in dict(fluent))
    assert label_counts[1] > 0.95 * sum(labels.values()) and label_counts[0] < 0.5 * (
        len(labels) - sum(labels.values())
    )
    assert all(brute_force.split_words(text) for _, text in fluent)
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(
        {row[2] for row in brute_force.group_near_duplicates(fluent)}
    )
    items = [text for (text,) in select(tables, "SELECT text FROM benchmark")]
    assert (
        set(decontaminated)
        == {row for row in deduplicated if not any(item in row[1] for item in items)}
        != set(deduplicated)
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 3
    assert Counter(sharded) == Counter(mixed)


def test_source_mix_meets_targets_on_sample_data(spark, tables):
    mixed_pdf = to_sorted_pandas(queries.source_mix(spark, tables))
    by_source = mixed_pdf.groupby(
        mixed_pdf.doc_id.map(
            dict(select(tables, "SELECT doc_id, source FROM documents"))
        )
    )
    assert (by_source["size"].sum() == by_source.source_size.first()).all()
    assert by_source.target.first().sum() == pytest.approx(mixed_pdf["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    expected_sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d"
    assert_rows_equal(
        queries.benchmark_leaks(spark, tables).select("doc_id", "contaminated"),
        select(tables, expected_sql),
    )
