"""Tests for the persisted index, pruned ranking and the end-to-end search job."""

import json
import random

import pytest
from shelfwise.logs.timings import read_log_folder, scaling_report
from shelfwise.search import job, queries
from tests.support import (
    assert_rows_equal,
    read_published_table,
    collect_rows,
    write_tables,
)

ARTICLES_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def common_terms_dir(tmp_path):
    """Write a dataset with a small vocabulary, so that most postings are pruned and many scores tie."""
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))

    return write_tables(
        tmp_path,
        articles=[
            {
                "doc_id": i - 50,
                "text": "w1 w2 w3" if i % 3 == 0 else generate_text(rng.randrange(40)),
            }
            for i in range(900)
        ],
        search_queries=[
            {"query_id": i, "text": generate_text(i % 9)} for i in range(150)
        ],
        qrels=[
            {"doc_id": rng.randrange(-60, 900), "query_id": rng.randrange(160)}
            for _ in range(9000)
        ],
        lexicon=[{"word": "w4", "is_stop": True}],
    )


def test_interrupted_job_preserves_previous_results(
    spark, common_terms_dir, tmp_path, monkeypatch
):
    output = tmp_path / "output"
    summary = collect_rows(
        job.search_job_end_to_end(spark, common_terms_dir, str(output))
    )

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(job, "rank_articles", interrupt)
    with pytest.raises(InterruptedError):
        job.search_job_end_to_end(spark, common_terms_dir, str(output))
    assert_rows_equal(
        read_published_table(spark, output / "results", "summary"), summary
    )
    assert read_published_table(spark, output / "results", "lengths").count() == 900
    assert_rows_equal(
        read_published_table(spark, output / "results", "relevance_quarantine")
        .select("verdict")
        .distinct(),
        [("unknown_article",), ("unknown_query",)],
    )

    run_counts = scaling_report(read_log_folder(spark, str(output / "timings"))).select(
        "operation", "runs"
    )
    assert_rows_equal(
        run_counts,
        [
            (step, 1)
            for step in (
                "build_index",
                "store_index",
                "store_relevance",
                "rank_queries",
                "evaluate",
            )
        ],
    )
