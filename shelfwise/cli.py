"""Command-line interface. Run `python -m shelfwise COMMAND ...`, or pass this package's __main__.py to spark-submit."""

from __future__ import annotations

import argparse
import ast
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfwise.graph.edges import read_edge_list
from shelfwise.graph.pagerank import compute_pagerank
from shelfwise.graph.queries import publish_neighbours
from shelfwise.logs.access import ingest_requests, rollup_requests
from shelfwise.logs.timings import combine_timings, read_log_folder
from shelfwise.ml.sql_features import score_table
from shelfwise.plans.prose import count_line_words
from shelfwise.registry import find_queries
from shelfwise.search.analyzer import Analyzer
from shelfwise.search.index import open_index
from shelfwise.search.job import search_job_end_to_end
from shelfwise.search.ranking import rank_articles
from shelfwise.search.tuning import read_tuned_model
from shelfwise.session import build_session, create_small_dataframe
from shelfwise.sources import snapshots
from shelfwise.streaming.feeds import LiveFeed
from shelfwise.streaming.jobs import JobPaths
from shelfwise.streaming.words import count_words
from shelfwise.warehouse.compaction import TARGET_BYTES, compact
from shelfwise.warehouse.listed import ManifestTable
from shelfwise.warehouse.scripts import run_script
from shelfwise.warehouse.versions import describe_versions, diff_rows
from shelfwise.workspace import job_scope

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in find_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(
        master=options.master, cores=options.cores, memory_mb=options.memory_mb
    )
    with job_scope(spark):
        result = options.command(spark, options)
        if options.save:
            snapshots.publish(result, options.save)
            print(f"{snapshots.current_version(spark, options.save)}/rows")
        else:
            result.show(options.rows, truncate=60)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    return find_queries()[options.query](spark, options.tables, **dict(options.set))


def _run_streaming_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named streaming query on the files that arrive in the table folders, resuming from a checkpoint."""
    feed = LiveFeed(
        spark,
        options.tables,
        JobPaths(options.checkpoint, options.output),
        options.every,
    )
    return find_queries()[options.query](
        spark, options.tables, feed, **dict(options.set)
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL script over Parquet tables, and publish the result of its last statement."""
    script = Path(options.script).read_text(encoding="utf-8")
    tables = dict(table.split("=", 1) for table in options.table)
    return run_script(
        spark, script, tables, options.output, dict(options.set), options.share_tables
    )


def _search_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Index the articles, rank all queries and report retrieval quality."""
    return search_job_end_to_end(spark, options.tables, options.output)


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the articles of a published index for one search query."""
    query = create_small_dataframe(
        spark, [(0, options.text)], "query_id bigint, text string"
    )
    # Stop words aren't in the index, so they need not be removed from the query.
    index = open_index(spark, options.index)
    model = read_tuned_model(spark, options.tuning)
    ranking = rank_articles(index, query, Analyzer(), options.rows, model)
    return ranking.drop("query_id").orderBy("rank")


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files of a stored table, and list its partitions."""
    return compact(spark, options.table, options.target_bytes).partitions()


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the versions of a stored table, newest first."""
    return describe_versions(ManifestTable.open(spark, options.table)).orderBy(
        "version", ascending=False
    )


def _list_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the rows added to and removed from a stored table since an earlier version."""
    return diff_rows(
        *(
            ManifestTable.open(spark, options.table, version)
            for version in (options.version, options.to)
        )
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Restore a table to an earlier version, and list its partitions."""
    return (
        ManifestTable.open(spark, options.table).restore(options.version).partitions()
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the raw rows of a Parquet table with a published model, and publish the results."""
    return score_table(spark, options.model, options.table, options.output)


def _combine_timings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a folder of timing logs into one CSV table inside that folder."""
    return combine_timings(read_log_folder(spark, options.folder), options.folder)


def _word_count(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the words in text files."""
    return count_line_words(spark.read.text(options.text))


def _access_rollup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Aggregate request and byte counts from access log files."""
    return rollup_requests(spark.read.text(options.log).toDF("line"))


def _access_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest access log files into a typed table partitioned by day, and report the line counts."""
    return ingest_requests(
        spark.read.text(options.log).toDF("line"), options.output
    ).counts


def _degrees(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish adjacency lists built from edge-list files, and report the vertex degrees."""
    return publish_neighbours(
        read_edge_list(spark, options.edges, options.from_lower_id), options.output
    )


def _pagerank(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute PageRank from edge-list files."""
    return compute_pagerank(read_edge_list(spark, options.edges), options.iterations)


def _stream_words(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming word count on the text files that arrive in a folder, resuming from a checkpoint."""
    lines = spark.readStream.schema("text string").text(options.source)
    job = count_words(
        lines, JobPaths(options.checkpoint, options.output), options.exclude
    )
    job.start(options.every).awaitTermination()
    return job.results()


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading the value as a Python literal and falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help='"local" or a cluster address; by default that of spark-submit'
    )
    common.add_argument("--cores", type=int, help="cores to use in total")
    common.add_argument("--memory-mb", type=int, help="memory per executor")
    common.add_argument(
        "--save", metavar="FOLDER", help="publish the result here instead of showing it"
    )
    common.add_argument("--rows", type=int, default=10, help="rows to show")

    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Spark jobs for an article service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    def add_query_command(
        name: str, command: Command, prefix: str, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "query",
            choices=[query for query in find_queries() if query.startswith(prefix)],
            metavar="query",
        )
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            help="a query parameter, as NAME=VALUE",
        )
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    interval_help = (
        'an interval such as "10 seconds"; without it, stop when the input is done'
    )
    add_query_command("run", _run_query, "", "tables")
    follow = add_query_command(
        "follow", _run_streaming_query, "stream_", "tables", "checkpoint", "output"
    )
    follow.add_argument("--every", help=interval_help)
    sql = add_command("sql", _run_sql, "script", "output")
    sql.add_argument(
        "--table",
        action="append",
        default=[],
        help="a view of Parquet files, as NAME=PATH",
    )
    sql.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        help="a value for :NAME, as NAME=VALUE",
    )
    sql.add_argument(
        "--share-tables",
        action="store_true",
        help="also offer the views as global_temp.NAME",
    )
    add_command("search-job", _search_job, "tables", "output")
    add_command("search", _search, "index", "text").add_argument(
        "--tuning", help="the output of search_parameter_tuning"
    )
    add_command("compact", _compact, "table").add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES
    )
    add_command("versions", _versions, "table")
    changes = add_command("changes", _list_changes, "table")
    changes.add_argument("version", type=int)
    changes.add_argument(
        "--to", type=int, help="the later version; by default the newest"
    )
    add_command("restore", _restore, "table").add_argument("version", type=int)
    add_command("score", _score, "model", "table", "output")
    add_command("combine-timings", _combine_timings, "folder")
    add_command("word-count", _word_count, "text")
    add_command("access-rollup", _access_rollup, "log")
    add_command("access-ingest", _access_ingest, "log", "output")
    add_command("degrees", _degrees, "edges", "output").add_argument(
        "--from-lower-id", action="store_true"
    )
    add_command("pagerank", _pagerank, "edges").add_argument(
        "--iterations", type=int, default=10
    )
    stream = add_command(
        "stream-words", _stream_words, "source", "checkpoint", "output"
    )
    stream.add_argument("--every", help=interval_help)
    stream.add_argument("--exclude", nargs="*", default=[], help="words to leave out")
    return parser
