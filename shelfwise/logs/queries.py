"""Log processing jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.logs.access import ingest_requests, rollup_requests
from shelfwise.logs.timings import combine_timings, scaling_report
from shelfwise.session import repartition_to_cores
from shelfwise.sources.tables import read_table
from shelfwise.workspace import new_scratch_folder


def run_log_combine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the timing logs of all runs into one CSV table, with each line's run timestamp, cores and memory."""
    return combine_timings(
        read_table(spark, data_dir, "run_logs"),
        output or new_scratch_folder(spark, "run-logs"),
    )


def run_log_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each operation's duration scales with cores and memory across all logged runs."""
    return scaling_report(read_table(spark, data_dir, "run_logs"))


def access_log_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the access log's request counts and bytes by IP address, user and request."""
    return rollup_requests(
        repartition_to_cores(read_table(spark, data_dir, "access_log").select("line"))
    )


def access_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the access log into a typed table partitioned by day, quarantining invalid lines."""
    lines = repartition_to_cores(
        read_table(spark, data_dir, "access_log").select("line_id", "line")
    )
    return ingest_requests(
        lines, output or new_scratch_folder(spark, "access-log")
    ).requests
