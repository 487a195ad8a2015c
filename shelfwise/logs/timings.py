"""Merge timing logs from many runs to show how a job scales with cores and memory.

A log is named like `run3-timings-1709978007.72.log` and has lines like
`"local-search-job-4cores-2048mb","build_index","239.98"`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    url_decode,
    when,
)

from shelfwise.functions.text import cast_if_matches, fully_matches
from shelfwise.sources import snapshots
from shelfwise.workspace import materialize, store

CSV_COLUMNS = ("configuration", "operation", "stamp", "cores", "memory", "seconds")
_NUMBER_PATTERN = r"[0-9]+(\.[0-9]+)?"
# Matches everything except the delimiter and valid field characters: digits, '.', '-' and code points 65 to 122.
_NOISE_PATTERN = r"[^,0-9.\-\x41-\x7a]+"


def read_log_folder(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the files directly under `log_dir` as (file_name, line_no, line) rows."""
    files = spark.read.text(log_dir, wholetext=True)
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    lines = split(regexp_replace("value", r"\n\z", ""), "\n")
    exploded = files.select(
        file_name.alias("file_name"), posexplode(lines).alias("position", "line")
    )
    return exploded.select("file_name", (col("position") + 1).alias("line_no"), "line")


def parse_timings(lines: DataFrame) -> DataFrame:
    """Add `CSV_COLUMNS` and a `problem` column that is null for valid lines. Previously merged files are skipped."""
    fields = split(regexp_replace("line", _NOISE_PATTERN, ""), ",")
    timestamp = substring_index(replace("file_name", lit(".log"), lit("")), "-", -1)
    parsed = lines.filter(~col("file_name").contains("combined")).withColumns(
        {
            "configuration": get(fields, 0),
            "operation": get(fields, 1),
            "stamp": when(fully_matches(timestamp, _NUMBER_PATTERN), timestamp),
            "cores": _parse_config_number(get(fields, 0), 3),
            "memory": _parse_config_number(get(fields, 0), 4),
            "seconds": cast_if_matches(get(fields, 2), _NUMBER_PATTERN, "double"),
        }
    )
    rejection_reason = (
        when(col("stamp").isNull(), "no_time_in_file_name")
        .when(col("cores").isNull() | col("memory").isNull(), "bad_configuration")
        .when(col("seconds").isNull(), "bad_seconds")
    )
    return parsed.withColumn("problem", rejection_reason)


def _parse_config_number(configuration: Column, position: int) -> Column:
    digits = regexp_replace(get(split(configuration, "-"), position), "[^0-9]+", "")
    return cast_if_matches(digits, "[0-9]{1,9}", "int")


def combine_timings(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish the valid lines as the quoted CSV table combined-FIRST-LAST.csv and return them.

    FIRST and LAST are the earliest and latest run timestamps. The table and the quarantined invalid lines form
    one version of `output_dir`/combined. Reruns skip this output, so `output_dir` may be the log directory itself.
    """
    parsed = materialize(parse_timings(lines), "timings")
    output_name = _combined_file_name(parsed)
    valid_df = parsed.filter(col("problem").isNull())
    invalid_df = parsed.filter(col("problem").isNotNull())
    with snapshots.new_version(
        lines.sparkSession, f"{output_dir}/combined"
    ) as version_dir:
        valid_df.select(*CSV_COLUMNS).write.csv(
            f"{version_dir}/{output_name}", header=True, quoteAll=True
        )
        store(
            invalid_df.select("file_name", "line_no", "line", "problem"),
            version_dir,
            "quarantine",
        )
    return valid_df.select(
        "file_name", "line_no", *CSV_COLUMNS, lit(output_name).alias("output_name")
    )


def _combined_file_name(parsed: DataFrame) -> str:
    epoch_seconds = regexp_extract("stamp", "^0*([0-9]+)", 1)
    # Comparing by length and then by digits sorts integers of any size numerically.
    sort_key = struct(length(epoch_seconds), epoch_seconds.alias("digits"))
    timestamped = parsed.filter(col("stamp").isNotNull())
    earliest, latest = timestamped.agg(
        F.min(sort_key)["digits"], F.max(sort_key)["digits"]
    ).first()
    return f"combined-{earliest or 0}-{latest or 0}.csv"


def scaling_report(lines: DataFrame) -> DataFrame:
    """Aggregate durations by operation, cores and memory, with `speedup` relative to the lowest core count."""
    duration_stats = (
        parse_timings(lines)
        .filter(col("problem").isNull())
        .groupBy("operation", "cores", "memory")
        .agg(
            count("*").alias("runs"),
            avg("seconds").alias("mean_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    baseline_seconds = first("mean_seconds").over(
        Window.partitionBy("operation", "memory").orderBy("cores")
    )
    return duration_stats.withColumn(
        "speedup", try_divide(baseline_seconds, col("mean_seconds"))
    )
