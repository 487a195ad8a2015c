"""Parse and ingest web server access logs in Combined Log Format. Malformed lines never fail a job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    to_date,
    try_to_timestamp,
    when,
    zeroifnull,
)

from shelfwise.functions.temporal import as_utc_timestamp_ntz
from shelfwise.functions.text import cast_if_matches, fully_matches
from shelfwise.sources import snapshots
from shelfwise.workspace import materialize, store

# Combined Log Format regex and the field names of its capture groups.
LINE_PATTERN = r'([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) "([^"]+)" "([^"]+)".*'
FIELDS = (
    "ip",
    "ident",
    "user_name",
    "time",
    "request",
    "status",
    "bytes",
    "referer",
    "agent",
)
ANONYMOUS = '"-"'

_TIME_PATTERN = (
    r"\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}(:\d\d){3} [+-]\d{4}"
)
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# No capture group can contain both a quote and a line feed, so this delimiter never appears within a field.
_SEPARATOR = '"\n"'


def split_fields(lines: DataFrame) -> DataFrame:
    """Extract `FIELDS` from `line` as raw string columns; all are null if the line doesn't match the format."""
    # A single replacement extracts all groups, so the regex runs once per line instead of once per field.
    replacement = _SEPARATOR.join(f"${i + 1}" for i in range(len(FIELDS)))
    delimited = regexp_replace(
        "line", rf"(?d)\A(?:{LINE_PATTERN}\z|(?s:.*))", replacement
    )
    parsed = lines.withColumn("_groups", explode(array(split(delimited, _SEPARATOR))))
    fields = {name: nullif(col("_groups")[i], lit("")) for i, name in enumerate(FIELDS)}
    return parsed.withColumns(fields).drop("_groups")


def _byte_count() -> Column:
    return cast_if_matches("bytes", "[0-9]{1,15}", "bigint")


def rollup_requests(lines: DataFrame) -> DataFrame:
    """Aggregate request counts and total bytes by (ip, user_name, request).

    Anonymous and malformed lines are grouped into one row with all three keys null.
    """
    has_user = col("user_name") != ANONYMOUS
    keys = [
        when(has_user, col(name)).alias(name) for name in ("ip", "user_name", "request")
    ]
    return (
        split_fields(lines)
        .groupBy(*keys)
        .agg(
            count("*").alias("requests"),
            F.sum(zeroifnull(_byte_count())).alias("total_bytes"),
        )
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Add typed request columns, with timestamps in UTC, and a rejection `reason` that is null for valid lines."""
    dash = lit("-")
    timestamp = when(
        fully_matches("time", _TIME_PATTERN),
        try_to_timestamp("time", lit(_TIME_FORMAT)),
    )
    return (
        split_fields(lines)
        .withColumn("ts", as_utc_timestamp_ntz(timestamp))
        .select(
            *lines.columns,
            "ip",
            nullif(replace("user_name", lit('"')), dash).alias("user_name"),
            "ts",
            to_date("ts").alias("day"),
            "request",
            col("status").cast("int"),
            _byte_count().alias("bytes"),
            nullif("referer", dash).alias("referer"),
            "agent",
            when(col("ip").isNull(), "malformed")
            .when(col("ts").isNull(), "bad_time")
            .alias("reason"),
        )
    )


@dataclass(frozen=True)
class IngestResult:
    """The tables written by one ingestion run; `counts` is a single row of read, good and bad line counts."""

    requests: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_requests(lines: DataFrame, location: str) -> IngestResult:
    """Publish valid lines as a table partitioned by day, and quarantine invalid lines unchanged."""
    spark = lines.sparkSession
    is_valid = col("reason").isNull()
    parsed = materialize(
        parse_requests(lines).withColumn("line", when(~is_valid, col("line"))),
        "requests",
    )
    requests = parsed.filter(is_valid).drop("line", "reason")
    counts = parsed.agg(
        count("*").alias("read"),
        count_if(is_valid).alias("good"),
        count_if(~is_valid).alias("bad"),
    )
    with snapshots.new_version(spark, location) as version_dir:
        return IngestResult(
            requests=store(requests, version_dir, "requests", partition_by=["day"]),
            quarantine=store(
                parsed.filter(~is_valid).select(*lines.columns, "reason"),
                version_dir,
                "quarantine",
            ),
            counts=store(counts, version_dir, "counts"),
        )


def read_day(spark: SparkSession, location: str, day: str) -> DataFrame:
    """Read the ingested requests for one UTC day, pruning all other partitions."""
    requests = spark.read.parquet(
        f"{snapshots.current_version(spark, location)}/requests"
    )
    return requests.filter(col("day") == lit(day).cast("date"))
