"""Spark session setup and helpers for partition sizing and broadcast decisions."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance settings only; none of them affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let iterative jobs reuse generated code across repeated runs of the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# RocksDB keeps streaming state on disk instead of on the heap, so it can exceed executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shelfwise",
    master: str | None = None,
    cores: int | None = None,
    memory_mb: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session limited to `cores` in total and `memory_mb` per executor.

    Pass "local" as `master` to run in local mode. If omitted, the master passed to spark-submit is used.
    """
    memory = memory_mb and f"{memory_mb}m"
    if master == "local":
        deploy_conf = {
            "spark.master": f"local[{cores or '*'}]",
            "spark.sql.shuffle.partitions": cores or os.cpu_count(),
            "spark.driver.memory": memory,
        }
    else:
        deploy_conf = {
            "spark.master": master,
            "spark.cores.max": cores,
            "spark.executor.memory": memory,
            **CLUSTER_SETTINGS,
        }
    explicit_conf = {key: str(value) for key, value in deploy_conf.items() if value}
    merged_conf = {**DEFAULT_SETTINGS, **explicit_conf, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and settings, but separate temporary views and listeners."""
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if clone.conf.isModifiable(key):
            clone.conf.set(key, value)
    return clone


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the larger of a stored table's split count and the core count, capped at the shuffle partition count.

    Use this when partitioning is fixed up front and adaptive query execution cannot coalesce small partitions.
    """
    spark = df.sparkSession
    return min(
        get_shuffle_partitions(spark),
        max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimiser's size estimate for `frame` is within spark.sql.autoBroadcastJoinThreshold."""
    return _within_broadcast_limit(
        df.sparkSession, [df._jdf.queryExecution().optimizedPlan()]
    )


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Check whether the combined size of the tables that `df` reads is within the broadcast threshold.

    This bounds the size of a join on unique keys, which the optimiser estimates as the product of its input sizes.
    """
    leaf_plans = df._jdf.queryExecution().analyzed().collectLeaves()
    return _within_broadcast_limit(
        df.sparkSession, [leaf_plans.apply(i) for i in range(leaf_plans.size())]
    )


def _within_broadcast_limit(spark: SparkSession, plans: list) -> bool:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return sum(int(str(plan.stats().sizeInBytes())) for plan in plans) <= threshold


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Inputs that already have at least one partition per core are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
