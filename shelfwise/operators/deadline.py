"""Approximate aggregates with confidence intervals, from the partitions that can be read before a deadline."""

from __future__ import annotations

import math
import random
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.session import scoped_settings, create_small_dataframe

# Spark would otherwise read a modest table in a single wave of tasks, leaving no chance to stop early.
_MIN_WAVES = 16


def estimate_totals(
    df: DataFrame, value: str, seconds: float, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Estimate the count, sum and mean of `value`: (measure, estimate, low, high, share_read).

    `df` is a filtered scan. Its splits are read in random order, in waves sized to the remaining time, so they
    form a cluster sample of the table. The first wave, one split per core, always completes; a later wave that
    times out is cancelled and discarded. If every split is read, the bounds equal the exact totals.
    """
    spark = df.sparkSession
    deadline = time.monotonic() + seconds
    first_wave_size = max(2, spark.sparkContext.defaultParallelism)
    with scoped_settings(
        spark, {"spark.sql.files.minPartitionNum": str(_MIN_WAVES * first_wave_size)}
    ):
        # Only the RDD API can run a job on selected partitions. Each partition yields one (count, sum) row.
        splits = (
            df.select(col(value).cast("double"))
            .mapInArrow(_split_totals, "count long, sum double")
            .rdd
        )
    read_order = random.Random(seed).sample(
        range(splits.getNumPartitions()), splits.getNumPartitions()
    )
    totals, wave = [], read_order[:first_wave_size]
    while wave:
        start_time = time.monotonic()
        totals += _read_splits(
            spark, splits, wave, deadline - start_time if totals else None
        )
        split_budget = (
            len(wave) * (deadline - time.monotonic()) / (time.monotonic() - start_time)
        )
        wave = read_order[
            len(totals) : len(totals) + max(0, min(int(split_budget), 4 * len(wave)))
        ]
    share_read = len(totals) / len(read_order) if read_order else 1.0
    rows = _extrapolate(
        np.array(totals or [(0, 0)], np.float64), share_read, confidence
    )
    return create_small_dataframe(
        spark,
        rows,
        "measure string, estimate double, low double, high double, share_read double",
    )


def _split_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, total = 0, 0.0
    for batch in batches:
        count = count + pc.count(batch[0]).as_py()
        total = total + pc.sum(batch[0], min_count=0).as_py()
    yield pa.record_batch({"count": [count], "sum": [total]})


def _read_splits(
    spark: SparkSession, splits: RDD, partition_ids: list[int], seconds: float | None
) -> list[tuple]:
    """Return per-split totals, or an empty list on timeout, since keeping only fast splits would bias the sample."""
    sc = spark.sparkContext
    job_tag = f"wave-{uuid.uuid4().hex}"

    def run_job() -> list[tuple]:
        sc.addJobTag(job_tag)
        return sc.runJob(splits, lambda rows: map(tuple, rows), partition_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_job))
        if wait([future], seconds).done:
            return future.result()
        while not wait([future], 0.05).done:
            sc.cancelJobsWithTag(job_tag)
        return []


def _extrapolate(
    totals: np.ndarray, share_read: float, confidence: float
) -> list[tuple]:
    """Compute normal confidence intervals for splits sampled without replacement; the mean is a ratio estimate."""
    counts, sums = totals.T
    z = NormalDist().inv_cdf((1 + confidence) / 2)

    def build_row(measure: str, estimate: float, contributions: np.ndarray) -> tuple:
        variance = (
            len(totals) * contributions.var(ddof=1) * (1 - share_read)
            if share_read < 1
            else 0.0
        )
        margin = z * math.sqrt(variance)
        return measure, estimate, estimate - margin, estimate + margin, share_read

    rows = [
        build_row(name, scaled.sum(), scaled)
        for name, scaled in zip(("count", "sum"), totals.T / share_read)
    ]
    if not counts.any():
        return [*rows, ("mean", None, None, None, share_read)]
    mean = sums.sum() / counts.sum()
    return [*rows, build_row("mean", mean, (sums - mean * counts) / counts.sum())]
