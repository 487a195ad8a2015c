"""Write the timing log for a single run, in the format read by `shelfwise.logs.timings`."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfwise.sources import filesystem

_MEGABYTES_PER_UNIT = {"k": 2**-10, "m": 1, "g": 2**10, "t": 2**20}


class RunTimer:
    """Collects one `"configuration","operation","seconds"` line per measured step of a job."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._job = job_name.replace("-", "_")
        self._started = time.time()
        self._steps: list[tuple[str, float]] = []

    @contextmanager
    def measure(self, operation: str) -> Iterator[None]:
        """Record the elapsed time of the `with` block."""
        start = time.perf_counter()
        yield
        self._steps.append((operation, time.perf_counter() - start))

    def write(self, log_dir: str) -> str:
        """Write the log and return its path. The file name ends with the run's start time in epoch seconds."""
        path = f"{log_dir}/{self._job}-timings-{self._started:.6f}.log"
        configuration = self._configuration()
        lines = [
            f'"{configuration}","{operation}","{seconds:.4f}"\n'
            for operation, seconds in self._steps
        ]
        filesystem.write_text(self._spark, path, "".join(lines))
        return path

    def _configuration(self) -> str:
        sc = self._spark.sparkContext
        is_local = sc.master.partition("[")[0] == "local"
        memory = self._spark.conf.get(
            "spark.driver.memory" if is_local else "spark.executor.memory", "1g"
        )
        mode = "local" if is_local else "cluster"
        return (
            f"{mode}-{self._job}-job-{sc.defaultParallelism}cores-{megabytes(memory)}mb"
        )


def megabytes(size: str) -> int:
    """Convert a Spark memory setting such as "4g" or "512m" to megabytes. A bare number is already in megabytes."""
    size = size.strip().lower().removesuffix("b")
    if size[-1].isdigit():
        return int(size)
    return int(int(size[:-1]) * _MEGABYTES_PER_UNIT[size[-1]])
