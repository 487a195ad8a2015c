"""Helpers for comparing Spark results with DuckDB query results and with plain Python rows."""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.expected import load_expected_sql
from shelfwise.sources.snapshots import current_version
from shelfwise.sources.tables import SCHEMAS


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@functools.cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write small Parquet input tables from dictionaries; omitted columns are null."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that two multisets of rows are equal, ignoring order and comparing floats within `tolerance`."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ; (actual, expected): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(df: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as a DuckDB query over the tables in `data_dir`."""
    actual = df if isinstance(df, pa.Table) else df.toArrow()
    expected = database(data_dir).sql(query).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)}, {_column_types(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics that Spark's status store retains for its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir` and return its rows."""
    return database(data_dir).sql(query).fetchall()


def complete_points(
    data_dir: str, condition: str = "true"
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return matching labelled points with ten finite features, sorted by id, and their feature matrix."""
    query = f"FROM ({load_expected_sql('complete_points')}) WHERE {condition} ORDER BY point_id"
    points = database(data_dir).sql(query).to_arrow_table().to_pandas()
    return points, np.stack(points["features"])


def to_sorted_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    """Convert `df` to a pandas DataFrame, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pandas()


def read_published_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read a table from the latest version published to `output_dir`."""
    return spark.read.parquet(f"{current_version(spark, str(output_dir))}/{name}")


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)
