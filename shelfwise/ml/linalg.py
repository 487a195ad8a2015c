"""Linear algebra on tall matrices: tasks aggregate rows with NumPy, and the driver works only on the small sums."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfwise.functions import ColumnOrName


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array; equal-length lists become the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return (
            column.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(column), -1 if len(column) else 0)
        )
    return column.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflowing for large |x|."""
    return np.exp(-np.logaddexp(0.0, -margins))


def with_intercept(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the matrix."""
    return np.column_stack([np.ones(len(matrix)), matrix])


def sum_batches(
    df: DataFrame, summarize: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum `summarize` over all record batches; it takes one array per column and returns an array of `shape`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += summarize(*map(to_numpy, batch.columns))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(math.prod(shape))
    total[to_numpy(cells[0])] = to_numpy(cells[1])
    return total.reshape(shape)


def gram_matrix(df: DataFrame, vector_col: str, size: int) -> np.ndarray:
    """Compute the Gram matrix X^T X, where the rows of X are the vectors in `vector_col`."""
    return sum_batches(df.select(vector_col), lambda rows: rows.T @ rows, (size, size))


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (summed outer products of deviations from the mean) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, vector_col: str, size: int) -> Moments:
        """Compute the moments in a single pass.

        Shifting by the first row avoids catastrophic cancellation and gives constant features exactly zero scatter.
        """
        first_row = df.select(vector_col).first()
        if first_row is None:
            return cls(0, np.zeros(size), np.zeros((size, size)))
        origin = np.array(first_row[0], dtype=np.float64)

        def compute_shifted_gram(rows: np.ndarray) -> np.ndarray:
            design = with_intercept(rows - origin)
            return design.T @ design

        sums = sum_batches(
            df.select(vector_col), compute_shifted_gram, (size + 1, size + 1)
        )
        n, totals = sums[0, 0], sums[0, 1:]
        return cls(
            int(n), origin + totals / n, sums[1:, 1:] - np.outer(totals, totals) / n
        )


def leading_eigenvectors(
    symmetric: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    values, columns = np.linalg.eigh(symmetric)
    values = values[::-1][:k]
    vectors = columns.T[::-1][:k]
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return np.maximum(values, 0.0), vectors * np.sign(largest)


def project(vector_col: ColumnOrName, directions: np.ndarray) -> Column:
    """Compute the dot product of each vector with every row of `directions`."""

    def project_batch(rows: pa.Array) -> pa.Array:
        return to_list_array(
            to_numpy(rows).reshape(-1, directions.shape[1]) @ directions.T
        )

    return arrow_udf(project_batch, "array<double>")(vector_col)
