"""Principal component analysis (PCA) and singular value decomposition (SVD) of a tall-and-skinny matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.ml.linalg import Moments, gram_matrix, leading_eigenvectors, project
from shelfwise.session import create_small_dataframe

# Singular values below this fraction of the largest are treated as numerical noise.
_RANK_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Components:
    """Orthonormal `directions`, one per row, by descending `strengths` (variance ratios or singular values)."""

    strengths: np.ndarray
    directions: np.ndarray

    def to_table(
        self, spark: SparkSession, value_col: str, vector_col: str
    ) -> DataFrame:
        """Return a DataFrame with one row per `component`, numbered from 1."""
        rows = zip(
            range(1, len(self.strengths) + 1),
            self.strengths.tolist(),
            self.directions.tolist(),
            strict=True,
        )
        return create_small_dataframe(
            spark,
            rows,
            f"component int, {value_col} double, {vector_col} array<double>",
        )


def fit_principal_components(
    df: DataFrame, vector_col: str, size: int, k: int
) -> Components:
    """Return the top `k` principal components and their explained variance ratios; empty if all vectors are equal."""
    scatter = Moments.of(df, vector_col, size).scatter
    total_variance = np.trace(scatter)
    variances, directions = leading_eigenvectors(
        scatter, k if total_variance > 0 else 0
    )
    return Components(variances / total_variance, directions)


def fit_singular_vectors(
    df: DataFrame, vector_col: str, size: int, k: int
) -> Components:
    """Return up to `k` right singular vectors of the uncentred matrix, with their singular values."""
    eigenvalues, directions = leading_eigenvectors(gram_matrix(df, vector_col, size), k)
    singular_values = np.sqrt(eigenvalues)
    above_tolerance = singular_values > _RANK_TOLERANCE * singular_values[0]
    return Components(singular_values[above_tolerance], directions[above_tolerance])


def left_singular_vector(vector_col: str, svd: Components) -> Column:
    """Compute each row's entries in the left singular vectors."""
    return project(vector_col, svd.directions / svd.strengths[:, None])
