"""Read and write labelled vectors in LIBSVM format (`label index:value ...`)."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, transform, when


def write_sparse_text(points: DataFrame, folder: str) -> None:
    """Write (label, features) rows at full precision with 1-based indices, omitting zeros."""
    entries = transform(
        "features", lambda value, i: when(value != 0, concat_ws(":", i + 1, value))
    )
    points.select(concat_ws(" ", "label", entries)).write.text(folder)


def read_sparse_text(spark: SparkSession, folder: str, n_features: int) -> DataFrame:
    """Read (label, features) rows. Specifying `n_features` avoids an extra pass to infer it."""
    points = spark.read.load(folder, "libsvm", numFeatures=n_features)
    return points.withColumn("features", vector_to_array("features"))
