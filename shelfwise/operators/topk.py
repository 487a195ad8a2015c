"""Top-k selection per group and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, row_number, struct

from shelfwise.functions import ColumnOrName


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, with a 1-based `rank`.

    Filtering directly on the rank lets Spark limit each group to `k` rows per partition before the shuffle
    (for `k` up to spark.sql.optimizer.windowGroupLimitThreshold), so skewed groups stay small.
    """
    rank = F.rank() if keep_ties else row_number()
    ranked = df.withColumn(
        "rank", rank.over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by `order` (nulls are earliest), adding the key's row count as `versions`.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest"),
        count("*").alias("versions"),
    )
    return latest.select(*keys, "_latest.*", "versions")
