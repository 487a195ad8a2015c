"""Audit metrics for a load, collected by the tasks that write the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, from_json, inline, struct, to_json

from shelfwise.session import create_small_dataframe
from shelfwise.sources import snapshots
from shelfwise.workspace import store

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def load_with_audit(
    source_df: DataFrame,
    condition: Column,
    metrics: Mapping[str, Column],
    location: str,
) -> DataFrame:
    """Publish the rows matching `condition` and return one row of `metrics` aggregated over all input rows.

    The source is read once. Spark accumulates metrics only from tasks that commit, so retries are not double-counted.
    The metrics are published with the data, as the `audit` table of the same snapshot version.
    """
    spark = source_df.sparkSession
    observation = Observation()
    metrics_struct = struct(*(expr.alias(name) for name, expr in metrics.items()))
    with snapshots.new_version(spark, location) as version_dir:
        # Serialize to JSON so values of any type round-trip regardless of the caller's time zone.
        observed_df = source_df.observe(
            observation,
            to_json(metrics_struct, _LOSSLESS_JSON_OPTIONS).alias("figures"),
        )
        observed_df.filter(condition).write.parquet(f"{version_dir}/rows")
        parsed_metrics = from_json(
            "figures",
            source_df.agg(metrics_struct).schema[0].dataType,
            _LOSSLESS_JSON_OPTIONS,
        )
        audit_df = create_small_dataframe(
            spark, [(observation.get["figures"],)], "figures string"
        ).select(inline(array(parsed_metrics)))
        return store(audit_df, version_dir, "audit")
