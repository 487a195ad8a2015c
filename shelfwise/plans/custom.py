"""Reports that use user-defined aggregate, window or table functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from shelfwise.functions import not_null
from shelfwise.functions.numeric import is_finite, is_measurement
from shelfwise.operators.aggregators import aggregate_states, finalize_states
from shelfwise.operators.frames import apply_to_frames, trimmed_mean
from shelfwise.operators.frontier import frontier_aggregator
from shelfwise.session import repartition_to_cores
from shelfwise.sources import snapshots
from shelfwise.sources.tables import read_table
from shelfwise.warehouse.scripts import run_script
from shelfwise.workspace import new_scratch_folder

FRONTIER_GROUPINGS = {"supplier": ["l_suppkey"], "flag": ["l_returnflag"], "all": []}
KEY_TERMS_SCRIPT = """
DECLARE stop_words ARRAY<STRING>;
SET VAR stop_words = (SELECT collect_list(word) FROM lexicon WHERE is_stop);

CREATE TEMPORARY VIEW article_terms AS
SELECT doc_id, filter(
    regexp_extract_all(lower(text), '[a-z0-9à-ÿ]+', 0), term -> NOT array_contains(stop_words, term)
) AS terms
FROM articles;

SELECT doc_id, category, rank, term, score
FROM key_terms(texts => TABLE(article_terms), top => :top, reach => :reach)
NATURAL JOIN (SELECT doc_id, category FROM articles);
"""


def user_aggregate_price_frontier(
    spark: SparkSession,
    data_dir: str,
    state_path: str | None = None,
    earlier_states: str | None = None,
) -> DataFrame:
    """Compute the Pareto frontier of quantity and price per supplier, per return flag and overall.

    The partial aggregation states are published to `state_path`, if given. Pass that path as `earlier_states` in a
    later run to merge in new line items incrementally, without rereading those already processed.
    """
    value_cols = ["l_quantity", "l_extendedprice"]
    aggregator = frontier_aggregator()
    line_items = read_table(spark, data_dir, "lineitem").filter(
        is_finite(value_cols[0]) & is_finite(value_cols[1])
    )
    line_items = repartition_to_cores(
        line_items.select("l_suppkey", "l_returnflag", *value_cols)
    )
    previous_states = (
        snapshots.read_published(spark, earlier_states) if earlier_states else None
    )
    states = aggregate_states(
        line_items, aggregator, value_cols, FRONTIER_GROUPINGS, previous_states
    )
    frontiers = finalize_states(
        snapshots.publish(states, state_path) if state_path else states, aggregator
    )
    return frontiers.select("*", posexplode("result")).selectExpr(
        "level",
        "l_suppkey",
        "l_returnflag",
        "pos + 1 AS position",
        "col.quantity",
        "col.price",
        "col.count AS n_lines",
    )


def user_window_trimmed_mean(
    spark: SparkSession, data_dir: str, half_width: int = 10
) -> DataFrame:
    """Smooth each reader's dwell time with a centered rolling mean, trimming the top and bottom 20% of each window."""
    views = read_table(spark, data_dir, "page_views").filter(
        not_null("user_id", "ts") & is_measurement("dwell")
    )
    views = views.select("msg_id", "user_id", "ts", "dwell")
    bounds = (-half_width, half_width)
    smoothed = apply_to_frames(
        views,
        ["user_id"],
        ["ts", "msg_id"],
        "dwell",
        bounds,
        trimmed_mean=trimmed_mean(5),
    )
    return smoothed.drop("ts", "dwell")


def article_key_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 5,
    reach: int = 2,
) -> DataFrame:
    """Extract each article's most central terms with a SQL script that calls the `key_terms` table function."""
    table_paths = {
        name: f"{data_dir}/{name}.parquet" for name in ("articles", "lexicon")
    }
    output_dir = output_dir or new_scratch_folder(spark, "key-terms")
    return run_script(
        spark, KEY_TERMS_SCRIPT, table_paths, output_dir, {"top": top, "reach": reach}
    )
