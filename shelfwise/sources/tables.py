"""Schemas and readers for the input tables. All timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import not_null
from shelfwise.functions.arrays import is_finite_vector

N_FEATURES = 10
EMBEDDING_SIZE = 64

SCHEMAS = {
    "articles": "doc_id bigint, text string, category string, featured int",
    "article_changes": (
        "change_id bigint, doc_id bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz, "
        "text string, category string"
    ),
    "search_queries": "query_id bigint, text string",
    "qrels": "doc_id bigint, query_id bigint",
    "lexicon": "word string, is_stop boolean, sentiment int",
    "run_logs": "file_name string, line_no int, line string",
    "access_log": "line_id bigint, arrived_at timestamp_ntz, line string",
    "page_views": (
        "msg_id bigint, view_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, user_id bigint, "
        "doc_id bigint, url string, status int, zip_code int, in_test boolean, dwell double, props string"
    ),
    "readers": (
        "user_id bigint, handle string, full_name string, email string, age int, country string, "
        "joined string, credit string, invited_by bigint, interests array<string>, "
        "home struct<city string, time_zone string>, settings string, profile string"
    ),
    "follow_edges": "src bigint, dst bigint, weight double",
    "reviews": (
        "review_id bigint, ts timestamp_ntz, arrived_at timestamp_ntz, user_id bigint, doc_id bigint, "
        "rating int, text string"
    ),
    "labeled_points": (
        "point_id bigint, features array<double>, segment string, hour_of_day int, weight double, "
        "label int, class_label int, target double, duration double, observed boolean"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir`/`name`.parquet (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_complete_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled points whose feature vectors consist of exactly `N_FEATURES` finite values."""
    return read_table(spark, data_dir, "labeled_points").filter(
        is_finite_vector("features", N_FEATURES)
    )


def read_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follower edges with non-null `src` and `dst`."""
    return read_table(spark, data_dir, "follow_edges").filter(not_null("src", "dst"))
