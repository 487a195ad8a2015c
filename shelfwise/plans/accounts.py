"""Reports that clean, mask and parse reader account fields."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    length,
    levenshtein,
    lower,
    rpad,
    substring_index,
    when,
)

from shelfwise.functions import privacy, text
from shelfwise.functions.arrays import parse_settings, sorted_set
from shelfwise.functions.profiles import parse_profile
from shelfwise.operators.skew import salted_join
from shelfwise.sources.tables import read_table

DEFAULT_SETTINGS = {"theme": "light", "mail": "on"}


def reader_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize reader names, validate emails and compute the edit distance from handle to email local part."""
    is_valid_email = text.is_email("email")
    local_part = substring_index("email", "@", 1)
    domain = substring_index("email", "@", -1)
    return read_table(spark, data_dir, "readers").select(
        "user_id",
        text.clean_name("full_name").alias("clean_name"),
        text.initials("full_name").alias("initials"),
        is_valid_email.alias("email_ok"),
        when(is_valid_email, lower(domain)).alias("domain"),
        when(is_valid_email, levenshtein("handle", local_part)).alias(
            "handle_distance"
        ),
        rpad("handle", 10, "*").alias("handle_code"),
    )


def reader_masks_and_digests(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Mask and hash each email address, encrypt it with `key`, and decrypt it as a round-trip check.

    If no key is given, a random one is generated and then discarded.
    """
    key = key or secrets.token_bytes(32)
    return (
        read_table(spark, data_dir, "readers")
        .select("user_id", "email")
        .withColumns(
            {**privacy.mask_and_hash("email"), "sealed": privacy.encrypt("email", key)}
        )
        .withColumn("opened", privacy.decrypt("sealed", key))
        .drop("email")
    )


def with_inviter_interests(readers: DataFrame) -> DataFrame:
    """Add `inviter_interests` (null for unknown inviters), salting the join as `invited_by` may be heavily skewed."""
    inviters = readers.select(
        col("user_id").alias("invited_by"), col("interests").alias("inviter_interests")
    )
    return salted_join(readers, inviters, ["invited_by"], "left")


def reader_lists_and_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's tags, split by whether their inviter shares them, and their effective settings."""
    readers = read_table(spark, data_dir, "readers").select(
        "user_id", "invited_by", "interests", "settings"
    )
    normalized = with_inviter_interests(readers).select(
        "user_id",
        sorted_set("interests").alias("tags"),
        sorted_set("inviter_interests").alias("inviter_tags"),
        parse_settings("settings", DEFAULT_SETTINGS).alias("settings"),
    )
    return normalized.select(
        "user_id",
        "tags",
        array_intersect("tags", "inviter_tags").alias("shared_tags"),
        array_except("tags", "inviter_tags").alias("own_tags"),
        length(array_join("tags", "")).alias("tag_chars"),
        col("settings.key").alias("setting_keys"),
        col("settings.value").alias("setting_values"),
    )


def profile_xml_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the level, bio and badges from each reader's XML profile, flagging malformed profiles."""
    readers = read_table(spark, data_dir, "readers")
    return readers.select("user_id", parse_profile("profile").alias("parsed")).select(
        "user_id", "parsed.*"
    )
