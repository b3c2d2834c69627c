"""Data-quality reports for the rating log and the test file (one row of counts each)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["user_id", "item_id"]
STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]
LOG_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]


def _off_scale(rating) -> F.Column:
    return rating.isNotNull() & ~rating.isin(*STAR_VALUES)


def validate_rating_log(log: DataFrame, late_hours: float = 24) -> DataFrame:
    """Nulls, off-scale ratings, repeats, re-rated keys and late arrivals in one row."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    late_limit = F.lit(int(round(float(late_hours) * 3600 * 1_000_000))).cast("long")
    base = log.select(*LOG_COLUMNS).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("rating").isNull()).cast("long").alias("null_rating"),
        F.count_if(_off_scale(F.col("rating"))).cast("long").alias("off_scale"),
        F.count_if(F.col("rated_at").isNull()).cast("long").alias("null_rated_at"),
        F.count_if(F.col("rated_at").isNotNull() & (delay > late_limit)).cast("long").alias("late_rows"),
        F.count_if(F.col("loaded_at") < F.col("rated_at")).cast("long").alias("loaded_before_rated"),
    )
    distinct_rows = log.select(*LOG_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    repeated_keys = (
        log.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
        .agg(F.count(F.lit(1)).cast("long").alias("repeated_keys"))
    )
    return base.crossJoin(distinct_rows).crossJoin(repeated_keys).select(
        "n_rows",
        "null_rating",
        "off_scale",
        "null_rated_at",
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        "repeated_keys",
        "late_rows",
        "loaded_before_rated",
    )


def validate_test_ratings(test: DataFrame, log: DataFrame) -> DataFrame:
    """Repeats, conflicting keys, off-scale ratings, keys in the log and cold starts."""
    t = test.select(*KEY, "rating")
    base = t.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(~F.col("rating").isin(*STAR_VALUES) | F.col("rating").isNull()).cast("long").alias("off_scale"),
    )
    distinct_rows = t.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    conflicting = (
        t.groupBy(*KEY).agg(F.count_distinct("rating").alias("_r")).where(F.col("_r") >= 2)
        .agg(F.count(F.lit(1)).cast("long").alias("conflicting_keys"))
    )
    log_keys = log.select(*KEY).distinct()
    keys_in_log = t.select(*KEY).distinct().join(log_keys, KEY, "left_semi").agg(
        F.count(F.lit(1)).cast("long").alias("keys_in_log")
    )
    cold_user = t.join(log.select("user_id").distinct(), "user_id", "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("cold_user_rows")
    )
    cold_item = t.join(log.select("item_id").distinct(), "item_id", "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("cold_item_rows")
    )
    return (
        base.crossJoin(distinct_rows)
        .crossJoin(conflicting)
        .crossJoin(keys_in_log)
        .crossJoin(cold_user)
        .crossJoin(cold_item)
        .select(
            "n_rows",
            (F.col("n_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
            "conflicting_keys",
            "off_scale",
            "keys_in_log",
            "cold_user_rows",
            "cold_item_rows",
        )
    )
