"""Typed access to the rating service's parquet tables.

Each reader selects only the columns a job needs, so the parquet scan's ReadSchema is
pruned and any later filter is pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the service's tables.
SCHEMAS = {
    "rating_log": {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "rated_at": "timestamp",
        "loaded_at": "timestamp",
    },
    "test_ratings": {"user_id": "bigint", "item_id": "bigint", "rating": "double"},
    "scorer_output": {"user_id": "bigint", "item_id": "bigint", "prediction": "double"},
    "curated_pairs": {"item_a": "bigint", "item_b": "bigint", "source": "string"},
    "rating_lines": {"file_name": "string", "line_no": "bigint", "value": "string"},
    "file_arrivals": {"file_name": "string", "arrived_at": "timestamp"},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one table, cast to its declared types, keeping only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name, {})
    cols = list(columns) if columns is not None else list(schema or df.columns)
    return df.select([F.col(c).cast(schema[c]).alias(c) if c in schema else F.col(c) for c in cols])


def rating_log(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "rating_log", columns)


def test_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "test_ratings")


def scorer_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scorer_output")


def curated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curated_pairs", ["item_a", "item_b"])


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")
