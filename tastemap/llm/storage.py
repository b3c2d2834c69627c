"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps start from files."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Send ``df``, a stored table of narrow rows, to every task if it has at most ``rows``.

    A larger table is joined by a shuffle instead; the result is the same.
    """
    return F.broadcast(df) if df.count() <= rows else df
