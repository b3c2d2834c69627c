"""Shared plumbing for end-to-end jobs: run folders, materialisation, reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tastemap.session import run_dir

log = logging.getLogger("tastemap")


class Run:
    """One execution of a job: a fresh output folder and helpers to write into it."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.dir = out_dir or run_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a parquet table in the run folder and read it back.

        Later steps (several outputs, reports) reuse the written table instead of
        recomputing the plan, and the lineage is cut at a reliable copy.
        """
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report of a few rows and log them."""
        table = self.materialise(df, name)
        for row in table.collect():
            log.info("%s %s: %s", self.job, name, row.asDict())
        return table
