"""tastemap: item similarity and rating prediction on large user-item rating tables.

Everything is a DataFrame -> DataFrame function executed by Spark:

* ``tastemap.sources``   -- parquet tables, delivered CSV-like text files, output writers
* ``tastemap.functions`` -- column expressions (id parsing, exact thresholds, hash families)
* ``tastemap.operators`` -- rater sets, MinHash/LSH, exact similarity joins, evaluation, ALS
* ``tastemap.plans``     -- end-to-end jobs over a folder of tables
* ``tastemap.streaming`` -- incremental versions of the jobs on Structured Streaming
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
