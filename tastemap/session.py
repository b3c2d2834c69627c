"""Session helpers: shared work folders and recommended settings.

Jobs that persist intermediate results or write output folders need a location every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; when that is
unset (a laptop session, a unit test) the session's warehouse folder is used instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes, coalesces
# small shuffle partitions and splits skewed join partitions (a hot product or a heavy
# rater); the ANSI and timezone settings make arithmetic and timestamps deterministic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target ~256 MB per shuffle partition after coalescing and per file split, so
    # partitions fit executor memory whatever the configured shuffle partition count.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming dedup state holds every distinct key; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and job outputs, visible to all executors."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        if not spark.sparkContext.master.startswith(("local[", "local-cluster")) and spark.sparkContext.master != "local":
            if root.startswith("file:") or "://" not in root:
                raise ValueError(f"set spark.checkpoint.dir to shared storage: {root} is local to each machine")
        root = root.rstrip("/") + "/_tastemap"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps a directory the cluster already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` (never reused, never cleared)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
