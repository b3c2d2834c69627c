"""Exact deduplication of a new batch of documents against a snapshot that no longer changes.

The snapshot's text digests are cut into shards, each with a static binary-fuse filter.  Both are
stored with the snapshot and serve every later batch.  Digests of a batch are first grouped among
themselves, then screened by the filters: most new texts end there.  Only those that a filter lets pass are joined with the snapshot's digests, and the
two texts themselves are compared before they count as equal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import fuse_filter
from tastemap.llm.fuse_filter import FuseFilter
from tastemap.llm.storage import stored
from tastemap.session import run_dir

KEYS_PER_SHARD = 100_000
FILTER = "shard long, seed long, segment long, segments long, slots binary"


class Snapshot(NamedTuple):
    """Stored digests (digest, keep_id, copies) of a snapshot, and a filter for each shard of them."""

    digests: DataFrame
    filters: DataFrame
    shards: int


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _digests(documents: DataFrame, *keep: str) -> DataFrame:
    return documents.select(*keep, "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def _sharded(digests: DataFrame, shards: int) -> DataFrame:
    """shard, key, digest: the shard and the 64 bits by which a filter knows a digest."""
    return digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), F.xxhash64("digest", F.lit(1)).alias("key"), "digest"
    )


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].to_numpy().astype(np.uint64)


def store_snapshot(documents: DataFrame, folder: str) -> Snapshot:
    """Keep the digests and filters of ``documents``, which never change, in a new ``folder``."""
    return _store_groups(_groups(_digests(documents)), folder)


def _store_groups(groups: DataFrame, folder: str) -> Snapshot:
    spark = groups.sparkSession
    groups.write.parquet(f"{folder}/digests")
    digests = spark.read.schema(groups.schema).parquet(f"{folder}/digests")
    shards = digests.count() // KEYS_PER_SHARD + 1

    def build(table: pa.Table) -> pa.Table:
        built = fuse_filter.build(_keys(table))
        return pa.table({"shard": table["shard"][:1], **{k: [v] for k, v in built._asdict().items()}})

    filters = _sharded(digests, shards).drop("digest").groupBy("shard").applyInArrow(build, FILTER)
    filters.withColumn("shards", F.lit(shards)).write.parquet(f"{folder}/filters")
    return open_snapshot(spark, folder)


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """A snapshot that ``store_snapshot`` has kept."""
    filters = spark.read.schema(f"{FILTER}, shards long").parquet(f"{folder}/filters")
    first = filters.select("shards").first()
    digests = spark.read.schema("digest string, keep_id long, copies long").parquet(f"{folder}/digests")
    return Snapshot(digests, filters.drop("shards"), first["shards"] if first else 1)


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """digest, maybe_known: false for digests that are surely not in the snapshot."""
    # A batch larger than the snapshot is cut further, and each part gets the filter of its shard.
    parts = batch.count() // (KEYS_PER_SHARD * snapshot.shards) + 1
    part = F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(parts)).alias("part")

    def run(digests: pa.Table, filter_row: pa.Table) -> pa.Table:
        known = np.zeros(digests.num_rows, dtype=bool)
        if filter_row.num_rows and digests.num_rows:
            row = filter_row.to_pylist()[0]
            known = FuseFilter(row["seed"], row["segment"], row["segments"], row["slots"]).contains(_keys(digests))
        return pa.table({"digest": digests["digest"], "maybe_known": known})

    digests = _sharded(batch, snapshot.shards).select("*", part).groupBy("shard", "part")
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return digests.cogroup(filters.groupBy("shard", "part")).applyInArrow(run, "digest string, maybe_known boolean")


def _same_text(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """digest of the pairs (digest, keep_id, old_id) whose two texts are equal byte by byte."""
    wanted = pairs.select("digest", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        wanted.hint("shuffle_hash"), "doc_id"
    )
    texts = texts.where(F.sha2("text", 256) == F.col("digest"))
    return texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b").select("digest")


def exact_duplicates(documents: DataFrame, in_snapshot: Column, snapshot: Snapshot | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 for every row of ``documents``.

    ``in_snapshot`` tells the snapshot's rows from the new batch; ``snapshot`` is what has been stored of
    them, and is made here if there is none.  Texts are equal when all their
    bytes are; null counts as empty.  Of equal texts the row with the largest doc_id stays.  Rows
    that share both doc_id and text share their verdict.  A row without a doc_id stays only where
    no other row has its text, and its keep_id is then null.
    """
    digests = stored(
        _digests(documents.withColumn("_old", F.coalesce(in_snapshot, F.lit(False))), "_old").withColumnRenamed("_old", "old"),
        "dedup_digests",
    )
    if snapshot is None:
        snapshot = _store_groups(_groups(digests.where("old")), run_dir(documents.sparkSession, "dedup_snapshot"))
    old, new = snapshot.digests, stored(_groups(digests.where("NOT old")), "dedup_batch")
    screened = screen(new, snapshot)
    exact = old.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    pairs = stored(
        new.join(screened.where("maybe_known").select("digest"), "digest").join(exact, "digest"), "dedup_pairs"
    )
    # Rows without an id cannot be looked up again; their digests decide alone.
    checked = _same_text(documents, pairs).unionByName(
        pairs.where("keep_id IS NULL OR old_id IS NULL").select("digest")
    )
    joined = pairs.join(checked.distinct(), "digest", "left_semi").select(
        "digest", F.greatest("keep_id", "old_id").alias("joint_id"), (F.col("copies") + F.col("old_copies")).alias("both")
    )
    groups = (
        new.withColumn("old", F.lit(False))
        .unionByName(old.withColumn("old", F.lit(True)))
        .join(joined, "digest", "left")
        .select(
            "digest",
            "old",
            F.coalesce("joint_id", "keep_id").alias("keep_id"),
            F.coalesce("both", "copies").alias("group_size"),
        )
    )
    return digests.join(groups, ["digest", "old"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("group_size") == 1).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def older_half(documents: DataFrame) -> Column:
    """Rows whose doc_id lies in the lower half of the id range: those that arrived first."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2)


def exact_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: which row keeps its text; the older half is the snapshot."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_duplicates(documents, older_half(documents))
