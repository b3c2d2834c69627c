"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Results between stages are Parquet tables in the
shared folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm.chosen_path import near_duplicate_classes
from tastemap.llm.decontamination import contained_items
from tastemap.llm.packing import pack_documents
from tastemap.llm.snapshot_dedup import exact_duplicates, older_half
from tastemap.llm.storage import broadcast_if_small, stored
from tastemap.llm.toxicity import in_test_fold, score, train

# Ids of dropped documents are sent to every task up to this number, and shuffled beyond it.
BROADCAST_ROWS = 500_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = stored(dropped.select("doc_id").distinct(), "dropped_documents")
    return docs.join(broadcast_if_small(ids, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_test_fold())
    return score(docs, train(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the latest, of each group with the same text."""
    return _without(docs, exact_duplicates(docs, older_half(docs)).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the latest, of each group linked by nearly the same shingles."""
    return _without(docs, near_duplicate_classes(docs).where("doc_id != class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
