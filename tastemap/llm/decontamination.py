"""Find benchmark items inside documents, however long the documents are.

Similarity of whole texts cannot show a short item inside a long document, so the search asks for
containment: the share of the item's five-word shingles that the document has.  Items are
partitioned by size, and each item is represented by its shingles with the lowest hashes (MinHash
samples).  How many depends on its size: one more than may be missing at the threshold, so that a
document which contains the item always has at least one of them.  Documents that hit a sample are
then compared with all shingles of the item.

Items of fewer than five words are found by their whole word sequence.  They also occur in ordinary
text, so they are listed apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.storage import broadcast_if_small, stored

SHINGLE = 5
THRESHOLD = 0.8
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column, length: int = SHINGLE) -> Column:
    """Hashes of every ``length`` consecutive words; case and anything between words are ignored."""
    # The words are bound once, as the only element of an array, so that they are split once.
    runs = F.transform(
        F.array(_words(text)),
        lambda w: F.when(
            F.size(w) >= length,
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(w) - length + 1, F.lit(1))),
                lambda i: F.xxhash64(*(F.try_element_at(w, i + j) for j in range(length))),
            ),
        ).otherwise(F.array().cast("array<long>")),
    )
    return F.array_distinct(runs[0])


def _item_shingles(items: DataFrame) -> DataFrame:
    """item_id, size, shingle and its place by hash, for items with at least one shingle."""
    shingles = items.where("item_id IS NOT NULL").select("item_id", F.explode(_shingles(F.col("text"))).alias("shingle"))
    return (
        shingles.distinct()
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("shingle")).alias("all"))
        .select("item_id", F.size("all").alias("size"), F.posexplode("all").alias("place", "shingle"))
    )


def contained_items(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, item_id, n_shared, n_shingles, containment of every item found in a document.

    ``documents`` has doc_id and text, ``items`` item_id and text.  An item with fewer than five
    words is too short to be told from ordinary text and is left to ``short_items``; nothing is found in a
    null or empty text, or in a row without an id.  Rows that share an id count as one text.
    """
    shingles = stored(_item_shingles(items), "benchmark_shingles")
    allowed = F.floor(F.col("size") * F.lit(1 - threshold) + F.lit(1e-9))
    samples = shingles.where(F.col("place") <= allowed).select("item_id", "shingle")
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    hits = documents.select("doc_id", F.explode(_shingles(F.col("text"))).alias("shingle"))
    samples = stored(samples, "benchmark_samples")
    candidates = stored(
        hits.join(broadcast_if_small(samples, BROADCAST_ROWS), "shingle").select("doc_id", "item_id").distinct(),
        "benchmark_candidates",
    )
    found = stored(candidates.select("doc_id").distinct(), "benchmark_documents")
    texts = documents.join(broadcast_if_small(found, BROADCAST_ROWS), "doc_id", "left_semi")
    shared = (
        texts.select("doc_id", F.explode(_shingles(F.col("text"))).alias("shingle"))
        .join(broadcast_if_small(shingles, BROADCAST_ROWS), "shingle")
        .select("doc_id", "item_id", "size", "shingle")
        .distinct()
        .groupBy("doc_id", "item_id", "size")
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") >= F.col("size") - allowed)
    )
    return shared.join(candidates, ["doc_id", "item_id"], "left_semi").select(
        "doc_id",
        "item_id",
        "n_shared",
        F.col("size").cast("long").alias("n_shingles"),
        (F.col("n_shared") / F.col("size")).alias("containment"),
    )


def short_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id of every item of one to four words whose whole word sequence a document has."""
    sized = items.where("item_id IS NOT NULL").select("item_id", "text", F.size(_words(F.col("text"))).alias("size"))
    long = sized.where(F.col("size") >= SHINGLE).select("item_id")
    short = stored(sized.where(F.col("size").between(1, SHINGLE - 1)).join(long, "item_id", "left_anti"), "short_items")
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = documents.select("doc_id").where("false").crossJoin(items.select("item_id").where("false"))
    # Documents are read only for lengths that occur.
    for (length,) in short.select("size").distinct().collect():
        runs = lambda rows, name: rows.select(name, F.explode(_shingles(F.col("text"), length)).alias("run"))
        wanted = runs(short.where(F.col("size") == length), "item_id")
        found = found.unionByName(
            runs(documents, "doc_id").join(broadcast_if_small(wanted, BROADCAST_ROWS), "run").select("doc_id", "item_id")
        )
    return found.distinct()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that documents of ``documents`` contain; ``short`` marks those under five words."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    documents, items = read("documents"), read("benchmark")
    whole = {"n_shared": F.lit(1).cast("long"), "n_shingles": F.lit(1).cast("long"), "containment": F.lit(1.0), "short": F.lit(True)}
    return contained_items(documents, items).withColumn("short", F.lit(False)).unionByName(
        short_items(documents, items).withColumns(whole)
    )
