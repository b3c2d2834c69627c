"""Remove long word sequences that an earlier document already has.

Every run of ``window`` consecutive words is an edge of a de Bruijn graph of the corpus.
Listing all edges would shuffle many times the text, so the graph is compacted first:

1. Each edge is filed under its *anchor*, the run of half the length inside it with the
   lowest hash.  The choice depends on the edge's words alone, so equal edges have equal
   anchors.  Neighbouring edges with the same anchor form a path.
2. A path on which all documents with that anchor agree has no branch.  Its documents are
   those of each of its edges, so one row decides all of them.
3. Only paths that branch, at the ends of a copied passage or round an edit, are expanded
   into single edges and compared one by one.

Rows carry their source coordinates (document and word position), from which the removed
ranges are put together.  Keys are two independent 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.llm.words import RangeHash, chunks, mix, split_words

WINDOW = 50
POSITION_BITS = 30


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbours, in a logarithmic number of passes."""
    low, span = values, 1
    while span * 2 <= size:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = size - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _paths(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Runs of edges with one anchor: text number, anchor, content and first and last edge."""
    words = split_words(texts)
    n, half = len(words.hashes) - window + 1, window // 2
    if n <= 0:
        return {}
    hashed = RangeHash(words.hashes)
    at = np.arange(len(words.hashes) - half + 1)
    anchors = hashed(at, at + half)
    mask = np.uint64((1 << POSITION_BITS) - 1)
    lowest = _sliding_min((anchors & ~mask) | at.astype(np.uint64), window - half + 1)
    edges = np.flatnonzero(words.rows[:n] == words.rows[window - 1 :])
    if not len(edges):
        return {}
    anchor_at = (lowest[edges] & mask).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor_at, prepend=-1))
    low, high = edges[new], edges[np.append(new[1:], len(edges)) - 1]
    anchor_at, rows = anchor_at[new], words.rows[low]
    shape = mix(((anchor_at - low) << 32 | (high - low)).astype(np.uint64))
    offset = words.first()[rows]
    return {
        "row": rows,
        "anchor": anchors[anchor_at].view(np.int64),
        "path": (hashed(low, high + window) ^ shape).view(np.int64),
        "first": low - offset,
        "last": high - offset,
    }


def corpus_paths(documents: DataFrame, window: int) -> DataFrame:
    """doc_id, anchor, path, first, last: every path of every text, ends inclusive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                if found := _paths(part.column("text"), window):
                    ids = part.column("doc_id").take(pa.array(found.pop("row")))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *map(pa.array, found.values())], ["doc_id", *found]
                    )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, anchor long, path long, first long, last long"
    )


def _expand(documents: DataFrame, branching: DataFrame, window: int) -> DataFrame:
    """doc_id, anchor, edge, first: each edge of the branching paths, hashed from its text."""
    wanted = branching.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("paths"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                paths = part.column("paths")
                row = np.repeat(np.arange(len(paths)), paths.value_lengths().to_numpy(zero_copy_only=False))
                anchor, first, last = (x.to_numpy(zero_copy_only=False) for x in paths.flatten().flatten())
                size = last - first + 1
                path = np.repeat(np.arange(len(size)), size)
                step = np.arange(len(path)) - np.repeat(np.cumsum(size) - size, size)
                at = first[path] + step
                start = at + words.first()[row[path]]
                edges = RangeHash(words.hashes)(start, start + window)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row[path])),
                        pa.array(anchor[path]),
                        pa.array(edges.view(np.int64)),
                        pa.array(at),
                    ],
                    ["doc_id", "anchor", "edge", "first"],
                )

    return (
        documents.select("doc_id", "text")
        .join(wanted.hint("shuffle_hash"), "doc_id")
        .mapInArrow(run, "doc_id long, anchor long, edge long, first long")
    )


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, start, end: word ranges (end exclusive) that an earlier document also has.

    Ranges may overlap.  Earlier means a smaller doc_id.  Rows without a doc_id or with fewer
    than ``window`` words take no part; rows that share a doc_id count as one document.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    paths = stored(corpus_paths(documents, window), "span_paths")
    # Aggregates are stored before they are joined back: the join then has a shuffle of its own,
    # in which Spark can split the rows of a very common passage.
    anchors = (
        paths.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source"),
            F.max("doc_id").alias("latest"),
            (F.min("path") != F.max("path")).alias("branches"),
        )
        .where("source < latest")
        .drop("latest")
    )
    repeated = stored(
        paths.drop("path").join(stored(anchors, "span_anchors"), "anchor").where("branches OR doc_id > source"), "span_repeats"
    )
    whole = repeated.where("NOT branches").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("end")
    )
    edges = stored(_expand(documents, repeated.where("branches"), window), "span_edges")
    sources = (
        edges.groupBy("anchor", "edge")
        .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("latest"))
        .where("source < latest")
    )
    single = (
        edges.join(stored(sources, "span_sources"), ["anchor", "edge"])
        .where("doc_id > source")
        .select("doc_id", F.col("first").alias("start"), (F.col("first") + window).alias("end"))
    )
    return whole.unionByName(single)


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text: each document without the words in its spans.

    Words are runs without ASCII white space; the kept ones are joined by one space.  A null
    text has no words.
    """
    ranges = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                total, removed, kept = [], [], []
                for text, cut in zip(part.column("text"), part.column("spans")):
                    words = (text.as_py() or "").encode().split()
                    total.append(len(words))
                    if cut.is_valid:
                        start, end = (x.to_numpy() for x in cut.values.flatten())
                        n = len(words) + 1
                        depth = np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))
                        words = [words[i] for i in np.flatnonzero(depth[:-1] == 0)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(total, pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return (
        documents.select("doc_id", "text")
        .join(ranges.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")
    )


def deduplicated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many of them earlier documents repeat in
    sequences of 50 or more, and the SHA-256 of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    cleaned = remove_spans(documents, repeated_spans(documents))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
