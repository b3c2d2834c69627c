"""Score texts for toxicity with a sparse logistic regression trained by FTRL-proximal.

Features are hashed words, their stems (the first bytes, which endings leave alone), word pairs
and pairs with one word between them (skip-grams), each counted once per text.  FTRL-proximal (McMahan et al., 2013) gives every feature a learning rate
of its own and keeps most weights at exactly zero, so the model is a short list of weights that
fits in every task whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.llm.words import BASE, NON_LETTERS, chunks, mix, split_words

FEATURE_BITS = 22
STEM_BYTES = (4, 6)
# Training rows: at most so many of each label, those with the lowest hashed ids.
MAX_ROWS_PER_LABEL = 5_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0


class Model(NamedTuple):
    """Bias and the non-zero weights; ``features`` is sorted."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and their text numbers, repeats included."""
    words = split_words(pc.utf8_lower(texts), NON_LETTERS, STEM_BYTES)
    h, rows = words.hashes, words.rows
    found = [h, *(mix(stem + np.uint64(n)) for stem, n in zip(words.stems, STEM_BYTES))]
    owners = [rows] * len(found)
    for gap in (1, 2):
        pair = h[:-gap] * np.uint64(BASE) + h[gap:] + np.uint64(gap)
        inside = rows[:-gap] == rows[gap:]
        found.append(mix(pair[inside]))
        owners.append(rows[:-gap][inside])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owners)


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            features, rows = text_features(part.column("text"))
            keys = np.unique(rows.astype(np.int64) << 32 | features)
            ends = np.append(0, np.cumsum(np.bincount(keys >> 32, minlength=part.num_rows)))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), lists], ["doc_id", "toxic", "features"]
            )


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> Model:
    """FTRL-proximal over the rows in the order given."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size), np.zeros(size)
    bias, bias_n = 0.0, 0.0

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * L1 - z[i]
        return np.where(np.abs(z[i]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(epochs):
        for i, label in zip(rows, labels):
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            squared = error * error
            z[i] += error - (np.sqrt(n[i] + squared) - np.sqrt(n[i])) / ALPHA * w
            n[i] += squared
            bias_n += squared
            bias -= ALPHA / (BETA + np.sqrt(bias_n)) * error
    every = weights(np.arange(size))
    kept = np.flatnonzero(every)
    return Model(bias, kept.astype(np.int32), every[kept])


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    A bounded sample is used: per label the ``MAX_ROWS_PER_LABEL`` rows with the lowest hashed
    ids.  The bias is then moved to the share of toxic rows among all labels.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not counts.get(1):
        return Model(-10.0, np.zeros(0, np.int32), np.zeros(0))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled = [labels.where(F.col("toxic") == y).orderBy(*order).limit(MAX_ROWS_PER_LABEL) for y in (0, 1)]
    sample = F.broadcast(sampled[0].unionByName(sampled[1]))  # bounded by MAX_ROWS_PER_LABEL
    rows = documents.select("doc_id", "text").join(sample, "doc_id")
    rows = stored(rows.mapInArrow(_training_features, "doc_id long, toxic int, features array<int>"), "toxicity_rows")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        order = np.argsort(mix(table["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
        lists = [table["features"][int(i)].values.to_numpy() for i in order]
        model = fit_ftrl(lists, table["toxic"].to_numpy()[order])
        fields = [("bias", pa.float64()), ("features", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, (_, kind) in zip(model, fields)], schema=pa.schema(fields))

    fitted = rows.coalesce(1).mapInArrow(fit, "bias double, features array<int>, weights array<double>").first()
    if fitted is None:
        return Model(-10.0, np.zeros(0, np.int32), np.zeros(0))
    used = {y: min(counts.get(y, 0), MAX_ROWS_PER_LABEL) for y in (0, 1)}
    shift = np.log((counts[1] / used[1]) / (counts[0] / used[0])) if used[0] else 0.0
    return Model(float(fitted.bias + shift), np.array(fitted.features, np.int32), np.array(fitted.weights))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1, in place of any earlier one.

    A null or empty text has no features and scores as the bias says.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("toxicity")
    schema = documents.select("*").schema.add("toxicity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, features, weights = shared.value
        dense = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense[features] = weights
        for batch in batches:
            for part in chunks(batch, "text"):
                found, rows = text_features(part.column("text"))
                used = dense[found] != 0
                keys = np.unique(rows[used].astype(np.int64) << 32 | found[used])
                total = bias + np.bincount(keys >> 32, dense[keys & 0xFFFFFFFF], part.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "toxicity"])

    return documents.mapInArrow(run, schema)


def in_test_fold() -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``; a fifth of the labels is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score(documents.select("doc_id", "text"), train(documents, labels.where(~in_test_fold())))
    return scored.select(
        "doc_id",
        in_test_fold().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
