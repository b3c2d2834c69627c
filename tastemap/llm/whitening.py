"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Every partition follows the spectrum of its vectors by rank-one updates, and the spectra of all
partitions are merged in the same way, in a tree.  One more pass over the vectors, projected on the
basis found, corrects what rounding has left (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.spectrum import Spectrum, merge, spectrum_of
from tastemap.llm.storage import stored

# Vectors are compared and fitted in steps of 1 / STEPS.
STEPS = 256
# A component with a smaller share of the variance is rounding.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    n: int
    sums: tuple[int, ...]
    components: np.ndarray  # one unit column for each component
    variances: np.ndarray  # falling
    total_variance: float

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean()) @ self.components / np.sqrt(self.variances)


def usable(embeddings: DataFrame, vector: str, *keep: str) -> DataFrame:
    """``keep`` and x, the vector in whole steps; vectors that are null or have a null, NaN or infinite entry go."""
    wrong = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    entries = F.transform(vector, lambda c: c.cast("double"))
    return (
        embeddings.select(*keep, entries.alias("x"))
        .where(F.col("x").isNotNull() & ~F.exists("x", wrong))
        .withColumn("x", F.transform("x", lambda c: F.floor(c * STEPS).cast("long")))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], object], both: Callable):
    """``of`` of every batch of vectors, combined by ``both`` in a tree of tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column("x")))
                found = part if found is None else both(found, part)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"found": [pickle.dumps(found)]})

    return vectors.select("x").mapInArrow(run, "found binary").rdd.map(lambda row: pickle.loads(row.found)).treeReduce(both)


def fit(distinct: DataFrame, most: int) -> Whitening:
    """The ``most`` strongest components of the vectors x, which all have one length."""
    rough: Spectrum = _total(distinct, spectrum_of, merge)
    mean = rough.mean()
    basis = np.linalg.qr(rough.vectors, mode="complete")[0]

    def scatter(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return y.T @ y

    values, turn = np.linalg.eigh(_total(distinct, scatter, np.add) / rough.n)
    total = float(values.sum())
    best = [i for i in np.argsort(-values)[:most] if values[i] > LEAST_SHARE * total]
    return Whitening(rough.n, rough.sums, basis @ turn[:, best], values[best], total)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([np.ones(len(x)), model.apply(x)])
        return y.T @ y

    found = _total(distinct, moments, np.add) / model.n
    return float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(model.variances))).max())


def transform(vectors: DataFrame, model: Whitening, *keep: str) -> DataFrame:
    """``keep``, deviation and whitened for every row of ``vectors``.

    deviation is the exact sum of (n x - sums) squared, or null if it takes more than 63 bits.
    """
    # What is lost beyond 64 bits comes back in the difference, if that fits.
    sums = np.array([s & (1 << 64) - 1 for s in model.sums], dtype=np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            size = (((x - model.mean()) * model.n) ** 2).sum(1)
            exact = ((x * np.int64(model.n) - sums) ** 2).sum(1)
            whitened = pa.array(list(model.apply(x)), pa.list_(pa.float64()))
            columns = [*(batch.column(c) for c in keep), pa.array(exact, mask=size >= 2.0**62.99), whitened]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "deviation", "whitened"])

    kinds = [f"{c} {vectors.schema[c].dataType.simpleString()}" for c in keep]
    return vectors.select(*keep, "x").mapInArrow(run, ", ".join([*kinds, "deviation long", "whitened array<double>"]))


def whitened_embeddings(spark: SparkSession, tables_dir: str, most: int = 4) -> DataFrame:
    """Every usable row of ``embeddings`` on each of the ``most`` strongest components.

    Repeated vectors count once in the fit.  Vectors of another length than most have are left out, and
    so are components without variance: fewer than two different vectors give no rows.
    """
    vectors = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding", "vec_id")
    distinct = stored(vectors.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().where("length > 0")
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    model = None
    if length:
        of_length = F.size("x") == length["length"]
        vectors, distinct = vectors.where(of_length), distinct.where(of_length)
        model = fit(distinct, most)
    if model is None or not len(model.variances):
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    rows = transform(vectors, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
