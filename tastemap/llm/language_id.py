"""Tell a text's language with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound into one vector:
each letter's vector is rotated by its place in the run, and the three are multiplied.  A text's
profile is the sum of its runs, a language's prototype the sum of its texts' profiles at equal
length, and a text belongs to the language whose prototype is nearest by cosine (Joshi, Halseth
and Kanerva, 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.words import chunks

DIMENSIONS = 1024
# Symbol 0 is any gap between words, 1 to 26 are a to z; other letters share the rest.
SYMBOLS = 64
RUN = 3
CELLS = 1 << 22

_cache: dict[str, np.ndarray] = {}


def _symbols() -> np.ndarray:
    """Symbol of every Unicode code point, in lower case; built once per process."""
    if "symbols" not in _cache:
        table = np.zeros(0x110000, dtype=np.uint8)
        for point in range(0x110000):
            if (char := chr(point)).isalpha():
                code = ord(char.lower()[0])
                table[point] = code - 96 if 97 <= code <= 122 else 27 + code * 31 % (SYMBOLS - 27)
        _cache["symbols"] = table
    return _cache["symbols"]


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each run of symbols, a row each."""
    letters = np.random.RandomState(7).choice(np.array([-1, 1], dtype=np.float32), (SYMBOLS, DIMENSIONS))
    bound = np.ones((len(runs), DIMENSIONS), dtype=np.float32)
    for place in range(RUN):
        bound *= np.roll(letters, place, axis=1)[runs // SYMBOLS**place % SYMBOLS]
    return bound


def profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit-length profiles of some texts at a time, and whether each text has a letter."""
    for low in range(0, len(texts), 256):
        group = texts.slice(low, 256)
        # With a gap on either side, so that the runs of a text begin and end inside it.
        points = np.frombuffer("".join(f" {x or ''} " for x in group.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        rows = np.repeat(np.arange(len(group)), pc.fill_null(pc.utf8_length(group), 0).to_numpy(zero_copy_only=False) + 2)
        symbols = _symbols()[points].astype(np.int32)
        letters = np.bincount(rows[symbols > 0], minlength=len(group)) > 0
        # One gap stands for any number of other characters in a row.
        used = np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0) | (rows[1:] != rows[:-1]))[: len(symbols)]
        symbols, rows = symbols[used], rows[used]
        out = np.zeros((len(group), DIMENSIONS), dtype=np.float32)
        if len(symbols) >= RUN:
            inside = rows[: 1 - RUN] == rows[RUN - 1 :]
            runs = sum(symbols[i : len(symbols) - RUN + 1 + i] * SYMBOLS**i for i in range(RUN))[inside]
            rows = rows[: 1 - RUN][inside]
            seen = np.zeros(SYMBOLS**RUN, dtype=bool)
            seen[runs] = True
            distinct = np.flatnonzero(seen)
            place = np.cumsum(seen) - 1
            step = max(1, CELLS // len(group))
            column = place[runs]
            for at in range(0, len(distinct), step):
                width = min(step, len(distinct) - at)
                here = (column >= at) & (column < at + width) if len(distinct) > step else slice(None)
                counts = np.bincount(rows[here] * width + column[here] - at, minlength=len(group) * width)
                counts = counts.reshape(len(group), width).astype(np.float32)
                out += counts @ _run_vectors(distinct[at : at + width])
        yield out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), letters


def learn_prototypes(documents: DataFrame) -> dict[str, np.ndarray]:
    """A unit-length prototype per value of ``lang``, from all rows of ``documents`` (text, lang).

    Tasks return one partial sum per language; rows without a language or a letter are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch, "text"):
                langs, at = np.array(part.column("lang").to_pylist()), 0
                for vectors, letters in profiles(part.column("text")):
                    own = langs[at : at + len(vectors)]
                    at += len(vectors)
                    for lang in set(own[letters]):
                        sums[lang] = sums.get(lang, 0) + vectors[letters & (own == lang)].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    partial = documents.where("lang IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, vector array<double>")
    rows = (
        partial.select("lang", F.posexplode("vector").alias("i", "x"))
        .groupBy("lang", "i")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("vector"))
        .select("lang", "vector.x")
        .orderBy("lang")
        .collect()  # one row of fixed length per language
    )
    return {r.lang: np.array(r.x) / max(np.linalg.norm(r.x), 1e-9) for r in rows}


def identify(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred, score: the nearest language and its cosine, not below 0.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when
    there are no prototypes.  Of equally near languages the first by name is taken.
    """
    shared = documents.sparkSession.sparkContext.broadcast(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value, "und"], dtype=object)
        known = np.array([*shared.value.values()], dtype=np.float32).reshape(-1, DIMENSIONS)
        for batch in batches:
            for part in chunks(batch, "text"):
                found, scores = [], []
                for vectors, letters in profiles(part.column("text")):
                    near = np.column_stack([vectors @ known.T, np.full(len(vectors), -2.0)])
                    best = np.where(letters, near.argmax(axis=1), len(names) - 1)
                    found.append(names[best])
                    scores.append(np.clip(near[np.arange(len(best)), best], 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.concatenate(found), pa.string()),
                        pa.array(np.concatenate(scores).astype(np.float64)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document of ``documents``; a third of them is held out of learning."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    prototypes = learn_prototypes(documents.where(~held_out))
    return identify(documents, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
