"""Find licences in texts with ordered signature rules.

One pass of an Aho-Corasick automaton tells which keywords a text has, and only the rules of these
are matched.  Of the detections, one inside another is dropped, and of two that overlap the one whose
rule comes first stays.  A few well-known phrases are listed at every place, whatever overlaps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.license_rules import CERTAINTY, PHRASES, Rule, read_rules, whole_words

# Lower-case ASCII letters; every other ASCII character that is no digit parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
SPAN = "struct<label:string,kind:string,start:long,end:long,phrase:boolean>"


class Found(NamedTuple):
    start: int
    end: int
    order: int


@cache
def _rules() -> tuple[list[Rule], list[Rule]]:
    phrases = [Rule(label, "name", phrase, whole_words(phrase)) for phrase, label in PHRASES.items()]
    return read_rules(), phrases


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword in {rule.keyword for rules in _rules() for rule in rules}:
        found.add_word(keyword, keyword)
    found.make_automaton()
    return found


def resolve(found: list[Found]) -> list[Found]:
    """Detections without overlaps, by place: outer ones first, then those of the earlier rule."""
    kept: list[Found] = []
    reach = 0
    for x in sorted(found, key=lambda x: (x.start, -x.end, x.order)):
        if x.end <= reach:
            continue
        reach = x.end
        while kept and x.start < kept[-1].end and x.order < kept[-1].order:
            kept.pop()
        if not kept or x.start >= kept[-1].end:
            kept.append(x)
    return kept


def scan(text: bytes) -> tuple[int, list[dict]]:
    """Number of words of a text, and its detections with their places in words (end exclusive)."""
    words = text.translate(WORD_BYTES).split()
    # One character for each byte, so that places in the text stay cheap to count.
    flat = b" ".join(words).decode("latin-1")
    present = {keyword for _, keyword in _keywords().iter(flat)}
    if not present:
        return len(words), []
    rules, phrases = _rules()
    matches = lambda among: [
        Found(*m.span(), i) for i, rule in enumerate(among) if rule.keyword in present for m in rule.pattern.finditer(flat)
    ]
    spans = [(x, rules[x.order], False) for x in resolve(matches(rules))]
    spans += [(x, phrases[x.order], True) for x in matches(phrases)]
    spans.sort(key=lambda x: (x[0].start, x[0].end, x[2]))
    listed, at, word = [], 0, 0
    for x, rule, phrase in spans:
        word += flat.count(" ", at, x.start)
        at = x.start
        end = word + flat.count(" ", x.start, x.end) + 1
        listed.append({"label": rule.label, "kind": rule.kind, "start": word, "end": end, "phrase": phrase})
    return len(words), listed


def find_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, found for every row of ``documents`` (doc_id, text); a null text is empty.

    ``found`` lists label, kind, start and end (words from 0, end exclusive) by place; ``phrase`` marks
    the well-known phrases.  Repeated rows and equal or null ids are kept as they are.
    """
    kind = pa.struct(
        [("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [scan(x.as_py() or b"") for x in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([n for n, _ in read], pa.int64()), pa.array([x for _, x in read], pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, found array<{SPAN}>"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document of ``documents``: labels, places of the well-known phrases, certainty."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("found", lambda x: x["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    starts = F.transform(phrases, lambda x: x["start"])
    certainty = F.create_map(*(F.lit(x) for pair in CERTAINTY.items() for x in pair))
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: certainty[x["kind"]])), F.lit(0.0)).alias("score"),
    )
