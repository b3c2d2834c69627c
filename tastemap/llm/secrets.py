"""Find credentials in texts, and tell live-looking ones from widely copied examples.

Three patterns find key assignments, access keys and long hexadecimal runs.  A fourth looks for
other random-looking tokens.  Every candidate value is hashed and its owners and repositories are
counted over the whole corpus: a value that many owners or repositories have is an example or a
test vector; one that few have looks live, also if a document that leaks it was copied.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.storage import stored

# Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MIN_ASSIGNED = 12
# A random-looking token mixes cases and has this share of digits at least.
MIN_DIGITS = 0.1

SPAN = "struct<kind:string,start:long,end:long,value:string>"


def _random_looking(token: str) -> bool:
    digits = sum(c.isdigit() for c in token)
    return digits >= MIN_DIGITS * len(token) and token.lower() != token != token.upper()


def candidates(text: str) -> list[dict]:
    """Spans of one text in code points, in listing order, with a digest of the secret part."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(kind, *m.span(), m[0]) for m in pattern.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at = reach = 0  # taken spans that start before a token's end, and how far they go
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            at, reach = at + 1, max(reach, taken[at][1])
        if reach <= m.start() and _random_looking(m[0]):
            found.append(("token", *m.span(), m[0]))
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [
        {"kind": kind, "start": start, "end": end, "value": hashlib.sha256(value.encode()).hexdigest()[:32]}
        for kind, start, end, value in found
    ]


def find_candidates(documents: DataFrame) -> DataFrame:
    """doc_id, repository, owner, found: all candidates of every text; a null text has none."""
    keep = ["doc_id", "repository", "owner"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
        )
        for batch in batches:
            found = pa.array([candidates(x.as_py() or "") for x in batch.column("text")], kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], [*keep, "found"])

    return documents.select(*keep, "text").mapInArrow(
        run, f"doc_id long, repository string, owner string, found array<{SPAN}>"
    )


def ownership(found: DataFrame) -> DataFrame:
    """value, repositories, owners: in how many distinct ones each candidate value occurs."""
    values = found.select("repository", "owner", F.explode("found.value").alias("value"))
    # Each level removes repeats before the next one counts, so a hot value stays spread out.
    count = lambda column, name: values.select("value", column).distinct().groupBy("value").agg(F.count(column).alias(name))
    return count("repository", "repositories").join(count("owner", "owners"), "value")


def scan_secrets(documents: DataFrame, max_owners: int = 4, max_repositories: int = 10) -> DataFrame:
    """doc_id, found for every row of ``documents`` (doc_id, text, repository, owner).

    ``found`` lists kind, start, end, value, repositories, owners and live of each span by place.
    live is true for values of at most ``max_owners`` owners and ``max_repositories`` repositories; one
    of more is a copied example.
    A null owner or repository is not counted.  Rows with equal ids are told apart.
    """
    texts = documents.select(
        "doc_id", "text", F.col("repository").cast("string"), F.col("owner").cast("string")
    )
    scanned = stored(find_candidates(texts).withColumn("row", F.monotonically_increasing_id()), "secret_candidates")
    spans = scanned.select("row", F.inline("found")).join(ownership(scanned), "value")
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    spans = spans.withColumn("live", few)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = spans.groupBy("row").agg(
        F.sort_array(
            F.collect_list(
                F.struct("start", order.alias("order"), "end", "kind", "value", "repositories", "owners", "live")
            )
        ).alias("found")
    )
    return scanned.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("found", F.array()).alias("found")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``: counts, places, and which of them look live.

    A source is an owner and each of its documents a repository of its own.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(documents.withColumns({"repository": F.col("doc_id"), "owner": F.col("source")}))
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    places = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(places(F.filter("found", lambda x: x["kind"] != "token")), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
        places(F.filter("found", lambda x: x["live"])).alias("live_spans"),
    )
