"""Delivered rating text files: header removal, typing and quarantine.

The input is a line table (file_name, line_no, value), one row per delivered line,
as produced by ``spark.read.text`` with the file name and line number attached or by a
landing table.  Three kinds of file are told apart by the start of the file's base name:

* ``train_*``  header then ``user,product,rating,epoch_seconds`` (exactly 4 fields)
* ``test_*``   header then ``user,product,rating`` (exactly 3 fields)
* ``truth_*``  no header; ``product,product[,score]`` (at least 2 fields)

Headers are removed by value per file: line 1 of a train or test file is its header and
every line of the same file equal to it is dropped, which also removes headers repeated
inside concatenated files.  Unusable lines never fail a job; each gets the first reason
that applies ('empty', 'field_count', 'bad_id', 'bad_rating') and goes to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemap.functions import text as tx
from tastemap.operators.pairs import normalise_pairs
from tastemap.session import cut_lineage

LINE_COLUMNS = ["file_name", "line_no", "value"]

# Exact field counts of the typed readers; truth files need at least two.
FIELD_RULES = {"train": 4, "test": 3}


def read_delivered_files(spark, paths) -> DataFrame:
    """Line table (file_name, line_no, value) of delivered text files.

    Large files are split and read by several tasks.  Lines are numbered within their split,
    and the line counts of the splits before it, one small row each, give the rest.  A final
    line ending does not create an extra empty line, an empty file has no lines, and carriage
    returns are kept for ``clean_lines`` to handle exactly as in a landed line table.
    """
    if isinstance(paths, str):
        paths = [paths]
    split = ["file_name", "_start"]
    # Stored, so that counts and numbers describe the same reading of the files.
    lines = cut_lineage(
        spark.read.text(list(paths), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return lines.join(splits, split).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )


def is_kind(kind: str):
    """Predicate on ``file_name``: the line belongs to a file of ``kind``."""
    return tx.file_kind(F.col("file_name")) == kind


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed and the file kind attached."""
    return lines.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        tx.strip_carriage_return(F.col("value")).alias("value"),
        tx.file_kind(F.col("file_name")).alias("kind"),
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, kind) without header lines of train and test files.

    Headers are one row per file, joined back on file_name; AQE splits a very large
    file's partition if the join is skewed.
    """
    cleaned = clean_lines(lines)
    headers = cleaned.where((F.col("line_no") == 1) & F.col("kind").isin("train", "test")).select(
        "file_name", F.col("value").alias("_header")
    )
    joined = cleaned.join(headers, "file_name", "left")
    keep = F.col("_header").isNull() | (F.col("value") != F.col("_header"))
    return joined.where(keep).select("file_name", "line_no", "value", "kind")


def _with_once(rows: DataFrame, **columns) -> DataFrame:
    """Add columns that are computed once a row, however many expressions use them.

    Spark puts the expression of a plain column into each place that uses it, and a line would be
    split again for every test of every field.  It doesn't do so with the rows of an array.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def classify_lines(body: DataFrame) -> DataFrame:
    """Parse header-free lines: typed fields plus ``reason`` (null when usable)."""
    f = F.col("_fields")
    nf = F.size(f)
    body = _with_once(body, _fields=tx.fields(F.col("value")))
    body = _with_once(
        body, _user=tx.parse_id(tx.field(f, 0)), _item=tx.parse_id(tx.field(f, 1)), _rating=tx.parse_rating(tx.field(f, 2))
    )
    uid, iid, rating = F.col("_user"), F.col("_item"), F.col("_rating")
    kind = F.col("kind")
    count_ok = (
        F.when(kind == "train", nf == FIELD_RULES["train"])
        .when(kind == "test", nf == FIELD_RULES["test"])
        .when(kind == "truth", nf >= 2)
        .otherwise(F.lit(False))
    )
    reason = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(~count_ok, F.lit("field_count"))
        .when(uid.isNull() | iid.isNull(), F.lit("bad_id"))
        .when(kind.isin("train", "test") & rating.isNull(), F.lit("bad_rating"))
    )
    return body.select(
        "file_name",
        "line_no",
        "value",
        "kind",
        reason.alias("reason"),
        uid.alias("id_1"),
        iid.alias("id_2"),
        rating.alias("rating"),
        F.when(kind == "train", tx.field(f, 3)).alias("ts"),
    )


def _classified(lines: DataFrame, kind: str) -> DataFrame:
    return classify_lines(drop_header_lines(lines).where(F.col("kind") == kind))


def ingest_rating_files(lines: DataFrame) -> DataFrame:
    """Typed training rows: file_name, line_no, user_id, item_id, rating, ts."""
    c = _classified(lines, "train").where(F.col("reason").isNull())
    return c.select(
        "file_name", "line_no", F.col("id_1").alias("user_id"), F.col("id_2").alias("item_id"), "rating", "ts"
    )


def ingest_test_files(lines: DataFrame) -> DataFrame:
    """Typed held-out rows: file_name, line_no, user_id, item_id, rating."""
    c = _classified(lines, "test").where(F.col("reason").isNull())
    return c.select("file_name", "line_no", F.col("id_1").alias("user_id"), F.col("id_2").alias("item_id"), "rating")


def ingest_truth_files(lines: DataFrame) -> DataFrame:
    """Distinct unordered product pairs (item_a < item_b) named by usable truth lines."""
    c = _classified(lines, "truth").where(F.col("reason").isNull())
    return normalise_pairs(c, "id_1", "id_2")


def read_similarity_input(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, user_id, item_id) from train lines with two valid leading ids.

    The similarity jobs only read fields 1 and 2, so rows with a missing or malformed
    rating or time still count.
    """
    body = _with_once(drop_header_lines(lines).where(F.col("kind") == "train"), _fields=tx.fields(F.col("value")))
    f = F.col("_fields")
    uid, iid = tx.parse_id(tx.field(f, 0)), tx.parse_id(tx.field(f, 1))
    return body.select("file_name", "line_no", uid.alias("user_id"), iid.alias("item_id")).where(
        (F.size(f) >= 2) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: (file_name, line_no, value, reason) for every unusable line."""
    c = classify_lines(drop_header_lines(lines).where(F.col("kind").isNotNull()))
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
