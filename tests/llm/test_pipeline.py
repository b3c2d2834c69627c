"""The stages of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, found int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Invented texts: clean ones, one with invented insults, copies, near copies, and a benchmark item inside one.
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(12)
    text = lambda n=80: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    long = text()
    item = text(12)
    rows = [(i, text(), "xx", "a", 1) for i in range(40)]
    rows += [(100, long, None, None, None), (101, long, "xx", "a", 1), (102, long + " more", "xx", "b", 1)]
    rows += [(103, f"{text()} {item} {text()}", "xx", "a", 1), (104, None, "xx", "a", 1), (105, "", "xx", "a", 1)]
    rows += [(106, "same id", "xx", "a", 1), (106, "same id", "xx", "a", 1), (None, "no id", "xx", "a", 1), (None, "no id", "xx", "a", 1)]
    rows += [(200 + i, f"{text(20)} grumbleface snotnose {text(20)}", "xx", "a", 1) for i in range(40)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200), 1) for i in [*range(40), *range(200, 240)]], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    """Sorted ids, with -1 for a null."""
    return sorted(-1 if r.doc_id is None else r.doc_id for r in frame.select("doc_id").collect())


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = [*range(40), 100, 101, 102, 103, 104, 105, 106, 106]
    kept = stages["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == sorted([-1, -1, *clean])
    # Rows that share id and text share their verdict; without an id, copies can't be told apart and stay.
    kept = stages["exact_dedup"](spark, docs.where("doc_id IS NULL OR doc_id < 200"), folder)
    assert kept.columns == docs.columns and ids(kept) == [-1, -1, *range(40), 101, 102, 103, 105, 106, 106]
    kept = stages["near_duplicates"](spark, docs.where("doc_id IN (0, 100, 101, 102, 104, 105, 106) OR doc_id IS NULL"), folder)
    assert ids(kept) == [-1, -1, 0, 102, 104, 105, 106, 106]
    kept = stages["benchmark_decontamination"](spark, docs.where("doc_id IS NULL OR doc_id BETWEEN 100 AND 106"), folder)
    assert ids(kept) == [-1, -1, 100, 101, 102, 104, 105, 106, 106]
    packed = stages["packing"](spark, docs.where("doc_id < 40 OR doc_id > 102 AND doc_id < 107"), folder)
    assert sorted(packed.select(F.explode("doc_ids")).toPandas()["col"]) == [*range(40), 103, 106, 106]
    for stage in stages.values():
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run_keeps_every_clean_document(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    left = packed.select(F.explode("doc_ids").alias("doc_id")).where("doc_id IS NOT NULL")
    assert ids(left) == [*range(40), 102, 106, 106]
