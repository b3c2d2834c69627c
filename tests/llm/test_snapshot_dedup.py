from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import fuse_filter, snapshot_dedup
from tastemap.llm.snapshot_dedup import exact_duplicates, older_half, open_snapshot, store_snapshot


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000, 50_000])
def test_filter_knows_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    built = fuse_filter.build(np.append(keys, keys))
    assert built.contains(keys).all()
    assert built.contains(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)).mean() < 0.01
    assert len(built.slots) <= 1.3 * n + 600


def brute_force(rows):
    ids = defaultdict(list)
    for doc, text in rows:
        ids[text or ""].append(doc)
    return {
        doc: (max(ids[text or ""]), len(ids[text or ""]), doc == max(ids[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for doc, text in rows
    }


@pytest.mark.parametrize("shard", [100_000, 20])
def test_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(snapshot_dedup, "KEYS_PER_SHARD", shard)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "long " * 5000] + [f"t{i}" for i in range(60)]
    rows = [(i, texts[i * i % len(texts)]) for i in range(200)] + [(i, "hot") for i in range(200, 300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for old in (older_half(documents), F.lit(True), F.lit(False), F.col("doc_id") % 3 == 0):
        got = exact_duplicates(documents, old).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(rows)
        assert len(got) == len(rows)


def test_odd_rows(spark):
    rows = [(None, "x", 1), (None, "y", 1), (7, "x", 1), (3, "z", 1), (3, "z", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, old int")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents, older_half(documents)).collect()), key=str)
    assert got == [(3, 3, 2, True), (3, 3, 2, True), (7, 7, 2, True), (None, 7, 2, False), (None, None, 1, True)]
    none = documents.limit(0)
    assert exact_duplicates(none, older_half(none)).count() == 0


def test_a_stored_snapshot_serves_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshot_dedup, "KEYS_PER_SHARD", 10)
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    old = [(i, f"t{i % 30}") for i in range(50)]
    store_snapshot(frame(old), f"{tmp_path}/snapshot")

    def no_build(keys):
        raise AssertionError("a filter was built again")

    monkeypatch.setattr(fuse_filter, "build", no_build)
    for batch in ([(60, "t3"), (61, "new"), (62, "new")], [(100 + i, f"t{i}") for i in range(400)]):
        got = exact_duplicates(frame(old + batch), F.col("doc_id") < 50, open_snapshot(spark, f"{tmp_path}/snapshot")).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == brute_force(old + batch)
