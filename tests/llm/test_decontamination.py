from __future__ import annotations

import random
import re

from tastemap.llm import decontamination
from tastemap.llm.decontamination import benchmark_leaks, contained_items


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_equals_brute_force(spark, monkeypatch):
    # Invented items, hidden in longer invented texts with a few words changed.
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 50)))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "one two three four five"), (None, "a b c d e f g"), (103, items[5][1])]
    rows = []
    for doc in range(200):
        words = [word() for _ in range(rng.randint(0, 300))]
        if doc % 2:
            item = (rng.choice(items[:40])[1]).upper().split()
            for _ in range(rng.randint(0, 2)):
                item[rng.randrange(len(item))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = item
        rows.append((doc, rng.choice([" ", ", ", "## "]).join(words), 1))
    rows += [(900, None, 1), (901, "", 1), (None, items[20][1], 1), (902, "One, two; three -- four five!", 1)]
    want = {}
    for doc, text, _ in rows:
        for item, passage in items:
            own = grams(passage)
            if doc is not None and item is not None and own and 5 * len(own & grams(text)) >= 4 * len(own):
                want[doc, item] = (len(own & grams(text)), len(own))
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (500_000, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
        got = contained_items(documents, benchmark).collect()
        assert {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in got} == want
        assert len(got) == len(want) > 40
    assert contained_items(documents.limit(0), benchmark).count() == 0
    assert contained_items(documents, benchmark.limit(0)).count() == 0


def test_short_items_are_marked(spark, tmp_path):
    # Invented items and documents.
    items = [(1, "Blue whale"), (2, "seven"), (3, "one two three four five"), (4, "?"), (5, "whale blue sea")]
    rows = [(1, "A BLUE, whale! A blue whale."), (2, "blue and whale"), (3, "seventy"), (4, "One two three four five seven"), (5, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.item_id, r.short) for r in benchmark_leaks(spark, str(tmp_path)).collect())
    assert got == [(1, 1, True), (4, 2, True), (4, 3, False)]
