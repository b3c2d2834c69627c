from __future__ import annotations

import random

from tastemap.llm import chosen_path
from tastemap.llm.chosen_path import near_duplicate_classes, near_duplicate_links


def brute_force(rows):
    """Class and number of links of each document, from all pairs."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets[doc] = grams or ({tuple(words)} if words else set())
    links = {
        a: [b for b in sets if a != b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
        for a in sets
    }
    out = {}
    for doc in sets:
        seen, todo = {doc}, [doc]
        while todo:
            todo += (new := set(links[todo.pop()]) - seen)
            seen |= new
        out[doc] = (max(seen), len(links[doc]))
    return out


def made_up_rows():
    """Invented texts: groups of copies with a few changed words, and odd rows."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(500)}"
    rows = []
    for size in (1, 1, 2, 3, 8, 60):
        base = [word() for _ in range(rng.randint(60, 200))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((rng.randrange(10**12), " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " "), (4, "a b"), (5, "a\nb"), (6, "a b c"), (7, "q " * 50), (8, "q " * 70)]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    want = brute_force(rows)
    for part_size, block in ((200, 500), (5, 7)):
        monkeypatch.setattr(chosen_path, "PART_SIZE", part_size)
        monkeypatch.setattr(chosen_path, "BLOCK", block)
        documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        got = near_duplicate_links(documents, recall=0.999999).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in got} == want
        got = near_duplicate_classes(documents, recall=0.999999).collect()
        assert {r.doc_id: r.class_id for r in got} == {doc: found for doc, (found, _) in want.items()}


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", 0), (1, "a b c d e f", 0), (2, "a b c d e f", 1), (None, "a b c d e f", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = sorted(near_duplicate_links(documents).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2, 2), (1, 2, 2), (2, 2, 2), (None, None, 0)]
    assert near_duplicate_links(documents.limit(0)).count() == 0
    got = sorted(near_duplicate_classes(documents).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 2), (1, 2), (2, 2), (None, None)]
    assert near_duplicate_classes(documents.limit(0)).count() == 0


def test_large_part_of_several_classes(spark, monkeypatch):
    """Chains of texts that share a long beginning: neighbours are linked, their ends are not."""
    monkeypatch.setattr(chosen_path, "PART_SIZE", 3)
    monkeypatch.setattr(chosen_path, "BLOCK", 4)
    monkeypatch.setattr(chosen_path, "HUBS", 1)
    monkeypatch.setattr(chosen_path, "BLOCK_SHINGLES", 500)
    words = [f"w{i}" for i in range(400)]
    rows = [
        (chain * 100 + step, " ".join(words[:60] + [f"c{chain}"] * 1 + words[100 + 4 * step + 150 * chain :][:40]))
        for chain in range(2)
        for step in range(12)
    ]
    want = {doc: found for doc, (found, _) in brute_force(rows).items()}
    assert len(set(want.values())) > 1
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_classes(documents, recall=0.999999).collect()
    assert {r.doc_id: r.class_id for r in got} == want
