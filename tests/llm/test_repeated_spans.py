from __future__ import annotations

import random

from tastemap.llm.repeated_spans import remove_spans, repeated_spans


def brute_force(rows, window):
    """Words left in each document, judged window by window."""
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out[doc] = (len(words), len(gone), kept)
    return out


def made_up_rows():
    """Invented texts: copied passages with edits, repeats within one text, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "a b"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 60))] for _ in range(6)]
    rows = []
    for doc in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            piece = list(rng.choice(passages))
            if rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = rng.choice(vocabulary)
            words += piece[rng.randint(0, 5) :] + [rng.choice(vocabulary) for _ in range(rng.randint(0, 9))]
        rows.append((doc * 3 - 7, rng.choice([" ", "\n", " \t"]).join(words)))
    return rows + [(900, None), (901, ""), (902, " \n "), (903, "x " * 300), (904, "x " * 200), (905, "one")]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    for window in (10, 13, 50):
        documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = remove_spans(documents, repeated_spans(documents, window)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute_force(rows, window)
    assert sum(r.n_removed for r in got) > 0


def test_empty_table_and_extra_columns(spark):
    rows = [(1, "a b c d e f", 7, "x"), (2, "z a b c d e f", 7, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int, anchor string")
    got = {r.doc_id: r.kept_text for r in remove_spans(documents, repeated_spans(documents, 4)).collect()}
    assert got == {1: "a b c d e f", 2: "z"}
    none = documents.limit(0)
    assert remove_spans(none, repeated_spans(none, 4)).count() == 0
