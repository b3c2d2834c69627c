from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemap.llm.language_id import DIMENSIONS, SYMBOLS, document_languages, identify, learn_prototypes, profiles


def plain_profile(text):
    """Sum of the bound vectors of every three letters, one at a time; a to z and blanks only."""
    vectors = np.random.RandomState(7).choice(np.array([-1, 1], dtype=np.float32), (SYMBOLS, DIMENSIONS))
    codes = [ord(c) - 96 if c != " " else 0 for c in f" {' '.join(text.split())} "]
    total = np.zeros(DIMENSIONS)
    for a, b, c in zip(codes, codes[1:], codes[2:]):
        total += vectors[a] * np.roll(vectors[b], 1) * np.roll(vectors[c], 2)
    return total / np.linalg.norm(total)


def test_profiles_equal_a_plain_sum_whatever_the_neighbours():
    texts = ["the cat", "a", "le chat et les chiens", "the   cat", "zebra " * 300]
    alone = [next(profiles(pa.array([text])))[0][0] for text in texts]
    together = next(profiles(pa.array([*texts, None, ""])))[0]
    for text, one, other in zip(texts, alone, together):
        assert np.allclose(one, plain_profile(text), atol=1e-5) and np.allclose(one, other, atol=1e-5)


def test_odd_rows(spark):
    rows = [
        (1, "the cat and the dog", "en"), (2, "le chat et les chiens", "fr"), (3, None, "en"), (4, "12 34 !?", "fr"),
        (5, "", None), (6, "THE CAT", None), (7, "les\0chats\0et", None), (8, "chat " * 50_000, None),
        (None, "the dog", None), (9, "猫", "en"), (10, "a", None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    prototypes = learn_prototypes(documents)
    assert list(prototypes) == ["en", "fr"]
    got = {r.doc_id: r for r in identify(documents, prototypes).collect()}
    assert {k: r.lang_pred for k, r in got.items() if k not in (9, 10)} == {
        1: "en", 2: "fr", 3: "und", 4: "und", 5: "und", 6: "en", 7: "fr", 8: "fr", None: "en",
    }
    assert got[10].lang_pred in ("en", "fr") and all(0 <= r.score <= 1 for r in got.values())
    none = documents.limit(0)
    assert identify(documents, learn_prototypes(none)).where("lang_pred != 'und'").count() == 0
    assert identify(none, prototypes).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    held_out = document_languages(spark, folder).where("held_out").drop("lang")
    rows = held_out.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert rows.where("lang = lang_pred").count() > 0.95 * rows.count()
