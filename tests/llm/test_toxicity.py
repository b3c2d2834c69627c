from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from tastemap.llm.toxicity import ALPHA, BETA, EPOCHS, L1, L2, fit_ftrl, score, text_features, toxicity_scores, train


def plain_ftrl(rows, labels):
    """The published algorithm, one coordinate at a time."""
    z, n, bias, bias_n = {}, {}, 0.0, 0.0

    def weight(i):
        if abs(z.get(i, 0.0)) <= L1:
            return 0.0
        return -(z[i] - math.copysign(L1, z[i])) / ((BETA + math.sqrt(n[i])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            w = {i: weight(i) for i in row.tolist()}
            gradient = 1 / (1 + math.exp(-bias - sum(w.values()))) - label
            for i in w:
                rate = (math.sqrt(n.get(i, 0.0) + gradient**2) - math.sqrt(n.get(i, 0.0))) / ALPHA
                z[i] = z.get(i, 0.0) + gradient - rate * w[i]
                n[i] = n.get(i, 0.0) + gradient**2
            bias_n += gradient**2
            bias -= ALPHA / (BETA + math.sqrt(bias_n)) * gradient
    return bias, {i: weight(i) for i in z if weight(i)}


def test_ftrl_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    rows = [np.unique(np.append(rng.integers(10, 200, 15), [5, 6] if y else [8])).astype(np.int32) for y in labels]
    model, (bias, weights) = fit_ftrl(rows, labels), plain_ftrl(rows, labels)
    assert abs(model.bias - bias) < 1e-9 and len(weights) >= 3
    assert dict(zip(model.features.tolist(), model.weights.round(9).tolist())) == {i: round(w, 9) for i, w in sorted(weights.items())}


def test_features_of_words_pairs_and_skips():
    features, rows = text_features(pa.array(["Bad, dog!", None, "", "bad dog", "bad"]))
    per_row = [set(features[rows == i]) for i in range(5)]
    assert per_row[0] == per_row[3] and len(per_row[0]) > len(per_row[4]) > 0
    assert not per_row[1] and not per_row[2]
    assert per_row[4] < per_row[3]


def test_ftrl_finds_the_one_feature_that_matters():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 600)
    rows = [np.unique(np.append(rng.integers(10, 5000, 30), [7] if y else [])).astype(np.int32) for y in labels]
    model = fit_ftrl(rows, labels)
    assert model.features[np.argmax(model.weights)] == 7
    assert len(model.features) < 1500


def test_separates_made_up_insults_and_handles_odd_rows(spark):
    # Invented sentences; "zonk" and "blorg" stand for insults.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.choice('abcdefghij')}{rng.choice('klmnopqrst')}" for _ in range(rng.randint(5, 60))]
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Zonk!", "blorg"]))
        rows.append((i, " ".join(words), i))
        labels.append((i, int(i % 5 == 0)) if i % 7 else (i, None))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "x" * 200_000, 0), (None, "blorg", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = score(documents, model).collect()
    assert len(got) == len(rows) and all(0 <= r.toxicity <= 1 for r in got)
    right = [(r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and r.doc_id < 600]
    assert sum(right) >= 0.98 * len(right)
    assert all(r.toxicity < 0.5 for r in got if r.doc_id in (1000, 1001, 1002))
    empty = train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(documents.limit(0), empty).count() == 0


def test_held_out_accuracy(spark, data_root):
    scores = toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scores.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    # Cross-validation inside the training rows gives a recall of 0.77 to 0.91 at this size.
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.75
    assert n.get((0, 1), 0) / n[0, 0] < 0.01
