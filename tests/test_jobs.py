"""Jobs without a reference statement, checked by accuracy, brute force or round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastemap.operators import minhash, similarity
from tastemap.plans import ratings
from tastemap.plans import similarity as similarity_jobs
from tastemap.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _mean_rmse(train, scored):
    mean = train.agg(F.avg("rating")).first()[0]
    return scored.select(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]


def test_factors_reproduce_predictions(spark, tables_dir):
    factors = ratings.fit_als_factors(spark, tables_dir)
    assert factors.where(F.size("features") != 10).count() == 0
    users = factors.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("pu"))
    items = factors.where("side = 'item'").select(F.col("id").alias("item_id"), F.col("features").alias("qi"))
    preds = ratings.als_test_predictions(spark, tables_dir)
    dot = F.aggregate(F.zip_with("pu", "qi", lambda x, y: x * y), F.lit(0.0), lambda a, v: a + v)
    joined = preds.join(users, "user_id").join(items, "item_id").withColumn("d", dot)
    assert joined.count() == preds.count()
    assert joined.where(F.abs(F.col("d") - F.col("prediction")) > 1e-9).count() == 0


def test_training_objective_never_rises(spark, tables_dir):
    rows = ratings.als_training_objective(spark, tables_dir).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, 21))
    for a, b in zip(rows, rows[1:]):
        assert b.objective <= a.objective * (1 + 1e-6)


def test_evaluate_als_counts(spark, tables_dir):
    r = ratings.evaluate_als(spark, tables_dir).first()
    assert r.n_requests == tables.test_ratings(spark, tables_dir).count()
    assert r.n_scored + r.n_cold == r.n_requests
    assert r.bin_0 + r.bin_1 + r.bin_2 + r.bin_3 + r.bin_4 == r.n_scored


def test_legacy_pairs_are_the_similar_pairs_of_its_buckets(spark, tables_dir):
    banding = similarity_jobs.CyclicBanding(spark, tables_dir)
    for measure in ("jaccard", "cosine"):
        in_buckets = minhash.candidate_pairs(banding.bands(measure))
        exact = similarity.exact_similar_pairs(banding.inter, measure)
        want = exact.join(in_buckets, ["item_a", "item_b"], "left_semi").select("item_a", "item_b").collect()
        got = similarity_jobs.cyclic_similar_pairs(banding, measure).select("item_a", "item_b").collect()
        assert want and sorted(got) == sorted(want)


def test_quality_sweep_agrees_with_single_runs(spark, tables_dir):
    rows = {(r.measure, r.threshold, r.bands, r.rows): r for r in similarity_jobs.lsh_quality_sweep(spark, tables_dir).collect()}
    assert len(rows) == 54
    affine = {r.measure: r for r in similarity_jobs.lsh_quality_affine(spark, tables_dir).collect()}
    for measure, bands, length in (("jaccard", 24, 3), ("cosine", 48, 2)):
        one, cell = affine[measure], rows[measure, 0.5, bands, length]
        assert (cell.candidates, cell.found, cell.exact) == (one.candidates, one.found, one.exact)
    for (measure, threshold, bands, length), r in rows.items():
        fewer = rows.get((measure, threshold, {24: 10, 48: 24}.get(bands), length))
        assert r.found <= min(r.exact, r.candidates)
        assert fewer is None or (fewer.found <= r.found and fewer.candidates <= r.candidates)


def test_affine_quality_report_is_consistent(spark, tables_dir):
    rows = {r.measure: r for r in similarity_jobs.lsh_quality_affine(spark, tables_dir).collect()}
    for measure, r in rows.items():
        assert r.found <= r.candidates <= r.bucket_pairs
        exact = similarity_jobs.exact_similar_pairs_jaccard if measure == "jaccard" else similarity_jobs.exact_similar_pairs_cosine
        assert r.exact == exact(spark, tables_dir).count()
