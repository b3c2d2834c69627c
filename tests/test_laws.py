"""Laws the jobs promise, checked on the small tables with shuffled and repeated rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tastemap.operators import minhash, pairs, sets, similarity
from tastemap.operators.pairs import pairs_within_groups
from tastemap.plans import ratings
from tastemap.plans import similarity as similarity_jobs
from tastemap.sources import tables


@pytest.fixture(scope="module")
def log(spark, data_root):
    return tables.rating_log(spark, os.path.join(data_root, "sf0.01"), ["item_id", "user_id", "rating"])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_repeats_and_ratings_do_not_change_pairs(log):
    base = similarity.exact_similar_pairs(sets.interactions(log), "jaccard")
    # Every row twice, in another order, with ratings replaced by nulls.
    noisy = log.unionByName(log).withColumn("rating", F.lit(None).cast("double")).orderBy(F.rand(5))
    assert _rows(base) == _rows(similarity.exact_similar_pairs(sets.interactions(noisy), "jaccard"))


def test_jaccard_pairs_are_cosine_pairs(log):
    inter = sets.interactions(log)
    jac = {(r.item_a, r.item_b) for r in similarity.exact_similar_pairs(inter, "jaccard").collect()}
    cos = {(r.item_a, r.item_b) for r in similarity.exact_similar_pairs(inter, "cosine").collect()}
    assert jac <= cos


def test_lsh_is_verified_subset_with_high_recall(log):
    inter = sets.interactions(log)
    for measure in ("jaccard", "cosine"):
        exact = _rows(similarity.exact_similar_pairs(inter, measure))
        found = _rows(similarity.lsh_similar_pairs(inter, measure))
        assert set(found) <= set(exact)
        assert len(found) >= (9 * len(exact)) // 10


def test_identical_sets_always_found(spark, log):
    inter = sets.interactions(log)
    # Copies of three real products under new ids have rater sets identical to theirs.
    picked = [r.item_id for r in inter.select("item_id").distinct().orderBy("item_id").limit(3).collect()]
    copies = inter.where(F.col("item_id").isin(picked)).withColumn("item_id", F.col("item_id") + F.lit(10**15))
    found = {(r.item_a, r.item_b) for r in similarity.lsh_similar_pairs(inter.unionByName(copies), "jaccard").collect()}
    assert all((i, i + 10**15) in found for i in picked)


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_lsh_keeps_recall_at_other_thresholds(log, threshold):
    inter = sets.interactions(log)
    for measure in ("jaccard", "cosine"):
        exact = _rows(similarity.exact_similar_pairs(inter, measure, threshold))
        found = _rows(similarity.lsh_similar_pairs(inter, measure, threshold))
        assert set(found) <= set(exact)
        assert len(found) >= (9 * len(exact)) // 10


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_without_cartesian_products(spark, data_root, log):
    inter = sets.interactions(log)
    d = os.path.join(data_root, "sf0.01")
    for df in (
        similarity.exact_similar_pairs(inter, "jaccard"),
        similarity.lsh_similar_pairs(inter, "cosine"),
        ratings.evaluate_scorer_output(spark, d),
        ratings.cold_start_requests(spark, d),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan


def _raters_with_editions():
    # Made up for the test: products that share a rater or two by chance, and some editions.
    rng = random.Random(5)
    raters = {i: set(rng.sample(range(400), rng.randint(1, 40))) for i in range(150)}
    return raters | {1000 + i: set(list(raters[i])[: len(raters[i]) * 3 // 4 + 1]) for i in range(20)}


@pytest.mark.parametrize("measure", ["jaccard", "cosine"])
def test_outlines_drop_unlike_products_before_counting(spark, measure):
    raters = _raters_with_editions()
    inter = spark.createDataFrame([(i, u) for i, users in raters.items() for u in users], "item_id long, user_id long")
    share = {(a, b): len(raters[a] & raters[b]) for a in raters for b in raters if a < b and raters[a] & raters[b]}
    if measure == "jaccard":
        want = {(a, b) for (a, b), k in share.items() if 3 * k >= len(raters[a]) + len(raters[b])}
    else:
        want = {(a, b) for (a, b), k in share.items() if 4 * k * k >= len(raters[a]) * len(raters[b])}

    tokens = inter.join(similarity.outlines(inter), "item_id")
    condition = similarity.may_reach(measure, 0.5)
    met = pairs_within_groups(tokens, ["user_id"], carry=["n", *similarity.OUTLINE], condition=condition)
    counted = {(r.item_a, r.item_b) for r in met.select("item_a", "item_b").distinct().collect()}
    assert want <= counted
    assert len(counted) < len(want) + len(share) // 20
    assert {(r.item_a, r.item_b) for r in similarity.exact_similar_pairs(inter, measure).collect()} == want


def test_lsh_counts_shared_raters_of_likely_pairs_only(spark, monkeypatch):
    rows = [(i, u) for i, users in _raters_with_editions().items() for u in users]
    inter = spark.createDataFrame(rows, "item_id long, user_id long")
    counted = []
    count_shared = similarity.count_shared
    monkeypatch.setattr(similarity, "count_shared", lambda pairs, known: counted.append(pairs) or count_shared(pairs, known))
    found = similarity.lsh_similar_pairs(inter, "cosine").count()
    assert found >= 20
    assert counted[0].count() <= 2 * found


def test_banding_quality_scores_no_unlike_candidates(spark, tmp_path, monkeypatch):
    rows = [(u, i, 4.0) for i, users in _raters_with_editions().items() for u in users]
    log = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    log.write.parquet(str(tmp_path / "rating_log.parquet"))
    inter = sets.interactions(log)
    exact = similarity.exact_similar_pairs(inter, "jaccard").count()
    found = similarity.lsh_similar_pairs(inter, "jaccard").count()
    counted = []
    monkeypatch.setattr(pairs, "_count_shared", lambda *a, **k: counted.append(a))
    row = similarity_jobs.lsh_quality_affine(spark, str(tmp_path)).where("measure = 'jaccard'").first()
    assert (row.found, row.exact) == (found, exact)
    assert row.candidates > found
    assert not counted


def test_pairs_of_hot_buckets_are_never_shuffled(spark):
    # Few different values, so that most products meet, many of them in several bands.
    signatures = spark.range(60).selectExpr("id AS item_id", "transform(sequence(0, 6), j -> pmod(xxhash64(id, j), 2)) AS signature").cache()
    layout = minhash.Banding("cyclic", 3, 2)
    got = minhash.pairs_at_first_band(signatures, layout, block_size=8)
    want = minhash.candidate_pairs(minhash.lsh_bands(signatures, layout.rows, layout.n_bands))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(tuple(r) for r in want.collect()) and {r[2] for r in rows} >= {1, 2, 3}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join")[0]


def test_candidates_of_full_buckets_are_counted_without_pairs(spark, monkeypatch):
    # Most values are equal, so nearly all products are in one bucket of each band.
    value = "if(pmod(xxhash64(id, j), 5) < 4, 9, pmod(xxhash64(j, id), 3))"
    signatures = spark.range(80).selectExpr("id AS item_id", f"transform(sequence(0, 6), j -> {value}) AS signature").cache()
    joined = []
    plain = minhash.pairs_within_groups
    monkeypatch.setattr(minhash, "pairs_within_groups", lambda *a, **k: joined.append(plain(*a, **k)) or joined[-1])
    for layout in (minhash.Banding("cyclic", 3, 2), minhash.Banding("cyclic", 2, 3)):
        want = minhash.candidate_pairs(minhash.lsh_bands(signatures, layout.rows, layout.n_bands)).count()
        assert minhash.count_candidates(signatures, layout, block_size=8).first().candidates == want > 1000
        assert joined[-1].count() < want // 10
    assert minhash.count_candidates(signatures.limit(0), layout).first().candidates == 0
