"""Small hand-built inputs with known answers, including ties and odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tastemap.functions import hashing
from tastemap.operators import  minhash, sets, similarity
from tastemap.operators.pairs import normalise_pairs, pairs_within_groups
from tastemap.sources import text_files

# Rater sets over m = 7 users: identical sets, Jaccard ties at 0.5, a cosine tie at 0.5,
# a gap in product ids and a pair (9, 10) that orders differently as text.
RATER_SETS = {0: [0, 1, 2], 1: [0, 1, 2], 2: [0, 1, 3], 3: [4, 5], 4: [5, 6], 9: [3, 4, 6], 10: [2, 3, 4, 6]}


@pytest.fixture()
def rater_sets(spark):
    rows = [(item, user) for item, users in RATER_SETS.items() for user in users]
    return spark.createDataFrame(rows, "item_id bigint, user_id bigint")


def _pairs(df):
    return {(r.item_a, r.item_b) for r in df.select("item_a", "item_b").collect()}


def test_exact_pairs_keep_ties(rater_sets):
    jac = similarity.exact_similar_pairs(rater_sets, "jaccard")
    cos = similarity.exact_similar_pairs(rater_sets, "cosine")
    assert _pairs(jac) == {(0, 1), (0, 2), (1, 2), (9, 10)}
    assert _pairs(cos) == {(0, 1), (0, 2), (1, 2), (3, 4), (9, 10)}
    scores = {(r.item_a, r.item_b): r.similarity for r in cos.collect()}
    assert scores[(3, 4)] == pytest.approx(0.5)
    assert scores[(9, 10)] == pytest.approx(math.sqrt(3) / 2)


def test_cyclic_signature_values(rater_sets):
    sig = minhash.minhash_signatures(rater_sets, 51, "cyclic")
    got = {r.item_id: r.signature[:8] for r in sig.collect()}
    assert got[0] == [0, 1, 2, 2, 1, 1, 4, 0]
    assert got[2] == [0, 1, 1, 3, 1, 3, 3, 0]
    assert got[3] == [4, 5, 3, 1, 3, 2, 1, 0]
    assert got[4] == [5, 0, 0, 0, 0, 0, 0, 0]


def test_cyclic_candidates_and_short_band(rater_sets):
    sig = minhash.minhash_signatures(rater_sets, 51, "cyclic")
    bands = minhash.lsh_bands(sig, 5, 11)
    assert bands.where("band = 10").select(F.size("band_key")).distinct().collect()[0][0] == 1
    assert _pairs(minhash.candidate_pairs(bands)) == {(0, 1), (0, 2), (1, 2), (4, 9), (4, 10), (9, 10)}
    cos_bands = minhash.lsh_bands(sig.select("item_id", F.slice("signature", 1, 31).alias("signature")), 3, 11)
    assert _pairs(minhash.candidate_pairs(cos_bands)) == {(0, 1), (4, 9), (4, 10), (9, 10)}


def test_affine_coefficients_are_fixed():
    assert hashing.affine_coefficients(2) == [(1627820094, 1989239302), (1996228043, 629963345)]


def test_lsh_result_is_verified_subset_with_identical_sets(rater_sets):
    exact = _pairs(similarity.exact_similar_pairs(rater_sets, "jaccard"))
    for family in ("affine", "cyclic"):
        found = _pairs(similarity.lsh_similar_pairs(rater_sets, "jaccard", family=family))
        assert found <= exact and (0, 1) in found


def test_blocked_pair_generation_matches_brute_force(spark):
    rng = random.Random(7)
    # One hot group of 60 members, split into blocks of 8, and many small groups.
    rows = [(0, i) for i in range(60)] + [(g, rng.randrange(200)) for g in range(1, 40) for _ in range(5)]
    df = spark.createDataFrame(list(set(rows)), "grp int, item_id bigint")
    got = pairs_within_groups(df, ["grp"], block_size=8).select("grp", "item_a", "item_b").collect()
    got = sorted(tuple(r) for r in got)
    members: dict[int, list[int]] = {}
    for g, i in set(rows):
        members.setdefault(g, []).append(i)
    want = sorted((g, a, b) for g, ms in members.items() for a in ms for b in ms if a < b)
    assert got == want


def test_exact_join_matches_brute_force_on_random_sets(spark):
    rng = random.Random(11)
    sets_ = {}
    for item in range(120):
        base = rng.randrange(6)
        sets_[item] = {u for u in range(base * 5, base * 5 + 12) if rng.random() < 0.6} | {rng.randrange(300)}
    heavy = 999  # one user rates almost everything, like the heavy raters of the log
    for item in sets_:
        if rng.random() < 0.9:
            sets_[item].add(heavy)
    df = spark.createDataFrame([(i, u) for i, us in sets_.items() for u in us], "item_id bigint, user_id bigint")
    for measure in ("jaccard", "cosine"):
        want = set()
        for a in sets_:
            for b in sets_:
                if a < b:
                    k, n1, n2 = len(sets_[a] & sets_[b]), len(sets_[a]), len(sets_[b])
                    ok = 3 * k >= n1 + n2 if measure == "jaccard" else 4 * k * k >= n1 * n2
                    if k and ok:
                        want.add((a, b))
        assert _pairs(similarity.exact_similar_pairs(df, measure)) == want


def test_precision_recall(spark):
    found = spark.createDataFrame([(0, 1), (0, 2), (4, 9), (9, 10)], "item_a bigint, item_b bigint")
    truth = spark.createDataFrame([(0, 1), (0, 2), (1, 2), (3, 4), (10, 9)], "item_a bigint, item_b bigint")
    r = similarity.precision_recall(found, normalise_pairs(truth)).first()
    assert (r.matched, r.precision, r.recall) == (3, 0.75, 0.6)
    empty = similarity.precision_recall(found.limit(0), normalise_pairs(truth)).first()
    assert empty.precision is None and empty.recall == 0.0


def test_text_lines_and_rejects(spark):
    # Made-up delivered lines: a header repeated mid-file, a CR line ending, a trailing
    # comma, a short row, a word for an id, a full-width digit and a headerless truth file.
    lines = [
        ("in/train_a.csv", 1, "user,item,rating,time"),
        ("in/train_a.csv", 2, "1,2,3.0,9"),
        ("in/train_a.csv", 3, "user,item,rating,time"),
        ("in/train_a.csv", 4, "4,5,1.0,9\r"),
        ("in/train_a.csv", 5, "7,8,2.0"),
        ("in/train_a.csv", 6, "x,8,2.0,9"),
        ("in/train_a.csv", 7, "6,８,2.0,9"),
        ("in/train_a.csv", 8, "6,8,2,9,"),
        ("in/train_a.csv", 9, ""),
        ("in/truth_a.csv", 1, "5,3,0.9"),
        ("in/truth_a.csv", 2, "3,5"),
        ("in/truth_a.csv", 3, "4,4"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    typed = sorted((r.line_no, r.user_id, r.item_id, r.rating) for r in text_files.ingest_rating_files(df).collect())
    assert typed == [(2, 1, 2, 3.0), (4, 4, 5, 1.0), (8, 6, 8, 2.0)]
    sim = sorted((r.user_id, r.item_id) for r in text_files.read_similarity_input(df).collect())
    assert sim == [(1, 2), (4, 5), (6, 8), (7, 8)]
    rejects = {r.line_no: r.reason for r in text_files.rating_line_rejects(df).collect()}
    assert rejects == {5: "field_count", 6: "bad_id", 7: "bad_id", 9: "empty"}
    assert sorted(tuple(r) for r in text_files.ingest_truth_files(df).collect()) == [(3, 5)]


def test_dense_index_is_consecutive(spark):
    ids = spark.createDataFrame([(x,) for x in random.Random(3).sample(range(10**12, 10**12 + 10**6), 5000)], "user_id bigint")
    idx = sets.dense_index(ids, "user_id", "user_index").collect()
    ordered = sorted(idx, key=lambda r: r.user_id)
    assert [r.user_index for r in ordered] == list(range(5000))


def test_no_python_udfs_in_plans(rater_sets):
    plan = similarity.exact_similar_pairs(rater_sets, "jaccard")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delivered_files_round_trip(spark, tmp_path):
    # Made-up delivered files: a header, a CR line ending and a header repeated mid-file.
    (tmp_path / "train_x.csv").write_bytes(b"user,item,rating,time\n1,2,3.0,9\r\nuser,item,rating,time\n4,5,1.0,9\n")
    (tmp_path / "truth_x.csv").write_bytes(b"5,3\n3,5,0.5")
    lines = text_files.read_delivered_files(spark, str(tmp_path))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("train_x.csv", 1, "user,item,rating,time"),
        ("train_x.csv", 2, "1,2,3.0,9\r"),
        ("train_x.csv", 3, "user,item,rating,time"),
        ("train_x.csv", 4, "4,5,1.0,9"),
        ("truth_x.csv", 1, "5,3"),
        ("truth_x.csv", 2, "3,5,0.5"),
    ]
    typed = sorted((r.user_id, r.item_id, r.rating) for r in text_files.ingest_rating_files(lines).collect())
    assert typed == [(1, 2, 3.0), (4, 5, 1.0)]
    assert [tuple(r) for r in text_files.ingest_truth_files(lines).collect()] == [(3, 5)]


def test_lines_of_split_files_keep_their_numbers(spark, tmp_path):
    # Made-up lines of uneven length, some empty, in files much larger than a split.
    want = {}
    for name, count in (("train_a.csv", 700), ("train_b.csv", 300), ("train_empty.csv", 0)):
        lines = ["" if i % 7 == 3 else f"{name[6]}{i}," * (i % 5 + 1) for i in range(count)]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "997")
    try:
        rows = text_files.read_delivered_files(spark, str(tmp_path)).collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    finally:
        spark.conf.set(key, before)
    assert len(rows) == len(want)
    assert {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.value for r in rows} == want


def test_recommended_settings_apply(spark):
    from tastemap.session import RECOMMENDED_CONF, apply_recommended_conf

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    apply_recommended_conf(spark)
    assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_tiny_blocks_do_not_change_results(spark, rater_sets):
    for measure in ("jaccard", "cosine"):
        base = _pairs(similarity.exact_similar_pairs(rater_sets, measure))
        assert _pairs(similarity.exact_similar_pairs(rater_sets, measure, block_size=1)) == base
        lsh = _pairs(similarity.lsh_similar_pairs(rater_sets, measure, family="cyclic"))
        assert _pairs(similarity.lsh_similar_pairs(rater_sets, measure, family="cyclic", block_size=2)) == lsh
