"""Jobs on the factor model, against plain calculations on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastemap.plans import ratings

LOG = "user_id long, item_id long, rating double, rated_at timestamp, loaded_at timestamp"


def random_log(n_users=40, n_items=25, rows=400, seed=1):
    rng = np.random.default_rng(seed)
    day = lambda d: f"2025-{1 + d // 28:02d}-{1 + d % 28:02d} 00:00:00"
    return [
        (int(u) * 10**10, int(i) * 10**9 + 7, float(r) if r else None, None, day(int(d)))
        for u, i, r, d in zip(rng.integers(1, n_users, rows), rng.zipf(1.5, rows) % n_items, rng.integers(0, 6, rows), rng.integers(0, 330, rows))
    ]


def write_log(spark, folder, rows, test=()):
    frame = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at string, loaded_at string")
    frame.selectExpr("user_id", "item_id", "rating", "timestamp(rated_at) rated_at", "timestamp(loaded_at) loaded_at").write.parquet(f"{folder}/rating_log.parquet")
    spark.createDataFrame(list(test), "user_id long, item_id long, rating double").write.parquet(f"{folder}/test_ratings.parquet")
    return str(folder)


def test_recommended_products_are_unrated(spark, tmp_path):
    rows = random_log()
    got = ratings.recommend_unrated_items(spark, write_log(spark, tmp_path, rows), k=4).collect()
    rated = {r[:2] for r in rows}
    fitted = {r[0] for r in rows if r[2] is not None}
    products = {r[1] for r in rows if r[2] is not None}
    assert not {(r.user_id, r.item_id) for r in got} & rated
    left = {u: min(4, sum((u, i) not in rated for i in products)) for u in fitted}
    assert {u: n for u, n in left.items() if n} == {u: sum(r.user_id == u for r in got) for u in {r.user_id for r in got}}


def test_new_users_get_least_squares_factors(spark, tmp_path):
    rows = random_log() + [(5, 7, 3.0, None, "2025-10-01 00:00:00"), (6, 999, 3.0, None, "2025-10-01 00:00:00")]
    rows += [(8, r[1], 4.0, None, "2025-11-01 00:00:00") for r in rows[:30]]
    folder = write_log(spark, tmp_path, rows)
    got = {(r.side, r.id): np.array(r.features) for r in ratings.fold_in_new_users(spark, folder).collect()}
    early = [r for r in rows if r[2] is not None and r[4] < "2025-07-01"]
    late = [r for r in rows if r[2] is not None and r[4] >= "2025-07-01"]
    assert {i for side, i in got if side == "user"} == {r[0] for r in early}
    new = {r[0] for r in late} - {r[0] for r in early}
    known = {u: [r for r in late if r[0] == u and ("item", r[1]) in got] for u in new}
    assert {i for side, i in got if side == "new_user"} == {u for u in new if known[u]} >= {8}
    for user, own in known.items():
        if own:
            q, r = np.array([got["item", x[1]] for x in own]), np.array([x[2] for x in own])
            want = np.linalg.solve(q.T @ q + 0.5 * len(own) * np.eye(10), q.T @ r)
            assert np.allclose(got["new_user", user], want, atol=1e-6)


def test_later_ratings_never_change_a_period(spark, tmp_path):
    rows = random_log(rows=500)
    periods = (("2025-01-01", "2025-02-01"), ("2025-06-01", "2025-09-01"))
    whole, cut = (
        {str(r.period_start): r for r in ratings.backtest_als(spark, write_log(spark, tmp_path / name, some), periods).collect()}
        for name, some in (("all", rows), ("cut", [r for r in rows if r[4] < "2025-09-01"]))
    )
    first, second = whole["2025-01-01"], whole["2025-06-01"]
    assert (first.n_train, first.n_scored, first.rmse_raw, first.rmse_mean) == (0, 0, None, None) and first.n_cold == first.n_test > 0
    early = [r for r in rows if r[2] is not None and r[4] < "2025-06-01"]
    keys, users, items = {r[:2] for r in early}, {r[0] for r in early}, {r[1] for r in early}
    new = [r for r in rows if r[2] is not None and "2025-06-01" <= r[4] < "2025-09-01" and r[:2] not in keys]
    known = [r for r in new if r[0] in users and r[1] in items]
    assert (second.n_train, second.n_test, second.n_scored, second.n_cold) == (len(early), len(new), len(known), len(new) - len(known))
    mean = np.mean([r[2] for r in early])
    assert abs(second.rmse_mean - np.sqrt(np.mean([(r[2] - mean) ** 2 for r in known]))) < 1e-9
    assert second[:5] == cut["2025-06-01"][:5] and abs(second.rmse_raw - cut["2025-06-01"].rmse_raw) < 1e-4
