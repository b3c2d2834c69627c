from __future__ import annotations

import numpy as np
import pytest

from tastemap.llm.spectrum import add, merge, spectrum_of
from tastemap.llm.whitening import whitened_embeddings


@pytest.mark.parametrize("n, d", [(2000, 20), (15, 20), (40, 2), (1, 4)])
def test_spectra_match_a_direct_solution(n, d):
    x = np.random.default_rng(n).integers(-90, 90, (n, d))
    if d == 20:
        x[:, 3], x[:, 7] = x[:, 2], 5  # a repeated and a constant dimension
    centred = x - x.mean(0)
    whole = centred.T @ centred
    parts = [spectrum_of(part) for part in np.array_split(x, 3) if len(part)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merge(merged, part)
    for found in (spectrum_of(x), merged):
        assert found.n == n and found.sums == tuple(x.sum(0).tolist())
        assert np.allclose(found.vectors * found.values @ found.vectors.T, whole, atol=1e-9 * max(1, np.abs(whole).max()))
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(found.values)), atol=1e-12)


def test_deflation_keeps_untouched_and_equal_values():
    values, vectors = np.array([1.0, 2.0, 2.0, 5.0]), np.eye(4)
    v = np.array([0.0, 3.0, 4.0, 0.0])
    got, turned = add(values, vectors, 1.0, v)
    assert np.allclose(got, [1, 2, 5, 27]) and np.allclose(turned * got @ turned.T, np.diag(values) + np.outer(v, v))


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").write.parquet(f"{folder}/embeddings.parquet")
    return sorted((r.asDict() for r in whitened_embeddings(spark, str(folder)).collect()), key=lambda r: (r["vec_id"], r["component"]))


def test_against_plain_whitening(spark, data_root):
    source = f"{data_root}/sf0.01"
    rows = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, source).collect()}
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=float)).astype(int) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()}
    distinct = np.array(sorted({tuple(x) for x in vectors.values()}))
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 4 * len(vectors)
    for component in range(1, 5):
        e, direction = values[-component], basis[:, -component]
        want = {i: (x - sums / n) @ direction / np.sqrt(e) for i, x in vectors.items()}
        got = {i: rows[i, component].whitened for i in vectors}
        sign = np.sign(sum(want[i] * got[i] for i in vectors))
        assert max(abs(sign * want[i] - got[i]) for i in vectors) < 1e-8
        for i, x in vectors.items():
            r = rows[i, component]
            assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
            assert abs(r.explained - e / values.sum()) < 1e-10 and r.identity_error < 1e-9


def test_odd_rows(spark, tmp_path):
    good = [(i, [i / 7, (i * i % 11) / 5], 0) for i in range(20)]
    odd = [(30, None, 0), (31, [1.0, None], 0), (32, [float("nan"), 1.0], 0), (33, [1.0, float("inf")], 0), (34, [], 0), (35, [1.0], 0)]
    # Repeated rows and vectors change only the number of rows.
    plain, repeated = write(spark, tmp_path / "a", good), write(spark, tmp_path / "b", good + odd + good[:1] + [(40, good[3][1], 1)])
    assert {r["vec_id"] for r in repeated} == {*range(20), 40} and len(plain) == 40 and len(repeated) == 44
    assert {(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in plain} <= {(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in repeated}
    assert write(spark, tmp_path / "c", []) == [] and write(spark, tmp_path / "d", odd) == [] and write(spark, tmp_path / "e", good[:1] * 3) == []
    assert all(r["deviation"] is None for r in write(spark, tmp_path / "f", [(1, [1e30, 0.0], 0), (2, [-1e30, 2.0], 0)]))
