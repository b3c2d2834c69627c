"""Thresholds are kept as given, ties count, and large counts don't overflow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastemap.functions import text
from tastemap.functions import thresholds as th
from tastemap.operators.components import connected_components
from tastemap.operators.minhash import derived_banding


@pytest.mark.parametrize(
    "measure, k, n1, n2, threshold, reached",
    [
        ("jaccard", 1, 2, 2, 0.33333, True),
        ("jaccard", 33333, 100000, 33333, 0.33333, True),
        ("jaccard", 33333, 100001, 33333, 0.33333, False),
        ("cosine", 400_000, 500_000, 640_000, 0.7071, True),
        ("cosine", 7071, 10_000, 10_000, 0.7071, True),
        ("cosine", 7070, 10_000, 10_000, 0.7071, False),
        ("cosine", 3_000_000_000, 3_000_000_000, 3_000_000_000, 0.999999999, True),
        ("jaccard", 0, 0, 0, 0.02, False),
    ],
)
def test_pairs_at_the_threshold(spark, measure, k, n1, n2, threshold, reached):
    row = spark.createDataFrame([(k, n1, n2)], "k long, n1 long, n2 long")
    got = row.select(
        th.at_least(measure, "k", "n1", "n2", threshold),
        th.sizes_compatible(measure, "n1", "n2", threshold),
        th.min_overlap(measure, "n1", threshold) <= F.col("k"),
    ).first()
    assert got[0] == reached and (got[1] and got[2] or not reached)


def test_too_many_decimals_are_refused():
    with pytest.raises(ValueError):
        th.as_fraction(0.12345678901)


@pytest.mark.parametrize("measure, threshold", [("jaccard", 0.02), ("cosine", 0.1), ("jaccard", 0.3), ("cosine", 0.9)])
def test_bands_keep_the_wanted_probability(measure, threshold):
    banding = derived_banding(measure, threshold)
    s = threshold if measure == "jaccard" else threshold**2
    assert 1 - (1 - s**banding.rows) ** banding.bands >= 0.95


def test_carriage_returns(spark):
    values = ["1\r", "1\r\r", "1", "4.5\r", ""]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in rows.select(text.strip_carriage_return(F.col("v")), text.parse_id(F.col("v")), text.parse_rating(F.col("v"))).collect()]
    assert got == [("1", None, None), ("1\r", None, None), ("1", 1, 1.0), ("4.5", None, None), ("", None, None)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 40 for i in range(1, 41)}, **{i: 129 for i in range(100, 130)}, 200: 201, 201: 201}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
