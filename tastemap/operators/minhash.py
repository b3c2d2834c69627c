"""MinHash signatures, LSH bands, buckets and candidate pairs.

Signatures are one ``groupBy(item_id)`` with a ``min`` per hash function: Spark computes
partial minima map-side, so a hot product contributes one small row per partition to
the shuffle instead of all of its raters.  No hash table or rater array is built.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions import hashing
from tastemap.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within_groups
from tastemap.operators.sets import dense_user_index
from tastemap.session import cut_lineage


@dataclass(frozen=True)
class Banding:
    """LSH layout: ``bands`` bands of ``rows`` values, over a signature of ``length`` values.

    With the cyclic family the signature has ``bands*rows + 1`` values, so slicing leaves
    a final band holding a single value, exactly as the legacy jobs did.
    """

    family: str
    bands: int
    rows: int

    @property
    def length(self) -> int:
        return self.bands * self.rows + (1 if self.family == "cyclic" else 0)

    @property
    def n_bands(self) -> int:
        return -(-self.length // self.rows)


# Defaults: the affine family's bands are chosen so that a pair at the threshold becomes
# a candidate with probability about 0.95 (1 - (1 - s^r)^b with s = 0.5 for Jaccard and
# s = 0.25, the worst case of cosine 0.5, for cosine).  The cyclic layouts are the legacy
# jobs' own: 10 bands of 5 (Jaccard) and 10 bands of 3 (cosine), plus the short band.
DEFAULT_BANDING = {
    ("jaccard", "affine"): Banding("affine", 24, 3),
    ("cosine", "affine"): Banding("affine", 48, 2),
    ("jaccard", "cyclic"): Banding("cyclic", 10, 5),
    ("cosine", "cyclic"): Banding("cyclic", 10, 3),
}


# For thresholds other than the defaults' 0.5, affine bands are derived: the worst
# qualifying pair has Jaccard s = t (Jaccard) or s = t^2 (cosine); take the longest rows
# per band r (fewest chance collisions) whose band count b for candidate probability
# 1 - (1 - s^r)^b >= TARGET_PROBABILITY keeps the signature within USUAL_HASHES values, or,
# for low thresholds, as many bands of one value as that probability takes.
# At t = 0.5 the rule gives 23 x 3 and 47 x 2, the defaults less one band of margin.
TARGET_PROBABILITY = 0.95
USUAL_HASHES = 100


def derived_banding(measure: str, threshold: float) -> Banding:
    t = float(threshold)
    s = t if measure == "jaccard" else t * t
    best = None
    for r in range(1, 9):
        p = s**r
        if p >= 1.0:
            return Banding("affine", 1, r)
        b = math.ceil(math.log(1 - TARGET_PROBABILITY) / math.log(1 - p))
        if r == 1 or b * r <= USUAL_HASHES:
            best = Banding("affine", b, r)
    return best


def banding_for(
    measure: str, family: str, bands: int | None = None, rows: int | None = None, threshold: float = 0.5
) -> Banding:
    if family == "affine" and float(threshold) != 0.5 and bands is None and rows is None:
        return derived_banding(measure, threshold)
    base = DEFAULT_BANDING[(measure, family)]
    return Banding(family, bands or base.bands, rows or base.rows)


def minhash_signatures(
    inter: DataFrame,
    length: int,
    family: str = "affine",
    seed: int = hashing.DEFAULT_SEED,
    user_index: DataFrame | None = None,
    m: int | None = None,
) -> DataFrame:
    """(item_id, signature array<bigint>) with ``length`` values per product.

    ``cyclic`` needs users numbered 0..m-1 (``user_index``, computed if absent) and
    caps every value at 10000; ``affine`` hashes raw ids.
    """
    if family == "affine":
        hashes = hashing.affine_hashes(F.col("user_id"), length, seed)
        source = inter
    elif family == "cyclic":
        if user_index is None:
            user_index = dense_user_index(inter)
        if m is None:
            m = user_index.agg(F.count(F.lit(1))).first()[0]
        source = inter.join(user_index, "user_id")
        hashes = hashing.cyclic_hashes(F.col("user_index"), length, m)
    else:
        raise ValueError(f"unknown hash family {family!r}")
    mins = source.groupBy("item_id").agg(*[F.min(h).alias(f"_h{i}") for i, h in enumerate(hashes)])
    values = [F.col(f"_h{i}") for i in range(length)]
    if family == "cyclic":
        values = [F.least(v, F.lit(hashing.CYCLIC_CAP).cast("long")) for v in values]
    return mins.select("item_id", F.array(*values).alias("signature"))


def lsh_bands(signatures: DataFrame, rows: int, n_bands: int | None = None) -> DataFrame:
    """(item_id, band, band_key): consecutive slices of ``rows`` values, last one may be short."""
    sig = F.col("signature")
    if n_bands is None:
        n_bands_expr = F.ceil(F.size(sig) / F.lit(rows)).cast("int")
    else:
        n_bands_expr = F.lit(int(n_bands))
    slices = F.transform(
        F.sequence(F.lit(0), n_bands_expr - 1),
        lambda j: F.struct(j.cast("int").alias("band"), F.slice(sig, j * rows + 1, rows).alias("band_key")),
    )
    return signatures.select("item_id", F.inline(slices))


def lsh_buckets(bands: DataFrame) -> DataFrame:
    """Buckets shared by two or more products: (band, band_key, n_items, bucket_pairs)."""
    return (
        bands.groupBy("band", "band_key")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .where(F.col("n_items") >= 2)
        .withColumn("bucket_pairs", F.expr("n_items * (n_items - 1) div 2"))
    )


def candidate_pairs(bands: DataFrame, condition=None, carry=None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Distinct (item_a, item_b, shared_bands): pairs colliding in at least one band.

    Pairs are generated per bucket by the blocked self-join (a hot bucket is spread over
    many tasks), then collapsed across bands with a shuffle on the pair.  Carried
    per-product columns (``<col>_a``, ``<col>_b``) are kept; they are equal in every band.
    """
    carry = list(carry or [])
    per_band = pairs_within_groups(bands, ["band", "band_key"], carry=carry, condition=condition, block_size=block_size)
    keys = ["item_a", "item_b", *[f"{c}_a" for c in carry], *[f"{c}_b" for c in carry]]
    return per_band.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("shared_bands"))


def _band_keys(signatures: DataFrame, layout: Banding) -> tuple[DataFrame, list[str]]:
    """(item_id, key_0, key_1, ...): one hash per band, and the names of the hashes."""
    keys = [f"key_{j}" for j in range(layout.n_bands)]
    hashes = (F.xxhash64(F.slice("signature", j * layout.rows + 1, layout.rows)).alias(key) for j, key in enumerate(keys))
    return signatures.select("item_id", *hashes), keys


def _in_first_shared_band(keys: list[str]):
    """Join condition on members of a ``band``: no earlier band has equal keys."""

    def condition(a, b):
        first = F.when(a(keys[0]) == b(keys[0]), 0)
        for j, key in enumerate(keys[1:], 1):
            first = first.when(a(key) == b(key), j)
        return first == F.col("band")

    return condition


def pairs_at_first_band(signatures: DataFrame, layout: Banding, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The rows of ``candidate_pairs``, for bandings whose buckets hold much of the catalogue.

    Each product carries its keys of all bands, so the join itself keeps a pair only in the first band
    that it shares and counts the others.  No pair is shuffled or held, however many there are.
    """
    keyed, keys = _band_keys(signatures, layout)
    placed = keyed.select("*", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    pairs = pairs_within_groups(
        placed, ["band", "bucket"], carry=keys, condition=_in_first_shared_band(keys), block_size=block_size, spread=True
    )
    shared = sum(((F.col(f"{key}_a") == F.col(f"{key}_b")).cast("int") for key in keys), F.lit(0))
    return pairs.select("item_a", "item_b", shared.alias("shared_bands"))


def count_candidates(signatures: DataFrame, layout: Banding, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row: candidates, the number of rows of ``candidate_pairs``, without listing most of them.

    The fullest bucket of a band can hold nearly all products.  Each product notes in which bands it is
    in that bucket, and pairs that meet in one of those are counted from the number of products with equal
    notes.  Only pairs that never meet there are joined, in the other buckets.
    """
    keyed, keys = _band_keys(signatures, layout)
    keyed = cut_lineage(keyed)
    sizes = keyed.select(F.posexplode(F.array(*keys)).alias("band", "bucket")).groupBy("band", "bucket").count()
    fullest = sizes.groupBy("band").agg(F.max_by("bucket", F.struct("count", "bucket")).alias("bucket"))
    fullest = fullest.agg(F.map_from_entries(F.collect_list(F.struct("band", "bucket"))).alias("fullest"))
    inside = lambda j, key: F.when(F.col(key) == F.col("fullest")[j], F.lit(1 << j)).otherwise(0).cast("long")
    notes = sum((inside(j, key) for j, key in enumerate(keys)), F.lit(0).cast("long"))
    noted = cut_lineage(keyed.crossJoin(F.broadcast(fullest)).select("item_id", *keys, notes.alias("full")))

    alike = noted.groupBy("full").agg(F.count(F.lit(1)).alias("n")).where("full != 0")
    a, b = (alike.select(F.col("full").alias(f"full_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    meeting = (F.col("full_a") <= F.col("full_b")) & (F.col("full_a").bitwiseAND(F.col("full_b")) != 0)
    between = F.when(F.col("full_a") == F.col("full_b"), F.expr("n_a * (n_a - 1) div 2")).otherwise(F.col("n_a") * F.col("n_b"))
    counted = a.join(F.broadcast(b), meeting).agg(F.sum(between).alias("pairs"))

    placed = noted.select("*", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    placed = placed.where(F.expr("shiftright(full, band) & 1") == 0)
    first = _in_first_shared_band(keys)
    others = pairs_within_groups(
        placed,
        ["band", "bucket"],
        carry=["full", *keys],
        condition=lambda a, b: (a("full").bitwiseAND(b("full")) == 0) & first(a, b),
        block_size=block_size,
        spread=True,
    )
    both = counted.unionByName(others.agg(F.count(F.lit(1)).alias("pairs")))
    return both.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("candidates"))


def sharing_a_band(pairs: DataFrame, signatures: DataFrame, layout: Banding) -> DataFrame:
    """The rows of ``pairs`` (item_a, item_b) whose signatures are equal in some band.

    The same pairs as meeting in a bucket, without listing what else each bucket holds.
    """
    of = lambda side: signatures.select(F.col("item_id").alias(f"item_{side}"), F.col("signature").alias(f"_sig_{side}"))
    band = lambda side, j: F.slice(f"_sig_{side}", j * layout.rows + 1, layout.rows)
    meet = F.exists(F.sequence(F.lit(0), F.lit(layout.n_bands - 1)), lambda j: band("a", j) == band("b", j))
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").where(meet).select(pairs.columns)
