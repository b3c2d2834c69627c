"""Similar-product joins: exact (counted per rater) and approximate (MinHash LSH).

Both return verified pairs only: every returned pair carries its exact shared-rater
count k and set sizes, and is kept only if it reaches the threshold in exact integer
arithmetic.

Exact join.  Products meet once at every user they share, so their meetings are k.  Most
products that meet share only one or two raters and can't reach the threshold: each
rater set has an *outline* of 256 bits that bounds k from above (``outlines``), and the join
itself drops pairs whose bound is too low.  Only the meetings of the others are counted.

Prefixes.  Users are ordered globally from rarest to most frequent.  A product with n
raters only needs its first ``n - ceil(t*n) + 1`` raters in that order (its *prefix*;
``t^2`` replaces ``t`` for cosine): two sets reaching the threshold must share a rater in
both prefixes (Bayardo et al., "Scaling up all pairs similarity search", 2007).  An index
of prefixes can be kept while sets grow.  Prefixes are found without sorting a whole
product's raters in one task: ranks are resolved inside (product, degree class, hash cell)
groups.

LSH join.  Products are bucketed by bands of their MinHash signature; products sharing
a bucket become candidates unless their outlines rule them out.  Identical rater sets
always have identical signatures, so they are always found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemap.functions import thresholds as th
from tastemap.operators import minhash
from tastemap.operators.pairs import DEFAULT_BLOCK_SIZE, count_shared, pairs_within_groups, shared_raters
from tastemap.operators.sets import user_degrees
from tastemap.session import cut_lineage

PAIR_COLUMNS = ["item_a", "item_b", "shared", "n_a", "n_b", "similarity"]


def verified(scored: DataFrame, measure: str, threshold) -> DataFrame:
    """Keep scored pairs (item_a, item_b, n_a, n_b, k) reaching the threshold exactly."""
    return scored.where(th.at_least(measure, "k", "n_a", "n_b", threshold)).select(
        "item_a",
        "item_b",
        F.col("k").alias("shared"),
        "n_a",
        "n_b",
        th.score(measure, "k", "n_a", "n_b").alias("similarity"),
    )


# Raters are grouped by degree class (floor(log2(degree))) and spread over this many hash
# cells within a class.  A product then occupies at most 64 * PREFIX_CELLS cells, whatever
# its size, and ranks are only resolved one by one inside a single cell.
PREFIX_CELLS = 1024


def degree_classes(inter: DataFrame) -> DataFrame:
    """(user_id, dc): floor(log2) of the number of products each user rated."""
    return user_degrees(inter).select("user_id", F.floor(F.log2(F.col("d"))).cast("int").alias("dc"))


def prefix_tokens(inter: DataFrame, measure: str, threshold, classes: DataFrame | None = None) -> DataFrame:
    """(item_id, user_id, n) for the raters in each product's prefix; n is its set size.

    The global order is (degree class, hash cell, user_id): rare raters first, heavy
    raters last.  Per product, rater counts per (class, cell) are accumulated in that
    order to find the cell holding the prefix end; only inside that cell are raters
    ranked one by one.  Raters are only ever grouped by product, class and cell, so no
    task holds all raters of a product, and set sizes are sums of the cells' counts.

    Any fixed order gives right prefixes.  With ``classes`` the order is that of these degree
    classes, also for sets that have grown since; users without one count as rare.
    """
    if classes is None:
        tokens = inter.join(degree_classes(inter), "user_id")
    else:
        tokens = inter.join(classes, "user_id", "left").fillna(0, ["dc"])
    tokens = tokens.withColumn("cell", F.pmod(F.xxhash64("user_id"), F.lit(PREFIX_CELLS)))
    item = Window.partitionBy("item_id")
    so_far = item.orderBy("dc", "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = (
        tokens.groupBy("item_id", "dc", "cell")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("cum", F.sum("c").over(so_far))
        .withColumn("n", F.sum("c").over(item))
        .withColumn("before", F.col("cum") - F.col("c"))
        .withColumn("plen", F.col("n") - th.min_overlap(measure, F.col("n"), threshold) + 1)
        .where(F.col("before") < F.col("plen"))
        .select(
            "item_id", "dc", "cell", "n",
            (F.col("cum") <= F.col("plen")).alias("whole"),
            (F.col("plen") - F.col("before")).alias("need"),
        )
    )
    picked = tokens.join(cells, ["item_id", "dc", "cell"])
    whole = picked.where("whole")
    wc = Window.partitionBy("item_id", "dc", "cell").orderBy("user_id")
    part = picked.where(~F.col("whole")).withColumn("r", F.row_number().over(wc)).where(F.col("r") <= F.col("need"))
    cols = ["item_id", "user_id", "n"]
    return whole.select(*cols).unionByName(part.select(*cols))


OUTLINE = ["bits_0", "bits_1", "bits_2", "bits_3"]


def outlines(inter: DataFrame) -> DataFrame:
    """(item_id, n, bits_0..bits_3): size and outline of each product's rater set.

    Every rater flips one of 256 bits.  Shared raters cancel out when two outlines are compared, so
    the bits that differ are at most as many as the raters that only one of the products has.
    """
    place = F.pmod(F.xxhash64("user_id"), F.lit(64 * len(OUTLINE)))
    bit = F.expr("shiftleft(1L, cast(_place % 64 AS int))")
    word = F.floor(F.col("_place") / 64)
    return (
        inter.select("item_id", place.alias("_place"))
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(c) for i, c in enumerate(OUTLINE)),
        )
    )


def most_shared(a, b) -> F.Column:
    """Upper bound of the raters two products share, from their sizes and outlines."""
    apart = sum((F.bit_count(a(c).bitwiseXOR(b(c))) for c in OUTLINE[1:]), F.bit_count(a(OUTLINE[0]).bitwiseXOR(b(OUTLINE[0]))))
    n_a, n_b = a("n").cast("double"), b("n").cast("double")
    return F.least(n_a, n_b, (n_a + n_b - apart) / 2)


def may_reach(measure: str, threshold):
    """Join condition on sizes and outlines that no pair reaching ``threshold`` fails."""
    t = float(th.as_fraction(threshold))

    def condition(a, b):
        n_a, n_b = a("n").cast("double"), b("n").cast("double")
        most = most_shared(a, b)
        # Rounded down by a hair, as the exact test follows.
        if measure == "jaccard":
            return most >= (n_a + n_b - most) * (t * (1 - 1e-12))
        return most * most >= n_a * n_b * (t * t * (1 - 1e-12))

    return condition


def exact_similar_pairs(
    inter: DataFrame, measure: str = "jaccard", threshold=0.5, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """All pairs (item_a < item_b) reaching ``threshold`` on ``measure``, exactly.

    Columns: item_a, item_b, shared, n_a, n_b, similarity.
    """
    raters = inter.join(outlines(inter), "item_id")
    condition = may_reach(measure, threshold)
    met = pairs_within_groups(raters, ["user_id"], carry=["n", *OUTLINE], condition=condition, block_size=block_size)
    counted = met.groupBy("item_a", "item_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("k"))
    return verified(counted, measure, threshold)


def prefix_pairs(prefixes: DataFrame, measure: str, threshold, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Distinct (item_a, item_b, n_a, n_b) that share a prefix token and have fitting sizes.

    If ``prefixes`` has a Boolean column ``changed``, one of the two must have it.
    """
    carry = [c for c in ("n", "changed") if c in prefixes.columns]

    def condition(a, b):
        ok = th.sizes_compatible(measure, a("n"), b("n"), threshold)
        return ok & (a("changed") | b("changed")) if "changed" in carry else ok

    pairs = pairs_within_groups(prefixes, ["user_id"], carry=carry, condition=condition, block_size=block_size)
    return pairs.select("item_a", "item_b", "n_a", "n_b").distinct()


def lsh_similar_pairs(
    inter: DataFrame,
    measure: str = "jaccard",
    threshold=0.5,
    family: str = "affine",
    bands: int | None = None,
    rows: int | None = None,
    seed: int = 42,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Approximate join: MinHash LSH candidates, each verified exactly.

    Columns: item_a, item_b, shared, n_a, n_b, similarity.  Qualifying pairs that never
    share a bucket are missed; returned pairs are always correct.
    """
    layout = minhash.banding_for(measure, family, bands, rows, threshold=float(th.as_fraction(threshold)))
    sigs = cut_lineage(minhash.minhash_signatures(inter, layout.length, family, seed))
    # Equal signatures meet in every band; one meeting is enough, so they carry no ``twin`` in the first.
    signature = sigs.select("item_id", F.xxhash64("signature").alias("twin"))
    buckets = (
        minhash.lsh_bands(sigs, layout.rows, layout.n_bands)
        .join(outlines(inter).join(signature, "item_id"), "item_id")
        .select("item_id", F.xxhash64("band", "band_key").alias("bucket"), F.when(F.col("band") > 0, F.col("twin")).alias("twin"), "n", *OUTLINE)
    )
    reach = may_reach(measure, threshold)
    cand = pairs_within_groups(
        buckets,
        ["bucket"],
        carry=["n", "twin", *OUTLINE],
        condition=lambda a, b: F.coalesce(a("twin") != b("twin"), F.lit(True)) & reach(a, b),
        block_size=block_size,
    )
    return verified(count_shared(cand.select("item_a", "item_b", "n_a", "n_b").distinct(), inter), measure, threshold)


def precision_recall(found: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: n_found, n_truth, matched, precision, recall over unordered pair sets.

    Both inputs must already be distinct pairs with item_a < item_b.  A full outer join
    on the pair counts all three in one aggregate; empty sides give null ratios.
    """
    f = found.select("item_a", "item_b", F.lit(True).alias("_f"))
    t = truth.select("item_a", "item_b", F.lit(True).alias("_t"))
    j = f.join(t, ["item_a", "item_b"], "full_outer")
    agg = j.agg(
        F.count_if(F.col("_f").isNotNull()).cast("long").alias("n_found"),
        F.count_if(F.col("_t").isNotNull()).cast("long").alias("n_truth"),
        F.count_if(F.col("_f").isNotNull() & F.col("_t").isNotNull()).cast("long").alias("matched"),
    )
    return agg.select(
        "n_found",
        "n_truth",
        "matched",
        F.try_divide(F.col("matched").cast("double"), F.col("n_found").cast("double")).alias("precision"),
        F.try_divide(F.col("matched").cast("double"), F.col("n_truth").cast("double")).alias("recall"),
    )


def pair_scores(pairs: DataFrame, inter: DataFrame) -> DataFrame:
    """Exact Jaccard and cosine for given pairs, including products without raters."""
    s = shared_raters(pairs, inter)
    return s.select(
        "item_a",
        "item_b",
        "n_a",
        "n_b",
        F.col("k").alias("shared"),
        th.score("jaccard", "k", "n_a", "n_b").alias("jaccard"),
        th.score("cosine", "k", "n_a", "n_b").alias("cosine"),
        th.at_least("jaccard", "k", "n_a", "n_b", 0.5).alias("similar_jaccard"),
        th.at_least("cosine", "k", "n_a", "n_b", 0.5).alias("similar_cosine"),
    )


def first_pairs(pairs: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` pairs in id order (a preview, not a top-k by score)."""
    return pairs.orderBy("item_a", "item_b").limit(n)
