"""Pairs of products that share a group, with hot groups split across tasks.

A plain self-join on the group key sends every member of a group to one task and that
task builds all n*(n-1)/2 pairs.  A bucket or an inverted-index entry can hold a large
share of all products, so large groups are cut into blocks of at most ``block_size``
members and every pair of blocks (i <= j) becomes its own join key.  Each member is
copied once per block of its group; each task then joins at most two blocks, and each
unordered pair of members is produced by exactly one block pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import cut_lineage

DEFAULT_BLOCK_SIZE = 2048


def pairs_within_groups(
    members: DataFrame,
    group_cols: list[str],
    item_col: str = "item_id",
    carry: list[str] | None = None,
    condition=None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    spread: bool = False,
) -> DataFrame:
    """Unordered pairs (item_a < item_b) of distinct members sharing a group.

    ``members`` has one row per (group, member).  ``carry`` columns are copied to both
    sides as ``<col>_a`` / ``<col>_b``; ``condition(a, b)`` may add a join predicate on
    those copies (for example a size filter) that Spark evaluates inside the join.
    The result has ``group_cols``, item_a, item_b and the carried columns; a pair that
    shares several groups appears once per group.

    With ``spread`` the join keeps one task per shuffle partition, for groups so large that their few
    bytes make long work; otherwise small partitions may be merged.

    The member table is read four times (group sizes, block assignment and both join
    sides), so it is checkpointed first: it is computed once and survives executor loss.
    """
    carry = list(carry or [])
    members = cut_lineage(members.select(*group_cols, item_col, *carry))
    sizes = (
        members.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int"))
        .drop("_n")
    )
    m = members.join(sizes, group_cols).withColumn(
        "_blk", F.pmod(F.xxhash64(F.col(item_col)), F.col("_nb").cast("long")).cast("int")
    )
    # Every member joins each block pair that contains its own block.
    m = m.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        *group_cols,
        F.col(item_col).alias("_item"),
        *carry,
        "_blk",
        F.least("_blk", "_other").alias("_lo"),
        F.greatest("_blk", "_other").alias("_hi"),
    )
    a = m.select(*group_cols, "_lo", "_hi", *[F.col(c).alias(f"{c}_a") for c in ["_item", "_blk", *carry]])
    b = m.select(*group_cols, "_lo", "_hi", *[F.col(c).alias(f"{c}_b") for c in ["_item", "_blk", *carry]])
    cond = (F.col("_item_a") < F.col("_item_b")) & ((F.col("_lo") == F.col("_hi")) | (F.col("_blk_a") != F.col("_blk_b")))
    if spread:
        tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        a, b = (side.repartition(tasks, *group_cols, "_lo", "_hi") for side in (a, b))
    if condition is not None:
        cond = cond & condition(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"))
    joined = a.join(b, [*group_cols, "_lo", "_hi"]).where(cond)
    return joined.select(
        *group_cols,
        F.col("_item_a").alias("item_a"),
        F.col("_item_b").alias("item_b"),
        *[F.col(f"{c}_a") for c in carry],
        *[F.col(f"{c}_b") for c in carry],
    )


def normalise_pairs(df: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Unordered pair set: item_a = smaller id, item_b = larger; self-pairs and repeats dropped."""
    return (
        df.select(F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b"))
        .where(F.col("item_a").isNotNull() & F.col("item_b").isNotNull() & (F.col("item_a") != F.col("item_b")))
        .distinct()
    )


def shared_raters(pairs: DataFrame, inter: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Attach n_a, n_b and k = |raters(a) & raters(b)| to distinct pairs (item_a, item_b).

    k is counted by joins, not by building rater arrays: each pair is expanded over the
    raters of its smaller product and each (other product, user) is looked up in the
    interactions, whose key is unique.  Work is the sum of min(n_a, n_b) over pairs,
    and a hot product never has to fit in one row.  Pairs with k = 0 get k = 0.
    """
    if sizes is None:
        sizes = inter.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    sa = sizes.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b"))
    p = pairs.select("item_a", "item_b").join(sa, "item_a", "left").join(sb, "item_b", "left").fillna(0, ["n_a", "n_b"])
    return _count_shared(p, inter)


def _count_shared(p: DataFrame, inter: DataFrame, keep_zero: bool = True) -> DataFrame:
    small_is_a = F.col("n_a") <= F.col("n_b")
    probe = p.select(
        "item_a",
        "item_b",
        "n_a",
        "n_b",
        F.when(small_is_a, F.col("item_a")).otherwise(F.col("item_b")).alias("_probe"),
        F.when(small_is_a, F.col("item_b")).otherwise(F.col("item_a")).alias("_other"),
    )
    expanded = probe.join(inter.select(F.col("item_id").alias("_probe"), "user_id"), "_probe")
    hits = expanded.join(
        inter.select(F.col("item_id").alias("_other"), "user_id"), ["_other", "user_id"], "left_semi"
    )
    k = hits.groupBy("item_a", "item_b", "n_a", "n_b").agg(F.count(F.lit(1)).cast("long").alias("k"))
    if not keep_zero:
        return k
    return p.join(k.drop("n_a", "n_b"), ["item_a", "item_b"], "left").select(
        "item_a", "item_b", "n_a", "n_b", F.coalesce("k", F.lit(0)).cast("long").alias("k")
    )


def count_shared(pairs_with_sizes: DataFrame, inter: DataFrame) -> DataFrame:
    """k for distinct pairs that already carry n_a and n_b; pairs sharing no rater are omitted.

    Only pairs with k >= 1 can reach a positive threshold, so the candidate table is
    read once and sizes travel through the grouping key.
    """
    return _count_shared(pairs_with_sizes, inter, keep_zero=False)
