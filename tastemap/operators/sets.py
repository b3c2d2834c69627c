"""Interactions, rater sets, exact counts and dense numbering.

The rating value never matters for similarity: any row, whatever its rating (null and
0.0 included), time or repetition, makes the user a rater of the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import cut_lineage


def interactions(ratings: DataFrame, item_col: str = "item_id", user_col: str = "user_id") -> DataFrame:
    """Distinct (item_id, user_id): the 0/1 product-by-user matrix.

    ``distinct`` aggregates map-side first and then shuffles on both columns, so a hot
    product's rows spread over all partitions instead of landing in one task.
    """
    return (
        ratings.select(F.col(item_col).alias("item_id"), F.col(user_col).alias("user_id"))
        .where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
    )


def item_sizes(inter: DataFrame) -> DataFrame:
    """(item_id, n): rater-set size per product, aggregated map-side."""
    return inter.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def user_degrees(inter: DataFrame) -> DataFrame:
    """(user_id, d): number of products each user rated."""
    return inter.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))


def item_user_sets(inter: DataFrame) -> DataFrame:
    """(item_id, users, n_users): each product's complete, ascending rater set.

    This is a report of the sets themselves; the similarity jobs never build these
    arrays, because a hot product's set holds a sizeable share of all users.
    """
    return inter.groupBy("item_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def user_count(ratings: DataFrame) -> DataFrame:
    """One row: n_users, n_items, n_interactions (distinct keys) and n_rows.

    Each count is its own two-stage aggregate; the one-row results are joined.
    """
    base = ratings.select("item_id", "user_id")
    n_users = base.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    n_items = base.select("item_id").distinct().agg(F.count(F.lit(1)).alias("n_items"))
    n_inter = interactions(base).agg(F.count(F.lit(1)).alias("n_interactions"))
    n_rows = base.agg(F.count(F.lit(1)).alias("n_rows"))
    return n_users.crossJoin(n_items).crossJoin(n_inter).crossJoin(n_rows)


def dense_index(values: DataFrame, col: str, index_col: str, order_cols=None) -> DataFrame:
    """Number the distinct rows of ``values`` 0..n-1 in ascending order of ``order_cols``.

    No global window: rows are range-partitioned and sorted, each row gets its position
    inside its partition, and a table of per-partition counts (one row per partition,
    so its size is bounded by the partition count) supplies the offsets.  The numbered
    rows are checkpointed so that counts and offsets describe the same partitioning.
    """
    order_cols = list(order_cols or [col])
    keep = list(dict.fromkeys([col, *order_cols]))
    ordered = values.select(*keep).distinct().repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    mono = F.monotonically_increasing_id()
    numbered = cut_lineage(
        ordered.select(
            *keep,
            F.shiftright(mono, 33).alias("_part"),
            mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
        )
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    from pyspark.sql.window import Window

    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return numbered.join(F.broadcast(offsets), "_part").select(
        *keep, (F.col("_off") + F.col("_pos")).cast("long").alias(index_col)
    )


def dense_user_index(ratings: DataFrame) -> DataFrame:
    """(user_id, user_index): users numbered 0..m-1 by ascending id."""
    return dense_index(ratings.select("user_id").where(F.col("user_id").isNotNull()), "user_id", "user_index")


def dense_item_index(ratings: DataFrame) -> DataFrame:
    """(item_id, item_index): products numbered 0..n-1 by ascending id."""
    return dense_index(ratings.select("item_id").where(F.col("item_id").isNotNull()), "item_id", "item_index")
