"""Similar-product jobs over a folder of tables (rating_log, curated_pairs).

Each job reads the rating log, reduces it to distinct (product, user) interactions and
finds product pairs whose rater sets reach a similarity threshold.  Jobs named
``*_cyclic`` reproduce the legacy banding exactly (its hash family, 10 bands plus a
single-value band, the 10000 cap); the others use the affine family with bands tuned
for recall.  Every returned pair is verified exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions import thresholds as th
from tastemap.operators import minhash, sets, similarity
from tastemap.operators.components import connected_components
from tastemap.operators.pairs import normalise_pairs, pairs_within_groups, shared_raters
from tastemap.operators.rating_vectors import similar_by_ratings
from tastemap.plans.common import Run
from tastemap.session import cut_lineage
from tastemap.sources import sinks, tables

PAIR_OUT = ["item_a", "item_b", "similarity"]


def load_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.interactions(tables.rating_log(spark, tables_dir, ["item_id", "user_id"]))


def truth_pair_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated pairs as distinct unordered pairs (item_a < item_b), self-pairs dropped."""
    return normalise_pairs(tables.curated_pairs(spark, tables_dir))


# ---------------------------------------------------------------- rater sets and counts


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_interactions(spark, tables_dir)


def item_user_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.item_user_sets(load_interactions(spark, tables_dir))


def user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.user_count(tables.rating_log(spark, tables_dir, ["item_id", "user_id"]))


def dense_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.dense_user_index(tables.rating_log(spark, tables_dir, ["user_id"]))


def dense_item_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.dense_item_index(tables.rating_log(spark, tables_dir, ["item_id"]))


# ---------------------------------------------------------------- legacy (cyclic) banding


class CyclicBanding:
    """Signatures and bands of the legacy jobs, computed once per run."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.inter = load_interactions(spark, tables_dir)
        self.user_index = sets.dense_user_index(self.inter)
        self.m = self.user_index.agg(F.count(F.lit(1))).first()[0]
        longest = minhash.banding_for("jaccard", "cyclic")
        self.signatures = minhash.minhash_signatures(
            self.inter, longest.length, "cyclic", user_index=self.user_index, m=self.m
        )

    def signature(self, layout: minhash.Banding) -> DataFrame:
        return self.signatures.select("item_id", F.slice("signature", 1, layout.length).alias("signature"))

    def bands(self, measure: str) -> DataFrame:
        layout = minhash.banding_for(measure, "cyclic")
        return minhash.lsh_bands(self.signature(layout), layout.rows, layout.n_bands)


def minhash_signatures_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CyclicBanding(spark, tables_dir).signatures


def lsh_bands_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CyclicBanding(spark, tables_dir).bands("jaccard")


def lsh_bucket_sizes_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minhash.lsh_buckets(CyclicBanding(spark, tables_dir).bands("jaccard"))


def _cyclic_candidates(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    layout = minhash.banding_for(measure, "cyclic")
    return minhash.pairs_at_first_band(CyclicBanding(spark, tables_dir).signature(layout), layout)


def candidate_pairs_jaccard_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cyclic_candidates(spark, tables_dir, "jaccard")


def candidate_pairs_cosine_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cyclic_candidates(spark, tables_dir, "cosine")


def cyclic_similar_pairs(banding: CyclicBanding, measure: str, threshold=0.5) -> DataFrame:
    """Similar pairs that the legacy banding finds.

    Its buckets grow with the catalogue until they hold nearly all pairs, so the exact pairs
    are taken first and kept where both signatures agree in a band.
    """
    exact = similarity.exact_similar_pairs(banding.inter, measure, threshold)
    layout = minhash.banding_for(measure, "cyclic")
    return minhash.sharing_a_band(exact, banding.signature(layout), layout).select(similarity.PAIR_COLUMNS)


def candidate_pairs_affine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that the default bands of either measure propose, before any is verified."""
    inter = load_interactions(spark, tables_dir)
    layouts = {measure: minhash.banding_for(measure, "affine") for measure in th.MEASURES}
    signatures = cut_lineage(minhash.minhash_signatures(inter, max(x.length for x in layouts.values())))
    jaccard, cosine = (
        minhash.candidate_pairs(minhash.lsh_bands(signatures, layout.rows, layout.bands)).select(
            F.lit(measure).alias("measure"), "item_a", "item_b", "shared_bands"
        )
        for measure, layout in layouts.items()
    )
    return jaccard.unionByName(cosine)


def lsh_quality_sweep(
    spark: SparkSession,
    tables_dir: str,
    bands: tuple[int, ...] = (10, 24, 48),
    rows: tuple[int, ...] = (2, 3, 5),
    thresholds: tuple[float, ...] = (0.3, 0.5, 0.8),
) -> DataFrame:
    """Candidates and recall of every banding in a grid, to choose one for a threshold.

    Fewer bands are the first ones of more, so each row length is searched once, with the most
    bands, and a pair counts for every banding that includes the first band it shares.
    """
    inter = load_interactions(spark, tables_dir)
    signatures = cut_lineage(minhash.minhash_signatures(inter, max(bands) * max(rows)))
    met = None
    for r in rows:
        buckets = minhash.lsh_bands(signatures, r, max(bands))
        first = pairs_within_groups(buckets, ["band", "band_key"]).groupBy("item_a", "item_b")
        first = first.agg(F.min("band").alias("first_band")).withColumn("rows", F.lit(r))
        met = first if met is None else met.unionByName(first)
    met = cut_lineage(met)

    exact = None
    for measure in th.MEASURES:
        pairs = similarity.exact_similar_pairs(inter, measure, min(thresholds))
        reached = F.array(*(F.when(th.at_least(measure, "shared", "n_a", "n_b", t), F.lit(t)) for t in thresholds))
        pairs = pairs.select(F.lit(measure).alias("measure"), "item_a", "item_b", F.explode(reached).alias("threshold"))
        exact = pairs if exact is None else exact.unionByName(pairs)
    exact = cut_lineage(exact.where("threshold IS NOT NULL"))

    # From here on, tables have a few rows for each cell of the grid.
    grid = spark.createDataFrame(
        [(m, float(t), b, r) for m in th.MEASURES for t in thresholds for b in bands for r in rows],
        "measure string, threshold double, bands int, rows int",
    )
    included = F.when(F.col("first_band") < F.col("bands"), F.col("count")).otherwise(0)
    candidates = (
        grid.select("bands", "rows").distinct()
        .join(met.groupBy("rows", "first_band").count(), "rows", "left")
        .groupBy("bands", "rows").agg(F.sum(included).alias("candidates"))
    )
    keys = ["measure", "threshold", "rows"]
    found = exact.join(met, ["item_a", "item_b"]).groupBy(*keys, "first_band").count()
    found = grid.join(found, keys, "left").groupBy(*keys, "bands").agg(F.sum(included).alias("found"))
    total = exact.groupBy("measure", "threshold").agg(F.count(F.lit(1)).alias("exact"))
    return (
        found.join(candidates, ["bands", "rows"])
        .join(total, ["measure", "threshold"], "left")
        .fillna(0, ["exact"])
        .select(
            "measure", "threshold", "bands", "rows", "candidates", "found", "exact",
            F.try_divide(F.col("found").cast("double"), F.col("exact").cast("double")).alias("recall"),
        )
    )


def lsh_quality(spark: SparkSession, tables_dir: str, family: str = "cyclic") -> DataFrame:
    """Per measure: buckets, bucket pairs, candidates, found, exact and recall of a banding."""
    inter = load_interactions(spark, tables_dir)
    banding = CyclicBanding(spark, tables_dir) if family == "cyclic" else None
    rows = []
    for measure in ("jaccard", "cosine"):
        layout = minhash.banding_for(measure, family)
        sigs = banding.signature(layout) if banding is not None else minhash.minhash_signatures(inter, layout.length, family)
        sigs = cut_lineage(sigs)
        bands = minhash.lsh_bands(sigs, layout.rows, layout.n_bands)
        buckets = minhash.lsh_buckets(bands).agg(
            F.count(F.lit(1)).cast("long").alias("buckets"),
            F.coalesce(F.sum("bucket_pairs"), F.lit(0)).cast("long").alias("bucket_pairs"),
        )
        if banding is None:
            n_cand = minhash.candidate_pairs(bands).agg(F.count(F.lit(1)).cast("long").alias("candidates"))
        else:
            n_cand = minhash.count_candidates(sigs, layout)
        # The candidates that reach the threshold are the exact pairs that meet in a band.
        similar = cut_lineage(similarity.exact_similar_pairs(inter, measure))
        found = minhash.sharing_a_band(similar, sigs, layout).agg(F.count(F.lit(1)).cast("long").alias("found"))
        exact = similar.agg(F.count(F.lit(1)).cast("long").alias("exact"))
        rows.append(
            buckets.crossJoin(n_cand).crossJoin(found).crossJoin(exact).select(
                F.lit(measure).alias("measure"),
                "buckets",
                "bucket_pairs",
                "candidates",
                "found",
                "exact",
                F.try_divide(F.col("found").cast("double"), F.col("exact").cast("double")).alias("recall"),
            )
        )
    return rows[0].unionByName(rows[1])


def lsh_quality_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and recall of the legacy banding (10 bands plus a single-value band)."""
    return lsh_quality(spark, tables_dir, "cyclic")


def lsh_quality_affine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and recall of the default affine banding (24 x 3 for Jaccard, 48 x 2 for cosine)."""
    return lsh_quality(spark, tables_dir, "affine")


# ---------------------------------------------------------------- full similarity jobs


def finish_similarity_job(run: Run, pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Persist the pairs, write the pair folder, report precision/recall and a preview."""
    pairs = run.materialise(pairs, "pairs_table")
    sinks.write_pairs(pairs, run.path("pairs"))
    found = pairs.select("item_a", "item_b")
    run.report(similarity.precision_recall(found, truth), "precision_recall")
    run.report(similarity.first_pairs(pairs.select(*PAIR_OUT)), "first_pairs")
    return pairs.select(*PAIR_OUT)


def similar_items(
    spark: SparkSession,
    tables_dir: str,
    measure: str = "jaccard",
    threshold=0.5,
    method: str = "lsh",
    family: str = "affine",
    out_dir: str | None = None,
) -> DataFrame:
    """The similarity job: pairs reaching ``threshold`` on ``measure``, written and evaluated."""
    inter = load_interactions(spark, tables_dir)
    run = Run(spark, f"similar_items_{measure}", out_dir)
    if method == "exact":
        pairs = similarity.exact_similar_pairs(inter, measure, threshold)
    else:
        pairs = similarity.lsh_similar_pairs(inter, measure, threshold, family=family)
    return finish_similarity_job(run, pairs, truth_pair_set(spark, tables_dir))


def similar_items_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_items(spark, tables_dir, "jaccard")


def similar_items_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_items(spark, tables_dir, "cosine")


def _similar_items_cyclic(spark: SparkSession, tables_dir: str, measure: str) -> DataFrame:
    banding = CyclicBanding(spark, tables_dir)
    run = Run(spark, f"similar_items_{measure}_cyclic")
    return finish_similarity_job(run, cyclic_similar_pairs(banding, measure), truth_pair_set(spark, tables_dir))


def similar_items_jaccard_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _similar_items_cyclic(spark, tables_dir, "jaccard")


def similar_items_cosine_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _similar_items_cyclic(spark, tables_dir, "cosine")


def first_similar_pairs_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    banding = CyclicBanding(spark, tables_dir)
    return similarity.first_pairs(cyclic_similar_pairs(banding, "jaccard").select(*PAIR_OUT))


def first_similar_pairs_cosine_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    banding = CyclicBanding(spark, tables_dir)
    return similarity.first_pairs(cyclic_similar_pairs(banding, "cosine").select(*PAIR_OUT))


def exact_similar_pairs_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.exact_similar_pairs(load_interactions(spark, tables_dir), "jaccard")


def exact_similar_pairs_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.exact_similar_pairs(load_interactions(spark, tables_dir), "cosine")


def similar_item_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products linked by Jaccard 0.5 or more, directly or through others, such as editions.

    A group is named by its smallest product id.
    """
    links = exact_similar_pairs_jaccard(spark, tables_dir)
    members = cut_lineage(connected_components(links, "item_a", "item_b"))
    groups = members.groupBy("component").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("n_items"))
    return members.join(groups, "component").select(F.col("node").alias("item_id"), "group_id", "n_items")


def similar_items_at_threshold(spark: SparkSession, tables_dir: str, thresholds: Sequence = (0.3, 0.8)) -> DataFrame:
    """All similar pairs at each of ``thresholds``, for both measures, exactly.

    The pairs at the lowest threshold hold those at all others, so each measure is joined once.
    """
    inter = cut_lineage(load_interactions(spark, tables_dir))
    lowest = min(thresholds, key=th.as_fraction)
    found = None
    for measure in th.MEASURES:
        widest = cut_lineage(similarity.exact_similar_pairs(inter, measure, lowest))
        for threshold in thresholds:
            pairs = widest.where(th.at_least(measure, "shared", "n_a", "n_b", threshold)).select(
                F.lit(measure).alias("measure"), F.lit(float(threshold)).alias("threshold"), *PAIR_OUT
            )
            found = pairs if found is None else found.unionByName(pairs)
    return found


def similar_items_by_ratings(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Products that the same users rate alike, above or below their own average."""
    return similar_by_ratings(tables.rating_log(spark, tables_dir, ["item_id", "user_id", "rating"]), threshold)


YEARS = (("2023-01-01", "2024-01-01"), ("2024-01-01", "2025-01-01"), ("2025-01-01", "2026-01-01"), ("2023-01-01", "2026-01-01"))


def daily_raters(log: DataFrame) -> DataFrame:
    """Distinct (day, item_id, user_id) by UTC day of rating; undated rows are on no day."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("rated_at") / 86_400_000_000).cast("int"))
    return log.where("rated_at IS NOT NULL").select(day.alias("day"), "item_id", "user_id").distinct()


def similar_in_windows(daily: DataFrame, windows: Sequence[tuple[str, str]], threshold=0.5) -> DataFrame:
    """(from_day, to_day, item_a, item_b, similarity) for ``windows`` of days, from ``daily_raters``.

    to_day is excluded.  A product is a set of its own in each window, so one join serves them all.
    """
    date = lambda x: F.lit(x).cast("date")
    choices = F.array(*(F.struct(date(a).alias("from_day"), date(b).alias("to_day")) for a, b in windows))
    inside = F.filter(choices, lambda w: (w["from_day"] <= F.col("day")) & (F.col("day") < w["to_day"]))
    rated = daily.select(F.explode(inside).alias("window"), "item_id", "user_id").distinct()
    own = lambda c: F.struct("window", F.col(c).alias("id")).alias(c)
    pairs = similarity.exact_similar_pairs(cut_lineage(rated.select(own("item_id"), own("user_id"))), "jaccard", threshold)
    return pairs.select("item_a.window.*", F.col("item_a.id").alias("item_a"), F.col("item_b.id").alias("item_b"), "similarity")


def similar_items_in_window(spark: SparkSession, tables_dir: str, windows: Sequence[tuple[str, str]] = YEARS) -> DataFrame:
    """Products with similar raters in each window of days.

    The rater sets of every day stay in the run folder, in order of days, and serve any other window.
    """
    run = Run(spark, "similar_items_in_window")
    daily = daily_raters(tables.rating_log(spark, tables_dir, ["item_id", "user_id", "rated_at"]))
    daily = run.materialise(daily.repartitionByRange("day", "item_id").sortWithinPartitions("day", "item_id"), "daily_raters")
    return similar_in_windows(daily, windows)


# ---------------------------------------------------------------- curated list


def truth_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.pair_scores(truth_pair_set(spark, tables_dir), load_interactions(spark, tables_dir))


def _truth_pr(spark: SparkSession, tables_dir: str, found: DataFrame) -> DataFrame:
    return similarity.precision_recall(found.select("item_a", "item_b"), truth_pair_set(spark, tables_dir))


def truth_precision_recall_jaccard_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _truth_pr(spark, tables_dir, cyclic_similar_pairs(CyclicBanding(spark, tables_dir), "jaccard"))


def truth_precision_recall_cosine_cyclic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _truth_pr(spark, tables_dir, cyclic_similar_pairs(CyclicBanding(spark, tables_dir), "cosine"))


def truth_precision_recall_jaccard_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _truth_pr(spark, tables_dir, exact_similar_pairs_jaccard(spark, tables_dir))


def truth_precision_recall_cosine_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _truth_pr(spark, tables_dir, exact_similar_pairs_cosine(spark, tables_dir))


def matched_truth_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated pairs at or above Jaccard 0.5; only the curated pairs are scored."""
    scored = shared_raters(truth_pair_set(spark, tables_dir), load_interactions(spark, tables_dir))
    return similarity.verified(scored, "jaccard", 0.5).select(*PAIR_OUT)


def missed_truth_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated pairs below Jaccard 0.5, with their overlap and whether a product is unrated."""
    inter = load_interactions(spark, tables_dir)
    truth = truth_pair_set(spark, tables_dir)
    scored = shared_raters(truth, inter)
    missed = scored.where(~th.at_least("jaccard", "k", "n_a", "n_b", 0.5))
    return missed.select(
        "item_a",
        "item_b",
        "n_a",
        "n_b",
        F.col("k").alias("shared"),
        th.score("jaccard", "k", "n_a", "n_b").alias("jaccard"),
        ((F.col("n_a") == 0) | (F.col("n_b") == 0)).alias("absent"),
    )
