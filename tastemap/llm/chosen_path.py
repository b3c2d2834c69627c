"""Find documents with nearly the same word shingles by chosen-path splitting.

The set of a text is its distinct five-word shingles.  One run of the join splits all sets by
the lowest hash of their shingles (a sampled shared token), splits parts that are still large
by a second such sample, and so on, until a part is small; then every pair in it is compared.
A pair with similarity s stays together in a split with probability s.  Runs are repeated
until a pair at the threshold has met with the wanted probability.

Texts with equal sets are joined before the search and count with their number.  Parts that
stay large, because their sets are all alike, are compared in blocks by several tasks.  A part
returns a count and one link per set, never its pairs.

Counting the links of a large part takes every pair of its blocks.  ``near_duplicate_classes``
needs the classes alone: a few sets of the part are put into every block and mostly tie all of it
together, so that only sets outside the part's main class are compared with the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.llm.words import chunks, mix, shingles, split_words
from tastemap.operators.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.995
DEPTH = 3
PART_SIZE = 200
# A task compares at most two blocks: so many sets, or so many shingles if the sets are large.
BLOCK = 500
BLOCK_SHINGLES = 4_000_000
# Sets of a large part that are in each of its blocks when only classes are wanted.
HUBS = 8


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 32-bit codes, ordered by text, and the set sizes."""
    hashes, rows = shingles(split_words(texts), SHINGLE)
    keys = np.unique(rows.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.bincount(
        (keys >> np.uint64(32)).astype(np.int64), minlength=len(texts)
    )


def _samples(codes: np.ndarray, sizes: np.ndarray, number: int) -> list[np.ndarray]:
    """For each of ``number`` hash functions, the lowest value in every (non-empty) set."""
    starts = np.cumsum(sizes) - sizes
    wide = codes.astype(np.uint64) << np.uint64(1)
    salts = mix(np.arange(1, number + 1, dtype=np.uint64) << np.uint64(40))
    return [np.minimum.reduceat(mix(wide ^ salt), starts) for salt in salts]


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**depth))


def _set_paths(documents: DataFrame, runs: int, depth: int) -> DataFrame:
    """doc_id, low, high, size, paths: a 128-bit key of the set and, per run, its path keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                codes, sizes = _sets(part.column("text"))
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                starts = (np.cumsum(sizes) - sizes)[full]
                mixed = mix(codes.astype(np.uint64) + np.uint64(1 << 33))
                lowest = _samples(codes, sizes[full], runs * depth)
                paths = np.empty((len(full), runs, depth), dtype=np.uint64)
                for r in range(runs):
                    key = np.full(len(full), r + 1, dtype=np.uint64)
                    for d in range(depth):
                        key = paths[:, r, d] = mix(key ^ lowest[r * depth + d])
                flat = pa.array(paths.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(full)),
                        pa.array(np.add.reduceat(mixed, starts).view(np.int64)),
                        pa.array(np.bitwise_xor.reduceat(mix(mixed), starts).view(np.int64)),
                        pa.array(sizes[full]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(full) + 1, dtype=np.int32) * (runs * depth)), flat
                        ),
                    ],
                    ["doc_id", "low", "high", "size", "paths"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, low long, high long, size long, paths array<long>"
    )


def _small_parts(sets: DataFrame, runs: int, depth: int, part_size: int) -> DataFrame:
    """part, doc_id, blocks: the parts in which sets meet, each listed once.

    A set takes part in a run at the first depth where its part has at most ``part_size``
    members, or at the last depth.  Parts of different runs with the same members are the
    same work, so only one of them is kept.
    """
    keys = stored(
        sets.select(
            "doc_id",
            "size",
            F.explode(
                F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * depth + 1, depth))
            ).alias("path"),
        ).select("doc_id", "size", *[F.col("path")[d].alias(f"p{d}") for d in range(depth)]),
        "join_paths",
    )
    found, rest = None, keys
    for d in range(depth):
        large = keys.groupBy(f"p{d}").count().where(F.col("count") > part_size).select(f"p{d}")
        ends = rest if d == depth - 1 else rest.join(large, f"p{d}", "left_anti")
        level = ends.select(F.col(f"p{d}").alias("part"), "doc_id", "size")
        found = level if found is None else found.unionByName(level)
        if d < depth - 1:
            rest = rest.join(large, f"p{d}", "left_semi")
    member = F.xxhash64("doc_id")
    parts = (
        found.groupBy("part")
        .agg(
            F.count("*").alias("members"),
            F.sum("size").alias("volume"),
            F.bit_xor(member).alias("x"),
            F.sum(F.shiftright(member, 20)).alias("s"),
        )
        .where("members > 1")
        .groupBy("members", "volume", "x", "s")
        .agg(F.min("part").alias("part"))
        .select("part", F.ceil(F.greatest(F.col("members") / BLOCK, F.col("volume") / BLOCK_SHINGLES)).alias("blocks"))
    )
    return stored(found.drop("size").join(parts, "part"), "join_parts")


def _shared(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Matrix of shared shingles between ``n`` sets, summed over slices of the shingles."""
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    column = np.cumsum(np.append(False, codes[1:] != codes[:-1]))
    often = np.bincount(column)[column] > 1
    rows, column = rows[often], column[often]
    total = np.zeros((n, n), dtype=np.float32)
    if not len(rows):
        return total
    column = np.cumsum(np.append(False, column[1:] != column[:-1]))
    width = max(1, (1 << 22) // n)
    for low in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _linked(part: pa.Table, threshold: float) -> np.ndarray:
    """Matrix of the links between the sets of a table with their codes."""
    texts = [np.frombuffer(x.as_py(), dtype=np.uint32) for x in part["codes"]]
    n, sizes = len(texts), np.array([len(x) for x in texts])
    shared = _shared(np.concatenate(texts), np.repeat(np.arange(n), sizes), n)
    linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _largest_reached(linked: np.ndarray) -> np.ndarray:
    """For each set, the last one that it reaches over the links."""
    label = np.arange(len(linked))
    while True:
        best = np.maximum(label, np.where(linked, label[None, :], -1).max(axis=1))
        if (best == label).all():
            return label
        label = best


def _ordered(part: pa.Table) -> pa.Table:
    return part.take(np.unique(part["doc_id"].to_numpy(), return_index=True)[1])


def _compare(threshold: float):
    """Compare the sets of one part (or of two of its blocks) pair by pair."""

    def run(part: pa.Table) -> pa.Table:
        part = _ordered(part)
        ids, here = part["doc_id"].to_numpy(), part["part"][0].as_py()
        block, task = part["block"].to_numpy(), part["task"][0].as_py()
        linked = _linked(part, threshold)
        low, high = divmod(task, 1 << 20)
        if low != high:
            linked &= block[:, None] != block[None, :]
        # A pair that meets in several parts counts in the one with the lowest key.
        counted = linked.copy()
        groups: dict[int, list[int]] = {}
        for i, own in enumerate(part["parts"].to_pylist()):
            for key in own:
                if key < here:
                    groups.setdefault(key, []).append(i)
        for rows in groups.values():
            if len(rows) > 1:
                counted[np.ix_(rows, rows)] = False
        # One link per set: to the largest set that it reaches inside this part.
        return pa.table(
            {
                "doc_id": ids,
                "other": ids[_largest_reached(linked)],
                "n_links": (counted @ part["copies"].to_numpy()).astype(np.int64),
            }
        )

    return run


def _distinct_sets(keyed: DataFrame, runs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's set (doc_id, set_id, copies), each set once, and the parts in which sets meet."""
    paths = stored(_set_paths(keyed, runs, DEPTH), "join_sets")
    same = ["low", "high", "size"]
    groups = paths.groupBy(*same).agg(F.max("doc_id").alias("set_id"), F.count("*").alias("copies"))
    # Stored first, so that the join has a shuffle of its own and a large group can be split.
    groups = stored(groups, "join_groups")
    owners = stored(
        paths.select("doc_id", *same).join(groups, same).select("doc_id", "set_id", "copies"), "join_owners"
    )
    sets = owners.where("doc_id = set_id").select("doc_id", "copies").distinct()
    return owners, sets, _small_parts(paths.join(sets, "doc_id", "left_semi"), runs, DEPTH, PART_SIZE)


def near_duplicate_links(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id, n_links for every row of ``documents`` (doc_id, text).

    n_links is the number of other documents whose set has a Jaccard similarity of at least
    ``threshold``; class_id is the largest doc_id that can be reached over such links.  A text
    of one to four words has one shingle, all its words.  A null or empty text has no links and
    is its own class, and so is a row without a doc_id, whose class_id is null.
    """
    keyed = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    owners, sets, parts = _distinct_sets(keyed, runs_needed(threshold, recall, DEPTH))
    found = stored(_compare_parts(keyed, parts, sets, threshold), "join_links")
    links = found.groupBy("doc_id").agg(F.sum("n_links").alias("links"))
    classes = connected_components(found.where("doc_id != other"), "doc_id", "other")
    result = (
        owners.distinct()
        .join(links.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "doc_id",
            F.coalesce("component", "set_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return documents.select("doc_id").join(result, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _with_codes(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, one row per doc_id, with codes: the shingles of the document's text."""
    keep = wanted.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                codes, sizes = _sets(part.column("text"))
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int64) * 4)
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, ends.buffers()[1], pa.py_buffer(codes.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), binary.cast(pa.binary())], [*keep, "codes"]
                )

    schema = wanted.schema.add("codes", "binary")
    return documents.join(wanted.hint("shuffle_hash"), "doc_id").mapInArrow(run, schema)


def _compare_parts(documents: DataFrame, parts: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """doc_id, other, n_links: each set's links in each part, and one set that it reaches."""
    wanted = parts.groupBy("doc_id").agg(
        F.collect_list(F.struct("part", "blocks")).alias("met"), F.sort_array(F.collect_set("part")).alias("parts")
    )
    coded = _with_codes(documents, wanted.join(sets, "doc_id"))
    placed = coded.select("doc_id", "copies", "parts", "codes", F.inline("met")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )
    tasks = placed.withColumn(
        "task",
        F.explode(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                lambda b: F.least(b, F.col("block")) * (1 << 20) + F.greatest(b, F.col("block")),
            )
        ),
    )
    return tasks.groupBy("part", "task").applyInArrow(_compare(threshold), "doc_id long, other long, n_links long")


def _reach(documents: DataFrame, tasks: DataFrame, threshold: float) -> DataFrame:
    """doc_id, other: a set that each one reaches among those of a task.

    ``tasks`` has part, doc_id and two lists, rows and columns: the set is in each task (row, column).
    """

    def run(task: pa.Table) -> pa.Table:
        task = _ordered(task)
        ids = task["doc_id"].to_numpy()
        other = ids[_largest_reached(_linked(task, threshold))]
        return pa.table({"doc_id": ids[ids != other], "other": other[ids != other]})

    wanted = tasks.groupBy("doc_id").agg(F.collect_list(F.struct("part", "rows", "columns")).alias("met"))
    placed = _with_codes(documents, wanted).select("doc_id", "codes", F.inline("met"))
    spread = placed.withColumn("row", F.explode("rows")).withColumn("column", F.explode("columns"))
    return (
        spread.select("part", "row", "column", "doc_id", "codes")
        .groupBy("part", "row", "column")
        .applyInArrow(run, "doc_id long, other long")
    )


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id as in ``near_duplicate_links``, without the number of links.

    The work grows with the size of a group of near copies, not with its square.  Only a part
    that stays large although its sets are in many classes is still compared block by block.
    """
    keyed = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    owners, _, parts = _distinct_sets(keyed, runs_needed(threshold, recall, DEPTH))
    first, every = F.array(F.lit(0).cast("long")), lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    member = F.xxhash64("doc_id")
    blocked = parts.withColumn("block", F.array(F.pmod(member, "blocks")))
    large = blocked.where("blocks > 1")
    hubs = large.groupBy("part", F.pmod(member, F.lit(HUBS))).agg(F.min("doc_id").alias("doc_id"), F.max("blocks").alias("blocks"))
    tasks = blocked.select("part", "doc_id", first.alias("rows"), F.col("block").alias("columns")).unionByName(
        hubs.select("part", "doc_id", first.alias("rows"), every("blocks").alias("columns"))
    )
    links = stored(_reach(keyed, tasks, threshold), "class_links")

    classes = connected_components(links, "doc_id", "other").withColumnRenamed("node", "doc_id")
    classed = stored(
        large.join(classes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "large_parts"
    )
    main = (
        classed.groupBy("part", "component")
        .agg(F.count("*").alias("count"), F.max("blocks").alias("blocks"))
        .groupBy("part")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            (1 - F.max("count") / F.sum("count")).alias("apart"),
            F.max("blocks").alias("blocks"),
        )
        .where("apart > 0")
        .withColumn("groups", F.ceil(F.col("apart") * F.col("blocks")))
        .select("part", "main", "groups")
    )
    rest = stored(classed.join(stored(main, "main_classes"), "part"), "unfinished_parts")
    if not rest.isEmpty():
        apart = rest.where("component != main")
        tasks = rest.select("part", "doc_id", every("groups").alias("rows"), F.col("block").alias("columns")).unionByName(
            apart.select("part", "doc_id", F.array(F.pmod(member, "groups")).alias("rows"), every("blocks").alias("columns"))
        )
        links = links.unionByName(stored(_reach(keyed, tasks, threshold), "further_links"))
        classes = connected_components(links, "doc_id", "other").withColumnRenamed("node", "doc_id")
    result = owners.select("doc_id", "set_id").distinct().join(classes.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
    return documents.select("doc_id").join(
        result.select("doc_id", F.coalesce("component", "set_id").alias("class_id")), "doc_id", "left"
    ).select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its class of near copies and how many it is linked to."""
    return near_duplicate_links(spark.read.parquet(f"{tables_dir}/documents.parquet"))
