"""Rebuild conversations from messages that quote one another.

A message's lines are parted by quote level (the number of ``>`` before them).  Every run of lines
at one level is cut into passages: paragraphs, lines and sentences, each normalised and hashed.  A
message answers the earlier one whose own words hold the most passages of its first quote level;
of several, the one that has the most of its deeper quotes, and of these the latest.  So a reply is
linked if it quotes only a part, answers between the quoted lines, or quotes several messages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.operators.sets import dense_index
from tastemap.session import cut_lineage

# So many consecutive messages, and then so many spans of them, are searched together for originals.
SPAN = 1_000
# A greeting or closing of fewer characters links messages only if nothing longer is quoted with it.
TELLING = 24
MARKS = re.compile(r"(?:>\x20?)*+")
ATTRIBUTION = re.compile(r"^.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:\s*$")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")


def _words(passage: str) -> str:
    """The words alone, so that case, marks and line breaks don't matter."""
    return re.sub(r"[\W_]+", " ", passage.lower()).strip()


def _passages(lines: list[str]) -> set[str]:
    """Words of every paragraph, line and sentence in a run of lines."""
    found = set(lines)
    for filled, paragraph in groupby(lines, lambda line: bool(line.strip())):
        if filled:
            whole = " ".join(paragraph)
            found |= {whole, *SENTENCE_END.split(whole)}
    return {_words(x) for x in found} - {""}


def _key(words: str) -> int:
    return int.from_bytes(hashlib.blake2b(words.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def read_quotes(text: str) -> tuple[str, list[dict], list[dict]]:
    """A message's own text, the passages it has, and those that it quotes, with their weights.

    Any passage of the first quote level outweighs all deeper ones together.
    """
    lines = []
    below = 0  # level of the next line that says something or is quoted deeper
    for line in reversed(re.split("\r?\n", text)):
        marks = MARKS.match(line)[0]
        level, bare = marks.count(">"), line[len(marks) :]
        # Only a line that introduces a quote is no part of the message.
        if below <= level or not ATTRIBUTION.search(bare):
            lines.append((level, bare))
        if bare.strip() or level > below:
            below = level
    lines.reverse()
    levels: dict[int, list[str]] = {0: []}
    has: dict[str, bool] = {}
    asks: dict[str, bool] = {}

    def note(level: int, passages: set[str], telling: set[str]) -> None:
        for words in passages:
            has[words] = has.get(words, False) or level == 0
        for words in telling if level else ():
            asks[words] = asks.get(words, False) or level == 1

    for level, run in groupby(lines, lambda x: x[0]):
        bare = [x for _, x in run]
        levels.setdefault(level, []).extend(bare)
        passages = _passages(bare)
        note(level, passages, {x for x in passages if len(x) >= TELLING} or passages)
    for level, bare in levels.items():
        whole = {_words("\n".join(bare))} - {""}
        note(level, whole, whole)
    first = 1 + sum(not own for own in asks.values())
    return (
        "\n".join(levels[0]).strip(" "),
        [{"key": _key(words), "own": own} for words, own in has.items()],
        [{"key": _key(words), "own": own, "weight": first if own else 1} for words, own in asks.items()],
    )


def parse(messages: DataFrame) -> DataFrame:
    """message_id, text (own words only), has and asks: its passages and those that it quotes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = [("key", pa.int64()), ("own", pa.bool_())]
        kinds = (pa.string(), pa.list_(pa.struct(has)), pa.list_(pa.struct([*has, ("weight", pa.int64())])))
        for batch in batches:
            read = [read_quotes(x.as_py() or "") for x in batch.column("text")]
            columns = [pa.array([x[i] for x in read], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("message_id"), *columns], ["message_id", "text", "has", "asks"])

    return messages.where("message_id IS NOT NULL").select(F.col("message_id").cast("long"), "text").mapInArrow(
        run,
        "message_id long, text string, has array<struct<key:long,own:boolean>>, "
        "asks array<struct<key:long,own:boolean,weight:long>>",
    )


def spans_of(messages: DataFrame) -> DataFrame:
    """message_id, span: every ``SPAN`` messages are a span, however far their ids are apart."""
    places = dense_index(messages.select("message_id"), "message_id", "place")
    return places.select("message_id", F.floor(F.col("place") / SPAN).alias("span"))


def _latest_before(asks: DataFrame, has: DataFrame) -> DataFrame:
    """``asks`` with original, the latest earlier message that has the passage, and their number.

    A passage asked for as ``own`` must be in the original's own words.  Rows without an original are
    left out.  The search runs in spans of messages, so a passage of very many messages is many
    small groups.  What earlier spans hold of it comes from one row per span, searched in larger
    spans in turn.
    """
    rows = asks.withColumn("held", F.lit(None).cast("boolean")).unionByName(
        has.withColumnRenamed("own", "held"), allowMissingColumns=True
    )
    # Both kinds are searched at once: originals with the passage in their own words, and any.
    fits = {"own": F.col("held"), "any": F.col("held").isNotNull()}
    found = {f"{kind}_last": F.max(F.when(x, F.col("message_id"))) for kind, x in fits.items()}
    found |= {f"{kind}_count": F.count(F.when(x, 1)) for kind, x in fits.items()}
    before = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumns({name: x.over(before) for name, x in found.items()}).where("held IS NULL")
    spans = rows.groupBy("key", "span").agg(*(x.alias(name) for name, x in found.items()))
    spans = spans.withColumn("group", F.floor(F.col("span") / SPAN))
    total = lambda name: (F.sum if "count" in name else F.max)(name)
    groups = spans.groupBy("key", "group").agg(*(total(name).alias(name) for name in found))
    earlier = lambda order, *keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("key", "group", *(total(x).over(earlier("group", "key")).alias(f"group_{x}") for x in found))
    number = lambda x: F.coalesce(F.col(x), F.lit(0))
    both = lambda x: (
        number(f"span_{x}") + number(f"group_{x}") if "count" in x else F.coalesce(f"span_{x}", f"group_{x}")
    )
    far = (
        spans.select("key", "group", "span", *(total(x).over(earlier("span", "key", "group")).alias(f"span_{x}") for x in found))
        .join(groups, ["key", "group"])
        .select("key", "span", *(both(x).alias(f"far_{x}") for x in found))
    )
    pick = lambda name: F.when(F.col("own"), F.col(f"own_{name}")).otherwise(F.col(f"any_{name}"))
    pick_far = lambda name: F.when(F.col("own"), F.col(f"far_own_{name}")).otherwise(F.col(f"far_any_{name}"))
    return near.join(far, ["key", "span"]).select(
        *(x for x in asks.columns if x != "span"),
        F.coalesce(pick("last"), pick_far("last")).alias("original"),
        (pick("count") + pick_far("count")).alias("number"),
    ).where("original IS NOT NULL")


def _best(pairs: DataFrame, asks: DataFrame, has: DataFrame) -> DataFrame:
    """message_id, best: score and original of the pair with the highest weight of shared passages."""
    held = has.select(F.col("message_id").alias("original"), "key", F.col("own").alias("held"))
    return (
        pairs.distinct()
        .join(asks, "message_id")
        .join(held, ["original", "key"])
        .where("held OR NOT own")
        .groupBy("message_id", "original")
        .agg(F.sum("weight").alias("score"))
        .groupBy("message_id")
        .agg(F.max(F.struct("score", "original")).alias("best"))
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """message_id, reply_to, text: the message that each one answers, null for a first message.

    Mostly one original is the latest for all passages of a reply, and is the answer.  Otherwise the
    latest ones are compared.  An original that is better than the best of them lacks less of the
    reply's passages, so it has one of the rarest, and only originals with one of these are added.
    """
    placed = parsed.join(spans_of(parsed), "message_id")
    asks, has = (placed.select("message_id", "span", F.inline(name)) for name in ("asks", "has"))
    found = stored(_latest_before(asks, has), "quoted_passages")
    has = parsed.select("message_id", F.inline("has"))
    latest = found.groupBy("message_id").agg(F.min("original").alias("first"), F.max("original").alias("last"))
    settled = latest.where("first = last").select("message_id", F.col("last").alias("reply_to"))
    unsettled = stored(found.join(latest.where("first < last"), "message_id", "left_semi"), "unsettled_passages")
    wanted = unsettled.select("message_id", "key", "own", "weight")
    best = stored(_best(unsettled.select("message_id", "original"), wanted, has), "compared_originals")

    whole = Window.partitionBy("message_id")
    rarer = whole.orderBy("number", "key").rowsBetween(Window.unboundedPreceding, -1)
    missing = unsettled.withColumns(
        {"total": F.sum("weight").over(whole), "skipped": F.coalesce(F.sum("weight").over(rarer), F.lit(0))}
    ).join(best, "message_id")
    spare = F.col("total") - F.col("best.score") - F.col("skipped")
    # An equally good original counts only if it is later than the best one so far.
    open_keys = missing.withColumn("after", F.when(spare > 0, F.lit(-(1 << 63))).otherwise(F.col("best.original"))).where(
        (spare >= 0) & (F.col("after") < F.col("original"))
    )
    held = has.select("key", F.col("message_id").alias("other"), F.col("own").alias("held"))
    others = (
        open_keys.join(held, "key")
        .where("other < original AND other > after AND (held OR NOT own)")
        .select("message_id", F.col("other").alias("original"))
    )
    compared = best.unionByName(_best(others, wanted, has)).groupBy("message_id").agg(F.max("best").alias("best"))
    replies = settled.unionByName(compared.select("message_id", F.col("best.original").alias("reply_to")))
    return parsed.select("message_id", "text").join(replies, "message_id", "left").select("message_id", "reply_to", "text")


def conversations(messages: DataFrame) -> DataFrame:
    """conversation_id, turn, message_id, reply_to, text: every message in its conversation.

    ``messages`` has message_id and text; ids grow with time.  conversation_id is the first message,
    turn the number of replies from it, text the message without its quotes.  A message that quotes
    nothing known starts a conversation.  A null text is an empty message; rows without an id are
    left out, and of rows that share an id one stays.
    """
    unique = messages.groupBy("message_id").agg(F.max("text").alias("text"))
    linked = stored(link_replies(stored(parse(unique), "messages")), "replies")
    # Every step doubles the distance that a message looks back, until all see their first one.
    up = linked.select(
        "message_id",
        F.coalesce("reply_to", "message_id").alias("up"),
        F.col("reply_to").isNotNull().cast("long").alias("turn"),
        F.col("reply_to").isNull().alias("done"),
    )
    while not up.where("NOT done").isEmpty():
        above = up.select(
            F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("turn").alias("more"), F.col("done").alias("top")
        )
        moved = up.where("NOT done").join(above, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("turn") + F.col("more")).alias("turn"), F.col("top").alias("done")
        )
        up = cut_lineage(up.where("done").unionByName(moved))
    return linked.join(up, "message_id").select(F.col("up").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
