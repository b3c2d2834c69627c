"""Repair the turns of conversations at the least cost.

A good conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message.  Every message is kept, given another role or deleted, and empty ones may be
inserted.  The repair is a weighted parse: a cell holds the cheapest edits that lead a span of messages
from one state of the conversation to another, and the cells of a longer span come from its two halves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.operators.sets import dense_index

# What each edit costs; a truncated message that is not deleted costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# The state after a message, by the state before and the first letter of the role.
START, SYSTEM, ASKED, ANSWERED = range(4)
GRAMMAR = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
COMPLETE = (START, ANSWERED)
ORDERLY = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

# A message is one letter: its role's first letter (x for others), a capital if it is truncated, a
# digit if it has to go.  An equal message right after it, which always has to go, is "=".
LETTERS, TO_DELETE, COPY = "suax", "0123", "="
WHITE = " \t\n\x0b\f\r"
# So many neighbouring messages are parsed in one step; a longer conversation is several blocks.
BLOCK = 1024
# Repaired messages that leave a task at once.
ROWS = 10_000
# Spans up to this length recur in many conversations.
COMMON = 16

Cells = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together.

    Of edits that cost the same, none is the beginning of another, as the rest would be insertions.
    So the least text of a whole consists of the least texts of its parts.
    """
    best: Cells = {}
    for (a, b), (cost, audit) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in best or (cost + more, audit + rest) < best[a, d]):
                best[a, d] = (cost + more, audit + rest)
    return best


def _inserted() -> Cells:
    """Cells of no messages: one or two insertions, which is as many as can be of use."""
    one: Cells = {(state, state): (0, "") for state in range(4)}
    one |= {(before, after): (INSERT, "I") for (before, letter), after in GRAMMAR.items() if letter in ROLES}
    return _join(one, one)


EMPTY = _inserted()


def _message(letter: str) -> Cells:
    edits: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if letter != COPY and letter not in TO_DELETE:
        more = TRUNCATED if letter.isupper() else 0
        edits |= {(a, b): (REROLE + more, "R") for (a, role), b in GRAMMAR.items() if role in ROLES}
        edits |= {(a, b): (more, "K") for (a, role), b in GRAMMAR.items() if role == letter.lower()}
    return _join(_join(EMPTY, edits), EMPTY)


@lru_cache(maxsize=1 << 16)
def _common(letters: str) -> Cells:
    return _message(letters) if len(letters) == 1 else _join(*map(_common, _halves(letters)))


def _halves(items):
    # The left part has a power of two, so that the same spans come up again.
    half = 1 << (len(items) - 1).bit_length() - 1
    return items[:half], items[half:]


def parse(letters: str) -> Cells:
    """Cells of all messages of ``letters``."""
    if not letters:
        return EMPTY
    return _common(letters) if len(letters) <= COMMON else _join(*map(parse, _halves(letters)))


def _join_all(spans: list[Cells]) -> Cells:
    return spans[0] if len(spans) == 1 else _join(*map(_join_all, _halves(spans)))


def roles_of(letters: str) -> Iterator[str]:
    """First letter of each message's role; a copy has that of the message before."""
    role = ""
    for letter in letters:
        role = role if letter == COPY else letter.translate(str.maketrans(TO_DELETE, LETTERS)).lower()
        yield role


def apply_edits(letters: str, audit: str) -> Iterator[tuple[int | None, str | None, str]]:
    """Messages after the repair: place among those that are no copies, new role, edit.

    An inserted message has no place, and a kept one no new role.
    """
    state, place, rest = START, -1, iter(letters)
    for edit in audit:
        letter = next(rest) if edit != "I" else COPY
        place += letter != COPY
        if edit != "D":
            role = letter.lower() if edit == "K" else "a" if state == ASKED else "u"
            state = GRAMMAR[state, role]
            yield None if edit == "I" else place, None if edit == "K" else ROLES[role], edit


def _lettered(messages: DataFrame) -> DataFrame:
    """place, conv_id, turn, role, text, letters, and the numbers of blank, duplicate and truncated messages.

    Equal messages of one turn are one row, so that any number of them is small.
    """
    space = lambda c: F.coalesce(c, F.lit(" ")).alias(c)
    rows = messages.where("conv_id IS NOT NULL").select("conv_id", "turn", space("role"), space("text"))
    key = ["conv_id", "turn", "role", "text"]
    rows = dense_index(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")), "conv_id", "place", [*key, "copies"])
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    body = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*LETTERS), initial).otherwise("x")
    blank, seen = body == "", F.col("first").isNull()
    truncated = ~blank & ~seen & ~F.right(body, F.lit(1)).isin(".", "!", "?")
    letter = F.when(blank | seen, F.translate(initial, LETTERS, TO_DELETE)).when(truncated, F.upper(initial)).otherwise(initial)
    return rows.join(first, "place", "left").select(
        "place",
        *key,
        F.concat(letter, F.expr(f"repeat('{COPY}', int(copies - 1))")).alias("letters"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).when(seen, F.col("copies")).otherwise(F.col("copies") - 1).alias("duplicate"),
        truncated.cast("long").alias("truncated"),
    )


CELL = [("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]


def _parse_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` (conv_id, start, letters) with the cells of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in CELL]
        for batch in batches:
            parsed = (parse(x.as_py()).items() for x in batch.column("letters"))
            cells = [[dict(zip(names, (*states, *best))) for states, best in span] for span in parsed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.struct(CELL)))], [*batch.schema.names, "cells"])

    cells = "array<struct<before:int,after:int,cost:long,audit:string>>"
    return blocks.select("conv_id", "start", "letters").mapInArrow(run, f"conv_id long, start long, letters string, cells {cells}")


def _join_blocks(conversations: DataFrame) -> DataFrame:
    """conv_id, start, letters, illegal, cost, audit from conv_id and the parsed blocks in order."""
    kinds = {"start": pa.int64(), "letters": pa.string(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()}

    def joined(blocks: list[dict]) -> tuple:
        cells = _join_all([{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in block["cells"]} for block in blocks])
        letters = "".join(block["letters"] for block in blocks)
        roles = list(roles_of(letters))
        illegal = sum(a + b not in ORDERLY for a, b in zip(roles, roles[1:]))
        return blocks[0]["start"], letters, illegal, *min(cells[START, end] for end in COMPLETE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [joined(blocks.as_py()) for blocks in batch.column("blocks")]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *kinds])

    return conversations.mapInArrow(run, "conv_id long, start long, letters string, illegal long, cost long, audit string")


def parse_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages in order, and for each conversation its faults and the cheapest repair.

    ``messages`` has conv_id, turn, role and text.  A null role or text is one space; rows without a
    conv_id are left out.  Turns without a number come first, and equal turns are ordered by role and
    text.  A conversation's audit is one letter an edit, so the spans of a very long one, which are
    about a dozen times that, still fit in the task that joins them.
    """
    lettered = stored(_lettered(messages), "lettered_messages")
    faults = ["blank", "duplicate", "truncated"]
    in_order = F.array_sort(F.collect_list(F.struct("place", "letters")))
    blocks = lettered.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.min("place").alias("start"), F.array_join(F.transform(in_order, lambda x: x["letters"]), "").alias("letters")
    )
    spans = _parse_blocks(blocks).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "letters", "cells"))).alias("blocks"))
    numbers = lettered.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count("turn").alias("turns")
    )
    # Wider than the turns, which may be as far apart as their type allows.
    missing = F.col("high").cast("decimal(20,0)") - F.col("low") + 1 - F.col("turns")
    sums = lettered.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in faults))
    conversations = (
        _join_blocks(spans)
        .join(sums, "conv_id")
        .join(numbers.select("conv_id", F.coalesce(missing.try_cast("long"), F.lit(0)).alias("gaps")), "conv_id")
    )
    return lettered, stored(conversations, "repaired_conversations")


def repaired_messages(lettered: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, position, role, text, edit: the messages that a repair leaves, in order of position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "position", "place", "role", "edit"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for conv, start, letters, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "start", "letters", "audit"))):
                edits = enumerate(apply_edits(letters, audit))
                while part := [(conv, i, None if place is None else start + place, role, edit) for i, (place, role, edit) in islice(edits, ROWS)]:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*part), kinds)], names)

    left = stored(
        conversations.select("conv_id", "start", "letters", "audit").mapInArrow(
            run, "conv_id long, position long, place long, role string, edit string"
        ),
        "repaired_places",
    )
    texts = lettered.select("place", F.col("role").alias("old_role"), "text")
    there = left.where("place IS NOT NULL").join(texts, "place")
    added = left.where("place IS NULL").withColumns({"old_role": F.lit(None).cast("string"), "text": F.lit("")})
    return there.unionByName(added).select("conv_id", "position", F.coalesce("role", "old_role").alias("role"), "text", "edit")


def digests(repaired: DataFrame) -> DataFrame:
    """conv_id, repaired_sha256: hash of the lines ``role:text`` of each conversation.

    A hash has to be read in order, so one task reads a conversation, but it holds one batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        row = lambda: pa.RecordBatch.from_pydict({"conv_id": [current], "repaired_sha256": [digest.hexdigest()]})
        for batch in batches:
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is not None and conv == current:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    yield row()
                current, digest = conv, hashlib.sha256(line)
        if digest is not None:
            yield row()

    lines = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: faults of its messages and the cheapest repair.

    gaps counts turn numbers that are missing (0 if 64 bits can't hold it), illegal the neighbours whose roles may not follow each
    other.  Where no message is left, the numbers are 0 and the texts empty.
    """
    lettered, parsed = parse_conversations(messages)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        conversations.select("conv_id").distinct()
        .join(parsed, "conv_id", "left")
        .join(digests(repaired_messages(lettered, parsed)), "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
