from __future__ import annotations

import hashlib
import random
from itertools import product

from pyspark.sql import functions as F

from tastemap.llm import turn_repair
from tastemap.llm.turn_repair import COMPLETE, START, apply_edits, parse, repair_report, repaired_messages, parse_conversations


def cheapest(letters: str) -> tuple[int, str]:
    """Tries every series of edits with up to three insertions in a row."""
    best = (10**9, "")
    todo = [(START, 0, 0, "", 0)]
    while todo:
        state, at, cost, audit, inserted = todo.pop()
        if (cost, "") > best:
            continue
        if at == len(letters) and state in COMPLETE:
            best = min(best, (cost, audit))
        after = {role: new for (old, role), new in turn_repair.GRAMMAR.items() if old == state}
        if inserted < 3:
            todo += [(new, at, cost + 3, audit + "I", inserted + 1) for role, new in after.items() if role in "ua"]
        if at < len(letters):
            letter = letters[at]
            todo.append((state, at + 1, cost + 4, audit + "D", 0))
            if letter.isalpha():
                more = 3 * letter.isupper()
                todo += [(new, at + 1, cost + more + 3, audit + "R", 0) for role, new in after.items() if role in "ua"]
                if letter.lower() in after:
                    todo.append((after[letter.lower()], at + 1, cost + more, audit + "K", 0))
    return best


def test_parse_finds_the_cheapest_edits():
    rng = random.Random(3)
    cases = ["".join(x) for n in range(3) for x in product("suaxSUA1=", repeat=n)]
    cases += ["".join(rng.choice("suuaaxUA0=") for _ in range(rng.randint(3, 7))) for _ in range(150)]
    for letters in cases:
        cells = parse(letters)
        assert min(cells[START, end] for end in COMPLETE) == cheapest(letters), letters


def test_long_conversations_take_little_time():
    cells = parse("sua" + "uaaU" * 10_000)
    cost, audit = min(cells[START, end] for end in COMPLETE)
    assert len(audit) >= 40_003 and sum(1 for _ in apply_edits("sua" + "uaaU" * 10_000, audit)) % 2 == 1 and cost > 0


# Invented turns with every fault: a gap, an empty, a repeated, a cut and a misplaced message.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there!"), (1, 2, "user", "How are you?"), (1, 5, "assistant", "Fine"),
    (1, 5, "assistant", "Fine"), (1, 6, "user", " \n"), (2, None, None, "Who says this?"), (2, 3, "assistant", None),
    (3, -(1 << 63), "user", "Far."), (3, (1 << 63) - 1, "assistant", "Away."), (None, 1, "user", "Nobody's."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_report(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).withColumn("place", F.lit("clash"))
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4)], "conv_id long")
    rows = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    one = rows[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == cheapest("suuA=1")
    assert rows[2][1:6] == (0, 1, 0, 0, 1) and (rows[2].cost, rows[2].audit) == cheapest("x2")
    assert rows[3].repaired_sha256 == digest("user:Far.", "assistant:Away.")
    assert rows[4][1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert repair_report(turns.limit(0), ids).where("cost = 0 AND audit = ''").count() == 4


def test_blocks_change_nothing(spark, monkeypatch):
    rng = random.Random(5)
    turns = [(rng.randint(0, 3), i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", f"Text {i}."])) for i in range(400)]
    frame = spark.createDataFrame(turns + turns[:20], SCHEMA)
    whole = sorted(repair_report(frame, frame).collect())
    monkeypatch.setattr(turn_repair, "BLOCK", 16)
    assert sorted(repair_report(frame, frame).collect()) == whole
    for r in whole:
        assert r.illegal > 0 and r.audit
    left = repaired_messages(*parse_conversations(frame)).orderBy("conv_id", "position").collect()
    for conv in range(4):
        roles = "".join(r.role[0] for r in left if r.conv_id == conv)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
