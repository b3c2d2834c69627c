from __future__ import annotations

import random
import re
import time

from tastemap.llm.personal_data import find_personal_data

# The patterns as specified, without the guards that keep the library's ones fast.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        out += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return sorted(out)


def test_equals_plain_patterns(spark):
    # Random mixtures of made-up fragments; the card number is a published test number.
    rng = random.Random(6)
    bits = ["4111 1111 1111 1111", "4111-1111-1111-1112", "1", "22", "255", "256", ".", ".", "1.2.3.4", "@", "a", "b_c", "x.org",
            "a@b.c", "+1 (555) 010-99", "+", "(", " ", " ", "-", "é", "\n", "😀", "0042", "$", "%"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 16))) for _ in range(6000)]
    texts += [None, "", "1 2 3 " * 30_000, "a" * 8_000, "a@" * 5_000, "+1" * 20_000, "1." * 50_000, "x@y.zz " * 3_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = find_personal_data(documents).collect()
    assert len(got) == len(texts)
    for r in got:
        found = [(x.start, x.rank, x.end, x.kind) for x in r.found if x.kind != "iban"]
        assert found == plain(texts[r.doc_id]), (texts[r.doc_id] or "")[:200]


def test_checksums_and_context(spark):
    # The IBAN is the standard's published example.
    rows = [(1, "my iban is GB82WEST12345698765432."), (2, "GB82WEST12345698765433"), (3, "x GB82WEST12345698765432")]
    documents = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, found int, email int")
    got = {r.doc_id: [(x.kind, x.start, x.end, x.score) for x in r.found] for r in find_personal_data(documents).collect()}
    assert got == {1: [("iban", 11, 33, 1.0)], 2: [], 3: [("iban", 2, 24, 0.75)]}
    assert find_personal_data(documents.limit(0)).count() == 0


def test_ibans_in_groups(spark):
    # Published example IBANs, and one with a wrong digit.
    ibans = ["GB82 WEST 1234 5698 7654 32", "GB82-WEST-1234-5698-7654-32", "BE68 5390 0754 7034", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    texts = [f"x {iban}{end}" for iban in ibans for end in ("", ".", " OR 2024", " ABCD 12", " and")] + ["x GB82 WEST 1234 5698 7654 33"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: [texts[r.doc_id][x.start : x.end] for x in r.found if x.kind == "iban"] for r in find_personal_data(documents).collect()}
    assert got == {text: [iban for iban in ibans if iban in text] for text in texts}


def test_context_on_both_sides_and_across_matches(spark):
    # The card number is a published test number.
    card = "4111 1111 1111 1111"
    texts = [f"cards: {card}, {card}", f"{card} is my card", f"{card}{' ' * 41}card", f"card{' ' * 41}{card}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [x.score for x in r.found] for r in find_personal_data(documents).collect()}
    assert got == {0: [1.0, 1.0], 1: [1.0], 2: [0.75], 3: [0.75]}


def test_many_addresses_in_one_text(spark):
    # Invented addresses; the work must follow their number, not its square.
    n = 60_000
    documents = spark.createDataFrame([(1, "ab@cd.ef " * n)], "doc_id long, text string")
    began = time.time()
    (row,) = find_personal_data(documents).selectExpr("size(found) n", "element_at(found, -1) last").collect()
    assert (row.n, row["last"].start, row["last"].end) == (n, 9 * (n - 1), 9 * n - 1)
    assert time.time() - began < 60
