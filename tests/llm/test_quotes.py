from __future__ import annotations

import random

from pyspark.sql import functions as F

from tastemap.llm import quotes
from tastemap.llm.quotes import conversations, read_quotes


def test_invented_mail_threads(spark, monkeypatch):
    # Invented messages.
    rows = [
        (1, "Hello there"),
        (2, "Hello there"),
        (3, "Hi!\n\nOn Monday A wrote:\n> Hello\n> THERE"),
        (4, "Fine.\r\nB wrote:\r\n> Hi!\r\n>\r\n> > Hello there"),
        (5, "> Hi!\nBye"),
        (6, "> never sent\nOdd"),
        (7, None),
        (8, ""),
        (9, "Same\n> Fine."),
        (11, "Hello there"),
        (12, "Late\n> Hello there"),
        (None, "lost"),
        (8, ""),
    ]
    messages = spark.createDataFrame([(*r, 0, "x") for r in rows], "message_id long, text string, turn int, own string")
    want = {
        1: (1, 0, "Hello there"), 2: (2, 0, "Hello there"), 3: (2, 1, "Hi!"), 4: (2, 2, "Fine."), 5: (2, 2, "Bye"),
        6: (6, 0, "Odd"), 7: (7, 0, ""), 8: (8, 0, ""), 9: (2, 3, "Same"), 11: (11, 0, "Hello there"), 12: (11, 1, "Late"),
    }
    for span in (100_000, 2):
        monkeypatch.setattr(quotes, "SPAN", span)
        got = conversations(messages).collect()
        assert len(got) == len(want)
        assert {r.message_id: (r.conversation_id, r.turn, r.text.strip()) for r in got} == want
    assert conversations(messages.limit(0)).count() == 0


def test_long_chain(spark):
    chain = spark.range(1, 301).select(
        F.col("id").alias("message_id"),
        F.concat(F.lit("word "), "id", F.when(F.col("id") > 1, F.concat(F.lit("\n> word "), F.col("id") - 1)).otherwise("")).alias("text"),
    )
    got = conversations(chain).collect()
    assert {(r.conversation_id, r.turn - r.message_id) for r in got} == {(1, -1)}


def test_partial_and_several_quotes(spark, monkeypatch):
    # Invented messages.
    plan, cost = "The plan for the garden is ready.\nWe start on Monday morning.", "The new fence costs too much for us."
    rows = [
        (1, f"Hi all,\n\n{plan}\n\n{cost}\n\nBest regards"),
        (2, "Hi all,\n\nLunch is in the small room today.\n\nBest regards"),
        (3, f"> {cost}\nNo, it is cheap."),  # one paragraph
        (4, "> Hi all,\n>\n> The plan for the garden is ready.\nGood.\n> We start on Monday morning.\nToo early."),  # answers between
        (5, "> The plan for the garden\n> is ready. We start on\n> Monday morning.\nFine."),  # other line breaks
        (6, f"> No, it is cheap.\n>> {cost}\nBoth of you are right.\n> Too early."),  # two messages
        (7, "> Hi all,\n>\n> This message was never delivered to us.\nWhat?"),
        (8, "> An answer that was lost on its way.\n> > An older one, lost as well.\n> > > Lunch is in the small room today.\nYes."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    for span in (100_000, 2):
        monkeypatch.setattr(quotes, "SPAN", span)
        got = {r.message_id: r.reply_to for r in conversations(messages).collect()}
        assert got == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 3, 7: None, 8: 2}


def test_most_shared_passages_as_in_plain_search(spark, monkeypatch):
    # Invented messages of few different lines, so that many originals share some of a reply's quotes.
    rng = random.Random(5)
    lines = [f"this is the invented line number {n}" for n in range(6)]
    some = lambda mark: "".join(f"{mark}{x}\n\n" for x in rng.sample(lines, rng.randint(0, 4)))
    texts = {n: some("") + some("> ") + some("> > ") for n in range(1, 301)}
    read = {n: quotes.read_quotes(x) for n, x in texts.items()}
    has = {n: {x["key"]: x["own"] for x in read[n][1]} for n in read}

    def plain(n):
        score = lambda m: sum(x["weight"] for x in read[n][2] if x["key"] in has[m] and (has[m][x["key"]] or not x["own"]))
        best = max(((score(m), m) for m in range(1, n)), default=(0, 0))
        return best[1] if best[0] else None

    messages = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    monkeypatch.setattr(quotes, "SPAN", 5)
    assert {r.message_id: r.reply_to for r in conversations(messages).collect()} == {n: plain(n) for n in texts}


def test_spans_are_full_for_distant_ids(spark):
    ids = spark.range(2_500).select((F.col("id") * (1 << 20)).alias("message_id"))
    sizes = {r["span"]: r["count"] for r in quotes.spans_of(ids).groupBy("span").count().collect()}
    assert sizes == {0: 1_000, 1: 1_000, 2: 500}


def test_own_lines_that_end_in_wrote_stay():
    own = lambda text: read_quotes(text)[0].strip()
    assert own("She wrote:") == "She wrote:"
    assert own("As Kafka wrote:\nA book must be the axe.") == "As Kafka wrote:\nA book must be the axe."
    assert own("Yes.\n\nOn Monday Ann wrote:\n\n> As Kafka wrote:\n> A book") == "Yes."
    assert own("Yes.\nThey wrote:\n> \nShe wrote:\n") == "Yes.\nShe wrote:"
    assert own("> a\nHe wrote:\n> b\nShe wrote:\nc") == "She wrote:\nc"
