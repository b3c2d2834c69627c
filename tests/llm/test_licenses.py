from __future__ import annotations

import re

from pyspark.sql import functions as F

from tastemap.llm import licenses
from tastemap.llm.license_rules import PHRASES, read_rules
from tastemap.llm.licenses import Found, document_licenses, find_licenses, resolve, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def labels(text: str) -> list[str]:
    return [x["label"] for x in scan(text.encode())[1] if not x["phrase"]]


def test_signatures():
    assert labels("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl-2.0-or-later"]
    assert labels("Licensed under the Apache License, Version 2.0.") == ["apache-2.0"]
    assert labels("licensed under CC BY-NC 4.0, data under ODbL: Open Database License") == ["cc-by-nc-4.0", "odbl-1.0"]
    assert labels("GNU Lesser General Public License, version 2.1") == ["lgpl-2.1"]
    assert labels("see https://www.gnu.org/licenses/gpl-3.0.html") == ["gpl-3.0"]
    assert labels("submit licenses, apachelicense") == []


def test_every_rule_can_match_and_has_its_keyword():
    rules = read_rules()
    assert len(rules) > 200
    for rule in rules:
        # The shortest reading: without optional parts, and with the first of several choices.
        text = rule.pattern.pattern.removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])").replace(".{1,200}?", "x")
        while (short := re.sub(r"\(([^()|]*)(\|[^()]*)?\)(\??)", lambda m: "" if m[3] else m[1], text)) != text:
            text = short
        text = re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r".\?", "", text)).strip()
        assert rule.pattern.fullmatch(text) and rule.keyword in text, (rule, text)


def test_overlaps():
    a, inner, late, first = Found(0, 10, 5), Found(2, 9, 0), Found(8, 20, 7), Found(18, 30, 1)
    assert resolve([inner, first, late, a]) == [a, first]
    assert resolve([Found(0, 5, 3), Found(0, 5, 2)]) == [Found(0, 5, 2)]


def test_keywords_skip_nothing(spark, data_root, monkeypatch):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    gated = [scan(t.encode()) for t in texts]

    class All:
        def iter(self, flat):
            return [(0, rule.keyword) for rules in licenses._rules() for rule in rules]

    monkeypatch.setattr(licenses, "_keywords", All)
    assert gated == [scan(t.encode()) for t in texts]


def test_phrases_against_plain_search(spark, data_root):
    rows = {r.doc_id: r for r in document_licenses(spark, f"{data_root}/sf0.01").collect()}
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    assert len(rows) == len(documents)
    for d in documents:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in d.text or ""))
        places = {}
        for phrase, label in PHRASES.items():
            parts = phrase.split()
            places |= {i: label for i in range(len(words)) if words[i : i + len(parts)] == parts}
        row = rows[d.doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(set(places.values()))))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert set(places.values()) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "MIT License, MIT -- License"), (3, "MIT License. " * 50_000)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit(7))).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.found)) for r in got) == [(0, 4, 2), (1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 100_000, 50_000)]
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
