"""Find personal data in texts with column expressions only.

Regular expressions propose spans, validators confirm them (Luhn for cards, mod 97 for IBANs,
ranges and digit counts for addresses and phone numbers), and words shortly before or after a span
raise its score.  Patterns use possessive loops, so a long text takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
# A valid span starts at BASE_SCORE; a checksum and a context word add the other two.
BASE_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.5, 0.25, 0.25


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Every second digit from the right but one is doubled; the digit sum is a multiple of 10."""
    padded, total = F.lpad(_digits(value), 20, "0"), F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        total += digit * 2 - F.when(digit > 4, 9).otherwise(0) if place % 2 else digit
    return total % 10 == 0


def _mod_97(value: Column) -> Column:
    """The IBAN with its first four characters at the end, letters as 10 to 35, is 1 modulo 97."""
    value = F.regexp_replace(value, r"[\x20-]", "")
    moved = F.split(F.concat(F.substring(value, 5, 40), F.substring(value, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(value).between(15, 34) & (F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), step) == 1)


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    checksum: bool
    context: str


LOCAL = "A-Za-z0-9._%+-"
# Lengths of IBANs by country: they tell where one in groups ends when capitals or digits follow.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Unbroken, or in groups of four with a space or hyphen between them."""
    group = r"[\x20-][A-Z0-9]"
    known = [
        rf"(?:{countries})[0-9]{{2}}(?:{group}{{4}}){{{size // 4 - 1}}}" + (rf"{group}{{{size % 4}}}" if size % 4 else "")
        for size, countries in IBAN_LENGTHS.items()
    ]
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:{group}{{4}}(?![A-Za-z0-9])){{2,7}}+(?:{group}{{1,3}}(?![A-Za-z0-9]))?+"
    forms = "|".join(["[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+", *known, other])
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        False,
        "mail|contact|write|address",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        False,
        r"\bip\b|host|server|address|client",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
        _luhn,
        True,
        "card|visa|master|amex|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
        False,
        r"phone|call|tel\b|mobile|fax",
    ),
    Kind("iban", _iban_pattern(), _mod_97, True, "iban|bank|account|konto"),
)


def _spans(text: Column, matches: Column, kind: Kind, rank: int) -> Column:
    """start, rank, end, kind, score of the valid matches, from the text between the matches."""
    after = F.regexp_extract_all(text, F.lit(rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT_CHARS}}}))"), 1)
    before = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    last = lambda value: F.right(value, F.lit(CONTEXT_CHARS))
    pieces = F.transform(
        F.arrays_zip(before.alias("before"), matches.alias("value"), after.alias("after")),
        lambda x: F.struct(
            F.length(x["before"]).cast("long").alias("gap"),
            F.length(x["value"]).cast("long").alias("size"),
            kind.valid(x["value"]).alias("valid"),
            last(x["before"]).alias("before"),
            last(x["value"]).alias("value"),
            F.lower(x["after"]).rlike(kind.context).alias("near"),
        ),
    )
    span = "struct<start:long,rank:int,end:long,kind:string,score:double>"

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        # The text before a span goes on through earlier matches.
        before = last(F.concat(state["tail"], x["before"]))
        near = x["near"] | F.lower(before).rlike(kind.context)
        found = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            (start + x["size"]).alias("end"),
            F.lit(kind.name).alias("kind"),
            (
                F.lit(BASE_SCORE + CHECKSUM_SCORE * kind.checksum) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
            ).alias("score"),
        ).cast(span)
        return F.struct(
            (start + x["size"]).alias("at"),
            last(F.concat(before, x["value"])).alias("tail"),
            F.when(x["valid"], F.array_append(state["out"], found)).otherwise(state["out"]).alias("out"),
        )

    # Appending copies a list, so spans are gathered in blocks of about the root of their number.
    state = lambda out: f"struct<at:long,tail:string,out:{out}>"
    block, blocks = f"array<{span}>", f"array<array<{span}>>"
    size = F.greatest(F.ceil(F.sqrt(F.size(matches))).cast("int"), F.lit(1))
    starts = F.filter(F.sequence(F.lit(0), F.size(matches), size), lambda i: i < F.size(matches))

    def gather(state_: Column, start: Column, all_pieces: Column) -> Column:
        begin = F.struct(state_["at"], state_["tail"], F.array().cast(block).alias("out")).cast(state(block))
        done = F.aggregate(F.slice(all_pieces, start + 1, size), begin, lambda s, x: step(s, x).cast(state(block)))
        joined = F.transform(F.array(done), lambda d: F.struct(d["at"], d["tail"], F.array_append(state_["out"], d["out"]).alias("out")))
        return joined[0].cast(state(blocks))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(blocks).alias("out")).cast(state(blocks))
    # Named once, so that the pieces are not cut again for every block.
    found = F.transform(F.array(pieces), lambda all_: F.aggregate(starts, start, lambda s, i: gather(s, i, all_), lambda s: F.flatten(s["out"])))
    return found[0]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, found for every row of ``documents`` (doc_id, text).

    ``found`` lists start, rank, end, kind and score by place, in code points, ends exclusive; at
    one place kinds come in the order of ``KINDS``.  A null or empty text has no spans.  Matches of
    one kind never overlap, and a match that fails its validator is dropped without a second try.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.withColumns({k.name: F.regexp_extract_all("text", F.lit(k.pattern), 0) for k in KINDS})
    spans = [
        F.when(F.size(k.name) > 0, _spans(F.col("text"), F.col(k.name), k, rank)).otherwise(F.array())
        for rank, k in enumerate(KINDS)
    ]
    return matched.select("doc_id", F.sort_array(F.concat(*spans)).alias("found"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts, places and scores."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    places = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k.name).alias(f"n_{k.name}") for k in KINDS if k.name != "iban"),
        F.sha2(places(F.filter("found", lambda x: x["kind"] != "iban")), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"),
        F.col("found.score").alias("scores"),
    )
