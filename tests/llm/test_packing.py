from __future__ import annotations

import random
from collections import defaultdict

from tastemap.llm import packing
from tastemap.llm.packing import LENGTHS, cost, pack, pack_documents


def test_pack_fills_and_shrinks():
    rng = random.Random(1)
    sizes = [rng.choice([1, 3, 10, 40, 64]) for _ in range(3000)]
    placed, lengths = pack(sizes, (16, 32, 64))
    filled = defaultdict(int)
    for target, size in zip(placed, sizes):
        filled[target] += size
    for target, length in enumerate(lengths):
        assert length == next(x for x in (16, 32, 64) if x >= filled[target])
    # Two pieces of 40 or 64 words never share a sequence, and all others fit beside them.
    assert sum(lengths) == 64 * sum(size >= 40 for size in sizes)
    assert pack([5], (16, 32, 64)) == ([0], [16])
    assert pack([]) == ([], [])


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["é", "ab", " ", "\n", " "]) for _ in range(rng.randint(1, 900)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, " x" * 5000), (304, rows[0][1]), (None, "no id"), (None, "none")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    got = pack_documents(documents, (64, 128)).collect()
    assert len({r.sequence_id for r in got}) == len(got) and all(0 < r.n_words <= r.length for r in got)
    pieces = defaultdict(dict)
    for r in got:
        for doc, part, text in zip(r.doc_ids, r.parts, r.texts):
            pieces[doc, text if doc is None else ""][part] = text
    back = {doc: "".join(parts[i] for i in sorted(parts)) for (doc, _), parts in pieces.items() if doc is not None}
    assert back == {doc: text for doc, text in rows if doc is not None and text and text.encode().split()}
    assert len([1 for doc, _ in pieces if doc is None]) == 2
    assert pack_documents(documents.limit(0)).count() == 0


def total(lengths) -> float:
    return sum(map(cost, lengths))


def cheapest(sizes, lengths) -> float:
    """Cost of the best packing, from all ways to part the pieces."""
    best = [float("inf")]

    def place(i, groups):
        if i == len(sizes):
            best[0] = min(best[0], total(next(x for x in lengths if x >= g) for g in groups))
            return
        for g in range(len(groups)):
            if groups[g] + sizes[i] <= lengths[-1]:
                place(i + 1, [*groups[:g], groups[g] + sizes[i], *groups[g + 1 :]])
        place(i + 1, [*groups, sizes[i]])

    place(0, [])
    return best[0]


def test_close_to_the_best_packing():
    rng = random.Random(9)
    ratios = []
    for _ in range(60):
        sizes = [rng.choice([100, 300, 500, 900, 1500, 3000]) + rng.randint(0, 90) for _ in range(rng.randint(1, 7))]
        ratios.append(total(pack(sizes)[1]) / cheapest(sizes, LENGTHS))
    assert min(ratios) >= 1 - 1e-9 and max(ratios) < 1.5 and sum(ratios) / len(ratios) < 1.08


def test_several_lengths_cost_less_than_one():
    rng = random.Random(10)
    sizes = [rng.choice([rng.randint(20, 500), rng.randint(600, 1000), rng.randint(1200, 3500)]) for _ in range(3000)]
    _, lengths = pack(sizes)
    _, longest = pack(sizes, LENGTHS[-1:])
    assert total(lengths) < total(longest)
    assert set(lengths) == set(LENGTHS)
    assert sum(lengths) < 1.03 * sum(sizes)
