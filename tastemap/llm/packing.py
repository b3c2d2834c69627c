"""Pack documents into training sequences of several permitted lengths.

Pieces are placed from long to short, each into the open sequence with the least room that still
takes it.  If none does, a new sequence is opened.  For each length it is tried how full the pieces still
to be placed would make it, and the length that costs least for each of these words is opened.  At the end
each sequence shrinks to the shortest length that holds it.

Documents are dealt over shards of bounded size, and each shard is packed by one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.words import split_words

# Permitted sequence lengths in words.
LENGTHS = (512, 1024, 2048, 4096)
# At this length attention, which grows with the square, costs as much as everything else.
ATTENTION = 16384
SHARD_BYTES = 16 << 20

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cost(length: int) -> float:
    """What training on a sequence costs, in words of a short one."""
    return length + length * length / ATTENTION


class _Waiting:
    """Sizes of the pieces that are not placed yet."""

    def __init__(self, sizes: Sequence[int]):
        self.number = Counter(sizes)
        self.present = sum(1 << size for size in self.number)

    def take(self, size: int) -> None:
        self.number[size] -= 1
        if not self.number[size]:
            self.present ^= 1 << size

    def fill(self, room: int) -> int:
        """Words in a sequence of ``room`` that always takes the longest piece that still fits."""
        left, below = room, room + 1
        while size := (self.present & ((1 << min(left + 1, below)) - 1)).bit_length():
            below = size - 1
            left -= below * min(left // below, self.number[below])
        return room - left


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int]]:
    """Sequence number of every piece, and each sequence's length; sizes are 1 to the longest length."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    waiting = _Waiting(sizes)
    placed, filled = [0] * len(sizes), []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set if some sequence has room for r more words
    for i in order:
        size = sizes[i]
        waiting.take(size)
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: (cost(x) / (size + waiting.fill(x - size)), x))
            target = len(filled)
            filled.append(0)
        placed[i] = target
        filled[target] += size
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return placed, [next(x for x in lengths if x >= words) for words in filled]


def _pieces(text: str, longest: int) -> list[tuple[int, str]]:
    """Word count and text of each piece; joined, the pieces are the text again."""
    data = text.encode()
    starts = [m.start() for m in WORD.finditer(data)]
    cuts = [0, *starts[longest::longest], len(data)]
    return [
        (min(longest, len(starts) - n * longest), data[a:b].decode()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ]


def pack_documents(documents: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """sequence_id, length, n_words, doc_ids, parts, texts: one row per training sequence.

    ``doc_ids``, ``parts`` and ``texts`` are parallel: the document of each piece, the piece's
    number in it from 0, and its text.  Only documents longer than the longest sequence have more
    than one piece.  Texts without a word (null, empty, white space) are in no sequence.
    """
    texts = documents.where(F.length("text") > 0).select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    longest, shards = max(lengths), total // SHARD_BYTES + 1

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        ids, texts = table["doc_id"].to_pylist(), table["text"]
        counts = np.concatenate([split_words(chunk).counts for chunk in texts.chunks])
        pieces = []
        for doc, count, text in sorted(zip(ids, counts.tolist(), texts.to_pylist()), key=lambda x: (x[0] is None, x[0], x[2])):
            if count > longest:
                pieces += [(doc, part, *piece) for part, piece in enumerate(_pieces(text, longest))]
            elif count:
                pieces.append((doc, 0, count, text))
        placed, chosen = pack([p[2] for p in pieces], lengths)
        members: list[list[int]] = [[] for _ in chosen]
        for i, target in enumerate(placed):
            members[target].append(i)
        take = lambda field: [[pieces[i][field] for i in own] for own in members]
        return pa.table(
            {
                "sequence_id": pa.array([shard << 32 | n for n in range(len(chosen))], pa.int64()),
                "length": pa.array(chosen, pa.int32()),
                "n_words": pa.array([sum(sizes) for sizes in take(2)], pa.int64()),
                "doc_ids": pa.array(take(0), pa.list_(pa.int64())),
                "parts": pa.array(take(1), pa.list_(pa.int32())),
                "texts": pa.array(take(3), pa.list_(pa.string())),
            }
        )

    return (
        texts.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            run,
            "sequence_id long, length int, n_words long, doc_ids array<long>, parts array<int>, texts array<string>",
        )
    )


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of ``documents`` as packed training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
