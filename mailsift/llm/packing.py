"""Packing tokenised documents into training sequences of fixed length.

Documents are dealt at random into groups, and each group is packed by itself:
first-fit decreasing, where a tournament tree over the sequences' free space
finds the first sequence that a piece fits in. Groups are small enough for one
task and large enough that little space stays unused.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.tables import texts
from mailsift.llm.word_ids import id_type, load, word_ids

GROUP_DOCUMENTS = 2048
#: Gaps of at least so many tokens are filled with pieces of the emptiest sequences.
LEAST_GAP = 32
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class FreeSpace:
    """A tournament tree: each inner node holds the larger free space of its two
    children, so the first sequence with enough room is found top down."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.best = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        node, best = 1, self.best
        while node < self.leaves:
            node *= 2
            if best[node] < size:
                node += 1
        self.take(node - self.leaves, size)
        return node - self.leaves

    def take(self, sequence: int, size: int) -> None:
        node, best = sequence + self.leaves, self.best
        best[node] -= size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The sequence of each piece; no piece is longer than ``capacity``."""
    free, placed = FreeSpace(len(sizes), capacity), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        placed[i] = free.place(sizes[i])
    return placed


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces ``(document, start, length, sequence)`` in order of sequence.

    Documents are cut at multiples of ``capacity``. After first-fit decreasing,
    the emptiest sequences are taken apart to fill the gaps of the others."""
    pieces = [
        (d, at, min(capacity, n - at)) for d, n in enumerate(lengths) for at in range(0, n, capacity)
    ]
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in pieces]
    for piece, s in zip(pieces, first_fit_decreasing([p[2] for p in pieces], capacity)):
        sequences[s].append(piece)
    filled = sorted((s for s in sequences if s), key=lambda s: -sum(p[2] for p in s))
    first, last = 0, len(filled) - 1
    while first < last:
        gap = capacity - sum(p[2] for p in filled[first])
        if gap < LEAST_GAP:
            first += 1
            continue
        d, at, n = filled[last].pop()
        filled[first].append((d, at, min(n, gap)))
        if n > gap:
            filled[last].append((d, at + gap, n - gap))
        last -= not filled[last]
    return [(*piece, s) for s, own in enumerate(x for x in filled if x) for piece in own]


def pack(docs: DataFrame, tokenizer: bytes, capacity: int = 2048, end_id: int = 1, seed: int = 7) -> DataFrame:
    """Pieces of documents and their places in sequences of ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; every id lies in exactly
    one piece. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document and ``offset`` its place in the
    sequence. A null or empty text is the end id alone; rows without a
    ``doc_id`` are left out; repeated rows are packed each; an empty table gives
    no rows.
    """
    groups = max(1, math.ceil(docs.count() / GROUP_DOCUMENTS))
    kind = id_type(load(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            ids = [ids + end for ids in words.encode(batch["text"].to_pylist())]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"], "ids": pa.array(ids, pa.binary())}
            )

    def place(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["doc_id"].to_pylist(), table["ids"].to_pylist()))
        part = table["part"][0].as_py()
        documents = [np.frombuffer(ids, dtype=kind) for _, ids in rows]
        out, offset, before = [], 0, -1
        for d, start, length, sequence in pack_lengths([len(x) for x in documents], capacity):
            offset = offset if sequence == before else 0
            ids = documents[d][start : start + length].astype("<u4").tobytes()
            out.append((rows[d][0], start, length, ids, len(documents[d]), part << 32 | sequence, offset))
            offset, before = offset + length, sequence
        names = [x.split()[0] for x in PIECES.split(", ")]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.table({n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*out))})

    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)).alias("part")
    return (
        texts(docs).select("doc_id", "text", part)
        .mapInArrow(encode, "doc_id bigint, part bigint, ids binary")
        .groupBy("part").applyInArrow(place, PIECES)
    )
