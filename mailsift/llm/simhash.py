"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one 32-bit half. For each half, the anchors are the code words of the
(31, 26) Hamming code, a perfect covering code of radius 1: every half has
exactly one anchor within one bit, its home. A fingerprint is copied to all 16
anchors within radius + 1 bits, so it meets, at the home of every fingerprint
with a half at most one bit away, that fingerprint. Fingerprints are compared in
full at each anchor.

Only distinct fingerprints take part, and what leaves an anchor is a star forest
of its links rather than every pair, so groups of copies stay linear in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import components, forest
from mailsift.llm.tables import saved, texts

SEED = 42
#: Words hashed at a time; a text's bit counts add up over its pieces.
PIECE = 200_000
#: Comparisons of one numpy step at an anchor with many fingerprints.
TILE = 2048
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Row v has the bits of byte v, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: For syndrome s, the masks that flip a 31-bit word to each code word within two bits.
FLIPS = np.array(
    [
        [1 << s - 1 if s else 0, *([(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if s and i < i ^ s])]
        + [0] * (0 if s else 15)
        for s in range(32)
    ],
    dtype=np.uint64,
)
#: The bits whose positions (from 1) have binary digit k, for the syndrome's digit k.
CHECKS = np.array([sum(1 << i - 1 for i in range(1, 32) if i >> k & 1) for k in range(5)], dtype=np.uint64)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if it is set in over
    half of the shingles' hashes. No words give 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    total, counts = max(1, len(words) - shingle + 1), np.zeros((8, 8), dtype=np.int64)
    for at in range(0, total, PIECE):
        some = words[at : at + min(PIECE, total - at) + shingle - 1]
        runs = zip(*(some[i:] for i in range(shingle))) if len(some) >= shingle else [some]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            counts[k] += np.bincount(lanes[:, k], minlength=256) @ BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > total, bitorder="little").tobytes(), "little")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, anchor, home)``: for both halves of each fingerprint, the anchors
    within two bits, the home first. The top bit of a half plays no part."""
    rows, found, homes = [], [], []
    for half in (0, 1):
        word = prints >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)
        syndrome = sum((np.bitwise_count(word & c) & 1).astype(np.int64) << k for k, c in enumerate(CHECKS))
        near = (word[:, None] ^ FLIPS[syndrome]) | np.uint64(half << 31)
        use = np.ones(near.shape, dtype=bool)
        use[syndrome == 0, 1:] = False  # a code word is the only one within two bits of itself
        rows.append(np.nonzero(use)[0])
        found.append(near[use])
        homes.append(np.broadcast_to(np.arange(near.shape[1]) == 0, near.shape)[use])
    return np.concatenate(rows), np.concatenate(found).astype(np.int64), np.concatenate(homes)


def linked(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows, sorted by anchor, that share an anchor which is home
    to at least one of them and differ in at most ``most_bits`` bits."""
    left, right = [], []
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, dtype=int)
    sizes = np.diff(np.r_[starts, len(anchor)])
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, int(sizes[sizes <= 32].max(initial=1))):
        a = np.flatnonzero(small[:-step] & (anchor[step:] == anchor[:-step]) & (home[step:] | home[:-step]))
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= most_bits]
        left.append(a)
        right.append(a + step)
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
        rows = np.arange(start, start + size)
        for hosts in np.array_split(rows[home[rows]], max(1, home[rows].sum() // TILE)):
            for guests in np.array_split(rows, max(1, size // TILE)):
                near = np.bitwise_count(prints[hosts][:, None] ^ prints[guests]) <= most_bits
                a, b = np.nonzero(near)
                a, b = forest(hosts[a], guests[b]) if len(a) else (a, b)
                left.append(a)
                right.append(b)
    return np.concatenate([*left, starts[:0]]), np.concatenate([*right, starts[:0]])


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint with the 64 bits) and ``component_id``,
    the smallest ``doc_id`` that links of at most ``most_bits`` (up to three)
    differing bits lead to, the document itself included.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows without a ``doc_id`` are left out; an empty table gives no rows.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the anchors cover up to three differing bits")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], dtype=np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view(np.int64))})

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(prints), 5000):
                rows, anchor, home = anchors(prints[at : at + 5000])
                own = batch.slice(at, 5000).take(pa.array(rows))
                yield pa.record_batch({"anchor": pa.array(anchor), "home": pa.array(home),
                                       "fingerprint": own["fingerprint"], "doc_id": own["doc_id"]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            kept.append(batch)
            anchor = batch["anchor"].to_numpy(zero_copy_only=False)
            if not len(anchor) or kept[0]["anchor"][0].as_py() == anchor[-1]:
                continue  # the anchor may go on in the next batch
            rest = int(np.searchsorted(anchor, anchor[-1]))
            yield from links_of([*kept[:-1], batch.slice(0, rest)])
            kept = [batch.slice(rest)]
        yield from links_of(kept)

    def links_of(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not batches:
            return
        anchor, home, prints, ids = (
            np.concatenate([b[name].to_numpy(zero_copy_only=False) for b in batches])
            for name in ("anchor", "home", "fingerprint", "doc_id")
        )
        a, b = linked(anchor, home, prints.view(np.uint64), most_bits)
        a, b = forest(ids[a], ids[b])
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    signed = saved(texts(docs).mapInArrow(sign, "doc_id bigint, fingerprint bigint"))
    firsts = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    links = (
        firsts.mapInArrow(spread, "anchor bigint, home boolean, fingerprint bigint, doc_id bigint")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "a bigint, b bigint")
    )
    roots = components(links).withColumnRenamed("node", "doc_id")
    named = firsts.join(roots, "doc_id", "left").select(
        "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
