"""Byte-pair encoding and decoding of whole corpora through a table of distinct words.

Texts are split into white-space separated words. Within a block of documents,
words are numbered in order of first use, and texts become lists of numbers. The
blocks' word lists are dealt by word hash into buckets, where each distinct word
of the corpus is encoded once. Its ids return to every block that uses it, at
the word's number, and are put in the place of the numbers.

Decoding looks every id up in the vocabulary's id-to-piece table, which is small
and fixed and travels with the tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.tables import saved, texts
from mailsift.llm.word_ids import encode_words, id_type, load

#: Bytes of text in one block; a longer text is a block of its own.
BLOCK = 1 << 23
#: The part of a block that holds its texts' word numbers.
TEXTS = -1
#: How hard blocks are compressed.
LEVEL = 9


def _planes(data: bytes | np.ndarray, width: int) -> bytes:
    """Numbers of ``width`` bytes, with bytes of the same weight together, as they
    have more in common."""
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, width).T.tobytes()


def _joined(planes: bytes, width: int) -> bytes:
    return np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T.tobytes()


def _packed(parts: list[bytes], width: int = 1) -> bytes:
    """Byte strings of varied length in one, compressed. They hold numbers of
    ``width`` bytes."""
    sizes = np.fromiter(map(len, parts), dtype="<u4", count=len(parts)).tobytes()
    return zstandard.compress(len(parts).to_bytes(4, "little") + _planes(sizes, 4) + _planes(b"".join(parts), width), LEVEL)


def _unpacked(packed: bytes, width: int = 1) -> list[bytes]:
    data = zstandard.decompress(packed)
    start = 4 + 4 * int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(_joined(data[4:start], 4), dtype="<u4"), dtype=np.int64).tolist()
    content = _joined(data[start:], width)
    return [content[a:b] for a, b in zip([0, *ends], ends)]


def _packed_numbers(lists: list[np.ndarray]) -> bytes:
    """Lists of numbers in one, compressed. The lowest bytes are ordered by the rest
    of their numbers: words that are new to a block then follow each other."""
    numbers = np.concatenate(lists).astype("<u4")
    rest = numbers >> 8
    lowest = numbers.astype(np.uint8)[np.argsort(rest, kind="stable")]
    sizes = np.array([len(lists), *map(len, lists)], dtype="<u4")
    return zstandard.compress(sizes.tobytes() + _planes(rest.tobytes(), 4) + lowest.tobytes(), LEVEL)


def _unpacked_numbers(packed: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packed)
    sizes = np.frombuffer(data, dtype="<u4", count=1 + int.from_bytes(data[:4], "little"))[1:]
    start, total = 4 + 4 * len(sizes), int(sizes.sum(dtype=np.int64))
    rest = np.frombuffer(_joined(data[start : start + 4 * total], 4), dtype="<u4")
    numbers = rest << 8
    numbers[np.argsort(rest, kind="stable")] |= np.frombuffer(data, dtype=np.uint8, offset=start + 4 * total)
    return np.split(numbers, np.cumsum(sizes, dtype=np.int64)[:-1])


def _numbered(doc_ids: list[int], own: list[bytes], block: int, buckets: int) -> pa.RecordBatch:
    """A block's rows: its texts as word numbers, and its words by bucket."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    coded = [np.fromiter(map(numbers.__getitem__, text.split()), dtype="<u4") for text in own]
    words: list[list[bytes]] = [[] for _ in range(buckets)]
    dealt = [zlib.crc32(word) % buckets for word in numbers]
    for bucket, word in zip(dealt, numbers):
        words[bucket].append(word)
    used = [b for b in range(buckets) if words[b]]
    return pa.record_batch({
        "block": pa.array([block] * (1 + len(used)), pa.int64()),
        "bucket": pa.array([TEXTS, *used], pa.int32()),
        "doc_ids": pa.array([doc_ids, *([None] * len(used))], pa.list_(pa.int64())),
        "content": pa.array([_packed_numbers([np.array(dealt, dtype="<u4"), *coded]), *(_packed(words[b]) for b in used)], pa.binary()),
    })


def gathered(ids: np.ndarray, bounds: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The ids of a text's words in turn; word ``w`` has those from ``bounds[w]`` on."""
    sizes = bounds[text + 1] - bounds[text]
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(bounds[text] - before, sizes) + np.arange(sizes.sum())]


def encode(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian unsigned
    32-bit numbers, exactly as the tokenizer's library gives them without added
    special tokens.

    Null, empty and blank texts have no ids. Rows without a ``doc_id`` are left
    out; repeated rows are encoded each; an empty table gives no rows.
    """
    corpus = texts(docs)
    buckets = max(4, corpus.rdd.getNumPartitions())
    result = "doc_id bigint, ids binary"
    kind = id_type(load(tokenizer))
    width = np.dtype(kind).itemsize

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, own, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if own and size + len(text) > BLOCK:
                    yield _numbered(ids, own, block, buckets)
                    block, ids, own, size = block + 1, [], [], 0
                ids.append(doc_id)
                own.append(text)
                size += len(text)
        if own:
            yield _numbered(ids, own, block, buckets)

    def encode_bucket(table: pa.Table) -> pa.Table:
        lists = [_unpacked(x.as_py()) for x in table["content"]]
        words = list(set().union(*lists))
        ids = dict(zip(words, encode_words(load(tokenizer), words)))
        return table.select(["block", "bucket"]).append_column(
            "content", pa.array([_packed([ids[w] for w in own], width) for own in lists], pa.binary())
        )

    def put_back(numbered: pa.Table, encoded: pa.Table) -> pa.Table:
        made = {b: iter(_unpacked(x, width)) for b, x in zip(encoded["bucket"].to_pylist(), encoded["content"].to_pylist())}
        dealt, *texts = _unpacked_numbers(numbered["content"][0].as_py())
        words = [next(made[bucket]) for bucket in dealt.tolist()]  # a bucket keeps its words in order
        ids = np.frombuffer(b"".join(words), dtype=kind).astype("<u4")
        bounds = np.cumsum([0, *(len(word) // width for word in words)], dtype=np.int64)
        out = [gathered(ids, bounds, text).tobytes() for text in texts]
        return pa.table({"doc_id": pa.array(numbered["doc_ids"][0].as_py(), pa.int64()), "ids": pa.array(out, pa.binary())})

    blocks = saved(corpus.mapInArrow(number, "block bigint, bucket int, doc_ids array<bigint>, content binary"))
    encoded = (
        blocks.where(F.col("bucket") != TEXTS).select("block", "bucket", "content")
        .groupBy("bucket").applyInArrow(encode_bucket, "block bigint, bucket int, content binary")
    )
    return (
        blocks.where(F.col("bucket") == TEXTS).groupBy("block")
        .cogroup(encoded.groupBy("block")).applyInArrow(put_back, result)
    )


def decode(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids`` as the tokenizer's
    library gives it with special tokens kept, for tokenizers without a decoder:
    their pieces, joined by spaces. No ids give an empty text."""
    made = load(tokenizer)
    if made.decoder is not None:
        raise ValueError("the tokenizer has a decoder of its own")
    pieces = encoded.sparkSession.sparkContext.broadcast([made.id_to_token(i) for i in range(made.get_vocab_size())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pieces.value.__getitem__
        for batch in batches:
            texts = [" ".join(map(piece, np.frombuffer(x.as_py(), dtype="<u4").tolist())) for x in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id bigint, ids binary, decoded string")
