"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts are equal when they match after deleting ASCII white space. The first
pass measures every text (length and a hash of a short prefix) and finds the
(length, prefix) groups with several members. Those groups are marked in a
bitmap of fixed size, and the second pass computes the full hash only for
documents whose mark is set. Texts never leave the scan; only digests are
shuffled. A bitmap collision costs a needless full hash, never a wrong result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from mailsift.llm.marks import Marks
from mailsift.llm.tables import saved, texts

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PREFIX_BYTES = 64


def normalised(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


@F.arrow_udf(BinaryType())
def without_white_space(text: pa.Array) -> pa.Array:
    """The normalised form of a column of UTF-8 bytes."""
    return pa.array([normalised(x.as_py()) for x in text], pa.binary())


def group_key(text: bytes) -> int:
    """A normalised text's length and prefix as one signed 64-bit key."""
    return xxhash.xxh64_intdigest(text[:PREFIX_BYTES], len(text)) - (1 << 63)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the document of its group
    that stays: most code points in the original text, then smallest id),
    ``group_size`` and ``kept``.

    Null texts count as empty, and all texts without visible characters are
    equal. Rows without a ``doc_id`` are left out; an empty table gives no rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [group_key(normalised(x.as_py())) for x in batch["text"]]
            yield pa.record_batch({"key": pa.array(keys, pa.int64())})

    corpus = texts(docs)
    repeated = Marks(corpus.select("text").mapInArrow(measure, "key bigint").groupBy("key").count().where("count > 1"), "key")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [normalised(x.as_py()) for x in batch["text"]]
            shared = repeated.has(np.array([group_key(text) for text in own], dtype=np.int64))
            digests = [hashlib.sha256(text).digest() if s else None for text, s in zip(own, shared)]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "points": batch["points"], "digest": pa.array(digests, pa.binary())}
            )

    digests = saved(
        corpus.withColumn("points", F.char_length(F.col("text").cast("string")).cast("bigint"))
        .mapInArrow(digest, "doc_id bigint, points bigint, digest binary")
    )
    groups = digests.where("digest IS NOT NULL").groupBy("digest").agg(
        F.count("*").alias("group_size"),
        (-F.max(F.struct("points", (-F.col("doc_id")).alias("id")))["id"]).alias("keep_id"),
    )
    alone = digests.where("digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept")
    )
    return alone.union(digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept")
    ))
