"""Removal of every passage of 400 bytes or more that occurs more than once.

Texts are compared as UTF-8 bytes, and all copies of a passage go, the first one
too. The search for repeats (see ``repeats``) is anchored at the 16-byte strings
with the smallest hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.repeats import Parse, U, covered, in_order, mixed, repeated_windows, rolled, with_ranges
from mailsift.llm.tables import texts

#: Bytes in a window that counts as a long repeat.
WINDOW = 400
#: Bytes that name a place, and bytes that must be equal from an anchor on.
NAME, ALIKE = 16, 256
BYTES = mixed(np.arange(1, 257, dtype=U))


def byte_hashes(text: bytes) -> np.ndarray:
    return BYTES[np.frombuffer(text, dtype=np.uint8)]


def named(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    names = mixed(rolled(symbols, NAME, in_order))
    return np.arange(len(names)), names


PARSE = Parse(byte_hashes, named, WINDOW, before=0, after=ALIKE, cells=(16, 1))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes that stay. Where a run began or ended inside a character,
    ``kept`` isn't valid UTF-8.

    A byte goes if ``WINDOW`` bytes around it also start at any other place, in
    the same document or another. Null and empty texts have no bytes. Rows
    without a ``doc_id`` are left out; repeated rows are copies like any others;
    an empty table gives no rows.
    """
    marked = texts(docs).select("doc_id", F.xxhash64("text").alias("mark"), "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for row in batch.select(["text", "starts", "stops"]).to_pylist():
                text = np.frombuffer(row["text"], dtype=np.uint8)
                gone = covered(len(text), row, WINDOW)
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(text[~gone].tobytes())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    ranges = repeated_windows(marked, PARSE, elsewhere=True)
    return with_ranges(marked, ranges).select("doc_id", "text", "starts", "stops").mapInArrow(
        keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
