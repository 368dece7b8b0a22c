"""Removal of long passages that earlier documents already hold, by recompression.

A text's words are named by hashes. Rounds of recompression then name pairs of
equal neighbours, and pairs of neighbours whose names fall on different sides of
a bit, so a text shrinks to fewer, longer symbols. A name is a hash of what it
stands for: all tasks give equal runs and pairs the same name without asking
each other. What a round does depends on neighbours alone, so equal passages get
equal symbols except near their ends. The smallest symbols inside the windows
anchor the search for repeats (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.repeats import Parse, U, covered, mixed, paired, repeated_windows, with_ranges
from mailsift.llm.tables import texts

#: Words in a window that counts as a long repeat.
WINDOW = 50
ROUNDS = 2


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=U, count=len(words))


def merged(names: np.ndarray, places: np.ndarray, pairs: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol in ``pairs`` and the one after it under one new name."""
    names = names.copy()
    names[pairs] = paired(names[pairs] + U(turn), names[pairs + 1])
    keep = np.ones(len(names), dtype=bool)
    keep[pairs + 1] = False
    return names[keep], places[keep]


def recompressed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and names of a word sequence's symbols after a round for runs of
    two equal words and ``ROUNDS`` rounds for pairs. Symbols hold up to eight
    words. The ends of a passage change at most 2, 2 and 4 words deep."""
    names, places = mixed(words), np.arange(len(words))
    same = np.r_[False, names[1:] == names[:-1], False]
    runs = np.flatnonzero(same[1:-1] & ~same[:-2] & ~same[2:])
    names, places = merged(names, places, runs, 0)
    for turn in range(1, ROUNDS + 1):
        side = names >> U(turn) & U(1) == 0
        names, places = merged(names, places, np.flatnonzero(side[:-1] & ~side[1:]), turn)
    return places, mixed(names)


PARSE = Parse(word_hashes, recompressed, WINDOW, before=8, after=16)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that stay,
    joined by single spaces, or the text as it was if all stay.

    A word goes if a run of ``WINDOW`` words around it also starts in a document
    with a smaller ``doc_id``. Null and blank texts have no words and stay as
    they are. Rows without a ``doc_id`` are left out; repeated rows don't count
    against each other; an empty table gives no rows.
    """
    marked = texts(docs).select("doc_id", F.xxhash64("text").alias("mark"), "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for at in range(len(batch)):
                row = {name: batch[name][at].as_py() for name in ("text", "starts", "stops")}
                words, text = row["text"].split(), row["text"]
                if row["starts"]:
                    stays = ~covered(len(words), row, WINDOW)
                    text = b" ".join(compress(words, stays.tolist()))
                totals.append(len(words))
                removed.append(int((~stays).sum()) if row["starts"] else 0)
                kept.append(text)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(totals, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    ranges = repeated_windows(marked, PARSE, elsewhere=False)
    return with_ranges(marked, ranges).select("doc_id", "text", "starts", "stops").mapInArrow(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
