"""Text that repeats itself back to back, such as "buy now buy now buy now buy now".

A run is a stretch of words that repeats with some period and that no neighbouring
word extends. Runs of period ``p`` are where the text equals itself moved by ``p``
words, so every long run meets a grid of positions whose step grows with ``p``;
over all periods the grids hold about ``n log n`` places. From a place that fits,
the run's ends follow from longest common extensions: how many words agree from two
positions on.

Extensions are looked up with a difference cover. Only suffixes that start at a few
residues of the position are sorted. Any two positions reach such residues together
after less than ``MODULUS`` words, which are compared one by one; from there the
extension is the smallest common prefix between the two suffixes in sorted order,
which a sparse table gives.

Spark deals out the documents; each task works on the words of many at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailsift.llm.tables import texts

#: Residues whose differences cover every residue of the modulus.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Text bytes searched together. Longer documents are searched alone.
TOGETHER = 4 << 20
#: Extensions computed at once.
AT_ONCE = 1 << 18

SHIFT = np.array([[next(s for s in range(MODULUS) if (a + s) % MODULUS in COVER and (b + s) % MODULUS in COVER)
                   for b in range(MODULUS)] for a in range(MODULUS)])


class Extensions:
    """How many words agree from two positions on, for positions in ``places``.

    ``words`` are numbers; those below zero occur once and stop every extension.
    Each place must come with all positions up to the next such number.
    """

    def __init__(self, words: np.ndarray, places: np.ndarray):
        self.words = words
        starts = np.flatnonzero(places & np.isin(np.arange(len(words)) % MODULUS, COVER))
        self.sample = np.full(len(words) + MODULUS, -1)
        self.sample[starts] = np.arange(len(starts))
        blocks = words[np.minimum(starts[:, None] + np.arange(MODULUS), len(words) - 1)]
        order = np.lexsort(blocks.T[::-1])
        changed = (blocks[order[1:]] != blocks[order[:-1]]).any(axis=1)
        rank = np.empty(len(starts), dtype=np.int64)
        rank[order] = np.r_[0, np.cumsum(changed)][: len(starts)]
        # Ranks by 13, 26, 52, ... words, until all suffixes differ.
        after, levels = self.sample[starts + MODULUS], []
        while rank.max(initial=-1) + 1 < len(starts):
            levels.append((rank, after))
            pairs = rank * (len(starts) + 1) + np.where(after < 0, 0, rank[after] + 1)
            rank = np.unique(pairs, return_inverse=True)[1]
            after = np.where(after < 0, -1, after[after])
        self.rank = rank
        order = np.argsort(rank)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), dtype=np.int64)
        for level, (ranks, following) in reversed(list(enumerate(levels))):
            same = ranks[left] == ranks[right]
            common += same * (MODULUS << level)
            left, right = np.where(same, following[left], left), np.where(same, following[right], right)
        common += self.compared(starts[left], starts[right], np.full(len(left), MODULUS))
        self.least = [common.astype(np.int32)]
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(common):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def compared(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree one by one, up to ``most`` (at most ``MODULUS``)."""
        agreed, alive = np.zeros(len(left), dtype=np.int64), most > 0
        for step in range(MODULUS):
            at = np.flatnonzero(alive)
            if not len(at):
                break
            alive[at] = self.words[left[at] + step] == self.words[right[at] + step]
            agreed += alive
            alive &= most > step + 1
        return agreed

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The extension of each pair of different positions."""
        out = np.empty(len(left), dtype=np.int64)
        for start in range(0, len(left), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            a, b = left[part], right[part]
            shift = SHIFT[a % MODULUS, b % MODULUS]
            agreed = self.compared(a, b, shift)
            on = np.flatnonzero(agreed == shift)
            one, two = self.rank[self.sample[a[on] + shift[on]]], self.rank[self.sample[b[on] + shift[on]]]
            low, high = np.minimum(one, two), np.maximum(one, two)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                these = np.flatnonzero(level == k)
                table = self.least[k]
                agreed[on[these]] += np.minimum(table[low[these]], table[high[these] - (1 << int(k))])
            out[part] = agreed
        return out


def places_that_fit(words: np.ndarray, longest: int, least_repeats: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions, with their period, where a word and its neighbours equal
    those one period on. Every run of the least length has such a place."""
    places, periods, period = [], [], 1
    while (length := max(least_words, least_repeats * period)) <= longest:
        step = length - period
        at = np.flatnonzero(words[:-period:step] == words[period::step]) * step
        # A stretch of ``step`` equal words has half the others on one side.
        ahead, behind = np.ones(len(at), dtype=bool), np.ones(len(at), dtype=bool)
        for near in range(1, min(2, step // 2) + 1 if len(at) else 0):
            ahead &= words[at + near] == words[at + near + period]
            behind &= words[at - near] == words[at - near + period]
        at = at[ahead | behind]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
        period += 1
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def runs(words: np.ndarray, stops: np.ndarray, least_repeats: int, least_words: int) -> np.ndarray:
    """Start, length and smallest period of every run, by start. ``stops`` are the
    places of the numbers below zero, which separate documents; two stand at the
    start and ``2 * MODULUS`` at the end."""
    at, period = places_that_fit(words, int(np.diff(stops).max()) - 1, least_repeats, least_words)
    document = np.searchsorted(stops, at)
    inside = at + period < stops[np.minimum(document, len(stops) - 1)]
    at, period, document = at[inside], period[inside], document[inside]
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    searched = np.zeros(len(stops) + 1, dtype=bool)
    searched[document] = True
    extensions = Extensions(words, np.repeat(searched, np.diff(np.r_[-1, stops, len(words) - 1])))
    end = at + extensions.between(at, at + period)
    # Places of one run share its end: the first of them is within a step of its start.
    order = np.lexsort((at, end, period))
    first = order[np.r_[True, (end[order[1:]] != end[order[:-1]]) | (period[order[1:]] != period[order[:-1]])]]
    at, period, end, document = at[first], period[first], end[first], document[first]
    need = np.maximum(least_words, least_repeats * period) - period
    low, high = np.zeros(len(at), dtype=np.int64), np.minimum(need - 1, at - stops[document - 1] - 1)
    while (low < high).any():
        middle = (low + high + 1) // 2
        reaches = extensions.between(at - middle, at - middle + period) >= middle
        low, high = np.where(reaches, middle, low), np.where(reaches, high, middle - 1)
    start = at - low
    long = end - start >= need
    found = np.stack([start, end - start + period, period], axis=1)[long]
    # A stretch found under several periods counts under the smallest.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)][: len(found)]
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def searched(ids: list[int], documents: list[list[bytes]], least_repeats: int, least_words: int) -> pa.RecordBatch:
    """Result rows for some documents, given as words."""
    lengths = np.array([len(words) for words in documents])
    stops = np.r_[0, 1, 1 + np.cumsum(lengths + 1), 1 + (lengths + 1).sum() + np.arange(1, 2 * MODULUS)]
    numbers = np.empty(stops[-1] + 1, dtype=np.int64)
    is_word = np.ones(len(numbers), dtype=bool)
    is_word[stops] = False
    numbers[stops] = -1 - np.arange(len(stops))
    flat = pa.array(itertools.chain.from_iterable(documents), pa.binary())
    numbers[is_word] = flat.dictionary_encode().indices.to_numpy()
    found = runs(numbers, stops, least_repeats, least_words)
    owner = np.searchsorted(stops, found[:, 0]) - 2
    found[:, 0] -= stops[owner + 1] + 1
    bounds = np.searchsorted(owner, np.arange(len(documents) + 1))
    kept = []
    for words, start, end in zip(documents, bounds[:-1], bounds[1:]):
        if start < end:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for first, length, period in found[start:end]:
                change[first + period] += 1
                change[first + length] -= 1
            words = [word for word, covered in zip(words, np.cumsum(change)) if not covered]
        kept.append(b" ".join(words))
    rows = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], fields=list(RUN))
    return pa.record_batch({
        "doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(lengths, pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), "text": pa.array(kept, pa.binary()),
    })


def periodic_runs(docs: DataFrame, least_repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every document: its runs by start, and
    its words, joined by single spaces, with every run cut to its first period.

    Words are separated by ASCII white space. A run has at least ``least_words``
    words and ``least_repeats`` periods (two or more). Null and empty texts have no
    words and no runs. Each row is judged alone, so repeated rows give equal
    results. Rows without a ``doc_id`` are left out; an empty table gives no rows.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats at least twice")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, documents, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if documents and size + len(text) > TOGETHER:
                    yield searched(ids, documents, least_repeats, least_words)
                    ids, documents, size = [], [], 0
                ids.append(doc_id)
                documents.append(text.split())
                size += len(text)
            if documents:
                yield searched(ids, documents, least_repeats, least_words)

    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"
    return texts(docs).mapInArrow(search, schema)
