"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

An anchor's positives are the rows of its label that score highest against it.
Its hard negatives for one positive are the best rows of other labels whose score
lies in a window below that positive's score.

Rows are dealt into blocks of bounded size, and each block keeps its rows sorted
along every dimension. An anchor reads these lists together, each from the end
that its sign in that dimension favours, and scores the rows it comes across. What
it hasn't seen can't score more than the components it has reached, multiplied by
its own: once that threshold falls below the worst result it would still keep,
the rest of the block can't matter. Blocks report their best rows, and Spark
merges them. The lists of a block are read for many anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.tables import saved

#: Rows in a block, and anchors that read its lists together.
BLOCK, TOGETHER = 1 << 15, 256
#: Entries read from each sorted list before the first look at the threshold;
#: every further look comes after four times as many.
FIRST_DEPTH = 16
SCALE = 256
NONE = np.iinfo(np.int64).min


class SortedLists:
    """The rows of a block in the order in which sorted access comes to them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        count = len(ids)
        order = np.argsort(vectors, axis=0, kind="stable")
        depth = np.full(count, count)
        places = np.minimum(np.arange(count), np.arange(count)[::-1])
        for column in order.T:
            depth[column] = np.minimum(depth[column], places)
        visit = np.argsort(depth, kind="stable")
        self.ids, self.labels, self.vectors = ids[visit], labels[visit], vectors[visit]
        #: (first row, end, highest and lowest components not reached by then)
        self.looks, start, reach = [], 0, FIRST_DEPTH
        while start < count:
            end = int(np.searchsorted(depth[visit], reach))
            if end == count:
                self.looks.append((start, end, None, None))
            else:
                ahead = np.take_along_axis(vectors, order[[reach, count - 1 - reach]], axis=0)
                self.looks.append((start, end, ahead[1], ahead[0]))
            start, reach = end, reach * 4

    def best(self, anchor_ids: np.ndarray, anchor_labels: np.ndarray, anchors: np.ndarray, least: np.ndarray,
             most: np.ndarray, keep: int, same_label: bool) -> tuple[np.ndarray, ...]:
        """The ``keep`` best rows for each anchor and each of its windows:
        anchor's and window's number, row id and score. ``least`` and ``most``
        (anchors x windows) bound the scores, both included."""
        windows = least.shape[1]
        found = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
        bound = least.copy()
        active = np.arange(len(anchors))
        up, down = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
        for start, end, high, low in self.looks:
            scores = (anchors[active] @ self.vectors[start:end].T).astype(np.int64)
            wanted = (anchor_labels[active, None] == self.labels[start:end]) == same_label
            wanted &= anchor_ids[active, None] != self.ids[start:end]
            wanted &= (scores >= bound[active].min(axis=1)[:, None]) & (scores <= most[active].max(axis=1)[:, None])
            at, row = np.nonzero(wanted)
            score = scores[at, row]
            for window in range(windows):
                fits = (score >= bound[active[at], window]) & (score <= most[active[at], window])
                found = tuple(np.concatenate(x) for x in zip(found, (
                    active[at[fits]], np.full(fits.sum(), window), self.ids[start + row[fits]], score[fits])))
            found = first_of_each(found, keep)
            owner = found[0] * windows + found[1]
            full = np.bincount(owner, minlength=least.size) == keep
            worst = np.full(least.size, np.iinfo(np.int64).max)
            np.minimum.at(worst, owner, found[3])
            bound = np.where(full.reshape(least.shape), worst.reshape(least.shape), least)
            if high is None:
                break
            # Rounded sums of floats: a little slack keeps the threshold a bound.
            ahead = up[active] @ high + down[active] @ low
            ahead += 1e-9 * (up[active] @ np.abs(high) - down[active] @ np.abs(low)) + 1
            active = active[ahead >= bound[active].min(axis=1)]
            if not len(active):
                break
        return found


def first_of_each(found: tuple[np.ndarray, ...], keep: int) -> tuple[np.ndarray, ...]:
    """The ``keep`` best of each anchor and window: highest score, then smallest id."""
    anchor, window, ids, score = found
    order = np.lexsort((ids, -score, window, anchor))
    anchor, window = anchor[order], window[order]
    starts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])][: len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return tuple(x[order[place < keep]] for x in found)


def matrix(vectors: pa.Array, width: int, number: type) -> np.ndarray:
    """Lists of whole numbers as rows; short ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=number)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def against_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, shape: tuple[int, type], same_label: bool,
                   search: Callable[[SortedLists, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``search`` for every block of rows and every anchor. Rows come first in a
    block and are held; anchors stream past them. A search for the same label
    reads blocks of one label only."""
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "*")
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "*")
    group = ["block", "label"] if same_label else ["block"]
    dealt = held.unionByName(asking, allowMissingColumns=True).repartitionById(blocks, F.col("block")).sortWithinPartitions(*group, "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, lists = None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in [*group, "asks"]], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                key, asks = tuple(keys[start, :-1]), keys[start, -1]
                if key != current:
                    current, parts, lists = key, [], None
                if not asks:
                    part = batch.slice(start, end - start)
                    parts.append((part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], *shape)))
                elif parts:
                    lists = lists or SortedLists(*map(np.concatenate, zip(*parts)))
                    for at in range(start, end, TOGETHER):
                        some = batch.slice(at, min(TOGETHER, end - at))
                        yield from search(lists, {name: some[name] for name in some.schema.names})

    return dealt.mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95) -> DataFrame:
    """Hard negatives for the rows of ``vec_id, embedding, label`` that
    ``is_anchor`` picks: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Components are scaled by 256 and rounded down, so scores are whole numbers and
    ties are exact: higher scores come first, then smaller ids. A negative scores
    between ``least_percent`` and ``most_percent`` of its positive.

    Rows without an id or label and vectors that are null or hold a null, NaN or
    infinite component take no part. Of rows with the same id one counts. Short
    vectors end in zeros. Scores are exact while they fit a bigint. Anchors without
    positives, and positives without negatives, give no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    usable = vectors.where(is_anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = saved(usable.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
    ).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    count, width, *ends = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    blocks, width = max(1, -(-count // BLOCK)), max(1, width or 1)
    # Products of floats are much faster, and right while scores stay below 2**53.
    largest = max(abs(x or 0) for x in ends)
    shape = width, float if largest**2 * width < 1 << 53 else np.int64
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    def nearest(lists: SortedLists, some: dict) -> Iterator[pa.RecordBatch]:
        ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        anything = np.full((len(ids), 1), NONE), np.full((len(ids), 1), np.iinfo(np.int64).max)
        at, _, other, score = lists.best(ids, labels, matrix(some["vector"], *shape),
                                         *anything, positives, True)
        yield pa.record_batch({"anchor_id": ids[at], "positive_id": other, "positive_score": score})

    def below(lists: SortedLists, some: dict) -> Iterator[pa.RecordBatch]:
        ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        pairs = some["positives"].flatten()
        score, positive = pairs.field("positive_score").to_numpy(), pairs.field("positive_id").to_numpy()
        lengths = some["positives"].value_lengths().to_numpy()
        real = np.arange(positives) < lengths[:, None]
        # Unused windows are empty: nothing scores at least the highest number.
        least, most = np.full(real.shape, np.iinfo(np.int64).max), np.full(real.shape, NONE)
        hundreds, rest = np.divmod(score, 100)  # so that percentages of large scores fit
        least[real] = least_percent * hundreds - (-least_percent * rest // 100)
        most[real] = most_percent * hundreds + most_percent * rest // 100
        names, scores = np.zeros(real.shape, dtype=np.int64), np.zeros(real.shape, dtype=np.int64)
        names[real], scores[real] = positive, score
        at, window, other, found = lists.best(ids, labels, matrix(some["vector"], *shape),
                                              least, most, negatives, False)
        yield pa.record_batch({"anchor_id": ids[at], "positive_id": names[at, window], "negative_id": other,
                               "positive_score": scores[at, window], "negative_score": found})

    near = against_blocks(rows, anchors, blocks, shape, True, nearest,
                          "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = saved(anchors.join(chosen, "vec_id"))
    hard = against_blocks(rows, asking, blocks, shape, False, below,
                          "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
