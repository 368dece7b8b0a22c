"""Finding every window of a fixed length that occurs more than once in a corpus.

A text is a sequence of symbols, and a ``Parse`` picks names inside it that
depend on nearby symbols only. Each window is tied to the smallest name well
inside it, its anchor; equal windows have equal anchors, wherever they stand.
Consecutive windows with one anchor form a block, so a corpus has far fewer
blocks than windows:

1. blocks whose anchor, with its surroundings, occurs once hold no repeats;
2. blocks that are equal as a whole repeat in all their windows;
3. only where blocks share an anchor but differ, at the ends of repeats, are
   they cut into cells, at fixed distances from the anchor, and compared again,
   down to single windows. Of equal blocks one takes part for all.

All comparisons are equi-joins and partial aggregations on hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.marks import Marks
from mailsift.llm.tables import saved

U = np.uint64
#: Low bits of an anchor's value that hold its place.
PLACE = U((1 << 24) - 1)
#: The columns that describe a block: ``size`` counts its windows, and ``ahead``
#: is the way from its start to its anchor. Small numbers take little room.
BLOCK = {"anchor": "bigint", "content": "bigint", "start": "int", "size": "int", "ahead": "int"}


class Parse(NamedTuple):
    #: A text's symbols as hashes.
    symbols: Callable[[bytes], np.ndarray]
    #: Places and names in a symbol sequence.
    names: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    #: Symbols in a window.
    window: int
    #: A name depends on at most so many symbols before its place.
    before: int
    #: ... and on at most so many from its place on; every so many places have a name.
    after: int
    #: Windows in the cells that blocks are cut into, from the largest to one.
    cells: tuple[int, ...] = (1,)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number scrambled, one to one."""
    x = (x ^ x >> U(30)) * U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> U(27)) * U(0x94D049BB133111EB)
    return x ^ x >> U(31)


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each two numbers, in order."""
    return mixed(a * U(0x9E3779B97F4A7C15) + b)


def rolled(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``width`` values, from runs of half the width.
    ``join`` also gets the distance between the runs that it joins."""
    size = 1
    while 2 * size <= width:
        values, size = join(values[:-size], values[size:], size), 2 * size
    return join(values[: size - width], values[width - size :], width - size) if size < width else values


def in_order(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """For ``rolled``: a polynomial hash of the values in a run."""
    return a * U(pow(0x9E3779B97F4A7C15, distance, 1 << 64)) + b


def smaller(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.minimum(a, b)


def blocks(symbols: np.ndarray, parse: Parse) -> tuple[np.ndarray, ...]:
    """The parts of ``BLOCK`` for a sequence's blocks; ``start`` is the first
    symbol of the first window."""
    windows = rolled(symbols, parse.window, in_order)
    places, names = parse.names(symbols)
    values = np.full(len(symbols), ~U(0))
    values[places] = names & ~PLACE | places.astype(U) & PLACE
    span = parse.window - parse.before - parse.after + 1
    least = rolled(values[parse.before : len(values) - parse.after + 1], span, smaller)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    stop = np.r_[start[1:], len(least)]
    first = start + parse.before
    place = first + ((least[start] & PLACE).astype(np.int64) - first & int(PLACE))
    around = rolled(symbols, parse.before + parse.after, in_order)[place - parse.before]
    return around, contents(windows, start, stop), start, stop - start, place - start


def contents(windows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of ranges of windows; the first and last window of a range overlap."""
    return paired(paired(windows[start], windows[stop - 1]), (stop - start).astype(U))


def cut_open(symbols: np.ndarray, parse: Parse, size: int, ranges: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Ranges of windows cut into cells of ``size``, described as by ``blocks``. A
    cell's anchor adds the symbols that all its windows share, so cells without an
    equal anchor hold no equal windows."""
    first = -ranges["ahead"] // size
    number = (ranges["size"] - 1 - ranges["ahead"]) // size - first + 1
    source = np.repeat(np.arange(len(number)), number)
    cell = first[source] + np.arange(len(source)) - np.repeat(np.cumsum(number) - number, number)
    own = ranges["start"][source]
    place = own + ranges["ahead"][source]
    begin = place + cell * size
    start, stop = np.maximum(begin, own), np.minimum(begin + size, own + ranges["size"][source])
    windows = rolled(symbols, parse.window, in_order)
    common = windows if size == 1 else rolled(symbols, parse.window - size + 1, in_order)
    anchor = paired(paired(ranges["anchor"].view(U)[source], common[begin + size - 1]), cell.view(U))
    return anchor, contents(windows, start, stop), start, stop - start, place - start


def columns(block: Iterable[np.ndarray]) -> dict[str, pa.Array]:
    """What ``blocks`` returns as Arrow columns."""
    return {name: pa.array(part.view(np.int64)).cast(pa.int64() if kind == "bigint" else pa.int32())
            for (name, kind), part in zip(BLOCK.items(), block)}


def _shared(rows: DataFrame) -> DataFrame:
    """The anchors that several rows have."""
    return rows.groupBy("anchor").count().where("count > 1").select("anchor")


def repeated_windows(docs: DataFrame, parse: Parse, elsewhere: bool) -> DataFrame:
    """``(doc_id, mark, starts, stops)``: for documents ``(doc_id, mark, text)``,
    the ranges of first symbols of the windows that also start in a document with
    a smaller ``doc_id`` or, with ``elsewhere``, at any other place at all."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, text in enumerate(batch["text"]):
                symbols = parse.symbols(text.as_py())
                if len(symbols) >= parse.window:
                    found.append(blocks(symbols, parse))
                    rows.append(row)
            if rows:
                ends = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
                lists = {name: pa.ListArray.from_arrays(ends, column) for name, column in columns(map(np.concatenate, zip(*found))).items()}
                own = batch.select(["doc_id", "mark"]).take(pa.array(rows))
                yield pa.record_batch({"doc_id": own["doc_id"], "mark": own["mark"]} | lists)

    def compare(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    parts = batch["open"][row].values
                    ranges = {name: parts.field(name).to_numpy().astype(np.int64) for name in ("anchor", "start", "size", "ahead")}
                    cells = columns(cut_open(parse.symbols(batch["text"][row].as_py()), parse, size, ranges))
                    own = {name: pa.array(np.full(len(cells["start"]), batch[name][row].as_py())) for name in ("doc_id", "mark")}
                    yield pa.record_batch(own | cells)

        return compared

    repeats = F.col("n") > 1 if elsewhere else F.col("first") < F.col("doc_id")
    place = F.xxhash64("doc_id", "mark", "start") if elsewhere else F.col("doc_id")

    def judged(rows: DataFrame) -> DataFrame:
        """Rows with ``repeats``, and ``stands``: whether the row stands for its
        equals. All of them repeat but those in the first place."""
        equal = rows.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("first"))
        # With a key of its own the join shuffles both sides, so Spark can split a very large group.
        key = F.bitwise_not("content").alias("key")
        return rows.withColumn("key", key).join(equal.select(F.col("anchor").alias("near"), key, "n", "first"), "key").where("anchor = near").select(
            "doc_id", "mark", *BLOCK, repeats.alias("repeats"), (F.col("first") == place).alias("stands")
        )

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch["anchor"]
            rows = np.repeat(np.arange(len(anchors)), anchors.value_lengths().to_numpy())
            keep = shared.has(anchors.flatten().to_numpy())
            own = {name: batch[name].take(pa.array(rows[keep])) for name in ("doc_id", "mark")}
            yield pa.record_batch(own | {name: batch[name].flatten().filter(pa.array(keep)) for name in BLOCK})

    row = "doc_id bigint, mark bigint, " + ", ".join(f"{name} {kind}" for name, kind in BLOCK.items())
    lists = saved(docs.mapInArrow(
        cut, "doc_id bigint, mark bigint, " + ", ".join(f"{name} array<{kind}>" for name, kind in BLOCK.items())
    ))
    shared = Marks(_shared(lists.select(F.explode("anchor").alias("anchor"))), "anchor")
    found = saved(judged(lists.mapInArrow(several, row)))
    ranges = found.where("repeats")
    for size in parse.cells:
        stand = found.where("stands")
        open_blocks = saved(stand.join(_shared(stand), "anchor", "left_semi").groupBy("doc_id", "mark").agg(
            F.collect_list(F.struct("anchor", "start", "size", "ahead")).alias("open")
        ))
        is_open = Marks(open_blocks, "doc_id").column()
        cells = docs.where(is_open("doc_id")).join(open_blocks, ["doc_id", "mark"]).select("doc_id", "mark", "text", "open")
        found = judged(cells.mapInArrow(compare(size), row))
        if size > 1:
            found = saved(found)
        ranges = ranges.unionByName(found.where("repeats"))
    return ranges.groupBy("doc_id", "mark").agg(
        F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("size")).alias("stops")
    )


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Documents with the ``starts`` and ``stops`` found for them, null where there
    are none. Only texts that have some are shuffled."""
    ranges = saved(ranges)
    has_some = Marks(ranges, "doc_id").column()
    none = F.lit(None).cast("array<int>")
    return docs.where(has_some("doc_id")).join(ranges, ["doc_id", "mark"], "left").unionByName(
        docs.where(~has_some("doc_id")).withColumns({"starts": none, "stops": none})
    )


def covered(length: int, row: dict, window: int) -> np.ndarray:
    """Which of a text's symbols lie in a repeated window."""
    edges = np.zeros(length + 1, dtype=np.int64)
    if row["starts"]:
        np.add.at(edges, np.array(row["starts"]), 1)
        np.add.at(edges, np.array(row["stops"]) + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
