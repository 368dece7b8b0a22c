"""Near-duplicate vectors by search in a robust-pruned neighbour graph.

Vectors are dealt to the shards of their nearest centres, several each, so
shards overlap. Every shard links its vectors to near ones, pruned so that links
lead in different directions, and the union of all shards' lists is the graph.
Each vector is then searched for once, in its nearest shard and what that shard
links to within twice the range: greedily from the medoid and from the vector's
own links, and on through everything found within range. Two vectors in range of
a third are never more than twice the range apart, so longer links out of a shard
lead nowhere. Only pairs with a verified cosine join.

The search tells which vectors belong together; their links are then counted by
comparing all vectors of a group, a large group as pairs of blocks in a task each,
so a dense cluster is counted in full whatever its size. A sample is compared
with all vectors; while too few of its links were found, the search is repeated
with other centres, which part other pairs, and adds to what is joined. Where
links are too rare for a sample to tell, it ends once a search joins nothing new.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import components, forest
from mailsift.llm.tables import saved

SHARD, MOST_SHARDS = 1000, 4096
#: Near vectors considered for a vector's links, links kept, and how much longer
#: a detour must be for a link to be kept.
CANDIDATES, LINKS, DETOUR = 64, 24, 1.2
#: Steps of the greedy search, and queries that are searched for together.
STEPS, TOGETHER = 16, 256
#: A group of more than PART vectors is compared in blocks: up to SPREAD of them,
#: then as many as keep a block at BLOCK vectors.
PART, SPREAD, BLOCK = 256, 8, 8192
#: Vectors that are compared with all others at a time, how many with links end the
#: comparison, and after how many rounds links count as rare.
AUDITED, CHECKED, MOST_ROUNDS, LEAST_RECALL = 1024, 256, 16, 0.98


def unit(vectors: list | pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1, as the rows of a matrix."""
    if isinstance(vectors, list):
        found = np.array(vectors, dtype=np.float64)
    else:
        found = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return found / np.linalg.norm(found / np.abs(found).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(found).max(1, keepdims=True)


def pruned_links(vectors: np.ndarray, least: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Each vector's links, nearest first: a candidate is dropped if a kept link
    is nearer to it than the vector is, by the factor ``DETOUR``. Also pairs that
    join all vectors within range of each other."""
    links, joined = [], [np.empty((2, 0), dtype=np.int64)]
    for at in range(0, len(vectors), TOGETHER):
        near = vectors[at : at + TOGETHER] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -2
        rows, found = np.nonzero(near >= least)
        joined.append(np.array(forest(at + rows, found)))
        few = min(CANDIDATES, len(vectors) - 1)
        best = np.argpartition(-near, max(0, few - 1), axis=1)[:, :few]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1)
        for own, row in zip(near, best):
            gap, between = np.sqrt(np.maximum(0, 2 - 2 * own[row])), vectors[row] @ vectors[row].T
            between = DETOUR * np.sqrt(np.maximum(0, 2 - 2 * between))
            left, kept = np.ones(len(row), dtype=bool), []
            while left.any() and len(kept) < LINKS:
                i = int(left.argmax())
                kept.append(row[i])
                left[i] = False
                left &= between[i] > gap
            links.append(np.array(kept, dtype=np.int64))
    return links, np.concatenate(joined, axis=1)


def search(vectors: np.ndarray, links: list[np.ndarray], queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(query, found)`` places of all vectors found within range of each query."""
    medoid = int((vectors @ vectors.mean(0)).argmax())
    width = max(map(len, links), default=0)
    graph = np.array([np.r_[x, np.full(width - len(x), i)] for i, x in enumerate(links)], dtype=np.int64)
    for at in range(0, len(queries), TOGETHER):
        own = queries[at : at + TOGETHER]
        near = np.full((len(own), len(vectors)), -np.inf)
        fresh = np.zeros(near.shape, dtype=bool)  # seen, but its links aren't

        def see(rows: np.ndarray, nodes: np.ndarray) -> None:
            new = np.isneginf(near[rows, nodes])
            rows, nodes = rows[new], nodes[new]
            near[rows, nodes] = np.einsum("ij,ij->i", vectors[own[rows]], vectors[nodes])
            fresh[rows, nodes] = True

        def follow(rows: np.ndarray, nodes: np.ndarray) -> None:
            fresh[rows, nodes] = False
            see(np.repeat(rows, width), graph[nodes].ravel())

        every = np.arange(len(own))
        see(np.r_[every, every], np.r_[own, np.full(len(own), medoid)])
        for _ in range(STEPS):
            best = np.where(fresh, near, -np.inf).argmax(1)
            go_on = fresh[every, best]
            follow(every[go_on], best[go_on])
        while len((wave := np.nonzero(fresh & (near >= least)))[0]):
            for part in range(0, len(wave[0]), 1 << 14):
                follow(wave[0][part : part + (1 << 14)], wave[1][part : part + (1 << 14)])
        rows, found = np.nonzero(near >= least)
        yield own[rows], found


def near_duplicates(vectors: DataFrame, least: float = 0.9, overlap: int = 3) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``least``),
    ``component_id`` (smallest ``vec_id`` that links lead to) and ``kept``.

    Equal vectors are one node of the graph and count as each other's links.
    Vectors that are null, empty, zero, or hold null or non-finite numbers link
    with nothing, and vectors of different lengths never link. Rows without a
    ``vec_id`` are left out; an empty table gives no rows.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(
        "embedding", lambda x: x != 0)
    nodes = saved(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    shards = min(MOST_SHARDS, math.ceil(nodes.count() / SHARD))
    links, searches, before = None, 0, None
    while True:
        centres = [r[0] for r in nodes.orderBy(F.xxhash64("node", F.lit(-searches))).select("embedding").limit(shards).collect()]
        found = _searched(nodes, centres, least, overlap)
        groups = saved(components(found if links is None else links.union(found)))
        links, searches = groups.select(F.col("node").alias("a"), F.col("root").alias("b")), searches + 1
        grouped = saved(nodes.join(groups, "node", "left"))
        recall, joined = _recall(grouped, least), groups.where("node <> root").count()
        if joined == before if recall is None else recall >= LEAST_RECALL:
            break
        before = joined
    counts = _counted(grouped, least)
    named = grouped.join(counts, "node").select("embedding", "n_links", F.coalesce("root", "node").alias("component_id"))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _searched(nodes: DataFrame, centres: list, least: float, overlap: int) -> DataFrame:
    """Links ``(a, b)`` that join all vectors found near each other."""
    by_length = {n: ([i for i, c in enumerate(centres) if len(c) == n], unit([c for c in centres if len(c) == n]))
                 for n in set(map(len, centres))}
    # the cosine of twice the angle, with room for rounding
    twice = 2 * least**2 - 1 - 1e-9 if least > 0 else -2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = []
            for vector in batch["embedding"].to_pylist():
                names, near = by_length.get(len(vector), ([-len(vector)], np.ones((1, len(vector)))))
                shards.append([names[i] for i in np.argsort(-(near @ unit([vector])[0]), kind="stable")[:overlap]])
            yield pa.record_batch({"node": batch["node"], "embedding": batch["embedding"], "shards": pa.array(shards, pa.list_(pa.int32()))})

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids = table["node"].to_numpy()
        vectors = unit(table["embedding"])
        links, joined = pruned_links(vectors, least)
        ends, starts = np.concatenate(links), np.repeat(np.arange(len(ids)), list(map(len, links)))
        short = np.einsum("ij,ij->i", vectors[starts], vectors[ends]) >= twice
        return pa.table({"node": ids[np.r_[starts, ends, joined[0]]], "link": ids[np.r_[ends, starts, joined[1]]],
                         "short": np.r_[short, short, np.ones(joined.shape[1], dtype=bool)],
                         "near": np.arange(2 * len(ends) + joined.shape[1]) >= 2 * len(ends)})

    def find(table: pa.Table) -> pa.Table:
        # a node that is here both as a member and as another's link comes once
        table = table.sort_by([("node", "ascending"), ("home", "descending")])
        ids, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        links = []
        for own in table["links"].to_pylist():
            own = np.array(own or [], dtype=np.int64)
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            links.append(at[ids[at] == own])
        queries = np.flatnonzero(table["home"].to_numpy())
        joined = [np.empty((2, 0), dtype=np.int64)]
        for query, found in search(unit(table["embedding"]), links, queries, least):
            joined.append(np.array(forest(query, found)))
        a, b = np.concatenate(joined, axis=1)
        return pa.table({"a": ids[a], "b": ids[b]})

    dealt = saved(nodes.mapInArrow(deal, "node bigint, embedding array<double>, shards array<int>"))
    members = dealt.select("node", "embedding", F.posexplode("shards").alias("rank", "shard"))
    linked = saved(members.groupBy("shard").applyInArrow(link, "node bigint, link bigint, short boolean, near boolean"))
    graph = saved(linked.where("NOT near").groupBy("node").agg(
        F.collect_set("link").alias("links"), F.collect_set(F.when(F.col("short"), F.col("link"))).alias("short")))
    linking = members.join(graph, "node", "left")
    here = linking.select("shard", "node", "embedding", "links", (F.col("rank") == 0).alias("home"))
    beyond = linking.select("shard", F.explode("short").alias("node")).distinct().join(
        dealt.join(graph, "node").select("node", "embedding", "links"), "node"
    ).select("shard", "node", "embedding", "links", F.lit(False).alias("home"))
    found = here.union(beyond).groupBy("shard").applyInArrow(find, "a bigint, b bigint")
    return linked.where("near").select(F.col("node").alias("a"), F.col("link").alias("b")).union(found)


def _counted(grouped: DataFrame, least: float) -> DataFrame:
    """``node`` and ``n_links``, from comparing all vectors of the same ``root``."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        first, second = key[-2].as_py(), key[-1].as_py()
        vectors, root, own = unit(table["embedding"]), table["root"].to_numpy(), table["own"].to_numpy()
        copies, n_links = table["copies"].to_numpy().astype(float), np.zeros(len(own))
        rows, others = np.flatnonzero(own == first), np.flatnonzero(own == second)
        for at in range(0, len(rows), TOGETHER):
            part = rows[at : at + TOGETHER]
            near = ((vectors[part] @ vectors[others].T >= least) & (root[part, None] == root[others])).astype(float)
            n_links[part] += near @ copies[others]
            if first != second:
                n_links[others] += copies[part] @ near
        return pa.table({"node": table["node"], "n_links": n_links.astype(np.int64)})

    members = grouped.where("root IS NOT NULL")
    large = saved(members.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > PART))
    bins = math.ceil(members.count() / PART) or 1
    blocks = F.greatest(F.least(F.lit(SPREAD), F.ceil(F.col("size") / PART)), F.ceil(F.col("size") / BLOCK))
    # small groups share a task; there are few large ones, one in PART vectors at most
    dealt = members.join(F.broadcast(large), "root", "left").withColumns({
        "blocks": F.coalesce(blocks, F.lit(1)).cast("int"), "length": F.size("embedding"),
        "task": F.when(F.col("size").isNull(), F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root")),
    }).withColumn("own", F.pmod(F.xxhash64("node", F.lit(2)), "blocks").cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "copies", "embedding", "root", "own", F.col("size").isNull().alias("small"), "task", "length",
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    compared = pairs.groupBy("small", "task", "length", "first", "second").applyInArrow(compare, "node bigint, n_links bigint")
    alone = grouped.where("root IS NULL").select("node", F.col("copies").alias("n_links"))
    return saved(compared.groupBy("node").agg(F.sum("n_links").alias("n_links")).union(alone).select("node", (F.col("n_links") - 1).alias("n_links")))


def _recall(grouped: DataFrame, least: float) -> float | None:
    """The average share of a vector's links to different vectors that lead to its
    own group, for sampled vectors that have links. None if ``MOST_ROUNDS`` of
    comparisons found too few of those and left vectors out."""
    rows = grouped.select("node", "embedding", F.coalesce("root", "node").alias("root"))
    parts, shares = math.ceil(rows.count() / AUDITED), []
    for part in range(parts):
        if part == MOST_ROUNDS:
            return None
        sample = rows.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(parts)) == part).collect()
        shares += [r["found"] / r["total"] for r in _compared(rows, sample, least).where("total > 0").collect()]
        if len(shares) >= CHECKED:
            break
    return float(np.mean(shares)) if shares else 1.0


def _compared(rows: DataFrame, sample: list, least: float) -> DataFrame:
    """For each sampled ``node``, how many other vectors are within range
    (``total``), and how many of them are in its group (``found``)."""
    by_length = {}
    for n in {len(r["embedding"]) for r in sample}:
        own = [r for r in sample if len(r["embedding"]) == n]
        by_length[n] = np.array([r["node"] for r in own]), np.array([r["root"] for r in own]), unit([r["embedding"] for r in own])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for n in set(lengths.tolist()) & set(by_length):
                ids, roots, wanted = by_length[n]
                own = batch.take(pa.array(np.flatnonzero(lengths == n)))
                near = unit(own["embedding"]) @ wanted.T >= least
                near &= own["node"].to_numpy()[:, None] != ids
                found = near & (own["root"].to_numpy()[:, None] == roots)
                yield pa.record_batch({"node": pa.array(ids), "found": pa.array(found.sum(0)), "total": pa.array(near.sum(0))})

    compared = rows.mapInArrow(compare, "node bigint, found bigint, total bigint")
    return compared.groupBy("node").agg(F.sum("found").alias("found"), F.sum("total").alias("total"))
