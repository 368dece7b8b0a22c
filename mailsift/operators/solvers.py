"""Numpy solvers that run inside Spark tasks, one shard of rows at a time.

Stochastic gradient methods are sequential over rows. A batch is cut into
shards by a seeded hash of the example id; each task runs the sequential pass
over its shard (rows in a seeded hash order), starting from the broadcast
model, and returns its result weighted by its row count so Spark can average
the shards (parameter mixing: Zinkevich et al. 2010, McMahan et al. 2017).
Shard membership and row order depend only on ids and the seed, never on
partitioning, so results repeat on any cluster.

This module is shipped to Python workers by value and imports only numpy,
pandas and pyarrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- Naive Bayes: each example under the model of all others --------------------


def leave_one_out(indices: pa.Array, values: pa.Array, labels: np.ndarray, totals: np.ndarray, counts: np.ndarray,
                  alphas: tuple[float, ...]) -> np.ndarray:
    """Predicted class (rows x alphas) of examples that are part of the sums
    ``totals`` (classes x features) and ``counts`` (classes): each is taken out of
    its own class first. Scores are rounded to 10 decimals, so that ties which only
    differ in the order of additions are ties; the first class wins them."""
    lengths = indices.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    mass = np.bincount(row, value, minlength=len(lengths))
    scores = np.empty((len(totals), len(lengths), len(alphas)))
    for c, (total, count) in enumerate(zip(totals, counts)):
        own = labels == c
        others = np.maximum(total[feature] - own[row] * value, 0.0)
        other_mass = np.maximum(total.sum() - own * mass, 0.0)
        with np.errstate(divide="ignore"):
            prior = np.log((count - own) / max(counts.sum() - 1.0, 1.0))
        for a, alpha in enumerate(alphas):
            terms = np.bincount(row, value * np.log(others + alpha), minlength=len(lengths))
            scores[c, :, a] = prior + terms - mass * np.log(other_mass + alpha * len(total))
    return np.round(scores, 10).argmax(axis=0)


# --- k-means: nearest centres ----------------------------------------------------

PRODUCTS_AT_ONCE = 1 << 21


def nearest(indices: pa.Array, values: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre (ties to the first) and its squared distance. What
    differs from a centre only by rounding lies on it."""
    lengths = indices.value_lengths().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    by_feature, norms = np.ascontiguousarray(centres.T), (centres**2).sum(axis=1)
    cluster, distance = np.zeros(len(lengths), dtype=np.int32), np.zeros(len(lengths))
    start = 0
    while start < len(lengths):
        before = ends[start] - lengths[start]
        end = max(start + 1, int(np.searchsorted(ends, before + PRODUCTS_AT_ONCE // len(centres), side="right")))
        own, x = feature[before : ends[end - 1]], value[before : ends[end - 1]]
        row = np.repeat(np.arange(end - start), lengths[start:end])
        squares = np.bincount(row, x * x, minlength=end - start)[:, None] + norms
        dots = np.zeros((end - start, len(centres)))
        if len(own):
            full = np.flatnonzero(lengths[start:end])
            dots[full] = np.add.reduceat(by_feature[own] * x[:, None], (ends - lengths)[start:end][full] - before, axis=0)
        apart = squares - 2 * dots
        apart[apart < 1e-12 * squares] = 0.0
        cluster[start:end] = apart.argmin(axis=1)
        distance[start:end] = apart.min(axis=1)
        start = end
    return cluster, distance


# --- Linear SVM: hinge loss, L2 penalty, rate 1 / (alpha (1000 + t)) ----------


def hinge_sgd_pass(rows: pd.DataFrame, w: np.ndarray, b: float, t0: int, alpha: float) -> tuple[np.ndarray, float, int]:
    """One pass of hinge-loss SGD over ``rows`` (``y``, ``indices``,
    ``values``, already in visiting order). Returns ``(w, b, t)``.

    ``w`` is kept as ``scale * v`` so the per-row L2 shrink costs O(1).
    """
    v = np.array(w, dtype=np.float64, copy=True)
    scale = 1.0
    t = int(t0)
    for y, idx, val in zip(rows["y"].to_numpy(), rows["indices"], rows["values"]):
        idx = np.asarray(idx, dtype=np.int64)
        val = np.asarray(val, dtype=np.float64)
        eta = 1.0 / (alpha * (1000.0 + t))
        margin = y * (scale * float(v[idx] @ val) + b)
        scale *= 1.0 - eta * alpha
        if margin <= 1.0:
            v[idx] += (eta * y / scale) * val
            b += eta * y
        t += 1
        if scale < 1e-9:
            v *= scale
            scale = 1.0
    return v * scale, b, t


def hinge_shard(batches: Iterator[pd.DataFrame], w: np.ndarray, b: float, t0: int, alpha: float) -> Iterator[pd.DataFrame]:
    """Run one shard and emit ``feature, value`` rows weighted by the shard's
    row count: weights, ``-1`` the intercept, ``-2`` the row count."""
    t = t0
    for rows in batches:
        w, b, t = hinge_sgd_pass(rows, w, b, t, alpha)
    n = t - t0
    if n:
        nz = np.nonzero(w)[0]
        features = np.concatenate([nz, [-1, -2]]).astype(np.int32)
        yield pd.DataFrame({"feature": features, "value": np.concatenate([w[nz] * n, [b * n, float(n)]])})


def one_vs_rest_pass(rows: pd.DataFrame, w: np.ndarray, b: np.ndarray, t0: int, alpha: float) -> tuple[np.ndarray, np.ndarray, int]:
    """``hinge_sgd_pass`` for several classes at once, each against all others.
    ``w`` is features x classes, and ``y`` the position of the row's class."""
    v, b, scale, t = w.copy(), b.copy(), 1.0, int(t0)
    for own, idx, val in zip(rows["y"].to_numpy(), rows["indices"], rows["values"]):
        y = np.full(len(b), -1.0)
        y[own] = 1.0
        eta = 1.0 / (alpha * (1000.0 + t))
        step = eta * y * (y * (scale * (val @ v[idx]) + b) <= 1.0)
        scale *= 1.0 - eta * alpha
        v[idx] += np.outer(val, step / scale)
        b += step
        t += 1
        if scale < 1e-9:
            v *= scale
            scale = 1.0
    return v * scale, b, t


def one_vs_rest_shard(batches: Iterator[pd.DataFrame], w: np.ndarray, b: np.ndarray, t0: int, alpha: float) -> Iterator[pd.DataFrame]:
    """Run one shard and emit ``feature, values`` (one number per class), weighted by
    the shard's row count ``n``; feature -1 holds the intercepts."""
    t = t0
    for rows in batches:
        w, b, t = one_vs_rest_pass(rows, w, b, t, alpha)
    if n := t - t0:
        used = np.flatnonzero(w.any(axis=1))
        yield pd.DataFrame({"feature": np.r_[used, -1].astype(np.int32), "values": [*(w[used] * n), b * n], "n": float(n)})


# --- Perceptron: 4096 -> 100 ReLU -> 1 logistic, log loss, L2, Adam -----------

PARAM_NAMES = ("W1", "b1", "W2", "b2")
MINI_BATCH = 200  # rows in one Adam step


def glorot_init(num_features: int, hidden: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform weights and biases, as for rectified hidden units."""
    rng = np.random.default_rng(seed)
    params = {}
    for name_w, name_b, fan_in, fan_out in (("W1", "b1", num_features, hidden), ("W2", "b2", hidden, 1)):
        bound = np.sqrt(6.0 / (fan_in + fan_out))
        params[name_w] = rng.uniform(-bound, bound, (fan_in, fan_out))
        params[name_b] = rng.uniform(-bound, bound, fan_out)
    return params


def _dense_rows(indices, values, num_features: int) -> np.ndarray:
    x = np.zeros((len(indices), num_features))
    for r, (idx, val) in enumerate(zip(indices, values)):
        x[r, np.asarray(idx, dtype=np.int64)] = np.asarray(val, dtype=np.float64)
    return x


def mlp_forward(p: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.maximum(x @ p["W1"] + p["b1"], 0.0)
    z = (h @ p["W2"] + p["b2"])[:, 0]
    return h, 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def mlp_gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, l2: float) -> tuple[float, dict]:
    """Mean log loss plus ``l2 / (2 n) * |W|^2`` and its gradients."""
    n = len(y)
    h, prob = mlp_forward(p, x)
    eps = 1e-12
    loss = -np.mean(y * np.log(prob + eps) + (1 - y) * np.log(1 - prob + eps))
    loss += l2 / (2 * n) * (np.sum(p["W1"] ** 2) + np.sum(p["W2"] ** 2))
    d2 = ((prob - y) / n)[:, None]
    g = {"W2": h.T @ d2 + l2 * p["W2"] / n, "b2": d2.sum(0)}
    d1 = (d2 @ p["W2"].T) * (h > 0)
    g["W1"] = x.T @ d1 + l2 * p["W1"] / n
    g["b1"] = d1.sum(0)
    return loss, g


def sparse_gradients(p: dict[str, np.ndarray], indices: list, values: list, y: np.ndarray, l2: float) -> dict:
    """The gradients of ``mlp_gradients`` for sparse rows. Only the weights of features
    that the rows have are multiplied; the others' gradient is their penalty."""
    used, column = np.unique(np.concatenate(indices).astype(np.int64), return_inverse=True)
    x = np.zeros((len(y), len(used)))
    x[np.repeat(np.arange(len(y)), [len(i) for i in indices]), column] = np.concatenate(values)
    _, g = mlp_gradients({**p, "W1": p["W1"][used]}, x, y, l2)
    whole = p["W1"] * (l2 / len(y))
    whole[used] = g["W1"]
    return {**g, "W1": whole}


def adam_pass(rows: pd.DataFrame, p: dict, m: dict, v: dict, t: int, num_features: int, l2: float,
              lr: float = 1e-3, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8,
              batch_rows: int = MINI_BATCH) -> tuple[dict, dict, dict, int]:
    """One pass of mini-batch Adam over ``rows`` in their order."""
    p, m, v = own_blocks(p, m, v)
    return p, m, v, adam_steps(rows, p, m, v, t, l2, lr, beta1, beta2, eps, batch_rows)


def own_blocks(*blocks: dict) -> tuple[dict, ...]:
    return tuple({k: a.copy() for k, a in block.items()} for block in blocks)


BLOCK_VALUES = 1 << 14  # weights that go through all parts of a step while the processor's cache holds them


def adam_steps(rows: pd.DataFrame, p: dict, m: dict, v: dict, t: int, l2: float, lr: float = 1e-3, beta1: float = 0.9,
               beta2: float = 0.999, eps: float = 1e-8, batch_rows: int = MINI_BATCH) -> int:
    """``adam_pass`` that changes ``p``, ``m`` and ``v`` themselves. Returns the number of steps so far."""
    spare = np.empty(BLOCK_VALUES)
    y_all = rows["y"].to_numpy(dtype=np.float64)
    for start in range(0, len(rows), batch_rows):
        part = rows.iloc[start:start + batch_rows]
        g = sparse_gradients(p, part["indices"].tolist(), part["values"].tolist(), y_all[start:start + batch_rows], l2)
        t += 1
        step = lr * np.sqrt(1 - beta2 ** t) / (1 - beta1 ** t)
        for k in PARAM_NAMES:
            whole = [a.reshape(-1) for a in (g[k], p[k], m[k], v[k])]
            for at in range(0, g[k].size, BLOCK_VALUES):
                grad, weight, mean, square = (a[at:at + BLOCK_VALUES] for a in whole)
                free = spare[:len(grad)]
                mean *= beta1
                mean += np.multiply(grad, 1 - beta1, out=free)
                square *= beta2
                np.square(grad, out=free)
                free *= 1 - beta2
                square += free
                np.sqrt(square, out=free)
                free += eps
                np.divide(mean, free, out=free)
                free *= step
                weight -= free
    return t


def state_rows(p: dict, m: dict, v: dict, t: float) -> pd.DataFrame:
    """Model state as ``name, row, values`` rows, one per parameter block:
    ``values`` is the block flattened and ``row`` its number of rows, so a
    block of weights travels as one array."""
    names, rows_, values = [], [], []
    for prefix, block in (("", p), ("m_", m), ("v_", v)):
        for k in PARAM_NAMES:
            a = np.asarray(block[k])
            names.append(prefix + k)
            rows_.append(a.shape[0] if a.ndim > 1 else 1)
            values.append(a.reshape(-1))
    names.append("t")
    rows_.append(1)
    values.append(np.array([float(t)]))
    return pd.DataFrame({"name": names, "row": np.asarray(rows_, dtype=np.int32), "values": values})


def state_from_rows(pdf: pd.DataFrame) -> tuple[dict, dict, dict, float]:
    blocks = {name: (int(r), np.asarray(vals, dtype=np.float64))
              for name, r, vals in zip(pdf["name"], pdf["row"], pdf["values"])}

    def block(name: str, vector: bool) -> np.ndarray:
        n_rows, flat = blocks[name]
        return flat if vector else flat.reshape(n_rows, -1)

    out = []
    for prefix in ("", "m_", "v_"):
        out.append({"W1": block(prefix + "W1", False), "b1": block(prefix + "b1", True),
                    "W2": block(prefix + "W2", False), "b2": block(prefix + "b2", True)})
    return out[0], out[1], out[2], float(blocks["t"][1][0])


def in_steps(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in pieces of a multiple of ``size`` rows; only the last
    piece may hold another number."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        whole = len(rows) // size * size
        if whole:
            yield rows.iloc[:whole]
        rest = rows.iloc[whole:]
    if rest is not None and len(rest):
        yield rest


def adam_shard(batches: Iterator[pd.DataFrame], state: tuple, num_features: int, l2: float) -> Iterator[pd.DataFrame]:
    """Run one shard from the broadcast ``state`` and emit its state rows, each
    with the shard's row count ``n``."""
    p, m, v, t = state
    t, n = int(round(t)), 0  # the mean of several shards' steps needn't be whole
    for rows in in_steps(batches, MINI_BATCH):
        p, m, v, t = adam_pass(rows, p, m, v, t, num_features, l2)
        n += len(rows)
    if n:
        yield state_rows(p, m, v, t).assign(n=float(n))


def mlp_probabilities(pdf: pd.DataFrame, params: dict, num_features: int) -> np.ndarray:
    x = _dense_rows(pdf["indices"].tolist(), pdf["values"].tolist(), num_features)
    return mlp_forward(params, x)[1]


# --- Runs of small batches, one after another in one task ------------------------


def batches_in_order(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """``batch`` and its rows, for rows that arrive in the order of their batches."""
    held, current = [], None
    for part in parts:
        numbers = part.column("batch").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and numbers[start] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = int(numbers[start])
            held.append(part.slice(start, end - start))
    if held:
        yield current, pa.Table.from_batches(held)


def apply_in_order(parts: Iterator[pa.RecordBatch], model, plan: list[tuple[int, int, int, int]],
                   every: bool) -> Iterator[pa.RecordBatch]:
    """Update ``model`` with the training rows of each batch of ``plan`` (``batch, n_train,
    rows seen before, version_id``), score the batch's held-out rows, and emit the
    model as it then is; with ``every`` false, only after the last batch."""
    found = batches_in_order(parts)
    batch, rows = next(found, (None, None))
    for number, n_train, seen, version_id in plan:
        score = None
        if batch == number:
            held = rows.column("is_holdout").to_numpy()
            if not held.all():
                model.learn(rows.filter(pa.array(~held)), n_train, seen)
            if held.any():
                score = model.score(rows.filter(pa.array(held)))
            batch, rows = next(found, (None, None))
        if every or version_id == plan[-1][3]:
            yield from model.copies(version_id, score)


def flat_lists(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, feature and value of every entry of the rows' vectors."""
    indices, values = (rows.column(c).combine_chunks() for c in ("indices", "values"))
    lengths = indices.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(rows)), lengths), indices.flatten().to_numpy(), values.flatten().to_numpy()


def copy_row(version_id: int, score: float | None, small: np.ndarray, large: np.ndarray) -> pa.RecordBatch:
    doubles = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays(
        [pa.array([version_id], pa.int64()), pa.array([score], pa.float64()),
         *(pa.ListArray.from_arrays(pa.array([0, a.size], pa.int32()), pa.array(a.reshape(-1), pa.float64())).cast(doubles) for a in (small, large))],
        names=["version_id", "score", "small", "large"])


class HingeRun:
    """The linear SVM over a run of batches. ``y`` is 1 for the second class."""

    def __init__(self, w: np.ndarray, b: float, alpha: float, sync: bool):
        self.w, self.b, self.alpha, self.sync = w, b, alpha, sync

    def margins(self, rows: pa.Table) -> np.ndarray:
        row, feature, value = flat_lists(rows)
        return np.bincount(row, value * self.w[feature], minlength=len(rows)) + self.b

    def learn(self, rows: pa.Table, n_train: int, seen: int) -> None:
        if self.sync:
            y = np.where(rows.column("y").to_numpy() == 1, 1.0, -1.0)
            wrong = np.where(y * self.margins(rows) <= 1, y, 0.0)
            row, feature, value = flat_lists(rows)
            eta = 1.0 / (self.alpha * (1000.0 + seen))
            step = np.bincount(feature, value * wrong[row], minlength=len(self.w))
            self.w = (1.0 - eta * self.alpha) * self.w + eta / n_train * step
            self.b += eta / n_train * wrong.sum()
            return
        w, b = np.zeros_like(self.w), 0.0
        pdf = rows.select(["shard", "y", "indices", "values"]).to_pandas()
        pdf["y"] = np.where(pdf["y"] == 1, 1.0, -1.0)
        for _, shard in pdf.groupby("shard"):
            own_w, own_b, _ = hinge_sgd_pass(shard, self.w, self.b, seen, self.alpha)
            w += own_w * len(shard)
            b += own_b * len(shard)
        self.w, self.b = w / len(pdf), b / len(pdf)

    def score(self, rows: pa.Table) -> float:
        return float(np.mean((self.margins(rows) > 0) == rows.column("y").to_numpy()))

    def copies(self, version_id: int, score: float | None) -> Iterator[pa.RecordBatch]:
        yield copy_row(version_id, score, np.array([self.b]), self.w)


@dataclass
class ClusterRow:
    """The size of a cluster and the example of it farthest from its centre."""

    size: int
    farthest: np.ndarray
    sq_distance: float


def move_to_farthest(centres: np.ndarray, starved: list[int], clusters: dict[int, ClusterRow]) -> list[int]:
    """Put ``starved`` centres on the examples farthest from theirs, at most one from
    each cluster; returns the centres moved."""
    far = sorted((c for c in clusters.values() if c.sq_distance > 0), key=lambda c: -c.sq_distance)
    moved = []
    for centre, cluster in zip(starved, far):
        if not any(np.array_equal(cluster.farthest, centres[i]) for i in moved):
            centres[centre] = cluster.farthest
            moved.append(centre)
    return moved


class CentresRun:
    """Mini-batch k-means over a run of batches."""

    def __init__(self, centres: np.ndarray, counts: np.ndarray, reseed: bool):
        self.centres, self.counts, self.reseed = centres, counts, reseed

    def nearest(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return nearest(rows.column("indices").combine_chunks(), rows.column("values").combine_chunks(), self.centres)

    def learn(self, rows: pa.Table, n_train: int, seen: int) -> None:
        k, width = self.centres.shape
        cluster, _ = self.nearest(rows)
        row, feature, value = flat_lists(rows)
        m = np.bincount(cluster, minlength=k)
        sums = np.bincount(cluster[row].astype(np.int64) * width + feature, value, minlength=k * width).reshape(k, width)
        met = m > 0
        self.centres = self.centres.copy()
        self.centres[met] = (self.counts[met, None] * self.centres[met] + sums[met]) / (self.counts + m)[met, None]
        self.counts = self.counts + m
        if self.reseed and (starved := np.flatnonzero(self.counts == 0).tolist()):
            self.counts[move_to_farthest(self.centres, starved, self.clusters(rows))] = 1

    def clusters(self, rows: pa.Table) -> dict[int, ClusterRow]:
        cluster, distance = self.nearest(rows)
        row, feature, value = flat_lists(rows)
        found = {}
        # The farthest example comes last, among equals that with the smallest id.
        for i in np.lexsort((-rows.column("record_id").to_numpy(), distance)):
            found[int(cluster[i])] = i
        sizes = np.bincount(cluster)
        for c, i in found.items():
            vector = np.zeros(self.centres.shape[1])
            vector[feature[row == i]] = value[row == i]
            found[c] = ClusterRow(int(sizes[c]), vector, float(distance[i]))
        return found

    def score(self, rows: pa.Table) -> float:
        return -float(self.nearest(rows)[1].sum())

    def copies(self, version_id: int, score: float | None) -> Iterator[pa.RecordBatch]:
        yield copy_row(version_id, score, self.counts.astype(np.float64), self.centres)


HELD_RIGHT = "held_right"  # its ``row`` counts the held-out rows that a copy predicts right


class AdamRun:
    """The perceptron over a run of batches. ``y`` is 1 for the second class."""

    def __init__(self, state: tuple, num_features: int, l2: float):
        *blocks, t = state  # shared with other tasks
        self.state, self.num_features, self.l2 = (*own_blocks(*blocks), t), num_features, l2

    def learn(self, rows: pa.Table, n_train: int, seen: int) -> None:
        pdf = rows.select(["shard", "y", "indices", "values"]).to_pandas()
        p, m, v, t = self.state
        if pdf["shard"].nunique() == 1:
            self.state = p, m, v, adam_steps(pdf, p, m, v, int(round(t)), self.l2)
            return
        done = [(len(shard) / len(pdf), adam_pass(shard, p, m, v, int(round(t)), self.num_features, self.l2))
                for _, shard in pdf.groupby("shard")]
        blocks = [{k: sum(share * state[i][k] for share, state in done) for k in PARAM_NAMES} for i in range(3)]
        self.state = (*blocks, sum(share * state[3] for share, state in done))

    def score(self, rows: pa.Table) -> float:
        found = mlp_probabilities(rows.select(["indices", "values"]).to_pandas(), self.state[0], self.num_features)
        return float(((found > 0.5) == rows.column("y").to_numpy()).sum())

    def copies(self, version_id: int, score: float | None) -> Iterator[pa.RecordBatch]:
        blocks = state_rows(*self.state)
        for name, row, values in [(HELD_RIGHT, int(score or 0), np.zeros(0)), *blocks.itertuples(index=False)]:
            yield pa.RecordBatch.from_arrays(
                [pa.array([version_id], pa.int64()), pa.array([name]), pa.array([row], pa.int32()),
                 pa.array([values.astype("<f8").tobytes()], pa.binary())],
                names=["version_id", "name", "row", "packed"])
