"""Incremental learners: apply runs of batches, save a version per batch, score.

Every learner exposes ``run_many(store, model_name, prev, rows, plan,
on_scores)``: it applies the batches of ``plan`` in order to the copy
``prev`` (None for a new model), saves one complete copy per batch, scores
each batch's held-out rows against the copy made by that batch, and hands
the scores to ``on_scores`` before the copies become visible. A crash in the
middle therefore leaves the store at the last visible copy, and a rerun of
the same batches rewrites the same metric rows. Table training and stream
training both call it, so they run the same mathematics.

* Naive Bayes is additive: a whole run is one pass of running sums.
* The linear SVM, the perceptron and k-means are sequential. Runs of small
  batches are applied one after another in one task, which also scores them;
  the copies it makes are saved from there, and only the last one comes back to
  the Spark driver, to start the next run. A large batch is a Spark job of its
  own, with as many tasks as the learner has shards.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions.vectors import sparse_dot
from mailsift.operators import naive_bayes as NB
from mailsift.operators import solvers
from mailsift.operators.models import SavedModel, centre_distances, load_saved, nearest_centre
from mailsift.operators.solvers import ClusterRow, move_to_farthest
from mailsift.session import local_rows, scratch_path
from mailsift.sources.store import new_version_id, new_version_ids

Plan = list[tuple[int, int, int, int]]  # (batch, n_train, n_holdout, version), in order
ScoreSink = Callable[[list[tuple[int, float | None]]], None]


def with_shards(df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Adds ``shard`` and ``order_key`` from seeded hashes of ``record_id``."""
    return df.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "record_id"), F.lit(n_shards))) \
        .withColumn("order_key", F.xxhash64(F.lit(seed), F.lit("order"), "record_id"))


def accuracy_of(scored: DataFrame) -> float | None:
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("k")).collect()[0]
    return None if row.n == 0 else row.k / row.n


ARROW_SETTING = threading.Lock()  # trainings side by side share the session's settings


def pandas_frame(spark: SparkSession, pdf: pd.DataFrame, schema: str) -> DataFrame:
    """A DataFrame from model-sized pandas data, sent to the JVM as Arrow."""
    key = "spark.sql.execution.arrow.pyspark.enabled"
    with ARROW_SETTING:
        old = spark.conf.get(key, "false")
        spark.conf.set(key, "true")
        try:
            return spark.createDataFrame(pdf, schema)
        finally:
            spark.conf.set(key, old)


def pandas_of(df: DataFrame) -> pd.DataFrame:
    """Model-sized Spark data as pandas, transferred as Arrow."""
    spark = df.sparkSession
    key = "spark.sql.execution.arrow.pyspark.enabled"
    with ARROW_SETTING:
        old = spark.conf.get(key, "false")
        spark.conf.set(key, "true")
        try:
            return df.toPandas()
        finally:
            spark.conf.set(key, old)


def run_shards(rows: DataFrame, shards: int, shard_pass, schema: str) -> DataFrame:
    """Run ``shard_pass`` over the rows of every shard, one task per shard.

    ``shard_pass`` maps an iterator of pandas rows, in visiting order, to an
    iterator of results. Rows are sorted by Spark and stream through the task,
    so its memory doesn't grow with the shard.
    """
    return rows.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions(
        "order_key", "record_id").mapInPandas(shard_pass, schema)


def check_two(classes: list[str]) -> list[str]:
    """The classes of a learner that tells the second class from the first."""
    if len(classes) != 2:
        raise ValueError(f"this learner tells two classes apart, not {len(classes)}; OneVsRestLearner takes any number")
    return classes


def single_batch(train: DataFrame, batch: int) -> DataFrame:
    return train.withColumn("batch", F.lit(batch).cast("bigint")).withColumn("is_holdout", F.lit(False))


class Learner:
    kind: str = ""
    metric: str = "accuracy"
    num_features: int = 4096
    empty_score: float | None = None  # the metric of a batch with no held-out rows

    def run_many(self, store, model_name: str, prev: Row | None, rows: DataFrame, plan: Plan,
                 on_scores: ScoreSink | None = None) -> tuple[list[Row], dict[int, float | None]]:
        raise NotImplementedError

    def step(self, store, model_name: str, prev: Row | None, train: DataFrame, n_train: int, version: int,
             last_batch_id: int) -> Row:
        """Apply one batch of training rows and save the next copy."""
        saved, _ = self.run_many(store, model_name, prev, single_batch(train, last_batch_id),
                                 [(last_batch_id, n_train, 0, version)])
        return saved[-1]

    def version_row(self, model_name: str, version_id: int, version: int, rows_seen: int, batch: int,
                    classes: list[str] | None, alpha: float | None, intercept: float | None) -> dict:
        return dict(version_id=version_id, model_name=model_name, kind=self.kind, version=int(version),
                    classes=classes, num_features=self.num_features, alpha=alpha, intercept=intercept,
                    rows_seen=int(rows_seen), last_batch_id=int(batch))


# --- Naive Bayes ---------------------------------------------------------------

class NaiveBayesLearner(Learner):
    kind = "naive_bayes"
    chunk = 256  # batches per pass; a pass writes and sends around chunk x classes x features parameters

    def __init__(self, classes=("0", "1"), alpha: float = 1.0, num_features: int = 4096):
        self.classes = list(classes)
        self.alpha = alpha
        self.num_features = num_features

    def evaluate(self, store, model_name, version, holdout) -> float | None:
        model = load_saved(store, model_name, version)
        scored = model.attach(holdout).select(
            "label", model.predict(F.col("_model"), F.col("indices"), F.col("values")).alias("prediction"))
        return accuracy_of(scored)

    def run_many(self, store, model_name, prev, rows, plan, on_scores=None):
        """The copy after each batch is the previous copy plus running sums,
        so a run of batches is computed in one pass (see
        ``naive_bayes.run_state``); long runs go in chunks, each committed
        before the next starts."""
        saved, scores = [], {}
        for start in range(0, len(plan), self.chunk):
            part = plan[start:start + self.chunk]
            keys = [b for b, _, _, _ in part]
            chunk_rows = rows.filter(F.col("batch").between(min(keys), max(keys)))
            rows_saved, part_scores = self._run_chunk(store, model_name, prev, chunk_rows, part, on_scores)
            saved += rows_saved
            scores.update(part_scores)
            prev = rows_saved[-1]
        return saved, scores

    def _run_chunk(self, store, model_name, prev, rows, plan, on_scores):
        spark = rows.sparkSession
        ids = new_version_ids(len(plan))
        plan_df = local_rows(spark, [(b, seq, vid) for seq, ((b, _, _, _), vid) in enumerate(zip(plan, ids))],
                             "batch bigint, seq int, version_id bigint")
        base_terms = store.version_terms(prev.version_id) if prev is not None else None
        base_counts = store.version_classes(prev.version_id) if prev is not None else None
        state = NB.run_state(rows, plan_df, base_terms, base_counts, self.classes, self.num_features).cache()
        try:
            store.write_parameters(
                terms=state.filter((F.col("feature") >= 0) & (F.col("value") != 0)).select(
                    "version_id", "label", "feature", "value"),
                class_rows=state.filter(F.col("feature") == NB.DOC_COUNT).select(
                    "version_id", "label", F.col("value").cast("bigint").alias("n_rows")))
            scored = {r.batch: r.accuracy for r in
                      NB.score_holdouts(rows, state, self.classes, self.num_features, self.alpha).collect()}
        finally:
            state.unpersist()
        scores = {b: scored.get(b) for b, _, _, _ in plan}
        if on_scores is not None:
            on_scores([(b, scores[b]) for b, _, _, _ in plan])
        seen = int(prev.rows_seen) if prev is not None else 0
        versions = []
        for (batch, n_train, _, version), vid in zip(plan, ids):
            seen += int(n_train)
            versions.append(self.version_row(model_name, vid, version, seen, batch, self.classes, self.alpha, None))
        return store.commit_versions(versions), scores


# --- Sequential learners -----------------------------------------------------------

RUN_ROWS = 200_000  # rows that one task passes over in a run of small batches


def runs_of(plan: Plan, n_batches: int) -> list[Plan]:
    """``plan`` cut into runs of at most ``n_batches`` ascending batches and
    ``RUN_ROWS`` rows; a larger batch is a run of its own."""
    runs, size = [], 0
    for item in plan:
        n = item[1] + item[2]
        if not runs or len(runs[-1]) == n_batches or size + n > RUN_ROWS or item[0] < runs[-1][-1][0]:
            runs.append([])
            size = 0
        runs[-1].append(item)
        size += n
    return runs


class SequentialLearner(Learner):
    """Learners whose batches must be applied one after another.

    Subclasses provide ``load_state`` (a saved copy), ``initial_state``,
    ``advance`` (one Spark job per batch), ``parameters`` (the tables to save
    for a chunk of states) and ``score_many`` (one Spark job per chunk). Those with
    a ``run_length`` also provide ``follower``, the class of the model that a task takes
    through a run of batches with what it starts from, and ``saved_run`` or ``save_run``.

    ``shards`` is the number of tasks that pass over a batch, each over its own
    rows; their results are averaged by row count. One shard is the plain
    sequential pass, right for small batches. The number never follows from the
    data, so a batch of any size is learned in the same way.
    """

    chunk = 32  # batches whose model states are held at once on the Spark driver
    run_length = 0  # small batches that one task applies; 0 if each needs a job

    def __init__(self, shards: int = 1):
        self.shards = shards
        self._cache: tuple[int, object] | None = None

    def state_of(self, store, prev: Row | None):
        if prev is None:
            return None
        if self._cache is not None and self._cache[0] == prev.version_id:
            return self._cache[1]
        return self.load_state(store, prev)

    def run_many(self, store, model_name, prev, rows, plan, on_scores=None):
        if not self.run_length:
            return self._run_alone(store, model_name, prev, rows, plan, on_scores)
        saved, scores, left = [], {}, list(plan)
        while left:
            run = runs_of(left[:self.run_length], self.run_length)[0]
            if not self.ready(self.state_of(store, prev)):
                run = run[:1]
            apply = self._run_together if len(run) > 1 else self._run_alone
            copies, found = apply(store, model_name, prev, rows, run, on_scores)
            saved += copies
            scores.update(found)
            prev, left = saved[-1], left[len(run):]
        return saved, scores

    def ready(self, state) -> bool:
        """Whether ``follower`` can go on from ``state`` (None for a new model)."""
        return True

    def in_order(self, rows: DataFrame, plan: Plan) -> DataFrame:
        """The rows of a run in one partition, as ``solvers.apply_in_order`` reads them."""
        names = F.array(*[F.lit(c) for c in self.saved_classes() or ()]).cast("array<string>")
        y = (F.array_position(names, F.col("label")) - 1).cast("int") if self.saved_classes() else F.lit(0)
        own = rows.filter(F.col("batch").between(plan[0][0], plan[-1][0])).withColumn("y", y)
        known = F.col("y") >= 0  # others can't be learned, but are held against the model
        own = with_shards(own.filter(known | (F.col("is_holdout") & F.col("y").isNotNull())), self.shards, self.seed)
        return own.select("batch", "is_holdout", "shard", "order_key", "record_id", "y", "indices", "values").repartition(
            1).sortWithinPartitions("batch", "is_holdout", "shard", "order_key", "record_id")

    def followed(self, state, rows: DataFrame, plan: Plan, ids: list[int], seen: int, every: bool = True) -> DataFrame:
        """The model after each batch of ``plan`` (with ``every`` false, after the last
        one), as the ``follower`` of this learner writes it."""
        steps = []
        for (batch, n_train, _, _), version_id in zip(plan, ids):
            steps.append((batch, n_train, seen, version_id))
            seen += n_train
        follower, start = self.follower(state)
        shared, apply = rows.sparkSession.sparkContext.broadcast(start), solvers.apply_in_order

        def run(parts):
            return apply(parts, follower(*shared.value), steps, every)

        return self.in_order(rows, plan).mapInArrow(run, self.copies_schema)

    def _run_together(self, store, model_name, prev, rows, plan, on_scores):
        state = self.state_of(store, prev)
        first_seen = seen = int(prev.rows_seen) if prev is not None else 0
        ids = new_version_ids(len(plan))
        state = state if state is not None else self.initial_state(None, 0)
        last, found = self.save_run(store, self.followed(state, rows, plan, ids, first_seen), plan, ids)
        results, versions = [], []
        for (batch, n_train, n_holdout, version), version_id in zip(plan, ids):
            score, intercept = found[version_id]
            seen += int(n_train)
            results.append((batch, score if n_holdout else self.empty_score))
            versions.append(self.version_row(model_name, version_id, version, seen, batch, self.saved_classes(),
                                             self.saved_alpha(), intercept))
        if on_scores is not None:
            on_scores(results)
        saved = store.commit_versions(versions)
        self._cache = (saved[-1].version_id, last)
        return saved, dict(results)

    def save_run(self, store, copies: DataFrame, plan: Plan, ids: list[int]):
        """Write the copies of a run to the store. Returns the state of the last one,
        and ``score, intercept`` by version id."""
        path = scratch_path(copies.sparkSession, "copies")
        # Several files, so that several tasks write the parameters.
        copies.write.option("maxRecordsPerFile", max(1, len(plan) // 16)).parquet(path)
        copies = copies.sparkSession.read.schema(self.copies_schema).parquet(path)
        store.write_parameters(**self.saved_run(copies))
        last = copies.filter(F.col("version_id") == F.lit(ids[-1]).cast("bigint")).first()
        found = {r.version_id: (r.score, r.intercept) for r in copies.select(
            "version_id", "score", F.get("small", F.lit(0)).alias("intercept")).collect()}
        return self.state_from(np.array(last.small), np.array(last.large)), found

    def _run_alone(self, store, model_name, prev, rows, plan, on_scores):
        spark = rows.sparkSession
        state = self.state_of(store, prev)
        seen = int(prev.rows_seen) if prev is not None else 0
        saved: list[Row] = []
        scores: dict[int, float | None] = {}
        for start in range(0, len(plan), self.chunk):
            done = []
            for batch, n_train, n_holdout, version in plan[start:start + self.chunk]:
                train = rows.filter((F.col("batch") == F.lit(batch).cast("bigint")) & ~F.col("is_holdout"))
                if state is None:
                    state = self.initial_state(train, n_train)
                if n_train > 0:
                    state = self.advance(state, train, n_train, seen)
                seen += int(n_train)
                done.append((batch, n_holdout, version, new_version_id(), state, seen))
            store.write_parameters(**self.parameters(spark, [(vid, st) for _, _, _, vid, st, _ in done]))
            held_batches = [(b, st) for b, h, _, _, st, _ in done if h > 0]
            chunk_scores = {}
            if held_batches:
                keys = [b for b, _ in held_batches]
                held = rows.filter(F.col("batch").isin(*keys) & F.col("is_holdout"))
                chunk_scores = self.score_many(spark, held_batches, held)
            results = [(b, chunk_scores.get(b, self.empty_score)) for b, _, _, _, _, _ in done]
            scores.update(results)
            if on_scores is not None:
                on_scores(results)
            saved += store.commit_versions([
                self.version_row(model_name, vid, version, s, b, self.saved_classes(), self.saved_alpha(),
                                 self.intercept_of(st)) for b, _, version, vid, st, s in done])
            self._cache = (saved[-1].version_id, state)
        return saved, scores

    def evaluate(self, store, model_name, version, holdout) -> float | None:
        state = self.state_of(store, version)
        return self.score_many(holdout.sparkSession, [(0, state)],
                               holdout.withColumn("batch", F.lit(0).cast("bigint"))).get(0, self.empty_score)

    copies_schema = "version_id bigint, score double, small array<double>, large array<double>"

    def saved_classes(self):
        return None

    def saved_alpha(self):
        return None

    def intercept_of(self, state):
        return None


# --- k-means -------------------------------------------------------------------

def assign(feats: DataFrame, model: SavedModel, keep: tuple[str, ...]) -> DataFrame:
    m = F.col("_model")
    nearest = nearest_centre(m, centre_distances(m, F.col("indices"), F.col("values")))
    return model.attach(feats).select(*keep, "indices", "values", nearest.alias("a")).select(
        *keep, "indices", "values", F.col("a.cluster").alias("cluster"), F.col("a.sq_distance").alias("sq_distance"))


def assign_to(feats: DataFrame, centres: np.ndarray, keep: tuple[str, ...]) -> DataFrame:
    """``assign`` for centres that the Spark driver holds, in Arrow batches."""
    shared, nearest = feats.sparkSession.sparkContext.broadcast(centres), solvers.nearest

    @F.arrow_udf("struct<cluster:int,sq_distance:double>")
    def found(indices: pa.Array, values: pa.Array) -> pa.Array:
        cluster, distance = nearest(indices, values, shared.value)
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(distance)], names=["cluster", "sq_distance"])

    return feats.select(*keep, "indices", "values", found("indices", "values").alias("a")).select(
        *keep, "indices", "values", F.col("a.cluster").alias("cluster"), F.col("a.sq_distance").alias("sq_distance"))


def cluster_sums(assigned: DataFrame) -> DataFrame:
    """``cluster, feature, total`` with feature -1 the number of rows."""
    return assigned.select("cluster", F.inline_outer(NB.with_count_entry(F.col("indices"), F.col("values")))).groupBy(
        "cluster", "feature").agg(F.sum("value").alias("total"))


def moved_centres(old_centres: DataFrame, old_counts: DataFrame, sums: DataFrame) -> DataFrame:
    """Each centre moved to the running mean ``(n c + s) / (n + m)`` of the
    points it has absorbed; a centre with no new points stays.

    Inputs: old centres ``cluster, feature, value``, old counts ``cluster,
    n``, batch sums ``cluster, feature, total`` from ``cluster_sums``
    (feature -1 the points assigned). Returns ``cluster, feature, value,
    n_seen`` for non-zero coordinates. The batch sums are read once; ``m``
    comes from a window over each cluster's sums (at most num_features + 1
    rows).
    """
    m = F.max(F.when(F.col("feature") == -1, F.col("total"))).over(Window.partitionBy("cluster"))
    batch = sums.withColumn("m", m).filter(F.col("feature") >= 0).select(
        "cluster", "feature", F.col("total").alias("s"), "m")
    old = old_centres.join(F.broadcast(old_counts), "cluster", "left")
    coords = old.join(batch, ["cluster", "feature"], "full")
    # A cluster's n and m reach every coordinate row of that cluster.
    in_cluster = Window.partitionBy("cluster")
    n = F.coalesce(F.max("n").over(in_cluster), F.lit(0))
    mm = F.coalesce(F.max("m").over(in_cluster), F.lit(0.0))
    c, sv = F.coalesce("value", F.lit(0.0)), F.coalesce("s", F.lit(0.0))
    value = F.when(mm == 0, c).otherwise((n * c + sv) / (n + mm))
    return coords.select("cluster", "feature", value.alias("value"), (n + mm).cast("bigint").alias("n_seen")).filter(
        F.col("value") != 0)


@dataclass
class CentreState:
    centres: np.ndarray  # clusters x features
    counts: np.ndarray   # points absorbed per cluster


CENTRES_TYPE = "array<struct<cluster:int,centre:array<double>,sq_norm:double>>"


def _centre_structs(centres: np.ndarray) -> list[dict]:
    return [{"cluster": i, "centre": c, "sq_norm": float(c @ c)} for i, c in enumerate(centres)]


def seed_centres(feats: DataFrame, k: int, seed: int, num_features: int,
                 existing: np.ndarray | None = None) -> np.ndarray:
    """k-means++ seeding over the rows of ``feats``: each draw has probability
    proportional to the squared distance to the nearest centre drawn so far
    (the first is uniform). Draws continue after ``existing`` centres, and
    stop early when no row lies away from the centres.

    Each draw is one aggregation, the row minimising ``-ln(u) / d^2`` with
    ``u`` a seeded uniform of the row id (an exponential race), so only the
    drawn row reaches the Spark driver.
    """
    picked: list[np.ndarray] = list(existing) if existing is not None else []
    for step in range(len(picked), k):
        h = F.xxhash64(F.lit(seed), F.lit(step), F.col("record_id"))
        u = (F.shiftrightunsigned(h, 11).cast("double") + F.lit(1.0)) / F.lit(float(1 << 53))
        if not picked:
            scored, key = feats, u
        else:
            scored = assign_to(feats, np.vstack(picked), ("record_id",))
            key = F.when(F.col("sq_distance") > 0, -F.ln(u) / F.col("sq_distance"))
        best = scored.select("record_id", "indices", "values", key.alias("key")).filter(F.col("key").isNotNull()).agg(
            F.min_by(F.struct("indices", "values"), F.struct("key", "record_id")).alias("b")).collect()[0].b
        if best is None:
            break
        c = np.zeros(num_features)
        c[np.asarray(best.indices, dtype=np.int64)] = best["values"]
        picked.append(c)
    return np.vstack(picked) if picked else np.zeros((0, num_features))


def clusters_of(feats: DataFrame, centres: np.ndarray) -> dict[int, ClusterRow]:
    """The clusters that examples (``record_id, indices, values``) form around
    ``centres``; clusters without examples are missing. One aggregation."""
    order = F.struct("sq_distance", -F.col("record_id"))
    rows = assign_to(feats, centres, ("record_id",)).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("indices", "values", "sq_distance"), order).alias("far")).collect()
    found = {}
    for r in rows:
        vector = np.zeros(centres.shape[1])
        vector[np.asarray(r.far.indices, dtype=np.int64)] = r.far["values"]
        found[r.cluster] = ClusterRow(r.n, vector, r.far.sq_distance)
    return found


def fill_empty_clusters(feats: DataFrame, centres: np.ndarray) -> np.ndarray:
    """``centres`` with those that no example is nearest to moved until every cluster
    has examples, or every different example has a centre.

    A moved centre sits on an example and keeps it, so this ends after as many
    rounds as there are centres at most.
    """
    centres = centres.copy()
    while True:
        clusters = clusters_of(feats, centres)
        starved = [i for i in range(len(centres)) if i not in clusters]
        if not starved or not move_to_farthest(centres, starved, clusters):
            return centres


class KMeansLearner(SequentialLearner):
    """Mini-batch k-means. With ``reseed``, a centre that has absorbed nothing after a
    batch moves to the batch's example farthest from its centre; without, it stays."""

    kind = "kmeans"
    metric = "neg_inertia"
    empty_score = 0.0
    run_length = 256

    def __init__(self, k: int = 2, seed: int = 0, num_features: int = 4096, reseed: bool = False):
        super().__init__()
        self.k = k
        self.reseed = reseed
        self.seed = seed
        self.num_features = num_features

    def ready(self, state: CentreState | None) -> bool:
        return state is not None and len(state.centres) >= self.k

    def follower(self, state: CentreState) -> tuple[type, tuple]:
        return solvers.CentresRun, (state.centres, state.counts, self.reseed)

    def state_from(self, small: np.ndarray, large: np.ndarray) -> CentreState:
        return CentreState(large.reshape(len(small), -1), small.astype(np.int64))

    def saved_run(self, copies: DataFrame) -> dict:
        place = F.col("place")
        entries = copies.select("version_id", F.posexplode("large").alias("place", "value")).filter(F.col("value") != 0)
        return dict(
            terms=entries.select("version_id", F.floor(place / self.num_features).cast("string").alias("label"),
                                 (place % self.num_features).alias("feature"), "value"),
            class_rows=copies.select("version_id", F.posexplode("small").alias("label", "n_rows")))

    def load_state(self, store, prev: Row) -> CentreState:
        counts = {int(r.label): int(r.n_rows) for r in store.version_classes(prev.version_id).collect()}
        terms = store.version_terms(prev.version_id).select("label", "feature", "value").collect()
        k = max([*counts.keys(), *(int(r.label) for r in terms)], default=-1) + 1
        centres = np.zeros((k, self.num_features))
        for r in terms:
            centres[int(r.label), r.feature] = r.value
        return CentreState(centres, np.array([counts.get(i, 0) for i in range(k)], dtype=np.int64))

    def initial_state(self, train: DataFrame, n_train: int) -> CentreState:
        return CentreState(np.zeros((0, self.num_features)), np.zeros(0, dtype=np.int64))

    def advance(self, state: CentreState, train: DataFrame, n_train: int, seen: int) -> CentreState:
        """Seed missing centres from this batch (k-means++), then move every
        centre to the running mean of the points assigned to it."""
        if len(state.centres) < self.k:
            centres = seed_centres(train.select("record_id", "indices", "values"), self.k, self.seed,
                                   self.num_features, state.centres)
            counts = np.concatenate([state.counts, np.zeros(len(centres) - len(state.counts), dtype=np.int64)])
            state = CentreState(centres, counts)
            if len(state.centres) == 0:
                return state
        sums = cluster_sums(assign_to(train, state.centres, ())).collect()
        s = np.zeros_like(state.centres)
        m = np.zeros(len(state.centres))
        for r in sums:
            if r.feature < 0:
                m[r.cluster] = r.total
            else:
                s[r.cluster, r.feature] = r.total
        n = state.counts.astype(float)
        moved = np.where((m > 0)[:, None], (n[:, None] * state.centres + s) / np.maximum(n + m, 1.0)[:, None],
                         state.centres)
        counts = state.counts + m.astype(np.int64)
        if self.reseed and (starved := np.flatnonzero(counts == 0).tolist()):
            counts[move_to_farthest(moved, starved, clusters_of(train, moved))] = 1
        return CentreState(moved, counts)

    def parameters(self, spark, items) -> dict:
        terms, counts = [], []
        for vid, st in items:
            ks, js = np.nonzero(st.centres)
            terms.append(pd.DataFrame({"version_id": vid, "label": ks.astype(str), "feature": js.astype(np.int32),
                                       "value": st.centres[ks, js]}))
            counts.append(pd.DataFrame({"version_id": vid, "label": np.arange(len(st.counts)).astype(str),
                                        "n_rows": st.counts}))
        return dict(
            terms=pandas_frame(spark, pd.concat(terms), "version_id bigint, label string, feature int, value double"),
            class_rows=pandas_frame(spark, pd.concat(counts), "version_id bigint, label string, n_rows bigint"))

    def score_many(self, spark, items, held: DataFrame) -> dict:
        items = [(b, st) for b, st in items if len(st.centres)]
        if not items:
            return {}
        pdf = pd.DataFrame({"batch": [b for b, _ in items],
                            "model": [{"centres": _centre_structs(st.centres)} for _, st in items]})
        models = pandas_frame(spark, pdf, f"batch bigint, model struct<centres:{CENTRES_TYPE}>")
        m = F.col("model")
        dist = nearest_centre(m, centre_distances(m, F.col("indices"), F.col("values")))["sq_distance"]
        # One model per batch of the chunk: chunk x clusters x features values.
        scored = held.join(F.broadcast(models), "batch").select("batch", dist.alias("d"))
        return {r.batch: -float(r.s or 0.0) for r in scored.groupBy("batch").agg(F.sum("d").alias("s")).collect()}


# --- Linear SVM ------------------------------------------------------------------

@dataclass
class LinearState:
    w: np.ndarray
    b: float


class LinearSVMLearner(SequentialLearner):
    """Hinge-loss SGD, one seeded pass per batch (``mode="local"``), or the
    synchronous mini-batch step (``mode="sync"``)."""

    kind = "linear_svm"
    run_length = 256

    def __init__(self, classes=("0", "1"), alpha: float = 1e-4, seed: int = 0, mode: str = "local",
                 num_features: int = 4096, shards: int = 1):
        super().__init__(shards)
        self.classes = check_two(list(classes))
        self.alpha = alpha
        self.seed = seed
        self.mode = mode
        self.num_features = num_features

    def saved_classes(self):
        return self.classes

    def saved_alpha(self):
        return self.alpha

    def intercept_of(self, state: LinearState) -> float:
        return float(state.b)

    def follower(self, state: LinearState) -> tuple[type, tuple]:
        return solvers.HingeRun, (state.w, state.b, self.alpha, self.mode == "sync")

    def state_from(self, small: np.ndarray, large: np.ndarray) -> LinearState:
        return LinearState(large, float(small[0]))

    def saved_run(self, copies: DataFrame) -> dict:
        return dict(terms=copies.select("version_id", F.lit(self.classes[-1]).alias("label"), F.posexplode("large").alias(
            "feature", "value")).filter(F.col("value") != 0))

    def load_state(self, store, prev: Row) -> LinearState:
        w = np.zeros(self.num_features)
        for r in store.version_terms(prev.version_id).select("feature", "value").collect():
            w[r.feature] = r.value
        return LinearState(w, float(prev.intercept or 0.0))

    def initial_state(self, train=None, n_train=0) -> LinearState:
        return LinearState(np.zeros(self.num_features), 0.0)

    def labelled(self, train: DataFrame) -> DataFrame:
        y = F.when(F.col("label") == self.classes[1], F.lit(1.0)).otherwise(F.lit(-1.0))
        return train.filter(F.col("label").isin(*self.classes)).select("record_id", y.alias("y"), "indices", "values")

    def advance(self, state: LinearState, train: DataFrame, n_train: int, seen: int) -> LinearState:
        if self.mode == "local":
            return self.local_pass(state, train, seen)
        return self.sync_step(state, train, n_train, seen)

    def train(self, rows: DataFrame, plan: Iterable[tuple[int, int, int, int]]) -> LinearState:
        """The weights after all batches of ``plan``, from zero and without saving copies."""
        state, seen = self.initial_state(), 0
        for part in itertools.batched(plan, self.run_length):
            for run in runs_of(list(part), self.run_length):
                if len(run) == 1:
                    train = rows.filter((F.col("batch") == F.lit(run[0][0]).cast("bigint")) & ~F.col("is_holdout"))
                    state = self.advance(state, train, run[0][1], seen)
                else:
                    last = self.followed(state, rows, run, list(range(len(run))), seen, every=False).first()
                    state = self.state_from(np.array(last.small), np.array(last.large))
                seen += sum(n_train for _, n_train, _, _ in run)
        return state

    def local_pass(self, state: LinearState, train: DataFrame, t0: int) -> LinearState:
        sc = train.sparkSession.sparkContext
        shared = sc.broadcast((state.w, state.b))
        alpha, shard_pass = self.alpha, solvers.hinge_shard

        def run(batches):
            return shard_pass(batches, *shared.value, t0, alpha)

        rows = with_shards(self.labelled(train), self.shards, self.seed)
        passes = run_shards(rows, self.shards, run, "feature int, value double")
        sums = passes.groupBy("feature").agg(F.sum("value").alias("value")).collect()
        shared.unpersist()
        got = {r.feature: r.value for r in sums}
        n = got.pop(-2, 0.0)
        if n == 0:
            return state
        w = np.zeros(self.num_features)
        b = got.pop(-1, 0.0) / n
        for f, v in got.items():
            w[f] = v / n
        return LinearState(w, b)

    def sync_step(self, state: LinearState, train: DataFrame, n_train: int, t0: int) -> LinearState:
        """w <- (1 - eta a) w + eta/m sum_V y x;  b <- b + eta/m sum_V y, with V
        the rows whose margin y (w.x + b) is at most 1 under the current model."""
        if n_train == 0:
            return state
        spark = train.sparkSession
        frame = pandas_frame(spark, pd.DataFrame({"weights": [state.w], "intercept": [float(state.b)]}),
                             "weights array<double>, intercept double")
        model = frame.select(F.struct("weights", "intercept").alias("m")).select("m").scalar()
        rows = self.labelled(train).withColumn("_m", model)
        margin = F.col("y") * (F.col("_m.intercept") + sparse_dot(F.col("indices"), F.col("values"), F.col("_m.weights")))
        violators = rows.filter(margin <= 1)
        entries = F.concat(
            F.array(F.struct(F.lit(-1).alias("feature"), F.col("y").alias("value"))),
            F.zip_with("indices", "values", lambda i, v: F.struct(i.alias("feature"), (v * F.col("y")).alias("value"))),
        )
        sums = {r.feature: r.value for r in violators.select(F.inline_outer(entries)).groupBy("feature").agg(
            F.sum("value").alias("value")).collect()}
        eta = 1.0 / (self.alpha * (1000.0 + t0))
        w = (1.0 - eta * self.alpha) * state.w
        b = state.b + eta / n_train * sums.pop(-1, 0.0)
        for f, v in sums.items():
            w[f] += eta / n_train * v
        return LinearState(w, b)

    def parameters(self, spark, items) -> dict:
        parts = []
        for vid, st in items:
            nz = np.nonzero(st.w)[0]
            parts.append(pd.DataFrame({"version_id": vid, "label": self.classes[-1], "feature": nz.astype(np.int32),
                                       "value": st.w[nz]}))
        return dict(terms=pandas_frame(spark, pd.concat(parts),
                                       "version_id bigint, label string, feature int, value double"))

    def score_many(self, spark, items, held: DataFrame) -> dict:
        pdf = pd.DataFrame({"batch": [b for b, _ in items], "weights": [st.w for _, st in items],
                            "intercept": [float(st.b) for _, st in items]})
        models = pandas_frame(spark, pdf, "batch bigint, weights array<double>, intercept double")
        margin = F.col("intercept") + sparse_dot(F.col("indices"), F.col("values"), F.col("weights"))
        pred = F.when(margin > 0, F.lit(self.classes[1])).otherwise(F.lit(self.classes[0]))
        # One weight vector per batch of the chunk: chunk x features values.
        scored = held.join(F.broadcast(models), "batch").select("batch", (pred == F.col("label")).alias("ok"))
        return {r.batch: r.acc for r in scored.groupBy("batch").agg(
            F.avg(F.col("ok").cast("double")).alias("acc")).collect()}

    def weights_frame(self, spark, state: LinearState) -> DataFrame:
        nz = np.nonzero(state.w)[0]
        rows = [(int(f), float(state.w[f])) for f in nz] + [(-1, float(state.b))]
        return local_rows(spark, rows, "feature int, weight double")


# --- Perceptron --------------------------------------------------------------------

@dataclass
class MLPState:
    params: dict
    m: dict
    v: dict
    t: float = 0.0


class MLPLearner(SequentialLearner):
    """4096 inputs, 100 ReLU units, one logistic output; log loss with L2,
    Adam whose moments carry across batches; one pass per batch."""

    kind = "perceptron"
    chunk = 4  # about 10 MB of parameters and moments per state
    run_length = 256
    copies_schema = "version_id bigint, name string, row int, packed binary"

    def __init__(self, classes=("0", "1"), hidden: int = 100, l2: float = 1e-4, seed: int = 1,
                 num_features: int = 4096, shards: int = 1):
        super().__init__(shards)
        self.classes = check_two(list(classes))
        self.hidden = hidden
        self.l2 = l2
        self.seed = seed
        self.num_features = num_features

    def saved_classes(self):
        return self.classes

    def saved_alpha(self):
        return self.l2

    def initial(self) -> MLPState:
        p = solvers.glorot_init(self.num_features, self.hidden, self.seed)
        return MLPState(p, {k: np.zeros_like(a) for k, a in p.items()}, {k: np.zeros_like(a) for k, a in p.items()}, 0.0)

    def initial_state(self, train=None, n_train=0) -> MLPState:
        return self.initial()

    def follower(self, state: MLPState) -> tuple[type, tuple]:
        return solvers.AdamRun, ((state.params, state.m, state.v, state.t), self.num_features, self.l2)

    def save_run(self, store, copies: DataFrame, plan: Plan, ids: list[int]):
        """Copies are large, so they go straight to the store, and the numbers of right
        predictions with them."""
        store.write_parameters(arrays=copies)
        right = store.arrays().filter(F.col("version_id").between(ids[0], ids[-1]) & (F.col("name") == solvers.HELD_RIGHT))
        found = {r.version_id: r.row for r in right.select("version_id", "row").collect()}
        last = self.load_state(store, Row(version_id=ids[-1]))
        return last, {vid: (found[vid] / n_holdout if n_holdout else None, None) for (_, _, n_holdout, _), vid in zip(plan, ids)}

    def load_state(self, store, prev: Row) -> MLPState:
        return MLPState(*solvers.state_from_rows(pandas_of(store.version_arrays(prev.version_id).select("name", "row", "values"))))

    def labelled(self, df: DataFrame) -> DataFrame:
        y = F.when(F.col("label") == self.classes[1], F.lit(1.0)).otherwise(F.lit(0.0))
        return df.filter(F.col("label").isin(*self.classes)).select("record_id", y.alias("y"), "indices", "values")

    def advance(self, state: MLPState, train: DataFrame, n_train: int, seen: int) -> MLPState:
        sc = train.sparkSession.sparkContext
        shared = sc.broadcast((state.params, state.m, state.v, state.t))
        nf, l2, shard_pass = self.num_features, self.l2, solvers.adam_shard

        def run(batches):
            return shard_pass(batches, shared.value, nf, l2)

        rows = with_shards(self.labelled(train), self.shards, self.seed)
        passes = run_shards(rows, self.shards, run, "name string, row int, values array<double>, n double")
        # Vector means are summed up within each task before they are shuffled.
        mean = vector_to_array(Summarizer.mean(array_to_vector("values"), F.col("n")))
        pdf = pandas_of(passes.groupBy("name", "row").agg(mean.alias("values")))
        shared.unpersist()
        return MLPState(*solvers.state_from_rows(pdf)) if len(pdf) else state

    def parameters(self, spark, items) -> dict:
        parts = []
        for vid, st in items:
            pdf = solvers.state_rows(st.params, st.m, st.v, st.t)
            pdf.insert(0, "version_id", vid)
            parts.append(pdf)
        return dict(arrays=pandas_frame(spark, pd.concat(parts),
                                        "version_id bigint, name string, row int, values array<double>"))

    def probabilities(self, spark, state: MLPState, feats: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``keep..., probability`` of the second class, in Arrow batches."""
        return self._probabilities(spark, {None: state.params}, feats, keep, None)

    def _probabilities(self, spark, params_by_key: dict, feats: DataFrame, keep: tuple[str, ...],
                       key: str | None) -> DataFrame:
        shared = spark.sparkContext.broadcast(params_by_key)
        nf, forward = self.num_features, solvers.mlp_probabilities
        cols = list(keep)

        def run(batches):
            for pdf in batches:
                out = pdf[cols].copy()
                prob = np.zeros(len(pdf))
                if key is None:
                    groups = [(None, np.arange(len(pdf)))]
                else:
                    groups = [(k, np.flatnonzero(pdf[key].to_numpy() == k)) for k in pdf[key].unique()]
                for k, pos in groups:
                    if len(pos):
                        prob[pos] = forward(pdf.iloc[pos], shared.value[k], nf)
                out["probability"] = prob
                yield out

        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feats.select(*keep).schema.fields)
        extra = [key] if key is not None and key not in keep else []
        return feats.select(*keep, *extra, "indices", "values").mapInPandas(run, f"{schema}, probability double")

    def predict(self, spark, state: MLPState, feats: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        probs = self.probabilities(spark, state, feats, keep)
        return probs.withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(self.classes[1])).otherwise(
            F.lit(self.classes[0])))

    def score_many(self, spark, items, held: DataFrame) -> dict:
        # One parameter set per batch of the chunk (chunk x 410k values), broadcast once.
        params = {int(b): st.params for b, st in items}
        probs = self._probabilities(spark, params, held.select("batch", "label", "indices", "values"),
                                    ("batch", "label"), "batch")
        pred = F.when(F.col("probability") > 0.5, F.lit(self.classes[1])).otherwise(F.lit(self.classes[0]))
        got = probs.groupBy("batch").agg(F.avg((pred == F.col("label")).cast("double")).alias("acc")).collect()
        return {r.batch: r.acc for r in got}
