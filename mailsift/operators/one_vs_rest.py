"""A linear SVM for any number of classes, each told from all others.

All classes learn in the same pass: a shard keeps one column of weights per class
and updates those columns whose margin an example violates. Loss, penalty and rate
are those of the two-class learner. Saved copies keep the weights by class in
``model_terms`` and the intercepts in ``model_arrays``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mailsift.operators import solvers
from mailsift.operators.learners import SequentialLearner, pandas_frame, pandas_of, run_shards, with_shards
from mailsift.operators.models import ONE_VS_REST, argmax_label, check_size, one_vs_rest_margins


@dataclass
class ClassWeights:
    w: np.ndarray  # features x classes
    b: np.ndarray  # one intercept per class


class OneVsRestLearner(SequentialLearner):
    """Hinge-loss SGD for ``classes`` in ascending order; ties go to the first.

    ``passes`` is how often an update goes over its rows. Rows of other classes are
    left out.
    """

    kind = ONE_VS_REST
    chunk = 8

    def __init__(self, classes: list[str], alpha: float = 1e-4, seed: int = 0, num_features: int = 4096, shards: int = 1,
                 passes: int = 1):
        super().__init__(shards)
        check_size(len(classes), num_features)
        self.classes, self.alpha, self.seed, self.num_features, self.passes = sorted(classes), alpha, seed, num_features, passes

    def saved_classes(self):
        return self.classes

    def saved_alpha(self):
        return self.alpha

    def initial_state(self, train=None, n_train=0) -> ClassWeights:
        return ClassWeights(np.zeros((self.num_features, len(self.classes))), np.zeros(len(self.classes)))

    def load_state(self, store, prev: Row) -> ClassWeights:
        state = self.initial_state()
        terms = pandas_of(store.version_terms(prev.version_id).select("label", "feature", "value"))
        state.w[terms.feature, terms.label.map(self.classes.index)] = terms.value
        return ClassWeights(state.w, np.array(store.version_arrays(prev.version_id).first()["values"]))

    def advance(self, state: ClassWeights, train: DataFrame, n_train: int, seen: int) -> ClassWeights:
        names = F.array(*[F.lit(c) for c in self.classes])
        rows = train.filter(F.col("label").isin(*self.classes)).select(
            "record_id", (F.array_position(names, F.col("label")) - 1).alias("y"), "indices", "values")
        for number in range(self.passes):
            state = self.one_pass(state, with_shards(rows, self.shards, self.seed + number), seen * self.passes + number * n_train)
        return state

    def one_pass(self, state: ClassWeights, rows: DataFrame, t0: int) -> ClassWeights:
        """Every shard starts from ``state``; their results are averaged by row count.
        Shards share the count of rows seen, so the rate falls as in one long pass."""
        shared = rows.sparkSession.sparkContext.broadcast((state.w, state.b))
        alpha, shard_pass = self.alpha, solvers.one_vs_rest_shard

        def run(batches):
            return shard_pass(batches, *shared.value, t0, alpha)

        done = run_shards(rows, self.shards, run, "feature int, values array<double>, n double")
        total = vector_to_array(Summarizer.sum(array_to_vector("values")))
        found = pandas_of(done.groupBy("feature").agg(total.alias("values"), F.sum("n").alias("n")))
        shared.unpersist()
        if found.empty:
            return state
        n = found.n[found.feature == -1].iloc[0]
        means = np.stack(found["values"].to_numpy()) / n
        w = np.zeros_like(state.w)
        terms = (found.feature >= 0).to_numpy()
        w[found.feature[terms]] = means[terms]
        return ClassWeights(w, means[~terms][0])

    def parameters(self, spark, items) -> dict:
        terms, arrays = [], []
        for version_id, state in items:
            feature, c = np.nonzero(state.w)
            terms.append(pd.DataFrame({"version_id": version_id, "label": np.array(self.classes, dtype=object)[c],
                                       "feature": feature.astype(np.int32), "value": state.w[feature, c]}))
            arrays.append(pd.DataFrame({"version_id": [version_id], "name": "intercepts", "row": 0, "values": [state.b]}))
        return dict(terms=pandas_frame(spark, pd.concat(terms), "version_id bigint, label string, feature int, value double"),
                    arrays=pandas_frame(spark, pd.concat(arrays), "version_id bigint, name string, row int, values array<double>"))

    def score_many(self, spark, items, held: DataFrame) -> dict:
        models = pandas_frame(spark, pd.DataFrame({
            "batch": [batch for batch, _ in items],
            "model": [{"labels": self.classes, "classes": [
                {"label": c, "intercept": state.b[i], "weights": state.w[:, i]} for i, c in enumerate(self.classes)]} for _, state in items],
        }), "batch bigint, model struct<labels:array<string>,classes:array<struct<label:string,intercept:double,weights:array<double>>>>")
        # One model per batch of the chunk: chunk x classes x features numbers.
        scored = held.join(F.broadcast(models), "batch")
        margins = one_vs_rest_margins(F.col("model"), F.col("indices"), F.col("values"))
        right = (argmax_label(F.col("model.labels"), margins) == F.col("label")).cast("double")
        return {r.batch: r.accuracy for r in scored.groupBy("batch").agg(F.avg(right).alias("accuracy")).collect()}
