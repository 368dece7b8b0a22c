"""Work that must not grow with the number of batches or rows handled together."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift.functions.dense import VALUES_AT_ONCE, scatter_in_pieces
from mailsift.operators import naive_bayes as NB
from mailsift.operators import solvers
from mailsift.operators.learners import KMeansLearner, LinearSVMLearner, MLPLearner
from mailsift.session import scratch_path
from mailsift.sources.store import ModelStore


@pytest.fixture(scope="module")
def batched(spark):
    rng = np.random.default_rng(4)
    rows = [(i, str(i % 2), [i % 2, int(rng.integers(2, 16))], [0.5, 0.5], i // 20, i % 5 == 0) for i in range(240)]
    return spark.createDataFrame(rows, "record_id bigint, label string, indices array<int>, values array<double>, "
                                       "batch bigint, is_holdout boolean").cache()


@pytest.mark.parametrize("make", [lambda: LinearSVMLearner(num_features=16, shards=2), lambda: KMeansLearner(3, num_features=16, reseed=True),
                                  lambda: MLPLearner(num_features=16, hidden=4, shards=2)], ids=["svm", "kmeans", "perceptron"])
def test_runs_of_small_batches_equal_a_job_for_each(spark, batched, make):
    plan = [(b, 16, 4, b + 1) for b in range(12)]
    found, jobs = [], []
    for length in (0, 256):
        learner, store = make(), ModelStore.at(spark, scratch_path(spark, "runs"))
        learner.run_length = length
        group = scratch_path(spark, "group")
        spark.sparkContext.setJobGroup(group, "training")
        saved, scores = learner.run_many(store, "m", None, batched, plan)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        states = [make().load_state(store, v) for v in (saved[5], saved[-1])]
        found.append((scores, [v.rows_seen for v in saved], states))
    assert found[1][0] == pytest.approx(found[0][0]) and found[1][1] == found[0][1]
    for one, other in zip(*(f[2] for f in found)):
        for name, value in vars(one).items():
            pairs = [(value[k], vars(other)[name][k]) for k in value] if isinstance(value, dict) else [(value, vars(other)[name])]
            assert all(np.allclose(a, b) for a, b in pairs)
    assert jobs[1] < jobs[0]


def test_models_reach_held_out_rows_without_a_broadcast(spark, batched, capsys):
    plan = spark.createDataFrame([(b, b, b) for b in range(12)], "batch bigint, seq int, version_id bigint")
    state = NB.run_state(batched, plan, None, None, ["0", "1"], 16).cache()
    NB.score_holdouts(batched, state, ["0", "1"], 16, 1.0).select(F.sum("n_correct")).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_dense_rows_leave_in_small_pieces():
    n = 3 * VALUES_AT_ONCE // 4096
    idx, val = pa.array([[i % 4096] for i in range(n)], pa.list_(pa.int32())), pa.array([[1.0]] * n)
    pieces = list(scatter_in_pieces(iter([(idx, val)]), 4096))
    assert max(len(p) for p in pieces) * 4096 <= VALUES_AT_ONCE
    assert [row.index(1.0) for p in pieces for row in p.to_pylist()] == [i % 4096 for i in range(n)]


def test_perceptron_learns_in_place_but_leaves_its_start_alone():
    start = solvers.glorot_init(16, 4, 1)
    zeros = [{k: np.zeros_like(a) for k, a in start.items()} for _ in range(2)]
    rows = pa.table({"shard": [0, 0], "y": [0, 1], "indices": pa.array([[1], [2, 3]], pa.list_(pa.int32())),
                     "values": [[1.0], [0.5, 0.5]]})
    expected = solvers.adam_pass(rows.to_pandas(), start, *zeros, 0, 16, 1e-4)
    run = solvers.AdamRun((start, *zeros, 0.0), 16, 1e-4)
    weights = run.state[0]["W1"]
    run.learn(rows, 2, 0)
    assert run.state[0]["W1"] is weights and run.state[3] == 1
    assert all(np.array_equal(run.state[i][k], expected[i][k]) for i in range(3) for k in start)
    assert all(np.array_equal(a, solvers.glorot_init(16, 4, 1)[k]) for k, a in start.items()) and not zeros[0]["W1"].any()
