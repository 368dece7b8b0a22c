"""Laws and values of the training jobs, with small batches of a small folder."""

import math
import threading

import numpy as np
import pytest

from brute_force import mail_features, nb_predict
from mailsift.operators import solvers
from mailsift.operators.learners import KMeansLearner, fill_empty_clusters
from mailsift.operators.models import predict_by_name
from mailsift.operators.one_vs_rest import OneVsRestLearner
from mailsift.plans import clusters, languages, training
from mailsift.plans.common import default_featurizer
from mailsift.session import scratch_path, side_by_side
from mailsift.sources.store import ModelStore


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def mail(small):
    return mail_features(small)


@pytest.mark.parametrize("job, metric", [(training.nb_train_table, "accuracy"), (training.svm_train_table, "accuracy"),
                                         (training.mlp_train_table, "accuracy"), (training.kmeans_train_table, "neg_inertia")])
def test_batches_of_table_training(spark, small, mail, job, metric):
    got = sorted((tuple(r) for r in job(spark, small, 30).collect()))
    n = int((mail.channel == "train").sum())
    sizes = [min(30, n - at) for at in range(0, n, 30)]
    assert [(b, t, h) for b, t, h, _ in got] == [(i, s - math.ceil(s / 5), math.ceil(s / 5)) for i, s in enumerate(sizes)]
    values = [r[3] for r in got]
    assert all(0 <= v <= 1 for v in values) if metric == "accuracy" else all(v <= 0 for v in values)


def test_holdout_accuracy_is_that_of_the_updated_model(spark, small, mail):
    batches = training.batch_table(spark, small, 30)
    rows = batches.table(spark).select("record_id", "batch_id", "is_holdout").toPandas().merge(mail, on="record_id")
    run = training._run(spark, small, training.NaiveBayesLearner(), "naive_bayes", 30, batches=batches)
    for r in training._report(spark, run, "accuracy").collect():
        held = rows[rows.is_holdout & (rows.batch_id == r.batch_id)]
        seen = rows[~rows.is_holdout & (rows.batch_id <= r.batch_id)]
        assert r.accuracy == pytest.approx((nb_predict(seen, held) == held.label).mean())
    versions = run.store.versions().orderBy("version").collect()
    assert [v.last_batch_id for v in versions] == list(range(batches.n_batches)) and all(v.complete for v in versions)
    assert versions[-1].rows_seen == (~rows.is_holdout).sum()


def test_batch_files_follow_the_data(spark, small):
    assert len(spark.read.parquet(training.batch_table(spark, small, 5).path).inputFiles()) <= 2


def test_texts_are_featurised_once(spark, small, monkeypatch):
    seen, features = spark.sparkContext.accumulator(0), training.training_features

    def counted(parts):
        for part in parts:
            seen.add(part.num_rows)
            yield part

    monkeypatch.setattr(training, "training_features", lambda *a: features(*a).mapInArrow(counted, features(*a).schema))
    assert training.batch_table(spark, small, 30).table(spark).count() == seen.value > 0


def waits_for_others(monkeypatch, module, n):
    """Lets training in ``module`` begin only once ``n`` trainings have been started."""
    together, run = threading.Barrier(n, timeout=90), module.run_batches

    def begin(*args):
        together.wait()
        return run(*args)

    monkeypatch.setattr(module, "run_batches", begin)


def test_cluster_numbers_are_tried_side_by_side(spark, small, monkeypatch):
    waits_for_others(monkeypatch, clusters, 2)
    assert {r.k for r in clusters.kmeans_choose_k(spark, small, (2, 3), 100).collect()} == {2, 3}


def test_shard_numbers_are_tried_side_by_side(spark, small, monkeypatch):
    waits_for_others(monkeypatch, training, 2)
    assert {r.shards for r in training.svm_shard_comparison(spark, small, (1, 2), 100).collect()} == {1, 2}


def test_metrics_of_learners_trained_side_by_side(spark, small, monkeypatch):
    waits_for_others(monkeypatch, training, 5)
    got = training.write_batch_metrics(spark, small).toPandas()
    assert set(got.model) == {"naive_bayes", "linear_svm", "perceptron", "kmeans"} and not got.duplicated(["model", "batch_id", "metric"]).any()


def test_batch_sizes_are_tried_side_by_side(spark, small, monkeypatch):
    waits_for_others(monkeypatch, training, 3)
    assert {r.model for r in training.learning_curves(spark, small, (100,)).collect()} == {"naive_bayes", "linear_svm", "perceptron"}


def test_language_report(spark, sf001):
    report = languages.svm_language_report(spark, sf001, shards=3).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").toPandas()
    test = docs[docs.doc_id % 5 == 0]
    assert dict(zip(report.label, report.support)) == {lang: int((test.lang == lang).sum()) for lang in set(docs.lang)}
    assert (report.recall * report.support).sum() / len(test) > 0.9


def test_one_against_rest_is_one_two_class_pass_per_class(spark):
    rng = np.random.default_rng(3)
    rows = solvers.pd.DataFrame({"y": rng.integers(0, 3, 80), "indices": [rng.choice(12, 4, replace=False) for _ in range(80)],
                                 "values": list(rng.random((80, 4)))})
    w, b, t = solvers.one_vs_rest_pass(rows, np.zeros((12, 3)), np.zeros(3), 5, 1e-3)
    for c in range(3):
        one = solvers.hinge_sgd_pass(rows.assign(y=np.where(rows.y == c, 1.0, -1.0)), np.zeros(12), 0.0, 5, 1e-3)
        assert np.allclose(w[:, c], one[0]) and b[c] == pytest.approx(one[1]) and t == one[2] == 85


def test_saved_classes_predict_alike(spark, sf001):
    fz = default_featurizer(spark, sf001)
    texts = spark.createDataFrame([(i, f"{word} thing{i % 3}", word) for i, word in enumerate(["red", "green", "blue"] * 20)],
                                  "record_id bigint, text string, label string")
    store, learner = ModelStore.at(spark, scratch_path(spark, "colours"), fz), OneVsRestLearner(["red", "green", "blue"], passes=3)
    row = learner.step(store, "colours", None, fz.transform(texts), 60, 1, 0)
    assert predict_by_name(store, "colours", texts).where("label = prediction").count() == 60
    again = OneVsRestLearner(["red", "green", "blue"])
    assert np.allclose(again.load_state(store, row).w, learner.state_of(store, row).w)
    assert again.evaluate(store, "colours", row, fz.transform(texts)) == 1.0


def test_no_cluster_stays_empty(spark, small, mail):
    got = {r.k: r for r in clusters.kmeans_choose_k(spark, small, (2, 9), 40).collect()}
    n = int((mail.channel == "train").sum())
    assert all(r.n_rows == n and r.smallest_cluster >= 1 and r.neg_inertia <= 0 for r in got.values())
    assert got[9].neg_inertia > got[2].neg_inertia and all(r.purity >= 0.5 for r in got.values())


def test_starved_centres_move_to_the_farthest_examples(spark):
    rows = [(i, [i % 4], [float(1 + i % 4)]) for i in range(12)]
    feats = spark.createDataFrame(rows, "record_id bigint, indices array<int>, values array<double>")
    centres = fill_empty_clusters(feats, np.full((4, 4), 50.0))
    assert {tuple(c) for c in centres} == {tuple(np.eye(4)[i] * (i + 1)) for i in range(4)}
    few = fill_empty_clusters(feats.where("record_id % 4 < 2"), np.full((4, 4), 50.0))
    assert len({tuple(c) for c in few}) == 3  # two different examples, and the centres left over
    learner = KMeansLearner(3, num_features=4, reseed=True)
    state = learner.advance(type(learner.initial_state(None, 0))(np.full((3, 4), 50.0), np.zeros(3, dtype=np.int64)), feats, 12, 0)
    assert (state.counts > 0).sum() >= 2


def test_final_reports_are_of_the_last_models(spark, small, mail, monkeypatch):
    test, together = mail[mail.channel == "test"], []
    monkeypatch.setattr(training, "side_by_side", lambda tasks: together.append(len(tasks)) or side_by_side(tasks))
    got = training.final_reports_by_batch_size(spark, small, (40, 100)).toPandas().set_index(["model", "batch_size", "row"])
    assert {k[:2] for k in got.index} == {(m, b) for m in ("naive_bayes", "linear_svm", "perceptron") for b in (40, 100)}
    assert together == [2, 6, 6]  # cutting into batches, training, loading the final models
    for model, size in {k[:2] for k in got.index}:
        own = got.loc[model, size]
        assert own.loc["accuracy", "f1"] == pytest.approx(own.loc["weighted avg", "recall"])
        assert own.loc["accuracy", "support"] == len(test)
    for size in (40, 100):
        rows = training.batch_table(spark, small, size).table(spark).select("record_id", "is_holdout").toPandas().merge(mail, on="record_id")
        right = (nb_predict(rows[~rows.is_holdout], test) == test.label).mean()
        assert got.loc[("naive_bayes", size, "accuracy"), "f1"] == pytest.approx(right)


def test_cost_of_averaging_shards(spark, small):
    got = training.svm_shard_comparison(spark, small, (1, 3), 40).toPandas().set_index(["shards", "batch_id"]).sort_index()
    one, three = got.loc[1], got.loc[3]
    alone = training.svm_train_table(spark, small, 40).toPandas().set_index("batch_id").sort_index()
    assert (one.accuracy_loss == 0).all() and one.accuracy.equals(alone.accuracy)
    assert (one[["n_train", "n_holdout"]] == three[["n_train", "n_holdout"]]).all(axis=None)
    assert np.allclose(three.accuracy_loss, one.accuracy - three.accuracy)


def test_learning_curves_sum_up_table_training(spark, small):
    curve = {r.model: r for r in training.learning_curves(spark, small, (40,)).collect()}
    batches = training.nb_train_table(spark, small, 40).orderBy("batch_id").toPandas().accuracy
    got = curve["naive_bayes"]
    assert got.n_batches == len(batches) and len(curve) == 3
    assert got[3:] == pytest.approx((batches.iloc[0], batches.iloc[-1], batches.min(), batches.mean()))
