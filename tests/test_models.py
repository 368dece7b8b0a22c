"""Scoring with saved models against numpy, and hand-worked cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailsift.operators import metrics as M
from mailsift.operators.learners import LinearSVMLearner, LinearState
from mailsift.operators.models import (SavedModel, argmax_label, centre_distances, kmeans_model_frame,
                                       nb_model_frame, nb_scores, nearest_centre)
from mailsift.plans import evaluation


@pytest.fixture(scope="module")
def store_tables(sf001):
    return (pd.read_parquet(f"{sf001}/model_versions.parquet"), pd.read_parquet(f"{sf001}/model_terms.parquet"),
            pd.read_parquet(f"{sf001}/model_classes.parquet"))


def latest_row(spark, sf001, versions, name):
    vid = {r.model_name: r.version_id for r in evaluation.latest_model_versions(spark, sf001).collect()}[name]
    return versions[versions.version_id == vid].iloc[0]


def test_naive_bayes_hand_case(spark):
    # Three features, alpha 1: class 0 has [0.5, 0.5, 0] and [1, 0, 0]; class 1 has [0, 0.25, 0.75].
    terms = spark.createDataFrame([("0", 0, 1.5), ("0", 1, 0.5), ("1", 1, 0.25), ("1", 2, 0.75)],
                                  "label string, feature int, value double")
    counts = spark.createDataFrame([("0", 2), ("1", 1)], "label string, n_rows bigint")
    frame = nb_model_frame(spark, terms, counts, ["0", "1"], 3, 1.0)
    row = frame.collect()[0].model
    assert np.exp(row.classes[0].log_prob) == pytest.approx([0.5, 0.3, 0.2])
    assert np.exp(row.classes[1].log_prob) == pytest.approx([0.25, 0.3125, 0.4375])
    model = SavedModel("hand", 1, 1, "naive_bayes", ["0", "1"], frame)
    docs = spark.createDataFrame([(1, [2], [1.0]), (2, [], [])], "id int, indices array<int>, values array<double>")
    m = F.col("_model")
    got = model.attach(docs).select("id", argmax_label(m["labels"], nb_scores(m, F.col("indices"), F.col("values"))).alias("p")).orderBy("id").collect()
    assert [r.p for r in got] == ["1", "0"]


def test_kmeans_hand_case(spark):
    centres = spark.createDataFrame([("0", 0, 1.0), ("1", 1, 1.0)], "label string, feature int, value double")
    model = SavedModel("hand", 1, 1, "kmeans", None, kmeans_model_frame(spark, centres, 2))
    docs = spark.createDataFrame([(1, [0, 1], [0.8, 0.2]), (2, [1], [1.0]), (3, [], [])],
                                 "id int, indices array<int>, values array<double>")
    m = F.col("_model")
    out = model.attach(docs).select("id", nearest_centre(m, centre_distances(m, F.col("indices"), F.col("values"))).alias("a")).orderBy("id").collect()
    assert [(r.a.cluster, round(r.a.sq_distance, 12)) for r in out] == [(0, 0.08), (1, 0.0), (0, 1.0)]


def test_report_hand_counts(spark):
    conf = spark.createDataFrame([("0", "0", 1376), ("0", "1", 53), ("1", "0", 2), ("1", "1", 1569)],
                                 "label string, prediction string, n bigint")
    report = {r.row: r for r in M.classification_report(conf).collect()}
    assert round(report["0"].precision, 2) == 1.00 and round(report["0"].recall, 2) == 0.96
    assert round(report["1"].precision, 2) == 0.97 and round(report["1"].f1, 2) == 0.98
    assert report["accuracy"].precision is None and report["accuracy"].support == 3000
    assert report["accuracy"].f1 == pytest.approx(2945 / 3000)
    assert report["macro avg"].f1 == pytest.approx((report["0"].f1 + report["1"].f1) / 2)
    w = (report["0"].recall * 1429 + report["1"].recall * 1571) / 3000
    assert report["weighted avg"].recall == pytest.approx(w)


def test_report_class_never_predicted(spark):
    conf = spark.createDataFrame([("0", "0", 3), ("1", "0", 2), ("1", None, 1)],
                                 "label string, prediction string, n bigint")
    cm = {r.label: r for r in M.class_metrics(conf).collect()}
    assert cm["1"].precision == 0.0 and cm["1"].recall == 0.0 and cm["1"].f1 == 0.0 and cm["1"].support == 3
    assert cm["0"].precision == pytest.approx(3 / 5) and cm["0"].recall == 1.0


def test_svm_first_step_hand_case(spark):
    # From zero weights, one row x = [1, 0] with y = +1: the first rate is 10.
    learner = LinearSVMLearner(num_features=2, mode="sync")
    rows = spark.createDataFrame([(1, "1", [0], [1.0])], "record_id bigint, label string, indices array<int>, values array<double>")
    state = learner.sync_step(LinearState(np.zeros(2), 0.0), rows, 1, 0)
    assert state.w.tolist() == pytest.approx([10.0, 0.0]) and state.b == pytest.approx(10.0)


def test_reports_of_saved_models(spark, sf001):
    acc = {r.model_name: r for r in evaluation.model_accuracy(spark, sf001).collect()}
    reports = evaluation.evaluate_saved_models(spark, sf001).collect()
    for r in reports:
        if r.row == "accuracy":
            assert r.f1 == pytest.approx(acc[r.model_name].accuracy)
            assert r.support == acc[r.model_name].n_rows
    single = {r.row: r for r in evaluation.classification_report(spark, sf001, "mail_nb").collect()}
    side = {r.row: r for r in reports if r.model_name == "mail_nb"}
    assert single.keys() == side.keys()
    conf = evaluation.confusion_matrix(spark, sf001).collect()
    assert sum(r.n for r in conf) == acc["mail_nb"].n_rows


def test_batch_predictions_are_stored_for_every_record(spark, sf001):
    stored = evaluation.nb_batch_predictions(spark, sf001).toPandas()
    records = pd.read_parquet(f"{sf001}/mail_records.parquet").drop_duplicates("record_id")
    assert sorted(stored.record_id) == sorted(records[records.message.notna()].record_id)
    test_preds = {r.record_id: r.prediction for r in evaluation.nb_predict(spark, sf001).collect()}
    got = dict(zip(stored.record_id, stored.prediction))
    assert all(got[rid] == p for rid, p in test_preds.items())
