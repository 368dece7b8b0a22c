"""Model store: which copy readers load, the audit, and write-then-read."""

import pandas as pd
from pyspark.sql import functions as F

from mailsift.plans import evaluation
from mailsift.session import scratch_path
from mailsift.sources.store import ModelStore, read_metrics, write_metrics


def expected_latest(versions: pd.DataFrame) -> dict:
    done = versions[versions.complete]
    out = {}
    for name, g in done.groupby("model_name"):
        best = g.sort_values(["version", "saved_at", "version_id"]).iloc[-1]
        out[name] = int(best.version_id)
    return out


def test_latest_versions(spark, sf001, odd):
    for data_dir in (sf001, odd):
        versions = pd.read_parquet(f"{data_dir}/model_versions.parquet")
        got = {r.model_name: r.version_id for r in evaluation.latest_model_versions(spark, data_dir).collect()}
        assert got == expected_latest(versions)


def test_audit(spark, sf001):
    versions = pd.read_parquet(f"{sf001}/model_versions.parquet")
    terms = pd.read_parquet(f"{sf001}/model_terms.parquet")
    classes = pd.read_parquet(f"{sf001}/model_classes.parquet")
    got = {(r.model_name, r.version): r for r in evaluation.model_store_audit(spark, sf001).collect()}
    assert len(got) == len(versions.groupby(["model_name", "version"]))
    for (name, version), g in versions.groupby(["model_name", "version"]):
        r = got[(name, version)]
        done = g[g.complete]
        assert (r.n_copies, r.n_complete, r.usable) == (len(g), len(done), len(done) > 0)
        if len(done):
            vid = done.sort_values(["saved_at", "version_id"]).iloc[-1].version_id
            assert r.n_terms == (terms.version_id == vid).sum()
            assert r.n_classes == (classes.version_id == vid).sum()
        else:
            assert r.n_terms is None and r.n_classes is None


def test_save_then_load(spark):
    store = ModelStore.at(spark, scratch_path(spark, "store-test"))
    assert store.latest_copy("m") is None
    terms = spark.createDataFrame([("0", 1, 0.5), ("1", 2, 0.25)], "label string, feature int, value double")
    counts = spark.createDataFrame([("0", 3), ("1", 4)], "label string, n_rows bigint")
    first = store.save(model_name="m", kind="naive_bayes", version=1, classes=["0", "1"], num_features=4096,
                       alpha=1.0, intercept=None, rows_seen=7, last_batch_id=0, terms=terms, class_rows=counts)
    second = store.save(model_name="m", kind="naive_bayes", version=2, classes=["0", "1"], num_features=4096,
                        alpha=1.0, intercept=None, rows_seen=9, last_batch_id=1, terms=terms, class_rows=counts)
    # Parameters written without a version row (a crash) are never loaded.
    terms.withColumn("version_id", F.lit(123).cast("bigint")).select("version_id", "label", "feature", "value") \
        .write.mode("append").parquet(store.terms_path)
    latest = store.require("m")
    assert latest.version_id == second.version_id and latest.rows_seen == 9 and latest.complete
    assert first.version_id != second.version_id
    assert sorted((r.label, r.feature, r.value) for r in store.version_terms(latest.version_id).collect()) == [
        ("0", 1, 0.5), ("1", 2, 0.25)]


def test_metrics_rewrite_replaces_batch(spark):
    path = scratch_path(spark, "metrics-test")
    rows = "model string, batch_id bigint, metric string, value double"
    write_metrics(spark.createDataFrame([("nb", 0, "accuracy", 0.5), ("nb", 1, "accuracy", 0.6)], rows), path)
    write_metrics(spark.createDataFrame([("nb", 1, "accuracy", 0.9)], rows), path)
    got = sorted((r.model, r.batch_id, r.value) for r in read_metrics(spark, path).collect())
    assert got == [("nb", 0, 0.5), ("nb", 1, 0.9)]


def test_arrays_are_kept_as_bytes_and_read_back(spark):
    store = ModelStore.at(spark, scratch_path(spark, "arrays-test"))
    rows = [(1, "W1", 2, [0.1, -2.5, 1e-300, 4.0]), (1, "b1", 1, []), (2, "W1", 2, [3.0]), (2, "b1", 1, None)]
    schema = "version_id bigint, name string, row int, values array<double>"
    store.write_parameters(arrays=spark.createDataFrame(rows, schema))
    assert dict(spark.read.parquet(store.arrays_path).dtypes)["packed"] == "binary"
    # A store may hold blocks that were written as arrays.
    spark.createDataFrame([(3, "t", 1, [7.0])], schema).write.mode("append").parquet(store.arrays_path)
    assert sorted(tuple(r) for r in store.arrays().collect()) == [*rows, (3, "t", 1, [7.0])]
