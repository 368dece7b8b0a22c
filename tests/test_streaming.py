"""Streaming jobs: equal to their table counterparts, and safe to replay."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailsift.operators import naive_bayes as NB
from mailsift.operators.split import mark_holdout
from mailsift.plans import ingest_jobs, stream_jobs
from mailsift.plans.common import default_featurizer
from mailsift.session import scratch_path
from mailsift.streaming.jobs import (LINES_SCHEMA, RECORDS_SCHEMA, KeyedMerge, examples_of_lines, line_stream,
                                     run_to_end, start_stream)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_landing_equals_bound_records(spark, sf001):
    cols = ("line_id", "position", "channel", "subject", "message", "label_raw", "label")
    assert rows(stream_jobs.land_mail_stream(spark, sf001), *cols) == rows(ingest_jobs.bind_records(spark, sf001), *cols)


def test_merge_survives_an_interrupted_write_and_compaction(spark):
    # made-up records: a re-delivery, and a newer row for an id
    batch = lambda *found: spark.createDataFrame(
        [(i, "train", datetime(2026, 1, day), "s", text, "ham") for i, day, text in found], RECORDS_SCHEMA)
    merge = KeyedMerge(scratch_path(spark, "merge-crash"))
    merge.handle(batch((1, 1, "old"), (2, 1, "two"), (2, 1, "two")), 0)
    merge.handle(batch((1, 2, "new")), 1)  # written, but the stream stopped before it noted so
    merge.handle(batch((1, 2, "new"), (3, 1, "three")), 1)
    want = [(1, "new"), (2, "two"), (3, "three")]
    assert rows(merge.results(spark), "record_id", "message") == want
    compacted = merge.compact(spark, scratch_path(spark, "merge-compact"))
    compacted.handle(batch((3, 3, "newer")), 0)
    assert rows(compacted.results(spark), "record_id", "message") == want[:2] + [(3, "newer")]


def test_late_and_single_record_lines_are_trained_on(spark, sf001):
    # made-up lines; line 1 holds a single record, line 2 arrives after line 4
    mail = lambda n, label: json.dumps({str(i): {"s": "x", "m": f"word{i} offer", "l": label} for i in range(n)})
    lines = {1: mail(1, "spam"), 2: mail(6, "ham"), 3: "not json", 4: mail(5, "spam")}
    folder = scratch_path(spark, "late-lines")
    job = stream_jobs._training(spark, sf001, stream_jobs.NaiveBayesLearner(), "nb_late")
    checkpoint = scratch_path(spark, "late-checkpoint")
    for part in ([1, 3, 4], [2]):
        spark.createDataFrame([(i, "train", None, lines[i]) for i in part], LINES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(folder)
        job.run(line_stream(spark, folder), checkpoint)
    assert [r[0] for r in rows(job.results(spark), "line_id")] == [1, 2, 4]
    assert job.store.require("nb_late").version == 3
    rejects = spark.read.parquet(job.rejects_path)
    assert rows(rejects, "line_id", "reason", "raw") == [(3, "bad_line", "not json")]


@pytest.fixture(scope="module")
def nb_stream(spark, sf001):
    return stream_jobs._train_stream(spark, sf001, stream_jobs.NaiveBayesLearner(), "nb_stream_test")


def test_stream_training_law(spark, sf001, nb_stream):
    results = nb_stream.results(spark).toPandas()
    lines = spark.read.parquet(f"{sf001}/mail_lines.parquet").filter("channel = 'train'")
    feats = examples_of_lines(lines, default_featurizer(spark, sf001))
    split = mark_holdout(feats, "record_id", "line_id", 0.2, 0)
    sizes = split.groupBy("line_id").agg(F.count(F.when(~F.col("is_holdout"), 1)).alias("n_train"),
                                         F.count(F.when(F.col("is_holdout"), 1)).alias("n_holdout")).toPandas()
    merged = sizes.merge(results, on="line_id", suffixes=("", "_got"))
    assert len(merged) == len(sizes) == len(results)
    assert (merged.n_train == merged.n_train_got).all() and (merged.n_holdout == merged.n_holdout_got).all()
    assert results[results.n_holdout == 0].accuracy.isna().all()
    # The last saved version equals a fit over every non-held-out record.
    terms, counts = NB.split_sums(NB.class_sums(split.filter(~F.col("is_holdout")), ["0", "1"]))
    last = nb_stream.store.require(nb_stream.model_name)
    want = {(r.label, r.feature): r.value for r in terms.collect() if r.value != 0}
    got = {(r.label, r.feature): r.value for r in nb_stream.store.version_terms(last.version_id).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-12) for k, v in want.items())
    assert {r.label: r.n_rows for r in counts.collect()} == {
        r.label: r.n_rows for r in nb_stream.store.version_classes(last.version_id).collect()}
    assert last.version == len(results)


def test_restart_ends_where_an_uninterrupted_run_ends(spark, sf001, nb_stream):
    resumed = {(r.label, r.feature): (r.total, r.n_docs) for r in
               stream_jobs.resume_training_after_restart(spark, sf001, stop_after_lines=3).collect()}
    whole = {(r.label, r.feature): (r.total, r.n_docs) for r in
             stream_jobs.final_nb_parameters(spark, nb_stream.store, nb_stream.model_name).collect()}
    assert resumed.keys() == whole.keys()
    for k, (total, n) in whole.items():
        assert resumed[k][0] == pytest.approx(total, abs=1e-12) and resumed[k][1] == n


def test_stream_predictions_cover_every_record_once(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = stream_jobs.stream_predictions(spark, data_dir).toPandas()
    assert not got.duplicated(["line_id", "position"]).any()
    bound = ingest_jobs.bind_records(spark, data_dir).filter("channel = 'test' AND message IS NOT NULL").count()
    assert len(got) == bound


def test_live_stream_hands_every_line_to_the_handler(spark, sf001):
    seen = []

    def handler(batch, batch_id):
        seen.append(batch.count())

    query = start_stream(line_stream(spark, sf001, file_glob="mail_lines.parquet"), handler,
                         scratch_path(spark, "live"), processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(seen) == spark.read.parquet(f"{sf001}/mail_lines.parquet").count()


def test_svm_stream_restart_matches_an_uninterrupted_run(spark, sf001):
    from mailsift.operators.learners import LinearSVMLearner

    def final_weights(job):
        last = job.store.require(job.model_name)
        return {r.feature: r.value for r in job.store.version_terms(last.version_id).collect()}, last

    whole = stream_jobs._train_stream(spark, sf001, LinearSVMLearner(), "svm_whole")
    root = scratch_path(spark, "svm-restart")
    checkpoint = f"{root}/checkpoint"
    first = stream_jobs._training(spark, sf001, LinearSVMLearner(), "svm_whole", root, fail_after_lines=3)
    with pytest.raises(Exception):
        first.run(stream_jobs._lines(spark, sf001, "train"), checkpoint)
    second = stream_jobs._training(spark, sf001, LinearSVMLearner(), "svm_whole", root)
    second.run(stream_jobs._lines(spark, sf001, "train"), checkpoint)
    (w1, v1), (w2, v2) = final_weights(whole), final_weights(second)
    assert (v1.version, v1.last_batch_id, v1.rows_seen) == (v2.version, v2.last_batch_id, v2.rows_seen)
    assert v2.intercept == pytest.approx(v1.intercept) and w1.keys() == w2.keys()
    assert all(w2[k] == pytest.approx(v, abs=1e-12) for k, v in w1.items())
    got = {r.line_id: r.accuracy for r in second.results(spark).collect()}
    want = {r.line_id: r.accuracy for r in whole.results(spark).collect()}
    assert got == want


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_tables_kept_as_a_file_or_a_folder(spark, sf001, as_folder):
    folder = sf001
    if as_folder:
        folder = scratch_path(spark, "tables")
        for table in ("mail_lines", "stop_words"):
            spark.read.parquet(f"{sf001}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    lines = spark.read.parquet(f"{sf001}/mail_lines.parquet").filter("channel = 'train'")
    seen = []
    run_to_end(line_stream(spark, folder, "train", file_glob="mail_lines.parquet"),
               lambda batch, _: seen.extend(r.line_id for r in batch.collect()), scratch_path(spark, "ckpt"))
    assert sorted(seen) == sorted(r.line_id for r in lines.collect())
    assert stream_jobs.resume_training_after_restart(spark, folder).count() == 2 * 4096
