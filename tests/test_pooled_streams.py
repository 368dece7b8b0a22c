"""Pooled training and scoring of text lines, and mail set aside as it arrives."""

import json
from collections import Counter

import numpy as np
import pytest

from brute_force import mail_features
from mailsift.operators.learners import LinearSVMLearner, NaiveBayesLearner
from mailsift.operators.models import load_saved
from mailsift.operators.split import hold_out_by_hash, hold_out_exactly
from mailsift.plans import ingest_jobs, stream_jobs
from mailsift.plans.common import default_featurizer
from mailsift.session import scratch_path
from mailsift.streaming.holdout import HoldoutStream
from mailsift.streaming.jobs import RECORDS_SCHEMA, text_stream
from mailsift.streaming.pooled import PooledScoring, PooledTraining
from pyspark.sql import functions as F


def line(message, label):
    """A made-up line with one record."""
    return json.dumps({"0": {"s": "x", "m": message, "l": label}})


def add_lines(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(folder)


@pytest.fixture(scope="module")
def featurizer(spark, sf001):
    return default_featurizer(spark, sf001)


def training(spark, featurizer, **settings):
    return PooledTraining(NaiveBayesLearner(), featurizer, scratch_path(spark, "pooled"), "text_nb", **settings)


def test_equal_lines_all_count_and_replays_do_not(spark, featurizer):
    job, lines = training(spark, featurizer), scratch_path(spark, "lines")
    add_lines(spark, lines, [line("cheap pills", "spam")] * 7 + [line("lunch today", "ham")] * 4 + ["not json", "{}", line("x", "junk")])
    job.run(text_stream(spark, lines))
    [update] = job.updates(spark).collect()
    assert (update.n_train, update.n_holdout) == (8, 3)
    rejects = spark.read.parquet(f"{job.root}/rejects")
    assert [(r.reason, r.raw) for r in rejects.collect()] == [("bad_line", "not json")]
    store = job.store(spark)
    saved = store.require("text_nb")
    assert sum(r.n_rows for r in store.version_classes(saved.version_id).collect()) == saved.rows_seen == 8
    job.handle(spark.read.text(lines), saved.last_batch_id)  # the stream stopped before it noted the batch
    assert store.versions().count() == 1 and job.updates(spark).count() == 1
    add_lines(spark, lines, [line("cheap lunch", "ham")])
    job.run(text_stream(spark, lines))  # goes on where it stopped
    assert store.require("text_nb").version == 2
    assert sorted((r.n_train, r.n_holdout) for r in job.updates(spark).collect()) == [(0, 1), (8, 3)]
    assert Counter(r.n_records for r in job.lines(spark).collect()) == {1: 12}


def test_a_crash_before_the_version_is_visible_leaves_no_trace(spark, featurizer, monkeypatch):
    job, lines = training(spark, featurizer), scratch_path(spark, "lines")
    add_lines(spark, lines, [line(f"word{i} offer", "spam") for i in range(10)])
    with monkeypatch.context() as broken:
        broken.setattr("mailsift.sources.store.ModelStore.commit_versions", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            job.run(text_stream(spark, lines))
    assert job.store(spark).latest_copy("text_nb") is None
    job.run(text_stream(spark, lines))
    assert job.store(spark).require("text_nb").rows_seen == 8 and job.updates(spark).count() == 1


def test_live_training_and_scoring_until_stopped(spark, featurizer):
    job, lines = training(spark, featurizer, test_size=0.0), scratch_path(spark, "lines")
    add_lines(spark, lines, [line("cheap pills", "spam"), line("lunch today", "ham")] * 5)
    query = job.start(text_stream(spark, lines), "0 seconds")
    try:
        query.processAllAvailable()
        add_lines(spark, lines, [line("cheap watches", "spam")] * 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.store(spark).require("text_nb").rows_seen == 13
    scoring = PooledScoring(load_saved(job.store(spark), "text_nb"), scratch_path(spark, "scoring"))
    query = scoring.start(text_stream(spark, lines), "0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.row: r.support for r in scoring.report(spark).collect()}["accuracy"] == 13


def test_micro_batches_of_the_scored_stream_do_not_matter(spark, featurizer):
    job, lines = training(spark, featurizer, test_size=0.0), scratch_path(spark, "lines")
    for part in range(3):
        add_lines(spark, lines, [line(f"cheap pills {part}", "spam"), line("lunch today", "ham"), line("pills today", "ham")])
    job.run(text_stream(spark, lines))
    reports = []
    for files in (1, 10):
        scoring = PooledScoring(load_saved(job.store(spark), "text_nb"), scratch_path(spark, "scoring"))
        scoring.run(text_stream(spark, lines, max_files_per_trigger=files))
        assert scoring.reports(spark).select("epoch").distinct().count() == (3 if files == 1 else 1)
        reports.append(sorted(map(str, scoring.report(spark).collect())))
    assert reports[0] == reports[1]


@pytest.mark.parametrize("learner", [NaiveBayesLearner, LinearSVMLearner])
def test_batched_stream_updates(spark, sf001, featurizer, learner):
    job = PooledTraining(learner(), featurizer, scratch_path(spark, "pooled"), "mail")
    job.run(stream_jobs._lines(spark, sf001, "train"))
    got = job.lines(spark).toPandas()
    bound = ingest_jobs.bind_records(spark, sf001).filter("channel = 'train' AND label IN ('0', '1')").toPandas()
    assert dict(zip(got.line_id, got.n_records)) == dict(Counter(bound.line_id))
    for _, lines in got.groupby("batch_id"):
        n = lines.n_records.sum()
        assert (lines.n_holdout == -(-n // 5)).all() and (lines.n_train == n - -(-n // 5)).all() and lines.accuracy.nunique() == 1


@pytest.mark.parametrize("rows", [0, 1, 4, 5, 3001])
def test_exact_holdout(spark, rows):
    ids = spark.range(rows).withColumnRenamed("id", "record_id")
    got, n_train, n_holdout = hold_out_exactly(ids, "record_id", 0.2, 7)
    held = {r.record_id for r in got.filter("is_holdout").collect()}
    assert len(held) == n_holdout == -(-rows // 5) and n_train == rows - n_holdout and got.count() == rows
    again = hold_out_exactly(ids.repartition(5), "record_id", 0.2, 7)[0]
    assert held == {r.record_id for r in again.filter("is_holdout").collect()}


@pytest.mark.parametrize("order", ["CAST(3 AS BIGINT)", "record_id % 7", "-record_id", "record_id * 65536"])
def test_exact_holdout_with_close_or_equal_hashes(spark, monkeypatch, order):
    monkeypatch.setattr("mailsift.operators.split.split_order", lambda key, seed: F.expr(order))
    got, _, _ = hold_out_exactly(spark.range(103).withColumnRenamed("id", "record_id"), "record_id")
    assert got.filter("is_holdout").count() == 21


def test_holdout_by_hash_is_fair(spark):
    got = hold_out_by_hash(spark.range(40_000), F.col("id"), 0.2, 1).filter("is_holdout")
    assert abs(got.count() - 8000) < 2 * 200
    assert hold_out_by_hash(spark.range(100), F.col("id"), 0.0).filter("is_holdout").isEmpty()


def test_holdout_stream_keeps_like_messages_together(spark, sf001, featurizer):
    sides = {r.record_id: r.is_holdout for r in stream_jobs.leak_free_holdout_stream(spark, sf001).collect()}
    mail = mail_features(sf001)
    train = mail[mail.channel == "train"]
    assert sides.keys() == set(train.record_id)
    groups = train.assign(side=train.record_id.map(sides), key=train.terms.map(tuple)).groupby("key").side
    assert (groups.nunique() == 1).all()
    assert abs(groups.first().sum() - 0.2 * len(groups)) <= 2 * np.sqrt(len(groups))


def test_holdout_stream_survives_replays_and_redeliveries(spark, featurizer):
    # made-up records; the second differs from the first only in case and punctuation
    rows = [(i, "train", None, "s", text, "ham") for i, text in enumerate(["Cheap, pills!", "cheap PILLS", "lunch", "the"])]
    batch = spark.createDataFrame([*rows, (9, "test", None, "s", "x y", "ham")], RECORDS_SCHEMA)
    job = HoldoutStream(featurizer, scratch_path(spark, "holdout"))
    for batch_id in (0, 0, 1):
        job.handle(batch, batch_id)
    sides = {r.record_id: r.is_holdout for r in job.sides(spark).collect()}
    assert len(sides) == job.sides(spark).count() == 4 and sides[0] == sides[1]
    assert sum(job.examples(spark, side).count() for side in ("train", "holdout")) == 4
