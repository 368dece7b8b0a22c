"""Saved models on streams: daily figures and reports per line, against plain versions."""

import json

import numpy as np
import pandas as pd
import pytest

from brute_force import bucket_counts, terms
from mailsift.operators.models import load_saved
from mailsift.plans import stream_jobs
from mailsift.plans.common import default_featurizer
from mailsift.session import scratch_path
from mailsift.sources.store import ModelStore
from mailsift.streaming.jobs import record_stream
from mailsift.streaming.quality import DailyQuality

LABELS = {"spam": "1", "ham": "0", "1": "1", "0": "0"}


def features(folder, texts):
    words = pd.read_parquet(f"{folder}/stop_words.parquet")
    first, second = (set(words.word[words.list_name == name]) for name in ("first", "second"))
    x = np.zeros((len(texts), 4096))
    for row, text in zip(x, texts):
        for bucket, n in bucket_counts(terms(text, first, second)).items():
            row[bucket] = n
    return x / np.maximum(1, x.sum(axis=1, keepdims=True))


def saved_predictions(spark, folder, name, x):
    """What the saved model says of each row of ``x``, from its stored numbers."""
    store = ModelStore.from_tables(spark, folder)
    row = store.require(name)
    sums = np.zeros((2, 4096))
    for t in store.version_terms(row.version_id).collect():
        sums[int(t.label or 0) if row.kind == "naive_bayes" else 0, t.feature] = t.value
    if row.kind == "linear_svm":
        return np.where(x @ sums[0] + row.intercept > 0, "1", "0")
    counts = {c.label: c.n_rows for c in store.version_classes(row.version_id).collect()}
    prior = np.log([counts[c] / sum(counts.values()) for c in "01"])
    scores = prior + x @ np.log((sums + row.alpha) / (sums.sum(axis=1, keepdims=True) + row.alpha * 4096)).T
    return np.where(np.round(scores[:, 1], 9) > np.round(scores[:, 0], 9), "1", "0")


def daily(spark, folder):
    mail = pd.read_parquet(f"{folder}/mail_records.parquet").drop_duplicates("record_id")
    mail = mail[(mail.channel == "test") & mail.message.notna()]
    prediction = saved_predictions(spark, folder, "mail_nb", features(folder, list(mail.message)))
    label = mail.label_raw.replace(LABELS)
    labelled = label.isin(["0", "1"])
    rows = pd.DataFrame({"day": pd.to_datetime(mail.received_at).dt.date, "n": 1, "flagged": prediction == "1",
                         "labelled": labelled, "correct": labelled & (prediction == label)})
    return {r[0]: tuple(map(int, r[1:])) for r in rows.groupby("day").sum().itertuples()}


def by_day(frame):
    rows = frame.collect()
    assert all(r.accuracy == (r.n_correct / r.n_labelled if r.n_labelled else None) for r in rows)
    return {r.day: tuple(r[1:5]) for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quality_of_each_day(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert by_day(stream_jobs.live_quality_by_day(spark, folder)) == daily(spark, folder)


def test_late_and_repeated_mail_after_restarts(spark, sf001):
    """Mail comes in three deliveries that share records and are in no order of time,
    each to a job that was started anew."""
    root, incoming = scratch_path(spark, "quality"), scratch_path(spark, "incoming")
    mail = spark.read.parquet(f"{sf001}/mail_records.parquet")
    model = load_saved(ModelStore.from_tables(spark, sf001), "mail_nb")
    for part in range(3):
        mail.filter(f"record_id % 3 = {part} OR record_id % 5 = 0").coalesce(2).write.mode("append").parquet(incoming)
        job = DailyQuality(model, default_featurizer(spark, sf001), root)
        job.run(record_stream(spark, incoming, max_files_per_trigger=1))
    want = daily(spark, sf001)
    assert by_day(job.figures(spark)) == want
    # The last micro-batch once more, as after a crash.
    job.handle(mail.filter("record_id % 3 = 2 OR record_id % 5 = 0"), 5)
    assert by_day(job.figures(spark)) == want


@pytest.mark.parametrize("job, model", [(stream_jobs.nb_score_stream, "mail_nb"), (stream_jobs.svm_score_stream, "mail_svm")])
def test_reports_of_scored_lines(spark, data_root, job, model):
    folder = f"{data_root}/sf0.1"  # smaller folders have no labelled test lines
    lines = pd.read_parquet(f"{folder}/mail_lines.parquet")
    rows = []
    for line in lines[lines.channel == "test"].itertuples():
        try:
            found = json.loads(line.value)
        except ValueError:
            continue
        for record in found.values() if isinstance(found, dict) and all(isinstance(v, dict) for v in found.values()) else ():
            fields = list(record.values())
            if len(fields) == 3 and None not in fields and fields[2] in LABELS:
                rows.append((line.line_id, fields[1], LABELS[fields[2]]))
    table = pd.DataFrame(rows, columns=["line_id", "text", "label"])
    table["right"] = saved_predictions(spark, folder, model, features(folder, list(table.text))) == table.label
    got = {r.line_id: (r.f1, r.support) for r in job(spark, folder).filter("row = 'accuracy'").collect()}
    want = {k: (own.right.mean(), len(own)) for k, own in table.groupby("line_id")}
    assert len(want) > 10 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
