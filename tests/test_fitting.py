"""Naive Bayes fitting laws, ranking and the holdout split."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailsift.operators import naive_bayes as NB
from mailsift.operators.split import consecutive_rank, holdout_split


def test_batches_add_up_to_the_whole(spark, sf001):
    from mailsift.plans.common import featurized_examples
    feats = featurized_examples(spark, sf001, channel="train")
    whole_terms, whole_counts = NB.split_sums(NB.class_sums(feats, ["0", "1"]))
    a = feats.filter(F.col("record_id") % 3 == 0)
    b = feats.filter(F.col("record_id") % 3 != 0)
    ta, ca = NB.split_sums(NB.class_sums(a, ["0", "1"]))
    tb, cb = NB.split_sums(NB.class_sums(b, ["0", "1"]))
    merged_terms, merged_counts = NB.merge_state(ta, ca, tb, cb)
    whole = {(r.label, r.feature): r.value for r in whole_terms.collect()}
    merged = {(r.label, r.feature): r.value for r in merged_terms.collect()}
    assert whole.keys() == merged.keys()
    assert all(merged[k] == pytest.approx(v, abs=1e-12) for k, v in whole.items())
    assert {r.label: r.n_rows for r in whole_counts.collect()} == {r.label: r.n_rows for r in merged_counts.collect()}


def test_consecutive_rank(spark):
    ids = spark.range(0, 5000, 7).select((F.col("id") * 3 + 11).alias("k")).repartition(9)
    got = {r.k: r["rank"] for r in consecutive_rank(ids, "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(got))}


def test_one_row_batch_holds_out_its_row(spark):
    ids = spark.createDataFrame([(i,) for i in range(7)], "record_id bigint")
    got = holdout_split(ids, "record_id", 3).toPandas()
    assert got[got.batch_id == 2].is_holdout.tolist() == [True]
    assert got.groupby("batch_id").is_holdout.sum().tolist() == [1, 1, 1]


def test_batch_sizes_come_back_window_by_window(spark, sf001):
    from mailsift.plans.training import batch_table
    batches = batch_table(spark, sf001, batch_size=100)
    whole = [s for w in batches.size_windows(spark) for s in w]
    assert [b for b, _, _ in whole] == list(range(batches.n_batches))
    assert [s for w in batches.size_windows(spark, window=3) for s in w] == whole
    assert [s for w in batches.size_windows(spark, after=4, window=2) for s in w] == whole[5:]
    assert all(h == math.ceil((n + h) / 5) for _, n, h in whole)
