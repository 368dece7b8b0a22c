"""Telling the language of documents with the mail filter's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import metrics as M
from mailsift.operators.models import predict_by_name
from mailsift.operators.one_vs_rest import OneVsRestLearner
from mailsift.plans.common import default_featurizer
from mailsift.plans.training import TABLE_SHARDS
from mailsift.session import scratch_path, stored
from mailsift.sources.store import ModelStore
from mailsift.sources.tables import read_table

PASSES = 5
MOST_LANGUAGES = 1000


def svm_language_report(spark: SparkSession, data_dir: str, shards: int = TABLE_SHARDS, passes: int = PASSES) -> DataFrame:
    """A linear SVM with a class per language, trained on four fifths of the documents
    and reported per language on the others."""
    fz = default_featurizer(spark, data_dir)
    docs = read_table(spark, data_dir, "documents").filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        F.col("doc_id").alias("record_id"), "text", F.col("lang").alias("label"))
    is_test = F.col("record_id") % 5 == 0
    train = stored(fz.transform(docs.filter(~is_test)).select("record_id", "label", "indices", "values"), "language-features")
    sizes = {r.label: r.n for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    test = docs.filter(is_test)
    if sizes:
        store = ModelStore.at(spark, scratch_path(spark, "languages"), fz)
        learner = OneVsRestLearner(list(sizes), num_features=fz.num_features, shards=shards, passes=passes)
        learner.step(store, "languages", None, train, sum(sizes.values()), version=1, last_batch_id=0)
        scored = predict_by_name(store, "languages", test)
    else:
        scored = test.withColumn("prediction", F.lit(None).cast("string"))
    # Languages that only training documents have were asked for, but never met.
    met = M.class_metrics(M.confusion(scored)).drop("_tp")
    unmet = train.select("label").distinct().join(met, "label", "left_anti")
    none = {c: F.lit(0.0) for c in ("precision", "recall", "f1")} | {"support": F.lit(0).cast("bigint")}
    return met.unionByName(unmet.withColumns(none))
