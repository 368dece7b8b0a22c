"""Jobs that score test mail with saved models and evaluate them.

Test examples are featurised once per job; every model used by the job is
applied in the same projection, so a report over several models scans and
featurises the test mail a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.operators import metrics as M
from mailsift.operators.models import (SavedModel, centre_distances, linear_margin, load_saved,
                                       nb_scores, nearest_centre)
from mailsift.plans.common import default_featurizer, featurized_examples
from mailsift.session import literal_rows, scratch_path
from mailsift.sources.records import dedupe_records
from mailsift.sources.store import ModelStore, latest_complete
from mailsift.sources.tables import read_table

CLASSIFIER_KINDS = ("naive_bayes", "linear_svm")

# SQL (DuckDB) stating exactly what the model-store jobs return; the tests compare with it.
LATEST_VERSIONS_SQL = """
SELECT model_name, version, version_id, kind, rows_seen, last_batch_id, saved_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, saved_at DESC, version_id DESC) AS rn
  FROM model_versions WHERE complete
) WHERE rn = 1
"""

STORE_AUDIT_SQL = """
WITH chosen AS (
  SELECT model_name, version, version_id FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY saved_at DESC, version_id DESC) AS rn
    FROM model_versions WHERE complete
  ) WHERE rn = 1
), copies AS (
  SELECT model_name, version, count(*) AS n_copies, count(*) FILTER (WHERE complete) AS n_complete
  FROM model_versions GROUP BY model_name, version
)
SELECT c.model_name, c.version, c.n_copies, c.n_complete,
       CASE WHEN h.version_id IS NULL THEN NULL
            ELSE (SELECT count(*) FROM model_terms t WHERE t.version_id = h.version_id) END AS n_terms,
       CASE WHEN h.version_id IS NULL THEN NULL
            ELSE (SELECT count(*) FROM model_classes k WHERE k.version_id = h.version_id) END AS n_classes,
       c.n_complete > 0 AS usable
FROM copies c LEFT JOIN chosen h ON c.model_name = h.model_name AND c.version = h.version
"""


def _store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore.from_tables(spark, data_dir)


def _test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featurized_examples(spark, data_dir, channel="test")


def _saved(spark: SparkSession, data_dir: str, model_name: str) -> SavedModel:
    return load_saved(_store(spark, data_dir), model_name)


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the newest completely written copy."""
    return _store(spark, data_dir).latest()


def model_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, complete copies and loaded sizes of every saved version."""
    return _store(spark, data_dir).audit()


def nb_joint_scores(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Joint log-likelihood of every test example under each class."""
    model = _saved(spark, data_dir, model_name)
    feats = model.attach(_test_features(spark, data_dir))
    m = F.col("_model")
    scored = feats.select("record_id", m["labels"].alias("labels"),
                          nb_scores(m, F.col("indices"), F.col("values")).alias("scores"))
    return scored.select("record_id", "labels", F.posexplode_outer("scores").alias("pos", "score")).select(
        "record_id", F.get(F.col("labels"), F.col("pos")).alias("label"), "score")


def _predictions(spark: SparkSession, data_dir: str, model: SavedModel) -> DataFrame:
    feats = model.attach(_test_features(spark, data_dir))
    return feats.select("record_id", "label",
                        model.predict(F.col("_model"), F.col("indices"), F.col("values")).alias("prediction"))


def nb_predict(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Predicted class of every test example under a saved Naive Bayes model."""
    return _predictions(spark, data_dir, _saved(spark, data_dir, model_name))


def linear_margins(spark: SparkSession, data_dir: str, model_name: str = "mail_svm") -> DataFrame:
    """Signed decision value of a saved linear SVM for every test example."""
    feats = _saved(spark, data_dir, model_name).attach(_test_features(spark, data_dir))
    m = F.col("_model")
    return feats.select("record_id", linear_margin(m, F.col("indices"), F.col("values")).alias("margin"))


def linear_predict(spark: SparkSession, data_dir: str, model_name: str = "mail_svm") -> DataFrame:
    """Predicted class of every test example under a saved linear SVM."""
    return _predictions(spark, data_dir, _saved(spark, data_dir, model_name))


def _assigned(feats: DataFrame, model: SavedModel, keep: tuple[str, ...]) -> DataFrame:
    m = F.col("_model")
    nearest = nearest_centre(m, centre_distances(m, F.col("indices"), F.col("values")))
    return model.attach(feats).select(*keep, nearest.alias("a")).select(
        *keep, F.col("a.cluster").alias("cluster"), F.col("a.sq_distance").alias("sq_distance"))


def cluster_assign(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """Nearest saved k-means centre of every test example."""
    model = _saved(spark, data_dir, model_name)
    return _assigned(_test_features(spark, data_dir), model, ("record_id",))


def kmeans_neg_inertia(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """Minus the summed squared distances of test examples to their centres."""
    model = _saved(spark, data_dir, model_name)
    assigned = _assigned(_test_features(spark, data_dir), model, ("record_id",))
    return assigned.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (-F.coalesce(F.sum("sq_distance"), F.lit(0.0))).alias("neg_inertia"),
    ).select(F.lit(model_name).alias("model_name"), F.lit(model.version).cast("bigint").alias("version"),
             "n_rows", "neg_inertia")


def label_clusters(assigned: DataFrame, model: SavedModel) -> DataFrame:
    """``cluster, label, n_rows, n_label``: majority label of each cluster's
    examples (ties to the smaller label); empty clusters get a null label."""
    counts = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("label"))
    best = counts.withColumn("rk", F.row_number().over(w)).withColumn(
        "n_rows", F.sum("n").over(Window.partitionBy("cluster"))).filter("rk = 1").select(
        "cluster", "label", F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n").cast("bigint").alias("n_label"))
    # Every cluster of the model gets a row: an empty one is added for each and
    # the aggregation keeps the real row where there is one. (A join here would
    # make Spark infer a filter on the assigned cluster below the aggregation
    # and featurise the examples twice.)
    empty = model.frame.select(F.explode("model.centres.cluster").alias("cluster")).select(
        "cluster", F.lit(None).cast("string").alias("label"), F.lit(0).cast("bigint").alias("n_rows"),
        F.lit(0).cast("bigint").alias("n_label"))
    rows = best.unionByName(empty).groupBy("cluster").agg(
        F.max_by(F.struct("label", "n_rows", "n_label"), "n_rows").alias("b"))
    return rows.select("cluster", "b.label", "b.n_rows", "b.n_label")


def _training_cluster_names(spark: SparkSession, data_dir: str, model: SavedModel) -> DataFrame:
    train = featurized_examples(spark, data_dir, channel="train")
    return label_clusters(_assigned(train, model, ("record_id", "label")), model)


def cluster_label_map(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """Majority training label of each cluster of a saved k-means model."""
    model = _saved(spark, data_dir, model_name)
    return _training_cluster_names(spark, data_dir, model)


MAX_CLUSTERS = 100_000  # cluster names are held as a literal map in the plan


def kmeans_predictions(assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Cluster assignments turned into label predictions (null when the
    cluster has no name). ``names`` has one row per cluster of the model, so
    it is collected (size-checked) and applied as a literal map; a join would
    make Spark push a filter into the naming job and featurise twice."""
    return assigned.withColumn("prediction", cluster_name(collect_names(names), F.col("cluster")))


def collect_names(names: DataFrame) -> list[tuple[int, str]]:
    """``(cluster, label)`` pairs of named clusters, size-checked."""
    rows = names.select("cluster", "label").limit(MAX_CLUSTERS + 1).collect()
    if len(rows) > MAX_CLUSTERS:
        raise ValueError(f"more than {MAX_CLUSTERS} clusters")
    return [(int(r.cluster), r.label) for r in rows if r.label is not None]


def cluster_name(pairs: list[tuple[int, str]], cluster) -> F.Column:
    """The name of ``cluster`` from collected pairs (null when unnamed)."""
    entries = [x for c, label in pairs for x in (F.lit(c), F.lit(label))]
    lookup = F.create_map(*entries) if entries else F.create_map().cast("map<int,string>")
    return F.try_element_at(lookup, cluster)


def kmeans_report(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """A saved k-means model judged as a classifier through its cluster names."""
    model = _saved(spark, data_dir, model_name)
    names = _training_cluster_names(spark, data_dir, model)
    assigned = _assigned(_test_features(spark, data_dir), model, ("record_id", "label"))
    return M.classification_report(M.confusion(kmeans_predictions(assigned, names)))


def confusion_matrix(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Test examples counted by true and predicted label."""
    return M.confusion(_predictions(spark, data_dir, _saved(spark, data_dir, model_name)))


def class_metrics(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Precision, recall, F1 and support per class on the test examples."""
    conf = confusion_matrix(spark, data_dir, model_name)
    return M.class_metrics(conf).drop("_tp")


def classification_report(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Per-class rows plus accuracy, macro and weighted averages."""
    return M.classification_report(confusion_matrix(spark, data_dir, model_name))


def _all_classifiers(spark: SparkSession, data_dir: str) -> list[SavedModel]:
    store = _store(spark, data_dir)
    # One row per saved model: the copy a reader loads.
    rows = latest_complete(store.versions()).filter(F.col("kind").isin(*CLASSIFIER_KINDS)).collect()
    return [load_saved(store, r.model_name, r) for r in sorted(rows, key=lambda r: r.model_name)]


def _predictions_of_all(spark: SparkSession, data_dir: str, models: list[SavedModel]) -> DataFrame:
    """``model_name, version, record_id, label, prediction`` for all models,
    from one scan of the test mail."""
    feats = _test_features(spark, data_dir)
    for i, m in enumerate(models):
        feats = m.attach(feats, f"_model{i}")
    per_model = F.array(*[
        F.struct(F.lit(m.name).alias("model_name"), F.lit(m.version).cast("bigint").alias("version"),
                 m.predict(F.col(f"_model{i}"), F.col("indices"), F.col("values")).alias("prediction"))
        for i, m in enumerate(models)
    ])
    return feats.select("record_id", "label", F.inline_outer(per_model))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the latest usable copy of every saved classifier."""
    models = _all_classifiers(spark, data_dir)
    preds = _predictions_of_all(spark, data_dir, models)
    got = M.accuracy(preds, by=("model_name", "version"))
    # Models with no test rows at all still get a row.
    listed = literal_rows(spark, [(m.name, m.version) for m in models], "model_name string, version bigint")
    return listed.join(got, ["model_name", "version"], "left").select(
        "model_name", "version", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"), "accuracy")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side classification reports of every saved classifier."""
    models = _all_classifiers(spark, data_dir)
    preds = _predictions_of_all(spark, data_dir, models)
    conf = M.confusion(preds, by=("model_name", "version"))
    return M.classification_report(conf, by=("model_name", "version"))


def nb_batch_predictions(spark: SparkSession, data_dir: str, model_name: str = "mail_nb",
                         output_path: str | None = None) -> DataFrame:
    """Store a saved Naive Bayes prediction for every landed record with a
    message, whatever its channel or label, and return the stored table."""
    model = _saved(spark, data_dir, model_name)
    records = dedupe_records(
        read_table(spark, data_dir, "mail_records").select("record_id", "channel", "message", "label_raw")
    ).filter(F.col("message").isNotNull())
    feats = model.attach(default_featurizer(spark, data_dir).transform(records, text_col="message"))
    predictions = feats.select("record_id", "channel", "label_raw",
                               model.predict(F.col("_model"), F.col("indices"), F.col("values")).alias("prediction"))
    path = output_path or scratch_path(spark, "nb-predictions")
    predictions.write.parquet(path)
    return spark.read.parquet(path)
