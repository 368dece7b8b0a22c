"""Batch-by-batch training over the landed training mail.

Training examples are featurised once, ranked by id, cut into batches of
``B`` with a fifth of each held out, and written once as a table in batch order
(this also cuts the lineage). Each batch then reads only the files that hold it:
its training rows update the model, a complete model version is saved, and its held-out rows are scored against that saved version. Every
batch's metric is written with a partition overwrite, so a rerun of a batch
replaces its row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.learners import (KMeansLearner, Learner, LinearSVMLearner, MLPLearner,
                                         NaiveBayesLearner, assign, cluster_sums, moved_centres)
from mailsift.operators.metrics import classification_report, confusion
from mailsift.operators.models import load_saved
from mailsift.operators.split import holdout_split
from mailsift.plans.common import default_featurizer, featurized_examples
from mailsift.session import literal_rows, local_rows, scratch_path, side_by_side, stored
from mailsift.sources.store import ModelStore, read_metrics, write_metrics

DEFAULT_BATCH = 500
TABLE_SHARDS = 8  # tasks that share a whole table's examples in one pass; use more for more mail


SIZE_WINDOW = 10_000  # batch sizes held on the Spark driver at once
FILE_ROWS = 50_000  # examples in one file of a batch table


@dataclass
class BatchTable:
    """Featurised training examples stored by batch, and a small table of
    per-batch sizes (``batch_id, n_train, n_holdout``). Batch ids run from 0
    without gaps, so the sizes are read window by window and never all at
    once, however many batches there are."""

    path: str
    sizes_path: str
    n_batches: int
    _table: DataFrame | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored batches, read once so their folder listing is reused."""
        if self._table is None:
            self._table = spark.read.parquet(self.path)
        return self._table

    def rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self.table(spark).filter(F.col("batch_id") == F.lit(batch_id).cast("bigint"))

    def sizes_frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.sizes_path)

    def size_windows(self, spark: SparkSession, after: int = -1, window: int = SIZE_WINDOW):
        """Lists of ``(batch_id, n_train, n_holdout)`` for the batches after
        ``after``, in order, ``window`` batches at a time."""
        for start in range(after + 1, self.n_batches, window):
            rows = self.sizes_frame(spark).filter(
                F.col("batch_id").between(start, start + window - 1)).orderBy("batch_id").collect()
            yield [(int(r.batch_id), int(r.n_train), int(r.n_holdout)) for r in rows]


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featurized_examples(spark, data_dir, channel="train").select("record_id", "label", "indices", "values")


def batch_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH, seed: int = 0,
                holdout: float = 0.2, features: DataFrame | None = None) -> BatchTable:
    """Training examples cut into batches of ``batch_size`` with holdout flags,
    written in batch order: the number of files follows the data, and the files'
    statistics lead a read of some batches to the few that hold them. Texts are
    featurised once; ids and batches are taken from the stored features. ``features``
    may carry examples already featurised (several batch sizes over one
    featurisation)."""
    feats = features if features is not None else stored(training_features(spark, data_dir), "features")
    split = stored(holdout_split(feats.select("record_id"), "record_id", batch_size, holdout, seed), "split")
    size = split.agg(F.count(F.lit(1)).alias("rows"), (F.coalesce(F.max("batch_id"), F.lit(0)) + 1).alias("batches")).first()
    files = -(-max(1, size.rows) // FILE_ROWS)
    path = scratch_path(spark, "batches")
    file = F.floor(F.col("batch_id") * F.lit(files) / F.lit(size.batches)).cast("int")
    # Rows meet in the tasks; ids never pass through the Spark driver.
    feats.join(split.hint("merge"), "record_id").repartitionById(files, file).sortWithinPartitions("batch_id").write.parquet(path)
    sizes_path = f"{path}-sizes"
    spark.read.parquet(path).groupBy("batch_id").agg(
        F.count(F.when(~F.col("is_holdout"), 1)).alias("n_train"),
        F.count(F.when(F.col("is_holdout"), 1)).alias("n_holdout"),
    ).select(F.col("batch_id").cast("bigint"), "n_train", "n_holdout").write.parquet(sizes_path)
    top = spark.read.parquet(sizes_path).agg(F.max("batch_id").alias("m")).collect()[0].m
    return BatchTable(path, sizes_path, 0 if top is None else int(top) + 1)


@dataclass
class TrainingRun:
    store: ModelStore
    model_name: str
    metrics_path: str
    batches: BatchTable


def run_batches(spark: SparkSession, learner: Learner, batches: BatchTable, store: ModelStore, model_name: str,
                metrics_path: str, model_label: str) -> TrainingRun:
    """Apply every batch not yet in the store, in order: one saved version and
    one metric row per batch. Metrics are written before the versions that
    produced them become visible, so a rerun after a crash rewrites them."""
    prev = store.latest_copy(model_name)
    done = int(prev.last_batch_id) if prev is not None else -1

    def write(results):
        write_metrics(local_rows(spark, [(model_label, b, learner.metric, v) for b, v in results],
                                 "model string, batch_id bigint, metric string, value double"), metrics_path)

    for pending in batches.size_windows(spark, after=done):
        if not pending:
            continue
        first, last = pending[0][0], pending[-1][0]
        rows = batches.table(spark).withColumnRenamed("batch_id", "batch").filter(F.col("batch").between(first, last))
        saved, _ = learner.run_many(store, model_name, prev, rows, [(b, n, h, b + 1) for b, n, h in pending], write)
        prev = saved[-1]
    return TrainingRun(store, model_name, metrics_path, batches)


def _run(spark: SparkSession, data_dir: str, learner: Learner, label: str, batch_size: int = DEFAULT_BATCH,
         root: str | None = None, batches: BatchTable | None = None) -> TrainingRun:
    root = root or scratch_path(spark, "training")
    batches = batches or batch_table(spark, data_dir, batch_size)
    store = ModelStore.at(spark, f"{root}/store", default_featurizer(spark, data_dir))
    return run_batches(spark, learner, batches, store, f"mail_{label}_{batch_size}", f"{root}/metrics", label)


def _report(spark: SparkSession, run: TrainingRun, metric: str) -> DataFrame:
    """Per-batch rows: the batch sizes joined to the metrics table."""
    metrics = read_metrics(spark, run.metrics_path).select("batch_id", F.col("value").alias(metric))
    return run.batches.sizes_frame(spark).join(metrics, "batch_id", "left").select(
        "batch_id", "n_train", "n_holdout", metric)


def nb_train_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Naive Bayes trained batch by batch; holdout accuracy after each batch."""
    return _report(spark, _run(spark, data_dir, NaiveBayesLearner(), "naive_bayes", batch_size), "accuracy")


def svm_train_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Linear SVM trained batch by batch (seeded SGD passes)."""
    return _report(spark, _run(spark, data_dir, LinearSVMLearner(), "linear_svm", batch_size), "accuracy")


def mlp_train_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Perceptron trained batch by batch with Adam."""
    return _report(spark, _run(spark, data_dir, MLPLearner(), "perceptron", batch_size), "accuracy")


def kmeans_train_table(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Two-cluster mini-batch k-means; holdout negative inertia per batch."""
    return _report(spark, _run(spark, data_dir, KMeansLearner(), "kmeans", batch_size), "neg_inertia")


def save_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store rows left by a Naive Bayes run: one complete version per batch."""
    run = _run(spark, data_dir, NaiveBayesLearner(), "naive_bayes")
    return run.store.versions().select("model_name", "version", "last_batch_id", "rows_seen", "complete")


def write_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch holdout metrics of all four learners in one metrics table;
    the Naive Bayes batches are run twice to show a rerun replaces rows."""
    root = scratch_path(spark, "metrics-run")
    batches = batch_table(spark, data_dir)
    batches.table(spark)
    # The second Naive Bayes run, under a fresh store, rewrites the same batches.
    learners = ((NaiveBayesLearner(), "naive_bayes"), (LinearSVMLearner(), "linear_svm"), (MLPLearner(), "perceptron"),
                (KMeansLearner(), "kmeans"), (NaiveBayesLearner(), "naive_bayes"))
    runs = side_by_side([partial(_run, spark, data_dir, learner, label, root=f"{root}/{i}", batches=batches)
                         for i, (learner, label) in enumerate(learners)])
    for part in (runs[:-1], runs[-1:]):
        write_metrics(reduce(DataFrame.unionByName, [read_metrics(spark, run.metrics_path) for run in part]), f"{root}/metrics")
    return read_metrics(spark, f"{root}/metrics")


LEARNING_CURVE_SIZES = (500, 1000, 2000, 5000)


def trained_at_sizes(spark: SparkSession, data_dir: str, batch_sizes: tuple[int, ...]) -> dict[tuple[str, int], TrainingRun]:
    """Every classifier trained once for each batch size: the runs by label and size."""
    # Featurise once; every batch size is cut from the same written table.
    features = stored(training_features(spark, data_dir), "features")
    root = scratch_path(spark, "curves")
    tables = side_by_side([partial(batch_table, spark, data_dir, size, features=features) for size in batch_sizes])
    tasks = {}
    for size, batches in zip(batch_sizes, tables):
        batches.table(spark)
        for learner, label in ((MLPLearner(), "perceptron"), (LinearSVMLearner(), "linear_svm"), (NaiveBayesLearner(), "naive_bayes")):
            own = f"{root}/{label}_{size}"
            tasks[label, size] = partial(run_batches, spark, learner, batches, ModelStore.at(spark, f"{own}/store"),
                                         f"{label}_{size}", f"{own}/metrics", label)
    return dict(zip(tasks, side_by_side(list(tasks.values()))))


def learning_curves(spark: SparkSession, data_dir: str, batch_sizes: tuple[int, ...] = LEARNING_CURVE_SIZES) -> DataFrame:
    """Holdout accuracy summarised per learner and batch size."""
    runs = trained_at_sizes(spark, data_dir, batch_sizes)
    metrics = reduce(DataFrame.unionByName, [read_metrics(spark, run.metrics_path).withColumn("batch_size", F.lit(size))
                                             for (_, size), run in runs.items()])
    scored = metrics.filter(F.col("value").isNotNull())
    return scored.groupBy("model", "batch_size").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min_by("value", "batch_id").alias("first_accuracy"),
        F.max_by("value", "batch_id").alias("last_accuracy"),
        F.min("value").alias("min_accuracy"),
        F.avg("value").alias("mean_accuracy"),
    ).select("model", F.col("batch_size").cast("int"), "n_batches", "first_accuracy", "last_accuracy",
             "min_accuracy", "mean_accuracy")


def final_reports_by_batch_size(spark: SparkSession, data_dir: str,
                                batch_sizes: tuple[int, ...] = LEARNING_CURVE_SIZES) -> DataFrame:
    """The classification report, on all test mail, of the model that each classifier
    ends with at each batch size. Models are read back from their store."""
    runs = trained_at_sizes(spark, data_dir, batch_sizes)
    test = stored(featurized_examples(spark, data_dir, channel="test").select("record_id", "label", "indices", "values"), "test-features")
    none = literal_rows(spark, [], "model string, batch_size int, label string, prediction string, n bigint")

    def counted(label: str, size: int) -> DataFrame:
        store = runs[label, size].store
        version = store.latest_copy(f"{label}_{size}")
        if version is None:
            return none  # no training mail
        if label == "perceptron":
            learner = MLPLearner()
            predicted = learner.predict(spark, learner.state_of(store, version), test, ("label",))
        else:
            model = load_saved(store, version.model_name, version)
            prediction = model.predict(F.col("_model"), F.col("indices"), F.col("values"))
            predicted = model.attach(test).select("label", prediction.alias("prediction"))
        return confusion(predicted).select(F.lit(label).alias("model"), F.lit(size).alias("batch_size"), "label", "prediction", "n")

    counts = reduce(DataFrame.unionByName, side_by_side([partial(counted, *key) for key in runs]), none)
    by = ("model", "batch_size")
    return classification_report(stored(counts, "confusion"), by=by)


def svm_shard_comparison(spark: SparkSession, data_dir: str, shards: tuple[int, ...] = (1, 2, 4),
                         batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Holdout accuracy of the linear SVM when each batch is dealt to several shards
    whose models are averaged, and what that loses against the first of ``shards``."""
    batches = batch_table(spark, data_dir, batch_size)
    batches.table(spark)
    trained = side_by_side([partial(_run, spark, data_dir, LinearSVMLearner(shards=n), "linear_svm", batch_size, batches=batches)
                            for n in shards])
    runs = [_report(spark, run, "accuracy").withColumn("shards", F.lit(n)) for n, run in zip(shards, trained)]
    whole = runs[0].select("batch_id", F.col("accuracy").alias("whole"))
    return reduce(DataFrame.unionByName, runs).join(whole, "batch_id").select(
        "shards", "batch_id", "n_train", "n_holdout", "accuracy", (F.col("whole") - F.col("accuracy")).alias("accuracy_loss"))


def svm_sync_from_zero(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Linear SVM from zero weights by one synchronous hinge-loss step per
    batch of ``B`` training examples (no holdout): final weights, feature -1
    the intercept."""
    batches = batch_table(spark, data_dir, batch_size, holdout=0.0)
    learner = LinearSVMLearner(mode="sync")
    state = learner.train(batches.table(spark).withColumnRenamed("batch_id", "batch"),
                          ((b, n, h, b + 1) for window in batches.size_windows(spark) for b, n, h in window))
    return learner.weights_frame(spark, state)


def svm_local_update(spark: SparkSession, data_dir: str, model_name: str = "mail_svm",
                     shards: int = TABLE_SHARDS) -> DataFrame:
    """A saved linear SVM after one seeded SGD pass over all training
    examples: non-zero weights, feature -1 the intercept. ``shards`` tasks
    share the examples."""
    store = ModelStore.from_tables(spark, data_dir)
    row = store.require(model_name)
    learner = LinearSVMLearner(classes=row.classes, alpha=float(row.alpha), shards=shards)
    state = learner.state_of(store, row)
    train = featurized_examples(spark, data_dir, channel="train").select("record_id", "label", "indices", "values")
    state = learner.local_pass(state, train, int(row.rows_seen))
    return learner.weights_frame(spark, state)


def kmeans_update_version(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """Next centres and counts of a saved k-means model after one mini-batch
    update with all training examples."""
    store = ModelStore.from_tables(spark, data_dir)
    model = load_saved(store, model_name)
    train = featurized_examples(spark, data_dir, channel="train").select("record_id", "indices", "values")
    sums = cluster_sums(assign(train, model, ("record_id",)))
    old = store.version_terms(model.version_id).select(F.col("label").cast("int").alias("cluster"), "feature", "value")
    counts = store.version_classes(model.version_id).select(F.col("label").cast("int").alias("cluster"),
                                                            F.col("n_rows").alias("n"))
    moved = moved_centres(old, counts, sums)
    return moved.select(F.col("cluster").cast("int"), F.col("feature").cast("int"), "value", "n_seen")


def mlp_update(spark: SparkSession, data_dir: str, seed: int = 1, shards: int = TABLE_SHARDS) -> DataFrame:
    """A freshly initialised perceptron after one Adam pass over all training
    examples: its weights and biases as ``name, row, values``. ``shards`` tasks
    share the examples."""
    learner = MLPLearner(seed=seed, shards=shards)
    train = featurized_examples(spark, data_dir, channel="train").select("record_id", "label", "indices", "values")
    store = ModelStore.at(spark, scratch_path(spark, "mlp-store"))
    version = learner.step(store, "perceptron", None, train, train.count(), version=1, last_batch_id=0)
    return store.version_arrays(version.version_id).filter(F.col("name").isin("W1", "b1", "W2", "b2")).select(
        "name", "row", "values")


def mlp_predict(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Test predictions of the perceptron trained batch by batch on the
    training mail: ``record_id, label, probability, prediction``."""
    learner = MLPLearner()
    run = _run(spark, data_dir, learner, "perceptron", batch_size)
    state = learner.state_of(run.store, run.store.require(run.model_name))
    test = featurized_examples(spark, data_dir, channel="test").select("record_id", "label", "indices", "values")
    return learner.predict(spark, state, test, ("record_id", "label"))
