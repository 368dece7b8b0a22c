"""Streaming jobs over the tables of a data folder.

The line stream is read from ``mail_lines`` and the record stream from
``mail_records`` with the file source; state, checkpoints and outputs live
under the session's checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import naive_bayes as NB
from mailsift.operators.featurize import Featurizer
from mailsift.operators.learners import KMeansLearner, Learner, LinearSVMLearner, MLPLearner, NaiveBayesLearner, assign
from mailsift.operators.models import load_saved
from mailsift.plans.common import default_featurizer, featurized_examples
from mailsift.plans.evaluation import cluster_name, collect_names, label_clusters
from mailsift.session import scratch_path
from mailsift.sources.store import ModelStore, read_or_empty
from mailsift.streaming.holdout import HoldoutStream
from mailsift.streaming.jobs import (KeyedMerge, Landing, StreamScoring, StreamTraining,
                                     line_stream, record_stream, run_to_end, saved_model_predictor,
                                     examples_of_lines, write_partition)
from mailsift.streaming.pooled import PooledScoring, PooledTraining
from mailsift.streaming.quality import DailyQuality


LINES_FILE = "mail_lines.parquet"
RECORDS_FILE = "mail_records.parquet"
FILES_PER_TRIGGER = 64  # bounds a micro-batch, and so the lines one training round holds


def _lines(spark: SparkSession, data_dir: str, channel: str | None = None) -> DataFrame:
    return line_stream(spark, data_dir, channel, file_glob=LINES_FILE, max_files_per_trigger=FILES_PER_TRIGGER)


def land_mail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid records of the line stream; rejects go to quarantine."""
    root = scratch_path(spark, "landing")
    landing = Landing(f"{root}/records", f"{root}/rejects")
    landing.run(_lines(spark, data_dir), f"{root}/checkpoint")
    schema = ("line_id bigint, position int, channel string, received_at timestamp, subject string, "
              "message string, label_raw string, label string, epoch bigint")
    return read_or_empty(spark, landing.records_path, schema).drop("epoch")


def merge_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the record stream into a table keyed by record id."""
    root = scratch_path(spark, "merge")
    merge = KeyedMerge(f"{root}/target")
    merge.run(record_stream(spark, data_dir, file_glob=RECORDS_FILE, max_files_per_trigger=FILES_PER_TRIGGER), f"{root}/checkpoint")
    return merge.results(spark)


def _training(spark: SparkSession, data_dir: str, learner: Learner, name: str, root: str | None = None,
              fail_after_lines: int | None = None) -> StreamTraining:
    root = root or scratch_path(spark, f"{name}-stream")
    fz = default_featurizer(spark, data_dir)
    return StreamTraining(learner, fz, ModelStore.at(spark, f"{root}/store", fz),
                          name, f"{root}/metrics", f"{root}/rejects", fail_after_lines=fail_after_lines)


def _train_stream(spark: SparkSession, data_dir: str, learner: Learner, name: str) -> StreamTraining:
    job = _training(spark, data_dir, learner, name)
    job.run(_lines(spark, data_dir, "train"), scratch_path(spark, f"{name}-checkpoint"))
    return job


def nb_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained line by line from the training stream."""
    return _train_stream(spark, data_dir, NaiveBayesLearner(), "mail_nb_stream").results(spark)


def nb_train_stream_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes trained on the training stream with one update per
    micro-batch, however many lines it holds."""
    job = PooledTraining(NaiveBayesLearner(), default_featurizer(spark, data_dir), scratch_path(spark, "pooled"), "mail_nb_pooled")
    job.run(_lines(spark, data_dir, "train"))
    return job.lines(spark)


def train_then_score(spark: SparkSession, train_lines: DataFrame, test_lines: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Naive Bayes trained on one stream of lines until it is exhausted, then
    reported on all records of another."""
    root = scratch_path(spark, "text-streams")
    training = PooledTraining(NaiveBayesLearner(), featurizer, f"{root}/training", "mail_nb_text")
    training.run(train_lines)
    scoring = PooledScoring(load_saved(training.store(spark), training.model_name), f"{root}/scoring")
    scoring.run(test_lines)
    return scoring.report(spark)


def svm_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM trained line by line from the training stream."""
    return _train_stream(spark, data_dir, LinearSVMLearner(), "mail_svm_stream").results(spark)


def mlp_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron trained line by line from the training stream."""
    return _train_stream(spark, data_dir, MLPLearner(), "mail_mlp_stream").results(spark)


def kmeans_train_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means trained line by line from the training stream."""
    return _train_stream(spark, data_dir, KMeansLearner(), "mail_kmeans_stream").results(spark)


def final_nb_parameters(spark: SparkSession, store: ModelStore, model_name: str) -> DataFrame:
    row = store.require(model_name)
    return NB.parameters(spark, store.version_terms(row.version_id), store.version_classes(row.version_id),
                         list(row.classes), int(row.num_features), float(row.alpha))


def resume_training_after_restart(spark: SparkSession, data_dir: str, stop_after_lines: int | None = None) -> DataFrame:
    """Naive Bayes stream training stopped part-way and restarted on the same
    checkpoint and store; returns the final parameters."""
    root = scratch_path(spark, "resume")
    checkpoint = f"{root}/checkpoint"
    lines = _lines(spark, data_dir, "train")
    if stop_after_lines is None:
        n_lines = spark.read.parquet(f"{data_dir.rstrip('/')}/{LINES_FILE}").filter(F.col("channel") == "train").count()
        stop_after_lines = max(1, n_lines // 2)
    first = _training(spark, data_dir, NaiveBayesLearner(), "mail_nb_resume", root, fail_after_lines=stop_after_lines)
    try:
        first.run(lines, checkpoint)
    except StreamingQueryException as stop:
        if "stopped after" not in str(stop):  # only the planned stop is expected here
            raise
    second = _training(spark, data_dir, NaiveBayesLearner(), "mail_nb_resume", root)
    second.run(_lines(spark, data_dir, "train"), checkpoint)
    return final_nb_parameters(spark, second.store, "mail_nb_resume")


def _score_stream(spark: SparkSession, data_dir: str, predict, name: str) -> DataFrame:
    root = scratch_path(spark, name)
    job = StreamScoring(predict, default_featurizer(spark, data_dir), f"{root}/reports")
    job.run(_lines(spark, data_dir, "test"), f"{root}/checkpoint")
    return job.results(spark)


def _frozen(spark: SparkSession, data_dir: str, model_name: str):
    return load_saved(ModelStore.from_tables(spark, data_dir), model_name).frozen()


def nb_score_stream(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """Per-line reports of a frozen saved Naive Bayes model on the test stream."""
    return _score_stream(spark, data_dir, saved_model_predictor(_frozen(spark, data_dir, model_name)), "nb-score")


def svm_score_stream(spark: SparkSession, data_dir: str, model_name: str = "mail_svm") -> DataFrame:
    """Per-line reports of a frozen saved linear SVM on the test stream."""
    return _score_stream(spark, data_dir, saved_model_predictor(_frozen(spark, data_dir, model_name)), "svm-score")


def kmeans_score_stream(spark: SparkSession, data_dir: str, model_name: str = "mail_kmeans") -> DataFrame:
    """Per-line reports of a frozen k-means model whose clusters are named by
    the majority label of the training mail assigned to them."""
    model = _frozen(spark, data_dir, model_name)
    train = featurized_examples(spark, data_dir, channel="train")
    # Named once, before the stream starts; one row per cluster.
    pairs = collect_names(label_clusters(assign(train, model, ("record_id", "label")), model))

    def predict(feats: DataFrame) -> DataFrame:
        assigned = assign(feats, model, ("line_id", "position", "label"))
        return assigned.select("line_id", "position", "label", cluster_name(pairs, F.col("cluster")).alias("prediction"))

    return _score_stream(spark, data_dir, predict, "kmeans-score")


def mlp_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line reports on the test stream of the perceptron trained by the
    training stream."""
    learner = MLPLearner()
    trained = _train_stream(spark, data_dir, learner, "mail_mlp_stream")
    state = learner.state_of(trained.store, trained.store.require(trained.model_name))

    def predict(feats: DataFrame) -> DataFrame:
        return learner.predict(spark, state, feats, ("line_id", "position", "label"))

    return _score_stream(spark, data_dir, predict, "mlp-score")


def stream_predictions(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """A stored prediction for every valid test-stream record with a message,
    whatever its label; a replayed micro-batch rewrites its own rows."""
    model = _frozen(spark, data_dir, model_name)
    fz = default_featurizer(spark, data_dir)
    root = scratch_path(spark, "predictions")
    out = f"{root}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        feats = examples_of_lines(batch, fz, classes=None)
        write_partition(saved_model_predictor(model)(feats), out, batch_id)

    run_to_end(_lines(spark, data_dir, "test"), handle, f"{root}/checkpoint")
    schema = "line_id bigint, position int, label string, prediction string, epoch bigint"
    return read_or_empty(spark, out, schema).drop("epoch")


def live_quality_by_day(spark: SparkSession, data_dir: str, model_name: str = "mail_nb") -> DataFrame:
    """How much of each day's test mail a saved Naive Bayes model flags, and how
    often it is right, kept up to date while mail arrives."""
    model = load_saved(ModelStore.from_tables(spark, data_dir), model_name)
    job = DailyQuality(model, default_featurizer(spark, data_dir), scratch_path(spark, "quality"))
    job.run(record_stream(spark, data_dir, file_glob=RECORDS_FILE, max_files_per_trigger=FILES_PER_TRIGGER))
    return job.figures(spark)


def leak_free_holdout_stream(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """The side, for training or for scoring, of every training example as it
    arrives. Messages with the same terms are always on the same side."""
    job = HoldoutStream(default_featurizer(spark, data_dir), scratch_path(spark, "holdout"), test_size, seed)
    job.run(record_stream(spark, data_dir, file_glob=RECORDS_FILE, max_files_per_trigger=FILES_PER_TRIGGER))
    return job.sides(spark)
