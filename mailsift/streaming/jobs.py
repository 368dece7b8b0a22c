"""Structured Streaming jobs over the raw line stream and landed records.

Every job is ``readStream`` -> ``foreachBatch`` with a checkpoint, run with
``availableNow`` so a bounded input drains and the query stops. Sinks are
idempotent, so the at-least-once replay of a micro-batch after a failure
never duplicates or loses rows:

* appends go to tables partitioned by micro-batch id and written with a
  dynamic partition overwrite (a replayed batch rewrites its own partition);
* training keeps its state in the model store: each line is one training
  batch, its line id is recorded as the version's ``last_batch_id``, and
  lines that a complete version records are skipped. A restart resumes where
  the store stands, and a line that arrives late is still applied;
* the keyed merge appends each batch and picks the newest row when read.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import metrics as M
from mailsift.operators.featurize import Featurizer
from mailsift.operators.learners import Learner
from mailsift.operators.models import SavedModel
from mailsift.operators.split import mark_holdout
from mailsift.session import local_rows
from mailsift.sources.envelopes import bind_records, decoded_records, parse_lines, rejected
from mailsift.sources.records import CLASSES
from mailsift.sources.store import ModelStore, read_or_empty, write_metrics

LINES_SCHEMA = "line_id bigint, channel string, received_at timestamp, value string"
LINE_COLUMNS = ("line_id", "channel", "received_at")
LINES_PER_RUN = 4096  # training lines applied (and their sizes held on the Spark driver) at once
RECORDS_SCHEMA = ("record_id bigint, channel string, received_at timestamp, subject string, message string, "
                  "label_raw string")


def _file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces a plain name is a pattern too; the source reads a single file only through one.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def line_stream(spark: SparkSession, folder: str, channel: str | None = None, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines as a stream from the Parquet files of ``folder`` (when ``file_glob``
    is given, the files that match it and those in folders that match it, as Spark
    writes tables); new files are picked up as they land."""
    lines = _file_stream(spark, folder, LINES_SCHEMA, file_glob, max_files_per_trigger)
    return lines.filter(F.col("channel") == channel) if channel else lines


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of plain text (``value``) as a stream from the files of ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def record_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream from the Parquet files of ``folder``."""
    return _file_stream(spark, folder, RECORDS_SCHEMA, file_glob, max_files_per_trigger)


def skip_empty(handler):
    """Wrap a micro-batch handler so an empty micro-batch does nothing: no
    update, no metric, no save."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        handler(batch, batch_id)

    return handle


def start_stream(stream: DataFrame, handler, checkpoint: str, processing_time: str = "1 second"):
    """Start a live query that cuts the stream into processing-time
    micro-batches and hands each to ``handler``; returns the running query."""
    return (stream.writeStream.foreachBatch(skip_empty(handler)).option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Drain the stream through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.foreachBatch(skip_empty(handler)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing that batch's earlier rows."""
    (df.withColumn("epoch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def examples_of_lines(lines: DataFrame, featurizer: Featurizer, classes=CLASSES) -> DataFrame:
    """Valid records with a message (and, unless ``classes`` is None, a label
    among ``classes``) with their features. Records carry no id, so
    ``record_id`` is a hash of (line, position)."""
    return examples_of_parsed(parse_lines(lines), featurizer, classes)


def examples_of_parsed(parsed: DataFrame, featurizer: Featurizer, classes=CLASSES) -> DataFrame:
    """The same for lines that ``parse_lines`` has parsed."""
    keep = tuple(c for c in LINE_COLUMNS if c in parsed.columns)
    recs = bind_records(decoded_records(parsed, keep), (*keep, "position")).filter(F.col("message").isNotNull())
    if classes is not None:
        recs = recs.filter(F.col("label").isin(*classes))
    keyed = recs.withColumn("record_id", F.xxhash64("line_id", "position"))
    return featurizer.transform(keyed, text_col="message")


# --- Training ----------------------------------------------------------------------

@dataclass
class StreamTraining:
    learner: Learner
    featurizer: Featurizer
    store: ModelStore
    model_name: str
    metrics_path: str
    rejects_path: str  # bad lines and records
    seed: int = 0
    fail_after_lines: int | None = None  # stop abruptly after this many applied lines (restart drills)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Apply every line of the micro-batch not yet in the store, in line
        order; each line is one training batch."""
        spark = batch.sparkSession
        parsed = parse_lines(batch).persist()
        feats = examples_of_parsed(parsed, self.featurizer)
        split = mark_holdout(feats, "record_id", "line_id", 0.2, self.seed).cache()
        try:
            write_partition(rejected(parsed), self.rejects_path, batch_id)
            sizes = split.groupBy("line_id").agg(
                F.count(F.when(~F.col("is_holdout"), 1)).alias("n_train"),
                F.count(F.when(F.col("is_holdout"), 1)).alias("n_holdout"))
            prev = self.store.latest_copy(self.model_name)
            applied = self.store.versions().filter((F.col("model_name") == self.model_name) & F.col("complete")).select(
                F.col("last_batch_id").alias("line_id"))
            # Read before any line is applied; line sizes then stream to the
            # Spark driver in line order, one run at a time.
            pending = sizes.join(applied, "line_id", "left_anti").orderBy("line_id").checkpoint().toLocalIterator()
            counts: dict[int, tuple[int, int]] = {}
            metric = self.learner.metric

            def write(results):
                out = []
                for line, value in results:
                    n_train, n_holdout = counts[line]
                    out += [(self.model_name, line, metric, value),
                            (self.model_name, line, "n_train", float(n_train)),
                            (self.model_name, line, "n_holdout", float(n_holdout))]
                write_metrics(local_rows(spark, out, "model string, batch_id bigint, metric string, value double"),
                              self.metrics_path)

            for chunk in itertools.batched(pending, self.fail_after_lines or LINES_PER_RUN):
                counts = {int(r.line_id): (int(r.n_train), int(r.n_holdout)) for r in chunk}
                own = local_rows(spark, [(line,) for line in counts], "batch bigint")
                rows = split.withColumnRenamed("line_id", "batch").join(F.broadcast(own), "batch", "left_semi")
                base = int(prev.version) if prev is not None else 0
                plan = [(int(r.line_id), int(r.n_train), int(r.n_holdout), base + i + 1) for i, r in enumerate(chunk)]
                saved, _ = self.learner.run_many(self.store, self.model_name, prev, rows, plan, write)
                prev = saved[-1]
                if self.fail_after_lines is not None:
                    raise RuntimeError(f"stopped after {len(chunk)} lines")
        finally:
            split.unpersist()
            parsed.unpersist()

    def run(self, lines: DataFrame, checkpoint: str) -> None:
        run_to_end(lines, self.handle, checkpoint)

    def results(self, spark: SparkSession) -> DataFrame:
        """``line_id, n_train, n_holdout, <metric>`` per applied line."""
        metrics = read_or_empty(spark, self.metrics_path, "metric string, value double, model string, batch_id bigint")
        metric = self.learner.metric
        return metrics.filter(F.col("model") == self.model_name).groupBy(F.col("batch_id").alias("line_id")).agg(
            F.max(F.when(F.col("metric") == "n_train", F.col("value"))).cast("bigint").alias("n_train"),
            F.max(F.when(F.col("metric") == "n_holdout", F.col("value"))).cast("bigint").alias("n_holdout"),
            F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric),
        )


# --- Scoring ---------------------------------------------------------------------

def report_by_line(predictions: DataFrame) -> DataFrame:
    """Classification report rows for each line on its own."""
    return M.classification_report(M.confusion(predictions, by=("line_id",)), by=("line_id",))


@dataclass
class StreamScoring:
    """Predict each micro-batch with a model fixed before the stream starts
    and write each line's report."""

    predict: object  # function(featurised examples) -> DataFrame with line_id, label, prediction
    featurizer: Featurizer
    output_path: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        feats = examples_of_lines(batch, self.featurizer)
        write_partition(report_by_line(self.predict(feats)), self.output_path, batch_id)

    def run(self, lines: DataFrame, checkpoint: str) -> None:
        run_to_end(lines, self.handle, checkpoint)

    def results(self, spark: SparkSession) -> DataFrame:
        schema = "line_id bigint, row string, precision double, recall double, f1 double, support bigint, epoch bigint"
        return read_or_empty(spark, self.output_path, schema).drop("epoch")


def saved_model_predictor(model: SavedModel):
    """Prediction function for a frozen saved classifier."""

    def predict(feats: DataFrame) -> DataFrame:
        scored = model.attach(feats)
        return scored.select("line_id", "position", "label",
                             model.predict(F.col("_model"), F.col("indices"), F.col("values")).alias("prediction"))

    return predict


# --- Landing and merging ---------------------------------------------------------

@dataclass
class Landing:
    """Valid records of the line stream into a records table, everything
    invalid into a quarantine table."""

    records_path: str
    rejects_path: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            write_partition(bind_records(decoded_records(parsed, LINE_COLUMNS)), self.records_path, batch_id)
            write_partition(rejected(parsed), self.rejects_path, batch_id)
        finally:
            parsed.unpersist()

    def run(self, lines: DataFrame, checkpoint: str) -> None:
        run_to_end(lines, self.handle, checkpoint)


@dataclass
class KeyedMerge:
    """Upsert records into a table keyed by ``record_id``.

    Each micro-batch is appended under its own id, so the work follows the new
    rows and a replay replaces exactly what it wrote before. Readers see the
    newest row of every id: the latest ``received_at``, then the latest batch.
    ``compact`` writes that view to a new table; stored rows are never deleted.
    """

    target_path: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_partition(batch.distinct(), self.target_path, batch_id)

    def run(self, records: DataFrame, checkpoint: str) -> None:
        run_to_end(records, self.handle, checkpoint)

    def results(self, spark: SparkSession) -> DataFrame:
        stored = read_or_empty(spark, self.target_path, RECORDS_SCHEMA + ", epoch bigint")
        newest = stored.groupBy("record_id").agg(F.max(F.struct("received_at", "epoch")).alias("newest"))
        current = stored.join(newest, "record_id").filter(
            F.col("newest").eqNullSafe(F.struct("received_at", "epoch")))
        return current.drop("newest", "epoch").distinct()

    def compact(self, spark: SparkSession, new_path: str) -> KeyedMerge:
        """The current rows as a new table that further batches can go to."""
        self.results(spark).withColumn("epoch", F.lit(-1).cast("bigint")).write.partitionBy("epoch").parquet(new_path)
        return KeyedMerge(new_path)
