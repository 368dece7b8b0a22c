"""Training and scoring with one step per micro-batch.

Busy streams and plain text lines suit these jobs: however many lines arrive
together, they are pooled into one model update or one report. Lines need no id
and no time. A line without an id is known by its micro-batch and its number
within it, so equal lines all count.

Each job keeps everything it writes, its checkpoint included, in one folder. A
micro-batch that is replayed after a stop therefore comes back under the id it had,
and changes nothing if it was applied. Start a job again on its folder to go on
where it stopped; give a new stream a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import metrics as M
from mailsift.operators.learners import Learner
from mailsift.operators.featurize import Featurizer
from mailsift.operators.models import SavedModel
from mailsift.operators.split import hold_out_exactly
from mailsift.session import local_rows
from mailsift.sources.envelopes import parse_lines, rejected
from mailsift.sources.store import METRICS_SCHEMA, ModelStore, read_or_empty, write_metrics
from mailsift.streaming.jobs import examples_of_parsed, run_to_end, start_stream, write_partition

REPORT_SCHEMA = "row string, precision double, recall double, f1 double, support bigint, epoch bigint"
CONFUSION_SCHEMA = "label string, prediction string, n bigint, epoch bigint"


class PooledJob:
    """What training and scoring share: reading lines, and running on a stream."""

    root: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, lines: DataFrame) -> None:
        """Work through all lines there are, then stop."""
        run_to_end(lines, self.handle, f"{self.root}/checkpoint")

    def start(self, lines: DataFrame, processing_time: str = "1 second"):
        """Go on as lines arrive, one micro-batch per trigger, until the returned
        query is stopped."""
        return start_stream(lines, self.handle, f"{self.root}/checkpoint", processing_time)


def parsed_lines(batch: DataFrame) -> DataFrame:
    """The lines of a micro-batch, parsed; lines without an id get a number."""
    if "line_id" not in batch.columns:
        batch = batch.withColumn("line_id", F.monotonically_increasing_id())
    return parse_lines(batch)


@dataclass
class PooledTraining(PooledJob):
    """Updates a model once per micro-batch with its records, but for a share that is
    held out to score the updated model."""

    learner: Learner
    featurizer: Featurizer
    root: str
    model_name: str
    test_size: float = 0.2
    seed: int = 0

    def store(self, spark: SparkSession) -> ModelStore:
        return ModelStore.at(spark, f"{self.root}/store", self.featurizer)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store(spark)
        before = store.latest_copy(self.model_name)
        if before is not None and before.last_batch_id >= batch_id:
            return  # applied already, then replayed
        parsed = parsed_lines(batch).persist()
        examples = examples_of_parsed(parsed, self.featurizer).persist()
        try:
            write_partition(rejected(parsed), f"{self.root}/rejects", batch_id)
            rows, n_train, n_holdout = hold_out_exactly(examples, "record_id", self.test_size, self.seed)
            if n_train + n_holdout == 0:
                return
            write_partition(examples.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_records")), f"{self.root}/lines", batch_id)

            def write(results):
                found = {self.learner.metric: results[0][1], "n_train": float(n_train), "n_holdout": float(n_holdout)}
                write_metrics(local_rows(spark, [(self.model_name, batch_id, k, v) for k, v in found.items()],
                                         "model string, batch_id bigint, metric string, value double"), f"{self.root}/metrics")

            version = before.version + 1 if before is not None else 1
            self.learner.run_many(store, self.model_name, before, rows.withColumn("batch", F.lit(batch_id).cast("bigint")),
                                  [(batch_id, n_train, n_holdout, version)], write)
        finally:
            examples.unpersist()
            parsed.unpersist()

    def updates(self, spark: SparkSession) -> DataFrame:
        """``batch_id, n_train, n_holdout, <metric>`` per update."""
        metrics = read_or_empty(spark, f"{self.root}/metrics", METRICS_SCHEMA)
        value = lambda name: F.max(F.when(F.col("metric") == name, F.col("value")))
        return metrics.groupBy("batch_id").agg(
            value("n_train").cast("bigint").alias("n_train"), value("n_holdout").cast("bigint").alias("n_holdout"),
            value(self.learner.metric).alias(self.learner.metric))

    def lines(self, spark: SparkSession) -> DataFrame:
        """``line_id, n_records`` and its update, for every line with usable records."""
        stored = read_or_empty(spark, f"{self.root}/lines", "line_id bigint, n_records bigint, epoch bigint")
        return stored.withColumnRenamed("epoch", "batch_id").join(self.updates(spark), "batch_id").select(
            "line_id", "batch_id", "n_records", "n_train", "n_holdout", self.learner.metric)


@dataclass
class PooledScoring(PooledJob):
    """Predicts every record with a model loaded before the stream starts, and writes
    a report for each micro-batch."""

    model: SavedModel
    root: str

    def __post_init__(self):
        if self.model.features is None:
            raise LookupError(f"model {self.model.name!r} was saved without feature settings")
        self.model = self.model.frozen()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.model.attach(examples_of_parsed(parsed_lines(batch), self.model.features))
        prediction = self.model.predict(F.col("_model"), F.col("indices"), F.col("values"))
        counts = M.confusion(scored.select("label", prediction.alias("prediction"))).persist()
        try:
            write_partition(M.classification_report(counts), f"{self.root}/reports", batch_id)
            write_partition(counts, f"{self.root}/counts", batch_id)
        finally:
            counts.unpersist()

    def reports(self, spark: SparkSession) -> DataFrame:
        """The report of each micro-batch on its own (``epoch``)."""
        return read_or_empty(spark, f"{self.root}/reports", REPORT_SCHEMA)

    def report(self, spark: SparkSession) -> DataFrame:
        """One report over all records scored so far."""
        counts = read_or_empty(spark, f"{self.root}/counts", CONFUSION_SCHEMA)
        return M.classification_report(counts.groupBy("label", "prediction").agg(F.sum("n").alias("n")))
