"""Watching a saved model at work, day by day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.featurize import Featurizer
from mailsift.operators.models import SavedModel
from mailsift.sources.records import CLASSES, encode_label
from mailsift.sources.store import read_or_empty
from mailsift.streaming.pooled import PooledJob

PREDICTIONS_SCHEMA = "record_id bigint, label string, prediction string, day date, epoch bigint"
FIGURES_SCHEMA = "n_records bigint, n_flagged bigint, n_labelled bigint, n_correct bigint, accuracy double, day date"


@dataclass
class DailyQuality(PooledJob):
    """Keeps a table of how much mail a model flags each day, and how often it is right.

    Predictions are stored by the day (UTC) their mail was received. Each micro-batch
    adds its own and then counts the days it touched anew, so late mail corrects its
    own day, and other days are not read. A record counts once however often it is
    delivered, and a replayed micro-batch replaces what it wrote.
    """

    model: SavedModel
    featurizer: Featurizer
    root: str

    def __post_init__(self):
        self.model = self.model.frozen()

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        mail = batch.filter((F.col("channel") == "test") & F.col("message").isNotNull()).select(
            "record_id", encode_label(F.col("label_raw")).alias("label"), F.col("message").alias("text"),
            F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("day"))
        scored = self.model.attach(self.featurizer.transform(mail))
        prediction = self.model.predict(F.col("_model"), F.col("indices"), F.col("values"))
        rows = scored.select("record_id", "label", prediction.alias("prediction"), "day",
                             F.lit(batch_id).cast("bigint").alias("epoch")).persist()
        try:
            days = [r.day for r in rows.select("day").distinct().collect()]
            if not days:
                return
            # In ranges, a day with much mail is written by several tasks.
            self._replace(rows.repartitionByRange("day", "record_id"), "predictions", "day", "epoch")
        finally:
            rows.unpersist()
        touched = read_or_empty(batch.sparkSession, f"{self.root}/predictions", PREDICTIONS_SCHEMA).filter(F.col("day").isin(days))
        self._replace(self.counted(touched), "figures", "day")

    def _replace(self, rows: DataFrame, table: str, *parts: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.root}/{table}")

    @staticmethod
    def counted(predictions: DataFrame) -> DataFrame:
        once = predictions.select("day", "record_id", "label", "prediction").distinct()
        labelled = F.col("label").isin(*CLASSES)
        counts = once.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("prediction") == CLASSES[1], 1)).alias("n_flagged"),
            F.count(F.when(labelled, 1)).alias("n_labelled"),
            F.count(F.when(labelled & (F.col("prediction") == F.col("label")), 1)).alias("n_correct"))
        return counts.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_labelled")))

    def figures(self, spark: SparkSession) -> DataFrame:
        """``day, n_records, n_flagged, n_labelled, n_correct, accuracy`` so far."""
        return read_or_empty(spark, f"{self.root}/figures", FIGURES_SCHEMA).select(
            "day", "n_records", "n_flagged", "n_labelled", "n_correct", "accuracy")
