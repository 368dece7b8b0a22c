"""Setting mail aside for scoring as it arrives, for good."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import message_terms
from mailsift.operators.featurize import Featurizer
from mailsift.operators.split import hold_out_by_hash
from mailsift.sources.records import examples
from mailsift.sources.store import read_or_empty
from mailsift.streaming.jobs import write_partition
from mailsift.streaming.pooled import PooledJob

EXAMPLES_SCHEMA = "record_id bigint, text string, label string, epoch bigint"


@dataclass
class HoldoutStream(PooledJob):
    """Deals arriving training mail to a ``train`` and a ``holdout`` table.

    A message's side follows from its terms, in order, so messages that a model
    can't tell apart never land on both sides, and a side never changes. Nothing is
    kept in memory between micro-batches: a record that is delivered again may be
    stored again, and readers see it once.
    """

    featurizer: Featurizer
    root: str
    test_size: float = 0.2
    seed: int = 0

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        mail = examples(batch.filter(F.col("channel") == "train"))
        terms = message_terms(F.col("text"), self.featurizer.first_stop_words, self.featurizer.second_stop_words)
        # Terms hold no spaces, so different lists give different keys.
        dealt = hold_out_by_hash(mail, F.array_join(terms, " "), self.test_size, self.seed).persist()
        try:
            for side, held in (("train", False), ("holdout", True)):
                rows = dealt.filter(F.col("is_holdout") == held).select("record_id", "text", "label")
                write_partition(rows, f"{self.root}/{side}", batch_id)
        finally:
            dealt.unpersist()

    def examples(self, spark: SparkSession, side: str) -> DataFrame:
        """``record_id, text, label`` of the side ``train`` or ``holdout``."""
        return read_or_empty(spark, f"{self.root}/{side}", EXAMPLES_SCHEMA).drop("epoch").distinct()

    def sides(self, spark: SparkSession) -> DataFrame:
        """``record_id, is_holdout`` of every example so far."""
        train, held = (read_or_empty(spark, f"{self.root}/{side}", EXAMPLES_SCHEMA).select("record_id").distinct()
                       for side in ("train", "holdout"))
        return train.withColumn("is_holdout", F.lit(False)).unionByName(held.withColumn("is_holdout", F.lit(True)))
