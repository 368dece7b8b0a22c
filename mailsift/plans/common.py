"""Inputs shared by the jobs: examples, stop lists and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators.featurize import Featurizer, featurizer
from mailsift.sources.records import examples
from mailsift.sources.tables import read_table, stop_lists


def mail_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_id, channel, text, label`` for both channels."""
    return examples(read_table(spark, data_dir, "mail_records"))


def default_featurizer(spark: SparkSession, data_dir: str, normalize: bool = True) -> Featurizer:
    first, second = stop_lists(spark, data_dir)
    return featurizer(first, second, normalize=normalize)


def featurized_examples(spark: SparkSession, data_dir: str, channel: str | None = None,
                        normalize: bool = True, featurizer: Featurizer | None = None) -> DataFrame:
    """Examples with their sparse vectors, optionally of one channel.

    The channel filter is applied before de-duplication so it reaches the
    Parquet scan.
    """
    records = read_table(spark, data_dir, "mail_records")
    if channel is not None:
        records = records.filter(records.channel == channel)
    fz = featurizer or default_featurizer(spark, data_dir, normalize)
    return fz.transform(examples(records))
