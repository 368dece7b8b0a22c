"""Jobs over the raw line stream stored as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.sources import envelopes as E
from mailsift.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_lines")


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every valid line, in order, with its raw fields."""
    return E.decode_envelopes(_lines(spark, data_dir))


def bind_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records bound to subject, message and label."""
    decoded = E.decode_envelopes(_lines(spark, data_dir), keep=("line_id", "channel", "received_at"))
    return E.bind_records(decoded)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not JSON objects of objects, and malformed records."""
    return E.ingest_rejects(_lines(spark, data_dir))


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected records per line."""
    return E.line_summary(_lines(spark, data_dir))
