"""Landed mail records: de-duplication, label encoding and examples.

``mail_records`` may hold re-delivered copies of a record (same
``record_id``, identical columns). Every consumer sees one row per
``record_id``. An example is a record with a message whose encoded label is
``"0"`` (ham) or ``"1"`` (spam).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASSES = ("0", "1")


def encode_label(label_raw: Column) -> Column:
    """``spam`` -> ``"1"``, ``ham`` -> ``"0"``, exact match; anything else,
    null included, is kept unchanged."""
    return (
        F.when(label_raw == "spam", F.lit("1"))
        .when(label_raw == "ham", F.lit("0"))
        .otherwise(label_raw)
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id``. Copies are identical in all columns, so equal
    rows are merged: this needs no sort, and filters still reach the scan."""
    return records.distinct()


def label_mapping(records: DataFrame) -> DataFrame:
    """Raw label -> encoded label, with the number of distinct records.

    Only ``(record_id, label_raw)`` pairs are de-duplicated, so message texts
    never travel through the shuffle.
    """
    pairs = records.select("record_id", "label_raw").distinct()
    return (
        pairs.groupBy("label_raw")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select("label_raw", encode_label(F.col("label_raw")).alias("label"), "n_records")
    )


def examples(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled examples of both channels: ``record_id, channel, text, label``
    and the columns ``keep``."""
    deduped = dedupe_records(records.select("record_id", "channel", "message", "label_raw", *keep))
    return (
        deduped.select(
            "record_id",
            "channel",
            *keep,
            F.col("message").alias("text"),
            encode_label(F.col("label_raw")).alias("label"),
        )
        .filter(F.col("text").isNotNull() & F.col("label").isin(*CLASSES))
    )


def distinct_classes(records: DataFrame) -> DataFrame:
    """Encoded labels of the training channel with record counts and their
    0-based rank in code-point order."""
    pairs = (
        records.filter((F.col("channel") == "train") & F.col("label_raw").isNotNull())
        .select("record_id", encode_label(F.col("label_raw")).alias("label"))
        .distinct()
    )
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_records"))
    # The ranking window runs after the aggregation, over one row per label.
    rank = F.row_number().over(Window.orderBy("label")) - 1
    return counts.select("label", "n_records", rank.cast("int").alias("rank"))


def train_test_overlap(example_rows: DataFrame) -> DataFrame:
    """Test examples whose exact text also occurs among training examples.

    Training texts are first reduced to one row per text with their copy
    counts by label, so a text shared by a huge number of training rows is
    counted map-side and never multiplies rows; each test row then meets at
    most one row. Both sides are keyed by the SHA-256 digest of the text, so
    the shuffle carries 32 bytes per row instead of whole messages; digest
    equality stands in for byte equality.
    """
    digest = F.unhex(F.sha2(F.col("text"), 256))
    train = (
        example_rows.filter(F.col("channel") == "train")
        .select(digest.alias("digest"), "label")
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("n_train_copies"),
            F.count(F.when(F.col("label") == CLASSES[1], 1)).alias("n_second"),
        )
    )
    test = example_rows.filter(F.col("channel") == "test").select(
        "record_id", digest.alias("digest"), "label"
    )
    joined = test.join(train, "digest", "inner")
    n_same = F.when(
        F.col("label") == CLASSES[1], F.col("n_second")
    ).otherwise(F.col("n_train_copies") - F.col("n_second"))
    return joined.select("record_id", "n_train_copies", n_same.alias("n_same_label"))
