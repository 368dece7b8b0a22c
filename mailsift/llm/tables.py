"""Reading the corpus tables, and small helpers that several operators share."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from mailsift.session import scratch_path


#: Bytes of a table that a task hands to Python at once. Texts grow several times
#: when they are taken apart there, and every core of an executor holds a batch.
BATCH_BYTES = 8 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder. Also lets this session's tasks hand smaller
    batches to Python, which suits long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text`` (null text: empty), whatever
    other columns the input has. Rows without a ``doc_id`` can't be named in a
    result, so every operator leaves them out."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes(F.col("text")).alias("text")
    )


def text_bytes(text: Column) -> Column:
    return F.coalesce(text.cast("string").cast("binary"), F.lit(b""))


@F.arrow_udf(BinaryType())
def spaced_words(text: pa.Array) -> pa.Array:
    """The white-space separated words of UTF-8 bytes, joined by single spaces."""
    return pa.array([b" ".join(x.as_py().split()) for x in text], pa.binary())


def saved(frame: DataFrame) -> DataFrame:
    """The frame computed once and stored as a table under ``spark.checkpoint.dir``,
    so a lost executor costs no recomputation of what came before. It grows with
    the corpus, so joins shuffle it at every size."""
    path = scratch_path(frame.sparkSession, "saved")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path).hint("merge")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file (a few MB, fixed), read where the job
    starts and sent to the tasks with the function that uses it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
