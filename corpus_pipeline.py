"""Preparing a training corpus: from documents to packed token sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before
it kept; ``run`` writes every stage's result as Parquet and reads it again. All
stages but the last return the columns of ``documents``. Rows that share a
``doc_id`` share its fate.

Null and empty texts pass all stages as empty texts, of which one stays; very long
texts are read whole. Rows without a ``doc_id`` can't be told apart, so no stage
drops them but the last, which packs documents by id. An empty table gives no rows,
and other columns, whatever their names, are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import exact_dedup, packing, simhash, substring_dedup, toxicity
from mailsift.llm.jobs import WORD_TOKENIZER
from mailsift.llm.tables import documents, tokenizer_file
from mailsift.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't call toxic."""
    score = toxicity.scorer(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(score(F.col("text")) < 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The longest document of each group of equal texts."""
    dropped = exact_dedup.exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies by SimHash."""
    found = simhash.near_duplicates(docs, shingle=3, most_bits=3)
    dropped = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that earlier documents hold."""
    kept = substring_dedup.without_repeats(docs).where("n_removed > 0").select("doc_id", "text").alias("kept")
    text = F.coalesce("kept.text", "docs.text")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return docs.alias("docs").join(kept, F.col("docs.doc_id") == F.col("kept.doc_id"), "left").select(
        *(changed.get(name, F.col(f"docs.`{name}`")).alias(name) for name in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 2048, ready for training."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of a data folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
