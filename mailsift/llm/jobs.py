"""The operators applied to the tables of a data folder, each with the settings
used in production. Every job takes ``(spark, data_dir)`` and covers whole
tables and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (bpe, chat, embedding_dedup, exact_dedup, hard_negatives, packing, passage_dedup, periodic_runs, simhash,
                          substring_dedup, token_counts, toxicity, warc)
from mailsift.llm.tables import documents, spaced_words, text_bytes, texts, tokenizer_file
from mailsift.session import scratch_path

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
MOST_TOKENS = 512


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of
    the piece's ids."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, most_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the SHA-256 of its text without
    white space."""
    docs = documents(spark, data_dir)
    digests = texts(docs).select("doc_id", F.sha2(exact_dedup.without_white_space("text"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    coded = bpe.decode(bpe.encode(documents(spark, data_dir), tokenizer), tokenizer)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that aren't held out."""
    return toxicity.toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return chat.perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, and whether it is over the model's limit."""
    counts = token_counts.token_counts(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the long passages of earlier ones."""
    kept = substring_dedup.without_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced_words(text_bytes(F.col("text"))), 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near copies and the one of each group that stays."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.9)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages that occur twice."""
    kept = passage_dedup.without_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it reads back from the WARC archives it was written to."""
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return warc.read_archives(spark, path, payloads=False).drop("url")


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest run, and digests of all runs
    and of the text with each run cut to one period."""
    found = periodic_runs.periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.withColumns({"longest": F.array_max(order), "lines": F.array_join(lines, "")})
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return longest.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"), F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every 50th vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)
