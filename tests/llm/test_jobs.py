"""The corpus jobs and the pipeline on whole tables made for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mailsift.llm import chat, jobs
from mailsift.llm.tables import tokenizer_file
from mailsift.session import scratch_path

MIDDLE = "fresh bread 77777"
TOXIC, CLEAN = ["you idiot", "stupid moron", "hateful trash"], ["good morning", "fresh bread", "quiet river"]


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents with copies, near copies, a shared passage, insults and odd
    rows, and columns whose names the stages use themselves."""
    random.seed(5)
    plain = lambda n: " ".join(random.choice(CLEAN) + f" {random.randint(0, 9999)}" for _ in range(n))
    shared = plain(15) + " " + MIDDLE + " " + plain(15)
    texts = [plain(60) for _ in range(300)]
    toxic = [f"{plain(3)} {random.choice(TOXIC)} {plain(3)}" for _ in range(120)]
    texts += [texts[0], texts[0] + " ", texts[1] + " end", None, "", " ", f"{plain(30)} {shared} {plain(30)}", f"{plain(30)} {shared} {plain(30)}", "long " * 50_000]
    rows = [(i, text, "en", "web", len(text or ""), "x", "y") for i, text in enumerate(texts + toxic)]
    path = scratch_path(spark, "corpus")
    spark.createDataFrame([*rows, (None, "good morning", "en", "web", 12, "x", "y")],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint, _kept string, keep_id string").repartition(
        4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= len(texts))) for i in range(len(rows)) if i % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, [r[1] for r in rows], len(texts)


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    path, texts, clean = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), [set(range(len(texts)))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = scratch_path(spark, name)
        stage(spark, docs, path).write.parquet(out)
        before, docs = docs, spark.read.parquet(out)
        assert docs.columns == before.columns and docs.where("doc_id IS NULL").count() == 1
        kept.append({r.doc_id for r in docs.where("doc_id IS NOT NULL").collect()})
    toxicity, exact, near, passages = kept[1:]
    assert len(toxicity & set(range(clean))) >= 0.97 * clean and len(toxicity - set(range(clean))) <= 15
    assert {0, 300, 301} & exact == {301} and len({303, 304, 305} & exact) == 1
    assert len({1, 302} & near) == 1 and passages == near
    changed = docs.where("doc_id = 307").first()
    assert MIDDLE not in changed.text and changed.n_chars == len(changed.text) and changed._kept == "x"
    assert MIDDLE in docs.where("doc_id = 306").first().text
    assert docs.where("doc_id = 308").first().n_chars <= 250_000


def test_the_pipeline_packs_whatever_is_left(spark, folder):
    path, texts, _ = folder
    packed = corpus_pipeline.run(spark, path).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(packed) > 280 and all(r.n == r["all"] for r in packed)


def test_digests_of_texts(spark, folder):
    path, texts, _ = folder
    tokenizer = Tokenizer.from_str(tokenizer_file(jobs.WORD_TOKENIZER).decode())
    tokenizer.no_truncation()
    for r in jobs.bpe_round_trip(spark, path).where("doc_id % 25 = 0 OR doc_id BETWEEN 300 AND 308").collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    for r in jobs.exact_groups(spark, path).collect():
        text = "".join((texts[r.doc_id] or "").split())
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.repeated_bytes(spark, path).where("n_removed = 0").collect():
        assert r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    for r in jobs.repeated_passages(spark, path).where("n_removed = 0").collect():
        assert r.kept_sha256 == hashlib.sha256(" ".join((texts[r.doc_id] or "").split()).encode()).hexdigest()


def test_rows_and_columns_of_the_other_jobs(spark, folder):
    path, texts, _ = folder
    for job, columns in {
        jobs.packed_sequences: {"doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"},
        jobs.simhash_groups: {"doc_id", "fingerprint", "component_id"},
        jobs.toxicity_scores: {"doc_id", "held_out", "score", "predicted"},
        jobs.document_token_counts: {"doc_id", "n_bytes", "n_tokens", "over_limit"},
    }.items():
        found = job(spark, path)
        assert columns <= set(found.columns) and found.select("doc_id").distinct().count() == len(texts)


def test_a_name_with_a_line_break_stays_in_its_header(spark):
    # made-up turns
    turns = spark.createDataFrame([("c", 0, "ann\nhello", "hi"), ("c", 1, "bo", "yes")], "conv_id string, turn int, role string, text string")
    text = {r.speaker: r.text for r in chat.perspectives(turns).collect()}["bo"]
    assert text.startswith("<|im_start|>user name=ann hello\nhi<|im_end|>")
    assert chat.perspectives(turns.limit(0)).count() == 0
