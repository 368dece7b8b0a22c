"""WARC archives, repeating stretches and hard negatives against plain versions of
their definitions, on small made-up tables with odd rows."""

import hashlib
import io
import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from mailsift.llm import hard_negatives, jobs, periodic_runs, warc
from mailsift.session import scratch_path


def pages_frame(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, html string, digest string").repartition(3)


def test_archives_give_back_every_page(spark):
    long, short = "<p>gleich</p>" * 90, "<p>short</p>"
    html = [None, "", long, short, long, short, "x" * 3_000_000, warc.SEPARATOR * 200, "WARC/1.1\r\n\r\n", long, "ü" * 499, "ü" * 500, "ü" * 500]
    html += [f"<html><body>page {i} {'word ' * (i % 50)}</body></html>" for i in range(400)]
    rows = [(i - 5, [None, "", "http://a/\r\nX: y", "http://a/ü?q=1#top"][i % 4], text) for i, text in enumerate(html)]
    path = scratch_path(spark, "archives")
    warc.write_archives(pages_frame(spark, [*rows, (None, "no id", "x"), rows[2], rows[9]]), path, archive_bytes=1 << 20)
    found = warc.read_archives(spark, path).collect()
    assert Counter(r.page_id for r in found) == Counter([*(r[0] for r in rows), rows[2][0], rows[9][0]])
    for r in found:
        payload = (rows[r.page_id + 5][2] or "").encode()
        holder = max(i for i, _, text in rows if (text or "").encode() == payload) if len(payload) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.page_id else ("revisit", holder))
        assert r.payload == (payload if holder == r.page_id else None)
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(path).select("content").collect()]
    assert any(f.startswith(b"\x5d\x2a\x4d\x18") for f in files) and len(files) > 1


def test_single_records_of_an_archive_can_be_read_alone(spark):
    text = b"".join(b"<p>%d</p>" % i for i in range(3000))
    frames = list(warc.frames(iter([text + b"%d" % i for i in range(300)])))
    words = zstandard.ZstdCompressionDict(frames[0][8:])
    assert zstandard.ZstdDecompressor(dict_data=words).decompress(frames[200]) == text + b"199"


def test_damaged_payloads_are_noticed(spark):
    page = {"page_id": 1, "url": None, "payload": b"abc", "payload_bytes": 3, "digest": hashlib.sha1(b"abd").hexdigest(), "refers_to": None}
    content = b"".join(warc.frames(iter([warc.page_record(page, "2026-01-01T00:00:00Z")])))
    with pytest.raises(ValueError, match="damaged"):
        [warc.page_of(*found) for found in warc.warc_records(content)]


def test_an_empty_table_makes_empty_archives(spark):
    path = scratch_path(spark, "archives")
    warc.write_archives(pages_frame(spark, [(1, "", "")]).limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def plain_runs(words, least_repeats=4, least_words=6):
    """Every run by trying all periods and stretches."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least_words, least_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(seed):
    """A made-up text of random words and repeated pieces."""
    random.seed(seed)
    words = []
    for _ in range(random.randint(0, 8)):
        piece = [random.choice("abcdefgh"[: random.randint(1, 8)]) for _ in range(random.randint(1, random.choice([3, 9, 40])))]
        words += (piece * random.randint(1, 9))[: random.randint(1, 400)]
    return words


@pytest.mark.parametrize("least_repeats, least_words", [(4, 6), (2, 2), (3, 20)])
def test_runs_match_all_periods_and_stretches(least_repeats, least_words):
    documents = [repetitive(seed) for seed in range(150)] + [["a"] * 3000, [], ["a"], list("ab") * 700 + list("b") * 30]
    encoded = [[word.encode() for word in words] for words in documents]
    found = periodic_runs.searched(list(range(len(encoded))), encoded, least_repeats, least_words)["runs"].to_pylist()
    for words, runs in zip(documents, found):
        assert [(r["start"], r["length"], r["period"]) for r in runs] == plain_runs(words, least_repeats, least_words)


def test_repeating_stretches_of_documents(spark):
    texts = [None, "", " \n", "a b\x0bc\x85 d", "buy now " * 5 + "today", "x " * 6 + "y\t" * 9, "ü x " * 9, *(" ".join(repetitive(s)) for s in range(40)), "w " * 200_000]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(4, texts[4], 2), (None, "a", 3)],
                                 "doc_id bigint, text string, runs int")
    found = jobs.repeating_stretches(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = (texts[r.doc_id] or "").encode().split()
        runs = plain_runs(words) if r.doc_id < len(texts) - 1 else [(0, 200_000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), start, length, period)
        assert r.exponent_milli == (math.floor(1000 * length / period) if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_negatives(rows, every, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
            if vector is not None and label is not None and i is not None and all(x is not None and math.isfinite(x) for x in vector)}
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in rows.items() if i != anchor)
        for positive_score, positive in [(-s, i) for s, i in scores if rows[i][0] == label][:positives]:
            fits = [(-s, i) for s, i in scores if rows[i][0] != label and 50 * positive_score <= -100 * s <= 95 * positive_score]
            out |= {(anchor, positive, rank + 1, i, positive_score, s) for rank, (s, i) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("size, scale, block", [(8, 1.0, 100), (3, 0.02, 1 << 15), (8, 1e6, 200)])
def test_hard_negatives_match_all_scores(spark, monkeypatch, size, scale, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    random.seed(size)
    rows = [(i, [random.gauss(0, scale) for _ in range(size)], random.choice([0, 0, 0, 1, 2, 3, -7])) for i in range(700)]
    rows[10:24] = [(i, rows[0][1], i % 3) for i in range(10, 24)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * size, 1), (1030, [float("-inf")] * size, 1),
             (1040, [1.0] * size, None), (1050, [], 1), (1060, [scale], 1), (1070, [0.0] * size, 5), (None, [1.0] * size, 1)]
    frame = spark.createDataFrame([(*row, 1) for row in [*rows, rows[0], rows[30]]], "vec_id bigint, embedding array<double>, label int, block int")
    found = hard_negatives.hard_negatives(frame.repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(rows, 10)


def test_thresholds_stop_the_search_early():
    """Few rows of a block score high; the others are never looked at."""
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 3, (20_000, 4)))
    vectors[:40] = [900, -900, 900, 0]
    lists = hard_negatives.SortedLists(np.arange(20_000), np.zeros(20_000, dtype=np.int64), vectors)
    lists.looks = lists.looks[:3] + [None]  # a fourth look would fail
    one = np.array([[hard_negatives.NONE]])
    _, _, ids, score = lists.best(np.array([-1]), np.array([0]), np.array([[2.0, -2.0, 1.0, 0.0]]), one, -(one + 1), 5, True)
    assert ids.tolist() == [0, 1, 2, 3, 4] and set(score) == {4500}


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
