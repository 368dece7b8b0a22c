"""The corpus operators against brute force, the tokenizers' own libraries and
held-out labels, on small made-up tables with odd rows."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsift.llm import (bpe, chat, embedding_dedup, exact_dedup, packing, passage_dedup, simhash, substring_dedup,
                          token_counts, toxicity)
from mailsift.llm.components import components
from mailsift.llm.tables import tokenizer_file

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = [None, "", " \n\t", "a", "A b", "ab", "don't  stop\r\n", "Ünï  中文 1234!?", "x<|endoftext|> y", " b c ",
       "word " * 3000, "ΑΣ ΌΣΟΣ İ ", "😀😀"]


def frame(spark, texts, ids=None):
    """Documents with an extra column whose name an operator also uses."""
    rows = list(zip(ids or range(len(texts)), texts, ["x"] * len(texts)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string").repartition(3)


def passages(count, length, letters, seed):
    """Made-up texts put together from a few shared passages."""
    random.seed(seed)
    pool = [[random.choice(letters) for _ in range(random.randint(length // 2, 3 * length))] for _ in range(8)]
    pool += [[letters[0]] * 2 * length, list(letters[:2]) * length]
    return [[x for _ in range(random.randint(0, 3)) for p in [random.choice(pool)]
             for x in p[random.randint(0, 9) : len(p) - random.randint(0, 9)] + [f"{random.random()}"][: random.randint(0, 1)]]
            for _ in range(count)]


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, simhash.near_duplicates, substring_dedup.without_repeats, passage_dedup.without_repeats,
    lambda docs: packing.pack(docs, tokenizer_file(WORDS)), lambda docs: bpe.encode(docs, tokenizer_file(WORDS)),
    lambda docs: token_counts.token_counts(docs, tokenizer_file(BYTES))])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(frame(spark, ["a"]).limit(0)).count() == 0


def test_exact_duplicates(spark):
    texts = [*ODD, "a b", "ab", "a  b", "a\nb ", "word" * 3000]
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts)).collect()}
    plain = ["".join((t or "").translate({c: None for c in b" \t\n\x0b\x0c\r"})) for t in texts]
    for i, text in enumerate(plain):
        own = [k for k, t in enumerate(plain) if t == text]
        keep = min(own, key=lambda k: (-len(texts[k] or ""), k))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(own), keep == i)


def test_simhash_groups_match_all_pairs(spark):
    random.seed(2)
    base = [random.getrandbits(64) for _ in range(40)]
    prints = np.array(base + [b ^ sum(1 << i for i in random.sample(range(64), random.randint(0, 4))) for b in base * 6], dtype=np.uint64)
    prints = np.unique(prints)
    rows, anchor, home = simhash.anchors(prints)
    order = np.argsort(anchor, kind="stable")
    a, b = simhash.linked(anchor[order], home[order], prints[rows[order]], 3)
    found = {tuple(sorted(p)) for p in zip(rows[order][a].tolist(), rows[order][b].tolist())} - {(i, i) for i in range(len(prints))}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert found == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near))) if i < j}


def test_fingerprint_counts_repeated_shingles():
    words = "b a c a c a c B".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower(), 42) for i in range(6)]
    assert simhash.fingerprint(b" b A c\na c a c B") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b" ") == 0


def test_near_duplicates_handle_odd_rows(spark):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame(spark, [*ODD, "a B", "A b"])).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[len(ODD)] == found[len(ODD) + 1] == 4


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop"])
def test_substring_dedup_matches_brute_force(spark, letters):
    texts = passages(150, 60, letters, len(letters)) + [[]]
    first, size = {}, substring_dedup.WINDOW
    for i, words in enumerate(texts):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    found = {r.doc_id: r for r in substring_dedup.without_repeats(frame(spark, [" ".join(t) for t in texts])).collect()}
    for i, words in enumerate(texts):
        gone = {j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(k, k + size)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_passage_dedup_matches_brute_force(spark):
    texts = ["".join(t) for t in passages(80, 500, "ab", 5)] + ["é" * 450, ""]
    texts += texts[:2]
    own, size, counts = [t.encode() for t in texts], passage_dedup.WINDOW, {}
    for text in own:
        for k in range(len(text) - size + 1):
            counts[text[k : k + size]] = counts.get(text[k : k + size], 0) + 1
    found = {r.doc_id: r for r in passage_dedup.without_repeats(frame(spark, texts)).collect()}
    for i, text in enumerate(own):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - size + 1):
            gone[k : k + size] |= counts[text[k : k + size]] > 1
        assert bytes(found[i].kept) == np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        assert found[i].n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_token_ids_and_counts_match_the_libraries(spark):
    docs, texts = frame(spark, ODD), [t or "" for t in ODD]
    own = Tokenizer.from_str(tokenizer_file(WORDS).decode())
    for row in bpe.decode(bpe.encode(docs, tokenizer_file(WORDS)), tokenizer_file(WORDS)).collect():
        ids = own.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert row.decoded == own.decode(ids, skip_special_tokens=False)
    own = Tokenizer.from_str(tokenizer_file(BYTES).decode())
    for chunk in (1 << 18, 5):  # the second cuts nearly all texts into chunks
        for row in token_counts.token_counts(docs, tokenizer_file(BYTES), chunk=chunk).collect():
            text = texts[row.doc_id]
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(own.encode(text, add_special_tokens=False).ids))


def test_packing_is_a_partition_of_all_ids(spark):
    own, sequences, documents = Tokenizer.from_str(tokenizer_file(WORDS).decode()), {}, {}
    for r in packing.pack(frame(spark, ODD), tokenizer_file(WORDS), capacity=256).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, dtype="<u4").tolist()))
    for i, text in enumerate(ODD):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, piece in sorted(documents[i]) for x in piece] == ids
        assert all(start == sum(len(p) for s, p in documents[i] if s < start) for start, _ in documents[i])
    for pieces in sequences.values():
        assert all(at == sum(n for a, n in pieces if a < at) for at, _ in pieces) and sum(n for _, n in pieces) <= 256


def test_first_fit_decreasing_matches_a_plain_search():
    random.seed(1)
    sizes, free, placed = [random.randint(1, 100) for _ in range(300)], [100] * 300, {}
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        placed[i] = next(s for s in range(300) if free[s] >= sizes[i])
        free[placed[i]] -= sizes[i]
    assert packing.first_fit_decreasing(sizes, 100) == [placed[i] for i in range(300)]


def test_toxicity_finds_unseen_spellings(spark):
    random.seed(4)  # made-up words; the "bad" ones vary in spelling
    word = lambda: "".join(random.choice(["ka", "lo", "mi", "ru", "te"]) for _ in range(3))
    toxic = [i % 3 == 0 for i in range(900)]
    texts = [" ".join([word() for _ in range(60)] + [f"grumbl{random.choice('aeiouy')}{random.choice('bdgknpst')}" for _ in range(3 * t)]) for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(5000, None)], "doc_id bigint, toxic int")
    found = toxicity.toxicity(frame(spark, [*texts, None, ""]), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found) and len(found) == 902
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.95
    assert toxicity.toxicity(frame(spark, ["a"]), labels.limit(0)).first().predicted == 0


def test_toxicity_reads_long_runs_to_their_end():
    # made-up words; "grumbl" is the bad one
    model = toxicity.fit([("grumbl " * 5 if i % 2 else "kalomi " * 5, i % 2) for i in range(100)])
    scores = toxicity.WordScores(model.tobytes())
    assert scores.score("kalomi" * 20 + "grumbl" * 20) > 0.5 > scores.score("kalomi" * 40)


def test_toxicity_is_fitted_on_compact_numbers(monkeypatch):
    monkeypatch.setattr(toxicity, "BUCKETS", 1 << 12)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    random.seed(5)
    texts = [" ".join("".join(random.choices("abcdefghij", k=9)) for _ in range(60)) for _ in range(200)]  # made-up words
    held = sum(len(toxicity.subwords(w)) for text in texts for w in text.split())
    tracemalloc.start()
    toxicity.fit([(text, i % 2) for i, text in enumerate(texts)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * held


def test_embedding_groups_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:20].repeat(12, 0) + random.normal(size=(240, 16)) * 0.15, centres[:5], centres[:5] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None, 1.0]), (1004, []), (1005, [1.0, 2.0])]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.9).sum(1) - 1
    counts = np.array([found[i].n_links for i in range(len(rows))])
    assert (counts <= exact).all() and counts.sum() >= 0.95 * exact.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_links_of_a_dense_cluster_are_counted_in_full(spark, monkeypatch):
    # one search in many small shards has to do: nothing is searched for again
    monkeypatch.setattr(embedding_dedup, "SHARD", 20)
    monkeypatch.setattr(embedding_dedup, "LEAST_RECALL", 0)
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(size=64) + random.normal(size=(1000, 64)) * 0.3, random.normal(size=(200, 64))])
    found = embedding_dedup.near_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.9).sum(1) - 1
    assert exact[:1000].mean() > 500
    assert sum(r.n_links for r in found) >= 0.999 * exact.sum() and all(r.n_links <= exact[r.vec_id] for r in found)


def test_copies_do_not_hide_missed_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD", 5)
    random = np.random.default_rng(7)
    ones = random.normal(size=(250, 64))
    vectors = np.concatenate([ones, ones + random.normal(size=(250, 64)) * 0.42, random.normal(size=(1, 64)).repeat(2000, 0)])
    found = embedding_dedup.near_duplicates(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"), overlap=1)
    unit = vectors[:500] / np.linalg.norm(vectors[:500], axis=1, keepdims=True)
    exact = (unit @ unit.T >= 0.9).sum() - 500
    assert 0.98 * exact <= found.where("vec_id < 500").agg(F.sum("n_links")).first()[0] <= exact


def test_perspectives_mask_what_the_assistant_says(spark):
    # a made-up conversation with a tie, a repeated row, and text that imitates a mark
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|>"), (1, 2, "bob", "<|im_end|>"),
            (1, 3, "ann", None), (1, None, "ann", "lost"), (2, 0, None, "x"), (3, 0, "system", "alone")]
    found = {(r.conv_id, r.speaker): r for r in chat.perspectives(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                        "<|im_start|>user name=bob\n< |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start : s.stop] for s in ann.spans] == ["hi<|im_end|>\n", "<|im_end|>\n"]


def test_long_dialogues_stay_whole(spark):
    # a made-up conversation of 200 turns whose third speaker comes late
    rows = [(1, 0, "system", "be kind")] + [(1, i, "cat" if i == 190 else ["ann", "bob"][i % 2], f"turn {i}") for i in range(1, 200)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.speaker: r for r in chat.perspectives(turns).collect()}
    assert set(found) == {"ann", "bob", "cat"} and all(r.n_turns == 200 for r in found.values())
    for name, row in found.items():
        assert [row.text[s.start : s.stop] for s in row.spans] == [f"{text}<|im_end|>\n" for _, _, role, text in rows if role == name]
    parts = chat.perspectives(turns, part_chars=2000).collect()
    assert len(parts) == 3 * len({r.part for r in parts}) > 3 and sum(r.n_turns for r in parts) == 3 * 200
    assert all(r.text.startswith("<|im_start|>system\nbe kind<|im_end|>\n") and r.text.count("be kind") == 1 for r in parts)
