"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams, so a
misspelling that was never seen in training shares most of a known word's
vector. A passage is the average of its words, and a linear softmax tells toxic
from clean. Embeddings and softmax are trained together. A text is as toxic as
its worst passage, so a few words aren't diluted in a long text: training starts
from the average over a text's passages and moves its weight step by step to the
passages that score highest.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mailsift.llm.tables import texts
from mailsift.llm.word_ids import only_table

#: Labelled texts of each class that the model is fitted on, at most.
MOST_PER_CLASS = 4000
#: One text in FOLDS is held out from training.
FOLDS = 5
BUCKETS, DIMENSIONS, PASSAGE = 1 << 18, 8, 12
STEPS, RATE, SHRINK = 100, 0.3, 1e-4
#: An n-gram that fewer training texts hold keeps a zero vector.
LEAST_TEXTS = 12
#: Words that a process keeps at most (about 40 MB) before it starts anew.
MOST_WORDS = 250_000
WORD = re.compile(r"[^\W_]+")
#: Letters that are read as one word; the pieces of a longer run share OVERLAP of them.
LONGEST, OVERLAP = 64, 16


def words_of(text: str) -> list[str]:
    """The lower-case words of a text, runs without spaces in overlapping pieces."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, max(1, len(w) - OVERLAP), LONGEST - OVERLAP)]


def subwords(word: str) -> list[int]:
    """The buckets of a word's character 3- to 5-grams and of the word itself."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in (*grams, marked)]


def subwords_of(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subwords of all words in turn, and how many each word has."""
    gram, sizes = array("i"), array("i")
    for word in words:
        own = subwords(word)
        gram.extend(own)
        sizes.append(len(own))
    return np.frombuffer(gram, dtype=np.intc), np.frombuffer(sizes, dtype=np.intc)


def fit(labelled: Iterable[tuple[str, int]]) -> np.ndarray:
    """The toxic class's lead over the clean class for each bucket, and for the
    bias last: what a trained model's embeddings and softmax come to.

    Texts are read once and kept as numbers of 4 bytes for each word, and for each
    subword of a distinct word."""
    numbers: dict[str, int] = {}
    numbers_of, classes = [], []
    for text, label in labelled:
        numbers_of.append(np.array([numbers.setdefault(w, len(numbers)) for w in words_of(text)] or [0], dtype=np.int32))
        classes.append(label)
    labels = np.array(classes, dtype=float)
    base = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(np.unique(labels)) < 2:
        return np.r_[np.zeros(BUCKETS), base if len(labels) else -20.0].astype(np.float32)

    gram, sizes = subwords_of(numbers or [""])
    del numbers
    ends = np.cumsum(sizes)
    held = np.zeros(BUCKETS)
    for own in numbers_of:
        used = np.unique(own)
        held[np.unique(np.concatenate([gram[a:b] for a, b in zip(ends[used] - sizes[used], ends[used])]))] += 1
    known = held >= LEAST_TEXTS
    # Indices of full width from here on: every step would widen them again
    gram, gram_word = gram.astype(np.intp), np.repeat(np.arange(len(sizes)), sizes)

    word = np.concatenate(numbers_of, dtype=np.intp)
    begins = [range(0, len(own), PASSAGE) for own in numbers_of]
    offsets = np.cumsum([0, *(len(own) for own in numbers_of[:-1])])
    starts = np.concatenate([np.array(b) + o for b, o in zip(begins, offsets)])
    text_of = np.repeat(np.arange(len(labels)), [len(b) for b in begins])
    first = np.flatnonzero(np.r_[True, text_of[1:] != text_of[:-1]])
    lengths = np.diff(np.r_[starts, len(word)])
    del numbers_of

    random = np.random.default_rng(1)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None]
    softmax = random.normal(0, 0.1, (2, DIMENSIONS))
    bias, seen = np.array([0.0, base]), [np.full(BUCKETS, 1e-8), np.full(2, 1e-8)]
    weight = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    for step in range(STEPS):
        lead = softmax[1] - softmax[0]
        words = np.bincount(gram_word, (embeddings @ lead)[gram], len(sizes)) / sizes
        passages = np.add.reduceat(words[word], starts) / lengths
        sharp = np.exp(np.minimum(20, 0.2 * step) * (passages - np.maximum.reduceat(passages, first)[text_of]))
        share = sharp / np.add.reduceat(sharp, first)[text_of]
        score = np.add.reduceat(share * passages, first) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-score)) - labels) * weight
        by_word = np.bincount(word, np.repeat(error[text_of] * share / lengths, lengths), len(sizes)) / sizes
        slope = np.bincount(gram, by_word[gram_word], BUCKETS) * known
        towards = slope @ embeddings
        # AdaGrad: each bucket has its own rate, so rare n-grams learn as fast as common ones
        seen[0] += slope**2
        embeddings -= RATE * (slope / np.sqrt(seen[0]))[:, None] * lead / max(np.linalg.norm(lead), 1e-6) + SHRINK * embeddings
        softmax += RATE * 0.1 * np.outer([1, -1], towards / max(np.linalg.norm(towards), 1e-6)) * (step < STEPS // 2)
        seen[1] += error.sum() ** 2
        bias += RATE * np.array([1, -1]) * error.sum() / np.sqrt(seen[1])
    return np.r_[embeddings @ (softmax[1] - softmax[0]), bias[1] - bias[0]].astype(np.float32)


class WordScores(dict):
    """The score of a lower-case word under a fitted model."""

    def __init__(self, model: bytes):
        super().__init__()
        self.buckets = np.frombuffer(model, dtype=np.float32)

    def __missing__(self, word: str) -> float:
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = score = float(self.buckets[subwords(word)].mean())
        return score

    def score(self, text: str) -> float:
        words = words_of(text)
        if not words:
            return 0.0  # nothing in it can be toxic
        scores = np.fromiter(map(self.__getitem__, words), dtype=float, count=len(words))
        starts = np.arange(0, len(words), PASSAGE)
        worst = (np.add.reduceat(scores, starts) / np.diff(np.r_[starts, len(words)])).max()
        return float(1 / (1 + np.exp(-np.clip(worst + self.buckets[-1], -30, 30))))


def word_scores(model: bytes) -> WordScores:
    return only_table(("scores", model), lambda: WordScores(model))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> bytes:
    """A model fitted in one task on at most ``most_per_class`` texts of each
    class, chosen by a hash of their ids. Held-out rows never take part."""
    usable = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    usable = usable.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = [
        usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
        for label in (0, 1)
    ]

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(x["doc_id"], x["toxic"], x["text"]) for batch in batches for x in batch.to_pylist()]
        model = fit((text.decode("utf-8", "replace"), toxic) for _, toxic, text in sorted(rows))
        yield pa.record_batch({"model": pa.array([model.tobytes()], pa.binary())})

    few = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * most_per_class ids
    made = texts(docs).join(few, "doc_id").repartition(1).mapInArrow(fit_all, "model binary").first()
    return made["model"] if made else fit([]).tobytes()


def scorer(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> Callable[[Column], Column]:
    """A function that scores a text column with a model fitted on these labels."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, most_per_class))

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        scores = word_scores(model.value)
        return pa.array([scores.score(x.as_py()) for x in text], pa.float64())

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))


def toxicity(docs: DataFrame, labels: DataFrame, most_per_class: int = MOST_PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every
    document. Only the text enters the score.

    Null, empty and wordless texts score 0. With labels of one class every other
    text gets that class's share; without labels, 0. Repeated rows are scored each;
    rows without a ``doc_id`` are left out; an empty table gives no rows.
    """
    score = scorer(docs, labels, most_per_class)
    return texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
