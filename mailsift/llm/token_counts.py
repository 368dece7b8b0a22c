"""Token counts from a byte-pair tokenizer compiled to a finite-state transducer.

A text's tokens are counted without building them. After every byte of a word,
the encoding of the word so far has one last token, and a sequence of tokens is
an encoding exactly if each two neighbours stay apart when encoded together. So
the last token is found among the vocabulary's tokens that end there, from what
held at the places where they begin. Only places from which a token may still
go on matter: their text, last tokens and relative counts are the state. Each
transition carries the change of the token count. Transitions are compiled when
first met and kept.

A space after a character that isn't white space always begins a new word, in
whatever state the text before it ended. A chunk of a long text therefore maps
any state before it to a state after it by three parts: the head before its
first such space, the count up to its last, and the tail. These maps compose in
any grouping, so chunks are counted in parallel and composed in order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.tables import texts
from mailsift.llm.word_ids import load, only_table

#: Characters of a text that one row counts; longer texts are cut and composed.
CHUNK = 1 << 18
#: Words and transitions that a process keeps at most before it starts anew.
MOST_KEPT = 1_000_000
#: The byte-level tokenizer's split pattern.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATIN = re.compile("[\x20-\u024f]*")
UNMERGED = 1 << 60
#: Where a space doesn't begin a new word.
JOINED = re.compile(r"\s ")
BEGINS = regex.compile(r"(?<=\S) ")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the tokens of single words (byte strings that the tokenizer's split
    pattern leaves whole)."""

    def __init__(self, vocabulary: set[bytes], ranks: dict[tuple[bytes, bytes], int]):
        self.vocabulary, self.ranks = vocabulary, ranks
        self.begins = {token[:n] for token in vocabulary for n in range(1, len(token))}
        self.made_of = {a + b: (a, b) for a, b in sorted(ranks, key=ranks.__getitem__, reverse=True)}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        # a state: the open text, and each place in it where a longer token may
        # begin, with the last token before it and the count relative to the end
        self.states = [(b"", ((0, b"", 0),))]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one side of a token while it is merged, each
        with the rank of the merge that takes it up."""
        key = token, side
        if key not in self.edges:
            self.edges[key] = parts = [(token, UNMERGED)]
            while parts[-1][0] in self.made_of:
                pair = self.made_of[parts[-1][0]]
                parts.append((pair[side], self.ranks[pair]))
        return self.edges[key]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together:
        no merge across their border comes before both sides have grown on. Of
        equal merges, the leftmost comes first."""
        pair = left, right
        if pair not in self.apart:
            self.apart[pair] = not any(
                (rank := self.ranks.get((a, b), UNMERGED)) < until_a and rank <= until_b and rank < UNMERGED
                for a, until_a in self.edge(left, 1) for b, until_b in self.edge(right, 0)
            )
        return self.apart[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of a state and a byte: next state, change of the count."""
        open_text, places = self.states[state]
        text = open_text + bytes([byte])
        for at, last, count in places:
            token = text[at:]
            if token in self.vocabulary and (not last or self.stay_apart(last, token)):
                break
        else:
            raise ValueError(f"no token ends at {text!r}; the vocabulary lacks single bytes")
        change = count + 1
        places = [p for p in places if text[p[0] :] in self.begins] + [(len(text), token, change)]
        cut = places[0][0]
        new = text[cut:], tuple((at - cut, last, count - change) for at, last, count in places)
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        self.steps[state << 8 | byte] = step = self.numbers[new], change
        return step

    def count(self, word: bytes) -> int:
        if len(self.steps) > MOST_KEPT:
            self.reset()
        state = total = 0
        for byte in word:
            step = self.steps.get(state << 8 | byte) or self.compile(state, byte)
            state, change = step
            total += change
        return total


class SpacedWords(dict):
    """The token count of a space and the text up to the next space."""

    def __init__(self, tokenizer: bytes):
        super().__init__()
        model, letters = json.loads(tokenizer), byte_letters()
        unpack = lambda token: bytes(letters[c] for c in token)
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.transducer = Transducer(
            {unpack(token) for token in model["model"]["vocab"] if all(c in letters for c in token)},
            {(unpack(a), unpack(b)): rank for rank, (a, b) in enumerate(merges)},
        )
        self.letters, self.library_split = letters, load(tokenizer).pre_tokenizer.pre_tokenize_str
        special = [regex.escape(t["content"]) for t in model["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_KEPT:
            self.clear()
        self[word] = count = self.count_any(" " + word)
        return count

    def count_any(self, text: str) -> int:
        """The count of any text, without looking words up."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.transducer.count(word) for part in parts if part for word in self.split(part))

    def split(self, text: str) -> Iterable[bytes]:
        """The words that the tokenizer's split pattern makes. Its library decides
        what newer letters are; for Latin text the pattern itself is faster."""
        if LATIN.fullmatch(text):
            return map(str.encode, PATTERN.findall(text))
        return (bytes(map(self.letters.__getitem__, w)) for w, _ in self.library_split(text))

    def count(self, text: str) -> int:
        if JOINED.search(text):
            cuts = [0, *(m.start() for m in BEGINS.finditer(text)), len(text)]
            parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
            return sum(self[p[1:]] if p[0] == " " else self.count_any(p) for p in parts if p)
        first, *words = text.split(" ")
        return (self.count_any(first) if first else 0) + sum(map(self.__getitem__, words))


class ChunkMap(NamedTuple):
    """What a chunk does to any text before it. ``count`` is -1 if no word begins
    inside the chunk; then ``head`` is all of it."""

    head: str
    count: int
    tail: str


def chunk_map(words: SpacedWords, text: str) -> ChunkMap:
    first = BEGINS.search(text)
    if not first:
        return ChunkMap(text, -1, "")
    last = max(m.start() for m in BEGINS.finditer(text))
    return ChunkMap(text[: first.start()], words.count(text[first.start() : last]), text[last:])


def composed(words: SpacedWords, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The map of two neighbouring chunks."""
    joint = (a.head if a.count < 0 else a.tail) + b.head
    if a.count >= 0 and b.count >= 0:
        return ChunkMap(a.head, a.count + words.count(joint) + b.count, b.tail)
    middle = chunk_map(words, joint)  # a word may begin just where the chunks meet
    if middle.count < 0:
        return ChunkMap(joint, b.count, b.tail) if a.count < 0 else a._replace(tail=joint)
    if a.count >= 0:
        return ChunkMap(a.head, a.count + words.count(middle.head) + middle.count, middle.tail)
    if b.count >= 0:
        return ChunkMap(middle.head, middle.count + words.count(middle.tail) + b.count, b.tail)
    return middle


def spaced_words(tokenizer: bytes) -> SpacedWords:
    return only_table(("counts", tokenizer), lambda: SpacedWords(tokenizer))


def token_counts(docs: DataFrame, tokenizer: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every document, as the
    tokenizer's own library counts them without added special tokens.

    Null texts count as empty: 0 bytes, 0 tokens. Rows without a ``doc_id`` are
    left out; repeated rows are counted each; an empty table gives no rows.
    """
    text = F.col("text").cast("string")
    corpus = texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = spaced_words(tokenizer)
        for batch in batches:
            counts = [words.count(x.as_py()) for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                   "n_tokens": pa.array(counts, pa.int64())})

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = spaced_words(tokenizer)
        for batch in batches:
            head, count, tail = zip(*(chunk_map(words, x.as_py()) for x in batch["text"])) if len(batch) else ((),) * 3
            yield pa.record_batch({"doc_id": batch["doc_id"], "row": batch["row"], "at": batch["at"],
                                   "n_bytes": batch["n_bytes"], "head": pa.array(head, pa.string()),
                                   "count": pa.array(count, pa.int64()), "tail": pa.array(tail, pa.string())})

    def compose(table: pa.Table) -> pa.Table:
        words, table = spaced_words(tokenizer), table.sort_by("at")
        chunks = map(ChunkMap, *(table[name].to_pylist() for name in ChunkMap._fields))
        head, count, tail = reduce(lambda a, b: composed(words, a, b), chunks)
        total = words.count(head) + (count + words.count(tail) if count >= 0 else 0)
        return pa.table({"doc_id": table["doc_id"][:1], "n_bytes": table["n_bytes"][:1],
                         "n_tokens": pa.array([total], pa.int64())})

    sized = corpus.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    result = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    chunks = sized.where(F.length("text") > chunk).select(
        "doc_id", "row", "n_bytes", "text",
        F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))).alias("at"),
    ).withColumn("text", F.substring("text", F.col("at") + 1, F.lit(chunk)))
    long_texts = (
        chunks.repartition("row", "at")
        .mapInArrow(maps, "doc_id bigint, row bigint, at int, n_bytes bigint, head string, count bigint, tail string")
        .groupBy("row").applyInArrow(compose, result)
    )
    short_texts = sized.where(F.length("text") <= chunk).select("doc_id", "n_bytes", "text").mapInArrow(whole, result)
    return short_texts.union(long_texts)
