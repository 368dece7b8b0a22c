"""Token ids word by word.

For tokenizers whose split pattern never joins across white space, the ids of a
text are the ids of its white-space separated words in turn. Encoding a distinct
word once and looking it up afterwards is about ten times as fast as encoding
whole texts.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np

#: Words that one process keeps at most (about 50 MB); then it starts anew.
MOST_WORDS = 250_000
#: Words that are joined for one call of the tokenizer.
CHUNK = 20_000
#: Texts whose words are learned at a time.
TOGETHER = 64


def load(tokenizer: bytes):
    """The tokenizer of a JSON file's content, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(tokenizer.decode())
    made.no_truncation()
    made.no_padding()
    return made


def id_type(tokenizer) -> str:
    """The narrowest unsigned little-endian type that holds every id."""
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def encode_words(tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word, packed as ``id_type`` numbers. Words hold no ASCII
    white space."""
    kind, out = id_type(tokenizer), []
    for at in range(0, len(words), CHUNK):
        some = [w.decode("utf-8", "replace") for w in words[at : at + CHUNK]]
        found = tokenizer.encode("\n".join(some), add_special_tokens=False)
        ids = np.array(found.ids, dtype=kind)
        begins = np.fromiter((b for b, _ in found.offsets), dtype=np.int64, count=len(ids))
        ends = np.cumsum([len(w) + 1 for w in some])  # each word with its separator
        cuts = np.searchsorted(begins, ends, side="left").tolist()
        packed, size = ids.tobytes(), ids.itemsize
        out += [packed[a * size : b * size] for a, b in zip([0, *cuts], cuts)]
    return out


class WordIds(dict):
    """Packed ids by word, filled with what ``learn`` is shown."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def learn(self, words: Iterable[bytes]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > MOST_WORDS:
            self.clear()
            new = list(words)
        self.update(zip(new, encode_words(self.tokenizer, new)))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The packed ids of each text. New words of many texts go to the
        tokenizer together."""
        for at in range(0, len(texts), TOGETHER):
            lists = [text.split() for text in texts[at : at + TOGETHER]]
            self.learn(set().union(*lists))
            for words in lists:
                yield b"".join(map(self.__getitem__, words))


_table: dict[Hashable, dict] = {}


def only_table(key: Hashable, make: Callable[[], dict]) -> dict:
    """The process's table of words for ``key``, so that later tasks find earlier
    tasks' words. Spark uses its Python processes again and again; a process lets go
    of one operator's table when another one's is made."""
    if key not in _table:
        _table.clear()
        _table[key] = make()
        gc.freeze()  # else every collection of garbage walks through the whole table
    return _table[key]


def word_ids(tokenizer: bytes) -> WordIds:
    return only_table(("ids", tokenizer), lambda: WordIds(load(tokenizer)))
