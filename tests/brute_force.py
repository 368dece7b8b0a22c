"""Plain-Python versions of the text rules, used as brute-force checks."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pandas as pd
import regex

PUNCT_TABLE = str.maketrans("", "", string.punctuation)


def murmur3_32(data: bytes, seed: int = 0) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x: int, r: int) -> int:
        return ((x << r) | (x >> (32 - r))) & mask

    h, n = seed, len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail, k = data[(n // 4) * 4:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def clean_tokens(text: str, first: set[str]) -> list[str]:
    return [w for w in text.translate(PUNCT_TABLE).split() if w.lower() not in first]


def terms(text: str, first: set[str], second: set[str]) -> list[str]:
    joined = " ".join(clean_tokens(text, first))
    return [t for t in regex.findall(r"[\p{L}\p{Nd}_]{2,}", joined.lower()) if t not in second]


def bucket_counts(words: list[str], num_features: int = 4096) -> dict[int, int]:
    return dict(Counter(abs(murmur3_32(w.encode("utf-8"))) % num_features for w in words))


def mail_features(data_dir: str, normalize: bool = True) -> pd.DataFrame:
    """All mail examples with their terms and dense features ``x``."""
    mail = pd.read_parquet(f"{data_dir}/mail_records.parquet").drop_duplicates("record_id")
    mail["label"] = mail.label_raw.replace({"spam": "1", "ham": "0"})
    mail = mail[mail.message.notna() & mail.label.isin(["0", "1"])].reset_index(drop=True)
    words = pd.read_parquet(f"{data_dir}/stop_words.parquet")
    first, second = (set(words.word[words.list_name == name]) for name in ("first", "second"))
    mail["terms"] = [terms(text, first, second) for text in mail.message]
    rows = []
    for found in mail.terms:
        x = np.zeros(4096)
        for bucket, n in bucket_counts(found).items():
            x[bucket] = n
        rows.append(x / max(x.sum(), 1.0) if normalize else x)
    mail["x"] = rows
    return mail


def nb_predict(train: pd.DataFrame, test: pd.DataFrame, alpha: float = 1.0) -> np.ndarray:
    """Predictions of a Naive Bayes model fitted on ``train``."""
    scores = np.full((len(test), 2), -np.inf)
    x = np.stack(test.x.to_numpy())
    for c in (0, 1):
        own = train[train.label == str(c)]
        if len(own):
            total = np.sum(own.x.to_numpy(), axis=0)
            scores[:, c] = np.log(len(own) / len(train)) + x @ np.log((total + alpha) / (total.sum() + alpha * 4096))
    return (np.round(scores[:, 1], 9) > np.round(scores[:, 0], 9)).astype(int).astype(str)
