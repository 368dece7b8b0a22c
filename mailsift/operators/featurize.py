"""From message text to sparse, L1-normalised hashed term vectors.

Everything up to the terms is built-in Spark expressions; the hashing and
per-row counting run in one Arrow-batched function. The result stays in the
row (``indices``, ``counts``, ``values``), so featurising is a narrow,
shuffle-free stage that works the same on tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.hashing import bucket_counts
from mailsift.functions.text import message_terms

NUM_FEATURES = 4096


@dataclass(frozen=True)
class Featurizer:
    """Settings of the text-to-vector transform. A model store keeps them with the
    models trained on them."""

    first_stop_words: tuple[str, ...]
    second_stop_words: tuple[str, ...]
    num_features: int = NUM_FEATURES
    normalize: bool = True

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Adds ``indices array<int>``, ``counts array<bigint>`` and
        ``values array<double>`` (L1 fractions, or the counts as doubles when
        ``normalize`` is off)."""
        terms = message_terms(F.col(text_col), self.first_stop_words, self.second_stop_words)
        hashed = df.withColumn("_hashed", bucket_counts(terms, self.num_features, self.normalize))
        return (
            hashed.withColumn("indices", F.col("_hashed.indices"))
            .withColumn("counts", F.col("_hashed.counts"))
            .withColumn("values", F.col("_hashed.values"))
            .drop("_hashed")
        )


def featurizer(first_stop_words: Sequence[str], second_stop_words: Sequence[str],
               num_features: int = NUM_FEATURES, normalize: bool = True) -> Featurizer:
    return Featurizer(tuple(first_stop_words), tuple(second_stop_words), num_features, normalize)
