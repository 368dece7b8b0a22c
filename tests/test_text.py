"""Featurisation against a brute-force Python version of the same rules."""

import pytest
from pyspark.sql import functions as F

from mailsift.functions import text as T
from mailsift.operators.featurize import featurizer
from mailsift.sources.tables import stop_lists
from brute_force import clean_tokens, terms


@pytest.fixture(scope="module")
def lists(spark, sf001):
    first, second = stop_lists(spark, sf001)
    return first, second


def test_stop_lists_are_whole(lists):
    first, second = lists
    assert len(first) == 168 and len(second) == 323
    assert "don't" in first and not any("'" in w for w in second)


def test_hand_cases(spark, lists):
    first, second = lists
    # Made-up messages for the test.
    rows = [
        (1, "WIN cash NOW!!! Win a free offer."),
        (2, "Don't e-mail the meeting notes"),
        (3, "the and of"),
        (4, ""),
        (5, "Café ¿qué? x 42 foo_bar"),
        (6, "free—the—money"),
        (7, "   \t\x1c　 "),
        (8, "İstanbul ΣΊΣΥΦΟΣ straße ½ ² ٣٤"),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, text string")
    out = df.select(
        "record_id",
        T.clean_tokens(F.col("text"), first).alias("tokens"),
        T.message_terms(F.col("text"), first, second).alias("terms"),
    ).orderBy("record_id").collect()
    fs, ss = set(first), set(second)
    for (rid, text), row in zip(rows, out):
        assert row.tokens == clean_tokens(text, fs), text
        assert row.terms == terms(text, fs, ss), text
    assert out[1].tokens == ["Dont", "email", "meeting", "notes"]
    assert out[5].tokens == ["free—the—money"] and out[5].terms == ["free", "money"]
    assert out[2].terms == [] and out[3].terms == []


def test_raw_count_features(spark, sf001, lists):
    first, second = lists
    df = spark.createDataFrame([(1, "win win cash")], "record_id bigint, text string")
    row = featurizer(first, second, normalize=False).transform(df).collect()[0]
    assert sorted(row["values"]) == sorted(float(c) for c in row.counts)
