"""Reading the input tables and the stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stop list is collected to the Spark driver and compiled into the plan as a
# hash set, so its size is checked first.
MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stop_lists(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """The cleaning-pass (``first``) and term-pass (``second``) stop lists,
    read in one job."""
    sw = read_table(spark, data_dir, "stop_words")
    rows = (
        sw.filter(F.col("list_name").isin("first", "second") & F.col("word").isNotNull())
        .select("list_name", "word").distinct()
        .limit(2 * MAX_STOP_WORDS + 1)
        .collect()
    )
    lists = {"first": [], "second": []}
    for r in rows:
        lists[r.list_name].append(r.word)
    for name, words in lists.items():
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(f"stop list {name!r} has more than {MAX_STOP_WORDS} words")
    return sorted(lists["first"]), sorted(lists["second"])
