"""Session helpers: a local session for tests and tools, and scratch folders.

Jobs that cut lineage or keep stream state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name shared storage;
a missing setting is only filled in for local sessions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("mailsift")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``; a local session without it gets a fresh
    temporary folder, registered as the session's checkpoint folder so that
    ``DataFrame.checkpoint()`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="mailsift-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a new folder under the checkpoint
    root, for results that several steps use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


JOBS_AT_ONCE = 12


def side_by_side(tasks: list[Callable[[], object]]) -> list:
    """The results of ``tasks`` that don't depend on one another. Their Spark jobs share
    the cluster, so that one with a single busy task leaves no other core idle. Each task
    writes to folders of its own."""
    if not tasks:
        return []
    with ThreadPool(min(len(tasks), JOBS_AT_ONCE)) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(SparkSession.active())(task) for task in tasks], chunksize=1)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, planned inside the JVM (no Python-side
    scan). ``schema`` is a DDL string such as ``"pos int, label string"``."""
    parts = [p.strip().split(None, 1) for p in schema.split(",")]
    names = [p[0] for p in parts]
    types = [p[1] for p in parts]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)])
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(row, names, types)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


LITERAL_ROWS_LIMIT = 32


def local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows built in the Spark driver (model-sized data only): inlined as
    literals when there are few, otherwise sent as a small parallelised
    collection."""
    if len(rows) <= LITERAL_ROWS_LIMIT:
        return literal_rows(spark, rows, schema)
    return spark.createDataFrame(rows, schema)

