"""How many clusters mail falls into."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.learners import KMeansLearner, assign_to, fill_empty_clusters
from mailsift.plans.training import DEFAULT_BATCH, batch_table, run_batches
from mailsift.session import scratch_path, side_by_side
from mailsift.sources.store import ModelStore

CLUSTER_NUMBERS = (2, 4, 8, 16, 32)


def kmeans_choose_k(spark: SparkSession, data_dir: str, numbers: tuple[int, ...] = CLUSTER_NUMBERS,
                    batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """For each number of clusters: how well k-means separates spam from ham in the
    training mail, with no cluster left empty."""
    root = scratch_path(spark, "choose-k")
    batches = batch_table(spark, data_dir, batch_size, holdout=0.0)
    mail = batches.table(spark)

    def report(k: int) -> DataFrame:
        learner = KMeansLearner(k, reseed=True)
        own = f"{root}/{k}"
        run = run_batches(spark, learner, batches, ModelStore.at(spark, f"{own}/store"), f"kmeans_{k}", f"{own}/metrics", "kmeans")
        centres = fill_empty_clusters(mail, learner.state_of(run.store, run.store.require(run.model_name)).centres)
        counts = assign_to(mail, centres, ("label",)).groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_distance").alias("d"))
        sizes = counts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.sum("d").alias("d"))
        # Fewer different examples than centres leave some clusters without any.
        smallest = F.when(F.count(F.lit(1)) == len(centres), F.min("n")).otherwise(0).cast("bigint")
        smallest = smallest if len(centres) == k else F.lit(0).cast("bigint")
        return sizes.agg(F.sum("n").alias("n_rows"), smallest.alias("smallest_cluster"), (-F.sum("d")).alias("neg_inertia"),
                         (F.sum("most") / F.sum("n")).alias("purity")).select(F.lit(k).alias("k"), "*")

    # The longest run first.
    order = sorted(numbers, reverse=True) if batches.n_batches else []
    reports = side_by_side([partial(report, k) for k in order])
    if not reports:
        return spark.createDataFrame([], "k int, n_rows bigint, smallest_cluster bigint, neg_inertia double, purity double")
    return reduce(DataFrame.unionByName, reports)
