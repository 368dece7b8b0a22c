"""Classifier evaluation: confusion counts, per-class metrics and the report.

Only the confusion table is computed from the scored rows (one partial
aggregation); everything after it works on at most classes x classes rows.
A null prediction counts against recall and never as a prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import stored

REPORT_COLUMNS = ["row", "precision", "recall", "f1", "support"]


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` with ``0 / 0`` (and ``x / 0``) taken as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction",
              by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., label, prediction, n``: examples per (truth, prediction)."""
    return scored.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n")).withColumnRenamed(
        label, "label").withColumnRenamed(prediction, "prediction")


def class_metrics(conf: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per label seen as truth or prediction: precision, recall, F1, support."""
    as_truth = F.struct(
        F.col("label").alias("key"),
        F.col("n").alias("t"),
        F.lit(0).cast("bigint").alias("p"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).cast("bigint").alias("tp"),
    )
    as_prediction = F.struct(
        F.col("prediction").alias("key"),
        F.lit(0).cast("bigint").alias("t"),
        F.col("n").alias("p"),
        F.lit(0).cast("bigint").alias("tp"),
    )
    parts = F.filter(F.array(as_truth, as_prediction), lambda e: e["key"].isNotNull())
    counts = conf.select(*by, F.inline(parts)).groupBy(*by, "key").agg(
        F.sum("t").alias("t"), F.sum("p").alias("p"), F.sum("tp").alias("tp"))
    return counts.select(
        *by,
        F.col("key").alias("label"),
        _ratio(F.col("tp"), F.col("p")).alias("precision"),
        _ratio(F.col("tp"), F.col("t")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("p") + F.col("t")).alias("f1"),
        F.col("t").cast("bigint").alias("support"),
        F.col("tp").cast("bigint").alias("_tp"),
    )


def classification_report(conf: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Class rows, then ``accuracy``, ``macro avg`` and ``weighted avg``.

    One linear plan: the per-class metrics get their group totals from a
    window over the (tiny) class table, and the first class row of each
    group also emits the three summary rows. No branch of the plan is
    repeated, so the scored rows behind ``conf`` are computed once.
    """
    cm = class_metrics(conf, by)
    group = Window.partitionBy(*[F.col(c) for c in by])
    total = F.sum("support").over(group).cast("double")
    null = F.lit(None).cast("double")
    stats = cm.select(
        *by, "label", "precision", "recall", "f1", "support",
        total.alias("total"),
        F.sum("_tp").over(group).alias("correct"),
        F.avg("precision").over(group).alias("mp"),
        F.avg("recall").over(group).alias("mr"),
        F.avg("f1").over(group).alias("mf"),
        F.sum(F.col("precision") * F.col("support")).over(group).alias("sp"),
        F.sum(F.col("recall") * F.col("support")).over(group).alias("sr"),
        F.sum(F.col("f1") * F.col("support")).over(group).alias("sf"),
        (F.row_number().over(group.orderBy("label")) == 1).alias("first"),
    )
    n = F.col("total").cast("bigint")
    class_row = F.struct(F.col("label").alias("row"), F.col("precision"), F.col("recall"), F.col("f1"),
                         F.col("support").cast("bigint").alias("support"))
    summary = F.array(
        F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"),
                 F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), F.try_divide(F.col("sp"), F.col("total")).alias("precision"),
                 F.try_divide(F.col("sr"), F.col("total")).alias("recall"),
                 F.try_divide(F.col("sf"), F.col("total")).alias("f1"), n.alias("support")),
    )
    rows = F.when(F.col("first"), F.concat(F.array(class_row), summary)).otherwise(F.array(class_row))
    return stats.select(*by, F.inline(rows)).select(*by, *REPORT_COLUMNS)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             by: tuple[str, ...] = ()) -> DataFrame:
    """``by..., n_rows, n_correct, accuracy`` (null accuracy for no rows)."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows").cast("double")))


def flagged_from(scored: DataFrame, positive: str) -> DataFrame:
    """``score, negatives, positives``: for every distinct ``score``, the rows of each
    kind that score at least as much. ``scored`` has ``label`` and ``score``.

    Equal scores are counted together first. The running sums are then taken within
    ranges of scores, on top of the sums of all higher ranges, so no task sees all
    scores.
    """
    is_positive = F.col("label") == positive
    counts = scored.groupBy("score").agg(
        F.count(F.when(~is_positive, 1)).alias("negatives"), F.count(F.when(is_positive, 1)).alias("positives"))
    ranges = stored(counts.repartitionByRange(F.desc("score")).withColumn("range", F.spark_partition_id()), "scores")
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    within = Window.partitionBy("range").orderBy(F.desc("score"))
    kinds = ("negatives", "positives")
    higher = ranges.groupBy("range").agg(*[F.sum(k).alias(k) for k in kinds]).select(
        "range", *[F.coalesce(F.sum(k).over(above), F.lit(0)).alias(f"{k}_above") for k in kinds])
    return ranges.join(F.broadcast(higher), "range").select(
        "score", *[(F.sum(k).over(within) + F.col(f"{k}_above")).alias(k) for k in kinds])


def thresholds(flagged: DataFrame, per_1000: tuple[int, ...]) -> DataFrame:
    """For each of ``per_1000``, the lowest score of ``flagged_from`` at which at most
    that many of 1000 negatives are flagged, with what it flags: ``per_1000,
    threshold, negatives, positives, precision, recall``. The threshold is null, and
    nothing flagged, where even the highest score flags too many. No scores give no
    rows."""
    most = flagged.agg(F.max("negatives").alias("negatives"), F.max("positives").alias("positives")).first()
    found = []
    for limit in per_1000:
        # Counts only grow as the threshold falls.
        allowed = 1000 * F.col("negatives") <= F.lit(limit * (most.negatives or 0))
        found.append(F.struct(
            F.lit(limit).alias("per_1000"), F.min(F.when(allowed, F.col("score"))).alias("threshold"),
            *[F.coalesce(F.max(F.when(allowed, F.col(k))), F.lit(0)).alias(k) for k in ("negatives", "positives")]))
    rows = flagged.agg(F.count(F.lit(1)).alias("n"), F.array(*found).alias("found")).filter(F.col("n") > 0)
    return rows.select(F.inline("found")).select(
        "*", _ratio(F.col("positives"), F.col("positives") + F.col("negatives")).alias("precision"),
        _ratio(F.col("positives"), F.lit(most.positives or 0)).alias("recall"))
