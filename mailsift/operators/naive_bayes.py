"""Multinomial Naive Bayes as additive per-class feature sums.

The state of a model is ``F[c, j]``, the summed feature mass of class ``c``,
and ``N[c]``, its example count. Both are sums, so fitting is one partial
aggregation over ``(label, feature)`` and an update is a second sum over the
old state and the batch: any split of the training rows into batches gives
the same model. Counts ride along as feature ``-1`` so one pass computes
both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.operators import solvers
from mailsift.operators.models import argmax_label, check_size, nb_scores
from mailsift.session import literal_rows

DOC_COUNT = -1  # pseudo-feature carrying one per example


def with_count_entry(indices: Column, values: Column) -> Column:
    """``array<struct<feature, value>>``: the pseudo-feature ``-1`` with value
    1, then the vector's entries (``arrays_zip`` keeps this in generated code)."""
    count_entry = F.array(F.struct(F.lit(DOC_COUNT).alias("feature"), F.lit(1.0).alias("value")))
    return F.concat(count_entry, F.arrays_zip(indices.alias("feature"), values.cast("array<double>").alias("value")))


def class_sums(feats: DataFrame, classes: list[str], label: str = "label", indices: str = "indices",
               values: str = "values") -> DataFrame:
    """``label, feature, total`` over examples whose label is a declared class;
    feature ``-1`` holds the example count (empty vectors included)."""
    exploded = feats.filter(F.col(label).isin(*classes)).select(
        F.col(label).alias("label"), F.inline_outer(with_count_entry(F.col(indices), F.col(values))))
    return exploded.groupBy("label", "feature").agg(F.sum("value").alias("total"))


def split_sums(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``label, feature, value`` terms, ``label, n_rows`` counts)."""
    terms = sums.filter(F.col("feature") != DOC_COUNT).select("label", "feature", F.col("total").alias("value"))
    counts = sums.filter(F.col("feature") == DOC_COUNT).select(
        "label", F.col("total").cast("bigint").alias("n_rows"))
    return terms, counts


def parameters(spark: SparkSession, terms: DataFrame, counts: DataFrame, classes: list[str],
               num_features: int, alpha: float) -> DataFrame:
    """Dense parameters from separate term and count tables (see
    ``parameters_from_sums``)."""
    sums = terms.select("label", "feature", F.col("value").alias("total")).unionByName(
        counts.select("label", F.lit(DOC_COUNT).alias("feature"), F.col("n_rows").cast("double").alias("total")))
    return parameters_from_sums(spark, sums, classes, num_features, alpha)


def parameters_from_sums(spark: SparkSession, sums: DataFrame, classes: list[str], num_features: int,
                         alpha: float) -> DataFrame:
    """Dense parameters, one row per class and feature:
    ``label, feature, total, n_docs, log_prob, log_prior``.

    ``sums`` is ``label, feature, total`` with feature -1 the example count
    (as ``class_sums`` gives it), read once: the class x feature grid is
    joined to it and the per-class totals come from windows over the grid,
    whose size is fixed by the model, not the data.
    """
    a = float(alpha)
    grid = literal_rows(spark, list(enumerate(classes)), "pos int, label string").select(
        "label", F.explode(F.sequence(F.lit(DOC_COUNT), F.lit(num_features - 1))).alias("feature"))
    filled = grid.join(sums.filter(F.col("label").isin(*classes)), ["label", "feature"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0.0)))
    in_class = Window.partitionBy("label")
    is_count = F.col("feature") == DOC_COUNT
    n_docs = F.max(F.when(is_count, F.col("total"))).over(in_class)
    class_total = F.sum(F.when(~is_count, F.col("total"))).over(in_class)
    # A window over the whole grid (classes x features rows) for the total count.
    n_all = F.sum(F.when(is_count, F.col("total"))).over(Window.partitionBy())
    return filled.select(
        "label", "feature", "total",
        n_docs.cast("bigint").alias("n_docs"),
        F.ln((F.col("total") + F.lit(a)) / (class_total + F.lit(num_features * a))).alias("log_prob"),
        F.ln(F.try_divide(n_docs, n_all)).alias("log_prior"),
    ).filter(~is_count).select(
        "label", F.col("feature").cast("int").alias("feature"), "total", "n_docs", "log_prob", "log_prior")


def merge_state(old_terms: DataFrame, old_counts: DataFrame, new_terms: DataFrame,
                new_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old state plus batch sums: (``label, feature, value``, ``label, n_rows``);
    zero totals are dropped."""
    terms = (
        old_terms.select("label", "feature", "value").unionByName(new_terms.select("label", "feature", "value"))
        .groupBy("label", "feature").agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )
    counts = (
        old_counts.select("label", "n_rows").unionByName(new_counts.select("label", "n_rows"))
        .groupBy("label").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    )
    return terms, counts


def _batch_sums(rows: DataFrame, base_terms: DataFrame | None, base_counts: DataFrame | None,
                classes: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Per-batch training sums (``batch, label, feature, total``, feature -1
    the example count) and the previous copy's rows as ``label, feature,
    base``."""
    sums = (
        rows.filter(~F.col("is_holdout") & F.col("label").isin(*classes))
        .select("batch", "label", F.inline_outer(with_count_entry(F.col("indices"), F.col("values"))))
        .groupBy("batch", "label", "feature").agg(F.sum("value").alias("total"))
    )
    base_parts = []
    if base_terms is not None:
        base_parts.append(base_terms.select("label", "feature", F.col("value").alias("base")))
    if base_counts is not None:
        base_parts.append(base_counts.select("label", F.lit(DOC_COUNT).alias("feature"),
                                             F.col("n_rows").cast("double").alias("base")))
    return sums, base_parts


def run_state(rows: DataFrame, plan: DataFrame, base_terms: DataFrame | None, base_counts: DataFrame | None,
              classes: list[str], num_features: int) -> DataFrame:
    """The model after each of a run of batches, in one pass.

    ``rows``: ``batch, label, indices, values, is_holdout``; ``plan``:
    ``batch, seq, version_id`` (one row per batch, ``seq`` the order).
    Returns ``batch, seq, version_id, label, feature, value`` for every
    class and feature 0..n-1 plus feature -1 (the example count): the
    previous copy plus the running sum of the training rows of all batches
    up to this one. Each window group is one (class, feature) pair and holds
    one row per batch of the run, so the work grows with batches x model
    size, exactly the parameters that must be saved anyway. Sums and the previous
    copy are joined in the tasks and never broadcast: runs follow one another, and
    each would send its own through the Spark driver.
    """
    sums, base_parts = _batch_sums(rows, base_terms, base_counts, classes)
    grid = plan.select("batch", "seq", "version_id", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label")) \
        .select("batch", "seq", "version_id", "label",
                F.explode(F.sequence(F.lit(DOC_COUNT), F.lit(num_features - 1))).alias("feature"))
    filled = grid.join(sums.hint("shuffle_hash"), ["batch", "label", "feature"], "left")
    if base_parts:
        base = base_parts[0]
        for p in base_parts[1:]:
            base = base.unionByName(p)
        base = base.groupBy("label", "feature").agg(F.sum("base").alias("base"))
        filled = filled.join(base.hint("shuffle_hash"), ["label", "feature"], "left")
    else:
        filled = filled.withColumn("base", F.lit(0.0))
    running = Window.partitionBy("label", "feature").orderBy("seq").rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    value = F.coalesce(F.col("base"), F.lit(0.0)) + F.sum(F.coalesce(F.col("total"), F.lit(0.0))).over(running)
    return filled.select("batch", "seq", "version_id", "label", "feature", value.alias("value"))


def models_by_batch(state: DataFrame, classes: list[str], num_features: int, alpha: float) -> DataFrame:
    """``batch, model``: the state of ``run_state`` as one dense model per batch,
    in the form that ``models.nb_scores`` reads."""
    a = float(alpha)
    is_term = F.col("feature") >= 0
    per_class = state.groupBy("batch", "label").agg(
        F.transform(F.array_sort(F.collect_list(F.when(is_term, F.struct("feature", "value")))), lambda e: e["value"]).alias("totals"),
        F.sum(F.when(is_term, F.col("value"))).alias("s"), F.max(F.when(~is_term, F.col("value"))).alias("n"))
    log_prob = F.transform("totals", lambda v: F.ln((v + F.lit(a)) / (F.col("s") + F.lit(num_features * a))))
    position = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label"))
    found = per_class.select("batch", F.struct(position.alias("pos"), "label", "n", log_prob.alias("log_prob")).alias("c")).groupBy(
        "batch").agg(F.sort_array(F.collect_list("c")).alias("cls"), F.sum("c.n").alias("n_all"))
    entries = F.transform("cls", lambda c: F.struct(
        c["label"].alias("label"), F.ln(F.try_divide(c["n"], F.col("n_all"))).alias("log_prior"), c["log_prob"].alias("log_prob")))
    return found.select("batch", F.struct(F.transform("cls", lambda c: c["label"]).alias("labels"), entries.alias("classes")).alias("model"))


def score_holdouts(rows: DataFrame, state: DataFrame, classes: list[str], num_features: int,
                   alpha: float) -> DataFrame:
    """``batch, n_correct, accuracy`` of each batch's held-out rows under the model
    after that batch (ties go to the first class; rows without terms score
    their prior). Models and rows meet by batch in the tasks; the models never pass
    through the Spark driver, however many batches there are."""
    models = models_by_batch(state, classes, num_features, alpha).hint("shuffle_hash")
    scored = rows.filter(F.col("is_holdout")).join(models, "batch")
    prediction = argmax_label(F.col("model.labels"), nb_scores(F.col("model"), F.col("indices"), F.col("values")))
    correct = (prediction == F.col("label")).cast("bigint")
    return scored.select("batch", correct.alias("correct")).groupBy("batch").agg(
        F.sum("correct").alias("n_correct"), F.avg("correct").alias("accuracy"))


def leave_one_out(feats: DataFrame, sums: DataFrame, classes: list[str], num_features: int, alphas: tuple[float, ...]) -> DataFrame:
    """``feats`` plus ``predictions``, one class for each of ``alphas``: what the
    model of all other examples would say. ``sums`` are the ``class_sums`` of the
    same ``feats``; no model is fitted again, as each row is taken out of the sums
    where it is scored.

    A class without other examples is never predicted, and a lone example is
    predicted to be of the first class.
    """
    check_size(len(classes), num_features)
    totals, counts = np.zeros((len(classes), num_features)), np.zeros(len(classes))
    for r in sums.collect():  # classes x features numbers at most
        if r.feature == DOC_COUNT:
            counts[classes.index(r.label)] = r.total
        else:
            totals[classes.index(r.label), r.feature] = r.total
    shared = feats.sparkSession.sparkContext.broadcast((totals, counts))
    solve = solvers.leave_one_out

    @F.arrow_udf("array<int>")
    def positions(indices: pa.Array, values: pa.Array, label: pa.Array) -> pa.Array:
        return pa.array(list(solve(indices, values, label.to_numpy(), *shared.value, alphas)), pa.list_(pa.int32()))

    names = F.array(*[F.lit(c) for c in classes])
    found = positions("indices", "values", F.array_position(names, F.col("label")) - 1)
    return feats.filter(F.col("label").isin(*classes)).withColumn("_found", found).withColumn(
        "predictions", F.transform("_found", lambda i: F.get(names, i))).drop("_found")
