"""Scoring with saved models: Naive Bayes, linear SVMs and k-means.

A model is turned into one row holding dense per-class (or per-centre)
arrays of ``num_features`` doubles. Its size is fixed by the number of
classes and features, never by the data. Scoring columns read that row
through a scalar subquery: Spark evaluates it once per query and ships the
value with the tasks, so scoring stays a narrow, row-local projection with
no join against the examples.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.vectors import array_sum, dense_by_key, sparse_dot
from mailsift.operators.featurize import Featurizer
from mailsift.session import literal_rows

# Largest model (classes x features) that may be embedded in a query plan.
MAX_MODEL_VALUES = 1 << 24


def _positions(spark: SparkSession, labels: list[str]) -> DataFrame:
    return literal_rows(spark, list(enumerate(labels)), "pos int, label string")


def check_size(n_rows: int, num_features: int) -> None:
    if n_rows * num_features > MAX_MODEL_VALUES:
        raise ValueError(f"model of {n_rows} x {num_features} values is too large to embed")


# --- Naive Bayes -----------------------------------------------------------

def nb_model_frame(spark: SparkSession, terms: DataFrame, class_counts: DataFrame, classes: list[str],
                   num_features: int, alpha: float) -> DataFrame:
    """One row, ``model struct<labels, classes array<struct<label,
    log_prior, log_prob>>>``.

    ``terms``: ``label, feature, value`` summed feature mass per class;
    ``class_counts``: ``label, n_rows``.
    """
    sums = terms.select("label", "feature", F.col("value").alias("total")).unionByName(
        class_counts.select("label", F.lit(-1).alias("feature"), F.col("n_rows").cast("double").alias("total")))
    return nb_model_frame_from_sums(spark, sums, classes, num_features, alpha)


def nb_model_frame_from_sums(spark: SparkSession, sums: DataFrame, classes: list[str], num_features: int,
                             alpha: float) -> DataFrame:
    """The same model row from one table of class sums, ``label, feature,
    total``, whose feature -1 holds each class's example count. The sums are
    read once: a single grid join and one aggregation per class."""
    check_size(len(classes), num_features)
    a = float(alpha)
    grid = _positions(spark, classes).select(
        "pos", "label", F.explode(F.sequence(F.lit(-1), F.lit(num_features - 1))).alias("feature"))
    filled = grid.join(sums.filter(F.col("label").isin(*classes)), ["label", "feature"], "left").withColumn(
        "total", F.coalesce("total", F.lit(0.0)))
    is_term = F.col("feature") >= 0
    per_class = filled.groupBy("pos", "label").agg(
        F.transform(F.array_sort(F.collect_list(F.when(is_term, F.struct("feature", "total")))),
                    lambda e: e["total"]).alias("totals"),
        F.sum(F.when(is_term, F.col("total"))).alias("s"),
        F.max(F.when(~is_term, F.col("total"))).cast("bigint").alias("n_rows"),
    )
    denom = F.col("s") + F.lit(num_features * a)
    log_prob = F.transform("totals", lambda v: F.ln((v + F.lit(a)) / denom))
    agg = per_class.select("pos", "label", "n_rows", log_prob.alias("log_prob")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "label", "n_rows", "log_prob"))).alias("cls"),
        F.sum("n_rows").alias("n_all"),
    )
    model = F.struct(
        F.transform("cls", lambda c: c["label"]).alias("labels"),
        F.transform(
            "cls",
            lambda c: F.struct(
                c["label"].alias("label"),
                F.ln(F.try_divide(c["n_rows"], F.col("n_all"))).alias("log_prior"),
                c["log_prob"].alias("log_prob"),
            ),
        ).alias("classes"),
    )
    return agg.select(model.alias("model"))


def nb_scores(model: Column, indices: Column, values: Column) -> Column:
    """Joint log-likelihood of each class, in class order."""
    return F.transform(model["classes"], lambda c: c["log_prior"] + sparse_dot(indices, values, c["log_prob"]))


def argmax_label(labels: Column, scores: Column) -> Column:
    """Label of the highest score; exact ties, and models that have seen no
    examples, go to the first class."""
    best = F.array_position(scores, F.array_max(scores)).cast("int") - 1
    return F.get(labels, F.coalesce(best, F.lit(0)))


# --- Linear SVM --------------------------------------------------------------

def linear_model_frame(spark: SparkSession, weights: DataFrame, intercept: float, classes: list[str],
                       num_features: int) -> DataFrame:
    """One row, ``model struct<labels, weights, intercept>``; ``weights`` has
    ``feature, value`` (features absent are 0)."""
    check_size(1, num_features)
    one = literal_rows(spark, [(0,)], "k int")
    dense = dense_by_key(weights.withColumn("k", F.lit(0)), one, "k", num_features, name="weights")
    model = F.struct(
        F.array(*[F.lit(c) for c in classes]).alias("labels"),
        F.col("weights"),
        F.lit(float(intercept) if intercept is not None else 0.0).alias("intercept"),
    )
    return dense.select(model.alias("model"))


def linear_margin(model: Column, indices: Column, values: Column) -> Column:
    return model["intercept"] + sparse_dot(indices, values, model["weights"])


def linear_predict(model: Column, margin: Column) -> Column:
    """Second class when the margin is positive, otherwise the first."""
    return F.when(margin > 0, F.get(model["labels"], 1)).otherwise(F.get(model["labels"], 0))


ONE_VS_REST = "linear_svm_one_vs_rest"


def one_vs_rest_frame(spark: SparkSession, weights: DataFrame, intercepts: list[float], classes: list[str],
                      num_features: int) -> DataFrame:
    """One row, ``model struct<labels, classes array<struct<label, intercept,
    weights>>>``; ``weights`` has ``label, feature, value``."""
    check_size(len(classes), num_features)
    known = literal_rows(spark, list(zip(classes, map(float, intercepts))), "label string, intercept double")
    rows = dense_by_key(weights, known, "label", num_features, name="weights").join(known, "label")
    return rows.agg(F.sort_array(F.collect_list(F.struct("label", "intercept", "weights"))).alias("classes")).select(
        F.struct(F.transform("classes", lambda c: c["label"]).alias("labels"), "classes").alias("model"))


def one_vs_rest_margins(model: Column, indices: Column, values: Column) -> Column:
    """Each class's margin against all others, in class order."""
    return F.transform(model["classes"], lambda c: c["intercept"] + sparse_dot(indices, values, c["weights"]))


# --- k-means -----------------------------------------------------------------

def kmeans_model_frame(spark: SparkSession, centres: DataFrame, num_features: int,
                       clusters: list[int] | None = None) -> DataFrame:
    """One row, ``model struct<centres array<struct<cluster, centre,
    sq_norm>>>`` in cluster order. ``centres`` has ``label`` (the cluster
    index as text), ``feature``, ``value``; listed ``clusters`` without
    terms sit at the origin."""
    long = centres.select(F.col("label").cast("int").alias("cluster"), "feature", "value")
    ids = long.select("cluster").distinct()
    if clusters is not None:
        check_size(len(clusters), num_features)
        ids = ids.unionByName(literal_rows(spark, [(int(c),) for c in clusters], "cluster int")).distinct()
    squares = long.withColumn("value", F.col("value") * F.col("value"))
    norms = squares.groupBy("cluster").agg(F.sum("value").alias("sq_norm"))
    rows = dense_by_key(long, ids, "cluster", num_features, name="centre").join(norms, "cluster", "left").select(
        "cluster", "centre", F.coalesce("sq_norm", F.lit(0.0)).alias("sq_norm"))
    return rows.agg(F.sort_array(F.collect_list(F.struct("cluster", "centre", "sq_norm"))).alias("centres")).select(
        F.struct("centres").alias("model"))


def centre_distances(model: Column, indices: Column, values: Column) -> Column:
    """Squared Euclidean distance to each centre, in cluster order.

    ``|x - c|^2 = |c|^2 + sum over x's non-zeros of (x_j^2 - 2 x_j c_j)``,
    clamped at 0 against rounding.
    """
    return F.transform(
        model["centres"],
        lambda c: F.greatest(
            F.lit(0.0),
            c["sq_norm"] + array_sum(F.zip_with(indices, values, lambda i, v: v * v - 2 * v * F.get(c["centre"], i))),
        ),
    )


def nearest_centre(model: Column, distances: Column) -> Column:
    """``struct<cluster, sq_distance>`` of the nearest centre; ties to the
    smaller cluster index."""
    pos = F.array_position(distances, F.array_min(distances)).cast("int") - 1
    return F.struct(
        F.get(model["centres"], pos)["cluster"].alias("cluster"),
        F.get(distances, pos).alias("sq_distance"),
    )


# --- Saved models ------------------------------------------------------------

@dataclass
class SavedModel:
    """A model copy from the store, ready to score with."""

    name: str
    version: int
    version_id: int
    kind: str
    classes: list[str] | None
    frame: DataFrame  # one row with a ``model`` struct
    features: Featurizer | None = None  # what it was trained on, if the store knows

    @property
    def value(self) -> Column:
        """The model as a column, evaluated once per query. Spark refuses
        subqueries inside lambdas, so attach it with ``attach`` and use the
        attached column in scoring expressions."""
        return self.frame.select("model").scalar()

    def attach(self, df: DataFrame, name: str = "_model") -> DataFrame:
        return df.withColumn(name, self.value)

    def frozen(self) -> SavedModel:
        """The same model held in the Spark driver's memory, so later queries
        (every micro-batch of a stream) reuse it without reading the store."""
        held = self.frame.cache()
        held.count()
        return replace(self, frame=held)

    def predict(self, m: Column, indices: Column, values: Column) -> Column:
        """Predicted label, given the attached model column ``m``."""
        if self.kind == "naive_bayes":
            return argmax_label(m["labels"], nb_scores(m, indices, values))
        if self.kind == "linear_svm":
            return linear_predict(m, linear_margin(m, indices, values))
        if self.kind == ONE_VS_REST:
            return argmax_label(m["labels"], one_vs_rest_margins(m, indices, values))
        raise ValueError(f"{self.kind} models do not predict classes")


def predict_by_name(store, model_name: str, examples: DataFrame, text_col: str = "text") -> DataFrame:
    """``examples`` plus ``prediction``, knowing only a model's name: features are
    built by the settings saved with it."""
    model = load_saved(store, model_name)
    if model.features is None:
        raise LookupError(f"model {model_name!r} was saved without feature settings")
    scored = model.attach(model.features.transform(examples, text_col))
    prediction = model.predict(F.col("_model"), F.col("indices"), F.col("values"))
    return scored.select(*examples.columns, prediction.alias("prediction"))


def load_saved(store, model_name: str, version_row: Row | None = None) -> SavedModel:
    """The copy of ``model_name`` a reader should load, as a ``SavedModel``."""
    spark = store.spark
    row = version_row if version_row is not None else store.require(model_name)
    terms = store.version_terms(row.version_id).select("label", "feature", "value")
    nf = int(row.num_features)
    if row.kind == "naive_bayes":
        counts = store.version_classes(row.version_id).select("label", "n_rows")
        frame = nb_model_frame(spark, terms, counts, list(row.classes), nf, float(row.alpha))
    elif row.kind == "linear_svm":
        frame = linear_model_frame(spark, terms, row.intercept, list(row.classes), nf)
    elif row.kind == ONE_VS_REST:
        intercepts = store.version_arrays(row.version_id).first()["values"]
        frame = one_vs_rest_frame(spark, terms, intercepts, list(row.classes), nf)
    elif row.kind == "kmeans":
        labels = [int(r.label) for r in store.version_classes(row.version_id).select("label").distinct().collect()]
        frame = kmeans_model_frame(spark, terms, nf, labels or None)
    else:
        raise ValueError(f"unknown model kind {row.kind!r}")
    return SavedModel(model_name, int(row.version), int(row.version_id), row.kind,
                      list(row.classes) if row.classes is not None else None, frame, store.features_of(row))
