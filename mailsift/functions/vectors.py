"""Sparse feature vectors kept inside the row.

A feature vector is two aligned columns, ``indices array<int>`` (ascending)
and ``values array<double>``. Keeping the vector in its row means scoring,
normalising and exporting never shuffle; the long form
``(id, feature, value)`` is produced only when a table needs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.dense import scatter_dense


def array_sum(values: Column, zero: Column | None = None) -> Column:
    """Sum of an array's elements (0 for an empty array)."""
    return F.aggregate(values, zero if zero is not None else F.lit(0.0), lambda acc, v: acc + v)


def sparse_dot(indices: Column, values: Column, dense: Column) -> Column:
    """``x . w`` for a sparse ``x`` and a dense array ``w`` (0-based)."""
    return array_sum(F.zip_with(indices, values, lambda i, v: v * F.get(dense, i)))


def to_dense(indices: Column, values: Column, num_features: int) -> Column:
    """Dense ``array<double>`` of ``num_features`` elements.

    A scatter of each Arrow batch into a numpy matrix; Spark's map lookups
    scan linearly, which would make a 4096-wide export quadratic per row.
    """
    return scatter_dense(indices, values, num_features)


def to_long(df: DataFrame, keys: list[str], indices: str = "indices", values: str = "values",
            value_name: str = "value") -> DataFrame:
    """One row per key and non-zero feature: ``keys..., feature, value``."""
    entries = F.arrays_zip(F.col(indices).alias("feature"), F.col(values).alias(value_name))
    # The outer form keeps Spark from inferring a size filter below the
    # projection, which would evaluate the upstream featurisation twice.
    return df.select(*keys, F.inline_outer(entries)).filter(F.col("feature").isNotNull())


def dense_by_key(long: DataFrame, keys: DataFrame, key: str, num_features: int,
                 value: str = "value", name: str = "dense", total: str | None = None) -> DataFrame:
    """``key..., dense array<double>`` from long-form ``key, feature, value``.

    Every key of ``keys`` gets a full row: the long rows are laid over a
    ``keys x num_features`` grid and gathered in feature order. Meant for
    model-sized data (a few keys), where the grid is small.
    """
    grid = keys.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("feature"))
    filled = grid.join(long.select(key, "feature", F.col(value).alias("_v")), [key, "feature"], "left")
    aggs = [
        F.transform(
            F.array_sort(F.collect_list(F.struct("feature", F.coalesce("_v", F.lit(0.0)).alias("v")))),
            lambda e: e["v"],
        ).alias(name)
    ]
    if total is not None:
        aggs.append(F.coalesce(F.sum("_v"), F.lit(0.0)).alias(total))
    return filled.groupBy(key).agg(*aggs)
