"""Dense rows in Arrow batches: export of sparse rows, and arrays packed as bytes."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

# Runs inside Python workers; shipped by value like the hashing helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scatter_rows(indices: pa.Array, values: pa.Array, num_features: int) -> pa.Array:
    """list<double> of ``num_features`` per row from aligned index/value lists."""
    n = len(indices)
    if isinstance(indices, pa.ChunkedArray):
        indices = indices.combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    lengths = indices.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cols = indices.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    vals = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((n, num_features), dtype=np.float64)
    out[np.repeat(np.arange(n), lengths), cols] = vals
    offsets = pa.array(np.arange(n + 1, dtype=np.int64) * num_features, type=pa.int64())
    return pa.LargeListArray.from_arrays(offsets, pa.array(out.reshape(-1))).cast(pa.list_(pa.float64()))


VALUES_AT_ONCE = 1 << 20  # 8 MB of dense values


def scatter_in_pieces(parts: Iterator[tuple[pa.Array, pa.Array]], num_features: int) -> Iterator[pa.Array]:
    """The dense rows of ``parts`` in small pieces, so a task's memory doesn't grow with
    the number of sparse rows that arrive together."""
    step = max(1, VALUES_AT_ONCE // num_features)
    for idx, val in parts:
        for start in range(0, len(idx), step):
            yield scatter_rows(idx.slice(start, step), val.slice(start, step), num_features)


def scatter_dense(indices: Column, values: Column, num_features: int) -> Column:
    @F.arrow_udf("array<double>")
    def _dense(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return scatter_in_pieces(parts, num_features)

    return _dense(indices, values)


@F.arrow_udf(BinaryType())
def packed_doubles(values: pa.Array) -> pa.Array:
    """Each array of doubles as its little-endian bytes."""
    return pa.array([None if v.values is None else v.values.to_numpy(zero_copy_only=False).astype("<f8").tobytes() for v in values],
                    pa.binary())


@F.arrow_udf(ArrayType(DoubleType()))
def unpacked_doubles(packed: pa.Array) -> pa.Array:
    """The arrays that ``packed_doubles`` made bytes of."""
    return pa.array([None if p.as_buffer() is None else np.frombuffer(p.as_buffer(), "<f8") for p in packed], pa.list_(pa.float64()))
