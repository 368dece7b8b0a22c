"""Hashed term counting: MurmurHash3 (x86, 32-bit) buckets of each row's terms.

A term's bucket is ``|h| mod num_features`` where ``h`` is the signed 32-bit
MurmurHash3 of the term's UTF-8 bytes with seed 0, the bucket rule of common
hashing vectorisers. Spark's own ``hash()`` and ``HashingTF`` use seed 42 (and
``hash()`` treats the tail bytes differently), so they cannot give these
buckets. The hash runs in Arrow batches on the executors: the terms of a whole
batch are hashed at once with numpy, and each row's buckets are counted in the
same pass, so the row leaves the function as a sparse count vector and no
shuffle is needed to count terms.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MurmurHash3 x86_32 constants (public algorithm by Austin Appleby).
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M = np.uint32(5)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)

COUNTS_TYPE = "struct<indices:array<int>,counts:array<bigint>,values:array<double>>"


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """Signed 32-bit MurmurHash3 of many byte strings at once.

    ``data`` holds all strings back to back as uint8; string ``i`` is
    ``data[starts[i]:starts[i] + lengths[i]]``.
    """
    n = len(starts)
    starts = starts.astype(np.int64)
    lengths = lengths.astype(np.int64)
    h = np.full(n, seed, dtype=np.uint32)
    nblocks = lengths // 4
    if n:
        # Visit strings with the most blocks first so that the strings still
        # needing block j always form a prefix of this order.
        order = np.argsort(-nblocks, kind="stable")
        sorted_blocks = nblocks[order]
        max_blocks = int(sorted_blocks[0])
        with np.errstate(over="ignore"):
            for j in range(max_blocks):
                active = int(np.searchsorted(-sorted_blocks, -j, side="left"))
                idx = order[:active]
                base = starts[idx] + 4 * j
                k = (
                    data[base].astype(np.uint32)
                    | (data[base + 1].astype(np.uint32) << np.uint32(8))
                    | (data[base + 2].astype(np.uint32) << np.uint32(16))
                    | (data[base + 3].astype(np.uint32) << np.uint32(24))
                )
                hj = h[idx] ^ _mix_k(k)
                hj = _rotl(hj, 13)
                h[idx] = hj * _M + _N
    with np.errstate(over="ignore"):
        tail_len = lengths & 3
        tail_base = starts + nblocks * 4
        k1 = np.zeros(n, dtype=np.uint32)
        for shift, need in ((16, 3), (8, 2), (0, 1)):
            sel = np.nonzero(tail_len >= need)[0]
            if len(sel):
                k1[sel] ^= data[tail_base[sel] + (need - 1)].astype(np.uint32) << np.uint32(shift)
        has_tail = tail_len > 0
        h = np.where(has_tail, h ^ _mix_k(k1), h)
        h = h ^ lengths.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h = h * _F1
        h ^= h >> np.uint32(13)
        h = h * _F2
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


def bucket_of(h: np.ndarray, num_features: int) -> np.ndarray:
    """``|h| mod num_features``; ``|-2**31|`` is taken in 64 bits."""
    return (np.abs(h.astype(np.int64)) % num_features).astype(np.int32)


def _string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes, start offsets and byte lengths of an Arrow string array."""
    if pa.types.is_large_string(strings.type):
        off_type = np.int64
    else:
        strings = strings.cast(pa.string())
        off_type = np.int32
    bufs = strings.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1].astype(np.int64)
    lengths = np.diff(offsets).astype(np.int64)
    return data, starts, lengths


def count_buckets(terms: pa.Array, num_features: int, normalize: bool = True) -> pa.Array:
    """Per-row sparse bucket counts of a list<string> Arrow array, with the
    feature values: counts over the row's total (L1), or the counts."""
    n_rows = len(terms)
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    lengths = terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = terms.flatten()
    data, starts, byte_lengths = _string_buffers(flat)
    buckets = bucket_of(murmur3_32(data, starts, byte_lengths), num_features)
    row_of_term = np.repeat(np.arange(n_rows, dtype=np.int64), lengths)
    keys, counts = np.unique(row_of_term * num_features + buckets, return_counts=True)
    rows = keys // num_features
    per_row = np.bincount(rows, minlength=n_rows)
    offsets = np.zeros(n_rows + 1, dtype=np.int32)
    np.cumsum(per_row, out=offsets[1:])
    offsets_arr = pa.array(offsets, type=pa.int32())
    indices = pa.ListArray.from_arrays(offsets_arr, pa.array((keys % num_features).astype(np.int32)))
    count_list = pa.ListArray.from_arrays(offsets_arr, pa.array(counts.astype(np.int64)))
    values = counts.astype(np.float64)
    if normalize:
        row_totals = np.bincount(rows, weights=values, minlength=n_rows)
        values = values / row_totals[rows] if len(values) else values
    value_list = pa.ListArray.from_arrays(offsets_arr, pa.array(values))
    return pa.StructArray.from_arrays([indices, count_list, value_list], names=["indices", "counts", "values"])


def bucket_counts(terms: Column, num_features: int = 4096, normalize: bool = True) -> Column:
    """Column of ``struct<indices, counts, values>``: each row's hashed term
    counts and feature values (L1 fractions when ``normalize``).

    Indices are ascending; a row without terms (or a null array) gives empty
    arrays.
    """

    @F.arrow_udf(COUNTS_TYPE)
    def _bucket_counts(arr: pa.Array) -> pa.Array:
        return count_buckets(arr, num_features, normalize)

    return _bucket_counts(terms)


def count_terms(terms: pa.Array, num_features: int) -> pa.Array:
    """Each row's different terms, how often each occurs in it, and their buckets."""
    lengths = terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = terms.flatten().dictionary_encode()
    words = coded.dictionary
    buckets = bucket_of(murmur3_32(*_string_buffers(words)), num_features)
    width = max(1, len(words))
    keys, counts = np.unique(np.repeat(np.arange(len(terms)), lengths) * width + coded.indices.to_numpy(), return_counts=True)
    own = keys % width
    offsets = np.searchsorted(keys, np.arange(len(terms) + 1) * width).astype(np.int32)
    found = pa.StructArray.from_arrays([words.take(pa.array(own)), pa.array(counts.astype(np.int64)), pa.array(buckets[own])],
                                       names=["term", "n_times", "feature"])
    return pa.ListArray.from_arrays(pa.array(offsets), found)


def term_counts(terms: Column, num_features: int = 4096) -> Column:
    """Column of ``array<struct<term, n_times, feature>>``, one entry for each different
    term of a row, counted without a shuffle."""

    @F.arrow_udf("array<struct<term:string,n_times:bigint,feature:int>>")
    def _term_counts(arr: pa.Array) -> pa.Array:
        return count_terms(arr, num_features)

    return _term_counts(terms)
