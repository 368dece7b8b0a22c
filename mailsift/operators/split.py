"""Batches and holdouts.

Training examples are ranked by id, cut into fixed-size batches, and a
fixed share of every batch is held out for scoring. The ranking never puts
all rows in one partition: rows are range-partitioned and sorted by key,
each partition's row count is taken, and a row's rank is its partition's
offset plus its position inside the partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def consecutive_rank(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """``df`` plus a 0-based rank in ascending ``key`` order (keys unique).

    One range shuffle; the tagged rows are checkpointed so that the counted
    partitions and the ranked rows are the same rows, and the per-partition
    counts (one row per partition) come back to the Spark driver.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(key)
        .sortWithinPartitions(key)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_tag", _ROW_BITS)
    counts = sorted(
        (r.p, r.n) for r in tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [0] * (counts[-1][0] + 1 if counts else 1), 0
    for p, n in counts:
        offsets[p] = running
        running += n
    # One number per partition, found by its index.
    offset_of = F.lit(offsets).cast("array<bigint>")
    local = F.col("_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    rank = F.get(offset_of, part.cast("int")) + local
    return tagged.withColumn(rank_col, rank).drop("_tag")


def holdout_count(n: Column, test_size: float) -> Column:
    """``ceil(test_size * n)`` in exact integer arithmetic."""
    frac = Fraction(test_size).limit_denominator(1_000_000)
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("bigint")


def split_order(key: Column, seed: int) -> Column:
    """A seeded pseudo-random order that depends only on the key."""
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def hold_out_by_hash(df: DataFrame, key: Column, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Adds ``is_holdout`` for about ``test_size`` of all keys.

    A row's side depends on its key, the share and the seed alone, so this needs
    no ranking and no shuffle, works on a stream, and never changes as rows
    arrive. Equal keys are on the same side. For an exact share use
    ``hold_out_exactly`` or, batch by batch, ``mark_holdout``.
    """
    draw = F.shiftrightunsigned(split_order(key, seed), 11).cast("double") / F.lit(float(1 << 53))
    return df.withColumn("is_holdout", draw < F.lit(float(test_size)))


def hold_out_exactly(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 0) -> tuple[DataFrame, int, int]:
    """``df`` plus ``is_holdout``, true for exactly ``ceil(test_size * n)`` of its
    ``n`` rows (keys unique): those first in the seeded key order. Also returns the
    numbers of training and held-out rows.

    Nothing is sorted or gathered, however many rows there are. The last row to
    hold out is found digit by digit: rows are counted by the leading 16 bits of
    their order, then those that share the right ones by the next 16, and so on.
    Read ``df`` from a cache or a table; it is counted once or twice.
    """
    # From the first in order to the last: 0 to 2**64 - 1, as four digits.
    order = split_order(F.col(key), seed).bitwiseXOR(F.lit(-(1 << 63)))
    digits = [F.shiftrightunsigned(order, shift).bitwiseAND(F.lit(0xFFFF)) for shift in (48, 32, 16, 0)]
    rows, left, total, last = df, None, 0, []
    for digit in digits:
        counts = sorted((r.digit, r.n) for r in rows.groupBy(digit.alias("digit")).agg(F.count(F.lit(1)).alias("n")).collect())
        if left is None:
            total = sum(n for _, n in counts)
            share = Fraction(test_size).limit_denominator(1_000_000)
            held = left = math.ceil(total * share)
            if held == 0:
                return df.withColumn("is_holdout", F.lit(False)), total, 0
        for value, n in counts:
            if n >= left:
                break
            left -= n
        last.append(value)
        if n == left:
            break
        rows = rows.filter(digit == value)
    bound = F.struct(*digits[:len(last)]), F.struct(*[F.lit(v).cast("bigint") for v in last])
    if n == left:
        return df.withColumn("is_holdout", bound[0] <= bound[1]), total - held, held
    # Different keys with one hash: the smallest keys among them.
    keys = rows.select(key).orderBy(key).limit(left).agg(F.max(key)).first()[0]
    is_holdout = (bound[0] < bound[1]) | ((bound[0] == bound[1]) & (F.col(key) <= F.lit(keys)))
    return df.withColumn("is_holdout", is_holdout), total - held, held


def mark_holdout(df: DataFrame, key: str, batch_col: str = "batch_id", test_size: float = 0.2,
                 seed: int = 0) -> DataFrame:
    """Adds ``is_holdout``: in each batch of ``n`` rows exactly
    ``ceil(test_size * n)`` rows, those first in the seeded key order.

    Each window group is one batch, so its size is bounded by the batch size.
    """
    in_batch = Window.partitionBy(batch_col)
    ordered = in_batch.orderBy(split_order(F.col(key), seed), F.col(key))
    n = F.count(F.lit(1)).over(in_batch)
    return df.withColumn("is_holdout", F.row_number().over(ordered) <= holdout_count(n, test_size))


def batches_by_rank(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Adds ``batch_id = rank // batch_size`` for ``key`` ranked from 0."""
    ranked = consecutive_rank(df, key)
    return ranked.withColumn("batch_id", F.floor(F.col("rank") / F.lit(batch_size)).cast("bigint")).drop("rank")


def holdout_split(ids: DataFrame, key: str = "record_id", batch_size: int = 500, test_size: float = 0.2,
                  seed: int = 0) -> DataFrame:
    """``key, batch_id, is_holdout`` for every id."""
    batched = batches_by_rank(ids.select(key), key, batch_size)
    return mark_holdout(batched, key, "batch_id", test_size, seed).select(key, "batch_id", "is_holdout")
