"""Marks for the keys of a frame: a bitmap of fixed size that travels to all tasks.

A key that was marked is always found. Another key may share its bit, so marks
only save work that a later exact step would find needless; the fuller the
bitmap, the less it saves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Bits of a bitmap: 8 MB.
MARKS = 1 << 26
#: Bits in one row of ``bitmap_construct_agg``.
ROW = 32768


class Marks:
    def __init__(self, keys: DataFrame, column: str):
        """The bigint keys in a column, gathered as at most ``MARKS / ROW`` rows."""
        slot = F.pmod(F.col(column), F.lit(MARKS))
        rows = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / ROW).alias("row")).agg(
            F.bitmap_construct_agg(F.col("slot") % ROW).alias("bits"))
        bitmap = bytearray(MARKS // 8)
        for row in rows.collect():
            at = row["row"] * ROW // 8
            bitmap[at : at + ROW // 8] = row["bits"]
        self.shared = keys.sparkSession.sparkContext.broadcast(bytes(bitmap))

    def __getstate__(self):
        return {"shared": self.shared}

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which of these 64-bit keys may be marked."""
        slots = keys.astype(np.uint64, copy=False) & np.uint64(MARKS - 1)
        bits = np.frombuffer(self.shared.value, dtype=np.uint8)
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def column(self) -> Callable[[str], Column]:
        """``has`` for a bigint column without nulls."""

        @F.arrow_udf(BooleanType())
        def marked(keys: pa.Array) -> pa.Array:
            return pa.array(self.has(keys.to_numpy(zero_copy_only=False)))

        return marked
