"""Conversations as training text from every participant's side.

For each speaker of a dialogue, the dialogue is rendered once with that speaker
as the assistant and all others as users under their own names. Spans say which
characters the model is trained on: what the assistant says, with the mark that
ends it. A system message instructs and takes no side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

SYSTEM = "system"
#: Characters of turns that fit a row; only longer dialogues give several texts.
PART_CHARS = 1 << 24
BEGIN, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text that can't be taken for the marks of a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


@F.arrow_udf(ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType())))
def _spans(heads: pa.Array, bodies: pa.Array, own: pa.Array) -> pa.Array:
    """Where the bodies of own turns are, from the lengths of all heads and bodies."""
    counts, body, said = heads.value_lengths().to_numpy(), bodies.flatten().to_numpy(), own.flatten().to_numpy(zero_copy_only=False)
    ends, offsets = np.r_[0, np.cumsum(heads.flatten().to_numpy() + body, dtype=np.int64)], np.r_[0, np.cumsum(counts)]
    stops = ends[1:] - np.repeat(ends[offsets[:-1]], counts)
    places = [pa.array(x[said], pa.int32()) for x in (stops - body, stops)]
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(said)][offsets], pa.int32()), pa.StructArray.from_arrays(places, ["start", "stop"]))


def perspectives(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` and ``spans``
    (``start`` and ``stop`` in characters) for each conversation and each speaker.

    A dialogue is one text, whole, unless its turns have more than ``part_chars``
    characters. Then each speaker of the dialogue gets every part, and a part
    begins with the system messages that came before it, which ``n_turns`` leaves out.

    Turns are ordered by number, then name and text. Repeated rows count once.
    A null role is the speaker "unknown", a null text is empty. Line breaks in a
    name are shown as spaces. Rows without a
    conversation or a turn number have no place in a dialogue and are left out;
    a dialogue of system messages alone has no speaker and gives no rows, nor does
    an empty table.
    """
    rows = turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id", "turn",
        F.coalesce(_plain(F.col("role")), F.lit("unknown")).alias("role"), F.coalesce(_plain(F.col("text")), F.lit("")).alias("text"),
    ).distinct()
    size = F.length("role") + F.length("text") + len(BEGIN + END)
    so_far = F.sum(size).over(Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0))
    parts = rows.withColumn("part", F.floor((so_far - 1) / part_chars)).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sides = parts.withColumns({
        "names": F.array_distinct(F.filter(F.col("turns.role"), lambda name: name != SYSTEM)),
        "system": F.filter("turns", lambda turn: turn["role"] == SYSTEM),
    }).select(
        "conv_id", "part", "turns", F.flatten(F.collect_list("system").over(earlier)).alias("before"),
        F.array_distinct(F.flatten(F.collect_list("names").over(whole))).alias("names"),
    ).withColumn("speaker", F.explode("names"))

    def rendered(turn: Column) -> Column:
        own = turn["role"] == F.col("speaker")
        name = F.regexp_replace(turn["role"], r"\R", " ")  # a line break would end the header
        title = F.when(own, "assistant").when(turn["role"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            F.concat(F.lit(BEGIN), title, F.lit("\n")).alias("head"),
            F.concat(turn["text"], F.lit(END + "\n")).alias("body"), own.alias("own"),
        )

    return sides.withColumn("shown", F.transform(F.concat("before", "turns"), rendered)).select(
        "conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("shown", lambda turn: F.concat(turn["head"], turn["body"])), "").alias("text"),
        _spans(F.transform("shown.head", F.length), F.transform("shown.body", F.length), F.col("shown.own")).alias("spans"),
    )
