"""Decoding raw stream lines into mail records.

A line is a JSON object whose values are records; its keys are discarded
after they fix the order. A record's values bind by position to subject,
message and label, whatever the producer named the fields. Everything is
done with ``from_json`` and array expressions, so decoding is row-local and
works the same on tables and streams.

Rules:

* A line is valid when it is one JSON object whose values are all objects.
  Anything else (empty, truncated, single-quoted, an array, a string value, or
  text after the object) is a bad line.
* A repeated key keeps the place of its first occurrence and the value of
  its last, at both levels, as JSON object semantics give.
* Field values are strings as decoded text, JSON null as null, numbers and
  nested values as their compact JSON text.
* A record is valid when it has exactly three fields and none is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.sources.records import encode_label

ENVELOPE_TYPE = "map<string,map<string,string>>"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
RECORD_WIDTH = 3


def _last_value_per_key(parsed: Column) -> Column:
    """Array of (key, value) structs of a map read from JSON, with repeated
    keys collapsed: first position, last value.

    Positions are found on the key array alone (the last occurrence of a key
    is its first in the reversed keys), so each value is fetched once rather
    than copied for every key.
    """
    keys = F.map_keys(parsed)
    values = F.map_values(parsed)
    n = F.size(keys)
    return F.transform(
        F.array_distinct(keys),
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(values, (n - F.array_position(F.reverse(keys), k) + 1).cast("int")).alias("value"),
        ),
    )


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``valid_line boolean`` and ``records array<struct<outer_key,
    fields>>`` (null for a bad line)."""
    # The parsed map is its own column: it is used several times below, and
    # a column keeps Spark from parsing the JSON once per use.
    lines = lines.withColumn("_parsed", F.from_json(F.concat(F.lit("["), value_col, F.lit("]")), f"array<{ENVELOPE_TYPE}>", STRICT))
    # The parser stops at the end of the first value and ignores what follows. A
    # line that closes the brackets around it early has a "}" and a "]" in a row,
    # and doesn't also fit braces; few lines need this second look.
    braced = F.from_json(F.concat(F.lit('{"v":'), value_col, F.lit("}")), "v map<string,string>", STRICT)
    closes = F.col(value_col).rlike(r"\}[ \t\r\n]*\]")
    whole = (F.size("_parsed") == 1) & F.when(closes, braced["v"].isNotNull()).otherwise(True)
    lines = lines.withColumn("_parsed", F.when(whole, F.get("_parsed", F.lit(0))))
    parsed = F.col("_parsed")
    records = F.transform(
        _last_value_per_key(parsed),
        lambda r: F.struct(
            r["key"].alias("outer_key"),
            F.transform(_last_value_per_key(r["value"]), lambda f: f["value"]).alias("fields"),
            r["value"].isNull().alias("_not_object"),
        ),
    )
    tmp = lines.withColumn("_records", F.when(parsed.isNotNull(), records))
    valid = F.col("_records").isNotNull() & F.forall(F.col("_records"), lambda r: ~r["_not_object"])
    return tmp.withColumn("valid_line", F.coalesce(valid, F.lit(False))).withColumn(
        "records",
        F.when(
            F.col("valid_line"),
            F.transform(F.col("_records"), lambda r: F.struct(r["outer_key"].alias("outer_key"), r["fields"].alias("fields"))),
        ),
    ).drop("_records", "_parsed")


def decode_envelopes(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "channel")) -> DataFrame:
    """One row per record of a valid line: ``keep..., position, outer_key,
    fields``. Bad lines and ``{}`` give no rows."""
    return decoded_records(parse_lines(lines), keep)


def decoded_records(parsed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The records of lines that ``parse_lines`` has parsed."""
    # A bad line has null records; the outer generator plus a filter on its
    # output keeps the decoding from being pushed below into the scan twice.
    return parsed.select(
        *keep,
        F.posexplode_outer("records").alias("position", "record"),
    ).filter(F.col("record").isNotNull()).select(
        *keep, F.col("position").cast("int").alias("position"),
        F.col("record.outer_key").alias("outer_key"), F.col("record.fields").alias("fields"))


def record_is_valid(fields: Column) -> Column:
    """Exactly three fields and no null among them."""
    return (F.size(fields) == RECORD_WIDTH) & F.forall(fields, lambda f: f.isNotNull())


def bind_records(decoded: DataFrame, keep: tuple[str, ...] = ("line_id", "position", "channel", "received_at"),
                 on_invalid: str = "quarantine") -> DataFrame:
    """Valid records bound by position, with the encoded label.

    ``on_invalid="quarantine"`` leaves invalid records out (``ingest_rejects``
    lists them); ``"fail"`` stops the job at the first invalid record.
    """
    fields = F.col("fields")
    valid = record_is_valid(fields)
    if on_invalid == "fail":
        checked = decoded.withColumn("_ok", F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.lit("a record does not have exactly three non-null fields"))))
        decoded = checked.filter(F.col("_ok")).drop("_ok")
    elif on_invalid == "quarantine":
        decoded = decoded.filter(valid)
    else:
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    return decoded.select(
        *keep,
        F.get(fields, 0).alias("subject"),
        F.get(fields, 1).alias("message"),
        F.get(fields, 2).alias("label_raw"),
        encode_label(F.get(fields, 2)).alias("label"),
    )


def ingest_rejects(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Bad lines (``position`` null, ``raw`` the line) and bad records of
    valid lines (``raw`` null)."""
    return rejected(parse_lines(lines), keep)


def rejected(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The rejects of lines that ``parse_lines`` has parsed."""

    def reject(position: Column, reason: str, raw: Column) -> Column:
        return F.struct(position.cast("int").alias("position"), F.lit(reason).alias("reason"), raw.cast("string").alias("raw"))

    positions = F.filter(F.transform("records", lambda r, i: F.when(~record_is_valid(r["fields"]), i)), lambda i: i.isNotNull())
    found = F.when(F.col("valid_line"), F.transform(positions, lambda i: reject(i, "bad_record", F.lit(None)))).otherwise(
        F.array(reject(F.lit(None), "bad_line", F.col("value"))))
    return parsed.select(*keep, F.inline_outer(found)).filter(F.col("reason").isNotNull())


def line_summary(lines: DataFrame) -> DataFrame:
    """Per line: validity, records, valid records and rejected records."""
    parsed = parse_lines(lines)
    valid = F.col("valid_line")
    n_records = F.when(valid, F.size("records")).otherwise(0)
    n_valid = F.when(valid, F.size(F.filter("records", lambda r: record_is_valid(r["fields"])))).otherwise(0)
    return parsed.select(
        "line_id",
        "channel",
        "valid_line",
        n_records.cast("bigint").alias("n_records"),
        n_valid.cast("bigint").alias("n_valid"),
        (n_records - n_valid).cast("bigint").alias("n_rejected"),
    )
