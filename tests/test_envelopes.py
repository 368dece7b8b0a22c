"""Envelope decoding against Python's json module, plus hand cases."""

import json

import pytest

from mailsift.plans import ingest_jobs
from mailsift.sources import envelopes as E


def python_records(value):
    """Records of one line by JSON object semantics, or None for a bad line."""
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or not all(isinstance(v, dict) for v in obj.values()):
        return None
    out = []
    for key, rec in obj.items():
        fields = []
        for x in rec.values():
            if x is None or isinstance(x, str):
                fields.append(x)
            elif isinstance(x, bool):
                fields.append(json.dumps(x))
            elif isinstance(x, int):
                fields.append(str(x))
            else:
                fields.append(json.dumps(x, separators=(",", ":"), ensure_ascii=False))
        out.append((key, fields))
    return out


def lines_frame(spark, values):
    rows = [(i, "train", None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, channel string, received_at timestamp, value string")


# Made-up lines for the test, including deliberately broken JSON.
HAND_LINES = [
    '{"2": {"a": "s", "b": "m", "c": "spam"}, "10": {"a": "s", "b": "m", "c": "ham"}, "1": {"x": "s", "y": "m", "z": "Spam"}}',
    "{}",
    "{bad",
    "[1]",
    '{"0": "not a record"}',
    '{"0": {"a": "s", "b": "first", "c": "ham"}, "1": {"a": "s", "b": "m", "c": "1"}, "0": {"a": "s", "b": "last", "c": "spam"}}',
    '{"0": {"a": null, "b": "m", "c": "spam"}, "1": {"a": "s", "b": "m"}, "2": {"a": 5, "b": "m", "c": " spam"}}',
    '{"0": {"a": "caf\\u00e9", "b": "line\\nbreak", "c": "ham"}}',
    "",
]


def test_hand_lines(spark):
    lines = lines_frame(spark, HAND_LINES)
    got = sorted((r.line_id, r.position, r.outer_key, tuple(r.fields)) for r in E.decode_envelopes(lines).collect())
    want = sorted(
        (i, p, k, tuple(f))
        for i, v in enumerate(HAND_LINES)
        for p, (k, f) in enumerate(python_records(v) or [])
    )
    assert got == want
    # A repeated key keeps its first place and its last value.
    assert [r for r in got if r[0] == 5][0][3] == ("s", "last", "spam")
    bound = {(r.line_id, r.position): (r.label_raw, r.label) for r in
             E.bind_records(E.decode_envelopes(lines, keep=("line_id", "channel", "received_at"))).collect()}
    assert bound[(0, 0)] == ("spam", "1") and bound[(0, 1)] == ("ham", "0") and bound[(0, 2)] == ("Spam", "Spam")
    assert bound[(6, 2)] == (" spam", " spam")
    assert (6, 0) not in bound and (6, 1) not in bound
    rejects = {(r.line_id, r.position): (r.reason, r.raw) for r in E.ingest_rejects(lines).collect()}
    assert rejects[(2, None)] == ("bad_line", "{bad")
    assert rejects[(3, None)][0] == "bad_line" and rejects[(4, None)][0] == "bad_line"
    assert rejects[(8, None)] == ("bad_line", "")
    assert rejects[(6, 0)] == ("bad_record", None) and rejects[(6, 1)] == ("bad_record", None)
    assert (1, None) not in rejects


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tables_match_python_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data_dir}/mail_lines.parquet").collect()
    got = sorted((r.line_id, r.position, r.outer_key, tuple(r.fields))
                 for r in ingest_jobs.decode_envelopes(spark, data_dir).collect())
    want = sorted((r.line_id, p, k, tuple(f)) for r in raw for p, (k, f) in enumerate(python_records(r.value) or []))
    assert got == want
    summary = {r.line_id: r for r in ingest_jobs.stream_batch_sizes(spark, data_dir).collect()}
    assert len(summary) == len(raw)
    for r in raw:
        recs = python_records(r.value)
        s = summary[r.line_id]
        assert s.valid_line == (recs is not None)
        assert s.n_records == len(recs or [])
        n_valid = sum(1 for _, f in recs or [] if len(f) == 3 and all(x is not None for x in f))
        assert (s.n_valid, s.n_rejected) == (n_valid, s.n_records - n_valid)
    bound = ingest_jobs.bind_records(spark, data_dir).count()
    assert bound == sum(s.n_valid for s in summary.values())
    rejects = ingest_jobs.ingest_rejects(spark, data_dir).collect()
    assert sum(1 for r in rejects if r.reason == "bad_line") == sum(1 for s in summary.values() if not s.valid_line)
    assert sum(1 for r in rejects if r.reason == "bad_record") == sum(s.n_rejected for s in summary.values())


def test_bind_can_fail_on_invalid_records(spark):
    # A made-up line whose record has a null message.
    lines = lines_frame(spark, ['{"0": {"a": "s", "b": null, "c": "spam"}}'])
    decoded = E.decode_envelopes(lines, keep=("line_id", "channel", "received_at"))
    assert E.bind_records(decoded).count() == 0
    with pytest.raises(Exception, match="three non-null fields"):
        E.bind_records(decoded, on_invalid="fail").collect()


# Made-up lines that only a lenient parser takes for one JSON object.
@pytest.mark.parametrize("value", [
    '{"0": {"s": "a", "m": "b", "l": "ham"}} tail', '{"0": {"s": "a"}}{"1": {"s": "b"}}', '{"0": {"s": "a"}},{"1": {"s": "b"}}',
    '{"0": {"s": NaN, "m": "b", "l": "ham"}}', '{"0": {"s": "a", "m": -Infinity, "l": "ham"}}', '{"0": {"s": "a"}} ]',
    "{'0': {'s': 'a'}}", '{"0": {"s": "a"}}]', '{"0": {"s": "a"}}}', '{}],[{}', '[{"0": {"s": "a"}}]', "", " ", "null"])
def test_only_one_whole_json_object_is_a_line(spark, value):
    lines = lines_frame(spark, [value, '{"0": {"s": "a", "m": "b", "l": "ham"}}', " {} "])
    assert [r.valid_line for r in E.parse_lines(lines).orderBy("line_id").collect()] == [False, True, True]
