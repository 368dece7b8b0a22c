import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.functions.hashing import _string_buffers, bucket_of, count_buckets, murmur3_32
from brute_force import murmur3_32 as plain_murmur3


def hash_all(words):
    data, starts, lengths = _string_buffers(pa.array(words, type=pa.string()))
    return list(murmur3_32(data, starts, lengths))


def test_published_vectors():
    # Known MurmurHash3 x86_32 values with seed 0.
    assert hash_all(["", "hello", "The quick brown fox jumps over the lazy dog"]) == [0, 0x248BFA47, 0x2E4FF723]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=50))
def test_matches_plain_python(words):
    assert hash_all(words) == [plain_murmur3(w.encode("utf-8")) for w in words]


def test_long_and_sliced_strings():
    words = ["x" * 5001, "日本語テキスト", "a", "ab", "abc", "abcd", "abcde"] * 3
    arr = pa.array(words).slice(4)
    data, starts, lengths = _string_buffers(arr)
    assert list(murmur3_32(data, starts, lengths)) == [plain_murmur3(w.encode()) for w in words[4:]]


def test_bucket_of_most_negative_hash():
    assert bucket_of(np.array([-(2**31)], dtype=np.int32), 4096)[0] == 0
    assert bucket_of(np.array([-5, 5], dtype=np.int32), 4096).tolist() == [5, 5]


def test_count_buckets_rows_and_values():
    arr = pa.array([["win", "cash", "win"], [], None, ["free"]]).slice(0)
    out = count_buckets(arr, 4096).to_pylist()
    win, cash = abs(plain_murmur3(b"win")) % 4096, abs(plain_murmur3(b"cash")) % 4096
    first = dict(zip(out[0]["indices"], out[0]["counts"]))
    assert first == {win: 2, cash: 1} if win != cash else {win: 3}
    assert out[0]["indices"] == sorted(out[0]["indices"])
    assert abs(sum(out[0]["values"]) - 1.0) < 1e-12
    assert out[1] == {"indices": [], "counts": [], "values": []}
    assert out[2] == {"indices": [], "counts": [], "values": []}
    assert out[3]["counts"] == [1] and out[3]["values"] == [1.0]
