"""Column expressions: tokenizing, decoding, line splitting, count lines, tagged records."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import records as R
from rivulet.functions import text
from rivulet.operators import tagged
from tests import brute


def _tokens(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [r["t"] for r in df.select(text.tokens("line").alias("t")).collect()]


def test_tokenizer_cases(spark):
    cases = {
        "a b a": ["a", "b", "a"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "A a a.": ["A", "a", "a."],
        "x\r": ["x\r"],
        "1,200 7%": ["1,200", "7%"],
    }
    assert _tokens(spark, list(cases)) == list(cases.values())
    assert _tokens(spark, [None]) == [None]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \t\ré́", max_size=6), min_size=1, max_size=20))
def test_tokenizer_equals_jdk_split(spark, lines):
    assert _tokens(spark, lines) == [brute.jsplit(s, " ") for s in lines]


def test_decode_replaces_invalid_bytes(spark):
    # Byte strings made up for the test, several deliberately invalid UTF-8.
    raw = [b"ok", b"bad \xff\xfe end", b"\xe2\x82", b"cut \xf0\x9f", b"\xed\xa0\x80x", None, b""]
    df = spark.createDataFrame([(r,) for r in raw], "b binary")
    got = [r["s"] for r in df.select(text.decode_utf8("b").alias("s")).collect()]
    assert got == [brute.decode(r) for r in raw]


def test_file_lines_split_and_final_break(spark):
    # File contents made up for the test.
    contents = {
        b"a\nb": ["a", "b"],
        b"a\r\nb\r\n": ["a", "b"],
        b"a\rb\n\n": ["a", "b", ""],
        b"\n": [""],
        b"": [],
        b"\xef\xbb\xbfhead\nnext": ["head", "next"],
        b"one": ["one"],
    }
    df = spark.createDataFrame([(c,) for c in contents], "content binary")
    got = [r["l"] for r in df.select(text.file_lines(text.file_text("content")).alias("l")).collect()]
    assert got == list(contents.values())


def test_count_line_round_trip(spark):
    rows = [("mill", 2), ("1,200", 1), ("(a),", 3), ("tab\tcr\r", 4), ("", 5)]
    df = spark.createDataFrame(rows, "word string, count bigint")
    lines = df.select(text.count_line("word", "count").alias("t"))
    assert [r["t"] for r in lines.collect()] == ["(mill,2)", "(1,200,1)", "((a),,3)", "(tab\tcr\r,4)", "(,5)"]
    back = lines.select(text.count_line_word("t").alias("word"), text.count_line_count("t").alias("count"))
    assert [tuple(r) for r in back.collect()] == rows


# Records made up for the test, many deliberately malformed.
RECORD_CASES = [
    ("a\tx\t0\textra", "address", "a", "x", 0),
    ("a\tx\t+0", "address", "a", "x", 0),
    ("a\tx\t-0", "address", "a", "x", 0),
    ("a\tx\t01", "phone", "a", "x", 1),
    ("a\t\t0", "address", "a", "", 0),
    ("\tx\t0", "address", "", "x", 0),
    ("a\tx\t2", "other_tag", "a", "x", 2),
    ("a\tx\t-7", "other_tag", "a", "x", -7),
    ("a\tx", "missing_field", None, None, None),
    ("a\tx\t", "missing_field", None, None, None),
    ("", "missing_field", None, None, None),
    ("\t\t", "missing_field", None, None, None),
    (None, "null_value", None, None, None),
    ("a\tx\tx", "bad_tag", None, None, None),
    ("a\tx\t0.0", "bad_tag", None, None, None),
    ("a\tx\t 0", "bad_tag", None, None, None),
    ("a\tx\t2147483648", "bad_tag", None, None, None),
    ("a\tx\t2147483647", "other_tag", "a", "x", 2147483647),
    ("a\tx\t-2147483648", "other_tag", "a", "x", -2147483648),
    ("a\tx\t0\n", "bad_tag", None, None, None),
    ("a\tb\tc\t0", "bad_tag", None, None, None),
]


def test_parse_records(spark):
    df = spark.createDataFrame([(c[0],) for c in RECORD_CASES], "value string")
    got = [(r["reason"], r["name"], r["payload"], r["tag"]) for r in tagged.parse(df).collect()]
    assert got == [c[1:] for c in RECORD_CASES]
    for c in RECORD_CASES:
        value = None if c[0] is None else c[0].encode()
        assert brute.parse_record(value) == c[1:]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(alphabet="ab \t,", max_size=4), st.text(alphabet="01 +\t", max_size=4),
                          st.sampled_from([0, 1])), min_size=1, max_size=15))
def test_encode_then_parse_gives_fields_back(spark, rows):
    df = spark.createDataFrame(rows, "name string, payload string, tag int")
    encoded = tagged.encode(df)
    parsed = tagged.parse(encoded)
    kept = [(n, p, t) for n, p, t in rows if "\t" not in n and "\t" not in p]
    assert sorted((r["name"], r["payload"], r["tag"]) for r in parsed.collect()) == sorted(kept)
    assert all(r["key"] == r["name"] for r in parsed.collect())
    assert tagged.unencodable(df).count() == len(rows) - len(kept)


def test_encodable_rejects_null_and_tab(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("payload", T.StringType())])
    df = spark.createDataFrame([("a", "x"), (None, "x"), ("a", None), ("a\t", "x"), ("a", "x\ty"), ("", "")], schema)
    assert [r["ok"] for r in df.select(R.encodable("name", "payload").alias("ok")).collect()] == [
        True, False, False, False, False, True]


@pytest.mark.parametrize("seconds", [2, 10])
def test_bucket_start_floors_before_epoch(spark, seconds):
    from rivulet.functions.timing import bucket_start

    df = spark.createDataFrame([(-1_500_000,), (0,), (1_999_999,), (3_000_001,)], "us bigint")
    got = [r["b"] for r in df.select(F.unix_micros(bucket_start(F.timestamp_micros("us"), seconds)).alias("b")).collect()]
    step = seconds * 1_000_000
    assert got == [(u // step) * step for u in (-1_500_000, 0, 1_999_999, 3_000_001)]
