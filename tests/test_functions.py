"""Scalar expressions on hand-built values, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.functions import category_code, lenient_int, text_before

CAST_CASES = [
    ("120", 120), (" 120 ", 120), ("90.7", 90), ("-5.9", -5), (".5", 0), ("-.5", 0), ("+7", 7),
    ("5.", 5), ("007", 7), ("0", 0), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("90 min", None), ("", None), ("1e2", None), ("n/a", None), (".", None),
    ("3 Seasons", None), ("--5", None), ("\t12\n", 12), ("1 2", None), (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(v,) for v, _ in CAST_CASES], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [want for _, want in CAST_CASES]


def test_lenient_int_on_numeric_columns(spark):
    df = spark.createDataFrame([(1.9, 5_000_000_000), (-2.5, 7)], "d double, l bigint")
    got = df.select(lenient_int(F.col("d"), df.schema["d"].dataType), lenient_int(F.col("l"), df.schema["l"].dataType)).collect()
    assert [tuple(r) for r in got] == [(1, None), (-2, 7)]


@pytest.mark.parametrize(
    "title, short",
    [
        ("Harbor: Dawn: Redux", "Harbor"), ("Orbit : Two", "Orbit "), (":Untitled", ""), ("Plain", "Plain"),
        ("Été: bis", "Été"), ("", ""), (None, None), ("A: Part 3: B", "A"), ("::", ""),
    ],
)
def test_text_before_first_colon(spark, title, short):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(text_before("t", ":")).first()[0] == short


def test_text_before_other_index_and_regex_delimiter(spark):
    df = spark.createDataFrame([("a.b.c",), ("a",)], "t string")
    assert [r[0] for r in df.select(text_before("t", ".", 1)).collect()] == ["b", None]


def test_category_code_is_exact(spark):
    values = ["Movie", "TV Show", "movie", "TV Show ", "TV SHOW", "Short", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(category_code("t", {"Movie": 1, "TV Show": 2}, 0)).collect()]
    assert got == [1, 2, 0, 0, 0, 0, 0, 0]


def _lenient_int_by_hand(text):
    """The cast rule spelled out in plain Python: blanks, sign, digits, optional fraction, blanks."""
    if text is None:
        return None
    body = text.strip(" \t\n\r\f\v")
    sign = ""
    if body[:1] in ("+", "-"):
        sign, body = body[0], body[1:]
    whole, dot, fraction = body.partition(".")
    digits = set("0123456789")
    if not whole and not fraction:
        return None
    if any(ch not in digits for ch in whole + fraction):
        return None
    if not whole:
        return 0 if dot and fraction else None
    value = int(sign + whole)
    return value if -(2**31) <= value < 2**31 else None


def test_lenient_int_matches_the_rule_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789") * 3 + list("+-. \tex,") + ["min", "9999999999"])
    texts = st.lists(st.lists(alphabet, max_size=8).map("".join), min_size=200, max_size=400)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        got = {r.i: r.c for r in df.select("i", lenient_int("v").alias("c")).collect()}
        assert [got[i] for i in range(len(values))] == [_lenient_int_by_hand(v) for v in values]

    check()
