"""Batch sinks and sources: guarded append, overwrite, CSV round trips, inference, views across sessions."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.operators import session_view, shared_view
from stratum.sinks import SchemaMismatchError, csv_sink, csv_sink_quoted, table_append, table_overwrite
from stratum.sources import csv_scan_infer, csv_text_scan, table_scan

# made-up values for the test, chosen to trip CSV writers and readers
AWKWARD = ["a\\", 'q"x', "line1\nline2", "", None, " pad ", "back\\\\slash", 'end"', 'x\\"y', "Été", "a,b", "\\N"]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _dir():
    return tempfile.mkdtemp(prefix="stratum-t-")


def test_append_twice_then_refuse_other_types(spark):
    path = os.path.join(_dir(), "catalog directors")
    df = spark.createDataFrame([("1", "A", 1), ("1", "A", 1), (None, "B", 2)], "show_id string, director string, file_id bigint")
    table_append(df, path)
    table_append(df, path)
    with pytest.raises(SchemaMismatchError):
        table_append(df.withColumn("show_id", F.col("show_id").try_cast("bigint")), path)
    assert _bag(table_scan(spark, path)) == Counter({("1", "A", 1): 4, (None, "B", 2): 2})


def test_append_matches_columns_by_name(spark):
    path = os.path.join(_dir(), "t")
    table_append(spark.createDataFrame([(1, "x")], "a int, b string"), path)
    table_append(spark.createDataFrame([("y", 2)], "b string, a int"), path)
    assert _bag(table_scan(spark, path)) == Counter({(1, "x"): 1, (2, "y"): 1})


def test_overwrite_replaces_rows_and_schema(spark):
    path = os.path.join(_dir(), "t")
    table_overwrite(spark.createDataFrame([(1,)], "a int"), path)
    table_overwrite(spark.createDataFrame([("x", None)], "b string, c string"), path)
    got = table_scan(spark, path)
    assert got.columns == ["b", "c"] and _bag(got) == Counter({("x", None): 1})


def test_quoted_csv_round_trip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "i int, v string")
    path = os.path.join(_dir(), "out")
    csv_sink_quoted(df, path)
    back = csv_text_scan(spark, path, multiline=True).orderBy(F.col("i").cast("int")).collect()
    want = [None if v == "" else v for v in AWKWARD]
    assert [r["v"] for r in back] == want
    assert [r["i"] for r in back] == [str(i) for i in range(len(AWKWARD))]
    first_file = next(f for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert open(os.path.join(path, first_file)).readline().startswith('"i","v"')


def test_plain_csv_keeps_empty_strings_apart_from_null(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "i int, v string")
    path = os.path.join(_dir(), "out")
    csv_sink(df, path)
    back = csv_text_scan(spark, path, multiline=True, keep_empty_strings=True)
    assert sorted(((int(r["i"]), r["v"]) for r in back.collect())) == list(enumerate(AWKWARD))


def test_inference_reads_a_whole_folder(spark):
    path = os.path.join(_dir(), "lookups")
    csv_sink(spark.createDataFrame([(1, "a"), (2, "b")], "show_id int, name string"), path)
    csv_sink(spark.createDataFrame([(3, "c")], "show_id int, name string"), path, mode="append")
    df = csv_scan_infer(spark, path)
    assert dict(df.dtypes) == {"show_id": "int", "name": "string"} and df.count() == 3


def test_views_in_session_and_across_sessions(spark):
    df = spark.createDataFrame([("Movie",), ("Movie",), (None,)], "type string")
    local = session_view(df, "titles_for_view_test")
    shared = shared_view(df, "titles_for_view_test")
    q = "SELECT type, count(*) AS n FROM {} GROUP BY type"
    a = _bag(spark.sql(q.format(local)))
    b = _bag(spark.newSession().sql(q.format(shared)))
    assert a == b == Counter({("Movie", 2): 1, (None, 1): 1})
    with pytest.raises(Exception):
        spark.newSession().sql(q.format(local)).collect()


def test_rows_frame_keeps_types_nulls_and_order(spark):
    from stratum.sources import rows_frame

    df = rows_frame(spark, [(1, "a", None), (2, None, 5_000_000_000)], "i int, s string, n bigint")
    assert df.dtypes == [("i", "int"), ("s", "string"), ("n", "bigint")]
    assert [tuple(r) for r in df.collect()] == [(1, "a", None), (2, None, 5_000_000_000)]
    assert rows_frame(spark, [], "i int").count() == 0
