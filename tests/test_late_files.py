"""Streams miss no file and no batch: old modification times, many micro-batches, explicit time limits."""

import os
import time

import pytest

from stratum.lake import Lake
from stratum.operators.aggregate import approx_distinct_by
from stratum.operators.quality import rule_metrics
from stratum.plans.gold import gold_lookups, rule_metrics_path
from stratum.sources.csv import csv_stream_source
from stratum.streaming.sinks import await_all, stream_path_sink

RULES = {"id": "show_id is not null"}


def age(folder, days):
    old = time.time() - days * 86_400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (old, old))


def test_old_csv_file_lands_once(spark, tmp_path):
    raw, out, state = (str(tmp_path / x) for x in ("raw", "out", "state"))
    os.makedirs(raw)

    def run():
        await_all([stream_path_sink(csv_stream_source(spark, raw, "a string"), out, state)], timeout_s=120)
        return sorted(r["a"] for r in spark.read.parquet(out).collect())

    (tmp_path / "raw/new.csv").write_text("a\n1\n")
    assert run() == ["1"]
    (tmp_path / "raw/moved.csv").write_text("a\n2\n")
    os.utime(tmp_path / "raw/moved.csv", (time.time() - 30 * 86_400,) * 2)
    assert run() == ["1", "2"]
    assert run() == ["1", "2"]


def test_gold_lookup_reads_old_files_and_audits_every_batch(spark, tmp_path):
    lake, silver = Lake.for_run(spark, "late"), str(tmp_path / "silver")
    rows = spark.createDataFrame([("1", "x"), (None, "y")], "show_id string, director string")
    rows.coalesce(1).write.parquet(silver)
    name = gold_lookups(spark, lake, {"gold_directors": silver}, RULES)["gold_directors"]
    spark.range(105).selectExpr("cast(id as string) as show_id", "'z' as director").repartition(105, "show_id").write.option(
        "maxRecordsPerFile", 1
    ).mode("append").parquet(silver)
    age(silver, 30)
    gold_lookups(spark, lake, {"gold_directors": silver}, RULES, max_files_per_trigger=1)
    assert spark.read.table(name).count() >= 106
    audit = spark.read.parquet(rule_metrics_path(lake)).orderBy("recorded_at").collect()
    assert audit[0]["rows_checked"] == 2 and audit[0]["rows_failed"] == 1
    assert audit[1]["rows_checked"] >= 105


def test_time_limit_stops_a_stream(spark, tmp_path):
    source = spark.readStream.format("rate").load()
    with pytest.raises(TimeoutError):
        await_all([stream_path_sink(source, str(tmp_path / "o"), str(tmp_path / "c"), {"processingTime": "1 second"})], timeout_s=2)


def test_empty_values_count_in_estimates(spark):
    df = spark.createDataFrame([("a", ""), ("a", "1"), ("a", "2"), ("b", ""), ("b", None)], "k string, v string")
    assert {r["k"]: round(r["n"]) for r in approx_distinct_by(df, "k", "v", "n").collect()} == {"a": 3, "b": 1}


def test_no_rules_no_metrics(spark):
    assert rule_metrics(spark.range(3), {}, "t").count() == 0
