"""Streams: incremental gold tables, full refresh after an overwrite, file ingest with a stored schema."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stratum.lake import Lake
from stratum.plans import gold as gold_plan
from stratum.plans.silver import refresh_silver_titles
from stratum.sinks import csv_sink, table_append
from stratum.sources import named_stream_source, table_scan
from stratum.streaming import (
    IngestPaths,
    bronze_rows,
    ingest_catch_up,
    ingest_continuous,
    ingest_folder,
    quarantined_rows,
    refused_files,
    rejected_files,
    release_files,
    start_ingest,
)
from stratum.streaming.sinks import await_all, stream_path_sink

TITLES = "show_id string, type string, title string, duration_minutes string, duration_seasons string"
LOG = "file_id bigint, dataset string, file_name string, landed_at timestamp, header string"
HEADER = "show_id,type,title,duration_minutes,duration_seasons"


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _lake(spark, purpose):
    return Lake(root=tempfile.mkdtemp(prefix="stratum-lake-"), namespace=f"t_{purpose}")


def test_gold_lookup_is_incremental(spark):
    lake = _lake(spark, "lookup")
    silver = lake.silver("catalog cast")
    a = spark.createDataFrame([("1", "Ann", 1), (None, "Bob", 1), ("", None, 1), ("1", "Ann", 1)], "show_id string, cast_name string, file_id bigint")
    b = spark.createDataFrame([(" 2 ", "Cy", 2), (None, "Di", 2)], "show_id string, cast_name string, file_id bigint")
    rules = {"rule1": " show_id is NOT NULL"}
    table_append(a, silver)
    names = gold_plan.gold_lookups(spark, lake, {"gold_cast": silver}, rules)
    gold_plan.gold_lookups(spark, lake, {"gold_cast": silver}, rules)
    assert _bag(spark.read.table(names["gold_cast"])) == Counter({("1", "Ann", 1): 2, ("", None, 1): 1})
    table_append(b, silver)
    gold_plan.gold_lookups(spark, lake, {"gold_cast": silver}, rules)
    assert _bag(spark.read.table(names["gold_cast"])) == Counter(
        {("1", "Ann", 1): 2, ("", None, 1): 1, (" 2 ", "Cy", 2): 1}
    )


def test_gold_titles_full_refresh_leaves_no_stale_rows(spark):
    lake = _lake(spark, "titles")
    silver = lake.silver("titles")
    rules = {"rule1": "newflag is NOT NULL", "rule2": "show_id is NOT NULL"}
    first = spark.createDataFrame([("1", "Movie", "A", "90", None), (None, "Movie", "B", "200", None)], TITLES)
    both = first.unionByName(spark.createDataFrame([("2", "Movie", "C", "300", None)], TITLES))
    refresh_silver_titles(spark, first, silver, view=None, shared=None)
    name = gold_plan.gold_titles(spark, lake, silver, rules, full_refresh=True)
    assert [(r.show_id, r.duration_ranking, r.newflag) for r in spark.read.table(name).collect()] == [("1", 2, 1)]
    refresh_silver_titles(spark, both, silver, view=None, shared=None)
    gold_plan.gold_titles(spark, lake, silver, rules, full_refresh=True)
    got = sorted((r.show_id, r.duration_ranking) for r in spark.read.table(name).collect())
    assert got == [("1", 3), ("2", 1)]
    staging = spark.read.table(lake.table(gold_plan.STAGING))
    assert staging.count() == 3


def test_flagged_view_shows_every_staging_row(spark):
    lake = _lake(spark, "view")
    silver = lake.silver("titles")
    refresh_silver_titles(
        spark, spark.createDataFrame([(None, None, None, None, None), ("1", "Movie", "A", "5", None)], TITLES),
        silver, view=None, shared=None,
    )
    gold_plan.gold_titles_staging(spark, lake, silver, full_refresh=True)
    view = gold_plan.flagged_titles_view(spark, lake)
    got = gold_plan.read_view_once(spark, lake, view, "inspect/v1")
    assert got.count() == 2 and {r.newflag for r in got.collect()} == {1}
    # staging grows incrementally; the view stores nothing, so a new read shows the new row too
    table_append(table_scan(spark, silver).limit(1), silver)
    gold_plan.gold_titles_staging(spark, lake, silver)
    assert gold_plan.read_view_once(spark, lake, view, "inspect/v2").count() == 3


def _deliver(spark, rows, columns, landing, name):
    """Write made-up titles rows as one headed CSV file named ``name`` in ``landing``."""
    staging = tempfile.mkdtemp(prefix="stratum-deliver-")
    df = spark.createDataFrame(rows, TITLES).select(*columns).coalesce(1)
    csv_sink(df, os.path.join(staging, "out"))
    part = next(f for f in os.listdir(os.path.join(staging, "out")) if f.endswith(".csv"))
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(staging, "out", part), os.path.join(landing, name))


def test_ingest_stores_schema_and_sets_drifted_files_aside(spark):
    root = tempfile.mkdtemp(prefix="stratum-ingest-")
    paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
    reordered = ["show_id", "title", "type", "duration_minutes", "duration_seasons"]
    log = spark.createDataFrame(
        [
            (1, "titles", "t1.csv", datetime(2024, 1, 1), HEADER),
            (2, "titles", "t2.csv", datetime(2024, 2, 1), ",".join(reordered)),
            (3, "titles", "t3.csv", datetime(2024, 3, 1), HEADER),
            (9, "cast", "c1.csv", datetime(2023, 1, 1), "show_id,cast"),
        ],
        LOG,
    )
    # made-up rows: a multi-line title, an empty string, a NULL and padding
    f1 = [("1", "Movie", "Two\nlines", "90", None), ("", "TV Show ", "x", "", "2"), ("1", "Movie", "Two\nlines", "90", None)]
    f2 = [("7", "Movie", "Swapped", "80", None)]
    f3 = [(" 3 ", None, 'Q "uote"', "1e2", "n/a")]
    _deliver(spark, f1, HEADER.split(","), paths.raw, "t1.csv")
    ingest_catch_up(spark, paths, log, "titles")
    ingest_catch_up(spark, paths, log, "titles")
    bronze = lambda: _bag(bronze_rows(spark, paths))
    assert bronze() == Counter([r + (1,) for r in f1])
    _deliver(spark, f2, reordered, paths.raw, "t2.csv")
    _deliver(spark, f3, HEADER.split(","), paths.raw, "t3.csv")
    # the first file's header stays the stored schema even if the log later says otherwise
    ingest_catch_up(spark, paths, log.withColumn("landed_at", F.lit(datetime(2024, 5, 1)).cast("timestamp")), "titles")
    assert bronze() == Counter([r + (1,) for r in f1] + [r + (3,) for r in f3])
    quarantined = quarantined_rows(spark, paths)
    assert _bag(quarantined.select(*HEADER.split(","), "file_id")) == Counter([f2[0] + (2,)])
    assert quarantined.first()["header"] == ",".join(reordered)
    assert [tuple(r) for r in rejected_files(spark, paths).collect()] == [(2, "t2.csv", ",".join(reordered))]
    assert bronze_rows(spark, paths).columns == HEADER.split(",") + ["file_id"]


def test_continuous_ingest_restarts_without_repeating_files(spark):
    root = tempfile.mkdtemp(prefix="stratum-ingest-")
    paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
    log = spark.createDataFrame(
        [(1, "titles", "a.csv", datetime(2024, 1, 1), HEADER), (2, "titles", "b.csv", datetime(2024, 1, 2), HEADER)], LOG
    )
    _deliver(spark, [("1", "Movie", "A", "1", None)], HEADER.split(","), paths.raw, "a.csv")
    for step in range(2):
        if step == 1:
            _deliver(spark, [("2", "Movie", "B", "2", None)], HEADER.split(","), paths.raw, "b.csv")
        query = ingest_continuous(spark, paths, log, "titles", every="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(r.show_id for r in bronze_rows(spark, paths).collect()) == ["1", "2"]


def test_gold_runs_record_rule_counts(spark):
    from stratum.operators import rule_metrics

    lake = _lake(spark, "metrics")
    silver = lake.silver("catalog directors")
    rows = [("1", "A", 1), (None, "B", 1), ("", None, 1), (None, None, 2)]
    df = spark.createDataFrame(rows, "show_id string, director string, file_id bigint")
    rules = {"rule1": "show_id IS NOT NULL", "rule2": "director IS NOT NULL"}
    table_append(df, silver)
    gold_plan.gold_lookups(spark, lake, {"gold_directors": silver}, rules)
    gold_plan.gold_lookups(spark, lake, {"gold_directors": silver}, rules)
    recorded = spark.read.parquet(gold_plan.rule_metrics_path(lake))
    runs = recorded.select("run_id").distinct().count()
    assert runs == 2
    first = recorded.groupBy("rule_name").agg(F.max("rows_checked").alias("c"), F.max("rows_failed").alias("f"))
    batch = rule_metrics(df, rules, "gold_directors").select("rule_name", "rows_checked", "rows_failed")
    assert _bag(first) == _bag(batch)
    # the second run found nothing new
    assert recorded.where("rows_checked = 0").count() == 2


def test_ingest_result_does_not_depend_on_batching(spark):
    log_rows, files = [], []
    for i in range(5):
        name = f"f{i}.csv"
        header = HEADER if i != 3 else "show_id,title,type,duration_minutes,duration_seasons"
        log_rows.append((i, "titles", name, datetime(2024, 1, 1 + i), header))
        # made-up rows, one repeated inside its file
        files.append((name, header, [(str(i), "Movie", f"T{i}", str(i), None), (str(i), "Movie", f"T{i}", str(i), None)]))
    log = spark.createDataFrame(log_rows, LOG)
    results = []
    for per_batch in (None, 1):
        root = tempfile.mkdtemp(prefix="stratum-ingest-")
        paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
        for name, header, rows in files:
            _deliver(spark, rows, header.split(","), paths.raw, name)
        await_all([start_ingest(spark, paths, log, "titles", max_files_per_trigger=per_batch)])
        results.append((_bag(bronze_rows(spark, paths)), _bag(quarantined_rows(spark, paths))))
    assert results[0] == results[1]
    assert sum(results[0][0].values()) == 8 and sum(results[0][1].values()) == 2


def test_gold_lookup_resumes_from_a_new_session(spark):
    lake = _lake(spark, "resume")
    silver = lake.silver("catalog countries")
    schema = "show_id string, country string, file_id bigint"
    rules = {"rule1": "show_id IS NOT NULL"}
    table_append(spark.createDataFrame([("1", "X", 1), (None, "Y", 1)], schema), silver)
    gold_plan.gold_lookups(spark, lake, {"gold_countries": silver}, rules)
    other = spark.newSession()
    table_append(other.createDataFrame([("2", "Z,", 2)], schema), silver)
    names = gold_plan.gold_lookups(other, lake, {"gold_countries": silver}, rules)
    assert _bag(other.read.table(names["gold_countries"])) == Counter({("1", "X", 1): 1, ("2", "Z,", 2): 1})
    # a new application may start with an empty catalog
    spark.sql(f"DROP TABLE {names['gold_countries']}")
    table_append(spark.createDataFrame([("3", "W", 3)], schema), silver)
    gold_plan.gold_lookups(spark, lake, {"gold_countries": silver}, rules)
    assert _bag(spark.read.table(names["gold_countries"])) == Counter({("1", "X", 1): 1, ("2", "Z,", 2): 1, ("3", "W", 3): 1})


def test_plain_folder_lands_once_and_leaves_out_other_headers(spark):
    root = tempfile.mkdtemp(prefix="stratum-ingest-")
    paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
    columns = HEADER.split(",")
    # made-up rows
    first, second, third = ("1", "Movie", "Two\nlines", "", None), ("2", None, "B", "2", "3"), ("3", "Movie", "C", "1", "1")
    _deliver(spark, [first], columns, paths.raw, "z.csv")
    assert _bag(ingest_folder(spark, paths)) == Counter([first + ("z.csv",)])
    _deliver(spark, [second], columns, paths.raw, "a (1).csv")
    _deliver(spark, [second], columns[::-1], paths.raw, "b.csv")
    for name, header in (("c.csv", HEADER.upper()), ("d.csv", f"{HEADER},more")):
        with open(f"{paths.raw}/{name}", "w") as out:
            out.write(f"{header}\n2,,B,2,3\n")
    for _ in range(2):
        assert _bag(ingest_folder(spark, paths)) == Counter([first + ("z.csv",), second + ("a (1).csv",)])
    assert {r["file_name"] for r in refused_files(spark, paths).collect()} == {"b.csv", "c.csv", "d.csv"}
    _deliver(spark, [third], columns, paths.raw, "e.csv")
    os.utime(f"{paths.raw}/e.csv", (0, 0))
    assert ingest_folder(spark, paths).count() == 3


def test_repeated_batch_of_a_plain_folder_lands_once(spark):
    root = tempfile.mkdtemp(prefix="stratum-ingest-")
    paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
    columns = HEADER.split(",")
    row = ("1", "Movie", "A", "1", None)  # made up
    _deliver(spark, [row], columns, paths.raw, "a.csv")
    ingest_folder(spark, paths)
    _deliver(spark, [row], columns, paths.raw, "b.csv")
    os.rename(f"{paths.state}/files", f"{paths.state}/away")
    open(f"{paths.state}/files", "w").close()  # the rows are written, but the list can't be
    with pytest.raises(StreamingQueryException):
        ingest_folder(spark, paths)
    os.remove(f"{paths.state}/files")
    os.rename(f"{paths.state}/away", f"{paths.state}/files")
    assert _bag(ingest_folder(spark, paths)) == Counter([row + ("a.csv",), row + ("b.csv",)])


def test_released_files_move_to_bronze_once(spark):
    root = tempfile.mkdtemp(prefix="stratum-ingest-")
    paths = IngestPaths(f"{root}/raw", f"{root}/landed", f"{root}/_state/ingest")
    columns, reordered = HEADER.split(","), HEADER.split(",")[::-1]
    names = [("t1.csv", HEADER), ("t2.csv", ",".join(reordered)), ("t3.csv", HEADER.upper()), ("t4.csv", ",".join(reordered))]
    log = spark.createDataFrame([(i, "titles", n, datetime(2024, 1, i), h) for i, (n, h) in enumerate(names, 1)], LOG)
    rows = [(str(i), "Movie", "made up", "90", None) for i in range(4)]
    _deliver(spark, [rows[0]], columns, paths.raw, "t1.csv")
    _deliver(spark, [rows[1]], reordered, paths.raw, "t2.csv")
    ingest_catch_up(spark, paths, log, "titles")
    # a file with only a header has no rows in quarantine, but the landing log knows it
    assert {r["file_name"] for r in rejected_files(spark, paths, log).collect()} == {"t2.csv", "t3.csv", "t4.csv"}
    assert release_files(spark, paths, spark.createDataFrame([("t9.csv",)], "file_name string")) == 0
    assert release_files(spark, paths) == 1
    assert release_files(spark, paths) == 0
    assert quarantined_rows(spark, paths).count() == 0
    bronze = _bag(bronze_rows(spark, paths))
    assert bronze == Counter([rows[0] + (1,), rows[1] + (2,)])
    ingest_catch_up(spark, paths, log, "titles")
    assert _bag(bronze_rows(spark, paths)) == bronze


def test_named_table_stream_reads_old_files(spark):
    lake = _lake(spark, "old_files")
    lake.ensure_namespace(spark)
    location, name = lake.gold("plain"), lake.table("plain")
    spark.range(2).write.parquet(location)
    for part in os.listdir(location):
        if part.startswith("part"):
            os.utime(f"{location}/{part}", (0, 0))
            break
    spark.sql(f"CREATE TABLE {name} (id BIGINT) USING parquet LOCATION '{location}'")
    await_all([stream_path_sink(named_stream_source(spark, name), lake.layer("copy"), lake.state("copy"))])
    assert spark.read.parquet(lake.layer("copy")).count() == 2
