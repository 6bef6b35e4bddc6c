"""Files fetched by URI on the executors, then copied to bronze and promoted to silver."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from stratum.lake import Lake
from stratum.plans.lookups import manifest_copy, promote_datasets, require_landed
from stratum.sinks import csv_sink
from stratum.sources import split_csv, csv_text_scan, remote_csv_source, table_scan


def _publish(spark, base, name, rows, schema):
    """Write made-up rows as one headed CSV file ``base/name``."""
    out = tempfile.mkdtemp(prefix="stratum-pub-")
    csv_sink(spark.createDataFrame(rows, schema).coalesce(1), os.path.join(out, "o"))
    part = next(f for f in os.listdir(os.path.join(out, "o")) if f.endswith(".csv"))
    os.makedirs(base, exist_ok=True)
    os.rename(os.path.join(out, "o", part), os.path.join(base, name))


def _manifest(spark):
    return spark.createDataFrame(
        [("catalog_directors", "catalog_directors.csv"), ("catalog_cast", "catalog_cast.csv")],
        "folder_name string, file_name string",
    )


def _remote(spark):
    base = tempfile.mkdtemp(prefix="stratum-remote-")
    _publish(spark, base, "catalog_directors.csv", [("1", "Ann, Jr."), ("", " Bo"), (None, "Été")], "show_id string, director string")
    _publish(spark, base, "catalog_cast.csv", [("1", "X"), ("1", "X")], "show_id string, director string")
    return base


def test_remote_fetch_reads_every_file_as_text(spark):
    base = _remote(spark)
    staging = tempfile.mkdtemp(prefix="stratum-staging-")
    df = remote_csv_source(spark, _manifest(spark), f"file://{base}", staging)
    got = Counter((r.folder_name, r.show_id, r.director) for r in df.collect())
    assert got == Counter({
        ("catalog_directors", "1", "Ann, Jr."): 1, ("catalog_directors", None, " Bo"): 1,
        ("catalog_directors", None, "Été"): 1, ("catalog_cast", "1", "X"): 2,
    })
    assert not [f for f in os.listdir(staging) if f.endswith(".partial")]


def test_remote_files_with_other_headers_keep_their_columns(spark):
    base = tempfile.mkdtemp(prefix="stratum-remote-")
    _publish(spark, base, "catalog_directors.csv", [("1", "Ann")], "show_id string, director string")
    _publish(spark, base, "catalog_cast.csv", [("Bo", "2", "x")], "director string, show_id string, more string")
    df = remote_csv_source(spark, _manifest(spark), f"file://{base}", tempfile.mkdtemp(prefix="stratum-staging-"))
    assert {(r.show_id, r.director, r.more) for r in df.collect()} == {("1", "Ann", None), ("2", "Bo", "x")}


def test_large_lookups_are_copied_in_parts(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stratum-remote-")
    rows = [(str(i), f'line one of {i}\nline "two", end') for i in range(300)]  # made up
    for name in ("catalog_directors.csv", "catalog_cast.csv"):
        _publish(spark, base, name, rows, "show_id string, director string")
    monkeypatch.setattr(split_csv, "SPLIT_FROM", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    folders = manifest_copy(spark, _manifest(spark), f"file://{base}", Lake(root=tempfile.mkdtemp(prefix="stratum-lake-"), namespace="t_parts"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for folder in folders.values():
        assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) > 3
        assert Counter(tuple(r) for r in csv_text_scan(spark, folder, multiline=True).collect()) == Counter(rows)


def test_copy_refuses_without_a_landed_file_then_copies_and_promotes(spark):
    base = _remote(spark)
    lake = Lake(root=tempfile.mkdtemp(prefix="stratum-lake-"), namespace="t_copy")
    landing = lake.raw("titles_landing")
    with pytest.raises(FileNotFoundError):
        require_landed(spark, landing)
    with pytest.raises(FileNotFoundError):
        manifest_copy(spark, _manifest(spark), f"file://{base}", lake, landing_folder=landing)
    os.makedirs(landing)
    open(os.path.join(landing, "titles.csv"), "w").write("show_id\n1\n")
    for _ in range(2):
        folders = manifest_copy(spark, _manifest(spark), f"file://{base}", lake, landing_folder=landing)
    copied = csv_text_scan(spark, folders["catalog_directors"], multiline=True)
    assert Counter(tuple(r) for r in copied.collect()) == Counter({("1", "Ann, Jr."): 1, (None, " Bo"): 1, (None, "Été"): 1})
    pairs = [("catalog_directors", "catalog directors"), ("catalog_cast", "catalog cast")]
    promote_datasets(spark, pairs, lake)
    silver = promote_datasets(spark, pairs, lake)
    assert table_scan(spark, silver["catalog directors"]).count() == 6
    assert table_scan(spark, silver["catalog cast"]).count() == 4
    assert " " in silver["catalog cast"]
