"""CSV with line breaks in values: read in parts, equal to the read in one piece."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from stratum.sinks.csv import csv_sink_lines, csv_sink_quoted
from stratum.sources.csv import csv_text_scan
from stratum.sources.split_csv import csv_headers_and_records, csv_multiline_scan, csv_scan_to_quote, csv_split_scan
from tests.support import bag

# made up for the test: values with everything that can confuse a reader that begins in their middle
PIECES = ["word", " ", ",", "\n", "\r\n", '\\"', "\\\\", "é", "1", "\n\n", '\\",\\"', "\\\\\n"]


def written(records: int, seed: int, end: str = "\n", last: bool = True) -> tuple[str, int]:
    rng = random.Random(seed)

    def field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "plain", " padded ", "12"])
        return '"' + "".join(rng.choices(PIECES, k=rng.choice((0, 1, 5, 30)))) + '"'

    lines = ["id,text,more"] + [f"{i},{field()},{field()}" for i in range(records)]
    folder = tempfile.mkdtemp(prefix="stratum-csv-")
    with open(os.path.join(folder, "file.csv"), "w", newline="") as out:
        out.write(end.join(lines) + (end if last else ""))
    return folder, records


def plain_breaks(row):
    """The read in one piece turns CRLF inside values into LF if lines end so; the read in parts leaves values as they are."""
    return [v and v.replace("\r\n", "\n") for v in row]


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("seed,end,last", [(1, "\n", True), (2, "\r\n", True), (3, "\n", False)])
@pytest.mark.parametrize("keep", [True, False])
def test_parts_equal_the_whole(spark, small_parts, seed, end, last, keep):
    folder, records = written(400, seed, end, last)
    expected = csv_text_scan(spark, folder, multiline=True, keep_empty_strings=keep).collect()
    found = csv_split_scan(spark, folder, keep_empty_strings=keep)
    rows = found.collect()
    assert len(expected) == len(rows) == records
    assert bag(map(plain_breaks, (r[1:] for r in rows))) == bag(map(plain_breaks, expected))
    assert all(r["record_number"] == int(r["id"]) + 1 for r in rows)


def test_many_tasks_read_one_file(spark, small_parts):
    folder, _ = written(400, 4)
    assert spark.read.text(folder).rdd.getNumPartitions() > 10


def test_values_longer_than_a_part_and_header_only(spark, small_parts):
    folder = tempfile.mkdtemp(prefix="stratum-csv-")
    long = "line\n" * 1000
    with open(os.path.join(folder, "file.csv"), "w") as out:
        out.write(f'id,text\n1,"{long}"\n\n2,b\n')
    assert [tuple(r) for r in csv_split_scan(spark, folder).orderBy("record_number").collect()] == [(1, "1", long), (2, "2", "b")]
    empty, _ = written(0, 5)
    assert csv_split_scan(spark, empty).count() == 0


def test_headers_come_without_the_other_records(spark, small_parts):
    folder, records = written(300, 6)
    broken = '"id\nof the row",' + '"' + "long name\n" * 200 + '"'  # a header that goes on in the next part
    with open(os.path.join(folder, "other.csv"), "w") as out:
        out.write(f"\n{broken}\n1,b\n")
    headers, found = csv_headers_and_records(spark, folder)
    names = {r["file"].rsplit("/", 1)[1]: (r["record_number"], r["record"]) for r in headers.collect()}
    assert names == {"file.csv": (0, "id,text,more"), "other.csv": (0, broken)}
    assert headers.count() == 2 and found.count() == records + 3


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_without_breaks_in_values_are_split_at_lines(spark, small_parts, monkeypatch, end):
    monkeypatch.setattr("stratum.sources.split_csv.SPLIT_FROM", 0)
    folder = tempfile.mkdtemp(prefix="stratum-csv-")
    path = os.path.join(folder, "file.csv")
    with open(path, "w", newline="") as out:
        out.write(end.join(["id,text", *(f'{i},"a \\"b\\", {i} "' for i in range(300)), "", "7,", '8,""', ""]))
    found = csv_multiline_scan(spark, path, keep_empty_strings=True)
    assert found.rdd.getNumPartitions() > 5
    assert bag(found.collect()) == bag(csv_text_scan(spark, path, multiline=True, keep_empty_strings=True).collect())
    with open(path, "a", newline="") as out:
        out.write(f'9,"two\nlines"{end}   {end}')
    again = csv_multiline_scan(spark, path, keep_empty_strings=True)
    assert bag(again.collect()) == bag(csv_text_scan(spark, path, multiline=True, keep_empty_strings=True).collect())


def test_large_files_without_breaks_in_values_are_quoted_line_by_line(spark, small_parts, monkeypatch):
    monkeypatch.setattr("stratum.sources.split_csv.SPLIT_FROM", 0)
    folder = tempfile.mkdtemp(prefix="stratum-csv-")
    path = os.path.join(folder, "file.csv")
    odd = ['7,', '8,""', ',', '9', '10,a,b', ' 11, b ', '12,"a \\"b\\", c"', '13,a\\b', '14,"a,b"', '15,\x00\x01\té', '#16,x', '"17",x', '18,a"b"c']  # made up
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write("\n".join(["id,text", *(f"{i},text of {i}" for i in range(100, 400)), "", *odd, ""]))

    def lines_of(name):
        files = [f"{folder}/{name}/{f}" for f in os.listdir(f"{folder}/{name}") if f.endswith(".csv")]
        texts = [open(f, encoding="utf-8", newline="").read() for f in files]
        assert all(text.startswith('"id","text"\n') and text.endswith("\n") for text in texts)
        return sorted(line for text in texts for line in text.split("\n")[1:-1])

    lines, are_lines = csv_scan_to_quote(spark, path)
    assert are_lines and lines.columns == ['"id","text"']
    csv_sink_lines(lines, f"{folder}/lines", maxRecordsPerFile=50)
    csv_sink_quoted(csv_text_scan(spark, path, multiline=True, keep_empty_strings=True), f"{folder}/fields")
    assert lines_of("lines") == lines_of("fields") and len(lines_of("lines")) == 300 + len(odd)
