"""Audits of delivered files equal their independent DuckDB statements, and fingerprints see every difference."""

from __future__ import annotations

import pytest

from stratum.plans import audits
from stratum.plans.expected import expected_sql
from tests.support import assert_same_bag, data_dir, duckdb_rows, spark_rows

CASES = {"resent_files": "files_sent_again", "delivery_reconciliation": "rows_accounted_for"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(CASES))
def test_query_matches_sql(spark, query, folder):
    src = data_dir(folder)
    actual = spark_rows(getattr(audits, query)(spark, src))
    assert actual[1] or folder == "odd"  # no file of the odd tables repeats another
    assert_same_bag(actual, duckdb_rows(expected_sql(CASES[query]), src))


def test_contents_ignore_order_and_repeats_only(spark):
    files = {
        1: [("a", None), ("b", "")], 2: [("b", ""), ("a", None), ("a", None)], 3: [(None, "a"), ("b", "")],
        4: [("a", ""), ("b", "")], 5: [("a", None)], 6: [("ab", None), ("", "")],
    }
    rows = spark.createDataFrame([(i, *r) for i, rows in files.items() for r in rows], "file_id long, x string, y string")
    found = {r["file_id"]: tuple(r)[2:] for r in audits.file_contents(rows).collect()}
    assert found[1] == found[2]
    assert len(set(found.values())) == 5
