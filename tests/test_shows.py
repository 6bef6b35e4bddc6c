"""Analyses of whole shows equal their independent DuckDB statements, on sf0.01 and on tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.plans import shows
from stratum.plans.expected import expected_sql
from tests.support import assert_same_bag, data_dir, duckdb_rows, spark_rows

CASES = {
    "titles_latest_version": "latest_versions",
    "titles_version_history": "version_history",
    "catalogue_growth_by_month": "growth_by_month",
    "show_catalogue": "shows_with_lookups",
    "gold_lookup_orphans": "lookup_ids_without_title",
    "people_catalogue": "people_with_shows",
}


def _hashable(result):
    columns, rows = result
    return columns, [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", sorted(CASES))
def test_query_matches_sql(spark, query, folder):
    src = data_dir(folder)
    actual = spark_rows(getattr(shows, query)(spark, src))
    assert_same_bag(_hashable(actual), _hashable(duckdb_rows(expected_sql(CASES[query]), src)))


def test_month_added(spark):
    texts = {
        " July 4, 2021": dt.date(2021, 7, 1), "FEBRUARY 29, 2020 ": dt.date(2020, 2, 1), "2019-12-31": dt.date(2019, 12, 1),
        "February 30, 2020": None, "Jul 4, 2021": None, "2019-13-01": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["m"] for r in df.select("t", shows.month_added(F.col("t")).alias("m")).collect()} == texts
