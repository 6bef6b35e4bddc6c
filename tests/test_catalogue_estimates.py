"""Approximate queries against exact answers computed with DuckDB on the same tables."""

from __future__ import annotations

import math

import pytest

from stratum.plans import catalogue
from tests.support import data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_shows_per_country_within_five_percent(spark, folder):
    src = data_dir(folder)
    est = {r.country: r.est_shows for r in catalogue.approx_distinct_shows_per_country(spark, src).collect()}
    _, exact = duckdb_rows(
        "SELECT country, count(DISTINCT show_id) FROM countries WHERE show_id IS NOT NULL GROUP BY country", src
    )
    assert set(est) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(est[country] - n) <= 0.05 * n, (country, n, est[country])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_one_percent_of_rank(spark, folder):
    src = data_dir(folder)
    got = {r.type_flag: r for r in catalogue.approx_duration_quantiles(spark, src).collect()}
    minutes = catalogue._silver(spark, src).where("duration_minutes IS NOT NULL").select("type_flag", "duration_minutes")
    values = {}
    for r in minutes.collect():
        values.setdefault(r.type_flag, []).append(r.duration_minutes)
    assert set(got) == set(values)
    for flag, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[flag].n == n
        for f, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = vs[max(1, math.floor((f - 0.01) * n)) - 1]
            hi = vs[min(n, math.ceil((f + 0.01) * n)) - 1]
            assert lo <= got[flag][name] <= hi


def test_sketches_on_a_hot_group(spark):
    from pyspark.sql import functions as F

    from stratum.operators import approx_distinct_by, approx_quantiles_by

    # one group holds a third of the rows and most distinct values
    df = spark.range(90_000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string"))).alias("g"),
        (F.col("id") % 40_000).cast("string").alias("v"),
        (F.col("id") % 1_000).cast("int").alias("m"),
    )
    est = {r.g: r.est for r in approx_distinct_by(df, "g", "v", "est", salt_buckets=4).collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[g] - n) <= 0.05 * n for g, n in exact.items())
    q = approx_quantiles_by(df, "g", "m", [0.5], ["p50"], salt_buckets=4).where("g = 'hot'").first()
    assert q.n == 30_000 and 480 <= q.p50 <= 520
