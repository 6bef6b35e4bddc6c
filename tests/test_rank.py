"""The parallel dense rank equals the plain single-partition window on every input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.operators import dense_rank_global, ranked_counts


def _plain(df, col, descending):
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return df.withColumn("r", F.dense_rank().over(Window.orderBy(order)))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("buckets", [1, 3, 16, 64])
@pytest.mark.parametrize("key_type", ["int", "bigint", "double"])
def test_rank_matches_window(spark, descending, buckets, key_type):
    rng = random.Random(buckets * 7 + len(key_type))
    rows = []
    for i in range(3000):
        k = None if rng.random() < 0.05 else rng.choice([rng.randint(-50, 50), 0, 0, 0, rng.randint(0, 10**6)])
        rows.append((i, float(k) / 4 if key_type == "double" and k is not None else k))
    df = spark.createDataFrame(rows, f"id int, k {key_type}")
    got = dense_rank_global(df, "k", "r", descending=descending, buckets=buckets,
                            broadcast_ranks=None if buckets != 3 else False)
    assert got.columns == ["id", "k", "r"]
    assert _bag(got) == _bag(_plain(df, "k", descending))


def test_rank_all_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, k int")
    assert [r["r"] for r in dense_rank_global(df, "k", "r").collect()] == [1, 1]
    empty = spark.createDataFrame([], "id int, k int")
    assert dense_rank_global(empty, "k", "r").count() == 0


def test_rank_with_forced_broadcast(spark):
    df = spark.createDataFrame([(i, i % 97) for i in range(2000)], "id int, k int")
    got = dense_rank_global(df, "k", "r", buckets=8, broadcast_ranks=True)
    assert _bag(got) == _bag(_plain(df, "k", True))


def test_rank_plan_has_no_global_window(spark):
    df = spark.createDataFrame([(i, i % 13) for i in range(500)], "id int, k int")
    plan = dense_rank_global(df, "k", "r", buckets=8)._jdf.queryExecution().executedPlan().toString()
    ranking = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert ranking and all("windowspecdefinition(__rank_bucket" in line for line in ranking)


def test_rank_does_not_depend_on_shuffle_partitions(spark):
    df = spark.createDataFrame([(i, i % 700) for i in range(3000)], "id int, k int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "10000")
    try:
        plan = dense_rank_global(df, "k", "r")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(plan) < 20_000


def test_ranked_counts_over_many_groups(spark):
    rows = [(f"name {i % 1500}",) for i in range(6000)] + [(None,)] * 3 + [("hot",)] * 2000
    df = spark.createDataFrame(rows, "name string")
    got = ranked_counts(df, "name", "n", "rank")
    plain = df.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    plain = plain.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("n"))))
    assert _bag(got) == _bag(plain)


def test_rank_of_text_keys_uses_one_bucket(spark):
    df = spark.createDataFrame([(i, f"k{i % 5}") for i in range(50)] + [(99, None)], "id int, k string")
    assert _bag(dense_rank_global(df, "k", "r")) == _bag(_plain(df, "k", True))


def test_rank_is_lazy(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, k int")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    dense_rank_global(df, "k", "r", broadcast_ranks=False)
    dense_rank_global(df, "k", "r", broadcast_ranks=True)
    assert len(tracker.getJobIdsForGroup()) == before


def test_rank_broadcast_decision(spark):
    df = spark.createDataFrame([(i, i % 50) for i in range(1000)], "id int, k int")
    small = dense_rank_global(df, "k", "r")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small and "LeftOuter" in small
    assert _bag(dense_rank_global(df, "k", "r", broadcast_limit=10)) == _bag(_plain(df, "k", True))


def test_silver_plan_sends_no_rows_through_one_task(spark):
    from stratum.plans.silver import build_silver_titles
    from tests.support import data_dir

    silver = build_silver_titles(spark.read.parquet(f"{data_dir('sf0.01')}/titles.parquet"))
    silver.write.format("noop").mode("overwrite").save()
    lines = silver._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "expected the small boundary and offset steps"
    # every single-partition exchange gathers partial aggregates (boundaries, bucket sizes), never rows
    for i in singles:
        assert "Aggregate" in lines[i + 1], lines[i : i + 3]
    assert not any("PythonUDF" in line or "BatchEvalPython" in line for line in lines)
