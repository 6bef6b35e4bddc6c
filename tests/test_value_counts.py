"""Duration ranks from kept counts equal those of a full rebuild, also after a release from quarantine."""

from __future__ import annotations

from stratum.plans.silver import build_silver_titles
from stratum.streaming.ingest import ACCEPTED, LANDING_STATUS, REJECTED, IngestPaths, bronze_rows
from stratum.streaming.value_counts import duration_ranks, update_duration_counts
from tests.support import bag

SCHEMA = f"type string, title string, duration_minutes string, duration_seasons string, file_name string, header string, {LANDING_STATUS} string"


def test_ranks_equal_a_full_rebuild(spark, scratch):
    paths = IngestPaths(f"{scratch}/counts/raw", f"{scratch}/counts/landed", f"{scratch}/counts/state")

    def land(status, file_name, *minutes):
        rows = [("Movie", "made up", m, None, file_name, "h", status) for m in minutes]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").partitionBy(LANDING_STATUS).parquet(paths.landed)

    def check():
        update_duration_counts(spark, paths)
        silver = build_silver_titles(bronze_rows(spark, paths)).groupBy("duration_minutes", "duration_ranking").count()
        expected = silver.select("duration_minutes", "count", "duration_ranking").collect()
        assert bag(duration_ranks(spark, paths).collect()) == bag(expected)

    land(ACCEPTED, "a.csv", "90", " 90 ", None, "n/a")
    land(REJECTED, "b.csv", "100", "90")
    check()
    check()  # nothing new
    land(ACCEPTED, "c.csv", "120", "90.7", "")
    check()
    spark.createDataFrame([("b.csv",)], "file_name string").write.parquet(paths.released)
    check()
