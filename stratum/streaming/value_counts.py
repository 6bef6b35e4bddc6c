"""Counts per duration kept up to date as titles land, and duration ranks derived from them.

A dense rank needs only the different values. So a stream over the landing table adds each new row to a small
table of counts, and ranks are worked out from that table: no title is read twice.

Each micro-batch writes the merged counts to a folder of its own and then adds that folder to a list. The append
makes the batch count; a batch repeated after a failure finds itself on the list, or counts again from the version
before it. Earlier versions, one small folder for each batch, stay on disk for the lake's owner to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.rank import dense_rank_global
from stratum.operators.transform import cast_int_lenient, fill_nulls
from stratum.plans.silver import DURATION_DEFAULTS
from stratum.sources.tables import table_exists, table_stream_source
from stratum.streaming.ingest import LANDING_STATUS, REJECTED, IngestPaths
from stratum.streaming.sinks import CATCH_UP, await_all

MINUTES = "duration_minutes"
_KEYS = [MINUTES, "held_file"]


def _versions(paths: IngestPaths) -> str:
    return f"{paths.state}/duration_counts/versions"


def _newest(spark: SparkSession, paths: IngestPaths) -> tuple[int, str] | None:
    """Batch and folder of the newest counts."""
    if not table_exists(spark, _versions(paths)):
        return None
    return spark.read.parquet(_versions(paths)).agg(F.max(F.struct("batch", "folder"))).first()[0]


def update_duration_counts(
    spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = None, timeout_s: float | None = None
) -> None:
    """Count the titles landed since the last run.

    Minutes are filled and cast as in silver titles. Rows in quarantine are counted apart, per file, so that they
    join in once ``release_files`` has let their file into bronze.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = _newest(session, paths)
        if newest is not None and newest[0] >= batch_id:
            return
        minutes = cast_int_lenient(fill_nulls(batch, {MINUTES: DURATION_DEFAULTS[MINUTES]}), [MINUTES])
        held = F.when(F.col(LANDING_STATUS) == REJECTED, F.col("file_name"))
        counts = minutes.withColumn("held_file", held).groupBy(_KEYS).agg(F.count("*").alias("titles"))
        if newest is not None:
            counts = counts.union(session.read.parquet(newest[1])).groupBy(_KEYS).agg(F.sum("titles").alias("titles"))
        folder = f"{paths.state}/duration_counts/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        counts.write.parquet(folder)
        session.range(1).select(F.lit(batch_id).alias("batch"), F.lit(folder).alias("folder")).write.mode("append").parquet(_versions(paths))

    landed = table_stream_source(spark, paths.landed, paths.fmt, max_files_per_trigger=max_files_per_trigger)
    stream = landed.writeStream.foreachBatch(add).option("checkpointLocation", f"{paths.state}/duration_counts/stream")
    await_all([stream.trigger(**CATCH_UP).start()], timeout_s)


def duration_ranks(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """``duration_minutes, titles, duration_ranking``: the rank that silver titles gives each duration, NULL last."""
    newest = _newest(spark, paths)
    if newest is None:
        raise FileNotFoundError("no titles have been counted yet")
    counts = spark.read.parquet(newest[1])
    in_bronze = F.col("held_file").isNull()
    if table_exists(spark, paths.released):
        released = spark.read.parquet(paths.released).select(F.col("file_name").alias("held_file"), F.lit(True).alias("released")).distinct()
        counts = counts.join(released, "held_file", "left")
        in_bronze = in_bronze | F.col("released")
    return dense_rank_global(counts.where(in_bronze).groupBy(MINUTES).agg(F.sum("titles").alias("titles")), MINUTES, "duration_ranking")
