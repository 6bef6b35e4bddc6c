"""Streaming sinks: path tables and named tables, resumable from a checkpoint."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratum.sources.tables import DEFAULT_FORMAT

CATCH_UP = {"availableNow": True}


def stream_path_sink(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = DEFAULT_FORMAT,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append micro-batches to a path table. The file-sink log makes each batch land exactly once."""
    writer = sdf.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or CATCH_UP)).start(path)


def ensure_table(
    spark: SparkSession, name: str, schema_ddl: str, location: str, fmt: str = DEFAULT_FORMAT
) -> None:
    """Register an external table at ``location`` unless ``name`` already exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt} LOCATION '{location}'")


def replace_table_location(
    spark: SparkSession, name: str, schema_ddl: str, location: str, fmt: str = DEFAULT_FORMAT
) -> None:
    """Point ``name`` at a new, empty location. External tables: no data file is deleted."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ensure_table(spark, name, schema_ddl, location, fmt)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def stream_table_sink(
    sdf: DataFrame,
    name: str,
    checkpoint: str,
    location: str,
    trigger: dict | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Materialize a stream as the named table ``name`` (``namespace.table``), creating it if missing."""
    ensure_table(sdf.sparkSession, name, schema_ddl(sdf), location, fmt)
    return (
        sdf.writeStream.format(fmt).option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or CATCH_UP))
        .toTable(name)
    )


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None) -> dict[str, dict[int, dict]]:
    """Wait for catch-up queries to finish and return what each observed: run id -> batch id -> metrics.

    A query keeps only its latest progress reports, so they are gathered while it runs; a report that was
    missed raises an error. With ``timeout_s``, queries still running after it are stopped and raise.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    observed: dict[str, dict[int, dict]] = {str(q.runId): {} for q in queries}
    try:
        while True:
            running = [q for q in queries if q.isActive]
            for q in queries:
                for progress in q.recentProgress:
                    if progress.observedMetrics or progress.batchId not in observed[str(q.runId)]:
                        observed[str(q.runId)][progress.batchId] = dict(progress.observedMetrics or {})
            if not running:
                break
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"stream {running[0].name or running[0].id} did not finish within {timeout_s}s")
            running[0].awaitTermination(0.5)
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
            batches = observed[str(q.runId)]
            if batches and len(batches) != max(batches) - min(batches) + 1:
                raise RuntimeError(f"progress reports of stream {q.name or q.id} are missing")
        return observed
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
