"""Incremental landing of delivered CSV files into a bronze table.

Every delivered file has an entry in a landing log (file name, file id, header line as delivered, arrival
time). The first file of the dataset to arrive fixes the stored schema: its header, every column text. The
schema is stored beside the checkpoint and reused after a restart.

Files whose header differs from the stored one are not landed in bronze: binding their columns by
position would swap values. Their rows are set aside in quarantine instead, each value taken from the
column its own header names, together with the header and file name, so they can be inspected and, once
reviewed, released into bronze.

One streaming query parses every file once and appends to a landing table partitioned by
``landing_status``: the ``accepted`` partition is bronze, the ``rejected`` partition is quarantine. The
file-sink log makes every file land exactly once across restarts; readers go through that log and prune
to their partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratum.sources.csv import csv_stream_source, header_columns, stored_schema, text_schema
from stratum.sources.tables import DEFAULT_FORMAT, table_exists, table_scan
from stratum.streaming.sinks import CATCH_UP, await_all, stream_path_sink

_FILE = "__landed_file"
LANDING_STATUS = "landing_status"
ACCEPTED = "accepted"
REJECTED = "rejected"
_AUDIT = ["header", "file_name", LANDING_STATUS]


@dataclass(frozen=True)
class IngestPaths:
    raw: str          # landing folder the delivered files appear in
    landed: str       # landing table: bronze (accepted) and quarantine (rejected) partitions
    state: str        # stored schema and checkpoint
    fmt: str = DEFAULT_FORMAT  # file format of the landing table

    @property
    def released(self) -> str:
        """List of files released from quarantine."""
        return f"{self.state}/released"


def first_header(landing_log: DataFrame, dataset: str) -> str:
    """Header of the dataset's earliest-landed file (ties: smallest file id). One value to the driver."""
    row = (
        landing_log.where(F.col("dataset") == dataset)
        .agg(F.min_by("header", F.struct("landed_at", "file_id")).alias("header"))
        .first()
    )
    if row is None or row["header"] is None:
        raise FileNotFoundError(f"no {dataset} file has landed yet")
    return row["header"]


def _by_own_header(positional: list[str], header: Column, column: str) -> Column:
    """Value of ``column`` in a row parsed by position, looked up through the file's own header.

    Rows of files under the stored header (almost all of them) keep their positional value as it is.
    """
    stored = ",".join(positional)
    slot = F.array_position(F.split(header, ","), F.lit(column)).cast("int")
    by_name = F.when(slot > 0, F.get(F.array(*[F.col(c) for c in positional]), slot - 1))
    return F.when(header == F.lit(stored), F.col(column)).otherwise(by_name)


def landed_rows(
    spark: SparkSession,
    raw: str,
    schema: StructType,
    landing_log: DataFrame,
    dataset: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of delivered rows with ``file_id`` and ``header`` from the landing log.

    Values are re-bound by the file's own header, so a reordered header never swaps columns. A file
    without a landing-log entry gets NULL ``file_id`` and ``header`` and counts as rejected.
    """
    positional = schema.fieldNames()
    rows = csv_stream_source(
        spark, raw, schema, multiline=multiline, keep_empty_strings=True,
        max_files_per_trigger=max_files_per_trigger,
    ).withColumn(_FILE, F.col("_metadata.file_name"))
    log = landing_log.where(F.col("dataset") == dataset).select(
        F.col("file_name").alias(_FILE), "file_id", "header"
    )
    # stream-static join; the log is re-read by every micro-batch, so files logged later are found
    joined = rows.join(log, _FILE, "left")
    return joined.select(
        *[_by_own_header(positional, F.col("header"), c).alias(c) for c in positional],
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("header"),
        F.col(_FILE).alias("file_name"),
    )


def start_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    landing_log: DataFrame,
    dataset: str,
    trigger: dict | None = None,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the landing stream; the caller stops or awaits the returned query."""
    schema = stored_schema(
        spark, paths.state, lambda: text_schema(header_columns(first_header(landing_log, dataset)))
    )
    stored = ",".join(schema.fieldNames())
    accepted = F.coalesce(F.col("header") == F.lit(stored), F.lit(False))
    rows = landed_rows(spark, paths.raw, schema, landing_log, dataset, multiline, max_files_per_trigger)
    status = F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias(LANDING_STATUS)
    return stream_path_sink(
        rows.select("*", status), paths.landed, f"{paths.state}/landing", trigger, paths.fmt, partition_by=[LANDING_STATUS]
    )


def _landed(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """All landed rows; those of released files count as accepted."""
    rows = table_scan(spark, paths.landed, paths.fmt)
    if not table_exists(spark, paths.released):
        return rows
    # one row for each reviewed file
    released = spark.read.parquet(paths.released).select("file_name", F.lit(ACCEPTED).alias("_now")).distinct()
    return rows.join(released, "file_name", "left").withColumn(LANDING_STATUS, F.coalesce("_now", LANDING_STATUS)).select(rows.columns)


def bronze_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The bronze table: rows of accepted and released files, stored-schema columns and ``file_id``."""
    df = _landed(spark, paths).where(F.col(LANDING_STATUS) == ACCEPTED)
    return df.select(*[c for c in df.columns if c not in _AUDIT])


def quarantined_rows(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows of files whose header differs from the stored one, with that header and the file name."""
    return _landed(spark, paths).where(F.col(LANDING_STATUS) == REJECTED).drop(LANDING_STATUS)


def rejected_files(spark: SparkSession, paths: IngestPaths, landing_log: DataFrame | None = None, dataset: str = "titles") -> DataFrame:
    """One row per set-aside file: file id, name and the header it was delivered under.

    A file that holds only a header leaves no row in quarantine. With ``landing_log`` such files of
    ``dataset`` are listed too.
    """
    found = quarantined_rows(spark, paths).select("file_id", "file_name", "header")
    if landing_log is not None:
        stored = ",".join(stored_schema(
            spark, paths.state, lambda: text_schema(header_columns(first_header(landing_log, dataset)))
        ).fieldNames())
        listed = landing_log.where((F.col("dataset") == dataset) & (F.col("header") != stored))
        if table_exists(spark, paths.released):
            listed = listed.join(spark.read.parquet(paths.released), "file_name", "left_anti")
        found = found.union(listed.select("file_id", "file_name", "header"))
    return found.distinct()


def release_files(spark: SparkSession, paths: IngestPaths, reviewed: DataFrame | None = None) -> int:
    """Move the rows of quarantined files to bronze; returns the number of files.

    ``reviewed`` names the files (``file_name``); by default all are released. Quarantined values already stand
    under the names of their file's own header, so nothing is rewritten: one append to the list of released
    files moves all their rows at once. A run that stops before it has moved none, and a repeated run finds
    nothing left. Files that the landing log doesn't know have no header to go by and stay.
    """
    files = quarantined_rows(spark, paths).where("header is not null").select("file_name").distinct()
    if reviewed is not None:
        files = files.join(reviewed.select("file_name"), "file_name", "left_semi")
    files = files.withColumn("released_at", F.current_timestamp()).persist()
    try:
        if count := files.count():
            files.coalesce(1).write.mode("append").parquet(paths.released)
        return count
    finally:
        files.unpersist()


def ingest_catch_up(
    spark: SparkSession,
    paths: IngestPaths,
    landing_log: DataFrame,
    dataset: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> None:
    """Land every file delivered since the last run, then stop."""
    await_all(
        [start_ingest(spark, paths, landing_log, dataset, CATCH_UP, multiline, max_files_per_trigger)],
        timeout_s,
    )


def ingest_continuous(
    spark: SparkSession,
    paths: IngestPaths,
    landing_log: DataFrame,
    dataset: str,
    every: str = "10 seconds",
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep landing new files at a fixed interval until the query is stopped."""
    return start_ingest(
        spark, paths, landing_log, dataset, {"processingTime": every}, multiline, max_files_per_trigger
    )
