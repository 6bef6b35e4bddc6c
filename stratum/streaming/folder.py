"""Incremental landing of a plain folder of CSV files, for suppliers that send no landing log.

The first file's header becomes the stored schema. Every later file is judged by its own header, so one that
differs is recorded and left out while the others land.

The stream carries only file names. Each micro-batch writes its rows to a folder of its own and then adds its
files to a list; that one append makes the batch count. A batch that is repeated after a failure writes again,
or does nothing if it is on the list. So every file lands once, and readers see whole batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.sources.csv import csv_text_scan, stored_schema, text_schema
from stratum.sources.split_csv import csv_headers_and_records, parsed
from stratum.sources.tables import ANY_AGE, table_exists
from stratum.streaming.ingest import IngestPaths
from stratum.streaming.sinks import CATCH_UP, await_all

_LISTED_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def first_file_schema(spark: SparkSession, folder: str, first_file: str | None = None) -> StructType:
    """Text columns named by the header of ``first_file``, by default the folder's oldest file (ties: smallest path)."""
    files = spark.read.format("binaryFile").load(folder)
    if first_file is not None:
        files = files.where(F.endswith("path", F.lit(f"/{first_file}")))
    path = files.agg(F.min_by("path", F.struct("modificationTime", "path"))).first()[0]
    if path is None:
        raise FileNotFoundError(f"no file has landed in {folder} yet")
    return text_schema(csv_text_scan(spark, path, multiline=True).columns)


def _files(paths: IngestPaths) -> str:
    return f"{paths.state}/files"


def ingest_folder(
    spark: SparkSession,
    paths: IngestPaths,
    first_file: str | None = None,
    keep_empty_strings: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> DataFrame:
    """Land what is new in a folder without a landing log; returns all landed rows with their ``file_name``.

    A file lands if its column names equal those of the stored schema exactly, order and letter case included;
    quotes around names don't matter. ``refused_files`` lists the others. The modification time decides
    which file came first unless ``first_file`` names it. Values may hold line breaks, and large files are
    parsed by many tasks. Without ``keep_empty_strings`` quoted empty fields are NULL like unquoted ones.
    """
    schema = stored_schema(spark, paths.state, lambda: first_file_schema(spark, paths.raw, first_file))
    names = ",".join(schema.fieldNames())

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if table_exists(session, _files(paths)) and session.read.parquet(_files(paths)).where(F.col("batch") == batch_id).limit(1).count():
            return
        new = [r["path"] for r in batch.select("path").collect()]  # file names only
        if not new:
            return
        headers, records = csv_headers_and_records(session, new)
        encoded = F.replace(F.regexp_extract("file", "[^/]*$", 0), F.lit("+"), F.lit("%2B"))
        header = F.regexp_replace("record", '["\r]', "")
        found = headers.select("file", F.url_decode(encoded).alias("file_name"), header.alias("header")).withColumn("accepted", F.col("header") == F.lit(names))
        files = session.createDataFrame(found.collect(), found.schema)  # one row for each file
        attempt = f"{paths.landed}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        accepted = F.broadcast(files.where("accepted").select("file", "file_name"))
        rows = records.where("record_number > 0").join(accepted, "file").drop("file")
        parsed(rows, schema, keep_empty_strings).select("fields.*", "file_name").write.format(paths.fmt).save(attempt)
        files.drop("file").select("*", F.lit(batch_id).alias("batch"), F.lit(attempt).alias("rows")).coalesce(1).write.mode("append").parquet(_files(paths))

    source = spark.readStream.format("binaryFile").schema(_LISTED_FILE).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = source.load(paths.raw).select("path").writeStream.foreachBatch(land)
    await_all([stream.option("checkpointLocation", f"{paths.state}/landing").trigger(**CATCH_UP).start()], timeout_s)
    return folder_rows(spark, paths, schema)


def folder_rows(spark: SparkSession, paths: IngestPaths, schema: StructType) -> DataFrame:
    """Rows of all batches on the list."""
    columns = StructType(schema.fields).add("file_name", "string")
    if not table_exists(spark, _files(paths)):
        return spark.createDataFrame([], columns)
    batches = [r["rows"] for r in spark.read.parquet(_files(paths)).select("rows").distinct().collect()]
    return spark.read.schema(columns).format(paths.fmt).load(batches)


def refused_files(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """``file_name, header`` of the files that did not land."""
    return spark.read.parquet(_files(paths)).where("not accepted").select("file_name", "header")
