"""Path tables and named tables, read as a batch or as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"
#: ``maxFileAge`` of file streams: files that keep an old modification time when they are moved are read too
ANY_AGE = "36500d"


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The current contents of a path table as a batch DataFrame."""
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def table_stream_source(
    spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows a path table holds now, then the files appended to it later, however old their time stamps.

    The schema is taken from the table as it is now. A file that is rewritten counts as new, so after an
    overwrite of the source the consumer must start again with an empty target and a fresh checkpoint.
    """
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def named_stream_source(spark: SparkSession, name: str) -> DataFrame:
    """Stream from a published table or a streaming view by its name, however old a table's files are."""
    return spark.readStream.option("maxFileAge", ANY_AGE).table(name)
