"""Headed CSV: batch reads with inference, streaming reads with a schema that is stored and reused.

Dialect defaults are Spark's own: ``,`` delimiter, ``"`` quote, ``\\`` escape. Values are never trimmed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stratum.sources.tables import ANY_AGE

# Read-side null marker that no delivered field holds. With it an unquoted empty field reads as NULL and a
# quoted empty field ("") as '', so NULL and '' survive a round trip through an unquoted-CSV writer.
EMPTY_IS_NOT_NULL = "\u0000"

DIALECT = {"sep": ",", "quote": '"', "escape": "\\"}


def _reader_options(multiline: bool, keep_empty_strings: bool, extra: dict) -> dict:
    opts = dict(DIALECT, header=True, multiLine=multiline, ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False)
    if keep_empty_strings:
        opts["nullValue"] = EMPTY_IS_NOT_NULL
    opts.update(extra)
    return opts


def text_schema(columns: list[str]) -> StructType:
    """All-string schema, nullable, in the given column order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def header_columns(header: str, sep: str = ",") -> list[str]:
    """Column names of a header line, exactly as written (no trimming)."""
    return header.split(sep)


def csv_scan_infer(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Read every CSV file of a folder by its header and infer column types.

    Inference costs an extra pass over the data; pass ``schema`` to skip it.
    """
    reader = spark.read.options(**_reader_options(multiline, False, options))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_text_scan(
    spark: SparkSession,
    path: str | list[str],
    multiline: bool = False,
    keep_empty_strings: bool = False,
    **options,
) -> DataFrame:
    """Read headed CSV by header with every column as text (no inference pass)."""
    return spark.read.options(**_reader_options(multiline, keep_empty_strings, options)).csv(path)


def csv_stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    keep_empty_strings: bool = False,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Stream the CSV files of a folder that no earlier micro-batch has read.

    Columns bind by position to ``schema``; the header line of every file is skipped. The file-source log in
    the checkpoint remembers which files were read, so a restart reads only new ones, whatever their age.
    """
    reader = spark.readStream.schema(schema).options(**_reader_options(multiline, keep_empty_strings, options))
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def stored_schema(spark: SparkSession, state_dir: str, derive: Callable[[], StructType]) -> StructType:
    """The schema kept beside a stream's checkpoint; ``derive`` gives it on the first run only.

    It is stored as ``StructType`` JSON in a one-line text table, written through Spark so any
    Hadoop-compatible file system works. Later runs reuse it unchanged, even if newer files differ.
    """
    location = f"{state_dir}/schema"
    try:
        lines = spark.read.text(location).collect()
    except AnalysisException:
        lines = []
    if lines:
        return StructType.fromJson(json.loads(lines[0]["value"]))
    schema = derive()
    try:
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(location)
    except AnalysisException as exc:
        # a folder without a readable schema: an earlier first run stopped half way. It is left as it is.
        raise RuntimeError(f"{location} exists but holds no stored schema; inspect it before restarting") from exc
    return schema
