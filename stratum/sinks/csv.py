"""Headed CSV writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.csv import DIALECT


def csv_sink_quoted(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` as a folder of headed CSV part files: every field quoted, ``\\`` escape, no trimming.

    Every column is written as text. A quoted empty field and a NULL are written alike, so both read back
    as NULL. ``mode='overwrite'`` replaces the folder's earlier content.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    opts = dict(DIALECT, header=True, quoteAll=True, ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False)
    opts.update(options)
    text.write.mode(mode).options(**opts).csv(path)


def csv_sink_lines(lines: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write CSV lines, in one column named like their header, as they are to a folder of headed part files."""
    # a line holds no line end, so with these characters nothing in it is quoted or escaped again
    opts = dict(header=True, sep="\n", quote="\r", escape="\r", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    opts.update(options)
    lines.write.mode(mode).options(**opts).csv(path)


def csv_sink(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, **options
) -> None:
    """Headed CSV quoting only where needed: NULL is an empty field, '' a quoted empty field."""
    opts = dict(DIALECT, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    opts.update(options)
    writer = df.write.mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
