"""Lookups: copy listed CSV files into bronze folders, then append each bronze folder to its silver table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stratum.lake import Lake
from stratum.concurrent import run_all
from stratum.sinks.csv import csv_sink_lines, csv_sink_quoted
from stratum.sinks.tables import table_append
from stratum.sinks.widening import append_widening, widened_table
from stratum.sources.csv import csv_scan_infer, csv_text_scan
from stratum.sources.remote import fetch_to_staging
from stratum.sources.split_csv import csv_scan_to_quote


def require_landed(spark: SparkSession, folder: str) -> None:
    """Fail at once unless at least one file has landed in ``folder`` (file contents are not read)."""
    try:
        found = spark.read.format("binaryFile").load(folder).select("path").limit(1).count()
    except AnalysisException:
        found = 0
    if not found:
        raise FileNotFoundError(f"no file has landed in {folder}")


def manifest_copy(
    spark: SparkSession,
    manifest: DataFrame,
    base_uri: str,
    lake: Lake,
    landing_folder: str | None = None,
    folder_col: str = "folder_name",
    file_col: str = "file_name",
    multiline: bool = True,
    records_per_file: int = 500_000,
) -> dict[str, str]:
    """Copy each listed CSV file to its own bronze folder as fully quoted CSV, every column as text.

    Files are fetched on the executors into shared staging (retry-safe), then each is rewritten into
    ``bronze/<folder_name>`` with its columns as delivered: no mapping, conversion, trimming or
    truncation. The rewrites of different files run concurrently. A second copy replaces the folders.
    With ``landing_folder`` the copy first checks that a file has landed there. Many tasks read a large file,
    also if its values hold line breaks; ``multiline=False`` saves the extra passes when none does. Bronze files hold ``records_per_file`` rows at
    most, so a large lookup is promoted by many tasks. Returns folder name -> bronze path.
    """
    if landing_folder is not None:
        require_landed(spark, landing_folder)
    staging = lake.layer(f"_staging/copy-{uuid.uuid4().hex[:12]}")
    staged = dict(fetch_to_staging(manifest, base_uri, staging, file_col))
    entries = manifest.select(folder_col, file_col).collect()  # the manifest: a handful of entries

    def copy(folder: str, file_name: str):
        def run() -> str:
            target = lake.bronze(folder)
            if multiline:
                rows, are_lines = csv_scan_to_quote(spark, staged[file_name])
            else:
                rows, are_lines = csv_text_scan(spark, staged[file_name], keep_empty_strings=True), False
            sink = csv_sink_lines if are_lines else csv_sink_quoted
            sink(rows, target, mode="overwrite", maxRecordsPerFile=records_per_file)
            return target

        return run

    targets = run_all([copy(e[folder_col], e[file_col]) for e in entries])
    return {e[folder_col]: t for e, t in zip(entries, targets)}


def promote_datasets(
    spark: SparkSession,
    pairs: Iterable[tuple[str, str]],
    lake: Lake,
    multiline: bool = True,
    widen: bool = False,
) -> dict[str, str]:
    """Append each bronze CSV folder to its silver table, inferring column types on every run.

    A folder whose types differ from the table's is refused. With ``widen`` it lands too: the table then stores text,
    and ``promoted_table`` reads it with types that fit all promotions.

    Takes one (source folder, target folder) pair or many; each pair is one distributed read and write,
    and pairs run concurrently (two pairs must not share a target). Re-running appends the whole folder
    again. Returns target -> path.
    """
    pairs = list(pairs)
    if len({t for _, t in pairs}) != len(pairs):
        raise ValueError("two promotion pairs write the same target folder")

    def promote(source: str, target: str):
        def run() -> str:
            if widen:
                rows = csv_text_scan(spark, lake.bronze(source), multiline=multiline)
                append_widening(rows, lake.silver(target), _types(lake, target), lake.table_format)
            else:
                rows = csv_scan_infer(spark, lake.bronze(source), multiline=multiline)
                table_append(rows, lake.silver(target), lake.table_format)
            return lake.silver(target)

        return run

    paths = run_all([promote(s, t) for s, t in pairs])
    return {t: p for (_, t), p in zip(pairs, paths)}


def _types(lake: Lake, target: str) -> str:
    return lake.state(f"types/{target}")


def promoted_table(spark: SparkSession, lake: Lake, target: str) -> DataFrame:
    """A silver lookup promoted with ``widen``, in the narrowest types that fit everything it holds."""
    return widened_table(spark, lake.silver(target), _types(lake, target), lake.table_format)


def pairs_of(pairs_df: DataFrame, source_col: str = "sourcefolder", target_col: str = "targetfolder") -> list[tuple[str, str]]:
    """The (source, target) records of a promotion manifest (configuration, a handful of rows)."""
    return [(r[source_col], r[target_col]) for r in pairs_df.select(source_col, target_col).collect()]


def gold_name_for(target_folder: str) -> str:
    """Gold table of a silver lookup folder: ``'catalog directors'`` -> ``'gold_directors'``."""
    return "gold_" + target_folder.split()[-1]
