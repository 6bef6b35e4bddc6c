"""Files fetched from a base URI plus a file name, on the executors, into shared staging."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.concurrent import run_all
from stratum.sources.csv import csv_text_scan

_FETCHED = "file_name string, staged string, bytes long"


def _fetch(base_uri: str, staging: str, name_col: str, timeout: float):
    """The executor-side download; self-contained, so tasks need only the standard library and pyarrow."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import shutil
        import urllib.parse
        import urllib.request
        import uuid as _uuid

        from pyarrow import fs

        # pyarrow file system for a Hadoop-style URI: file:, a plain path, hdfs://, s3://, gs://
        if staging.startswith("file:") or "://" not in staging:
            path = staging[len("file:"):] if staging.startswith("file:") else staging
            filesystem, root = fs.LocalFileSystem(), "/" + path.lstrip("/")
        else:
            filesystem, root = fs.FileSystem.from_uri(staging)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            rows = []
            for name in pdf[name_col]:
                url = f"{base_uri.rstrip('/')}/{urllib.parse.quote(name)}"
                target = f"{root}/{name}"
                # a unique temporary name per attempt: a retried or speculative task never leaves a
                # partial file under the final name
                partial = f"{root}/.{name}.{_uuid.uuid4().hex}.partial"
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as response:
                        with filesystem.open_output_stream(partial) as out:
                            shutil.copyfileobj(response, out, 1 << 20)
                    filesystem.move(partial, target)
                except BaseException:
                    # this attempt's own temporary file; the retry starts a new one
                    if filesystem.get_file_info(partial).type != fs.FileType.NotFound:
                        filesystem.delete_file(partial)
                    raise
                size = filesystem.get_file_info(target).size
                rows.append((name, f"{staging.rstrip('/')}/{name}", size))
            yield pd.DataFrame(rows, columns=["file_name", "staged", "bytes"])

    return run


def fetch_to_staging(
    manifest: DataFrame,
    base_uri: str,
    staging: str,
    name_col: str = "file_name",
    timeout: float = 600.0,
) -> list[tuple[str, str]]:
    """Download every file named in ``manifest`` from ``base_uri`` into ``staging`` on the executors.

    Anonymous GET (or any scheme ``urllib`` opens, ``file://`` included). One task per file, so downloads
    run in parallel and no file body passes through the driver; only (name, staged path) comes back.
    """
    n = max(1, manifest.count())
    fetched = (
        manifest.select(name_col)
        .repartition(n)
        .mapInPandas(_fetch(base_uri, staging, name_col, timeout), _FETCHED)
        .collect()
    )
    return [(r["file_name"], r["staged"]) for r in fetched]


def remote_csv_source(
    spark: SparkSession,
    manifest: DataFrame,
    base_uri: str,
    staging: str,
    name_col: str = "file_name",
    multiline: bool = True,
) -> DataFrame:
    """Fetch the manifest's CSV files and read them by header, every column as text.

    The result carries the manifest's columns (joined on the file name) before the file's own columns. Files
    may differ in their headers: each is read by its own, and a column that a file lacks is NULL in its rows.
    """
    staged = [path for _, path in fetch_to_staging(manifest, base_uri, staging, name_col)]
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path, columns in zip(staged, run_all([lambda p=p: csv_text_scan(spark, p, multiline=multiline).columns for p in staged])):
        by_header.setdefault(tuple(columns), []).append(path)
    parts = [
        csv_text_scan(spark, paths, multiline=multiline).withColumn("__file", F.col("_metadata.file_name"))
        for paths in by_header.values()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # the manifest lists files, not data: a bounded broadcast
    return (
        rows.join(F.broadcast(manifest.withColumnRenamed(name_col, "__file")), "__file")
        .drop("__file")
    )
