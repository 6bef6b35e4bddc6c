"""Structured Streaming: incremental ingest and table publication."""

from stratum.streaming.folder import ingest_folder, refused_files
from stratum.streaming.ingest import (
    IngestPaths,
    bronze_rows,
    first_header,
    ingest_catch_up,
    ingest_continuous,
    landed_rows,
    quarantined_rows,
    rejected_files,
    release_files,
    start_ingest,
)
from stratum.streaming.sinks import CATCH_UP, await_all, stream_path_sink, stream_table_sink

__all__ = [
    "CATCH_UP",
    "IngestPaths",
    "await_all",
    "bronze_rows",
    "first_header",
    "ingest_catch_up",
    "ingest_continuous",
    "ingest_folder",
    "landed_rows",
    "quarantined_rows",
    "refused_files",
    "rejected_files",
    "release_files",
    "start_ingest",
    "stream_path_sink",
    "stream_table_sink",
]
