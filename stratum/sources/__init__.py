"""Batch and streaming sources."""

from stratum.sources.csv import (
    csv_scan_infer,
    csv_stream_source,
    csv_text_scan,
    header_columns,
    stored_schema,
    text_schema,
)
from stratum.sources.literal import rows_frame
from stratum.sources.remote import fetch_to_staging, remote_csv_source
from stratum.sources.split_csv import csv_multiline_scan, csv_scan_to_quote, csv_split_scan
from stratum.sources.tables import (
    named_stream_source,
    source_table,
    table_exists,
    table_scan,
    table_stream_source,
)

__all__ = [
    "csv_multiline_scan",
    "csv_scan_infer",
    "csv_scan_to_quote",
    "csv_split_scan",
    "csv_stream_source",
    "csv_text_scan",
    "fetch_to_staging",
    "header_columns",
    "named_stream_source",
    "remote_csv_source",
    "rows_frame",
    "source_table",
    "stored_schema",
    "table_exists",
    "table_scan",
    "table_stream_source",
    "text_schema",
]
