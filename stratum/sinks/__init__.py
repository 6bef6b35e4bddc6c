"""Batch sinks."""

from stratum.sinks.csv import csv_sink, csv_sink_lines, csv_sink_quoted
from stratum.sinks.tables import SchemaMismatchError, table_append, table_overwrite
from stratum.sinks.widening import append_widening, widened_table

__all__ = [
    "SchemaMismatchError", "append_widening", "csv_sink", "csv_sink_lines", "csv_sink_quoted", "table_append", "table_overwrite",
    "widened_table",
]
