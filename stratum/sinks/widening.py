"""Path tables whose column types follow their data: an append that needs a wider type lands like any other.

Values are stored as text, exactly as delivered. Beside the table lies a summary of the types that fit all values of
each column so far. Summaries of different appends merge, so a type can widen without rewriting or rescanning
stored rows, and readers cast to the narrowest type that still fits: numeric ids stay numbers until the first
id with a letter arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stratum.sinks.tables import table_append
from stratum.sources.tables import DEFAULT_FORMAT, table_scan

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# From narrow to wide: how values of the type are written. Numbers have no leading zeros, so codes such as 007 stay text.
TYPES = {
    "boolean": "true|false",
    "bigint": "0|-?[1-9][0-9]{0,18}",
    "double": r"(?=([-.]*[0-9]){1,15}$)-?(0|[1-9][0-9]*)(\.[0-9]+)?",  # at most 15 digits are kept exactly
    "date": _DAY,
    "timestamp_ntz": f"{_DAY}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?",
}


def _fits(text: Column, type_name: str) -> Column:
    """NULL for NULL, which fits any type."""
    return F.when(text.isNotNull(), text.rlike(f"^({TYPES[type_name]})\\z") & text.try_cast(type_name).isNotNull())


def fitting_types(rows: DataFrame) -> DataFrame:
    """``column_name`` and, for each type, whether it fits all values of the column (NULL if it has none)."""
    summary = rows.agg(*[
        F.struct(F.lit(c).alias("column_name"), *[F.bool_and(_fits(F.col(c), t)).alias(t) for t in TYPES]).alias(f"c{i}")
        for i, c in enumerate(rows.columns)
    ])
    return summary.select(F.inline(F.array(*summary.columns)))


def append_widening(rows: DataFrame, path: str, types_path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Create the table or add rows of text columns to it; other column names are refused, as by ``table_append``.

    The summary is written first. If the append then fails, types may be wider than needed but never too narrow.
    """
    if any(not isinstance(f.dataType, StringType) for f in rows.schema.fields):
        raise TypeError("rows must have text columns only")
    fitting_types(rows).write.mode("append").parquet(types_path)
    table_append(rows, path, fmt)


def widened_table(spark: SparkSession, path: str, types_path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The table with each column in the narrowest type that fits all its values; text if there are none."""
    merged = spark.read.parquet(types_path).groupBy("column_name").agg(*[F.bool_and(t).alias(t) for t in TYPES])
    types = {r["column_name"]: next((t for t in TYPES if r[t]), "string") for r in merged.collect()}  # a row per column
    rows = table_scan(spark, path, fmt)
    return rows.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in rows.columns])
