"""Small tables of known rows (audit records, schema listings), built on the JVM side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_frame(spark: SparkSession, rows: Sequence[tuple], schema: str | StructType) -> DataFrame:
    """A DataFrame of ``rows`` typed by ``schema``, made from literals: no Python worker is started.

    For a handful of rows only; every value becomes part of the query plan.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = struct.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    records = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*records))).select(
        *[F.col(f.name).cast(f.dataType) for f in fields]
    )
