"""Path tables written as a batch: guarded append and overwrite, with the format always explicit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stratum.sources.tables import DEFAULT_FORMAT, table_exists


class SchemaMismatchError(ValueError):
    """An append whose columns or types differ from the table's."""


def _shape(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def table_append(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Create the table or add ``df``'s rows to it. Nothing is deduplicated.

    The schemas are compared first: a different set of columns or any different type is refused before a
    file is written, so the table stays as it was. Columns are matched by name and written in the table's
    order.
    """
    spark = df.sparkSession
    if table_exists(spark, path, fmt):
        current = spark.read.format(fmt).load(path).schema
        have, want = _shape(current), _shape(df.schema)
        if have != want:
            raise SchemaMismatchError(
                f"append to {path} refused: table has {have}, rows have {want}"
            )
        df = df.select(*current.fieldNames())
    df.write.format(fmt).mode("append").save(path)


def table_overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace every row of the path table with ``df`` (schema included).

    The replacement is not atomic for plain Parquet: run it when no reader depends on the old files.
    """
    df.write.format(fmt).mode("overwrite").save(path)
