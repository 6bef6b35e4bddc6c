"""Named views: session, application-wide, and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def session_view(df: DataFrame, name: str) -> str:
    """Register ``df`` for SQL in this session only; returns the name to query."""
    df.createOrReplaceTempView(name)
    return name


def shared_view(df: DataFrame, name: str) -> str:
    """Register ``df`` for every session of the application; returns ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def stream_view(sdf: DataFrame, name: str) -> str:
    """Name a streaming transformation without storing it; ``readStream.table(name)`` reads through it."""
    if not sdf.isStreaming:
        raise ValueError("stream_view needs a streaming DataFrame")
    sdf.createOrReplaceTempView(name)
    return name


def sql(spark: SparkSession, query: str) -> DataFrame:
    return spark.sql(query)
