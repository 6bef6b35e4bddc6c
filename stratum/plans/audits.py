"""Audits of delivered files: which ones only repeat an earlier file, and what became of every delivered row.

Each function takes (spark, source folder), as in ``stratum.plans.catalogue``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import all_rules_hold, rules_from_table
from stratum.plans.catalogue import LOOKUPS, titles_for_rules
from stratum.sources.tables import source_table
from stratum.streaming.ingest import first_header

DATASETS = {"titles": "titles"} | {dataset: table for dataset, (table, _) in LOOKUPS.items()}
_HASHES = ["h1", "h2", "h3"]


def _row_hash(columns: list[str], salt: int) -> Column:
    """64-bit hash of a row's values. NULL leaves ``xxhash64`` unchanged, so each column also says if it is NULL."""
    return F.xxhash64(F.lit(salt), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def file_contents(rows: DataFrame, file_col: str = "file_id") -> DataFrame:
    """One row per file: ``file_rows`` and a fingerprint that ignores the order and the repeats of its rows.

    The fingerprint is the number of different rows and the XOR of their 192-bit hashes, so files differ in it
    if any row does. Repeats are merged before rows meet per file, and only hashes are shuffled.
    """
    values = [c for c in rows.columns if c != file_col]
    hashed = rows.select(file_col, *[_row_hash(values, i).alias(h) for i, h in enumerate(_HASHES)])
    distinct = hashed.groupBy(file_col, *_HASHES).agg(F.count("*").alias("n"))
    return distinct.groupBy(file_col).agg(
        F.sum("n").alias("file_rows"), F.count("*").alias("different_rows"), *[F.bit_xor(h).alias(h) for h in _HASHES]
    )


def resent_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose rows an earlier file of the dataset already brought, with the earliest such file.

    Files count in the order of their arrival in the landing log, then their id; files that the log lacks come first.
    """
    log = source_table(spark, source_dir, "landed_files").select("dataset", "file_id", "landed_at")
    files = reduce(DataFrame.unionByName, [
        file_contents(source_table(spark, source_dir, table)).withColumn("dataset", F.lit(dataset))
        for dataset, table in DATASETS.items()
    ]).join(log, ["dataset", "file_id"], "left")
    content = ["dataset", "different_rows", *_HASHES]
    originals = files.groupBy(content).agg(F.min(F.struct("landed_at", "file_id", "file_rows")).alias("first"))
    return files.join(originals, content).where("file_id != first.file_id").select(
        "dataset", "file_id", F.col("first.file_id").alias("first_file_id"),
        "file_rows", F.col("first.file_rows").alias("first_file_rows"),
    )


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each delivered file that were refused, dropped by a rule or published by one run of the whole flow.

    Titles files are refused if their header differs from that of the first one, or if the landing log lacks them.
    Files without rows have zeros.
    """
    log = source_table(spark, source_dir, "landed_files").select("dataset", "file_id", "file_name", "header")
    quality_rules = source_table(spark, source_dir, "quality_rules")
    rules = {name: rules_from_table(quality_rules, name) for name in ("titles", "lookups")}
    schema_header = first_header(source_table(spark, source_dir, "landed_files"), "titles")

    def counted(dataset: str, table: str) -> DataFrame:
        if dataset == "titles":
            rows, passes = titles_for_rules(spark, source_dir, rules["titles"]), all_rules_hold(rules["titles"])
        else:
            # the bronze copy is fully quoted CSV, from which an empty id returns as NULL
            rows = source_table(spark, source_dir, table).withColumn("show_id", F.nullif("show_id", F.lit("")))
            passes = all_rules_hold(rules["lookups"])
        return rows.groupBy("file_id").agg(F.count("*").alias("n"), F.count_if(passes).alias("passed")).withColumn("dataset", F.lit(dataset))

    counts = reduce(DataFrame.unionByName, [counted(d, t) for d, t in DATASETS.items()])
    refused = (F.col("dataset") == "titles") & ~F.coalesce(F.col("header") == schema_header, F.lit(False))
    delivered, passed = F.coalesce("n", F.lit(0)), F.coalesce("passed", F.lit(0))
    return log.join(counts, ["dataset", "file_id"], "full").select(
        "dataset", "file_id", "file_name",
        delivered.alias("delivered_rows"),
        F.when(refused, delivered).otherwise(0).alias("refused_rows"),
        F.when(refused, 0).otherwise(delivered - passed).alias("dropped_rows"),
        F.when(refused, 0).otherwise(passed).alias("gold_rows"),
    )
