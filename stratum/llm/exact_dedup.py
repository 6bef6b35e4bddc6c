"""Exact duplicates by distributed most-significant-digit radix partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from stratum.llm.tables import left_join_few, stored

FIRST_DIGIT_BYTES = 56
DIGIT_GROWTH = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of identical texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A text is treated as the byte string "length, then its UTF-8 bytes". Each level splits the groups that
    are left by their next digit of bytes, each digit wider than the one before, until a group holds one
    row or its texts have ended. Texts are compared byte by byte; the digest is only an output.

    A null text counts as empty. The largest id of a group stays (``kept``); rows that repeat that id
    are all marked kept. A null id never beats another. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("bucket"),
        text.alias("rest"),
    )
    done, width = [], FIRST_DIGIT_BYTES
    while True:
        rows = rows.withColumn("digit", F.expr(f"substring(rest, 1, {width})"))
        groups = stored(
            rows.groupBy("bucket", "digit")
            .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
            .where("group_size > 1")
            .withColumn("next_bucket", F.monotonically_increasing_id()),
            "radix-groups",
        )
        level = stored(
            left_join_few(rows.drop("group_size", "keep_id"), groups, ["bucket", "digit"])
            .select(
                "doc_id",
                "text_sha256",
                F.col("next_bucket").alias("bucket"),
                F.expr(f"if(next_bucket is null, null, substring(rest, {width + 1}))").alias("rest"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.expr("if(next_bucket is null, doc_id, keep_id)").alias("keep_id"),
            ),
            "radix-level",
        )
        done.append(level.where("rest is null or octet_length(rest) = 0"))
        rows = level.where("octet_length(rest) > 0")
        if rows.isEmpty():
            break
        width *= DIGIT_GROWTH
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )
