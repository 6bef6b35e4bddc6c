"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: Column, max_rows: int, max_bytes: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> pd.DataFrame:
    """Up to ``max_rows`` pairs ``text`` (bytes), ``label`` of documents that ``labels`` covers.

    The rows are those with the smallest hashes of their ids, so every run of the same data draws the same
    ones. Null labels and texts over ``max_bytes`` bytes are left out; the largest of several labels counts.
    """
    picked = (
        labels.select(F.col(id_col).alias("_id"), label.alias("label"))
        .where("_id is not null and label is not null")
        .groupBy("_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sample = texts.where(F.octet_length("text") <= max_bytes).join(F.broadcast(picked), "_id")
    return sample.orderBy("_id", "text").limit(max_rows).toPandas()[["text", "label"]]
