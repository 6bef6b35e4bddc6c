"""Packing texts into training batches whose rows are padded as little as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F


def bucket_bounds(lengths: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding, by dynamic programming.

    ``lengths`` is a histogram. Every row is padded to its bucket's upper length.
    """
    sizes = np.array(sorted(lengths), np.int64)
    if not len(sizes):
        return []
    rows = np.concatenate(([0], np.cumsum([lengths[s] for s in sizes.tolist()]))).astype(float)
    best, cuts = sizes * rows[1:], [np.zeros(len(sizes), int)]  # padded tokens up to each length with one bucket
    for _ in range(min(buckets, len(sizes)) - 1):
        before = np.concatenate(([0.0], best))
        cut = np.array([np.argmin(before[: i + 1] + sizes[i] * (rows[i + 1] - rows[: i + 1])) for i in range(len(sizes))])
        best = before[cut] + sizes * (rows[1:] - rows[cut])
        cuts.append(cut)
    bounds, end = [], len(sizes)
    for cut in reversed(cuts):
        if end:
            bounds.append(int(sizes[end - 1]))
            end = int(cut[end - 1])
    return bounds[::-1]


def pack(
    docs: DataFrame, max_tokens: int = 8192, batch_tokens: int = 131_072, buckets: int = 12, rows_per_shard: int = 10_000
) -> DataFrame:
    """Batches of byte tokens: ``doc_id, piece, tokens, n_tokens, padded_to, shard, batch, slot``.

    A token is a UTF-8 byte. Longer texts are cut into pieces of ``max_tokens``, none of which is dropped.
    The histogram of piece lengths (at most ``max_tokens`` + 1 rows) decides the buckets. Inside a bucket,
    pieces are dealt into shards of about ``rows_per_shard`` rows, and each shard fills its batches in turn:
    the rows of a batch, padded, hold at most ``batch_tokens`` tokens. ``padded_to, shard, batch`` name a
    batch, ``slot`` the row in it. Null and empty texts are one piece without tokens; repeated rows are
    packed as often as they occur. Other columns are ignored.
    """
    if not 0 < max_tokens <= batch_tokens:
        raise ValueError("max_tokens must be positive and at most batch_tokens")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / max_tokens)).cast("int")
    pieces = docs.select("doc_id", text.alias("octets"), F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    length = F.least(F.lit(max_tokens), F.octet_length("octets") - F.col("piece") * max_tokens)
    histogram = {r[0]: r[1] for r in pieces.groupBy(length.alias("n")).count().collect()}
    bounds = bucket_bounds(histogram, buckets) or [0]
    padded_to, shards = F.lit(bounds[-1]), F.lit(1)
    for low, high in reversed(list(zip([-1, *bounds], bounds))):
        rows = sum(n for size, n in histogram.items() if low < size <= high)
        padded_to = F.when(F.col("n_tokens") <= high, high).otherwise(padded_to)
        shards = F.when(F.col("n_tokens") <= high, -(-rows // rows_per_shard)).otherwise(shards)
    place = F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("doc_id", "piece")) - 1
    per_batch = F.floor(F.lit(batch_tokens) / F.greatest(F.lit(1), F.col("padded_to")))
    return (
        pieces.withColumn("n_tokens", length)
        .select(
            "doc_id", "piece", F.expr(f"substring(octets, piece * {max_tokens} + 1, {max_tokens})").alias("tokens"), "n_tokens",
            padded_to.alias("padded_to"), F.pmod(F.xxhash64("doc_id", "piece", "n_tokens"), shards).alias("shard"),
        )
        .withColumn("place", place)
        .withColumn("batch", F.floor(F.col("place") / per_batch))
        .withColumn("slot", F.col("place") % per_batch)
        .drop("place")
    )
