"""Exact nearest vectors by inner product, scored term at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from stratum.llm.tables import stored

QUERY_ROWS = 512
CANDIDATE_ROWS = 8192


def whole_vector(embedding: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null if the vector is null or any component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def accumulate(queries: list[np.ndarray], candidates: list[np.ndarray]) -> np.ndarray:
    """Scores of all queries and candidates: each term's query weights scatter its postings into dense rows."""
    width = max((len(v) for v in candidates), default=0)
    postings = np.zeros((width, len(candidates)), np.int64)
    for i, v in enumerate(candidates):
        postings[: len(v), i] = v
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    weights = np.zeros((width, len(queries)), np.int64)
    for i, v in enumerate(queries):
        weights[: min(width, len(v)), i] = v[:width]
    for posting, weight in zip(postings, weights):
        for q in np.flatnonzero(weight):
            scores[q] += weight[q] * posting
    return scores


def best_of_blocks(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best candidates of each query within each pair of blocks; ties go to the smaller id."""
    for batch in batches:
        for pair in batch.itertuples():
            ids, own = np.asarray(pair.vec_ids, np.int64), np.asarray(pair.query_ids, np.int64)
            order = np.argsort(ids, kind="stable")
            vectors = [pair.vectors[i] for i in order]
            ids, scores = ids[order], accumulate(pair.queries, vectors)
            out = []
            for query, row in zip(own, scores):
                others = ids != query
                left, names = row[others], ids[others]
                if len(left) > k:  # partition selection: all above the k-th best score, then its ties by id
                    edge = np.partition(left, len(left) - k)[len(left) - k]
                    above, ties = np.flatnonzero(left > edge), np.flatnonzero(left == edge)
                    pick = np.concatenate((above, ties[: k - len(above)]))
                    left, names = left[pick], names[pick]
                out.append(pd.DataFrame({"query_id": query, "vec_id": names, "score": left}))
            yield pd.concat(out)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` marks the query rows. Components are made whole
    numbers first, so scores are exact as long as they fit 64 bits. Shorter vectors end in zeros. Ties go to
    the smaller id. Unusable vectors (``whole_vector``) and null ids take no part; of rows that share an id,
    the one with the largest vector does. Every block of queries meets every block of candidates, and only
    ``k`` rows a query leave each meeting.
    """
    usable = stored(
        vectors.select("vec_id", whole_vector(F.col("embedding"), scale).alias("vector"), is_query.alias("asks"))
        .where("vec_id is not null and vector is not null")
        .groupBy("vec_id").agg(F.max("vector").alias("vector"), F.bool_or("asks").alias("asks")),
        "vectors",
    )
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    n_queries, n_candidates = -(-asking // QUERY_ROWS), -(-rows // CANDIDATE_ROWS)

    def blocks(side: DataFrame, n: int, ids: str, packed: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))).cast("int")
        return side.groupBy(block.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
            "block", F.col("rows.vec_id").alias(ids), F.col("rows.vector").alias(packed)
        )

    queries = stored(blocks(usable.where("asks"), n_queries, "query_ids", "queries"), "query-blocks")
    candidates = blocks(usable, n_candidates, "vec_ids", "vectors").drop("block")
    meetings = (
        candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, n_queries) - 1))))
        .join(queries, "block")
        .repartition(max(1, n_queries * n_candidates))
    )
    found = meetings.mapInPandas(lambda b: best_of_blocks(b, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
