"""Grouped counts, ranked counts and approximate summaries.

All of them aggregate in two steps (a partial aggregate in every map task, a final one after the shuffle),
so a key holding a third of the rows shuffles one partial row per map task, not a third of the table.
Sketch aggregates add a salted middle level, so the final merge of a hot key stays small too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.rank import dense_rank_global


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "total_count") -> DataFrame:
    """Rows per key; NULL is a group of its own, repeated rows count each time."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def ranked_counts(
    df: DataFrame, key: str, count_col: str, rank_col: str
) -> DataFrame:
    """Rows per ``key`` with a dense rank of the counts, most first, over all groups.

    The rank is computed on the distinct count values in parallel (``dense_rank_global``), never by a
    single-partition window over the groups. k distinct counts need at least k(k+1)/2 rows, so a trillion
    rows give at most about 1.4 million distinct counts: the rank table is always small enough to broadcast.
    """
    return dense_rank_global(
        count_by(df, key, count_col), count_col, rank_col, descending=True, broadcast_ranks=True
    )


def _salt(buckets: int | None, df: DataFrame) -> Column:
    """Map-side salt: the input partition modulo ``buckets``; deterministic for a given input."""
    n = buckets or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return F.pmod(F.spark_partition_id(), F.lit(n))


def approx_distinct_by(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    lg_config_k: int = 14,
    salt_buckets: int | None = None,
) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL ``value`` per ``key`` (relative error about 0.8% at 14).

    Two levels: sketches per (key, salt), then one union per key. A key holding a third of the rows is
    merged by ``salt_buckets`` tasks first, so no task receives one sketch from every map task. Values are
    counted as texts behind a constant character, as a sketch skips empty ones.
    """
    partial = df.groupBy(F.col(key), _salt(salt_buckets, df).alias("__salt")).agg(
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), lg_config_k).alias("__hll")
    )
    return partial.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_union_agg("__hll")).cast("double").alias(out)
    )


def approx_quantiles_by(
    df: DataFrame,
    key: str,
    value: str,
    fractions: Sequence[float],
    names: Sequence[str],
    k: int = 2000,
    count_col: str = "n",
    salt_buckets: int | None = None,
) -> DataFrame:
    """Exact row count and approximate quantiles of integer ``value`` per ``key``, NULL values ignored.

    KLL sketches (rank error about 0.2% at k = 2000) are built per (key, salt) and merged per key, so a
    handful of keys over a huge table never funnel every map task's sketch into one task. Each quantile
    is a value that occurs in the data.
    """
    present = df.where(F.col(value).isNotNull())
    partial = present.groupBy(F.col(key), _salt(salt_buckets, df).alias("__salt")).agg(
        F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), k).alias("__kll"),
        F.count(F.lit(1)).alias("__n"),
    )
    merged = partial.groupBy(key).agg(
        F.kll_merge_agg_bigint("__kll", k).alias("__kll"),
        F.sum("__n").cast("bigint").alias(count_col),
    )
    value_type = df.schema[value].dataType
    return merged.select(
        key,
        count_col,
        *[
            F.kll_sketch_get_quantile_bigint("__kll", F.lit(float(f))).cast(value_type).alias(n)
            for f, n in zip(fractions, names)
        ],
    )
