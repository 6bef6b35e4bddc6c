"""Dense rank over a whole table without sending the table, or all its keys, through one task.

A plain ``dense_rank().over(Window.orderBy(c))`` moves every row into a single partition. Here only the
distinct keys are ranked, and they are ranked in parallel:

1. distinct non-NULL keys (hash aggregate with a map-side partial step, so a hot key costs one row per
   map task);
2. ``percentile_approx`` over those keys gives ``buckets - 1`` boundaries, as a scalar subquery: one small
   array, computed once per run of the query and shipped to the tasks like a literal;
3. every key gets a bucket, the number of boundaries ranked before it, by binary search over the array;
   all keys of a bucket rank before all keys of the next one;
4. keys are ranked inside their bucket (one window partition per bucket, about ``keys / buckets`` each);
5. a bucket's offset is the number of keys in the buckets before it (a window over ``buckets`` rows);
6. rank = offset + rank in bucket; NULL gets the rank after the last key;
7. ranks are joined back null-safely. The rank table has one row per distinct key; it is broadcast when
   its size is bounded: by the caller (``broadcast_ranks=True``, e.g. ranks of counts, whose distinct
   values k satisfy k(k+1)/2 <= rows) or by a HyperLogLog estimate of the distinct keys taken first (one
   scan of the key column, sketches merged map-side). Above ``broadcast_limit`` keys the join shuffles and
   adaptive execution splits skewed key partitions (a duration that a third of the rows share).

With ``broadcast_ranks`` given, nothing runs until the result is used. The distinct keys are shuffled once:
the subquery and the main plan share that exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

_KEY = "__rank_key"
_BUCKET = "__rank_bucket"
_LOCAL = "__rank_local"
_SIZE = "__rank_size"
_OFFSET = "__rank_offset"
_BOUNDS = "__rank_bounds"

# distinct keys up to which the rank table (key, int rank) is broadcast: tens of megabytes at most
DEFAULT_BROADCAST_LIMIT = 2_000_000
KEYS_PER_BUCKET = 100_000
MAX_BUCKETS = 512


def _bucket_tree(key: Column, bounds: Column, m: int, descending: bool) -> Column:
    """Bucket of ``key`` from ``m`` sorted boundaries by binary search: about log2(m) comparisons.

    Descending: bucket = number of boundaries >= key (0 holds the largest keys). Ascending: number of
    boundaries < key. Plain comparisons against array elements, so it stays cheap and code-generated
    even where the optimizer moves it below the distinct onto every input row.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        if descending:
            return F.when(key > bounds[m - 1 - mid], build(lo, mid)).otherwise(build(mid + 1, hi))
        return F.when(key <= bounds[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, m)


def _with_bucket(keys: DataFrame, n_buckets: int, descending: bool) -> DataFrame:
    """Add each key's bucket: how many approximate quantile boundaries of the keys rank before it."""
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    if not fractions:
        return keys.withColumn(_BUCKET, F.lit(0))
    bounds = keys.select(F.percentile_approx(F.col(_KEY), fractions, 10_000)).scalar()
    bucket = _bucket_tree(F.col(_KEY), F.col(_BOUNDS), len(fractions), descending)
    # the subquery is bound to one column, so the tree refers to it once; the bucket is non-NULL by
    # construction and said so, or the optimizer infers a "bucket IS NOT NULL" filter and pushes it down
    return keys.withColumn(_BOUNDS, bounds).select(_KEY, F.coalesce(bucket, F.lit(0)).alias(_BUCKET))


def dense_rank_global(
    df: DataFrame,
    col: str,
    out: str,
    descending: bool = True,
    buckets: int | None = None,
    broadcast_ranks: bool | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Add ``out`` (int): 1 + the number of distinct non-NULL values of ``col`` ranked before this row's.

    Ties share a rank, there are no gaps, and NULL keys share the rank after the last one. Every input row
    is kept, with its columns in order. ``buckets`` follows from the number of distinct keys unless given. Keys that
    ``percentile_approx`` cannot order (strings) fall into one bucket. ``broadcast_ranks``: True when the
    caller can bound the number of distinct keys, False to never broadcast, None to estimate it first and
    broadcast below ``broadcast_limit``. Batch only.
    """
    key_type = df.schema[col].dataType
    keys = df.select(F.col(col).alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()
    orderable = isinstance(key_type, (NumericType, DateType, TimestampType, TimestampNTZType))
    most_keys = broadcast_limit
    if broadcast_ranks is None:
        most_keys = int(df.select(F.approx_count_distinct(F.col(col), rsd=0.05)).first()[0] * 1.25)
        broadcast_ranks = most_keys <= broadcast_limit
    n_buckets = (buckets or min(MAX_BUCKETS, most_keys // KEYS_PER_BUCKET + 1)) if orderable else 1

    order = F.col(_KEY).desc() if descending else F.col(_KEY).asc()
    bucketed = _with_bucket(keys, n_buckets, descending)
    local = bucketed.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(order)))
    sizes = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_SIZE))
    # one row per bucket: a bounded window and a bounded broadcast
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(
            F.sum(_SIZE).over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    ranked = local.join(F.broadcast(offsets), _BUCKET).select(
        F.col(_KEY), (F.col(_OFFSET) + F.col(_LOCAL)).cast("int").alias(out)
    )
    null_rank = sizes.agg(
        F.lit(None).cast(key_type).alias(_KEY),
        (F.coalesce(F.sum(_SIZE), F.lit(0)) + 1).cast("int").alias(out),
    )
    ranked = ranked.unionByName(null_rank)
    if broadcast_ranks:
        ranked = F.broadcast(ranked)
    joined = df.join(ranked, df[col].eqNullSafe(ranked[_KEY]), "left")
    return joined.select(*[df[c] for c in df.columns], ranked[out])
