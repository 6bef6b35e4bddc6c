"""Intermediate tables of long jobs, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from stratum.lake import shared_scratch_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The table cuts the lineage, so a lost executor costs a re-read and not a recomputation. Its files stay:
    results that read them are evaluated later.
    """
    path = f"{shared_scratch_root(df.sparkSession)}/stratum-llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SKETCH_BITS = 1 << 25


def left_join_few(rows: DataFrame, few: DataFrame, on: list[str], broadcast_bytes: int = 0) -> DataFrame:
    """``rows`` left-joined to ``few`` on equal or equally null columns, shuffling only rows that may match.

    A bitmap of the hashed keys of ``few`` is broadcast first, at most half a million 64-bit words whatever the data. Rows whose
    bit is not set have no match and stay where they are, so wide rows move only if they need to. Both sides
    are read twice at most; ``few`` must be a stored table. If its rows, written as JSON, take no more than
    ``broadcast_bytes``, they are sent to all tasks and no wide row moves.
    """
    code = F.pmod(F.xxhash64(*on), F.lit(SKETCH_BITS)).alias("_code")
    bits = few.select(code).groupBy(F.expr("_code div 64").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_code % 64 as int)))").alias("_bits"))
    flagged = rows.select("*", code).join(F.broadcast(bits), F.expr("_code div 64 = _word"), "left").withColumn(
        "_may_match", F.expr("coalesce(shiftright(_bits, cast(_code % 64 as int)) & 1 = 1, false)")
    )
    keys = few.select(*[F.col(c).alias(f"_key_{c}") for c in on], *[c for c in few.columns if c not in on])
    if broadcast_bytes and (few.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= broadcast_bytes:
        keys = F.broadcast(keys)
    added = [c for c in few.columns if c not in on]
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on])
    near = flagged.where("_may_match").join(keys, same, "left").select(*rows.columns, *added)
    return near.union(flagged.where("not _may_match").select(*rows.columns, *[F.lit(None).cast(few.schema[c].dataType).alias(c) for c in added]))
