"""Near duplicates: SimHash fingerprints linked through an inverted index of their positional bytes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from stratum.llm.components import connected_components
from stratum.llm.tables import left_join_few, stored

HASH_SEED = 42
FINGERPRINT_BYTES = 8


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if more than half of the shingles' hashes have it. No words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 14):
        octets = hashes[block : block + (1 << 14)].view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def list_roots(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one posting list, the smallest one it is linked to, directly or in steps."""
    values = np.unique(members)
    unsigned, roots = values.view(np.uint64), np.arange(len(values))
    step = max(1, (1 << 20) // len(values))
    while True:
        reached = roots.copy()
        for i in range(0, len(values), step):
            near = np.bitwise_count(unsigned[i : i + step, None] ^ unsigned[None, :]) <= max_bits
            reached[i : i + step] = np.where(near, reached, len(values)).min(axis=1)
        if (reached == roots).all():
            return values[roots[np.searchsorted(values, members)]]
        roots = reached


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    ``max_bits`` differing bits touch at most as many of the 8 bytes, so two such fingerprints share at
    least ``8 - max_bits`` positional bytes. The index has one posting list for each choice of that many
    positions and their bytes: a pair meets in a list exactly if its count of shared bytes reaches the
    minimum, and no pair below it is ever formed. What is left is verified by bit distance. A list fixes
    all but ``max_bits`` bytes, which bounds its length whatever the corpus holds; of each list only the
    links to the smallest member of a connected part leave the task, never all pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    fixed = FINGERPRINT_BYTES - max_bits
    masks = [
        int.from_bytes(bytes(255 * (i in chosen) for i in range(FINGERPRINT_BYTES)), "little", signed=True)
        for chosen in combinations(range(FINGERPRINT_BYTES), fixed)
    ]
    postings = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("positions", "octets"),
    )
    lists = postings.groupBy("positions", "octets").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")

    @F.pandas_udf("array<bigint>")
    def roots(members: pd.Series) -> pd.Series:
        return members.map(lambda m: list_roots(np.asarray(m, np.int64), max_bits))

    return (
        lists.select(F.explode(F.arrays_zip("members", roots("members").alias("roots"))).alias("link"))
        .select(F.col("link.members").alias("a"), F.col("link.roots").alias("b"))
        .where("a <> b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's near-duplicate group: ``doc_id, fingerprint, component_id``.

    Words are runs of non-blank bytes with A-Z lower-cased; shingles of ``shingle_words`` words count as
    often as they occur. Fingerprints (16 hex digits) link at ``max_bits`` or fewer differing bits, and
    ``component_id`` is the smallest id reachable over links. Null and blank texts have fingerprint zero
    and link like any other. Null ids count only where a group has no other. Other columns are ignored.
    """

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return text.map(lambda t: simhash(t, shingle_words))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(text).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints-distinct")
    parts = connected_components(fingerprint_links(distinct, max_bits))
    rooted = stored(
        distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
            "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
        ),
        "fingerprints-rooted",
    )
    least = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "components")
    groups = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with one row left of every near-duplicate group: the one with its smallest id.

    Of rows that repeat an id one is left.
    """
    stays = F.expr("doc_id <=> component_id")
    marks = stored(
        near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
        .groupBy(F.col("doc_id").alias(id_col)).agg(F.bool_or(stays).alias("_stays"), F.count("*").alias("_rows"))
        .where("not _stays or _rows > 1"),
        "near-duplicates",
    )
    marked = left_join_few(docs, marks, [id_col])
    return marked.where("_stays is null").union(marked.where("_stays").dropDuplicates([id_col])).select(docs.columns)
