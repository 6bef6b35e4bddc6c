"""Removal of long byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from stratum.llm.tables import left_join_few, stored

BUFFER_BYTES = 1 << 20
POSITION_BITS = np.uint64((1 << 22) - 1)
CHUNK_BYTES = 1 << 20  #: an anchor whose different segments hold more is dealt over several chunks
STEP_BYTES = 8


@cache
def _powers(base: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(np.full(2 * BUFFER_BYTES, base, np.uint64))))


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``text, first, last, anchor, content`` of runs of neighbouring starts of ``length``-byte strings.

    Each string's anchor is the gram of ``length * 2 // 5`` bytes in it with the smallest hash, so equal
    strings have equal anchors at equal places, wherever they stand. ``content`` is a hash of all bytes that
    the run's strings cover.
    """
    gram = max(1, length * 2 // 5)
    window = length - gram + 1
    buffer = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    if len(buffer) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    base = 0x9E3779B97F4A7C15
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum((np.frombuffer(buffer, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(base)[: len(buffer)], out=sums[1:])
    grams = (sums[gram:] - sums[:-gram]) * _powers(pow(base, -1, 1 << 64))[: len(buffer) - gram + 1]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(32)
    order = np.full(-(-len(grams) // window) * window, np.iinfo(np.uint64).max)
    order[: len(grams)] = (grams & ~POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    blocks = order.reshape(-1, window)
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(buffer) - length + 1
    chosen = np.minimum(ahead[:n], behind[window - 1 : window - 1 + n]) & POSITION_BITS
    whole = np.ones(n, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        whole[max(start, end - length + 1) : end] = False
    places = np.flatnonzero(whole)
    if not len(places):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    chosen = chosen[places]
    cuts = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
    first, last = places[np.concatenate(([0], cuts))], places[np.concatenate((cuts - 1, [-1]))]
    content = np.fromiter((xxhash.xxh3_64_intdigest(buffer[a : b + length]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
    text = np.searchsorted(ends, first, "right")
    return text, first - starts[text], last - starts[text], grams[chosen[np.concatenate(([0], cuts))].astype(np.int64)], content


def repeated_classes(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined segments in suffix order, and a class number that equal ``length``-byte strings share.

    Sorts the suffixes and extends intervals of the Burrows-Wheeler order backwards, breadth first: an interval
    holds the suffixes that begin with one string, and putting a symbol before that string leads to the interval
    of the longer one. Every round makes the known common prefixes one symbol longer (8 bytes, fewer in the
    last round) and splits intervals where they end; after ``length`` bytes it stops, as longer ones don't matter.
    """
    padding = np.random.default_rng(1).integers(0, 256, 2 * length + 64, np.uint8).tobytes()
    octets = np.frombuffer(b"".join(segments) + padding, np.uint8)
    n = len(octets) - STEP_BYTES
    heads = np.zeros(n, np.uint64)
    for i in range(STEP_BYTES):
        heads = (heads << np.uint64(8)) | octets[i : i + n]
    order = np.argsort(heads)
    rank = _ranks(order, heads)
    known = STEP_BYTES
    while known < length:
        after = np.zeros(n, np.int64)
        after[:-known] = rank[known:] + 1
        pairs = rank * (n + 1) + after
        order = np.argsort(pairs)
        rank = _ranks(order, pairs)
        known *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    split = np.zeros(n, bool)
    split[0] = True
    interval = np.cumsum(split)
    heads = heads[order]
    for done in range(0, length, STEP_BYTES):
        symbol = min(STEP_BYTES, length - done)
        open_ = np.flatnonzero(~split)
        if not len(open_):
            break
        here, before = np.minimum(order[open_] + symbol, n - 1), np.minimum(order[open_ - 1] + symbol, n - 1)
        shift = np.uint64(8 * (STEP_BYTES - symbol))
        ends = (heads[open_] >> shift != heads[open_ - 1] >> shift) | (interval[place[here]] != interval[place[before]])
        split[open_[ends]] = True
        interval = np.cumsum(split)
    return order, interval


def _ranks(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    ordered = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
    return rank


def repeated_starts(chunk: pd.DataFrame, length: int) -> pd.DataFrame:
    """``row, first, last, string`` of starts in a chunk's segments whose strings occur again.

    Segments (``row, first, copies, hot, octets``) that have copies are known to be repeated and only serve the
    others. For hot anchors, whose segments lie in several chunks, each string that the chunk holds once or more
    is reported with its digest, for comparison with other chunks.
    """
    order, interval = repeated_classes(chunk["octets"].tolist(), length)
    sizes = chunk["octets"].map(len).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    runs = sizes - length + 1
    segment = np.repeat(np.arange(len(chunk)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    classes = np.empty(len(order), np.int64)
    classes[order] = interval
    classes = classes[offsets[segment] + at]
    copies = chunk["copies"].to_numpy()
    repeated = np.bincount(classes, copies[segment])[classes] > 1
    rows, firsts = chunk["row"].to_numpy(), chunk["first"].to_numpy()
    found = np.flatnonzero(repeated & (copies[segment] == 1))
    cut = np.flatnonzero((np.diff(found) != 1) | (np.diff(segment[found]) != 0)) + 1
    a, b = (found[np.concatenate(([0], cut))], found[np.concatenate((cut - 1, [-1]))]) if len(found) else (found, found)
    out = [pd.DataFrame({"row": rows[segment[a]], "first": firsts[segment[a]] + at[a], "last": firsts[segment[b]] + at[b], "string": None})]
    hot = np.flatnonzero(chunk["hot"].to_numpy()[segment])
    if len(hot):
        hot = hot[np.unique(classes[hot], return_index=True)[1]]
        texts = chunk["octets"].tolist()
        digests = [xxhash.xxh3_128_digest(texts[s][i : i + length]) for s, i in zip(segment[hot].tolist(), at[hot].tolist())]
        where = firsts[segment[hot]] + at[hot]
        out.append(pd.DataFrame({"row": rows[segment[hot]], "first": where, "last": where, "string": digests}))
    return pd.concat(out)


def cut_out(text: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """What is left of a text without the strings at the given runs of starts, and the number of removed spans."""
    kept, at, spans = [], 0, 0
    end = -1
    for first, last in sorted(starts):
        if first > end:
            kept.append(text[at:first])
            spans += 1
        at = end = max(end, last + length)
    return b"".join(kept) + text[at:], spans


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Texts without bytes in strings of ``length`` bytes that start anywhere else too: ``doc_id, kept, n_bytes, n_spans``.

    ``kept`` (binary) is what remains of the UTF-8 text, ``n_bytes`` its size before, and ``n_spans`` the
    number of maximal removed runs. All strings are judged on the input. They never cross documents.

    Strings are grouped by anchor first (``anchored_runs``); where an anchor's segments differ, suffixes are
    sorted and intervals expanded (``repeated_classes``) in chunks of bounded size. Null texts count as empty;
    repeated rows are copies of each other. Other columns are ignored.
    """
    if length < STEP_BYTES:
        raise ValueError(f"length must be at least {STEP_BYTES}")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = BUFFER_BYTES - length
        for batch in batches:
            some, size = [], 0
            for row, text in zip(batch["row"], batch["text"]):
                for at in range(0, max(1, len(text) - length + 1), step):
                    some.append((row, at, text[at : at + step + length - 1]))
                    size += len(some[-1][2])
                    if size >= BUFFER_BYTES // 2:
                        yield runs(some)
                        some, size = [], 0
            if some:
                yield runs(some)

    def runs(some: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        text, first, last, anchor, content = anchored_runs([t for _, _, t in some], length)
        rows, at = np.array([r for r, _, _ in some], np.int64)[text], np.array([a for _, a, _ in some], np.int64)[text]
        return pd.DataFrame({"row": rows, "first": first + at, "last": last + at, "anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    found = stored(
        texts.where(F.octet_length("text") >= length).select("row", "text")
        .mapInPandas(anchors, "row bigint, first int, last int, anchor bigint, content bigint"),
        "anchors",
    )
    shared = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    found = stored(found.join(shared, "anchor"), "shared-runs")
    contents = stored(
        found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("one")), "run-contents"
    )
    copied = found.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("row", "first", "last")
    mixed = stored(
        contents.groupBy("anchor").agg(
            F.count("*").alias("contents"), F.min("copies").alias("fewest"), F.sum(F.expr(f"one.last - one.first + {length}")).alias("size")
        )
        .where("contents > 1 and fewest = 1").select("anchor", (F.col("size") > CHUNK_BYTES).alias("hot")),
        "mixed-anchors",
    )
    segments = stored(contents.join(mixed, "anchor").select("anchor", "content", "copies", "hot", "one.*"), "segments")
    size = segments.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    chunk = F.pmod(F.xxhash64("anchor", F.expr("if(hot, content, 0)")), F.lit(size // CHUNK_BYTES + 1))
    wanted = stored(
        segments.groupBy("row").agg(F.collect_list(F.struct("first", "last", "copies", "hot", chunk.alias("chunk"))).alias("wanted")), "wanted-segments"
    )
    cut = (
        left_join_few(texts, wanted, ["row"]).select("row", "text", F.explode("wanted").alias("w"))
        .select("row", "w.*", F.expr(f"substring(text, w.first + 1, w.last - w.first + {length})").alias("octets"))
        .drop("last")
    )
    hits = stored(
        cut.groupBy("chunk").applyInPandas(lambda c: repeated_starts(c, length), "row bigint, first int, last int, string binary"), "repeated-starts"
    )
    strings = hits.where("string is not null").groupBy("string").count().where("count > 1").select("string")
    across = hits.join(stored(strings, "strings-of-chunks"), "string").select("row", "first", "last")
    removed = stored(
        copied.union(hits.where("string is null").select("row", "first", "last")).union(across)
        .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts")),
        "removed-starts",
    )

    @F.pandas_udf("kept binary, n_spans int")
    def cutting(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else cut_out(t, list(zip(a, b)), length) for t, a, b in zip(text, first, last)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    return (
        left_join_few(texts, removed, ["row"])
        .withColumn("cut", cutting(F.expr("if(starts is null, null, text)"), "starts.first", "starts.last"))
        .select("doc_id", F.coalesce("cut.kept", "text").alias("kept"), F.octet_length("text").alias("n_bytes"), "cut.n_spans")
    )
