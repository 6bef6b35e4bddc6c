"""Tokens of two tokenizers aligned by the bytes they cover.

Where tokens of both end at the same byte, a group ends. A long text is cut into byte ranges, and each range
yields a fragment: tokens up to its first common end (the rest of a group that began earlier), closed groups,
and tokens behind its last common end (the beginning of a group that goes on). Joining neighbouring fragments
is associative, so the fragments of a very long text are made in many tasks and joined in a tree.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate, chain, groupby
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from stratum.llm.tables import stored

RANGE_BYTES = 1 << 16  #: bytes in a range; texts up to this size are aligned where they are
FAN_IN = 8  #: ranges joined into the next larger one
COMMON_PAIRS = 1 << 20  #: token pairs whose counts every task holds
CACHED = 100_000  #: words or groups that a task remembers
AT_ONCE = 1 << 20  #: characters of texts that a task aligns together
LEARNED_AT_ONCE = 2000  #: new words that are encoded together; in longer strings each takes sentencepiece more time
ROWS_AT_ONCE = 256  #: rows that a task holds as Python objects
COUNTED_AT_ONCE = 64  #: rows whose groups a task counts together
#: What byte-level BPE never merges across: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUT = re.compile(r"(?<=\S) ")

Tokens = tuple[list[int], list[int]]  #: ids of tokenizer A, ids of tokenizer B


@dataclass(frozen=True)
class Fragment:
    """Tokens that end in one stretch of bytes: up to the first common end, closed groups, behind the last common end.

    Without a common end all tokens are in ``head`` and ``closed`` is None.
    """

    head: Tokens
    closed: list[str] | None = None
    tail: Tokens = ((), ())

    def __add__(self, right: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(_chain(self.head, right.head), right.closed, right.tail)
        if right.closed is None:
            return Fragment(self.head, self.closed, _chain(self.tail, right.head))
        return Fragment(self.head, self.closed + _group(_chain(self.tail, right.head)) + right.closed, right.tail)

    def groups(self) -> list[str]:
        """All groups, if this is a whole text. A group is written ``a1,a2|b1``."""
        return _group(self.head) + (self.closed or []) + _group(self.tail)


def _chain(left: Tokens, right: Tokens) -> Tokens:
    return [*left[0], *right[0]], [*left[1], *right[1]]


def _group(tokens: Tokens) -> list[str]:
    a, b = tokens
    return [f"{','.join(map(str, a))}|{','.join(map(str, b))}"] if a or b else []


def fragment(a: list[int], b: list[int], a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of tokens in text order, given the byte at which each ends."""
    _, at_a, at_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    if not len(at_a):
        return Fragment((a, b))
    a_cuts, b_cuts = (at_a + 1).tolist(), (at_b + 1).tolist()
    a_names, b_names = list(map(str, a)), list(map(str, b))
    closed = [
        f"{a_names[i]}|{b_names[j]}" if k - i == m - j == 1 else f"{','.join(a_names[i:k])}|{','.join(b_names[j:m])}"
        for i, k, j, m in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
    ]
    return Fragment((a[: a_cuts[0]], b[: b_cuts[0]]), closed, (a[a_cuts[-1] :], b[b_cuts[-1] :]))


def words(text: str) -> list[str]:
    """``text``, which begins with a space, cut before spaces that follow something visible: no token crosses these cuts."""
    return [" " + part for part in _CUT.split(text[1:])]


class Aligner:
    """A byte-level BPE given by its ranks (A) and a sentencepiece model (B); remembers the words it has aligned."""

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.known: dict[str, str | None] = {}

    def encode(self, text: str) -> Tokens | None:
        """Tokens of a text that begins with a space, which B adds itself. None if A's or B's bytes differ from the text."""
        a = self.a.encode_ordinary(text)
        b = self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]
        same = b"".join(map(self.a_bytes.get, a)) == text.encode() == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else None

    def ends(self, tokens: Tokens, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The byte at which each token ends."""
        return start + np.cumsum(self.a_sizes[tokens[0]]), start + np.cumsum(self.b_sizes[tokens[1]])

    def learn(self, new: list[str]) -> None:
        """Align words together; None for those whose bytes a tokenizer changes. Only the last may end with white space."""
        tokens = self.encode("".join(new))
        if tokens is None:
            if len(new) == 1:
                self.known[new[0]] = None
            else:
                self.learn(new[: len(new) // 2])
                self.learn(new[len(new) // 2 :])
            return
        ends = self.ends(tokens)
        groups, closed = fragment(*tokens, *ends).groups(), np.intersect1d(*ends, assume_unique=True)
        after = (np.searchsorted(closed, np.cumsum(list(map(len, map(str.encode, new))))) + 1).tolist()
        self.known.update(zip(new, [groups[i] if k - i == 1 else ";".join(groups[i:k]) for i, k in zip([0, *after], after)]))

    def groups(self, texts: list[str]) -> list[str | None]:
        """Groups of each text, joined word by word. None if it is empty or either tokenizer doesn't give back its bytes."""
        if len(self.known) >= CACHED:
            self.known.clear()
        cut = [words(" " + text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        last = {found[-1] for found in cut if found and found[-1][-1].isspace()} & new
        for together in ([word] for word in last):
            self.learn(together)
        new = list(new - last)
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self.learn(new[start : start + LEARNED_AT_ONCE])
        parts = (list(map(self.known.__getitem__, found)) for found in cut)
        return [None if not part or None in part else ";".join(part) for part in parts]

    def links(self, group: str) -> tuple[int, int, list[int]]:
        """Numbers of A and B tokens in a group, and each pair whose bytes overlap: A's id in the upper half of a word."""
        a, b = ([int(i) for i in ids.split(",")] for ids in group.split("|"))
        if len(a) == 1 or len(b) == 1:  # one token covers the whole group
            return len(a), len(b), [i << 32 | j for i in a for j in b]
        a_ends, b_ends = self.ends((a, b))
        pairs, i, j = [], 0, 0
        while i < len(a):
            pairs.append(a[i] << 32 | b[j])
            i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
        return len(a), len(b), pairs


@lru_cache(maxsize=1)
def aligner(ranks_file: str, model_file: str) -> Aligner:
    """One for each Python worker."""
    return Aligner(ranks_file, model_file)


def pieces(text: str, size: int) -> Iterator[tuple[int, str]]:
    """A text with a space in front, in pieces of ``size`` bytes or a little more, each with its offset. No token crosses the cuts."""
    held, length, at = [], 0, 0
    for word in words(" " + text):
        held.append(word)
        length += len(word.encode())
        if length >= size:
            yield at, "".join(held)
            held, length, at = [], 0, at + length
    if held:
        yield at, "".join(held)


def range_fragments(tokens: Tokens, ends: tuple[np.ndarray, np.ndarray], start: int, size: int) -> Iterator[tuple[int, Fragment]]:
    """Tokens of a piece dealt to the byte ranges of its text in which they end, whether or not a group ends there too."""
    (a, b), (a_ends, b_ends), i, j = tokens, ends, 0, 0
    for here in np.unique((np.concatenate(ends) - 1) // size).tolist():
        k, m = (int(np.searchsorted(e, (here + 1) * size, "right")) for e in ends)
        yield max(start, here * size), fragment(a[i:k], b[j:m], a_ends[i:k], b_ends[j:m])
        i, j = k, m


_TEXTS = "row bigint, start bigint, text string"
_FRAGMENTS = "row bigint, start bigint, ok boolean, head_a array<int>, head_b array<int>, closed string, tail_a array<int>, tail_b array<int>"


def _packed(row: int, start: int, f: Fragment | None) -> tuple:
    if f is None:
        return row, start, False, [], [], None, [], []
    return row, start, True, *f.head, None if f.closed is None else ";".join(f.closed), *f.tail


def _unpacked(r) -> Fragment:
    return Fragment((list(r.head_a), list(r.head_b)), None if r.closed is None else [r.closed] if r.closed else [], (list(r.tail_a), list(r.tail_b)))


def align_long(texts: DataFrame, files: tuple[str, str], range_bytes: int) -> DataFrame:
    """``row, groups`` of ``row, text`` for texts of any length, spread over the cluster by byte ranges.

    Ranges join ``FAN_IN`` at a time until one is left of each text. ``groups`` is null where a tokenizer
    doesn't give back the bytes.
    """
    columns = [c.split()[0] for c in _FRAGMENTS.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for start, piece in pieces(text, range_bytes):
                    yield pd.DataFrame([(row, start, piece)], columns=["row", "start", "text"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with_words = aligner(*files)
        for batch in batches:
            for row, start, piece in batch.itertuples(index=False):
                tokens = with_words.encode(piece)
                found = range_fragments(tokens, with_words.ends(tokens, start), start, range_bytes) if tokens else [(start, None)]
                yield pd.DataFrame([_packed(row, at, f) for at, f in found], columns=columns)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("start")
        whole = reduce(add, map(_unpacked, group.itertuples())) if group["ok"].all() else None
        return pd.DataFrame([_packed(group["row"].iloc[0], group["start"].iloc[0], whole)], columns=columns)

    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    spread = texts.mapInPandas(cut, _TEXTS).repartition("row", "start")
    fragments, span = stored(spread.mapInPandas(encode, _FRAGMENTS), "fragments"), range_bytes
    while True:
        fragments = stored(fragments.groupBy("row", F.expr(f"start div {span}")).applyInPandas(join, _FRAGMENTS), "fragments")
        if span > longest:
            break
        span *= FAN_IN
    ends = [F.array_join(F.col(c).cast("array<string>"), ",") for c in ("head_a", "head_b")]
    head = F.concat_ws("|", *ends)
    return fragments.select("row", F.when(F.col("ok"), F.concat_ws(";", head, F.nullif("closed", F.lit("")))).alias("groups"))


def _few_rows(batch: pa.RecordBatch, n: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Views of a batch, so that only a few of its texts become Python objects at a time."""
    return (batch.slice(start, n) for start in range(0, batch.num_rows, n))


def _occurrences(rows: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different groups of some rows, then for each occurrence in order its row and its place among them."""
    found = pc.split_pattern(rows["groups"], ";")
    groups = found.flatten().dictionary_encode()
    return groups.dictionary.to_pylist(), pc.list_parent_indices(found).to_numpy(), groups.indices.to_numpy().astype(np.int64)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``, each as long as ``sizes`` says."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _members(chosen: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the members of ``chosen`` stretches of an array, and which choice each of them comes from."""
    n = sizes[chosen]
    choice = np.repeat(np.arange(len(chosen)), n)
    first = (np.cumsum(sizes) - sizes)[chosen] - (np.cumsum(n) - n)
    return first[choice] + np.arange(len(choice)), choice


def _linked(groups: list[str], links: Callable[[str], tuple[int, int, list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of A tokens, B tokens and links of each group, and all their pairs in a row."""
    found = list(map(links, groups))
    numbers = np.array([(n_a, n_b, len(pairs)) for n_a, n_b, pairs in found], np.int64).reshape(-1, 3)
    return numbers, np.fromiter(chain.from_iterable(pairs for *_, pairs in found), np.int64)


def aligned_documents(
    docs: DataFrame, ranks_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
    range_bytes: int = RANGE_BYTES, common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Alignment of every text, and how usual its token pairs are in all of ``docs``.

    ``ranks_file`` (a ``.tiktoken`` file, tokenizer A) and ``model_file`` (sentencepiece, tokenizer B) must be
    readable on all executors. A reads the text with a space in front, which B adds itself. Returns one row for
    every row of ``docs``: ``doc_id``, ``groups`` (``a1,a2|b1;a3|b2``), numbers of tokens ``n_a, n_b``, of
    ``n_groups`` and of ``n_links``, the A-B pairs of tokens that share bytes. The count of a pair of ids is
    the number of rows that link it: ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    that no other pair with the same A id exceeds.

    Null and empty texts, and texts whose bytes a tokenizer changes, have null groups and zeros. Repeated rows
    count each. Other columns are ignored. The ``common_pairs`` most frequent pairs are counted where the text
    is; others are looked up by a join.

    Aligned texts are wide. Where executors have little memory outside the heap, lower
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` until the result is evaluated; ``ROWS_AT_ONCE`` costs no time.
    """
    files = ranks_file, model_file
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.octet_length("text") > range_bytes
    kept = stored(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    joined = stored(kept.select("row", "doc_id").join(align_long(kept.select("row", "text"), files, range_bytes), "row"), "long-aligned")
    kind = docs.schema[id_col].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chain.from_iterable(map(_few_rows, batches)):
            texts, start = rows["text"].to_pylist(), 0
            for _, some in groupby(texts, key=lambda text, sizes=accumulate(map(len, texts)): next(sizes) // AT_ONCE):
                found = aligner(*files).groups(list(some))
                groups = pa.array([groups or None for groups in found], pa.string())
                yield pa.RecordBatch.from_arrays([rows["doc_id"].slice(start, len(found)), groups], names=["doc_id", "groups"])
                start += len(found)

    # alignment takes most of the time, so its result is kept for both passes below
    short = rows.where(~is_long).mapInArrow(align, f"doc_id {kind}, groups string")
    aligned = stored(short.union(joined.select("doc_id", "groups")), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner(*files).known.clear()  # words are aligned by now
        links = lru_cache(CACHED)(aligner(*files).links)
        for batch in batches:
            counts = Counter()
            for rows in _few_rows(batch, COUNTED_AT_ONCE):
                groups, row, group = _occurrences(rows)
                if not groups:
                    continue
                numbers, pairs = _linked(groups, links)
                ids, pair = np.unique(pairs, return_inverse=True)
                row, group = np.divmod(np.unique(row * len(groups) + group), len(groups))  # a group counts once a row
                at, choice = _members(group, numbers[:, 2])
                once = np.unique(row[choice] * len(ids) + pair[at]) % len(ids)  # so does a pair of several groups
                counts.update(dict(zip(ids.tolist(), np.bincount(once, minlength=len(ids)).tolist())))
            found = [pa.array(np.fromiter(column, np.int64, len(counts))) for column in (counts.keys(), counts.values())]
            yield pa.RecordBatch.from_arrays(found, names=["pair", "docs"])

    pairs = stored(aligned.select("groups").mapInArrow(count, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs")), "token-pairs")
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counted = stored(pairs.withColumn("best", F.col("docs") == most), "token-pairs")
    common = counted.orderBy(F.desc("docs"), "pair").limit(common_pairs).toArrow().sort_by("pair")
    table = [common[c].to_numpy() for c in ("pair", "docs", "best")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner(*files).known.clear()
        links = lru_cache(CACHED)(aligner(*files).links)
        # one more entry for what a search finds that ends behind the last pair
        known, known_docs, known_best = (np.append(column, last) for column, last in zip(table, (-1, 0, False)))
        for rows in chain.from_iterable(_few_rows(batch, COUNTED_AT_ONCE) for batch in batches):
            groups, row, group = _occurrences(rows)
            n_groups = np.bincount(row, minlength=rows.num_rows)
            numbers, pairs = _linked(groups, links)
            at = np.searchsorted(known[:-1], pairs)
            found = known[at] == pairs
            of_pairs = np.stack([known_best[at] * found, known_docs[at] * found, ~found], axis=1)
            of_groups = np.hstack([numbers, _sums(of_pairs, numbers[:, 2])])
            *sums, n_rare = _sums(of_groups[group], n_groups).T
            others = pairs[~found][_members(group, of_groups[:, -1])[0]]
            ends = pa.array(np.append(0, np.cumsum(n_rare)), pa.int32())
            columns = [rows["doc_id"], rows["groups"], *map(pa.array, (n_groups, *sums)), pa.ListArray.from_arrays(ends, pa.array(others))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "groups", "n_groups", "n_a", "n_b", "n_links", "n_best", "count_sum", "rare"])

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = f"doc_id {kind}, groups string, n_groups bigint, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>"
    measured = aligned.mapInArrow(measure, schema)
    if len(table[0]) < common_pairs:
        return measured.select("doc_id", "groups", *numbers)
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()), "measured")
    looked_up = (
        measured.select("row", F.explode("rare").alias("pair")).join(counted, "pair").groupBy("row")
        .agg(F.count_if("best").alias("more_best"), F.sum("docs").alias("more_docs"))
    )
    return measured.join(looked_up, "row", "left").select(
        "doc_id", "groups", *numbers[:4],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_docs", F.lit(0))).alias("count_sum"),
    )
