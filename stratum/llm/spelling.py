"""Spelling variants: words one edit apart, found through FM-indexes over blocks of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.tables import stored

BLOCK_WORDS = 1 << 14  #: words in an index, about
SAMPLED = 64  #: sampled words for each block, from which the bounds of the blocks are taken
RUNS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in every text, repeats included, with only A-Z lower-cased. Null texts have none."""
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(RUNS), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


class WordIndex:
    """FM-index of words that extends matches from their beginnings towards their ends.

    The words stand reversed behind delimiters in one cyclic text, since an FM-index extends to the left. A
    match is an interval of sorted suffix ranks. The other direction is an index of reversed words.
    """

    def __init__(self, words: list[str]):
        self.alphabet, text = np.unique(_code_points("\0" + "\0".join(w[::-1] for w in words)), return_inverse=True)
        self.size, self.words = len(text), len(words)
        ranks, order, ahead = text, np.argsort(text, kind="stable"), 1
        while ranks.max() < self.size - 1:
            keys = ranks * self.size + np.roll(ranks, -ahead)
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(self.size, np.int64)
            ranks[order] = np.concatenate(([0], np.cumsum(np.diff(keys[order]) > 0)))
            ahead *= 2
        self.before = text[order - 1]  # the Burrows-Wheeler transform
        self.steps = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.word_at = (np.cumsum(text == 0) - 1)[order[: self.words]]

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter each; those of unknown letters (-1) are empty."""
        return tuple(np.searchsorted(self.steps, codes * (self.size + 1) + x) for x in (low, high))

    def followers(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that continues each interval: number of the interval, letter, new interval."""
        spans, which = np.unique(np.stack((low, high)), axis=1, return_inverse=True)
        lengths = spans[1] - spans[0]
        span = np.repeat(np.arange(len(lengths)), lengths)
        rows = np.arange(len(span)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + spans[0][span]
        found = np.unique(span * len(self.alphabet) + self.before[rows])
        span, letter = np.divmod(found, len(self.alphabet))
        span, letter = span[letter > 0], letter[letter > 0]
        new_low, new_high = self.extend(letter, spans[0][span], spans[1][span])
        first, last = np.searchsorted(span, which), np.searchsorted(span, which, "right")
        source = np.repeat(np.arange(len(which)), last - first)
        at = np.arange(len(source)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[source]
        return source, letter[at], new_low[at], new_high[at]

    def one_edit_away(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number in the index) that differ by one edit behind the first ``exact`` letters."""
        lengths = np.array([len(w) for w in words])
        points = _code_points("".join(words))
        codes = np.searchsorted(self.alphabet, points)
        codes = np.append(np.where(np.append(self.alphabet, 0)[codes] == points, codes, -1), -1)
        starts = np.cumsum(lengths) - lengths
        found = []

        def finish(query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Match what is left of each query, and the delimiter behind it."""
            while len(query):
                ended = at == lengths[query]
                low, high = self.extend(np.where(ended, 0, codes[starts[query] + at]), low, high)
                found.append((query[hit := ended & (low < high)], self.word_at[low[hit]]))
                query, at, low, high = (x[~ended & (low < high)] for x in (query, at + 1, low, high))

        query = np.arange(len(words))
        low, high, at = np.zeros(len(words), np.int64), np.full(len(words), self.words), np.zeros(len(words), np.int64)
        while len(query):
            free = at >= exact[query]
            some, place, lo, hi = query[free], at[free], low[free], high[free]
            if len(some):
                inside, letter = place < lengths[some], codes[starts[some] + place]
                last = np.where(place > exact[some], codes[starts[some] + place - 1], -2)
                # of equal letters in a row only the first is left out, and none is put in behind its like
                drop = inside & (letter != last)
                source, new, new_low, new_high = self.followers(lo, hi)
                put, swap = new != last[source], inside[source] & (new != letter[source])
                finish(*map(np.concatenate, zip(
                    (some[drop], place[drop] + 1, lo[drop], hi[drop]),
                    (some[source[put]], place[source[put]], new_low[put], new_high[put]),
                    (some[source[swap]], place[source[swap]] + 1, new_low[swap], new_high[swap]),
                )))
            going = at < lengths[query]
            query, at, low, high = query[going], at[going], low[going], high[going]
            low, high = self.extend(codes[starts[query] + at], low, high)
            query, at, low, high = (x[low < high] for x in (query, at + 1, low, high))
        pairs = np.unique(np.concatenate([q * self.words + w for q, w in found] or [np.zeros(0, np.int64)]))
        return np.divmod(pairs, self.words)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def _block(bounds: list[str], key: Column) -> Column:
    """Number of the block that ``key`` falls into, by binary search in the first words of the blocks."""
    starts, steps = F.lit(bounds), F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= key, at + step).otherwise(at))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, near, near_n`` for ``word, n``: how many words are one edit away, and the most frequent of them.

    An edit leaves either half of a word as it is. So each word is looked up twice: its first half exactly and
    one error behind it, and its second half exactly and one error before it, in reversed words. The sorted
    vocabulary is cut into blocks with an index each. A word goes only to the blocks that hold its exact half,
    and the index and its queries pass through a task in batches. Of equally frequent words the smallest counts.
    """
    half = F.expr("char_length(word) div 2")
    both = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(0).alias("way"), F.col("word").alias("key"), half.alias("exact")),
        F.struct(F.lit(1).alias("way"), F.reverse("word").alias("key"), (F.char_length("word") - half).alias("exact")),
    )).alias("k")).select("word", "n", "k.*")
    rate = max(1, block_words // SAMPLED)
    sample = both.where(F.pmod(F.xxhash64("key"), F.lit(rate)) == 0).select("way", "key").collect()
    first = [[""] + sorted(r["key"] for r in sample if r["way"] == way)[SAMPLED::SAMPLED] for way in (0, 1)]

    def block(key: Column) -> Column:
        return F.when(F.col("way") == 0, _block(first[0], key)).otherwise(_block(first[1], key) + len(first[0]))

    begins = F.expr("left(key, cast(exact as int))")
    indexed = both.select("word", "n", "key", "exact", F.lit(0).alias("asks"), block(F.col("key")).alias("block"))
    asking = both.select("word", "n", "key", "exact", F.lit(1).alias("asks"), F.explode(F.sequence(
        block(begins), block(F.concat(begins, F.lit("\U0010ffff")))
    )).alias("block"))
    reversed_from = len(first[0])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, index, number = [], None, None
        for batch in batches:
            for (here, asks), rows in batch.groupby(["block", "asks"]):
                if here != number:
                    parts, index, number = [], None, here
                if not asks:
                    parts.append(rows)
                    continue
                if not parts:
                    continue  # the block has no word
                if index is None:
                    held = pd.concat(parts)
                    index, names, counts = WordIndex(held["key"].tolist()), held["word"].to_numpy(), held["n"].to_numpy()
                query, near = index.one_edit_away(rows["key"].tolist(), rows["exact"].to_numpy(np.int64))
                found = pd.DataFrame({"word": rows["word"].to_numpy()[query], "near": names[near], "near_n": counts[near]})
                if here >= reversed_from:  # pairs with the same first half were found there
                    found = found[np.array([not v.startswith(w[: len(w) // 2]) for w, v in zip(found["word"], found["near"])], bool)]
                best = found.sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", sort=False)
                yield best.agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first")).reset_index()

    blocks = len(first[0]) + len(first[1])
    found = (
        indexed.union(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks")
        .mapInPandas(search, "word string, n_near bigint, near string, near_n bigint")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def spelling_variants(runs: DataFrame, min_length: int = 5, min_count: int = 3, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words that are variants of more frequent ones: ``word, form, root, n, n_near, form_n``.

    ``runs`` has a row with a ``word`` for each occurrence. Words count from ``min_length`` code points and
    ``min_count`` occurrences ``n`` on. Two are near if one inserted, deleted or replaced code point makes them
    equal. The ``form`` of a word is its most frequent near word (of several the smallest), if that is at least
    twice as frequent; ``root`` is where forms lead in the end, or the word itself. Null words don't count, and
    other columns are ignored.
    """
    words = stored(
        runs.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count),
        "words",
    )
    near = near_words(words, block_words)
    related = stored(words.join(near, "word", "left").withColumn("form", F.expr("if(near_n >= 2 * n, near, null)")), "near-words")
    roots = related.where("form is not null").select("word", F.col("form").alias("root"))
    changed = True
    while changed:  # each pass doubles the steps taken; a form is twice as frequent, so there are few
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = stored(roots.join(further, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")
        ), "word-roots")
        changed = bool(moved.where("moved").limit(1).count())
        roots = moved.select("word", "root")
    return related.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr("if(form is null, null, near_n)").alias("form_n"),
    )
