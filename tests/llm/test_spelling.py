"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from stratum.llm.spelling import WordIndex, spelling_variants, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def brute(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, around in near.items():
        best = min(around, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def got(df) -> dict:
    rows = df.collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("letters,block_words", [("ab", 64), ("abcé", 200), ("abcdefghij", 1 << 14)])
def test_equals_comparing_all_pairs(spark, letters, block_words):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.choice((4, 5, 5, 6, 7, 8)))) for _ in range(500)]
    runs = [w for w in words for _ in range(rng.choice((1, 2, 3, 4, 7, 15, 40)))]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    df = spark.createDataFrame([(w, 1) for w in runs] + [(None, 1)] * 5, "word string, n int")
    assert got(spelling_variants(df, block_words=block_words)) == brute(counts)


def test_very_long_words_and_no_words(spark):
    long = "ab" * 700 + "q"
    runs = [long] * 9 + [long[:900] + long[901:]] * 3 + ["a" * 1500] * 3 + ["a" * 1499] * 8
    df = spark.createDataFrame([(w,) for w in runs], "word string")
    assert got(spelling_variants(df)) == brute(Counter(runs))
    assert spelling_variants(df.where("false")).count() == 0


def test_index_finds_words_behind_an_exact_part():
    index = WordIndex(["karte", "kanne", "karren", "tarte", "kart"])
    query, near = index.one_edit_away(["karte", "kasten"], np.array([2, 3]))
    assert list(zip(query.tolist(), near.tolist())) == [(0, 4)]  # karte-tarte differ in the exact part


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Größe GRÖSSE 3x! it's", "w"), (2, None, "w"), (3, "", "w")], "doc_id int, text string, word string")
    assert sorted((r["doc_id"], r["word"]) for r in word_runs(docs).collect()) == sorted((1, w) for w in ("größe", "grÖsse", "x", "it", "s"))
