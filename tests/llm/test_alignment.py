"""Token alignment against a plain comparison of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from stratum.llm import alignment, queries
from stratum.llm.alignment import Fragment, aligned_documents, aligner, fragment, range_fragments

DIR = os.environ.get("TOKENIZER_DIR")
FILES = (f"{DIR}/byte_bpe_50k.tiktoken", f"{DIR}/piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not DIR, reason="TOKENIZER_DIR names no tokenizer files")

ODD = [
    None, "", " ", "a", "  two  spaces ", "tabs\tand\nlines \n\n end", "it's <|endoftext|> </s>", "naïve café, 北京 大学", "▁marked", "　wide",
    "x" * 400, "same words again", "same words again", "emoji \U0001f600\U0001f600 ok", "1234567 89.10",
]


def whole(text: str | None):
    """Groups and links of a text, from both tokenizers run over all of it at once."""
    known = aligner(*FILES)
    if not text or (tokens := known.encode(" " + text)) is None:
        return None
    (a, b), (a_ends, b_ends) = tokens, known.ends(tokens)
    links = [
        (i, j) for i, end, size in zip(a, a_ends, (len(known.a_bytes[i]) for i in a))
        for j, other, length in zip(b, b_ends, (len(known.b_bytes[j]) for j in b)) if end - size < other and other - length < end
    ]
    groups, last = [], 0
    for end in sorted({*a_ends} & {*b_ends}):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
        last = end
    return len(a), len(b), groups, links


@pytest.mark.parametrize("options", [{}, {"range_bytes": 7, "common_pairs": 20}])
def test_equals_whole_texts(spark, options):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choices(["the", "Straße", "unusual", "tokens,", "x1", "", "aligned"], k=60)) for _ in range(5)]
    found = [whole(t) for t in texts]
    docs = Counter(link for f in found if f for link in set(f[3]))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    df = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id int, text string, n_a int")
    rows = {r["doc_id"]: r for r in aligned_documents(df, *FILES, **options).collect()}
    assert len(rows) == len(texts)
    for i, f in enumerate(found):
        r = rows[i]
        numbers = (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"])
        if f is None:
            assert r["groups"] is None and numbers == (0,) * 6
        else:
            n_a, n_b, groups, links = f
            assert r["groups"] == ";".join(groups)
            assert numbers == (n_a, n_b, len(groups), len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links))


def test_empty_table(spark):
    assert aligned_documents(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\tab.'1é大▁ "), st.characters(codec="utf-8", exclude_characters="\0")), max_size=40))
def test_word_by_word_equals_whole(text):
    found = whole(text)
    assert aligner(*FILES).groups([text, "other words"])[0] == (found and ";".join(found[2]))


token_ends = st.lists(st.integers(1, 60), unique=True, max_size=30).map(lambda ends: sorted({*ends, 61}))


@settings(max_examples=200, deadline=None)
@given(token_ends, token_ends, st.integers(1, 30), st.data())
def test_fragments_join_in_any_grouping(a_ends, b_ends, size, data):
    tokens = list(range(len(a_ends))), list(range(100, 100 + len(b_ends)))
    ends = np.array(a_ends), np.array(b_ends)
    parts: list[Fragment] = [f for _, f in range_fragments(tokens, ends, 0, size)]
    expected = fragment(*tokens, *ends).groups()
    assert reduce(add, parts).groups() == expected
    while len(parts) > 1:  # neighbours join in an order drawn at random
        i = data.draw(st.integers(0, len(parts) - 2))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert parts[0].groups() == expected


def test_few_rows_of_a_batch_are_held_at_a_time():
    rows = pa.RecordBatch.from_pydict({"groups": [f"{i}|{i}" for i in range(1000)]})
    views = list(alignment._few_rows(rows))
    assert max(view.num_rows for view in views) == alignment.ROWS_AT_ONCE
    assert pa.Table.from_batches(views).equals(pa.Table.from_batches([rows]))


def test_groups_that_recur_become_python_objects_once():
    rows = pa.RecordBatch.from_pydict({"groups": ["1|2;3|4;1|2", None, "3|4;3|4", "5|6"]})
    groups, row, group = alignment._occurrences(rows.slice(1))
    assert groups == ["3|4", "5|6"] and row.tolist() == [1, 1, 2] and group.tolist() == [0, 0, 1]
    groups, row, group = alignment._occurrences(rows)
    assert groups == ["1|2", "3|4", "5|6"] and row.tolist() == [0, 0, 0, 2, 2, 3] and group.tolist() == [0, 1, 0, 1, 1, 2]


def test_aligned_documents_reach_python_few_at_a_time(spark, tmp_path):
    spark.range(1000).selectExpr("id AS doc_id", "'same words' AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get(queries.BATCH_ROWS)
    try:
        aligned = queries.aligned_tokens(spark, str(tmp_path), DIR)
        assert aligned.where("n_a = 2").count() == 1000
        sizes = spark.range(1000, numPartitions=1).mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n bigint"
        )
        assert max(r["n"] for r in sizes.collect()) == alignment.ROWS_AT_ONCE
    finally:
        spark.conf.set(queries.BATCH_ROWS, before)
