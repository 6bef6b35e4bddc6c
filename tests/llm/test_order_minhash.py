"""Order MinHash fingerprints: equal for equal texts, alike for small edits, sensitive to order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stratum.llm import order_minhash as om

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ri", "tu", "se") for b in ("lo", "mi", "na", "ve") for c in ("n", "st", "r", "x")]


def text_of(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def signed(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r["doc_id"]: r for r in om.fingerprints(rows).collect()}


def share(a, b):
    return len(set(a["signature"]) & set(b["signature"])) / max(len(a["signature"]), len(b["signature"]), 1)


def test_likeness_follows_edits_and_order(spark):
    base = text_of(1, 400)
    halves = base[len(base) // 2 :] + " " + base[: len(base) // 2]
    pieces = base.split(" ")
    shuffled = " ".join(random.Random(3).sample(pieces, len(pieces)))
    got = signed(spark, [base, base, base.replace("balon", "balom", 1), halves, shuffled, text_of(2, 400)])
    assert got[0]["fingerprint"] == got[1]["fingerprint"]
    small, turned, mixed, other = (share(got[0], got[i]) for i in (2, 3, 4, 5))
    assert small > 0.8 > turned > mixed
    assert small > 0.8 > other


def test_defined_for_odd_texts(spark):
    got = signed(spark, [None, "", "ab", "ab", "ba", "a" * 5000, "a" * 5001, "\U0001f600" * 9, " \n "])
    assert got[0]["fingerprint"] == got[1]["fingerprint"] == ""
    assert got[2]["fingerprint"] == got[3]["fingerprint"] != got[4]["fingerprint"]
    assert all(len(got[i]["fingerprint"]) >= 6 for i in range(2, 9))


def test_parts_and_chunks_make_the_same_signature_as_the_whole(spark, monkeypatch):
    texts = [text_of(i, n) for i, n in enumerate((0, 1, 2, 3, 10, 60, 300, 900))] + ["é" * 40 + text_of(9, 50), "a" * 700]
    whole = signed(spark, texts)
    rows = spark.createDataFrame([(i, t, t[: len(t) // 3] + "!" + t, len(t) // 3) for i, t in enumerate(texts)], "doc_id bigint, text string, revised string, same int")
    revised = signed(spark, [t[: len(t) // 3] + "!" + t for t in texts])
    monkeypatch.setattr(om, "CHUNK", 100)
    for r in om.with_revision(rows, "text", "revised", "same").collect():
        assert r["signature"] == whole[r["doc_id"]]["signature"]
        assert r["revised_signature"] == revised[r["doc_id"]]["signature"]


def test_empty_table_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, "one text with words", "x", 2)], "doc_id bigint, text string, signature string, _kmers int")
    assert om.fingerprints(rows).count() == 1
    assert om.fingerprints(rows.where("false")).count() == 0


def test_likeness_column(spark):
    rows = spark.createDataFrame([([], []), ([1, 2], [2, 3]), ([1], [1]), ([], [5])], "a array<bigint>, b array<bigint>")
    assert [r[0] for r in rows.select(om.likeness("a", "b")).collect()] == [1.0, 0.5, 1.0, 0.0]


def test_no_python_worker(spark):
    plan = om.fingerprints(spark.createDataFrame([(1, "a")], "doc_id bigint, text string").select(F.col("doc_id"), "text"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
