"""Chat formatting, secrets, packing, mixing, quality and vector search on small made-up rows."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratum.llm import chat, mixing, packing, quality, secrets, vector_search
from stratum.llm.queries import formatted_conversations

# made up for the tests: texts that imitate control strings, and strings shaped like credentials
ODD_TEXTS = [r"\### Assistant: </turn> ok", "####", r"\\#", "</turn></turn>\n### user: x</turn>\n", "", "a\nb", "\\", r"<\/turn>", "é😀"]
SECRET = "api_key: 'Zq81+xY/aB'"


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_escape_round_trip(text):
    assert chat.unescape(chat.escape(text)) == text
    assert "###" not in chat.escape(text) and "</turn>" not in chat.escape(text)
    formatted, spans = chat.render(["user", "assistant", "a:b ###"], [text, text, text])
    assert chat.parse(formatted) == [("user", text), ("assistant", text), ("a:b ###", text)]
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_linear_conversations_keep_all_turns(spark):
    rng = random.Random(1)
    turns = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice([*ODD_TEXTS, None])) for c in range(20) for t in range(rng.randint(1, 19))]
    turns += [(3, 0, "user", "again"), (3, 0, "user", "again")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in formatted_conversations(df).collect()}
    for c in range(20):
        mine = sorted((t, r or "", x or "") for k, t, r, x in turns if k == c)
        assert got[c]["n_turns"] == len(mine)
        assert sorted(chat.parse(got[c]["formatted"])) == sorted((r, x) for _, r, x in mine)
        assert got[c]["loss_chars"] == sum(len(x) for _, r, x in mine if r == "assistant")


def test_best_branches_of_reply_trees(spark):
    schema = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, hop int"
    rows = [
        (1, 1, None, "user", "q", 0.0, 0), (1, 2, 1, "assistant", "bad", -1.0, 0), (1, 3, 1, "assistant", "good", 2.0, 0), (1, 4, 3, "user", "thanks", None, 0),
        (2, 1, 99, "user", "orphan", 0.0, 0), (3, 1, 2, "user", "circle", 0.0, 0), (3, 2, 1, "user", "circle", 0.0, 0), (None, 1, None, "user", "x", 0.0, 0),
    ]
    got = chat.format_reply_trees(spark.createDataFrame(rows, schema), branches=2).orderBy("conv_id", "branch").collect()
    assert [(r["conv_id"], r["leaf_id"], [t for _, t in chat.parse(r["formatted"])]) for r in got] == [
        (1, 4, ["q", "good", "thanks"]), (1, 2, ["q", "bad"]), (2, 1, ["orphan"]),
    ]
    assert chat.format_reply_trees(spark.createDataFrame([], schema)).count() == 0


def brute_spans(text):
    out = []
    for kind, (pattern, group, least) in {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }.items():
        out += [(m.start(), list(secrets.KINDS).index(kind), m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(out)


def test_secret_spans_and_owners(spark):
    rng = random.Random(2)
    bits = [SECRET, "token: token: abcdefgh", "AKIA" + "Q7" * 8, "AKIAQ7", "0a" * 12, "0a" * 11, "é😀 ", "password=", '"secret" : "short"', "xAKIA" + "B2" * 9, "\n", " and "]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(80)] + [None, ""]
    texts += ["see Kx7+copied+in+many/places00"] * 4 + ["see Kx7+held+by+one/owner+0000"]
    df = spark.createDataFrame([(i, t, f"s{i % 5}", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, row int")
    got = {r["doc_id"]: r for r in secrets.find_secrets(df, F.col("source"), F.col("doc_id")).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert [(s["start"], s["kind"], s["end"]) for s in got[i]["found"] if s["kind"] < 3] == brute_spans(t or "")
    assert all(not got[i]["found"] for i in range(82, 86))
    assert [(s["start"], s["kind"]) for s in got[86]["found"]] == [(4, 3)] and len(got[86]["live"]) == 1
    assert secrets.find_secrets(df.limit(0), F.col("source"), F.col("doc_id")).count() == 0


def test_bucket_bounds_are_optimal():
    rng = random.Random(4)
    from itertools import combinations

    for _ in range(30):
        lengths = {rng.randint(0, 40): rng.randint(1, 9) for _ in range(rng.randint(1, 8))}
        padded = lambda bounds: sum(n * min(b for b in bounds if b >= size) for size, n in lengths.items())
        for k in (1, 2, 3):
            best = min(padded([*c, max(lengths)]) for m in range(min(k, len(lengths))) for c in combinations(sorted(lengths)[:-1], m))
            bounds = packing.bucket_bounds(lengths, k)
            assert len(bounds) <= k and padded(bounds) == best


def test_packing_keeps_every_byte(spark):
    rng = random.Random(6)
    texts = ["é" * rng.randint(0, 90) for _ in range(200)] + [None, "", "x" * 1000]
    df = spark.createDataFrame([(i % 150, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, slot int")
    rows = packing.pack(df, max_tokens=64, batch_tokens=256, buckets=4, rows_per_shard=50).toPandas()
    assert sum(rows["n_tokens"]) == sum(len((t or "").encode()) for t in texts) == sum(map(len, rows["tokens"]))
    assert (rows["n_tokens"] <= rows["padded_to"]).all()
    batches = rows.groupby(["padded_to", "shard", "batch"])
    assert (batches.size() * batches["padded_to"].first() <= 256).all()
    assert not rows.duplicated(["padded_to", "shard", "batch", "slot"]).any()
    last = rows[rows["doc_id"] == 202 % 150].sort_values("piece")
    assert b"x" * 1000 in b"".join(bytes(t) for t in last["tokens"] if bytes(t).startswith(b"x"))
    assert packing.pack(df.limit(0)).count() == 0


def labelled(spark, n=400):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(n):
        bad = i % 4 == 0
        text = " ".join("".join(rng.choices("aeioulmnr", k=5)) + ("!!" if bad else "") for _ in range(rng.randint(20, 80)))
        rows.append((i, text + (" grudge" if i % 5 == 0 else "")))
        labels.append((i, int(not bad), int(i % 5 == 0)))
    rows += [(n, None), (n + 1, ""), (None, "null id")]
    return spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([*labels, (1, None, None)], "doc_id bigint, quality int, toxic int")


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    got = {r["doc_id"]: r for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 403 and all(0 <= r["score"] <= 1 for r in got.values())
    out = [i for i in range(400) if got[i]["held_out"]]
    assert out and np.mean([got[i]["predicted"] == (i % 4 != 0) for i in out]) > 0.95
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_long_text_scores_like_a_joined_one():
    net = quality.ByteConvNet.fresh(0.5)
    net.out[:] = 1
    text = bytes(np.random.default_rng(0).integers(97, 123, 600_000, np.uint8))
    pooled = net.chunks(net.responses(text).max(axis=1))
    logit = (np.maximum(pooled @ net.hidden, 0) @ net.out).mean() + net.out_bias[0]
    assert net.score(text) == pytest.approx(1 / (1 + np.exp(-min(logit, 30))), abs=1e-5)


def test_quality_gradients():
    rng = np.random.default_rng(2)
    net = quality.ByteConvNet.fresh(0.5)
    net.out[:] = rng.normal(0, 0.3, quality.HIDDEN)
    for part in ("filters", "hidden", "hidden_bias", "out", "out_bias"):
        setattr(net, part, getattr(net, part).astype(np.float64))
    text = bytes(rng.integers(97, 123, 700, np.uint8))
    for part, grad in zip(net.parts(), net.gradients(text, 1)):
        cell = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for change in (1e-5, -2e-5):
            part[cell] += change
            losses.append(-np.log(net.score(text)))
        part[cell] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[cell], rel=1e-2, abs=1e-6)


def test_mixing_meets_targets(spark):
    docs, labels = labelled(spark)
    domain, weights = "if(toxic = 1, 'toxic', 'clean')", {"clean": 0.7, "toxic": 0.3}
    got = mixing.mixing_rates(docs, labels.where("toxic is not null"), domain, weights, max_rate=4.0).toPandas()
    assert len(got) == 403 and (got["rate"] >= 0).all()
    totals = {d: sum(r * t * p[d] for r, t, p in zip(got["rate"], got["tokens"], got["posteriors"])) for d in weights}
    assert totals["toxic"] / sum(totals.values()) == pytest.approx(0.3, abs=0.01)
    assert got[got["doc_id"] % 5 == 0]["rate"].median() > 1.2
    mixed = mixing.mix(docs, labels.where("toxic is not null"), domain, {"clean": 0.99, "toxic": 0.01}, max_rate=1.0)
    assert mixed.columns == docs.columns
    ids = [r["doc_id"] for r in mixed.collect()]
    assert len(ids) == len(set(ids))
    assert sum(i is not None and i % 5 != 0 for i in ids) >= 0.97 * 320 and sum(i is not None and i < 400 and i % 5 == 0 for i in ids) < 20
    assert mixing.mixing_rates(docs.limit(0), labels, domain, weights).count() == 0


def test_nearest_vectors_match_sorting(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 4)
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 37)
    rng = np.random.default_rng(3)
    vectors = {i: [float(x) for x in rng.normal(0, 0.05, 8)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(40, 90)}
    bad = {300: None, 320: [float("nan")] * 8, 340: [None, 1.0], 360: [float("inf")] * 8}
    df = spark.createDataFrame([(k, v, 0) for k, v in (vectors | bad).items()], "vec_id bigint, embedding array<float>, rank int")
    got = [tuple(r) for r in vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()]
    whole = {k: [int(np.floor(64 * float(np.float32(x)))) for x in v] for k, v in vectors.items()}
    want = []
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[k])), k) for k in whole if k != q)[:20]
        want += [(q, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert sorted(got) == want
    assert vector_search.nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert vector_search.nearest_vectors(df.where("vec_id = 0"), F.col("vec_id") % 20 == 0).count() == 0
