"""Exact, near, line and string deduplication against brute force on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from stratum.llm.components import connected_components
from stratum.llm.exact_dedup import exact_duplicates
from stratum.llm.lines import drop_recurring_lines
from stratum.llm.near_dedup import drop_near_duplicates, fingerprint_links, list_roots, near_duplicates, simhash
from stratum.llm.repeats import remove_repeats
from stratum.llm.tables import left_join_few, stored

SCHEMA = "doc_id bigint, text string, lang string, fingerprint string, row int, bucket int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, prefixes of each other, blanks, a null and a very long one."""
    rng = random.Random(3)
    plain = [words(rng, rng.randint(0, 120)) for _ in range(60)]
    long = words(rng, 40_000)
    out = plain + plain[:20] + [plain[1]] * 30 + [t[: len(t) // 2] for t in plain[:10]] + [long, long, long + "x", long[:-1] + "ü"]
    out += [t.replace(" ", "  ", 1) for t in plain[20:30]] + [t + " end" for t in plain[30:50]]
    return [*out, None, None, "", " \n", "A b", "a B", "aaaa " * 300, "ab" * 700]


def rows(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None, "x", 1, 2) for i, t in enumerate(texts)], schema)


def test_exact_groups_match_plain_grouping(spark, texts):
    got = {r["doc_id"]: r for r in exact_duplicates(rows(spark, texts)).collect()}
    assert len(got) == len(texts)
    plain = [t or "" for t in texts]
    last, size = {t: i for i, t in enumerate(plain)}, Counter(plain)
    for i, t in enumerate(plain):
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (last[t], size[t], last[t] == i)
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def brute_simhash(text, n):
    w = text.encode().lower().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + n]), 42) for i in range(max(1, len(w) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_groups_match_all_pairs(spark, texts):
    got = {r["doc_id"]: r for r in near_duplicates(rows(spark, texts), 3, 2).collect()}
    prints = [brute_simhash(t or "", 3) for t in texts]
    part = list(range(len(texts)))
    for _ in texts:
        part = [min(part[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, part))} == {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()}
    stay = drop_near_duplicates(rows(spark, texts), 3, 2)
    assert stay.columns == rows(spark, texts).columns
    assert sorted(r["doc_id"] for r in stay.collect()) == sorted(set(part))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_of_close_fingerprints(bits):
    rng = np.random.default_rng(bits)
    members = rng.integers(0, 1 << 12, 300).astype(np.int64)
    part = members.copy()
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= bits
    for _ in members:
        part = np.where(near, part, 1 << 40).min(axis=1)
    assert (list_roots(members, bits) == part).all()


def test_spark_links_chain_across_lists(spark):
    # fingerprints two bits apart form a chain through all eight bytes
    chain = [sum(1 << b for b in range(2 * i)) for i in range(31)]
    df = spark.createDataFrame([(c,) for c in [*chain, -1]], "fingerprint bigint")
    parts = {r["node"]: r["root"] for r in connected_components(fingerprint_links(df, 2)).collect()}
    assert {parts.get(c, c) for c in [*chain, -1]} == {0, -1}


def test_simhash_of_short_texts():
    assert simhash(b" \t", 3) == 0 and simhash(b"", 3) == 0
    assert simhash(b"A b", 3) == simhash(b"a\nB", 3) != simhash(b"a b c", 3)


def brute_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = {}
    for k, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[k] = (bytes(c for c, g in zip(t, gone) if not g), len(t), spans)
    return out


@pytest.mark.parametrize("length,chunk", [(200, 1 << 20), (50, 4000), (50, 400), (21, 30)])
def test_repeated_strings_match_counts_of_all_strings(spark, texts, length, chunk, monkeypatch):
    monkeypatch.setattr("stratum.llm.repeats.CHUNK_BYTES", chunk)
    rng = random.Random(5)
    shared = [words(rng, 40), words(rng, 12)]
    mixed = [words(rng, rng.randint(0, 9)) + rng.choice(shared) + words(rng, rng.randint(0, 9)) for _ in range(60)]
    some = [t if t is None or len(t) < 50_000 else t[:9000] for t in texts] + mixed
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_spans"] or 0) for r in remove_repeats(rows(spark, some), length).collect()}
    assert got == brute_repeats(some, length)


def test_recurring_lines_go_but_one_copy_and_whole_copies_stay(spark):
    rng = random.Random(8)
    own = [[words(rng, 12) for _ in range(6)] for _ in range(12)]
    notice = "All rights reserved by company {} since 1999 in every country"
    texts = ["\n".join([*own[i], notice.format(i * 7), "Short line"]) for i in range(12)]
    texts += ["\n".join(own[0])] * 6 + [None, ""]
    docs = rows(spark, texts)
    got = drop_recurring_lines(docs)
    assert got.columns == docs.columns and got.count() == len(texts)
    got = {r["doc_id"]: r["text"] for r in got.collect()}
    assert notice.format(0) in got[0]
    assert "Short line" in got[0]
    assert all(got[i] == "\n".join(own[i]) for i in range(1, 12))
    assert all(got[i] == texts[i] for i in range(12, len(texts)))


def test_short_documents_lose_the_lines_around_their_own_text(spark):
    rng = random.Random(9)
    own = [words(rng, 9) for _ in range(8)]
    head, foot = words(rng, 15), words(rng, 15)
    long = "\n".join([head, *(words(rng, 12) for _ in range(5)), foot])
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(rows(spark, [long, *(f"{head}\n{t}\n{foot}" for t in own)])).collect()}
    assert got == {0: long} | {i: t for i, t in enumerate(own, 1)}


def test_code_keeps_its_braces_while_notices_go(spark):
    names = ["load", "store", "merge", "split", "count", "trim", "pack", "scan"]
    code = [f"int {n}(struct {n}_args *a)\n{{\n    {n}_all(a->{n});\n    if (!a)\n    {{\n        break;\n    }}\n    return 0;\n}}" for n in names]
    texts = [f"{c}\nAll rights reserved." for c in code]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(rows(spark, texts)).collect()}
    for i, text in enumerate(code):
        kept = got[i].split("\n")
        assert [line for line in text.split("\n") if line != "    if (!a)"] == [line for line in kept if line != "    if (!a)" and "rights" not in line]
        assert ("All rights reserved." in kept) == (i == 0)


def test_one_word_of_a_short_line_may_vary(spark):
    rng = random.Random(10)
    own = [words(rng, 30) for _ in range(8)]
    topics = ["Gardening", "Cooking", "Travel", "Music", "Sports", "Films", "Books", "Science"]
    texts = [f"{t}\nPosted in category {topic} yesterday" for t, topic in zip(own, topics)]
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(rows(spark, texts)).collect()}
    assert got == {0: texts[0]} | {i: t for i, t in enumerate(own) if i}


@pytest.mark.parametrize("run", [
    exact_duplicates, lambda d: near_duplicates(d, 3, 2), lambda d: drop_near_duplicates(d, 3, 2), remove_repeats, drop_recurring_lines,
])
def test_empty_table_and_null_ids(spark, run):
    assert run(rows(spark, [])).count() == 0
    nulls = spark.createDataFrame([(None, None, None, None, None, None), (None, "a b c d e f", "x", None, 1, 1)], SCHEMA)
    assert run(nulls).count() >= 1


def test_left_join_few_equals_left_join(spark):
    big = spark.createDataFrame([(i % 50 if i % 7 else None, i, "x") for i in range(300)], "k int, v int, w string")
    few = stored(spark.createDataFrame([(3, "a"), (3, "b"), (None, "n"), (999, "c")], "k int, tag string"), "few")
    got = left_join_few(big, few, ["k"])
    assert got.columns == ["k", "v", "w", "tag"]
    want = [(r.k, r.v, t) for r in big.collect() for t in {3: ["a", "b"], None: ["n"]}.get(r.k, [None])]
    assert Counter((r.k, r.v, r.tag) for r in got.collect()) == Counter(want)
