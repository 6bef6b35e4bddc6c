"""Fingerprints of texts that change with the edit distance: Order MinHash. Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

K = 8  #: code points in a k-mer
KMERS = 192  #: k-mers of a text that its fingerprint is drawn from
BIN_BITS = 6  #: hash bits that deal k-mers into bins; each bin has a pair of k-mers in the fingerprint
CHUNK = 1 << 16  #: code points whose k-mers are held at a time
HIGH, LOW = -1 << 32, (1 << 32) - 1  #: halves of a 64-bit word
LEAST, MOST = -1 << 63, (1 << 63) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def least_kmers(text: Column, start: Column) -> Column:
    """The ``KMERS`` k-mers of ``text`` with the smallest hashes: hash in the upper half of a word, position in the lower.

    ``start`` is the position of ``text`` in the text it is a part of. Parts that overlap by ``K - 1`` code
    points have every k-mer once between them, so the least k-mers of the whole are among those of its parts.
    """
    def of_chunk(chunk: Column, number: Column) -> Column:
        found = F.regexp_extract_all(chunk, F.lit(f"(?s)(?=(.{{{K}}}))."), F.lit(1))
        words = F.transform(found, lambda x, i: F.xxhash64(x).bitwiseAND(F.lit(HIGH)).bitwiseOR(i.cast("long")))
        # half more than the wanted number are expected below this bound; where too few are, all are sorted
        share = F.lit(KMERS * 1.5) / F.greatest(F.char_length(chunk), F.lit(1))
        bound = F.floor((F.least(share, F.lit(0.999)) * 2 - 1) * float(MOST))

        def smallest(every: Column, bound: Column) -> Column:
            few = _let(bound, lambda most: F.filter(every, lambda w: w <= most))
            return _let(few, lambda few: F.slice(F.sort_array(F.when(F.size(few) >= KMERS, few).otherwise(every)), 1, KMERS))

        return F.transform(_let(words, lambda every: smallest(every, bound)), lambda w: w + number * CHUNK)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{CHUNK + K - 1}}})).{{1,{CHUNK}}}"), F.lit(1))
    return _let(start.cast("long"), lambda first: F.transform(F.flatten(F.transform(chunks, of_chunk)), lambda w: w + first))


def with_signature(rows: DataFrame, out: str, text: str, *parts: str) -> DataFrame:
    """``rows`` with the signature ``out`` of column ``text``, from the least k-mers of its ``parts``.

    A k-mer counts together with its occurrence number, so repetitions matter. The hashes of both deal the
    k-mers into bins. The two smallest of each bin, hashed in text order, make one element of the signature:
    the bin in front, the hash of the pair behind. A text shorter than a k-mer is one k-mer; the signature of
    an empty text is empty.
    """
    short = F.array(F.xxhash64(text).bitwiseAND(F.lit(HIGH)))
    chosen = F.when(F.char_length(text).between(1, K - 1), short).otherwise(F.slice(F.sort_array(F.concat(*parts)), 1, KMERS))
    numbered = f"""
        sort_array(transform(_kmers, (w, i) -> {LOW} & w | {HIGH} & xxhash64(
            shiftright(w, 32),
            if(shiftright(w, 32) = shiftright(get(_kmers, i - 1), 32),
               i + 1 - array_position(transform(_kmers, v -> shiftright(v, 32)), shiftright(w, 32)), 0))))"""
    last = 64 - BIN_BITS
    pairs = f"""
        transform(_numbered, (w, i) -> if(
            shiftright(w, {last}) = shiftright(get(_numbered, i - 1), {last}), null,
            shiftleft({1 << BIN_BITS} + shiftrightunsigned(w, {last}), 16) | 32768 | 32767 & if(
                shiftright(w, {last}) = shiftright(get(_numbered, i + 1), {last}),
                if({LOW} & w < {LOW} & get(_numbered, i + 1),
                   xxhash64({HIGH} & w, {HIGH} & get(_numbered, i + 1)), xxhash64({HIGH} & get(_numbered, i + 1), {HIGH} & w)),
                xxhash64({HIGH} & w))))"""
    return (
        rows.withColumn("_kmers", chosen).withColumn("_numbered", F.expr(numbered))
        .withColumn(out, F.array_compact(F.expr(pairs))).drop("_kmers", "_numbered")
    )


def likeness(a: str, b: str) -> Column:
    """Share of equal elements in two signatures, 0 to 1. Empty ones are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(signature: str) -> Column:
    """Six hexadecimal digits for each element."""
    return F.lower(F.array_join(F.transform(signature, F.hex), ""))


def with_revision(rows: DataFrame, text: str, revised: str, shared: str) -> DataFrame:
    """``rows`` with ``signature`` and ``revised_signature`` of two texts that begin with the same ``shared`` code points.

    What they share is searched for k-mers only once. Neither text may be null.
    """
    parts = rows.withColumn("_cut", F.greatest(F.expr(f"{shared} - {K - 1}"), F.lit(0)).cast("int")).withColumns({
        "_head": least_kmers(F.expr(f"left({text}, cast({shared} as int))"), F.lit(0)),
        "_tail": least_kmers(F.expr(f"substring({text}, _cut + 1)"), F.col("_cut")),
        "_new_tail": least_kmers(F.expr(f"substring({revised}, _cut + 1)"), F.col("_cut")),
    })
    signed = with_signature(with_signature(parts, "signature", text, "_head", "_tail"), "revised_signature", revised, "_head", "_new_tail")
    return signed.drop("_cut", "_head", "_tail", "_new_tail")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, signature, fingerprint`` of every row. Null texts count as empty; other columns are ignored."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = with_signature(texts.withColumn("_every", least_kmers(F.col("text"), F.lit(0))), "signature", "text", "_every")
    return signed.select("doc_id", "signature", as_text("signature").alias("fingerprint"))
