"""Lines that recur across documents, found through a fixed-depth tree of line templates."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from stratum.llm.tables import SKETCH_BITS, left_join_few, stored

DEPTH = 3  #: leading tokens on the way to a leaf
SHORT = 5  #: lines with fewer tokens have no variable fields
BROADCAST_BYTES = 32 << 20  #: size up to which the list of dropped lines goes to all tasks
_DIGIT = re.compile("[0-9]")
#: Ends of statements and blocks, rules without a word, and single keywords: in code they recur without being copied.
_CODE = re.compile(r".*[;{}]\s*|\W*|\s*[a-z]+\s*")


def tokens_of(line: str) -> list[str]:
    """Tokens of a line that may be boilerplate. Blank lines and lines of code have none."""
    return [] if _CODE.fullmatch(line) else line.split()


def leaf_key(tokens: list[str]) -> int:
    """Hash of the number of tokens and the leading ones, in short lines of all. Tokens with digits are variable."""
    lead = tokens if len(tokens) < SHORT else ["*" if _DIGIT.search(t) else t for t in tokens[:DEPTH]]
    return xxhash.xxh64_intdigest(" ".join(lead), len(tokens))


def word_keys(tokens: list[str], leaf: int) -> tuple[int, np.ndarray]:
    """How many words may vary, one for three that do not, and the words behind the leading ones, hashed with leaf and place."""
    if len(tokens) < SHORT:
        return 0, np.zeros(0, np.int64)
    places = [i for i, t in enumerate(tokens) if not _DIGIT.search(t)]
    words = [xxhash.xxh64_intdigest(tokens[i], (leaf + i) % (1 << 64)) for i in places if i >= DEPTH]
    return len(places) // 4, np.array(words, np.uint64).view(np.int64)


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, copy_share: float = 0.75) -> DataFrame:
    """``docs`` without the lines whose template recurs in at least ``min_docs`` documents.

    Lines with the same number of tokens and the same leading tokens share a leaf of the tree. In a leaf, the
    rarest words of a line may be variable fields, one for three constant words; a template is what is
    constant. Of several recurring templates the one with the fewest fields counts. The document with the smallest id keeps its
    lines, so no text is lost altogether. If the lines that a document shares with one such keeper make up at
    least ``copy_share`` of the characters of both, it is a copy as a whole: it stays as it is, for document
    deduplication to judge. Lines of code that recur by nature, such as closing braces, stay. Documents with text of their own between recurring lines lose those lines.

    All rows and columns stay; only ``text`` changes. Lines under ``SHORT`` tokens recur only word for word.
    Null and empty texts stay as they are. Rows equal in id and text count as one document, other rows that share an id as several.
    """
    def leaves_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                found += {leaf_key(tokens) for tokens in map(tokens_of, text.split("\n")) if tokens}
            yield pd.DataFrame({"leaf": np.array(found, np.uint64).view(np.int64)})

    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    slim = rows.where("text is not null").select("_row", F.col("doc_id").cast("string").alias("doc_id"), "text")
    leaves = slim.select("text").mapInPandas(leaves_of, "leaf bigint").groupBy("leaf").count().where(F.col("count") >= min_docs)
    code = F.pmod("leaf", F.lit(SKETCH_BITS))
    # a bitmap of fixed size, whatever the data; a leaf that only shares its bit is sorted out with its templates
    bits = leaves.groupBy(F.floor(code / 64).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(pmod(leaf, 64) as int)))").alias("bits")).toPandas()
    sketch = np.zeros(SKETCH_BITS // 64, np.uint64)
    sketch[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, doc_id, text in zip(batch["_row"], batch["doc_id"], batch["text"]):
                for number, line in enumerate(text.split("\n")):
                    if not (tokens := tokens_of(line)):
                        continue
                    leaf = leaf_key(tokens)
                    at = leaf % SKETCH_BITS
                    if int(sketch[at // 64]) >> at % 64 & 1:
                        signed = leaf - (1 << 64) if leaf >> 63 else leaf
                        out.append((row, doc_id, len(text) + 1, number, len(line) + 1, signed, *word_keys(tokens, leaf)))
            yield pd.DataFrame(out, columns=["row", "doc_id", "size", "line", "chars", "leaf", "free", "words"])

    schema = "row bigint, doc_id string, size int, line int, chars int, leaf bigint, free int, words array<bigint>"
    lines = stored(slim.mapInPandas(keys, schema).withColumn("kind", F.xxhash64("leaf", "words")), "line-keys")
    kinds = stored(
        lines.groupBy("kind").agg(F.first("leaf").alias("leaf"), F.first("free").alias("free"), F.first("words").alias("words"), F.count("*").alias("times")),
        "line-kinds",
    )
    words = kinds.select("kind", "leaf", "free", "times", F.explode("words").alias("word"))
    common = stored(words.groupBy("word").agg(F.sum("times").alias("uses")).where(F.col("uses") >= min_docs), "line-words")
    varied = (
        words.join(common, "word", "left").groupBy("kind")
        .agg(
            F.first("leaf").alias("leaf"), F.first("free").alias("free"), F.count_if(F.col("uses").isNull()).alias("rare"),
            F.array_sort(F.collect_list(F.struct("word", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("words"),
        )
        .where("rare <= free")
        .withColumn("step", F.explode(F.expr("array_distinct(concat(array(0L), words.uses))")))
        .withColumn("fields", F.expr("size(filter(words, w -> w.uses <= step))")).where("fields <= free")
        .select("kind", "fields", F.xxhash64("leaf", F.expr("transform(filter(words, w -> w.uses > step), w -> w.word)")).alias("template"))
    )
    plain = kinds.where("size(words) = 0").select("kind", F.lit(0).alias("fields"), F.col("kind").alias("template"))
    forms = stored(varied.union(plain), "line-forms")
    templates = stored(lines.drop("leaf", "free", "words").join(forms, "kind").drop("kind"), "line-templates")
    order = F.struct(F.col("doc_id").cast("bigint"), "doc_id", "row", "size")
    recurring = stored(
        templates.groupBy("template").agg(F.count_distinct("row").alias("docs"), F.min(order).alias("first"))
        .where(F.col("docs") >= min_docs).select("template", F.col("first.row").alias("owner"), F.col("first.size").alias("owner_size")),
        "recurring-templates",
    )
    judged = (
        templates.join(recurring, "template").groupBy("row", "line")
        .agg(F.first("size").alias("size"), F.first("chars").alias("chars"), F.min(F.struct("fields", "template", "owner", "owner_size")).alias("by"))
        .select("row", "line", "size", "chars", "by.owner", "by.owner_size")
    )
    shared = (
        judged.where("row <> owner").groupBy("row", "owner")
        .agg(F.collect_list("line").alias("lines"), F.sum("chars").alias("chars"), F.first(F.greatest("size", "owner_size")).alias("size"))
    )
    dropped = stored(
        shared.groupBy(F.col("row").alias("_row"))
        .agg(F.flatten(F.collect_list("lines")).alias("_lines"), F.max(F.col("chars") >= copy_share * F.col("size")).alias("copy"))
        .where("not copy").drop("copy"),
        "recurring-lines",
    )
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (x, i) -> not array_contains(_lines, i)), '\\n')")
    return left_join_few(rows, dropped, ["_row"], BROADCAST_BYTES).withColumn("text", F.when(F.col("_lines").isNotNull(), kept).otherwise(F.col("text"))).select(docs.columns)
