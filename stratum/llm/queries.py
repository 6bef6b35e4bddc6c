"""Ready-made runs of the corpus operators: each takes the session and a folder with the source tables."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import alignment, chat, exact_dedup, lines, mixing, near_dedup, packing, quality, repeats, secrets, vector_search

#: Near duplicates: words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Target shares of tokens; the domain of a labelled document follows from its label.
DOMAIN_WEIGHTS = {"clean": 0.99, "toxic": 0.01}
DOMAIN = "if(toxic = 1, 'toxic', if(toxic = 0, 'clean', null))"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, spans, and how many look live. A source owns its documents."""
    found = secrets.find_secrets(table(spark, folder, "documents"), owner=F.col("source"), repository=F.col("doc_id"))
    base = f"filter(found, x -> x.kind < {len(secrets.BASE)})"
    counts = [F.expr(f"size(filter(found, x -> x.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(secrets.BASE)]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.joined(base).cast("binary"), 256).alias("base_sha256"),
        secrets.joined("found").alias("spans"), F.size("live").cast("long").alias("n_live"),
    )


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with little toxic text."""
    return mixing.mixing_rates(table(spark, folder, "documents"), table(spark, folder, "labels"), DOMAIN, DOMAIN_WEIGHTS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without the 200-byte strings that occur elsewhere too."""
    left = repeats.remove_repeats(table(spark, folder, "documents"), length=200)
    return left.select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte tokens in padded training batches."""
    return packing.pack(table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return lines.drop_recurring_lines(table(spark, folder, "documents")).withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    found = vector_search.nearest_vectors(table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 20 == 0, k=20, scale=64)
    return found.withColumn("rank", F.col("rank").cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of identical texts of every document."""
    groups = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("group_size", F.col("group_size").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in two public tokenizers, aligned by bytes; the digest is of the groups.

    ``tokenizer_dir`` holds the tokenizers' files on every node (default: environment variable TOKENIZER_DIR).
    Lowers ``spark.sql.execution.arrow.maxRecordsPerBatch`` of the session, and leaves it so, as the result is
    evaluated later: aligned texts are wide, and each task holds several copies of a batch outside the heap.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= alignment.ROWS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, alignment.ROWS_AT_ONCE)
    files = [f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = alignment.aligned_documents(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups").isNull(), "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from each formatted conversation: all turns, and the trained text."""

    @F.pandas_udf("turns_sha256 string, loss_chars bigint, loss_sha256 string")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, masked in zip(formatted, spans):
            said = "".join(f"{role}\n{words}\n" for role, words in chat.parse(text))
            trained = "".join(chat.unescape(text[a:b]) for a, b in masked)
            rows.append((_sha256(said), len(trained), _sha256(trained)))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256"])

    return (
        chat.format_reply_trees(chat.threads(turns))
        .withColumn("r", read_back("formatted", "loss_spans"))
        .select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), "r.*", F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted")
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
