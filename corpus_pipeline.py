"""From raw documents to packed training batches: filter, clean, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratum.llm import lines, mixing, near_dedup, packing, quality
from stratum.llm.queries import DOMAIN, DOMAIN_WEIGHTS, MAX_BITS, SHINGLE_WORDS, table
from stratum.llm.tables import stored


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without lines that recur across them; ``n_chars`` follows the text."""
    return lines.drop_recurring_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def dedup_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Clean documents once each, toxic ones thinned out to their target share of tokens."""
    return mixing.mix(docs, table(spark, folder, "labels"), DOMAIN, DOMAIN_WEIGHTS, max_rate=1.0)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Padded batches of byte tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality filter", filter_quality),
    ("line dedup", dedup_lines),
    ("near dedup", dedup_near),
    ("domain mix", mix_domains),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on the written result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
