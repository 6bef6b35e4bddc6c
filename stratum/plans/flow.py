"""The whole flow, raw to gold, as plain calls in dependency order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.lake import Lake
from stratum.operators.quality import rules_from_table
from stratum.concurrent import run_all
from stratum.plans.gold import FINAL, STAGING, gold_lookups, gold_titles
from stratum.plans.lookups import gold_name_for, manifest_copy, pairs_of, promote_datasets
from stratum.plans.silver import refresh_silver_titles
from stratum.sources.tables import table_scan
from stratum.streaming.ingest import IngestPaths, bronze_rows, ingest_catch_up

TITLES_FOLDER = "titles_landing"


def titles_ingest_paths(lake: Lake, landing_folder: str = TITLES_FOLDER) -> IngestPaths:
    return IngestPaths(
        raw=lake.raw(landing_folder),
        landed=lake.bronze("titles"),
        state=lake.state("titles_ingest"),
        fmt=lake.table_format,
    )


def raw_to_gold(
    spark: SparkSession,
    lake: Lake,
    landing_log: DataFrame,
    copy_manifest: DataFrame,
    base_uri: str,
    promotion_pairs: DataFrame,
    quality_rules: DataFrame,
    landing_folder: str = TITLES_FOLDER,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> str:
    """Land titles, copy and promote the lookups, rebuild silver titles, publish gold. Returns gold titles.

    Two independent branches run at the same time: titles (land, rebuild silver, refresh gold titles) and
    lookups (check a titles file has landed, copy, promote, stream to gold). Titles land incrementally
    (stored schema, checkpoint); the silver rebuild overwrites, so gold titles are always fully refreshed.
    Lookups are append-only: a second run appends them to silver again. ``timeout_s`` limits each stream.
    """
    paths = titles_ingest_paths(lake, landing_folder)
    silver_titles = lake.silver("titles")
    titles_rules = rules_from_table(quality_rules, "titles")
    lookup_rules = rules_from_table(quality_rules, "lookups")
    pairs = pairs_of(promotion_pairs)
    lake.ensure_namespace(spark)

    def titles() -> str:
        ingest_catch_up(spark, paths, landing_log, "titles", multiline, max_files_per_trigger, timeout_s)
        refresh_silver_titles(spark, bronze_rows(spark, paths), silver_titles, fmt=lake.table_format)
        return gold_titles(spark, lake, silver_titles, titles_rules, True, timeout_s, max_files_per_trigger)

    def lookups() -> None:
        manifest_copy(spark, copy_manifest, base_uri, lake, landing_folder=paths.raw, multiline=multiline)
        silver_lookups = promote_datasets(spark, pairs, lake, multiline)
        silver_paths = {gold_name_for(t): p for t, p in silver_lookups.items()}
        gold_lookups(spark, lake, silver_paths, lookup_rules, None, timeout_s, max_files_per_trigger)

    gold, _ = run_all([titles, lookups])
    return gold


def flow_tables(spark: SparkSession, lake: Lake, promotion_pairs: DataFrame) -> DataFrame:
    """The tables that the flow leaves in ``lake``: ``layer, table_name, table_format, table_rows``."""
    targets = [target for _, target in pairs_of(promotion_pairs)]
    tables = {("bronze", "titles"): bronze_rows(spark, titles_ingest_paths(lake))}
    tables |= {("silver", name): table_scan(spark, lake.silver(name), lake.table_format) for name in ["titles", *targets]}
    tables |= {("gold", name): spark.read.table(lake.table(name)) for name in [STAGING, FINAL, *map(gold_name_for, targets)]}
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count("*").alias("table_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(lake.table_format).alias("table_format"), "table_rows"
        )
        for (layer, name), rows in tables.items()
    ])
