"""Catalogue queries: one function per query, each taking (spark, source folder) and returning a DataFrame.

The source folder holds the catalogue as Parquet tables (``titles``, the four lookups, ``landed_files``,
``copy_manifest``, ``promotion_pairs``, ``quality_rules``). ``titles`` plays the bronze titles table and each
lookup table its silver table. Queries that must write (silver, gold, CSV exports) use a fresh lake below
the session's shared checkpoint folder and return a lazy read of what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.lake import Lake
from stratum.operators.aggregate import approx_distinct_by, approx_quantiles_by, count_by, ranked_counts
from stratum.operators.quality import drop_invalid, rejected_rows, rule_metrics, rules_from_table
from stratum.operators.rank import dense_rank_global
from stratum.operators.transform import (
    add_constant,
    cast_int_lenient,
    encode_category,
    fill_nulls,
    split_element,
)
from stratum.operators.views import session_view, shared_view
from stratum.plans import gold as gold_plan
from stratum.plans.silver import (
    DURATION_COLUMNS,
    DURATION_DEFAULTS,
    TYPE_CODES,
    build_silver_titles,
    refresh_silver_titles,
    typed_titles,
)
from stratum.sinks.csv import csv_sink_quoted
from stratum.sinks.tables import table_append, table_overwrite
from stratum.sources.csv import csv_text_scan
from stratum.sources.literal import rows_frame
from stratum.sources.tables import source_table, table_scan

# Lookup dataset -> (source table, value column). Silver folders are 'catalog <dataset>', gold tables
# 'gold_<dataset>'.
LOOKUPS = {
    "directors": ("directors", "director"),
    "cast": ("cast_members", "cast_name"),
    "countries": ("countries", "country"),
    "category": ("categories", "listed_in"),
}

TITLE_COLUMNS = [
    "show_id", "type", "title", "date_added", "release_year", "rating",
    "duration_minutes", "duration_seasons", "description", "file_id",
]


def _titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "titles")


def _rules(spark: SparkSession, source_dir: str, rule_set: str) -> dict[str, str]:
    return rules_from_table(source_table(spark, source_dir, "quality_rules"), rule_set)


def _lookup(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    table, value = LOOKUPS[dataset]
    return source_table(spark, source_dir, table).select("show_id", value, "file_id")


def _gold_lookup_rows(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """Rows of a gold lookup as a batch: the lookup through the 'lookups' rule set."""
    return drop_invalid(_lookup(spark, source_dir, dataset), _rules(spark, source_dir, "lookups"))


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_silver_titles(_titles(spark, source_dir))


def _flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_constant(_silver(spark, source_dir), "newflag", 1)


# ---------------------------------------------------------------- titles, row by row

def titles_fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing durations replaced by their defaults; the columns stay text."""
    return fill_nulls(_titles(spark, source_dir), DURATION_DEFAULTS)


def titles_duration_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw duration texts beside their lenient 32-bit casts, with no fill first."""
    t = _titles(spark, source_dir).select(
        "show_id",
        F.col("duration_minutes").alias("duration_minutes_text"),
        F.col("duration_seasons").alias("duration_seasons_text"),
        "duration_minutes",
        "duration_seasons",
    )
    cast = cast_int_lenient(t, DURATION_COLUMNS)
    return cast.select(
        "show_id", "duration_minutes_text", "duration_minutes", "duration_seasons_text", "duration_seasons"
    )


def titles_type_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return encode_category(_titles(spark, source_dir).select("show_id", "type"), "type", TYPE_CODES, 0, "type_flag")


def titles_short_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_element(_titles(spark, source_dir).select("show_id", "title"), "title", ":", 0, "Shorttitle")


def titles_duration_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of silver minutes over the whole table, computed without a single-partition window."""
    minutes = cast_int_lenient(
        fill_nulls(_titles(spark, source_dir).select("show_id", "duration_minutes"), {"duration_minutes": "0"}),
        ["duration_minutes"],
    )
    return dense_rank_global(minutes, "duration_minutes", "duration_ranking")


# ---------------------------------------------------------------- silver titles

def silver_titles_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and overwrite silver titles; register it as a session view and an application-wide view."""
    lake = Lake.for_run(spark, "silver_titles_refresh")
    return refresh_silver_titles(spark, _titles(spark, source_dir), lake.silver("titles"))


def silver_titles_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """(position, column_name, data_type) of the stored silver titles table."""
    silver = silver_titles_refresh(spark, source_dir)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(silver.schema.fields)]
    return rows_frame(spark, rows, "position int, column_name string, data_type string")


def silver_titles_rule_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows passing rules that can fail or be unknown: an id, and a positive duration."""
    rules = {"has_id": "show_id IS NOT NULL", "has_minutes": "duration_minutes > 0"}
    return drop_invalid(_silver(spark, source_dir), rules)


def titles_count_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows per type; counted before the rank, which cannot change the count."""
    return count_by(typed_titles(_titles(spark, source_dir)), "type", "total_count")


def titles_count_by_type_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-type count by SQL through the application-wide silver view, read from a second session."""
    lake = Lake.for_run(spark, "titles_count_by_type_views")
    silver = refresh_silver_titles(spark, _titles(spark, source_dir), lake.silver("titles"), view=None, shared=None)
    local = session_view(silver, "silver_titles")
    shared = shared_view(silver, "silver_titles")
    query = "SELECT type, count(*) AS total_count FROM {} GROUP BY type"
    spark.sql(query.format(local))
    return spark.newSession().sql(query.format(shared))


def titles_rows_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(_titles(spark, source_dir), "file_id", "total_count")


def titles_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles files whose header text differs from the earliest-landed titles file's header."""
    files = source_table(spark, source_dir, "landed_files").where(F.col("dataset") == "titles")
    stored = files.select(F.min_by("header", F.struct("landed_at", "file_id"))).scalar()
    return files.where(F.col("header") != stored).select("file_id", "file_name", "landed_at", "header")


def late_landed_files(spark: SparkSession, source_dir: str, min_days: int = 20) -> DataFrame:
    """Landing audit: files that arrived ``min_days`` or more after the date in their name.

    The ingest goes by arrival, so a late file still lands; this lists which ones came late and by how
    much. Files whose name carries no date (re-sent files) are not judged.
    """
    files = source_table(spark, source_dir, "landed_files")
    nominal = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    days = F.datediff(F.to_date("landed_at"), F.col("nominal_date"))
    return (
        files.select("file_id", "dataset", "file_name", nominal.alias("nominal_date"), "landed_at")
        .where(F.col("nominal_date").isNotNull())
        .withColumn("days_late", days)
        .where(F.col("days_late") >= min_days)
    )


# ---------------------------------------------------------------- tables and files

def titles_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write countries to a table path, overwrite it with titles, read the table back."""
    lake = Lake.for_run(spark, "titles_table_roundtrip")
    path = lake.silver("roundtrip")
    table_overwrite(source_table(spark, source_dir, "countries"), path)
    table_overwrite(_titles(spark, source_dir), path)
    return table_scan(spark, path)


def titles_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles through a fully quoted CSV folder and back, every column text."""
    lake = Lake.for_run(spark, "titles_csv_export")
    path = lake.layer("export/titles_csv")
    csv_sink_quoted(_titles(spark, source_dir), path, mode="overwrite")
    return csv_text_scan(spark, path, multiline=True).select(*TITLE_COLUMNS)


# ---------------------------------------------------------------- gold titles

def _published_silver(spark: SparkSession, source_dir: str, purpose: str) -> tuple[Lake, str]:
    lake = Lake.for_run(spark, purpose)
    path = lake.silver("titles")
    refresh_silver_titles(spark, _titles(spark, source_dir), path, view=None, shared=None)
    return lake, path


def gold_titles_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, silver = _published_silver(spark, source_dir, "gold_titles_staging")
    return spark.read.table(gold_plan.gold_titles_staging(spark, lake, silver, full_refresh=True))


def gold_titles_flagged_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the flagged streaming view over staging shows, read through the view."""
    lake, silver = _published_silver(spark, source_dir, "gold_titles_flagged_view")
    gold_plan.gold_titles_staging(spark, lake, silver, full_refresh=True)
    view = gold_plan.flagged_titles_view(spark, lake)
    return gold_plan.read_view_once(spark, lake, view, "inspect/flagged_view")


def gold_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, silver = _published_silver(spark, source_dir, "gold_titles")
    name = gold_plan.gold_titles(spark, lake, silver, _rules(spark, source_dir, "titles"), full_refresh=True)
    return spark.read.table(name)


def gold_titles_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged silver rows that fail at least one titles rule."""
    return rejected_rows(_flagged(spark, source_dir), _rules(spark, source_dir, "titles"))


def longest_gold_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold rows among the ten longest distinct durations by silver rank (ties all kept)."""
    gold = drop_invalid(_flagged(spark, source_dir), _rules(spark, source_dir, "titles"))
    return gold.where(F.col("duration_ranking") <= 10)


# ---------------------------------------------------------------- gold lookups

def _gold_lookup(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    lake = Lake.for_run(spark, f"gold_{dataset}")
    silver = lake.silver(f"catalog {dataset}")
    table_append(_lookup(spark, source_dir, dataset), silver)
    names = gold_plan.gold_lookups(
        spark, lake, {f"gold_{dataset}": silver}, _rules(spark, source_dir, "lookups")
    )
    return spark.read.table(names[f"gold_{dataset}"])


def gold_directors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_lookup(spark, source_dir, "directors")


def gold_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_lookup(spark, source_dir, "cast")


def gold_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_lookup(spark, source_dir, "countries")


def gold_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold_lookup(spark, source_dir, "category")


def gold_lookup_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup rows the lookup rules drop, as (dataset, value, file_id)."""
    rules = _rules(spark, source_dir, "lookups")
    parts = [
        rejected_rows(_lookup(spark, source_dir, ds), rules).select(
            F.lit(ds).alias("dataset"), F.col(value).cast("string").alias("value"), "file_id"
        )
        for ds, (_, value) in LOOKUPS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def titles_for_rules(spark: SparkSession, source_dir: str, rules: dict[str, str]) -> DataFrame:
    """Flagged silver rows, without the rank when no rule needs it (the rank never changes which rows
    there are). Resolving the rules against the rank-free rows decides: analysis fails on a missing column.
    """
    cheap = add_constant(typed_titles(_titles(spark, source_dir)), "newflag", 1)
    try:
        cheap.select(*[F.expr(p) for p in rules.values()]).schema
    except AnalysisException:
        return _flagged(spark, source_dir)
    return cheap


def gold_rule_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked and rows failed per gold table and rule, for one full run."""
    titles_rules = _rules(spark, source_dir, "titles")
    lookup_rules = _rules(spark, source_dir, "lookups")
    titles = titles_for_rules(spark, source_dir, titles_rules)
    parts = [rule_metrics(titles, titles_rules, "gold_titles")] + [
        rule_metrics(_lookup(spark, source_dir, ds), lookup_rules, f"gold_{ds}") for ds in LOOKUPS
    ]
    return reduce(DataFrame.unionByName, parts)


def gold_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-rule counts that one full run of every gold table recorded as its rows passed.

    Gold titles run from a freshly written silver, the four lookups from silver tables holding the given
    lookups; each run appends (target, rule, rows checked, rows failed) to the lake's audit table.
    """
    lake = Lake.for_run(spark, "gold_rule_audit")
    silver = lake.silver("titles")
    refresh_silver_titles(spark, _titles(spark, source_dir), silver, view=None, shared=None)
    gold_plan.gold_titles(spark, lake, silver, _rules(spark, source_dir, "titles"), full_refresh=True)
    lookups = {}
    for dataset in LOOKUPS:
        path = lake.silver(f"catalog {dataset}")
        table_append(_lookup(spark, source_dir, dataset), path)
        lookups[f"gold_{dataset}"] = path
    gold_plan.gold_lookups(spark, lake, lookups, _rules(spark, source_dir, "lookups"))
    return spark.read.parquet(gold_plan.rule_metrics_path(lake)).select(
        "target", "rule_name", "rows_checked", "rows_failed"
    )


# ---------------------------------------------------------------- analyses of gold

def country_title_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(_gold_lookup_rows(spark, source_dir, "countries"), "country", "total_count")


def category_title_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(_gold_lookup_rows(spark, source_dir, "category"), "listed_in", "total_count")


def country_count_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_counts(_gold_lookup_rows(spark, source_dir, "countries"), "country", "total_count", "count_ranking")


def cast_appearance_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_counts(_gold_lookup_rows(spark, source_dir, "cast"), "cast_name", "appearances", "appearance_ranking")


def director_credit_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_counts(_gold_lookup_rows(spark, source_dir, "directors"), "director", "credits", "credit_ranking")


def cast_size_per_show(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_by(_gold_lookup_rows(spark, source_dir, "cast"), "show_id", "cast_rows")


def approx_distinct_shows_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog distinct show ids per country over gold countries (about 0.8% relative error)."""
    return approx_distinct_by(_gold_lookup_rows(spark, source_dir, "countries"), "country", "show_id", "est_shows")


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of silver minutes per type code (KLL, rank error about 0.2%)."""
    typed = typed_titles(_titles(spark, source_dir))
    return approx_quantiles_by(
        typed, "type_flag", "duration_minutes", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], count_col="n"
    )
