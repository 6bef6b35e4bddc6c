"""Analyses of whole shows: versions as they were re-sent, growth, lookups joined to titles, people, ids that match none.

Each function takes (spark, source folder), as in ``stratum.plans.catalogue``. Show ids are compared as exact
text. Files count in the order of their arrival in the landing log, then their id; files that the log lacks
come first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.quality import drop_invalid, rules_from_table
from stratum.operators.transform import encode_category
from stratum.plans.catalogue import LOOKUPS, titles_for_rules
from stratum.plans.silver import TYPE_CODES
from stratum.sources.tables import source_table

VALUES = [
    "type", "title", "date_added", "release_year", "rating", "duration_minutes", "duration_seasons", "description",
]
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _delivered_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles with an id, each with the arrival time of its file (NULL if the log lacks the file)."""
    log = source_table(spark, source_dir, "landed_files").select("file_id", "landed_at")
    return source_table(spark, source_dir, "titles").where("show_id IS NOT NULL").join(log, "file_id", "left")


def titles_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per show: the version delivered last, the number of deliveries and of different versions.

    Of different rows in the last file, the greatest counts. Equal versions are merged before they meet per
    show, so an id that is re-sent very often stays cheap.
    """
    versions = _delivered_titles(spark, source_dir).groupBy("show_id", *VALUES).agg(
        F.count("*").alias("n"), F.max(F.struct("landed_at", "file_id")).alias("file")
    )
    return (
        versions.groupBy("show_id")
        .agg(F.max(F.struct("file", *VALUES)).alias("last"), F.sum("n").alias("deliveries"), F.count("*").alias("versions"))
        .select("show_id", *[f"last.{c}" for c in VALUES], "last.file.file_id", "deliveries", "versions")
    )


def titles_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which values of a show held from when until when.

    A file that re-sends a show unchanged starts no new version; one that returns to earlier values does.
    """
    states = _delivered_titles(spark, source_dir).groupBy("show_id", "landed_at", "file_id").agg(
        F.max(F.struct(*VALUES)).alias("state")
    )
    in_order = Window.partitionBy("show_id").orderBy(F.asc_nulls_first("landed_at"), "file_id")
    changes = states.withColumn("before", F.lag("state").over(in_order)).where("NOT state <=> before")
    return changes.select(
        "show_id", *[f"state.{c}" for c in VALUES], "file_id",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
        F.lead("file_id").over(in_order).isNull().alias("is_current"),
    )


def month_added(date_text: Column) -> Column:
    """First day of the month in 'Month D, YYYY' or 'YYYY-MM-DD'; NULL for other text and impossible dates."""
    text = F.lower(F.trim(date_text))
    written = rf"^({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})$"
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract(text, written, 1))
    iso = F.when(text.rlike(written), F.concat_ws(
        "-", F.regexp_extract(text, written, 3), F.lpad(month.cast("string"), 2, "0"), F.lpad(F.regexp_extract(text, written, 2), 2, "0")
    )).when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)
    return F.trunc(iso.try_cast("date"), "month")


def catalogue_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shows added per month and type code, with the running total; each show counts in its latest version."""
    shows = encode_category(titles_latest_version(spark, source_dir), "type", TYPE_CODES, 0, "type_flag")
    months = shows.groupBy(month_added(F.col("date_added")).alias("month"), "type_flag").agg(F.count("*").alias("shows"))
    known = F.when(F.col("month").isNotNull(), F.col("shows"))
    so_far = F.sum(known).over(Window.partitionBy("type_flag").orderBy(F.asc_nulls_first("month")))
    return months.select("month", "type_flag", "shows", F.when(F.col("month").isNotNull(), so_far).alias("shows_so_far"))


def _gold_lookup_rows(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    rules = rules_from_table(source_table(spark, source_dir, "quality_rules"), "lookups")
    return drop_invalid(source_table(spark, source_dir, LOOKUPS[dataset][0]), rules)


def show_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per show: its latest title data and sorted lists of its directors, cast, countries and categories.

    Values are made distinct before they are gathered, so repeated deliveries of a show with a very large cast
    don't meet in one task.
    """
    shows = titles_latest_version(spark, source_dir).select("show_id", "type", "title", "release_year", "rating")
    lists = {"directors": "directors", "cast": "cast_names", "countries": "countries", "category": "categories"}
    for dataset, name in lists.items():
        value = F.col(LOOKUPS[dataset][1])
        values = (
            _gold_lookup_rows(spark, source_dir, dataset).where(value.isNotNull()).select("show_id", value.alias("value")).distinct()
            .groupBy("show_id").agg(F.sort_array(F.collect_list("value")).alias(name))
        )
        shows = shows.join(values, "show_id", "left").withColumn(name, F.coalesce(name, F.expr("cast(array() AS array<string>)")))
    return shows


def people_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person with sorted lists of the shows they directed and appear in.

    Names that differ only in letter case or in outer spaces are one person. Each show of a person is merged to one
    row before lists are made, so repeated credits don't meet in one task.
    """
    credits = [
        _gold_lookup_rows(spark, source_dir, dataset).select(
            F.lower(F.trim(LOOKUPS[dataset][1])).alias("person"), "show_id", F.lit(dataset == "directors").alias("as_director")
        )
        for dataset in ("directors", "cast")
    ]
    shows = credits[0].union(credits[1]).where("person != ''").groupBy("person", "show_id").agg(
        F.bool_or("as_director").alias("directs"), F.bool_or(~F.col("as_director")).alias("appears")
    )

    def ids(role: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(role), F.col("show_id"))))

    return shows.groupBy("person").agg(
        ids("directs").alias("directed"), ids("appears").alias("appeared_in"), F.count("show_id").alias("shows")
    )


def gold_lookup_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids in the gold lookups that no gold title has, with their number of lookup rows."""
    rules = rules_from_table(source_table(spark, source_dir, "quality_rules"), "titles")
    titles = drop_invalid(titles_for_rules(spark, source_dir, rules), rules).select("show_id").distinct()
    ids = [
        _gold_lookup_rows(spark, source_dir, dataset).groupBy("show_id").agg(F.count("*").alias("lookup_rows"))
        .select(F.lit(dataset).alias("dataset"), "show_id", "lookup_rows")
        for dataset in LOOKUPS
    ]
    return reduce(DataFrame.unionByName, ids).join(titles, "show_id", "left_anti").select("dataset", "show_id", "lookup_rows")
