"""Silver titles: the cleaned, typed and ranked catalogue, rebuilt from bronze and overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.rank import dense_rank_global
from stratum.operators.transform import cast_int_lenient, encode_category, fill_nulls, split_element
from stratum.operators.views import session_view, shared_view
from stratum.sinks.tables import table_overwrite
from stratum.sources.tables import DEFAULT_FORMAT, table_scan

# Defaults for missing durations, whatever the title's type: a film gets 1 season, a series 0 minutes.
DURATION_DEFAULTS = {"duration_minutes": "0", "duration_seasons": "1"}
DURATION_COLUMNS = ["duration_minutes", "duration_seasons"]
# Exact, case-sensitive type codes; every other value, NULL included, is 0.
TYPE_CODES = {"Movie": 1, "TV Show": 2}

SILVER_VIEW = "silver_titles"


def typed_titles(bronze: DataFrame) -> DataFrame:
    """Fill, lenient cast, short title and type code: every row-wise step of silver (no rank)."""
    df = fill_nulls(bronze, DURATION_DEFAULTS)
    df = cast_int_lenient(df, DURATION_COLUMNS)
    df = split_element(df, "title", ":", 0, "Shorttitle")
    return encode_category(df, "type", TYPE_CODES, 0, "type_flag")


def build_silver_titles(bronze: DataFrame) -> DataFrame:
    """Silver titles from bronze: one row per bronze row, other columns passed through in order.

    Fill comes before the cast, so junk text ends as NULL rather than as the default. The duration rank
    covers every row, including rows that gold later drops.
    """
    return dense_rank_global(typed_titles(bronze), "duration_minutes", "duration_ranking", descending=True)


def refresh_silver_titles(
    spark: SparkSession,
    bronze: DataFrame,
    silver_path: str,
    view: str = SILVER_VIEW,
    shared: str | None = SILVER_VIEW,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Replace every row of the silver titles table, then register it as a session and a shared view.

    Views are defined over the stored table, so queries through them read files instead of rebuilding.
    """
    table_overwrite(build_silver_titles(bronze), silver_path, fmt)
    silver = table_scan(spark, silver_path, fmt)
    if view:
        session_view(silver, view)
    if shared:
        shared_view(silver, shared)
    return silver
