"""Gold: validated tables streamed incrementally from silver and published by name.

Lookups stream from their silver tables and drop rows failing the lookup rules. Titles first stream
unfiltered into a staging table; a streaming view adds ``newflag``; the final table streams from that view
through the titles rules.

Every run appends its per-rule checked and failed counts, observed as the rows pass, to an audit table.

Silver titles is overwritten on every rebuild and a file stream would take the rewritten files as new rows,
so titles are refreshed fully: staging and final tables are pointed at new, empty locations and get fresh
checkpoints. Earlier versions are left on disk for whoever owns the lake to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.lake import Lake
from stratum.operators.quality import Rules, drop_invalid, observe_rules
from stratum.sinks.tables import table_append
from stratum.sources.literal import rows_frame
from stratum.operators.transform import add_constant
from stratum.operators.views import stream_view
from stratum.sources.tables import named_stream_source, table_stream_source
from stratum.streaming.sinks import CATCH_UP, await_all, replace_table_location, schema_ddl, stream_table_sink

STAGING = "gold_titles_staging"
FLAGGED_VIEW = "gold_titles_flagged"
FINAL = "gold_titles"


def _location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name.replace("`", "")):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)


def _target(spark: SparkSession, lake: Lake, table: str, sdf: DataFrame, full_refresh: bool) -> tuple[str, str]:
    """(location, checkpoint) of a published table's newest version; a full refresh starts a new, empty one.

    The lake's state lists the versions, so a catalog that does not know the table (any more) gets it back.
    """
    name, versions = lake.table(table), lake.state(f"{table}/versions")
    version = None if full_refresh else _newest_version(spark, versions)
    if version is None:
        version = f"version={time.time_ns()}-{uuid.uuid4().hex[:8]}"
        rows_frame(spark, [(version,)], "value string").write.mode("append").text(versions)
    location = lake.gold(f"{table}/{version}")
    if not (_location(spark, name) or "").rstrip("/").endswith(version):
        replace_table_location(spark, name, schema_ddl(sdf), location, lake.table_format)
    return location, lake.state(f"{table}/{version}")


def _newest_version(spark: SparkSession, versions: str) -> str | None:
    try:
        return spark.read.text(versions).agg(F.max("value")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(
    spark: SparkSession, lake: Lake, table: str, sdf: DataFrame, full_refresh: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream ``sdf`` into the named gold table, one checkpoint per table."""
    lake.ensure_namespace(spark)
    location, checkpoint = _target(spark, lake, table, sdf, full_refresh)
    return stream_table_sink(sdf, lake.table(table), checkpoint, location, trigger, lake.table_format)


def rule_metrics_path(lake: Lake) -> str:
    """Audit table of per-rule counts, one row per gold table, rule and run."""
    return lake.layer("audit/rule_metrics")


def _validated(sdf: DataFrame, rules: Rules, table: str) -> DataFrame:
    """``sdf`` through ``rules``, counting checked and failed rows per rule as it goes."""
    return drop_invalid(observe_rules(sdf, rules, f"rules_{table}"), rules)


def _observed_counts(batches: dict[int, dict], table: str, n_rules: int) -> tuple[int, list[int]]:
    checked, failed = 0, [0] * n_rules
    for observed in batches.values():
        metrics = observed.get(f"rules_{table}")
        if metrics is None:
            continue
        checked += metrics["rows_checked"] or 0
        failed = [f + (metrics[f"failed_{i}"] or 0) for i, f in enumerate(failed)]
    return checked, failed


def record_rule_metrics(
    spark: SparkSession, lake: Lake, rules: Rules, queries: Mapping[str, StreamingQuery], observed: dict[str, dict[int, dict]]
) -> None:
    """Append the per-rule counts that finished catch-up runs observed (gold table -> query) to the audit.

    Counts are summed over all micro-batches of each run, from what ``await_all`` returned.
    A run with nothing new records zero rows checked. All tables of one step go in one append.
    """
    names = list(rules)
    rows = []
    for table, query in queries.items():
        checked, failed = _observed_counts(observed[str(query.runId)], table, len(names))
        rows += [(str(query.runId), table, n, checked, f) for n, f in zip(names, failed)]
    if not rows:
        return
    table_append(
        rows_frame(
            spark, rows, "run_id string, target string, rule_name string, rows_checked bigint, rows_failed bigint"
        ).withColumn("recorded_at", F.current_timestamp()),
        rule_metrics_path(lake),
        lake.table_format,
    )


def gold_lookups(
    spark: SparkSession,
    lake: Lake,
    silver_paths: Mapping[str, str],
    rules: Rules,
    trigger: dict | None = None,
    timeout_s: float | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Stream every silver lookup (gold table name -> silver path) into its gold table through ``rules``.

    The streams are independent and run concurrently. Rows appended to silver later arrive exactly once in
    the next run. ``max_files_per_trigger`` splits a large backlog into bounded micro-batches. Returns
    gold table name -> qualified catalog name.
    """
    queries = {
        target: publish(
            spark, lake, target,
            _validated(table_stream_source(spark, path, lake.table_format, max_files_per_trigger=max_files_per_trigger), rules, target),
            trigger=trigger,
        )
        for target, path in silver_paths.items()
    }
    if (trigger or CATCH_UP) == CATCH_UP:
        observed = await_all(list(queries.values()), timeout_s)
        record_rule_metrics(spark, lake, rules, queries, observed)
    return {t: lake.table(t) for t in silver_paths}


def gold_titles_staging(
    spark: SparkSession,
    lake: Lake,
    silver_path: str,
    full_refresh: bool = False,
    timeout_s: float | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Unfiltered incremental copy of silver titles; NULL and empty ids are kept."""
    source = table_stream_source(spark, silver_path, lake.table_format, max_files_per_trigger=max_files_per_trigger)
    await_all([publish(spark, lake, STAGING, source, full_refresh)], timeout_s)
    return lake.table(STAGING)


def flagged_titles_view(spark: SparkSession, lake: Lake, view: str | None = None) -> str:
    """Streaming view over staging that adds ``newflag`` = 1; it stores nothing.

    Named ``gold_titles_flagged_<namespace>`` unless given, so lakes sharing a session keep apart.
    """
    name = view or f"{FLAGGED_VIEW}_{lake.namespace}"
    return stream_view(add_constant(named_stream_source(spark, lake.table(STAGING)), "newflag", 1), name)


def gold_titles(
    spark: SparkSession,
    lake: Lake,
    silver_path: str,
    rules: Rules,
    full_refresh: bool = False,
    timeout_s: float | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Staging, then flagged view, then the titles rules, then the final table. Returns its name.

    Pass ``full_refresh=True`` after every overwrite of silver titles.
    """
    gold_titles_staging(spark, lake, silver_path, full_refresh, timeout_s, max_files_per_trigger)
    view = flagged_titles_view(spark, lake)
    query = publish(spark, lake, FINAL, _validated(named_stream_source(spark, view), rules, FINAL), full_refresh)
    observed = await_all([query], timeout_s)
    record_rule_metrics(spark, lake, rules, {FINAL: query}, observed)
    return lake.table(FINAL)


def read_view_once(spark: SparkSession, lake: Lake, view: str, folder: str, timeout_s: float | None = None) -> DataFrame:
    """What a streaming view shows now, written to an inspection folder and read back as a batch."""
    sdf = named_stream_source(spark, view)
    q = (
        sdf.writeStream.format("parquet")
        .option("checkpointLocation", lake.state(folder))
        .trigger(availableNow=True)
        .start(lake.layer(folder))
    )
    await_all([q], timeout_s)
    return spark.read.parquet(lake.layer(folder)).select(*[F.col(c) for c in sdf.columns])
