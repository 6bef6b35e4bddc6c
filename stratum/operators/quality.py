"""Named SQL row rules: keep, reject and count rows by rule set.

A rule set is a mapping from rule name to a SQL boolean expression. A row passes when every predicate is
true; false or NULL (unknown) fails it, as in ``WHERE``. An empty rule set keeps every row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def rules_from_table(rules_df: DataFrame, rule_set: str) -> dict[str, str]:
    """The named predicates of one rule set from a (rule_set, rule_name, predicate) table.

    A rule table is configuration, a handful of rows, so it is read to the driver; repeated copies of a
    rule collapse to one. Predicate text keeps its irregular case and blanks: SQL parses it either way.
    """
    rows = (
        rules_df.where(F.col("rule_set") == rule_set)
        .select("rule_name", "predicate")
        .dropDuplicates(["rule_name"])
        .collect()
    )
    return {r["rule_name"]: r["predicate"] for r in sorted(rows, key=lambda r: r["rule_name"])}


def rule_holds(predicate: str) -> Column:
    """True only when the predicate is true; false and unknown both fail."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules_hold(rules: Rules) -> Column:
    if not rules:
        return F.lit(True)
    return reduce(lambda a, b: a & b, (rule_holds(p) for p in rules.values()))


def drop_invalid(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows for which every rule holds. Batch or streaming."""
    if not rules:
        return df
    return df.where(all_rules_hold(rules))


def rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """The complement of ``drop_invalid``: rows for which at least one rule is false or unknown."""
    return df.where(~all_rules_hold(rules))


def rule_metrics(df: DataFrame, rules: Rules, target: str) -> DataFrame:
    """(target, rule_name, rows_checked, rows_failed) for every rule, in one pass over ``df``.

    A row failing several rules counts once for each. The aggregate is global, so each partition emits one
    partial row and only those partials meet in the final task.
    """
    names = list(rules)
    if not names:
        empty = "target string, rule_name string, rows_checked bigint, rows_failed bigint"
        return df.sparkSession.createDataFrame([], empty)
    aggs = [F.count(F.lit(1)).alias("__checked")] + [
        F.count(F.when(~rule_holds(rules[n]), F.lit(1))).alias(f"__failed_{i}") for i, n in enumerate(names)
    ]
    totals = df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("rule_name"), F.col(f"__failed_{i}").alias("rows_failed"))
                for i, n in enumerate(names)
            ]
        )
    )
    return totals.select(F.col("__checked").alias("rows_checked"), per_rule.alias("r")).select(
        F.lit(target).alias("target"),
        F.col("r.rule_name").alias("rule_name"),
        F.col("rows_checked").cast("bigint"),
        F.col("r.rows_failed").cast("bigint").alias("rows_failed"),
    )


def observe_rules(df: DataFrame, rules: Rules, observation: str) -> DataFrame:
    """Attach per-rule counts to every batch or micro-batch of ``df`` under the name ``observation``.

    The counts (``rows_checked`` and ``failed_<i>`` for the i-th rule, in the order of ``rules``) are
    computed as the rows pass, with no extra scan; a streaming query reports them in each progress's
    observed metrics. Put it before ``drop_invalid`` to count the rows a table run checks.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")] + [
        F.count(F.when(~rule_holds(p), F.lit(1))).alias(f"failed_{i}") for i, p in enumerate(rules.values())
    ]
    return df.observe(observation, *aggs)
