"""Named SQL rules: false and unknown both drop, kept and rejected rows split the input exactly."""

from __future__ import annotations

from collections import Counter

from stratum.operators import drop_invalid, rejected_rows, rule_metrics, rules_from_table

SCHEMA = "show_id string, minutes int"
ROWS = [("1", 10), ("2", 0), (None, 5), ("", None), (" 3 ", -1), ("1", 10), (None, None)]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_false_and_unknown_drop(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_invalid(df, {"has_id": "show_id IS NOT NULL", "positive": "minutes > 0"})
    assert _bag(kept) == Counter({("1", 10): 2})


def test_no_rules_keep_everything_and_names_do_not_matter(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _bag(drop_invalid(df, {})) == Counter(ROWS)
    a = drop_invalid(df, {"x": "show_id is not null"})
    b = drop_invalid(df, {"another name": "  SHOW_ID IS NOT NULL "})
    assert _bag(a) == _bag(b)


def test_kept_and_rejected_partition_the_input(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rules = {"has_id": "show_id IS NOT NULL", "positive": "minutes > 0"}
    assert _bag(drop_invalid(df, rules)) + _bag(rejected_rows(df, rules)) == Counter(ROWS)


def test_rule_metrics_count_each_rule(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = rule_metrics(df, {"has_id": "show_id IS NOT NULL", "positive": "minutes > 0"}, "t").collect()
    assert {(r.rule_name, r.rows_checked, r.rows_failed) for r in got} == {("has_id", 7, 2), ("positive", 7, 4)}


def test_rules_from_table_collapses_copies(spark):
    table = spark.createDataFrame(
        [("lookups", "rule1", " show_id is NOT NULL"), ("lookups", "rule1", " show_id is NOT NULL"),
         ("titles", "rule2", "show_id is NOT NULL"), ("titles", "rule1", "newflag is NOT NULL")],
        "rule_set string, rule_name string, predicate string",
    )
    assert rules_from_table(table, "lookups") == {"rule1": " show_id is NOT NULL"}
    assert list(rules_from_table(table, "titles")) == ["rule1", "rule2"]


def test_rule_metrics_use_the_rank_only_when_a_rule_reads_it(spark):
    from stratum.plans import catalogue
    from tests.support import data_dir

    src = data_dir("sf0.001")
    plain = catalogue.titles_for_rules(spark, src, {"r": "show_id IS NOT NULL"})
    ranked = catalogue.titles_for_rules(spark, src, {"r": "duration_ranking < 3"})
    assert "duration_ranking" not in plain.columns and "duration_ranking" in ranked.columns
    assert plain.count() == ranked.count()
