"""Silver and gold titles on hand-worked rows: NULLs, junk numbers, ties, colons and letter case."""

from __future__ import annotations

from collections import Counter

from stratum.operators import add_constant, count_by, drop_invalid
from stratum.plans.silver import build_silver_titles

SCHEMA = "show_id string, type string, title string, duration_minutes string, duration_seasons string"
ROWS = [
    ("1", "Movie", "Harbor: Dawn: Redux", "120", None),
    ("2", "Movie", "Plain", " 120 ", None),
    ("3", "TV Show", "Orbit : Two", None, "3"),
    ("4", "movie", ":Untitled", "90.7", None),
    ("5", None, None, "90 min", "n/a"),
    (None, "Movie", "No Id", "200", None),
    ("2", "Movie", 'Été, "bis"', "2147483648", None),
    ("", "Short", "", "-5.9", ""),
]
# minutes, seasons, Shorttitle, type_flag, duration_ranking
EXPECTED = [
    (120, 1, "Harbor", 1, 2),
    (120, 1, "Plain", 1, 2),
    (0, 3, "Orbit ", 2, 4),
    (90, 1, "", 0, 3),
    (None, None, None, 0, 6),
    (200, 1, "No Id", 1, 1),
    (None, 1, 'Été, "bis"', 1, 6),
    (-5, None, "", 0, 5),
]


def _silver(spark):
    return build_silver_titles(spark.createDataFrame(ROWS, SCHEMA))


def test_silver_golden_rows(spark):
    silver = _silver(spark)
    assert silver.columns == [
        "show_id", "type", "title", "duration_minutes", "duration_seasons",
        "Shorttitle", "type_flag", "duration_ranking",
    ]
    got = Counter(tuple(r) for r in silver.collect())
    want = Counter(r[:3] + e for r, e in zip(ROWS, EXPECTED))
    assert got == want


def test_silver_types(spark):
    types = dict(_silver(spark).dtypes)
    assert types["duration_minutes"] == "int" and types["duration_seasons"] == "int"
    assert types["type_flag"] == "int" and types["duration_ranking"] == "int"


def test_gold_keeps_silver_ranks_and_drops_only_null_ids(spark):
    gold = drop_invalid(add_constant(_silver(spark), "newflag", 1),
                        {"rule1": "newflag is NOT NULL", "rule2": " show_id IS not null"})
    rows = gold.collect()
    assert len(rows) == 7
    assert min(r["duration_ranking"] for r in rows) == 2
    assert sorted(r["show_id"] for r in rows).count("2") == 2 and "" in [r["show_id"] for r in rows]


def test_counts_by_type(spark):
    got = {r["type"]: r["total_count"] for r in count_by(_silver(spark), "type").collect()}
    assert got == {"Movie": 4, "TV Show": 1, "movie": 1, "Short": 1, None: 1}


def test_stored_silver_schema_from_the_catalogue(spark):
    from stratum.plans import catalogue
    from tests.support import data_dir

    got = [tuple(r) for r in catalogue.silver_titles_schema(spark, data_dir("sf0.001")).orderBy("position").collect()]
    assert got == [
        (1, "show_id", "string"), (2, "type", "string"), (3, "title", "string"), (4, "date_added", "string"),
        (5, "release_year", "string"), (6, "rating", "string"), (7, "duration_minutes", "int"),
        (8, "duration_seasons", "int"), (9, "description", "string"), (10, "file_id", "bigint"),
        (11, "Shorttitle", "string"), (12, "type_flag", "int"), (13, "duration_ranking", "int"),
    ]
