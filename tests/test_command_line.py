"""The command line lists the catalogue queries and runs one into a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from stratum.__main__ import main, query_names
from tests.support import data_dir


def test_lists_every_catalogue_query(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == query_names() and "gold_titles" in names and "silver_titles_refresh" in names


def test_runs_a_query_into_a_new_folder_and_refuses_an_existing_one(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="stratum-cli-"), "counts")
    assert main(["query", "titles_count_by_type", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["type", "total_count"]
    with pytest.raises(Exception):
        main(["query", "titles_count_by_type", data_dir("sf0.001"), "--output", out])
