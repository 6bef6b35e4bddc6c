"""Column types that widen as rows arrive. All values are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from stratum.sinks.tables import SchemaMismatchError
from stratum.sinks.widening import append_widening, widened_table

COLUMNS = ["id", "code", "weight", "day", "seen", "flag", "big", "none"]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS)


def test_types_widen_and_values_stay(spark, scratch):
    table, types = f"{scratch}/widening/table", f"{scratch}/widening/types"
    first = [("12", "7", "35", "2024-02-29", "2024-01-01", "true", "9007199254740993", None), (None, "0", "-2", None, None, "false", "1", None)]
    append_widening(spark.createDataFrame(first, SCHEMA), table, types)
    before = widened_table(spark, table, types)
    assert [t for _, t in before.dtypes] == ["bigint", "bigint", "bigint", "date", "date", "boolean", "bigint", "string"]
    assert before.where("id = 12").first()["big"] == 9007199254740993

    second = [("s13", "007", "1.50", "2024-03-01", "2024-01-02 10:30:00", "true", "0.5", None)]
    append_widening(spark.createDataFrame(second, SCHEMA), table, types)
    after = widened_table(spark, table, types)
    assert [t for _, t in after.dtypes] == ["string", "string", "double", "date", "timestamp_ntz", "boolean", "string", "string"]
    rows = {r["code"]: r for r in after.collect()}
    assert tuple(rows["007"])[:5] == ("s13", "007", 1.5, dt.date(2024, 3, 1), dt.datetime(2024, 1, 2, 10, 30))
    assert (rows["7"]["id"], rows["7"]["seen"], rows["7"]["big"]) == ("12", dt.datetime(2024, 1, 1), "9007199254740993")


@pytest.mark.parametrize("text", ["2024-02-30", "9223372036854775808", "1e3", "+1", " 1", "1\n", "", "-", "1.", "TRUE"])
def test_other_text_stays_text(spark, scratch, text):
    table, types = f"{scratch}/odd-{text.encode().hex()}/table", f"{scratch}/odd-{text.encode().hex()}/types"
    append_widening(spark.createDataFrame([(text,)], "v string"), table, types)
    assert widened_table(spark, table, types).collect() == [(text,)]


def test_empty_append_and_other_columns(spark, scratch):
    table, types = f"{scratch}/widening-empty/table", f"{scratch}/widening-empty/types"
    append_widening(spark.createDataFrame([("1",)], "v string"), table, types)
    append_widening(spark.createDataFrame([], "v string"), table, types)
    assert widened_table(spark, table, types).collect() == [(1,)]
    with pytest.raises(SchemaMismatchError):
        append_widening(spark.createDataFrame([("1",)], "w string"), table, types)
    assert widened_table(spark, table, types).collect() == [(1,)]
