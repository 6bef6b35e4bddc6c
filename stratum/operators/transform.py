"""Row-wise transforms: null defaults, lenient casts, derived columns, constants."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.scalar import category_code, lenient_int, text_before


def _replace_columns(df: DataFrame, new: Mapping[str, Any]) -> DataFrame:
    """One projection that replaces the named columns in place, keeping column order."""
    missing = [c for c in new if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns])


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace NULL per column by a default, cast to the column's own type.

    Only NULL is replaced: empty strings, blanks and junk stay. Unknown columns raise.
    """
    types = dict(df.dtypes)
    return _replace_columns(
        df,
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items() if c in types}
        | {c: F.col(c) for c in defaults if c not in types},
    )


def cast_int_lenient(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns in place to 32-bit integers without ever raising (see ``lenient_int``)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return _replace_columns(df, {c: lenient_int(c, fields.get(c)) for c in cols})


def split_element(df: DataFrame, col: str, delimiter: str, index: int, out: str) -> DataFrame:
    """Add ``out``: element ``index`` of ``col`` split on a literal delimiter (untrimmed)."""
    return df.withColumn(out, text_before(col, delimiter, index))


def encode_category(
    df: DataFrame, col: str, mapping: Mapping[str, int], default: int, out: str
) -> DataFrame:
    """Add ``out``: integer code of ``col`` by exact equality, ``default`` otherwise (NULL included)."""
    return df.withColumn(out, category_code(col, mapping, default))


def add_constant(df: DataFrame, out: str, value: Any) -> DataFrame:
    """Add a literal column; works on batch and streaming DataFrames alike."""
    return df.withColumn(out, F.lit(value))
