"""Scalar column expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Text an untyped runtime casts to an integer: blanks, sign, digits, an optional fraction, blanks.
_DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
# '.5' and '-.5' cast to 0: only a fraction, no integer digits.
_FRACTION_ONLY = r"^\s*[+-]?\.[0-9]+\s*$"
# The signed integer part of a matching text.
_INTEGER_PART = r"^\s*([+-]?[0-9]+)"


def lenient_int(col: Column | str, source_type: DataType | None = None) -> Column:
    """32-bit integer the way a non-ANSI cast reads it, and never an error.

    Text: optional blanks, optional sign, digits with an optional fraction (or only '.digits'), optional
    blanks; the fraction is truncated toward zero. Anything else, or a value beyond 32 bits, gives NULL:
    ``'-5.9'`` -> -5, ``' 120 '`` -> 120, ``'.5'`` -> 0, ``'90 min'``/``'1e2'``/``'2147483648'`` -> NULL.
    Numeric columns are cast with ``try_cast``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if source_type is not None and not isinstance(source_type, StringType):
        if isinstance(source_type, NumericType):
            return c.try_cast("int")
        c = c.cast("string")
    integer_text = (
        F.when(c.rlike(_DECIMAL_TEXT), F.regexp_extract(c, _INTEGER_PART, 1))
        .when(c.rlike(_FRACTION_ONLY), F.lit("0"))
    )
    return integer_text.try_cast("int")


def text_before(col: Column | str, delimiter: str, index: int = 0) -> Column:
    """Element ``index`` of the text split on a literal delimiter, untrimmed.

    For index 0 this is the text before the first delimiter: the whole text when there is none, '' when the
    text starts with it, NULL for NULL. Other indexes give NULL when the text has too few parts.
    """
    c = F.col(col) if isinstance(col, str) else col
    if index == 0:
        return F.substring_index(c, delimiter, 1)
    return F.get(F.split(c, re.escape(delimiter)), index)


def category_code(col: Column | str, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Integer code by exact, case-sensitive equality; unmatched values and NULL get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for value, code in mapping.items():
        expr = F.when(c == value, F.lit(code)) if expr is None else expr.when(c == value, F.lit(code))
    if expr is None:
        return F.lit(default).cast("int")
    return expr.otherwise(F.lit(default)).cast("int")
