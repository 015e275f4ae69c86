"""Text helpers: delimited fields and numeric text.

All are JVM-side column expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written in plain text, optionally signed, with optional
# surrounding white space: "12", "-3.5", " 7. ", ".25".  Exponents, "NaN"
# and "Infinity" are not decimal numbers.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_count(value: str | Column, sep: str = ",") -> Column:
    """Number of fields after splitting on every ``sep`` (no quote handling)."""
    return F.size(F.split(_col(value), sep, -1))


def field(value: str | Column, index: int, sep: str = ",") -> Column:
    """The 0-based ``index``-th field, untrimmed; NULL when there are fewer.

    An empty field is the empty string, not NULL.
    """
    return F.get(F.split(_col(value), sep, -1), index)


def is_decimal_text(value: str | Column) -> Column:
    """True when the text is a plain decimal number (spaces around allowed)."""
    return F.coalesce(_col(value).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_text(value: str | Column) -> Column:
    """The number a decimal text holds, as a double; NULL for anything else."""
    text = _col(value)
    return F.when(is_decimal_text(text), F.trim(text).try_cast("double"))


def matches(value: str | Column, pattern: str) -> Column:
    """Unanchored regular-expression match; NULL text never matches."""
    return F.coalesce(_col(value).rlike(pattern), F.lit(False))
