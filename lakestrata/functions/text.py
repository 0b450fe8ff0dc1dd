"""Text cleaning and number parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as an optional minus sign and digits.
MINUS_INTEGER = r"^-?[0-9]+\z"
# An integer written with an optional plus or minus sign and digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Trim leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def strip_whitespace(c: str | Column) -> Column:
    """Trim surrounding ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(col_of(c), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def parse_integer(c: str | Column, dtype: str = "bigint", pattern: str = SIGNED_INTEGER) -> Column:
    """Integer text (after trimming U+0020 spaces) to `dtype`.

    Anything that is not an integer, or lies outside the type's range, gives NULL.
    """
    s = strip_spaces(c)
    return F.when(s.rlike(pattern), s.try_cast(dtype))
