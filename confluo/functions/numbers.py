"""Number parsing with per-column decimal and grouping symbols.

Each parser takes already-trimmed text (null for blank) and returns null when
the text is not a number of the stated format, so callers can send the
original text to a quarantine instead of failing the job (ANSI casts raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.text import col_of

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL_POINT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL_COMMA = r"^[+-]?([0-9]+,?[0-9]*|,[0-9]+)$"
_DECIMAL_COMMA_GROUPED = r"^[+-]?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]*)?$"


def parse_long(c: str | Column) -> Column:
    """Integer text to bigint."""
    x = col_of(c)
    return F.when(x.rlike(_INTEGER), x.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Decimal-point text to double."""
    x = col_of(c)
    return F.when(x.rlike(_DECIMAL_POINT), x.try_cast("double"))


def parse_double_comma(c: str | Column, grouping: bool = True) -> Column:
    """Decimal-comma text to double; with ``grouping``, dots may group thousands.

    ``1.234,56`` is 1234.56 and ``12,5`` is 12.5.
    """
    x = col_of(c)
    plain = F.when(x.rlike(_DECIMAL_COMMA), F.replace(x, F.lit(","), F.lit(".")).try_cast("double"))
    if not grouping:
        return plain
    grouped = F.when(
        x.rlike(_DECIMAL_COMMA_GROUPED),
        F.replace(F.replace(x, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast("double"),
    )
    return F.coalesce(plain, grouped)


def parse_whole_number(c: str | Column) -> Column:
    """A number printed as integer or as ``123.0``, stored as bigint; null if it is too large for one."""
    x = col_of(c)
    return F.coalesce(parse_long(x), parse_double(x).try_cast("bigint"))


def first_digit(c: str | Column) -> Column:
    """The digit of a quarter label such as ``3º``; null when it has none."""
    d = F.regexp_extract(col_of(c), r"^([0-9])", 1)
    return F.when(d != "", d.cast("int"))
