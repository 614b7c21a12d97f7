"""Key normalisation and reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from confluo.functions.text import col_of

TAX_ID_WIDTH = 8


def normalize_tax_id(c: str | Column) -> Column:
    """Trim; when only digits and shorter than 8, left-pad with zeros to 8."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]+$") & (F.length(t) < TAX_ID_WIDTH),
                  F.lpad(t, TAX_ID_WIDTH, "0")).otherwise(t)


# The reporting quarters, in time order: 2020 Q1 to 2023 Q4 without 2022 Q2,
# which was never published.
PERIODS: list[tuple[int, int]] = [
    (y, q) for y in range(2020, 2024) for q in range(1, 5) if (y, q) != (2022, 2)
]


def period_label(year: int, quarter: int) -> str:
    return f"y{year}q{quarter}"


PERIOD_LABELS = [period_label(y, q) for y, q in PERIODS]


def period_index(year: str | Column, quarter_no: str | Column) -> Column:
    """Position of (year, quarter) in ``PERIODS``; null for any other pair."""
    y, q = col_of(year), col_of(quarter_no)
    expr = None
    for i, (py, pq) in enumerate(PERIODS):
        cond = (y == py) & (q == pq)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def period_label_col(year: str | Column, quarter_no: str | Column) -> Column:
    return F.concat(F.lit("y"), col_of(year).cast("string"), F.lit("q"), col_of(quarter_no).cast("string"))
