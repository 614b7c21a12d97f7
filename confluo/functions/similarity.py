"""Name similarity: ``200 * LCS(a, b) / (len(a) + len(b))``, 0 to 100.

LCS is the longest common subsequence counted in Unicode characters; case,
accents and spaces count. Scores are exact rationals, so threshold tests are
done on integers: ``score >= t`` is ``200 * lcs >= t * (len(a) + len(b))``.

The LCS length itself is computed with the bit-parallel algorithm of Allison
and Dix (1986) / Hyyrö (2004): one pass over ``a`` with a bit-vector the length
of ``b``. It runs in an Arrow-batched pandas UDF, and only on pairs that the
lossless native filters in ``operators.matching`` let through.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confluo.functions.text import col_of


def lcs_length(a: str | None, b: str | None) -> int:
    """Length of the longest common subsequence of two strings."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(b) - v.bit_count()


def similarity_py(a: str, b: str) -> float:
    """The score of two strings in plain Python (0 when both are empty)."""
    n = len(a) + len(b)
    return 0.0 if n == 0 else 200.0 * lcs_length(a, b) / n


def _lcs_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_length(x, y) for x, y in zip(a, b)], dtype="int32")


# Marked non-deterministic only so that Catalyst evaluates it once, where it
# is written, and never copies it into a pushed-down filter.
lcs_udf = F.pandas_udf(_lcs_batch, T.IntegerType()).asNondeterministic()


def lcs(a: str | Column, b: str | Column) -> Column:
    """LCS length of two string columns (null when either is null)."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNotNull() & b.isNotNull(), lcs_udf(a, b))


def score_from_lcs(lcs_col: Column, a: str | Column, b: str | Column) -> Column:
    n = F.length(col_of(a)) + F.length(col_of(b))
    return F.when(n > 0, F.lit(200.0) * lcs_col / n).otherwise(F.lit(0.0))


def similarity(a: str | Column, b: str | Column) -> Column:
    """The score of two string columns, 0..100."""
    return score_from_lcs(lcs(a, b), a, b)
