"""Fuzzy best-match join of names against a dimension.

Every name on the left is matched to the right-hand name with the highest
similarity (``functions.similarity``), ties to the smallest name by code
point, and kept when the score reaches a threshold (90 by default).

Plan, all of it Spark joins and aggregates:

1. Names are reduced to distinct values on both sides first, so the work
   depends on distinct spellings, not on rows.
2. Exact equal names are settled with an equi-join; they score 100 and
   cannot be beaten.
3. The remaining names of both sides are dealt into blocks of a bounded size,
   and each task compares one left block with one right block
   (``operators.name_blocks``). No pair of names becomes a row before it is
   known to reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.functions.similarity import score_from_lcs
from confluo.operators.name_blocks import similar_names
from confluo.session import checkpoint_root, too_large_to_broadcast

DEFAULT_THRESHOLD = 90
MIN_THRESHOLD = 51


# Names of either side that are compared in one task: as many as give every core some blocks, within these limits.
SMALLEST_BLOCK, LARGEST_BLOCK = 2_000, 50_000
MOST_TASKS = 10_000


def rarest_apart(counts: np.ndarray, wanted: int, width: int) -> list[int]:
    """``wanted`` positions at least ``width`` apart with the smallest sum of ``counts``, in order.

    Takes time with the product of positions and ``wanted``.
    """
    least = [np.full(wanted + 1, np.inf) for _ in range(width)]
    for row in least:
        row[0] = 0.0
    taken = np.zeros((len(counts), wanted + 1), bool)
    for i, count in enumerate(counts):
        without, taking = least[-1], least[0][:-1] + count
        taken[i, 1:] = taking < without[1:]
        least = [*least[1:], np.concatenate((without[:1], np.minimum(without[1:], taking)))]
    found, i = [], len(counts) - 1
    while wanted and i >= 0:
        if taken[i, wanted]:
            found.append(i)
            wanted -= 1
            i -= width
        else:
            i -= 1
    return found[::-1]


def _fan_out_partitions(spark) -> int:
    """Tasks for the comparison: the shuffle width, and at least four tasks per core."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(width, 4 * spark.sparkContext.defaultParallelism)


def scored_pairs(left: DataFrame, right: DataFrame, a: str = "a", b: str = "b",
                 threshold: int = DEFAULT_THRESHOLD, once: bool = False) -> DataFrame:
    """All (a, b, score) with score >= threshold, exact and lossless, each pair once.

    ``left`` and ``right`` hold distinct non-empty names in columns ``a`` and
    ``b``; both are stored first, as their numbers decide the blocks. With
    ``once`` only pairs with a < b are formed, for names matched among
    themselves: both sides then hold the same names.
    """
    t = int(threshold)
    if not MIN_THRESHOLD <= t <= 100:
        raise ValueError(f"threshold must be from {MIN_THRESHOLD} to 100")
    spark = left.sparkSession
    checkpoint_root(spark)
    mine, theirs = left.select(F.col(a).alias("_a")).checkpoint(), right.select(F.col(b).alias("_b")).checkpoint()
    names, others = mine.count(), theirs.count()
    block = min(max(math.isqrt(names * others // _fan_out_partitions(spark)), SMALLEST_BLOCK), LARGEST_BLOCK)
    rows, columns = -(-names // block) or 1, -(-others // block) or 1

    def compare(some: pd.DataFrame, more: pd.DataFrame) -> pd.DataFrame:
        # Two blocks of the same names meet once, so a pair may come the wrong way round.
        within = once and len(some) and len(more) and some["_row"].iat[0] == more["_column"].iat[0]
        found = [(y, x, n) if once and y < x else (x, y, n)
                 for x, y, n in similar_names(some["_a"].tolist(), more["_b"].tolist(), t) if not within or x < y]
        return pd.DataFrame(found, columns=["_a", "_b", "_lcs"])

    def dealt(side: DataFrame, name: str, number: str, parts: int, other: str, copies: int) -> DataFrame:
        side = side.select(name, F.pmod(F.xxhash64(name), F.lit(parts)).cast("int").alias(number),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))
        if once:
            side = side.where(F.col("_row") <= F.col("_column"))
        # Each pair of blocks has a task of its own: dealt by hash, several would meet in one while others had none.
        return side.withColumn("_pair", F.col("_row") * columns + F.col("_column")) \
            .repartitionById(min(rows * columns, MOST_TASKS), "_pair")
    pairs = dealt(mine, "_a", "_row", rows, "_column", columns).groupBy("_pair") \
        .cogroup(dealt(theirs, "_b", "_column", columns, "_row", rows).groupBy("_pair")) \
        .applyInPandas(compare, "_a string, _b string, _lcs int")
    return pairs.select(F.col("_a").alias(a), F.col("_b").alias(b), score_from_lcs(F.col("_lcs"), "_a", "_b").alias("score"))


def best_match(left: DataFrame, right: DataFrame, a: str = "a", b: str = "b",
               threshold: int = DEFAULT_THRESHOLD, scorer: Callable[..., DataFrame] | None = None) -> DataFrame:
    """For each distinct left name, its best right name scoring >= threshold.

    Returns (a, b, score); ties go to the smallest right name by code point.
    Left names without a qualifying right name are absent. Another ``scorer``
    has the signature of ``scored_pairs`` and returns all pairs that reach the
    threshold; how it finds them is its own affair (see ``word_matching``).
    """
    names = left.select(F.col(a).alias(a)).where(F.col(a).isNotNull() & (F.length(F.col(a)) > 0)).distinct()
    dims = right.select(F.col(b).alias(b)).where(F.col(b).isNotNull() & (F.length(F.col(b)) > 0)).distinct()
    if scorer:
        return _best_of(scorer(names, dims, a, b, threshold), a, b)
    # Stored once: the names are often the end of a long way, and are used for both joins.
    checkpoint_root(names.sparkSession)
    names, dims = names.checkpoint(), dims.checkpoint()
    known = too_large_to_broadcast(dims)
    exact = names.join(known, names[a] == dims[b]).select(names[a].alias(a), dims[b].alias(b), F.lit(100.0).alias("score"))
    rest = names.join(known, names[a] == dims[b], "left_anti")
    return exact.unionByName(_best_of(scored_pairs(rest, dims, a, b, threshold), a, b))


def _best_of(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.groupBy(a).agg(
        F.min_by(F.struct(F.col(b), F.col("score")), F.struct(-F.col("score"), F.col(b))).alias("_m")
    ).select(a, F.col("_m")[b].alias(b), F.col("_m.score").alias("score"))
