"""Rank correlation within groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confluo.operators.blocks import with_row_index


def _mean_places(df: DataFrame, value: str, name: str) -> DataFrame:
    """(_group, ``value``, ``name``): the mean place of each distinct value in the order of groups and values.

    A group's places start where the group before it ends. That shifts them
    all alike, which no correlation notices.
    """
    placed = with_row_index(df.select("_group", value).orderBy("_group", value), "_place")
    return placed.groupBy("_group", value).agg(F.avg("_place").alias(name))


def rank_correlation(df: DataFrame, groups: list[str], x: str, y: str) -> DataFrame:
    """Spearman's correlation of ``x`` and ``y`` in each group: (*groups, pairs, correlation).

    Equal values share their mean rank. Rows that lack either value are left
    out, a null in ``groups`` is a group of its own, and the correlation is
    null where ``x`` or ``y`` has fewer than two distinct values.
    """
    pairs = df.select(F.struct(*groups).alias("_group"), F.col(x).alias("_x"), F.col(y).alias("_y")) \
        .where("_x is not null and _y is not null")
    ranked = pairs.join(_mean_places(pairs, "_x", "_rx"), ["_group", "_x"]) \
        .join(_mean_places(pairs, "_y", "_ry"), ["_group", "_y"])
    varied = (F.min("_rx") < F.max("_rx")) & (F.min("_ry") < F.max("_ry"))
    found = ranked.groupBy("_group").agg(
        F.count(F.lit(1)).alias("pairs"), varied.alias("_varied"), F.covar_pop("_rx", "_ry").alias("_both"),
        (F.stddev_pop("_rx") * F.stddev_pop("_ry")).alias("_each"))
    return found.select(*[F.col("_group")[g].alias(g) for g in groups], "pairs",
                        F.when(F.col("_varied"), F.col("_both") / F.col("_each")).alias("correlation"))
