"""Keyed diff of two table versions: identical, changed, new or deleted per key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Parts that the keys of a stored snapshot are dealt into, by hash.
PARTS = 64
_PART = "_key_part"
IDENTICAL, CHANGED, NEW, DELETED = "identical", "changed", "new", "deleted"


def _unique_rows(df: DataFrame, keys: list[str], prefix: str, tag: str) -> DataFrame:
    """One row per key with its row count and (any) whole row as a struct.

    One hash aggregate per side: the count and the row are combined
    map-side, so a key repeated many times costs one partial row per task.
    """
    cols = df.columns
    return df.groupBy(*[F.col(k).alias(f"{prefix}{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"), F.any_value(F.struct(*[F.col(c) for c in cols])).alias(tag))


def diff_pairs(reference: DataFrame, compare: DataFrame, keys: list[str], compared: list[str],
               flag: str = "flag") -> DataFrame:
    """Full outer join of both versions by key (null equals null).

    Returns the ``_ref`` and ``_cmp`` row structs (null where a side lacks
    the key) and the flag. Keys repeated on either side are left out,
    because they cannot be paired.
    """
    ref = _unique_rows(reference, keys, "_r", "_ref")
    cmp = _unique_rows(compare, keys, "_c", "_cmp")
    cond = reduce(lambda a, b: a & b, [ref[f"_r{i}"].eqNullSafe(cmp[f"_c{i}"]) for i in range(len(keys))])
    joined = ref.join(cmp, cond, "full_outer").where(
        (F.coalesce(F.col("_rn"), F.lit(0)) <= 1) & (F.coalesce(F.col("_cn"), F.lit(0)) <= 1))
    same = reduce(lambda a, b: a & b, [F.col(f"_ref.{c}").eqNullSafe(F.col(f"_cmp.{c}")) for c in compared])
    flag_col = (F.when(F.col("_ref").isNull(), F.lit(NEW))
                .when(F.col("_cmp").isNull(), F.lit(DELETED))
                .when(same, F.lit(IDENTICAL))
                .otherwise(F.lit(CHANGED)))
    return joined.select("_ref", "_cmp", flag_col.alias(flag))


def keyed_diff(reference: DataFrame, compare: DataFrame, keys: list[str], compared: list[str],
               flag: str = "flag") -> DataFrame:
    """One row per key with its flag; the whole row comes from the compare side,
    except for deleted keys, which keep the reference row."""
    cols = compare.columns
    pairs = diff_pairs(reference, compare, keys, compared, flag)
    row = F.when(F.col(flag) == DELETED, F.col("_ref")).otherwise(F.col("_cmp"))
    return pairs.select(row.alias("_row"), flag).select(*[F.col("_row")[c].alias(c) for c in cols], flag)


def changed_values(reference: DataFrame, compare: DataFrame, keys: list[str], compared: list[str]) -> DataFrame:
    """For changed keys, one row per compared column whose value differs: old and new as doubles."""
    pairs = diff_pairs(reference, compare, keys, compared).where(F.col("flag") == CHANGED)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"_ref.{c}").cast("double").alias("old_value"),
                 F.col(f"_cmp.{c}").cast("double").alias("new_value"))
        for c in compared])
    exploded = pairs.select(*[F.col(f"_cmp.{k}").alias(k) for k in keys], F.explode(cells).alias("_c"))
    return exploded.where(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value"))).select(
        *keys, "_c.column_name", "_c.old_value", "_c.new_value")


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (null equals null) occurring on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def store_snapshot(df: DataFrame, path: str, keys: list[str], compared: list[str], parts: int = PARTS) -> None:
    """Store a table version so that ``stored_changes`` can skip what stayed the same.

    ``path/rows`` has one folder per part of the keys, ``path/digests`` the
    row count and a digest of the keys and compared values of each part. The
    digest adds up row hashes, so the order of rows doesn't matter.
    """
    dealt = df.withColumn(_PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    dealt.hint("rebalance", _PART).write.mode("overwrite").partitionBy(_PART).parquet(f"{path}/rows")
    values = list(dict.fromkeys([*keys, *compared]))
    # A hash passes over nulls, so it is told where they are.
    row = F.xxhash64(*values, *[F.col(c).isNull() for c in values]).cast("decimal(20,0)")
    _stored_rows(df.sparkSession, path, df.schema).groupBy(_PART).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/digests")


def _stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields]).add(_PART, IntegerType())).parquet(f"{path}/rows")


def stored_changes(spark: SparkSession, reference_path: str, compare_path: str, schema: StructType, keys: list[str],
                   compared: list[str], flag: str = "flag") -> DataFrame:
    """The rows of ``keyed_diff`` that are new, changed or deleted, from two stored snapshots.

    Digests are compared first, and only parts where they differ are read and
    joined. Both snapshots need the same ``schema`` and number of parts.
    """
    old, new = (spark.read.parquet(f"{p}/digests") for p in (reference_path, compare_path))
    alone = old.union(new).groupBy(_PART, "rows", "digest").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    # At most as many numbers as there are parts; as literals they prune the folders of both scans.
    differing = [r[0] for r in alone.select(_PART).distinct().collect()]
    before, after = (_stored_rows(spark, p, schema).where(F.col(_PART).isin(differing)).drop(_PART)
                     for p in (reference_path, compare_path))
    return keyed_diff(before, after, keys, compared, flag).where(F.col(flag) != IDENTICAL)
