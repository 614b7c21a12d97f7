"""Gapless row numbering and fixed-size JSON blocks, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition id in the upper 31 bits
# and the row's position within its partition in the lower 33 bits.
_ROW_BITS = 33


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add a gapless 0-based index to every row.

    The frame is checkpointed first (reliably, to the session's checkpoint
    dir) so partitions are stable; per-partition row counts (one row per
    partition, a proven bound) give each partition's offset, which is
    broadcast and added to the row's position in its partition. Nothing is
    sorted globally and no task sees more than its own partition.
    """
    from confluo.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    ids = stable.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS)) \
             .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    return ids.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_pos")).alias(name))


def json_blocks(df: DataFrame, fields: list[str], block_size: int = 1000) -> DataFrame:
    """Group rows into blocks of at most ``block_size`` as ``{"data": [...]}`` JSON text.

    Returns (block_id, rows, data); block ids run from 0 without gaps, every
    row is in exactly one block and nulls are written as JSON null.
    """
    indexed = with_row_index(df.select(*fields), "_idx")
    blocks = indexed.groupBy((F.col("_idx") / block_size).cast("bigint").alias("block_id")).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.collect_list(F.struct(F.col("_idx"), F.struct(*[F.col(c) for c in fields]).alias("r"))).alias("_items"))
    data = F.to_json(F.struct(F.transform(F.array_sort("_items"), lambda x: x["r"]).alias("data")),
                     {"ignoreNullFields": "false"})
    return blocks.select("block_id", "rows", data.alias("data"))
