"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confluo.session import work_dir

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
WHITE_CLASS = "[\\x20\\x09-\\x0D]"
#: Bits of a filter that turns rows away in a scan: 2 MB, however many hashes it is made of.
FILTER_BITS = 1 << 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{WHITE_CLASS}+"))


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, every other character as it is (``lower`` would change accented letters too)."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark's names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Parquet options for rows of some MB each: by default a writer holds a hundred of them before it looks at their size.
LARGE_ROWS = {"parquet.block.size": 1 << 24, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back; ``large_rows`` of some MB each, a few at a time.

    Later steps start from the stored rows, so a lost executor costs a reread
    and not the work before, and two readers see the same rows.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_filter(hashes: DataFrame, column: str = "window") -> bytes:
    """A filter with the bit of each hash (a long) set, that of its lowest binary digits; built by tasks."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1).cast("long"))
    parts = hashes.groupBy(F.floor(bit / 32768).alias("part")) \
        .agg(F.bitmap_construct_agg(bit % 32768).alias("bits")).collect()
    made = bytearray(FILTER_BITS // 8)
    for r in parts:
        made[r["part"] * 4096:(r["part"] + 1) * 4096] = r["bits"]
    return bytes(made)


def with_positions(df: DataFrame, group: str, order: list[str], name: str, blocks: int = 256) -> DataFrame:
    """Number the rows of each ``group`` value from 0 without gaps, in a column ``name``.

    A group is dealt into ``blocks`` hash blocks, so no task sorts a whole
    large group. Each block's offset is the number of rows in the blocks
    before it; there are at most ``blocks`` offsets for each group value. Rows
    that agree in all ``order`` columns may swap numbers.
    """
    df = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    counts = df.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(_by(group).orderBy("_block").rowsBetween(-(2 ** 31), -1))
    offsets = counts.select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                            F.coalesce(before, F.lit(0)).alias("_before"))
    inner = F.row_number().over(_by(group, "_block").orderBy(*order)) - 1
    joined = df.withColumn("_inner", inner).join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
    return joined.withColumn(name, (F.col("_before") + F.col("_inner")).cast("long")) \
        .drop("_block", "_of", "_group", "_before", "_inner")


def _by(*columns: str):
    from pyspark.sql import Window
    return Window.partitionBy(*columns)
