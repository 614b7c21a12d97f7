"""Removing lines that recur across documents.

Lines travel as hashes with their document and position, never as text. The
hashes are range-partitioned and sorted by document and position, the first
documents of each hash are counted as they stream by, and the result is a
sparse bitmap for each document that says which lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.llm.common import WHITE, fresh, let, lower_ascii, stored
from confluo.session import read_table

MIN_DOCUMENTS = 10
#: A frequent line's occurrences are dealt into so many ranges by their document.
BLOCKS = 32
WORD = 64


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def repeated_line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, text_hash, drops) of the documents that hold a line found in ``min_documents`` or more.

    ``drops`` is an array of (word, bits): bit ``i`` of word ``w`` stands for
    line ``64 * w + i``; words without a dropped line are left out. Blank
    lines are never dropped. Rows with one id and text are one document.
    """
    text = _text(docs)
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n"))) \
        .withColumn("key", line_key(F.col("col"))).where("key <> ''") \
        .select("doc_id", "text_hash", "pos", F.unhex(F.md5("key")).alias("key"))
    lines = stored(lines, "lines")

    block = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(BLOCKS)).cast("int")
    ranges = lines.withColumn("block", block).repartitionByRange("key", "block")
    order = Window.partitionBy("key", "block").orderBy("doc_id", "text_hash")
    firsts = ranges.withColumn("nth", F.dense_rank().over(order)).where(F.col("nth") <= min_documents)
    frequent = firsts.groupBy("key", "block").agg(F.max("nth").alias("documents")) \
        .groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    # Stored, so that both sides of the join below are plain shuffles, which Spark splits where a line is very frequent.
    frequent = stored(frequent.select("key"), "frequent-lines")

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("pos", F.lit(WORD)).cast("int"))
    return lines.join(frequent, "key", "left_semi") \
        .groupBy("doc_id", "text_hash", F.floor(F.col("pos") / WORD).cast("int").alias("word")) \
        .agg(F.bit_or(bit).alias("bits")) \
        .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("word", "bits")).alias("drops"))


def _kept_lines(text: Column, drops: Column) -> Column:
    """The lines of ``text`` whose bit is not set."""
    def dense(lines: Column) -> Column:
        by_word = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / WORD).cast("int")), lambda w:
                              F.coalesce(F.get(F.filter(drops, lambda d: d["word"] == w), F.lit(0))["bits"], F.lit(0)))
        return let(by_word, lambda bits: F.filter(lines, lambda _, i: F.call_function(
            "shiftrightunsigned", F.get(bits, F.floor(i / WORD).cast("int")), F.pmod(i, F.lit(WORD)))
            .bitwiseAND(F.lit(1).cast("long")) == 0))
    return let(F.split(text, "\n"), dense)


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, str]:
    """``docs`` plus a struct column (its name is returned too) of ``n_lines``, ``n_dropped`` and the ``kept`` text.

    Null and empty texts are one blank line and stay as they are.
    """
    name = fresh(docs, "lines")
    maps = repeated_line_bitmaps(docs, min_documents)
    text = _text(docs)
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text.alias("text"),
                         F.xxhash64(text).alias("hash"))
    joined = marked.join(maps, F.col("id").eqNullSafe(maps.doc_id) & (F.col("hash") == maps.text_hash), "left")
    n_lines = F.size(F.split(marked["text"], "\n"))
    kept = F.when(F.col("drops").isNull(), F.struct(n_lines.alias("n_lines"), F.lit(0).alias("n_dropped"),
                                                    marked["text"].alias("kept"))) \
        .otherwise(let(_kept_lines(marked["text"], F.col("drops")), lambda k: F.struct(
            n_lines.alias("n_lines"), (n_lines - F.size(k)).alias("n_dropped"), F.array_join(k, "\n").alias("kept"))))
    return joined.select("row", F.explode(F.array(kept)).alias(name)).select("row.*", name), name


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before, lines dropped and the digest of the remaining text, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made, name = drop_repeated_lines(docs)
    return made.select("doc_id", F.col(name)["n_lines"].cast("long").alias("n_lines"),
                       F.col(name)["n_dropped"].cast("long").alias("n_dropped"),
                       F.sha2(F.col(name)["kept"], 256).alias("kept_sha256"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the lines that recur; ``n_chars`` follows the text, null texts stay null."""
    made, name = drop_repeated_lines(docs)
    kept = F.when(F.col("text").isNotNull(), F.col(name)["kept"])
    changed = {"text": kept} | ({"n_chars": F.length(kept).cast("long")} if "n_chars" in docs.columns else {})
    return made.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))
