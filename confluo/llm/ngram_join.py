"""Documents that share nearly all their word n-grams, joined without comparing them all.

The matrix of documents by n-grams, multiplied with its transpose, holds how
many n-grams each two documents share. Only few of its entries matter. Two sets
of sizes m and n with a Jaccard similarity of t share at least
k = t / (1 + t) * (m + n) n-grams, so at least j of these lie in the first
m - k + j and n - k + j of their columns, in any one order of all columns. With
frequent columns last, these are rare ones.

1. Equal sets are one row of the matrix.
2. In each of the first columns the rows are paired with one of them, its head,
   which is the row with the fewest n-grams of its own: the original, if the
   others are its copies with changes.
   Overlaps add up over the columns, and pairs below the bound of their sizes
   go. The rest is multiplied whole, one block of rows with another.
3. Most rows of a column are connected by now. What is left are pairs of
   rows in different components, which are found and multiplied likewise. So a
   large group of near copies never forms all its pairs, yet no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import FILTER_BITS, hash_filter, stored
from confluo.llm.encoded import AT_WHITE, encoded_words, ramps
from confluo.operators.graph import connected_components
from confluo.session import read_table

WIDTH = 3
PERCENT = 90
#: N-grams that two similar sets must share in their first columns, at least (j above).
SHARED = 8
#: Cells in which the columns' frequencies are counted; they only decide the order of columns.
CELLS = 1 << 18
#: Rows of a block, about; two blocks are multiplied in a task.
BLOCK_ROWS = 2048
#: Texts taken apart at a time.
SLICE = 1024


def gram_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes; a text with fewer words has one, of all its words."""
    word, spelled, sizes = encoded_words(texts, AT_WHITE)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, spelled.cast(pa.large_binary()).to_pylist()), np.uint64, len(spelled))
    codes = hashes[word] if len(word) else np.empty(0, np.uint64)

    def rolled(part: np.ndarray, length: int) -> np.ndarray:
        made = np.full(len(part) - length + 1, length, np.uint64)
        for k in range(length):
            made = (made ^ part[k:k + len(made)]) * np.uint64(0x9E3779B97F4A7C15)
            made ^= made >> np.uint64(32)
        return made
    whole = rolled(codes, width) if len(codes) >= width else codes
    found, at = [], 0
    for n in sizes.tolist():
        found.append(np.unique(whole[at:at + n - width + 1]) if n >= width else
                     rolled(codes[at:at + n], n) if n else np.empty(0, np.uint64))
        at += n
    return found


def _row_of(grams: np.ndarray) -> int | None:
    """The number of the matrix row that a set is; the empty set is none."""
    return xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for cut in range(0, b.num_rows, SLICE):
            yield b.slice(cut, SLICE)


def _sized_rows(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_hash, size, row) of every document; then, for each task, a row with ``frequencies`` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for b in _slices(batches):
            sets = gram_sets(b.column(2).to_pylist(), width)
            cells += np.bincount(np.concatenate(sets) % np.uint64(CELLS), minlength=CELLS)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(map(_row_of, sets), pa.int64()), pa.nulls(b.num_rows, pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(4)),
                                          pa.array([cells], pa.list_(pa.int64()))], names)
    names = ["doc_id", "text_hash", "size", "row", "frequencies"]
    return _texts(docs).mapInArrow(run, "doc_id long, text_hash long, size long, row long, frequencies array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")


def _column_order(sized: DataFrame) -> np.ndarray:
    """The rank of each cell by how many n-grams fall in it."""
    counts = np.zeros(CELLS, np.int64)
    found = sized.where("frequencies is not null").select(F.posexplode("frequencies").alias("cell", "n")) \
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)


def _least_overlap(total: Column, percent: int) -> Column:
    """What two sets with ``total`` elements together must share."""
    return F.ceil(F.lit(percent) * total / F.lit(100 + percent))


def _first_columns(docs: DataFrame, order: np.ndarray, width: int, percent: int) -> DataFrame:
    """(gram, row, size, at, edge): the entries in which a row may meet a similar one, once for equal sets.

    The most columns are needed beside the smallest partner. ``edge`` is the
    place of the row's last such column among all columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        for b in _slices(batches):
            made = []
            for grams in gram_sets(b.column(0).to_pylist(), width):
                if n := len(grams):
                    first = grams[np.argsort(rank[grams % np.uint64(CELLS)], kind="stable")[:n - -(-percent * n // 100) + SHARED]]
                    edge = int(rank[int(first[-1]) % CELLS]) << 44 | int(first[-1]) >> 20
                    made.append((first, _row_of(grams), n, edge))
            if made:
                columns, rows, counts, edges = zip(*made)
                sizes = np.array(list(map(len, columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(columns).view(np.int64)), pa.array(np.repeat(np.array(rows, np.int64), sizes)),
                     pa.array(np.repeat(np.array(counts, np.int32), sizes)), pa.array(ramps(sizes).astype(np.int32)),
                     pa.array(np.repeat(np.array(edges, np.int64), sizes))], ["gram", "row", "size", "at", "edge"])
    return docs.select("text").mapInArrow(run, "gram long, row long, size int, at int, edge long").distinct()


def _listed(size: Column, percent: int) -> Column:
    """How many first columns of a row of this size ``_first_columns`` gives."""
    return F.least(size, size - F.ceil(F.lit(percent) * size / 100) + SHARED)


def _needed(a: str, b: str, percent: int) -> tuple[Column, Column]:
    """The overlap that two rows' sizes ask for, and how much of it must lie in their first columns, as far as listed."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    least = _least_overlap(size + other, percent)
    return least, least + F.least(_listed(size, percent) - size, _listed(other, percent) - other)


def _in_first(a: str, b: str, percent: int) -> Column:
    """Whether two rows can share what their sizes ask for, and these entries are in the rows' first columns.

    Where a row's first columns end before the other's, those of them that no
    row has among its first are not in the other row at all.
    """
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    least, early = _needed(a, b, percent)
    edge, other_edge = F.col(f"{a}.edge"), F.col(f"{b}.edge")
    most, other_most = size - F.col(f"{a}.own"), other - F.col(f"{b}.own")
    most = F.when(edge < other_edge, most).when(edge > other_edge, other_most).otherwise(F.greatest(most, other_most))
    return (F.least(size, other, most) >= least) & (F.col(f"{a}.at") < size - least + early) & (F.col(f"{b}.at") < other - least + early)


def _overlapping(a: str, b: str, met: DataFrame, percent: int) -> DataFrame:
    """The pairs (head, row) of entries ``a`` and ``b`` that met in enough columns."""
    one, other = F.col(f"{a}.row"), F.col(f"{b}.row")
    return met.select(F.least(one, other).alias("head"), F.greatest(one, other).alias("row"),
                      _needed(a, b, percent)[1].alias("early")) \
        .groupBy("head", "row", "early").agg(F.count(F.lit(1)).alias("n")).where("n >= early").select("head", "row")


def _similar(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (head, row) whose sets are similar, stored.

    ``firsts`` names a document for each row. Rows are dealt into blocks by
    their smallest n-gram, which near copies have in common. Two blocks with a
    pair between them meet in one task, so a row travels once for each block
    that it has partners in and not for every partner.
    """
    pairs = stored(pairs, "ngram-pairs")
    needed = pairs.select("head").union(pairs.select("row")).distinct().join(firsts, F.col("head") == F.col("row")) \
        .select("row", "doc_id", "text_hash")
    needed = stored(needed, "ngram-rows").alias("needed")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(needed, "text_hash"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of the texts that pass the filter, so that the other texts stay out of the join."""
        bits = np.frombuffer(wanted.value, np.uint8)
        for b in _slices(batches):
            bit = b.column(1).to_numpy() & (FILTER_BITS - 1)
            b = b.filter(pa.array((bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) > 0))
            sets = gram_sets(b.column(2).to_pylist(), width)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([int(s[0]) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "text_hash", "least", "grams"])
    same = F.col("t.doc_id").eqNullSafe(F.col("needed.doc_id")) & (F.col("t.text_hash") == F.col("needed.text_hash"))
    sets = _texts(docs).mapInArrow(sets_of, "doc_id long, text_hash long, least long, grams binary").alias("t")
    sets = stored(sets.join(needed, same).select("needed.row", "t.least", "t.grams"), "ngram-sets")
    parts = sets.groupBy("least").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    blocks = sets.select("row", "least").distinct().join(parts, "least") \
        .select("row", F.xxhash64("least", F.pmod(F.xxhash64("row"), "parts")).alias("block"))
    placed = pairs.join(blocks.select(F.col("row").alias("head"), F.col("block").alias("a")), "head") \
        .join(blocks.withColumnRenamed("block", "b"), "row")
    placed = stored(placed.select("a", "b", "head", "row"), "ngram-blocks")
    travelling = placed.select("a", "b", "head").union(placed.select("a", "b", "row")).distinct() \
        .join(sets, F.col("head") == F.col("row")).select("a", "b", "head", F.lit(None).cast("long").alias("row"), "grams")
    meeting = travelling.unionByName(placed.withColumn("grams", F.lit(None).cast("binary")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: each pair of blocks begins with its sets, then come the entries wanted of the product."""
        place, held = None, {}
        for b in batches:
            links = []
            for *at, head, row, grams in zip(*(c.to_pylist() for c in b.columns[:4]), b.column(4)):
                if at != place:
                    place, held = at, {}
                if row is None:
                    held[head] = np.frombuffer(grams.as_py(), np.uint64)
                    continue
                mine, other = held[head], held[row]
                near = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
                overlap = int((mine[near] == other).sum())
                if 100 * overlap >= percent * (len(mine) + len(other) - overlap):
                    links.append((head, row))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["src", "dst"])
    return stored(meeting.repartition("a", "b").sortWithinPartitions("a", "b", F.asc_nulls_first("row"))
                  .select("a", "b", "head", "row", "grams").mapInArrow(multiply, "src long, dst long"), "ngram-links")


def _links(docs: DataFrame, sized: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between rows that connect all similar ones; and (row, doc_id, text_hash), a document for each row."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    firsts = stored(sized.where("row is not null").groupBy("row").agg(first)
                    .select("row", "first.doc_id", "first.text_hash"), "ngram-firsts")
    entries = _first_columns(docs, _column_order(sized), width, percent)
    columns = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(entries.join(columns, "gram").select("gram", "row", "size", "at", "edge"), "ngram-entries")
    unshared = shared.groupBy("row", "size").agg((_listed(F.col("size"), percent) - F.count(F.lit(1))).alias("own")).drop("size")
    shared = shared.join(unshared, "row").select("gram", F.struct("own", "row", "size", "at", "edge").alias("entry"))
    shared = stored(shared, "ngram-bounded-entries")
    shared = stored(shared.join(shared.groupBy("gram").agg(F.min("entry").alias("head")), "gram"), "ngram-columns")
    with_heads = shared.where(_in_first("head", "entry", percent) & (F.col("entry.row") != F.col("head.row")))
    links = _similar(_overlapping("head", "entry", with_heads, percent), firsts, docs, width, percent)

    labels = connected_components(shared.select("entry.row").distinct(), links, "row")
    labelled = shared.select("gram", "entry", "entry.row").join(labels, "row").select("gram", "entry", "cluster")
    parts = labelled.groupBy("gram", "cluster").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("gram").agg(F.max_by("cluster", F.struct("n", "cluster")).alias("main"), F.count(F.lit(1)).alias("parts"))
    # Of each column, all rows outside its largest component meet those of other components.
    mixed = stored(labelled.join(parts.where("parts > 1"), "gram").drop("parts"), "ngram-mixed-columns")
    few, all_ = mixed.where("cluster != main").alias("few"), mixed.alias("all")
    apart = (F.col("few.cluster") != F.col("all.cluster")) & \
        ((F.col("all.cluster") == F.col("all.main")) | (F.col("few.entry.row") < F.col("all.entry.row")))
    across = few.join(all_, (F.col("few.gram") == F.col("all.gram")) & apart
                      & _in_first("few.entry", "all.entry", percent))
    return links.union(_similar(_overlapping("few.entry", "all.entry", across, percent), firsts, docs, width,
                                percent)), firsts


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Two documents link if their sets of ``width``-word n-grams, A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` in a hundred.
    ``component_id`` is the smallest doc_id that can be reached over links,
    the document's own included; a null doc_id counts only where a group has no
    other. Texts without a word link with nothing. Repeated rows stay.
    N-grams are compared by 64-bit hashes.
    """
    sized = stored(_sized_rows(docs, width), "ngram-sizes")
    links, firsts = _links(docs, sized, width, percent)
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("row")).distinct(), links, "row")
    linked = groups.join(firsts, "row")
    least = linked.groupBy("cluster").agg(F.min("doc_id").alias("least"))
    named = firsts.join(linked.join(least, "cluster").select("row", "least"), "row", "left") \
        .select("row", F.coalesce("least", "doc_id").alias("component_id"))
    return sized.where("frequencies is null").join(named, "row", "left") \
        .select("doc_id", F.col("size").alias("n_shingles"),
                F.when(F.col("row").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents with nearly the same n-grams that every document belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
