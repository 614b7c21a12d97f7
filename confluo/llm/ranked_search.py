"""The best documents for each query, by a block-compressed inverted index.

Every task indexes its own documents in segments, so no posting is shuffled. A
segment holds for each term the documents and counts, packed in blocks, and
beside each block what bounds its scores: the highest count and the shortest
document. A search keeps the best documents found so far. Terms whose bounds
together stay below the worst of these cannot lift a document into the result;
only the other, essential terms are read whole. The rest is looked up for the
documents found there, and a block is unpacked only if its own bound leaves one
of them a chance. What the tasks find is merged by rank.

A term's weight falls with the number of documents that hold it; a count is
damped by itself and by the document's length. All of it is integer arithmetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.llm.common import stored
from confluo.llm.encoded import AT_SIGNS, encoded_words, ramps
from confluo.session import read_table

TOP = 10
BLOCK = 128
#: Words and documents of a segment, at most (a longer text is a segment by itself).
SEGMENT_WORDS, SEGMENT_DOCS = 1 << 20, 1 << 18
#: Query terms searched for at a time; more of them take further passes over the index.
QUERY_TERMS = 1 << 20
LENGTH_SHARE = 75

_INDEX = ("ids array<long>, lengths binary, documents long, words long, terms array<string>, holders array<int>, "
          "first_block binary, sizes binary, last_doc binary, most binary, shortest binary, gap_at binary, "
          "gap_width binary, count_at binary, count_width binary, gaps binary, counts binary")


def _pack(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each block's values in as few bytes as its largest needs: the bytes, where each block starts, bytes a value."""
    width = np.searchsorted([1 << 8, 1 << 16, 1 << 24], np.maximum.reduceat(values, firsts), "right") + 1
    each = np.repeat(width, sizes)
    at = np.cumsum(each) - each
    packed = np.zeros(int(each.sum()), np.uint8)
    for k in range(4):
        wide = each > k
        packed[at[wide] + k] = values[wide] >> 8 * k & 255
    return packed, at[firsts], width.astype(np.uint8)


def _unpack(packed: np.ndarray, at: np.ndarray, width: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    each = np.repeat(width.astype(np.int64), sizes)
    where = np.repeat(at, sizes) + ramps(sizes) * each
    values = packed[where].astype(np.int64)
    for k in range(1, int(width.max(initial=1))):
        wide = each > k
        values[wide] |= packed[where[wide] + k].astype(np.int64) << 8 * k
    return values


def _segment(ids: list[int | None], lengths: np.ndarray, codes: np.ndarray, terms: pa.Array) -> pa.RecordBatch:
    """One index row for documents whose words are ``codes``, numbers of ``terms``."""
    key, counts = np.unique(codes.astype(np.int64) * SEGMENT_DOCS + np.repeat(np.arange(len(ids)), lengths),
                            return_counts=True)
    term, doc = key // SEGMENT_DOCS, key % SEGMENT_DOCS
    heads = np.flatnonzero(np.diff(term, prepend=-1))
    holders = np.diff(np.append(heads, len(term)))
    blocks = -(-holders // BLOCK)
    firsts = np.repeat(heads, blocks) + ramps(blocks) * BLOCK
    sizes = np.diff(np.append(firsts, len(term)))
    gaps = np.diff(doc, prepend=0)
    gaps[firsts] = doc[firsts]
    packed_gaps, gap_at, gap_width = _pack(gaps, firsts, sizes)
    packed_counts, count_at, count_width = _pack(counts, firsts, sizes)
    numbers = {"lengths": lengths, "first_block": np.append(0, np.cumsum(blocks)), "sizes": sizes,
               "last_doc": doc[firsts + sizes - 1], "most": np.maximum.reduceat(counts, firsts),
               "shortest": np.minimum.reduceat(lengths[doc], firsts), "gap_at": gap_at, "count_at": count_at}
    made = {k: v.astype("<i8").tobytes() for k, v in numbers.items()} | {
        "gap_width": gap_width.tobytes(), "count_width": count_width.tobytes(), "gaps": packed_gaps.tobytes(),
        "counts": packed_counts.tobytes(), "ids": ids, "documents": int((lengths > 0).sum()),
        "words": int(lengths.sum()), "terms": terms.take(pa.array(term[heads])).to_pylist(), "holders": holders.tolist()}
    names = [c.split()[0] for c in _INDEX.split(", ")]
    types = {"ids": pa.list_(pa.int64()), "terms": pa.list_(pa.string()), "holders": pa.list_(pa.int32()),
             "documents": pa.int64(), "words": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([made[n]], types.get(n, pa.binary())) for n in names], names)


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of all ``docs`` (doc_id, text), a row for each segment.

    Null texts and texts without a term take part in nothing. Repeated rows
    are documents of their own, and a null doc_id is kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            cut = 0
            size = np.cumsum([len(t or "") for t in texts])
            while cut < len(ids):
                before = size[cut - 1] if cut else 0
                upto = max(cut + 1, int(np.searchsorted(size, before + 6 * SEGMENT_WORDS)))
                upto = min(upto, cut + SEGMENT_DOCS)
                codes, terms, lengths = encoded_words(texts[cut:upto], AT_SIGNS)
                if len(codes):
                    yield _segment(ids[cut:upto], lengths, codes, terms)
                cut = upto
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX), "search-index", large_rows=True)


@dataclass
class Corpus:
    """Number of documents with a term, and of all their terms."""
    documents: int
    words: int

    def damping(self, length: np.ndarray) -> np.ndarray:
        return 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * length * self.documents // self.words)


def _damped(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + damping)


class Segment:
    """One index row, ready for searches; only the wanted blocks are unpacked."""

    def __init__(self, row: dict, corpus: Corpus):
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(row[name], "<i8")
        self.ids, self.damping = row["ids"], corpus.damping(numbers("lengths"))
        self.first_block, self.sizes, self.last_doc = map(numbers, ("first_block", "sizes", "last_doc"))
        self.gap_at, self.count_at = numbers("gap_at"), numbers("count_at")
        self.gap_width, self.count_width, self.gaps, self.counts = (
            np.frombuffer(row[n], np.uint8) for n in ("gap_width", "count_width", "gaps", "counts"))
        self.block_bound = _damped(numbers("most"), corpus.damping(numbers("shortest")))
        self.bound = np.maximum.reduceat(self.block_bound, self.first_block[:-1])

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in ``blocks`` and what one unit of the term's weight gives them."""
        sizes = self.sizes[blocks]
        gaps = np.cumsum(_unpack(self.gaps, self.gap_at[blocks], self.gap_width[blocks], sizes))
        starts = np.cumsum(sizes) - sizes
        before = np.where(starts > 0, gaps[starts - 1], 0)
        docs = gaps - np.repeat(before, sizes)
        counts = _unpack(self.counts, self.count_at[blocks], self.count_width[blocks], sizes)
        return docs, _damped(counts, self.damping[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores; all that are in the ``top`` here and score ``least`` or more are among them."""
        bounds = weights * self.bound[terms]
        order = np.argsort(bounds, kind="stable")
        terms, weights, total = terms[order], weights[order], np.cumsum(bounds[order])
        if not len(total) or total[-1] < least:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rest = int(np.searchsorted(total, least))
        scores = np.zeros(len(self.ids), np.int64)
        for t, w in zip(terms[rest:], weights[rest:]):
            docs, gain = self.read(np.arange(self.first_block[t], self.first_block[t + 1]))
            scores[docs] += w * gain
        found = np.flatnonzero(scores)
        scores = scores[found]
        for k in range(rest - 1, -1, -1):
            if len(scores) > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            below = int(total[k - 1]) if k else 0
            t, w, last = terms[k], weights[k], int(self.first_block[terms[k] + 1])
            near = self.first_block[t] + np.searchsorted(self.last_doc[self.first_block[t]:last], found)
            held = near < last
            hope = scores + below + np.where(held, w * self.block_bound[np.minimum(near, last - 1)], 0)
            stay = hope >= least
            found, scores, near, held = found[stay], scores[stay], near[stay], held[stay]
            if held.any():
                docs, gain = self.read(np.unique(near[held]))
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores += np.where(docs[at] == found, w * gain[at], 0)
        return found, scores


def _weighted_terms(index: DataFrame, queries: DataFrame, corpus: Corpus) -> DataFrame:
    """(query, term, weight): each query's terms that some document holds; repeats of a term add up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for query, text in zip(b.column(0), b.column(1).to_pylist()):
                codes, terms, _ = encoded_words([text], AT_SIGNS)
                times = np.bincount(codes, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([pa.array([query.as_py()] * len(terms), pa.int64()),
                                                  terms.cast(pa.string()), pa.array(times, pa.int64())],
                                                 ["query", "term", "times"])
    asked = queries.select("query", "text").mapInArrow(run, "query long, term string, times long")
    holders = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select("t.terms", "t.holders") \
        .join(asked.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi") \
        .groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * corpus.documents + 2) / (2 * F.col("holders") + 1)))
    return asked.join(holders, "term").select("query", "term", (F.col("times") * weight).alias("weight")) \
        .where("weight > 0")


def _best(index: DataFrame, asked: list, corpus: Corpus, top: int) -> DataFrame:
    """(query, doc_id, score): each task's best documents for every query of ``asked``."""
    vocabulary = sorted({r["term"] for r in asked})
    number = {t: k for k, t in enumerate(vocabulary)}
    by_query: dict[int, Counter] = {}
    for r in asked:
        by_query.setdefault(r["query"], Counter())[number[r["term"]]] += r["weight"]
    queries = [(q, np.array(list(t), np.int64), np.array(list(t.values()), np.int64)) for q, t in by_query.items()]
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, wanted = shared.value
        best: dict[int, list[tuple[int, bool, int]]] = {}
        for b in batches:
            for k in range(b.num_rows):
                row = {n: c[k] for n, c in zip(b.schema.names, b.columns)}
                place = pc.index_in(pa.array(words, pa.string()), value_set=row.pop("terms").values)
                place = place.fill_null(-1).to_numpy(zero_copy_only=False)
                segment = Segment({n: v.as_py() for n, v in row.items()}, corpus)
                for query, terms, weights in wanted:
                    here, so_far = place[terms], best.get(query, [])
                    least = -so_far[-1][0] if len(so_far) == top else 1
                    docs, scores = segment.search(here[here >= 0], weights[here >= 0], least, top)
                    good = scores >= (max(least, int(np.partition(scores, -top)[-top])) if len(scores) > top else least)
                    if good.any():
                        ids = [segment.ids[d] for d in docs[good].tolist()]
                        found = [(-s, i is None, i or 0) for s, i in zip(scores[good].tolist(), ids)]
                        best[query] = sorted(so_far + found)[:top]
        rows = [(q, None if none else i, -s) for q, found in best.items() for s, none, i in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["query", "doc_id", "score"])
    return index.select("ids", "lengths", "terms", "first_block", "sizes", "last_doc", "most", "shortest", "gap_at",
                        "gap_width", "count_at", "count_width", "gaps", "counts") \
        .mapInArrow(run, "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query (item_id, text) with a score above 0.

    Ranks start at 1; equal scores go by doc_id, null last. Rows that agree in
    item_id and text are one query. Queries without a known term have no rows.
    Queries are searched for in blocks of bounded size, each in one pass over
    the index.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    corpus = Corpus(size["documents"] or 0, size["words"] or 1)
    named = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct() \
        .withColumn("query", F.xxhash64("item_id", "text"))
    asked = stored(_weighted_terms(index, named, corpus), "search-terms")
    blocks = -(-asked.count() // QUERY_TERMS)
    found = spark.createDataFrame([], "query long, doc_id long, score long")
    for k in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == k).collect()
        found = found.unionAll(_best(index, part, corpus, top))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(named.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
