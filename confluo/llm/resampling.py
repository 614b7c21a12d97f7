"""Drawing the documents that look most like a target corpus.

Every run of words falls in one of a fixed number of buckets. A bucket's gain
says how much more of the target's runs than of the corpus's fall in it, and a
document weighs what its runs gain together. With noise from the extreme-value
distribution added to the weights, the highest scores are a sample without
replacement that follows the target's distribution (Xie et al., "Data selection
for language models via importance resampling", 2023).

The texts are taken apart by Arrow's kernels, a batch at a time: words become
numbers, pairs of neighbouring numbers make longer runs, and only distinct runs
are spelled out and hashed.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import stored
from confluo.operators.blocks import with_row_index
from confluo.session import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: ASCII characters that separate words, once A-Z are lower case.
APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts taken apart at a time.
SLICE = 2048


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of up to ``longest`` words its text's number and its bucket; then each text's number of words."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=APART)
    encoded = pc.list_flatten(pieces).dictionary_encode()
    spelled = encoded.dictionary.cast(pa.binary())
    real = pc.not_equal(pc.binary_length(spelled), 0).to_numpy(zero_copy_only=False)
    word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = pc.list_parent_indices(pieces).to_numpy()
    kept = real[word] if len(word) else np.empty(0, bool)
    word, text = word[kept], text[kept]
    spelled = spelled.to_pylist()
    run, names, found = word, spelled, []
    for length in range(1, longest + 1):
        if length > 1:
            whole = text[length - 1:] == text[:len(text) - length + 1]
            pairs, run = np.unique(run[:-1] * len(spelled) + word[length - 1:], return_inverse=True)
            names = [names[a] + b" " + spelled[b] for a, b in zip(*(x.tolist() for x in divmod(pairs, len(spelled))))]
        else:
            whole = np.ones(len(run), bool)
        bucket = np.fromiter((zlib.crc32(n) % buckets for n in names), np.int64, len(names))
        found.append((text[:len(run)][whole], bucket[run[whole]]))
        if len(run) < 2:
            break
    return (*(np.concatenate(x) for x in zip(*found)), np.bincount(text, minlength=len(texts)))


def _numbers(packed: pa.BinaryArray) -> np.ndarray:
    """All 32-bit numbers of a column, row after row."""
    at = np.frombuffer(packed.buffers()[1], "<i4")[packed.offset:packed.offset + len(packed) + 1]
    data = packed.buffers()[2]
    return np.frombuffer(data, "<u4", (at[-1] - at[0]) // 4, at[0]) if data and at[-1] > at[0] else np.empty(0, "<u4")


def _features(rows: DataFrame, id_column: str | None, longest: int, buckets: int) -> DataFrame:
    """(doc_id, words, features, buckets) of every row; ``buckets`` packs a 32-bit number for each run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for cut in range(0, whole.num_rows, SLICE):
                b = whole.slice(cut, SLICE)
                text, bucket, words = run_buckets(b.column(1), longest, buckets)
                order = np.argsort(text, kind="stable")
                sizes = np.bincount(text, minlength=b.num_rows)
                packed = pa.BinaryArray.from_buffers(
                    pa.binary(), b.num_rows, [None, pa.py_buffer(np.append(0, np.cumsum(sizes) * 4).astype(np.int32)),
                                              pa.py_buffer(bucket[order].astype("<u4"))])
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(words), pa.array(sizes), packed],
                                                 ["doc_id", "words", "features", "buckets"])
    doc = F.col(id_column).cast("long") if id_column else F.lit(None).cast("long")
    return rows.select(doc.alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, words long, features long, buckets binary")


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket; every task counts its own first, so ``buckets`` rows reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for b in batches:
            if b.num_rows:
                counts += np.bincount(_numbers(b.column(0)), minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])
    made = np.zeros(buckets, np.int64)
    for r in features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        made[r[0]] = r[1]
    return made


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, rounded down; counts start at one."""
    n, all_s, all_t = len(corpus), int(corpus.sum()) + len(corpus), int(target.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log((int(target[k]) + 1) * all_s / ((int(corpus[k]) + 1) * all_t)))
                     for k in range(n)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """The document's own draw from the extreme-value distribution, times 1000 and rounded down."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to the smaller
    doc_id, null last. ``rank`` counts them from 1 and is null for the others.
    Null and empty texts have no words and weigh 0. Repeated rows are
    documents of their own and share the noise of their doc_id.
    """
    features = stored(_features(docs, "doc_id", longest, buckets), "bucketed-documents")
    gains = bucket_gains(_bucket_counts(features, buckets), _bucket_counts(_features(target, None, longest, buckets), buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            sizes = b.column("features").to_numpy()
            gained = np.append(0, np.cumsum(gains[_numbers(b.column("buckets"))]))
            ends = np.cumsum(sizes)
            weight = gained[ends] - gained[ends - sizes]
            score = weight + np.array([noise(i, seed) for i in b.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("words"), b.column("features"),
                                              pa.array(weight), pa.array(score)],
                                             ["doc_id", "words", "n_features", "weight", "score"])
    scored = features.mapInArrow(run, "doc_id long, words long, n_features long, weight long, score long")
    able = F.col("words") >= min_words
    drawn = percent * features.where(able).count() // 100
    ordered = scored.orderBy(F.desc(able), F.desc("score"), F.asc_nulls_last("doc_id"))
    place = F.col("place")
    return with_row_index(ordered, "place").select("doc_id", "n_features", "weight", "score",
                                                   F.when(place < drawn, place + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its weight and score, and the tenth of them that is drawn to resemble the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
