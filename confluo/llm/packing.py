"""Packing tokenized documents into sequences of fixed length with little padding.

Documents are cut into full windows and one remainder each. How the remainders
go together depends only on how many there are of each length, so the plan is
made from that histogram: combinations of a few lengths that fill a window
exactly, repeated as a non-negative least-squares fit says, then a greedy pass
over what is left. The plan is a small table of ranges ("remainders 40 to 90 of
length 700 go to sequences 1000 to 1050 at offset 1348") that is joined to the
pieces; no document passes through the driver.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from confluo.llm.common import stored, with_positions
from confluo.session import read_table

WINDOW = 2048
END_ID = 1
#: Tokens handed back to Spark at a time.
BATCH_TOKENS = 1 << 21
#: The vocabulary's rule for splitting text before merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``tiktoken`` overflows its stack on several hundred thousand white-space characters in a row.
MOST_WHITE = 100_000
_LONG_WHITE = re.compile(r"\s{%d}" % MOST_WHITE).search
Plan = list[tuple[int, int, int, int, int]]


@cache
def _encoders(folder: str):
    """The vocabulary twice: ``tokenizers`` knows the special tokens, ``tiktoken`` is several times as fast."""
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    return exact, fast, [t.content for t in exact.get_added_tokens_decoder().values()]


def token_ids(text: str | None, folder: str) -> list[int]:
    """The text's ids, then the end id; null is the empty text."""
    exact, fast, special = _encoders(folder)
    text = text or ""
    if any(s in text for s in special) or len(text) >= MOST_WHITE and _LONG_WHITE(text):
        return [*exact.encode(text, add_special_tokens=False).ids, END_ID]
    return [*fast.encode_ordinary(text), END_ID]


def token_pieces(docs: DataFrame, folder: str | None = None, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens): each document cut into full windows and a remainder.

    ``ids`` holds unsigned 32-bit little-endian numbers. ``folder`` has the
    vocabulary files (default: environment variable TOKENIZER_DIR).
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        rows: list[tuple] = []
        waiting = 0
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.array(token_ids(text.as_py(), folder), "<u4")
                rows += [(doc, s, min(window, len(ids) - s), ids[s:s + window].tobytes(), len(ids))
                         for s in range(0, len(ids), window)]
                waiting += len(ids)
                if waiting > BATCH_TOKENS:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                    rows, waiting = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long")


def combinations_filling(counts: np.ndarray, window: int, common: int = 64) -> np.ndarray:
    """Rows of up to three lengths (0: none) that fill a window, of lengths that occur.

    All pairs, and all triples of which two are among the ``common`` most frequent lengths.
    """
    has = counts > 0
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1) if has[a] and has[window - a]]
    often = sorted(np.argsort(-counts, kind="stable")[:common].tolist())
    triples = {tuple(sorted((a, b, window - a - b))) for k, a in enumerate(often) for b in often[k:]
               if has[a] and has[b] and 0 < window - a - b and has[window - a - b]}
    return np.array(pairs + sorted(triples), np.int64).reshape(-1, 3)


def fit_repeats(combos: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each combination: least squares with no negative repeats, by multiplicative updates."""
    target = counts.astype(float)
    target[0] = 0
    real = combos > 0

    def gather(x: np.ndarray) -> np.ndarray:
        return (x[combos] * real).sum(1)
    repeats = np.full(len(combos), target.sum() / max(1, 3 * len(combos)) + 1e-3)
    pull = gather(target)
    for _ in range(rounds):
        used = np.bincount(combos.ravel(), np.repeat(repeats, 3) * real.ravel(), len(counts))
        repeats *= pull / np.maximum(gather(used), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], window: int = WINDOW) -> Plan:
    """Rows (length, first, last, sequence, offset): pieces ``first`` to ``last`` of a length go to consecutive
    sequences from ``sequence`` on, at ``offset``. Every piece of the histogram has exactly one place."""
    counts = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    taken, plan, sequences = Counter(), [], 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            plan.append((length, taken[length], taken[length] + times - 1, sequences, offset))
            taken[length] += times
            offset += length
            counts[length] -= times
        sequences += times

    if counts[window]:
        place([window], int(counts[window]))
    combos = combinations_filling(counts, window)
    repeats = fit_repeats(combos, counts) if len(combos) else np.empty(0)
    for k in np.argsort(-repeats, kind="stable"):
        lengths = [int(x) for x in combos[k] if x]
        most = min(int(counts[x]) // n for x, n in Counter(lengths).items())
        if times := min(most, round(float(repeats[k]))):
            place(lengths, times)
    while counts.any():
        free, lengths, gap = counts.copy(), [], window
        while len(fits := np.flatnonzero(free[:gap + 1])):
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= int(fits[-1])
        place(lengths, min(int(counts[x]) // n for x, n in Counter(lengths).items()))
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` (doc_id, start, length and any more columns) with ``sequence_id`` and ``offset``.

    The driver gets one count for each length. The plan it sends back is
    bounded by the window's length, whatever the number of pieces.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, window),
                                 "_length long, _first long, _last long, _sequence long, _offset long")
    ranked = with_positions(pieces, "length", ["doc_id", "start"], "_rank")
    found = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & F.col("_rank").between(F.col("_first"), F.col("_last")))
    return found.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                        F.col("_offset").alias("offset"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Place of every piece; the ids are reduced to their checksum before anything is shuffled."""
    pieces = token_pieces(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "token-pieces"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the given documents; a row for each piece."""
    return packed_pieces(docs)
