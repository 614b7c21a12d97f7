"""Benchmark questions in training documents, also with other numbers and names.

Texts are reduced to templates: numbers, units and names become typed
placeholders. Windows of template words that occur in a benchmark are found by
a hash join. A changed number must then be changed in the same way throughout
the passage (its slots are consistent); otherwise the match is chance, unless
most windows of the plain words occur too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import FILTER_BITS, fresh, hash_filter, stored
from confluo.llm.wordcodes import WordCodes
from confluo.session import read_table

WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Windows with fewer ordinary words say nothing: tables of figures would all match.
MIN_LITERALS = 3

#: Units that become a placeholder after a number.
UNITS = frozenset("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs hour hours day days week weeks "
                  "month months year years meter meters metre metres mile miles gram grams liter liters litre litres "
                  "percent dollars dollar euros euro cents usd eur kmh mph".split())
#: Ordinary words that often begin a sentence. With the benchmark's own lower-case words they tell what is no name.
ORDINARY = frozenset("a an the this that these those what which who whose whom when where why how if is are was were do "
                     "does did can could will would should has have had in on at of for from to by with and or but so "
                     "then there each every all some no not one it its he she they we you i his her their my your our "
                     "find let suppose given after before during der die das ein eine wer was wie wo wann warum welche "
                     "ist sind el la los las un una qué quién cuál cuándo cuánto cómo dónde es son le les une qui que "
                     "quel quelle quand comment pourquoi où est sont".split())
_NUMBER = re.compile(r"[^\w]*[-+]?\d[\d.,:/]*(%|[a-z]{0,3})[^\w]*", re.IGNORECASE).fullmatch
_DIGIT = re.compile(r"\d").search
_SENTENCE_END = re.compile(r"[.!?:]\W*$").search
_OUTER_MARKS = re.compile(r"^\W+|\W+$").sub
NUMBER, CAPITAL, UNIT, ENDS, COMMON = 1, 2, 4, 8, 16
_FLAGS = 31
SLOTS = {NUMBER: 32, UNIT: 64, CAPITAL: 96}


def _bare(word: str) -> str:
    return word if word.isalpha() else _OUTER_MARKS("", word)


def _hash(lower: str) -> int:
    return xxhash.xxh64_intdigest(lower.encode("utf-8", "surrogatepass"))


def _code(word: str, ordinary: bytes) -> int:
    """A word's hash without its case and punctuation, with flags in the low bits; ``ordinary`` is a filter of words."""
    plain = word.isalpha()
    bare = word if plain else _OUTER_MARKS("", word)
    lower = bare.lower()
    made = _hash(lower)
    flags = UNIT if lower in UNITS else 0
    if bare[:1].isupper():
        bit = made & (FILTER_BITS - 1)
        flags |= CAPITAL | (COMMON if lower in ORDINARY or ordinary[bit >> 3] >> (bit & 7) & 1 else 0)
    if not plain:
        if not word[-1].isalnum() and _SENTENCE_END(word):
            flags |= ENDS
        if _DIGIT(word) and _NUMBER(word):
            flags |= NUMBER
    return made & ~_FLAGS | flags


def split_lines(text: str) -> tuple[list[str], list[int]]:
    """The words of a text, and which of them begin a line after the first."""
    first, *rest = text.split("\n")
    words, starts = first.split(), []
    for line in rest:
        if found := line.split():
            starts.append(len(words))
            words += found
    return words, starts


def templates(words: list[str], lines: list[int], codes: WordCodes) -> tuple[np.ndarray, np.ndarray, list]:
    """The plain code of each word, and whether it begins a sentence or line; then templates: each word's code or slot
    type, and which words are placeholders.

    A capital counts as a name unless an ordinary word begins a sentence with
    it. Where such a word may still be a name, because it has a capital inside
    a sentence too or only a line begins there, a second template has it as one.
    """
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    plain = code & ~np.uint64(_FLAGS)
    number, capital, unit, ends, common = ((code & np.uint64(f)) > 0 for f in (NUMBER, CAPITAL, UNIT, ENDS, COMMON))
    starts = np.concatenate(([True], ends[:-1]))
    wrapped = np.zeros(len(words), bool)
    wrapped[lines] = True
    wrapped &= ~starts
    starts |= wrapped
    after_number = np.concatenate(([False], number[:-1]))
    kind = np.where(number, SLOTS[NUMBER], np.where(unit & after_number, SLOTS[UNIT], np.where(
        capital & ~(starts & common), SLOTS[CAPITAL], 0))).astype(np.uint64)
    slot = kind > 0
    made = [(np.where(slot, kind, plain), slot)]
    unsure = capital & starts & ~slot
    unsure &= wrapped | np.isin(plain, plain[capital & ~starts])
    if unsure.any():
        made.append((np.where(unsure, np.uint64(SLOTS[CAPITAL]), made[0][0]), slot | unsure))
    return plain, starts, made


def _rolled(code: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each window of ``length`` codes."""
    n = len(code) - length + 1
    made = np.full(max(0, n), seed, np.uint64)
    for k in range(length if n > 0 else 0):
        made = (made ^ code[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        made ^= made >> np.uint64(29)
    return made


def windows(words: list[str], lines: list[int], codes: WordCodes,
            lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of each template (length 0), then of the plain words in each of ``lengths``.

    Each with its hashes, whether they are of use, and the placeholders.
    Templates need enough ordinary words. Plain windows of fewer than five
    words need to stand alone, from the start to the end of sentences or
    lines: such words are common inside of them.
    """
    before = None
    plain, starts, made_of = templates(words, lines, codes)
    ends = np.append(starts[1:], True)
    for code, slot in made_of:
        made = _rolled(code, WINDOW_WORDS)
        literals = np.concatenate(([0], np.cumsum(~slot)))
        useful = literals[WINDOW_WORDS:] - literals[:-WINDOW_WORDS] >= MIN_LITERALS
        if before is not None:
            useful &= made != before
        before = made
        yield 0, made, useful, slot
    for length in lengths:
        made = _rolled(plain, length, length)
        useful = starts[:len(made)] & ends[length - 1:] if length < WINDOW_WORDS else np.ones(len(made), bool)
        yield length, made, useful, np.zeros(len(words), bool)


def _window_rows(df: DataFrame, ordinary: bytes, filter_bits: bytes | None = None,
                 lengths: list[int] | None = None) -> DataFrame:
    """(id, text_hash, at, length, window, slots) of the windows that pass the filter.

    ``slots`` holds the placeholders' words. Windows of plain words have their
    ``length``, by default five words or the whole of a shorter text; behind a
    filter, equal ones of a text are listed once.
    """
    shared = df.sparkSession.sparkContext.broadcast((ordinary, filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, bits = shared.value
        codes = WordCodes(lambda word: _code(word, common))
        wanted = None if bits is None else np.frombuffer(bits, np.uint8)
        for b in batches:
            for doc, text_hash, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                words, lines = split_lines(text.as_py() or "")
                if not words:
                    continue
                rows = []
                for length, made, useful, slot in windows(words, lines, codes,
                                                          lengths or [min(WINDOW_WORDS, len(words))]):
                    if wanted is not None:
                        bit = made & np.uint64(FILTER_BITS - 1)
                        useful &= (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) > 0
                    at = np.flatnonzero(useful)
                    if length and wanted is not None:
                        at = at[np.unique(made[at], return_index=True)[1]]
                    for k, window in zip(at.tolist(), made[at].view(np.int64).tolist()):
                        slots = [_bare(words[i]).lower() if slot[i] else "" for i in range(k, k + WINDOW_WORDS)] \
                            if slot[k:k + WINDOW_WORDS].any() else []
                        rows.append((doc, text_hash, k, length, window, slots))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    names = ["id", "text_hash", "at", "length", "window", "slots"]
    kinds = [pa.int64()] * 5 + [pa.list_(pa.string())]
    return df.mapInArrow(run, "id long, text_hash long, at long, length long, window long, slots array<string>")


def _ordinary_words(texts: DataFrame) -> bytes:
    """A filter of the words that stand in lower case in ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = {_bare(w) for text in b.column(0).to_pylist() for w in (text or "").split()}
            made = np.array([_hash(w.lower()) for w in words if w[:1].islower()], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64))], ["window"])
    return hash_filter(texts.select("text").mapInArrow(run, "window long"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, text_hash, item_id, share, changed) of every document and benchmark item it holds.

    ``share`` of the item's windows, at least ``min_share``, occur in the
    document word for word, or as templates in passages with consistent slots;
    ``changed`` says whether some placeholder has another word there. An item
    of under five words must occur whole, as a sentence or line of its own.
    Texts without a letter or digit match nothing.
    """
    ordinary = _ordinary_words(benchmark)
    texts = benchmark.where(F.col("text").rlike("[\\p{L}\\p{N}]")) \
        .select(F.col("item_id").cast("long"), F.xxhash64("text"), "text")
    items = stored(_window_rows(texts, ordinary), "benchmark-windows") \
        .select(F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), F.col("at").alias("item_at"),
                F.col("length").alias("item_length"), "window", F.col("slots").alias("item_slots"))
    sizes = items.groupBy(F.col("item_id").alias("_item"), F.col("item_hash").alias("_item_hash")) \
        .agg(*(F.nullif(F.countDistinct(F.when(kind, F.col("item_at"))), F.lit(0)).alias(name) for name, kind in (
            ("size", F.col("item_length") == 0), ("plain_size", F.col("item_length") > 0))))
    lengths = [r[0] for r in items.where("item_length > 0").select("item_length").distinct().collect()]
    hits = _window_rows(docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))), "text"),
                        ordinary, hash_filter(items), lengths)
    found = hits.join(items, "window")
    keys = ["id", "text_hash", "item_id", "item_hash"]
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    plain = F.col("shift").isNull()
    passages = found.groupBy(*keys, F.when(F.col("length") == 0, F.col("at") - F.col("item_at")).alias("shift")) \
        .agg(F.collect_set("item_at").alias("places"), pairs.alias("pairs"))
    filled = F.filter("pairs", lambda p: p["item_slots"] != "")
    consistent = F.size(F.array_distinct(F.transform(filled, lambda p: p["item_slots"]))) == F.size(filled)
    changed = F.exists(filled, lambda p: p["item_slots"] != p["slots"])

    def matched(which: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(F.when(which, F.col("places"))))))
    whole = passages.groupBy(*keys).agg(
        matched(~plain & consistent).alias("matched"), matched(plain).alias("plain_matched"),
        F.max(consistent & changed).alias("changed"), F.max(changed).alias("edited"))
    share = F.coalesce(F.col("matched") / F.col("size"), F.lit(0.0))
    return whole.join(sizes, F.col("item_hash").eqNullSafe(F.col("_item_hash"))
                      & F.col("item_id").eqNullSafe(F.col("_item"))) \
        .select(F.col("id").alias("doc_id"), "text_hash", "item_id",
                F.greatest(share, F.col("plain_matched") / F.col("plain_size")).alias("share"),
                F.when(share >= min_share, F.col("changed")).otherwise(F.col("edited")).alias("changed")) \
        .where(F.col("share") >= min_share)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                read_table(spark, tables_dir, "benchmark")).drop("text_hash")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")) \
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    row = fresh(docs, "row")
    marked = docs.select(F.struct("*").alias(row), F.col("doc_id").cast("long").alias("_doc"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    return marked.join(found, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")),
                       "left_anti").select(f"{row}.*")
