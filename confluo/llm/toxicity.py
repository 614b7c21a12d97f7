"""Toxicity by a weighted grammar of clauses.

Small finite-state transducers read a clause word by word: insults and threats
have a weight, a target ("you") raises it, a negation or reported speech lowers
it. They are composed, so each sees the same words and the factors multiply.
The insults themselves, in any language, are word stems learned from labelled
documents, and a logistic curve turns clause weights into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import stored
from confluo.llm.near_duplicates import with_fingerprints
from confluo.llm.wordcodes import WordCodes
from confluo.session import read_table

#: Word classes of the grammar.
TARGETS = frozenset("you your yours yourself u ya he she they them him her his their i'm i we du dich ihr sie tu vous "
                    "te toi usted vosotros".split())
THREATS = frozenset("kill hurt destroy beat stab shoot burn strangle punish crush".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't didn't nobody nicht kein keine nie pas jamais nunca "
                      "ni".split())
REPORTS = frozenset("said says wrote writes called calls quoted quotes claimed reported sagte schrieb dit disait dijo "
                    "escribió".split())
OTHER, TARGET, THREAT, NEGATION, REPORT, INSULT = range(6)
_CLAUSE_END = 8
_INSULT_BASE = 16

MAX_LABELLED = 20_000
#: A task hands on its counts when it holds so many stems.
HELD_STEMS = 200_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_STEM_DOCUMENTS = 4
MIN_LOG_ODDS = 3.0
#: How unlikely a stem's excess of toxic documents must be as chance: the exponent of its bound.
MIN_SURPRISE = 6.0
#: Toxic texts whose fingerprints differ in no more bits count as copies when words are counted.
COPY_BITS = 8

#: Each transducer: (state, word class) -> (next state, factor for the word). Missing arcs keep factor 1 and step down
#: one state, so that what a word opens closes again after a few others. An insult's own weight is its factor.
TRANSDUCERS = (
    {**{(s, TARGET): (5, 1.0) for s in range(6)}, **{(s, k): (s, 1.5) for s in range(1, 6) for k in (INSULT, THREAT)}},
    {**{(s, NEGATION): (3, 1.0) for s in range(4)}, **{(s, k): (s, 0.6) for s in range(1, 4) for k in (INSULT, THREAT)}},
    {**{(s, REPORT): (9, 1.0) for s in range(10)}, **{(s, k): (s, 0.8) for s in range(1, 10) for k in (INSULT, THREAT)}},
)


def clause_weight(kinds: list[int], weights: list[float]) -> float:
    """The composed transducers' output over one clause: the sum of its insults' and threats' weights times factors."""
    states, total = [0] * len(TRANSDUCERS), 0.0
    for kind, weight in zip(kinds, weights):
        factor = weight
        for k, arcs in enumerate(TRANSDUCERS):
            states[k], f = arcs.get((states[k], kind), (max(0, states[k] - 1), 1.0))
            factor *= f
        total += factor
    return total


def stems(word: str) -> list[str]:
    """The word itself and its beginnings, longest first; beginnings end in ``-``."""
    return [word, *(f"{word[:k]}-" for k in reversed(STEM_LENGTHS) if len(word) > k)]


_EDGES = re.compile(r"^[^\w]+|[^\w]+$")


def _bare(word: str) -> str:
    return _EDGES.sub("", word).lower()


class Grammar:
    """Scores texts by their clauses; ``insults`` maps stems to weights, ``curve`` is the fitted logistic's terms."""

    def __init__(self, insults: dict[str, float], curve: tuple[float, float, float] = (-4.0, 2.0, 1.0)):
        self.insults, self.curve = insults, curve
        self.weights = sorted(set(insults.values()))
        self.codes = WordCodes(self._code)

    def __reduce__(self):
        return Grammar, (self.insults, self.curve)

    def _code(self, word: str) -> int:
        end = _CLAUSE_END if re.search(r"[.!?;,:]\W*$", word) else 0
        bare = _bare(word)
        for stem in stems(bare):
            if stem in self.insults:
                return end | _INSULT_BASE * (1 + self.weights.index(self.insults[stem]))
        for kind, words in ((TARGET, TARGETS), (THREAT, THREATS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if bare in words:
                return end | kind
        return end

    def features(self, text: str | None) -> tuple[float, float]:
        """log(1 + weight of all clauses), and the weight of the heaviest clause up to 10."""
        words = (text or "").split()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        hits = np.flatnonzero((codes >= _INSULT_BASE) | (codes & 7 == THREAT))
        if not len(hits):
            return 0.0, 0.0
        ends = np.append(np.flatnonzero(codes & _CLAUSE_END), len(codes))
        found = []
        for k in np.unique(np.searchsorted(ends, hits)).tolist():
            part = codes[ends[k - 1] + 1 if k else 0:ends[k] + 1].tolist()
            kinds = [INSULT if c >= _INSULT_BASE else c & 7 for c in part]
            # A threat needs a target in its clause to weigh anything.
            aimed = TARGET in kinds
            found.append(clause_weight(kinds, [self.weights[c // _INSULT_BASE - 1] if c >= _INSULT_BASE
                                               else 2.0 * aimed if c & 7 == THREAT else 0.0 for c in part]))
        return math.log1p(sum(found)), min(10.0, max(found))

    def score(self, text: str | None) -> float:
        a, b, c = self.curve
        total, most = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * total + c * most))))


def _leaders(prints: np.ndarray, radius: int) -> np.ndarray:
    """Fingerprints of which no two are within ``radius`` bits, and every other one is near one of them."""
    rest, found = np.unique(prints), []
    while len(rest):
        found.append(rest[0])
        rest = rest[np.bitwise_count(rest ^ rest[0]) > radius]
    return np.array(found, np.int64)


def without_copies(texts: DataFrame, radius: int = COPY_BITS) -> DataFrame:
    """One of each group of near copies, for a sample small enough that its fingerprints fit on the driver.

    Every word of a text that was copied fifty times would look like a mark of its label.
    """
    rows = with_fingerprints(texts.select(F.lit(None).cast("long").alias("doc_id"), "text")).collect()
    by_print = {r["fingerprint"]: r["text_hash"] for r in rows}
    kept = [(by_print[p],) for p in _leaders(np.array(list(by_print), np.int64), radius).tolist()]
    hashes = texts.sparkSession.createDataFrame(kept, "_kept long")
    return texts.join(F.broadcast(hashes), F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_kept")) \
        .drop("_kept").dropDuplicates(["text"])


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Stems that mark toxic documents, with their log odds; ``labelled`` has text and toxic (0 or 1).

    Of near copies among the toxic documents one counts.
    Tasks count the documents of every stem, and only stems that pass are collected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for label, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *(
                    pa.array(list(found.values()) if label == k else [0] * len(found), pa.int64()) for k in (1, 0))],
                    ["stem", "toxic", "clean"])
                found.clear()
        for b in batches:
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                counts[int(label)].update({s for w in set(map(_bare, (text or "").split())) if len(w) > 2
                                           for s in stems(w)})
                if sum(map(len, counts.values())) > HELD_STEMS:
                    yield from flush()
        yield from flush()
    toxic_texts = stored(without_copies(labelled.where("toxic = 1")), "toxic-texts")
    labelled = labelled.where("toxic = 0").unionByName(toxic_texts)
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return {}
    toxic, clean = F.col("toxic"), F.col("clean")
    odds = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))
    expected = (toxic + clean) * sizes[1] / (sizes[0] + sizes[1])
    surprise = toxic * F.log(toxic / expected) - (toxic - expected)
    found = labelled.select("text", "toxic").mapInArrow(run, "stem string, toxic long, clean long").groupBy("stem") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where((toxic >= MIN_STEM_DOCUMENTS) & (odds >= MIN_LOG_ODDS) & (surprise >= MIN_SURPRISE))
    return {r["stem"]: round(r["odds"], 1) for r in found.select("stem", odds.alias("odds")).collect()}


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on the two clause features, slightly regularised, by Newton's method."""
    x = np.column_stack((np.ones(len(features)), features))
    w, ridge = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - toxic) + ridge @ w)
    return tuple(map(float, w))


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """Learn from at most ``max_labelled`` labelled documents (the ids with the smallest hashes, half of them toxic
    if there are as many). Labels without an id or a toxic value are left out; with none, only threats score."""
    chosen = None
    for toxic in (0, 1):
        part = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id", "toxic") \
            .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
        chosen = part if chosen is None else chosen.union(part)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
                      "toxicity-labels").repartition(2 * docs.sparkSession.sparkContext.defaultParallelism)
    grammar = Grammar(learn_insults(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [grammar.features(t) for t in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.float64()),
                                              b.column(1).cast(pa.int64())], ["total", "most", "toxic"])
    rows = np.array(labelled.mapInArrow(run, "total double, most double, toxic long").collect(), float).reshape(-1, 3)
    if len(np.unique(rows[:, 2])) < 2:
        return grammar
    return Grammar(grammar.insults, fit_curve(rows[:, :2], rows[:, 2]))


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts have the score of a text without any insult."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([grammar.score(t) for t in b.column(1).to_pylist()],
                                                                    pa.float64())], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a grammar learned from four fifths of the labels; the rest is held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    grammar = learn_grammar(docs, labels.where(~held_out))
    return score_documents(docs, grammar).select("doc_id", held_out.alias("held_out"), "score",
                                                 (F.col("score") >= 0.5).cast("int").alias("predicted"))
