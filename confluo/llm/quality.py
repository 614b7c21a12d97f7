"""Document quality: text statistics and an ordered list of threshold rules learned from labelled documents.

Everything on the rows is Spark SQL expressions: the statistics are computed
inside the scan, without a shuffle, and the learned rules become one CASE
expression. Only the statistics of a bounded labelled sample reach the driver,
where the rules are grown and pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import fresh, let, words_of
from confluo.session import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

#: What the rules may test, as SQL over the statistics, each as a share so that long and short texts compare.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "words": "cast(n_words as double)",
}


def _count(text: Column, chars: str) -> Column:
    """How many characters of ``text`` the class ``chars`` matches."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{chars}+", ""))).cast("long")


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in a window of three found twice or more in the text.

    Windows are 64-bit hashes. When all differ the answer is 0. Otherwise each
    hash gives its low bits to the window's position, so that one sort of
    plain longs brings equal windows together; neighbours are then compared
    by their whole hashes.
    """
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                         lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))

    def covered(h: Column) -> Column:
        step = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(h) + 1.0))).cast("long")

        def starts(m: Column, p: Column) -> Column:
            def whole(x: Column) -> Column:
                return F.get(h, F.pmod(x, m).cast("int"))
            return F.sort_array(F.transform(F.filter(p, lambda x, i: F.coalesce(
                whole(x) == whole(F.get(p, i + 1)), F.lit(False)) | F.coalesce(
                whole(x) == whole(F.get(p, i - 1)), F.lit(False))), lambda x: F.pmod(x, m)))

        def summed(s: Column) -> Column:
            return F.aggregate(
                F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"), lambda a, b: a + b)

        return let(step, lambda m: let(let(
            F.sort_array(F.transform(h, lambda x, i: x - F.pmod(x, m) + i)), lambda p: starts(m, p)), summed))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
               .otherwise(covered(h)))


def statistics_of(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    counts = F.struct(
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        _count(text, SYMBOLS).alias("n_symbols"), _count(text, "!").alias("n_exclamations"),
        _count(text, "\\p{Lu}").alias("n_capitals"))
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _words_in_repeats(w).alias("n_repeat_words"), counts.alias("counts")))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column of statistics (named ``statistics``, or a longer name where that is taken).

    The struct goes through a generator, which Spark computes once for a row
    and never merges into the expressions that read it.
    """
    name = fresh(docs, "statistics")
    made = docs.select("*", F.explode(F.array(statistics_of(F.col(text_col)))).alias(name))
    flat = F.struct(*(F.col(name)[c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")),
                    *(F.col(name)["counts"][c].alias(c)
                      for c in ("n_symbols", "n_dup_lines", "n_lines", "n_exclamations", "n_capitals")))
    return made.withColumn(name, flat)


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value <= self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.threshold if self.at_least else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


def _fires(rule: list[Condition], values: dict[str, np.ndarray], n: int) -> np.ndarray:
    fires = np.ones(n, bool)
    for c in rule:
        fires &= c.holds(values)
    return fires


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int, cuts: int) -> list[Condition]:
    """Add the condition of highest information gain until no good document is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < longest and (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, x in values.items():
            found = np.unique(np.quantile(x[inside & bad], np.linspace(0, 1, cuts)))
            for t in map(float, found):
                for at_least in (True, False):
                    now = inside & (x >= t if at_least else x <= t)
                    pp, nn = (now & bad).sum(), (now & ~bad).sum()
                    g = pp * (math.log2((pp + 1e-9) / (pp + nn + 1e-9)) - math.log2(p / (p + n)))
                    if g > gain:
                        best, gain = Condition(name, at_least, t), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, longest: int = 4,
                cuts: int = 24, precision: float = 0.97, least: int = 5) -> list[list[Condition]]:
    """Sequential covering: each rule rejects documents that the ones before leave.

    A rule is grown on two thirds of the rows still uncovered, then loses its
    last conditions while that does not worsen it on the other third. A rule
    enters the list only if at least ``precision`` of the rows it covers are
    bad, so documents are kept in doubt. No rows, or rows of one kind, give
    the empty list.
    """
    rules: list[list[Condition]] = []
    open_ = np.ones(len(bad), bool)
    grows = np.arange(len(bad)) % 3 != 0
    while len(rules) < max_rules and (open_ & bad & grows).sum() >= least:
        part = open_ & grows
        rule = _grow({k: v[part] for k, v in values.items()}, bad[part], longest, cuts)

        def worth(r: list[Condition]) -> float:
            held = _fires(r, values, len(bad)) & open_ & ~grows
            p, n = (held & bad).sum(), (held & ~bad).sum()
            return (p - n) / (p + n + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        fires = _fires(rule, values, len(bad)) & open_
        if not rule or (fires & bad).sum() < max(least, precision * fires.sum()):
            break
        rules.append(rule)
        open_ &= ~fires
    return rules


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[list[Condition]]:
    """Learn the rules from the statistics of at most ``max_labelled`` labelled documents.

    The sample is the labelled ids with the smallest hashes; its ids, bounded
    by the parameter, are broadcast to the scan so that only those texts are
    measured. Repeated and contradictory labels of an id count as bad only
    if all say so; labels without an id or a quality are left out.
    """
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg(F.max("quality").alias("_quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    s = with_statistics(rows)
    rows = s.select("doc_id", "_quality", "statistics.*") \
        .select("_quality", *(F.expr(c).alias(k) for k, c in FEATURES.items())) \
        .orderBy(F.xxhash64("words", "mean_word_chars", "capitals_per_char"), *FEATURES).limit(max_labelled).collect()
    if not rows:
        return []
    return learn_rules({k: np.array([r[k] for r in rows], float) for k in FEATURES},
                       np.array([r["_quality"] == 0 for r in rows]))


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a document (from 1), or null; a CASE over the statistics' columns."""
    case = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        holds = rule[0].column()
        for c in rule[1:]:
            holds = holds & c.column()
        case = F.when(holds, F.lit(k)).otherwise(case)
    return case


def judge(docs: DataFrame, rules: list[list[Condition]], keys: list[str]) -> DataFrame:
    """``keys`` of every document with its statistics, ``base_failed``, ``kept`` and the rejecting ``rule``.

    ``base_failed``: under 50 words, or over half the words lie in repeated
    three-word windows. Null, empty and blank texts have no words and fail.
    """
    made = with_statistics(docs)
    name = made.columns[-1]
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return made.select(*keys, f"{name}.*").withColumn("base_failed", failed).withColumn("rule", verdict(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the quality labels."""
    docs = read_table(spark, tables_dir, "documents")
    rules = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    return judge(docs, rules, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the rules keep, with their own columns unchanged."""
    rules = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    row = fresh(docs, "row")
    whole = docs.select(F.struct("*").alias(row), F.col("text").alias("text"))
    kept = judge(whole, rules, [row]).where("kept")
    return kept.select(f"{row}.*")
