"""Name similarity and the fuzzy best-match join, against plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from confluo.functions.similarity import lcs_length, similarity, similarity_py
from confluo.operators import matching
from confluo.operators.matching import best_match, rarest_apart, scored_pairs
from confluo.operators.name_blocks import similar_names


def lcs_table(a: str, b: str) -> int:
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ABÉÚ ab-", max_size=30), st.text(alphabet="ABÉÚ ab-", max_size=90))
def test_bit_parallel_lcs_equals_table(a, b):
    assert lcs_length(a, b) == lcs_table(a, b)
    assert lcs_length(b, a) == lcs_table(a, b)


EDGE_SCORES = [
    ("BANCO BETA", "BANCO BETAS", 95.238095),
    ("BANCO ALFA", "BANCO ALFO", 90.0),
    ("BANCO SOL", "BANCO SOLAR", 90.0),
    ("BANCO ALFA", "BANCO ALAF", 90.0),
    ("BANCO ITAÚ", "BANCO ITAU", 90.0),
    ("BANCO ALFA", "BANCO ALFA SA", 86.956522),
    ("banco alfa", "BANCO ALFA", 10.0),
]


@pytest.mark.parametrize("a,b,score", EDGE_SCORES)
def test_edge_scores(spark, a, b, score):
    assert similarity_py(a, b) == pytest.approx(score, abs=1e-6)
    got = spark.createDataFrame([(a, b)], "a string, b string").select(similarity("a", "b")).first()[0]
    assert got == pytest.approx(score, abs=1e-6)


def brute_best(left, right, threshold=90):
    out = {}
    for a in left:
        best = None
        for b in right:
            if 200 * lcs_length(a, b) >= threshold * (len(a) + len(b)):
                s = similarity_py(a, b)
                if best is None or s > best[1] or (s == best[1] and b < best[0]):
                    best = (b, s)
        if best:
            out[a] = best
    return out


def mutate(name: str, rng: random.Random) -> str:
    s = list(name)
    for _ in range(rng.randint(0, 3)):
        p = rng.randint(0, len(s))
        op = rng.random()
        if op < 0.35 and s:
            s.pop(min(p, len(s) - 1))
        elif op < 0.7:
            s.insert(p, rng.choice("ABCDÉ "))
        elif s:
            s[min(p, len(s) - 1)] = rng.choice("ABCDÉ ")
    return "".join(s)


def test_best_match_equals_brute_force(spark):
    rng = random.Random(7)
    words = ["BANCO", "CAIXA", "S.A.", "LTDA", "MÚLTIPLO", "DTVM", "CFI"]
    right = {" ".join(rng.choice(words) for _ in range(rng.randint(1, 4))) + " " +
             "".join(rng.choice("ABCDEÉ") for _ in range(rng.randint(1, 12))) for _ in range(150)}
    right |= {"BANCO SOL", "BANCO ALFA", "BANCO BETA", "BANCO ALAF", "X", "A"}
    left = {mutate(r, rng) for r in right for _ in range(2)} | {"BANCO SOLAR", "banco alfa", "BANCO ALFO", "B", ""}
    left = sorted(x for x in left if x)
    right = sorted(right)
    ldf = spark.createDataFrame([(x,) for x in left], "a string")
    rdf = spark.createDataFrame([(x,) for x in right], "b string")
    got = {r.a: (r.b, r.score) for r in best_match(ldf, rdf).collect()}
    exp = brute_best(left, right)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0]
        assert got[k][1] == pytest.approx(exp[k][1])


@pytest.mark.parametrize("threshold", [51, 60, 70, 80, 85, 86, 90, 95, 100])
def test_scored_pairs_lose_nothing(spark, threshold):
    rng = random.Random(threshold)
    base = ["".join(rng.choice("ABCD É") for _ in range(rng.randint(1, 20))) for _ in range(60)]
    names = sorted({x for x in base + [mutate(b, rng) for b in base] if x})
    df = spark.createDataFrame([(x,) for x in names], "a string")
    got = {(r.a, r.b) for r in scored_pairs(df, df.withColumnRenamed("a", "b"), threshold=threshold).collect()}
    exp = {(a, b) for a in names for b in names if 200 * lcs_length(a, b) >= threshold * (len(a) + len(b))}
    assert got == exp


def test_tie_goes_to_smallest_name(spark):
    left = spark.createDataFrame([("BANCO AB",)], "a string")
    right = spark.createDataFrame([("BANCO AC",), ("BANCO AA",)], "b string")
    rows = best_match(left, right).collect()
    assert [(r.b, r.score) for r in rows] == [("BANCO AA", 87.5)] or rows == []
    rows = best_match(left, right, threshold=85).collect()
    assert [r.b for r in rows] == ["BANCO AA"]


def test_empty_dimension_or_name_gives_nothing(spark):
    left = spark.createDataFrame([("BANCO",), ("",), (None,)], "a string")
    empty = spark.createDataFrame([], "b string")
    assert best_match(left, empty).count() == 0
    right = spark.createDataFrame([("",), ("BANCO",)], "b string")
    assert [(r.a, r.b) for r in best_match(left, right).collect()] == [("BANCO", "BANCO")]


def test_pivots_have_the_smallest_sum():
    counts = [5, 1, 4, 0, 9, 2, 2]
    for width in (1, 2, 3):
        for wanted in range((len(counts) + width - 1) // width + 1):
            found = rarest_apart(np.array(counts, float), wanted, width)
            choices = [c for c in combinations(range(len(counts)), wanted)
                       if all(y - x >= width for x, y in zip(c, c[1:]))]
            assert tuple(found) in choices
            assert sum(counts[i] for i in found) == min(sum(counts[i] for i in c) for c in choices)


@pytest.mark.parametrize("threshold", [51, 75, 90, 100])
def test_blocks_of_long_and_short_names_equal_brute_force(threshold):
    rng = random.Random(threshold)
    left = sorted({"".join(rng.choice("ABCÉ \U0001f600") for _ in range(rng.choice([1, 2, 9, 30, 61, 62, 63, 130]))) for _ in range(90)})
    right = sorted({mutate(x, rng) for x in left} - {""} | set(left[:20]))
    found = list(similar_names(left, right, threshold))
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, n) for a in left for b in right
                          if 200 * (n := lcs_length(a, b)) >= threshold * (len(a) + len(b))}


def test_names_in_several_blocks_pair_once(spark, monkeypatch):
    monkeypatch.setattr(matching, "SMALLEST_BLOCK", 7)
    monkeypatch.setattr(matching, "LARGEST_BLOCK", 7)
    rng = random.Random(5)
    names = sorted({mutate(f"BANCO {x}LFA", rng) for x in "ABCDEFGH" for _ in range(5)})
    df = spark.createDataFrame([(x,) for x in names], "a string")
    for once in (False, True):
        found = [(r.a, r.b) for r in scored_pairs(df, df.withColumnRenamed("a", "b"), once=once).collect()]
        assert sorted(found) == [(a, b) for a in names for b in names if (a < b or not once) and similarity_py(a, b) >= 90]


def test_each_pair_of_blocks_has_its_own_task(spark, monkeypatch):
    monkeypatch.setattr(matching, "SMALLEST_BLOCK", 10)
    monkeypatch.setattr(matching, "LARGEST_BLOCK", 10)
    names = spark.range(100).selectExpr("concat('COOPERATIVA DE CRÉDITO ', id) AS a")
    tasks = scored_pairs(names, names.withColumnRenamed("a", "b")).groupBy(F.spark_partition_id()).count().count()
    assert tasks == 100
