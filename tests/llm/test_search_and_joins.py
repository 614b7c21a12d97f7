"""Ranked search, resampling and the n-gram join against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from confluo.llm import ngram_join, ranked_search, resampling
from confluo.llm.common import stored

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng, size, words=400):
    """Made-up words, frequent ones first, with some marks and capitals."""
    picked = np.minimum(rng.zipf(1.3, size), words)
    return " ".join(f"{'É' if k % 7 == 0 else 'W'}ord{k}{',' if k % 5 == 0 else ''}" for k in picked.tolist())


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 300, 400)]
    texts += [None, "", " \t\n", "... ---", "one", "two Words", "x" * 5000, prose(rng, 40_000), texts[3], texts[3]]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[3]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, score string") \
        .repartition(5)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def test_ranked_search_equals_scoring_all(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", 400)
    rng = np.random.default_rng(8)
    items = [(k, prose(rng, int(n))) for k, n in enumerate(rng.integers(1, 30, 40))]
    items += [(50, "word1 word1 WORD399"), (51, "nothing known"), (52, None), (53, "two words"), (53, "two words")]
    counted = [(i, Counter(terms(t))) for i, t in rows]
    n_docs, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    expected = {}
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        expected[item] = [(i, -s) for s, _, i in sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:10]]
    index = ranked_search.build_index(docs)
    assert index.count() > 20
    got = defaultdict(list)
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.orderBy("item_id", "rank").collect():
        got[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(got[r["item_id"]])
    assert got == {k: v for k, v in expected.items() if v}
    none = ranked_search.build_index(docs.where("false"))
    assert ranked_search.search(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.search(index, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_blocks_are_skipped_where_they_cannot_help(rows):
    texts = ["common " * (1 + k % 3) + ("rare " if k in (700, 1900) else "") for k in range(2000)]
    codes, words, lengths = ranked_search.encoded_words(texts, ranked_search.AT_SIGNS)
    row = ranked_search._segment(list(range(2000)), lengths, codes, words).to_pylist()[0]
    segment = ranked_search.Segment(row, ranked_search.Corpus(2000, int(lengths.sum())))
    read, unpacked = segment.read, []
    segment.read = lambda blocks: unpacked.append(len(blocks)) or read(blocks)
    docs, scores = segment.search(np.array([row["terms"].index("common"), row["terms"].index("rare")]),
                                  np.array([1, 7000]), 2_000_000, 2)
    assert docs.tolist() == [700, 1900] and sum(unpacked) <= 3 < len(segment.sizes)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_counting_in_python(spark, docs, rows, longest):
    target = ["word9 word12 word13 word9", "Word250, word251; word252", None, "word9 word12"]

    def runs(text):
        w = terms(text)
        return [zlib.crc32(" ".join(w[k:k + n]).encode()) % 500 for n in range(1, longest + 1)
                for k in range(len(w) - n + 1)]
    s, t = Counter(x for _, d in rows for x in runs(d)), Counter(x for d in target for x in runs(d))
    all_s, all_t = sum(s.values()) + 500, sum(t.values()) + 500
    made = []
    for i, text in rows:
        weight = sum(math.floor(1000 * math.log((t[x] + 1) * all_s / ((s[x] + 1) * all_t))) for x in runs(text))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        made.append((i, len(runs(text)), weight, score, len(terms(text)) >= 20))
    able = sorted((m for m in made if m[4]), key=lambda m: (-m[3], m[0] is None, m[0] or 0))
    drawn = able[:30 * len(able) // 100]
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), 30, longest, 500).collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(m[:4] for m in made)
    ranked = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r["doc_id"], r["score"]) for r in ranked] == [(m[0], m[3]) for m in drawn]
    assert resampling.resample(docs.where("false"), docs, longest=longest).count() == 0


def shingles(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(UPPER)) if x]
    return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()


def expected_groups(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    for a, x in enumerate(sets):
        for b in range(a):
            y = sets[b]
            if x and y and 10 * min(len(x), len(y)) >= 9 * max(len(x), len(y)) and 100 * len(x & y) >= 90 * len(x | y):
                label[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root(k)] = min(i, least.get(root(k), i))
    return Counter((i, len(sets[k]), least.get(root(k))) for k, (i, _) in enumerate(rows))


def found_groups(df):
    return Counter(tuple(r) for r in ngram_join.similar_groups(df).collect())


def test_ngram_join_equals_comparing_all(spark, docs, rows):
    """Copies with a few words changed, chains of them, and many texts around one long passage."""
    rng = np.random.default_rng(9)
    near = []
    for seed in range(12):
        words = [f"s{seed}w{k}" for k in range(int(rng.integers(20, 200)))]
        for _ in range(int(rng.integers(2, 12))):
            near.append(" ".join(words))
            words[int(rng.integers(len(words)))] = f"new{rng.integers(10 ** 6)}"
    passage = " ".join(f"p{k}" for k in range(120))
    near += [passage + " " + " ".join(f"q{j}x{k}" for k in range(j % 16)) for j in range(60)]
    rows = rows + [(1000 + k, t) for k, t in enumerate(near)]
    got = found_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    expected = expected_groups(rows)
    assert got == expected and len({c for _, _, c in expected}) < len(rows) - 60
    assert found_groups(docs.where("false")) == Counter()


def test_links_between_components_of_one_column_are_found(spark):
    """Made-up texts with one common start: the head of the common columns is similar to few of them."""
    start = [f"a{k}" for k in range(60)]
    rows = []
    for group in range(6):
        tail = [f"g{group}t{k}" for k in range(group, 7)]
        for copy in range(8):
            words = start + tail
            words[5 * copy + group] += "x" if copy % 2 else ""
            rows.append((len(rows), " ".join(words)))
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string")) == expected_groups(rows)


def test_large_rows_are_stored_a_few_at_a_time(spark):
    rows = spark.range(0, 40, 1, 1).select("id", F.expr("cast(randstr(1000000) as binary)").alias("data"))
    path = stored(rows, "test-large-rows", large_rows=True).inputFiles()[0].removeprefix("file://")
    found = pq.ParquetFile(path).metadata
    assert found.num_rows == 40 and max(found.row_group(k).num_rows for k in range(found.num_row_groups)) < 40
