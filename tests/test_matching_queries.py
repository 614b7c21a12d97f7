"""Name-matching jobs against brute force over every pair of distinct names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from confluo.functions.similarity import lcs_length, similarity_py
from confluo.plans import queue, topic
from confluo.plans.complaints import complaints_typed
from confluo.session import read_table


def _best(a, names):
    best = None
    for b in names:
        n = len(a) + len(b)
        if 20 * min(len(a), len(b)) < 9 * n:
            continue
        if 200 * lcs_length(a, b) >= 90 * n:
            s = similarity_py(a, b)
            if best is None or s > best[1] or (s == best[1] and b < best[0]):
                best = (b, s)
    return best


@pytest.fixture(scope="module")
def base(tables):
    return os.path.join(tables, "sf0.01")


def _dim_names(spark, base):
    return sorted({r.bank_name for r in read_table(spark, base, "bank_dimension").collect() if r.bank_name})


def test_queue_enrich_brute_force(spark, base):
    dim = read_table(spark, base, "bank_dimension").where(F.length("bank_name") > 0).collect()
    first = {}
    for r in sorted(dim, key=lambda r: r.bank_id):
        first.setdefault(r.bank_name, r)
    names = sorted(first)
    fields = {r.message_id: r.institution for r in queue.queue_institution_field(spark, base).collect()}
    cache = {}
    expected = {}
    for mid, inst in fields.items():
        if inst not in cache:
            cache[inst] = _best(inst, names)
        if cache[inst]:
            d = first[cache[inst][0]]
            expected[mid] = (d.segment, d.tax_id, d.bank_name)
    got = {r.message_id: (r.segment, r.tax_id, r.bank_name) for r in queue.queue_enrich(spark, base).collect()}
    assert got == expected
    rejects = {r.message_id: r.reason for r in queue.queue_rejects(spark, base).collect()}
    data = {r.message_id for r in queue.queue_data_lines(spark, base).collect()}
    assert set(rejects) == data - set(got)
    assert {m for m, why in rejects.items() if why == "no_match"} == set(fields) - set(got)


def test_topic_enrich_asof_brute_force(spark, tables):
    base = os.path.join(tables, "sf0.001")
    dim = [r for r in read_table(spark, base, "bank_dimension").collect() if r.bank_name]
    decoded = [r for r in topic.topic_decode(spark, base).collect() if r.status == "ok"]
    expected = {}
    for m in decoded:
        name = (m.institution or "").replace(" (conglomerado)", "").strip()
        if not name:
            continue
        visible = {}
        for d in sorted(dim, key=lambda d: d.bank_id):
            if d.created_at <= m.published_at:
                visible.setdefault(d.bank_name, d)
        best = _best(name, sorted(visible))
        if best:
            expected[(m.partition_id, m.msg_offset)] = visible[best[0]].bank_id
    got = {(r.partition_id, r.msg_offset): r.bank_id for r in topic.topic_enrich_asof(spark, base).collect()}
    assert got == expected


def test_replay_is_what_the_whole_dimension_adds(spark, tables, scratch):
    base = os.path.join(tables, "sf0.001")
    then = {tuple(r[:2]) for r in topic.topic_enrich_asof(spark, base).collect()}
    expected = [r for r in topic.topic_enrich(spark, base).collect() if tuple(r[:2]) not in then]
    got = topic.topic_rejects_replay(spark, base, scratch)
    assert expected and sorted(got.collect(), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


@pytest.fixture
def small_dimension(spark, scratch):
    """Two made-up banks in a file small enough that Spark would broadcast it."""
    rows = spark.createDataFrame([(1, "BANCO ALFA", "S1", "00000001"), (2, "BANCO BETA", None, "00000002")],
                                 "bank_id bigint, bank_name string, segment string, tax_id string")
    rows.withColumn("created_at", F.lit("2020-01-01").cast("timestamp")).write.parquet(f"{scratch}/bank_dimension.parquet")
    return read_table(spark, scratch, "bank_dimension")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_never_broadcasts_the_dimension(small_dimension):
    names = small_dimension.select(F.col("bank_name").alias("_name"))
    matches = queue.match_table(names, "_name", queue.dimension_by_name(small_dimension))
    assert "Broadcast" not in _plan(matches)
    assert {(r._name, r._d_bank_id) for r in matches.collect()} == {("BANCO ALFA", 1), ("BANCO BETA", 2)}


def test_timelines_never_broadcast_the_dimension(small_dimension):
    found = topic.best_bank_over_time(small_dimension.select(F.col("bank_name").alias("_name")), small_dimension)
    assert "Broadcast" not in _plan(found)
    assert {(r._name, r._timeline[0].bank_id) for r in found.collect()} == {("BANCO ALFA", 1), ("BANCO BETA", 2)}
