"""Operators on small frames built here, with odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from confluo.functions.keys import normalize_tax_id
from confluo.functions.numbers import parse_double_comma, parse_whole_number
from confluo.functions.text import field, fold_header, repair_cp1252, strip_marker
from confluo.operators.blocks import json_blocks
from confluo.operators.diff import keyed_diff
from confluo.operators.graph import connected_components
from confluo.operators.records import drop_null_keys, latest_per_key


def test_parse_numbers(spark):
    df = spark.createDataFrame([("1.234,56",), ("12,5",), ("abc",), (None,), ("1.234.567,89",)], "x string")
    got = [r[0] for r in df.select(parse_double_comma("x")).collect()]
    assert got == [1234.56, 12.5, None, None, 1234567.89]
    df = spark.createDataFrame([("123.0",), ("77",), ("1e3",), ("x",)], "x string")
    assert [r[0] for r in df.select(parse_whole_number("x")).collect()] == [123, 77, 1000, None]


def test_strip_marker_and_fields(spark):
    df = spark.createDataFrame([("A (conglomerado) B ",), (None,), ("a;b",)], "x string")
    assert [r[0] for r in df.select(strip_marker("x", " (conglomerado)")).collect()] == ["A B", None, "a;b"]
    assert [r[0] for r in df.select(field("x", 5)).collect()] == [None, None, None]
    assert [r[0] for r in df.select(field("x", 1)).collect()] == [None, None, "b"]


def test_drop_null_keys_keeps_blank(spark):
    df = spark.createDataFrame([(None, 1), (" ", 2), ("a", 3)], "k string, v int")
    assert sorted(r.v for r in drop_null_keys(df, ["k"]).collect()) == [2, 3]


def test_cp1252_repair_is_idempotent(spark):
    text = "Quantidade \x96 CCS \x80 \x81 ÇÃO"
    df = spark.createDataFrame([(text,)], "x string")
    once = df.select(repair_cp1252("x").alias("x"))
    twice = once.select(repair_cp1252("x").alias("x"))
    assert once.first().x == "Quantidade – CCS € \x81 ÇÃO"
    assert twice.first().x == once.first().x


def test_header_folding(spark):
    df = spark.createDataFrame([("Instituicao_financeira",), ("Instituição financeira",),
                                ("Quantidade de clientes \x96 CCS",), ("Quantidade de clientes – CCS",),
                                ("Quantidade de clientes � CCS",)], "x string")
    got = [r[0] for r in df.select(fold_header("x")).collect()]
    assert got[0] == got[1] == "instituicao financeira"
    assert got[2] == got[3] == got[4]


def test_normalize_tax_id(spark):
    df = spark.createDataFrame([("123",), (" 00000123 ",), ("123456789",), ("12A",), (None,)], "x string")
    got = [r[0] for r in df.select(normalize_tax_id("x")).collect()]
    assert got == ["00000123", "00000123", "123456789", "12A", None]


COLS = "k string, n string, a bigint, b double, r double"


def test_keyed_diff_flags(spark):
    prev = spark.createDataFrame([
        ("e1", "B1", 5, 1.0, 4.0),   # only the rating changes: identical
        ("e2", "B2", 5, 1.0, 4.0),   # a goes to null: changed
        ("e3", "B3", 1, 1.0, 1.0),   # deleted
        (None, "B5", 1, None, 1.0),  # null key equals null key: identical
        ("e6", "B6", 1, 1.0, 1.0),   # repeated on this side: left out
        ("e6", "B6", 1, 1.0, 1.0),
    ], COLS)
    curr = spark.createDataFrame([
        ("e1", "B1", 5, 1.0, 3.0),
        ("e2", "B2", None, 1.0, 4.0),
        ("e4", "B4", 2, 2.0, 2.0),   # new
        (None, "B5", 1, None, 2.0),
        ("e6", "B6", 1, 1.0, 1.0),
    ], COLS)
    rows = {(r.k, r.n): r for r in keyed_diff(prev, curr, ["k", "n"], ["a", "b"]).collect()}
    assert {k: r.flag for k, r in rows.items()} == {
        ("e1", "B1"): "identical", ("e2", "B2"): "changed", ("e3", "B3"): "deleted",
        ("e4", "B4"): "new", (None, "B5"): "identical"}
    assert rows[("e1", "B1")].r == 3.0
    assert rows[("e2", "B2")].a is None
    assert rows[("e3", "B3")].a == 1


def test_latest_per_key_is_order_free(spark):
    rows = [("k1", 1, 10, "a"), ("k1", 2, 5, "b"), ("k1", 2, 7, "c"), ("k1", 2, None, "d"),
            (None, 1, 1, "e"), (None, 1, 1, "e"), ("k2", None, 3, "f"), ("k2", 1, None, "g")]
    df = spark.createDataFrame(rows, "k string, t int, v int, s string")
    got = {(r.k, r.s) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    assert got == {("k1", "c"), (None, "e"), ("k2", "g")}
    a, b = df.randomSplit([0.5, 0.5], seed=3)
    merged = latest_per_key(latest_per_key(a, ["k"], ["t", "v"]).union(b), ["k"], ["t", "v"])
    assert {(r.k, r.s) for r in merged.collect()} == got
    again = latest_per_key(merged.union(df), ["k"], ["t", "v"])
    assert {(r.k, r.s) for r in again.collect()} == got


def test_json_blocks(spark):
    df = spark.range(2500).select(F.col("id"), F.when(F.col("id") % 7 == 0, None).otherwise(F.lit("Ação")).alias("t"))
    blocks = json_blocks(df, ["id", "t"], 1000).collect()
    assert sorted(b.block_id for b in blocks) == [0, 1, 2]
    seen = []
    for b in blocks:
        data = json.loads(b.data)["data"]
        assert 0 < len(data) <= 1000 and len(data) == b.rows
        seen += [d["id"] for d in data]
        assert any(d["t"] is None for d in data)
        assert "Ação" in b.data
    assert sorted(seen) == list(range(2500))


def test_connected_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "k")]
    nodes = sorted({x for e in edges for x in e} | {"z"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, d in edges:
        rs, rd = find(s), find(d)
        if rs != rd:
            parent[max(rs, rd)] = min(rs, rd)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(c) for c in comp.values() for n in c}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "name string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.name: r.cluster for r in got.collect()} == expected


def test_derive_column_and_fan_out(spark, scratch):
    import os
    from confluo.operators.records import derive_column
    from confluo.sinks.files import fan_out, write_parquet
    # made-up names for the test
    df = spark.createDataFrame([("BANCO A (conglomerado)",), ("BANCO B",), (None,)], "n string")
    out = derive_column(df, "n", "trim(replace(n, ' (conglomerado)', ''))", "string")
    assert [r.n for r in out.collect()] == ["BANCO A", "BANCO B", None]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    fan_out(out, [lambda d: write_parquet(d, a), lambda d: write_parquet(d, b)])
    assert spark.read.parquet(a).count() == 3 and spark.read.parquet(b).count() == 3


def test_upsert_latest_split_order_and_rerun(spark, tables, scratch):
    import os
    from confluo.operators.records import upsert_latest
    from confluo.plans.complaints import CURRENT_KEY, CURRENT_ORDER, complaint_current, complaints_typed
    base = os.path.join(tables, "odd")
    typed = complaints_typed(spark, base).where(F.col("institution_clean").isNotNull())
    table = os.path.join(scratch, "current")
    cut = typed.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    late = typed.where(F.col("loaded_at") > cut)
    early = typed.where(F.col("loaded_at") <= cut)
    upsert_latest(spark, table, late, CURRENT_KEY, CURRENT_ORDER)
    upsert_latest(spark, table, early, CURRENT_KEY, CURRENT_ORDER)
    merged = upsert_latest(spark, table, typed, CURRENT_KEY, CURRENT_ORDER)
    expected = complaint_current(spark, base)
    from oracle import normalized
    assert normalized(merged.select(*expected.columns).collect()) == normalized(expected.collect())
