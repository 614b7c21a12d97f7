"""Jobs that keep tables: merged complaints, their history, checked rows, the refreshed dimension."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from confluo.operators.diff import store_snapshot, stored_changes
from confluo.operators.records import merge_partitions, read_merged
from confluo.plans import banks, complaints
from confluo.session import read_table
from oracle import normalized


def _rows(df):
    return normalized(df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_complaints_equal_the_current_ones(spark, tables, scale, scratch):
    base = os.path.join(tables, scale)
    expected = _rows(complaints.complaint_current(spark, base))
    assert _rows(complaints.store_current_complaints(spark, base, f"{scratch}/once")) == expected
    assert _rows(complaints.merge_complaints_by_load_year(spark, base, f"{scratch}/years")) == expected
    again = complaints.complaints_typed(spark, base).where("year = 2021")
    assert _rows(complaints.merge_complaints(spark, f"{scratch}/years", again)) == expected


def test_a_merge_writes_only_touched_partitions(spark, scratch):
    schema = "p int, k string, v int"
    path = f"{scratch}/table"
    merge_partitions(spark, path, spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "c", 1)], schema),
                     ["p", "k"], ["v"], ["p"])
    updates = spark.createDataFrame([(1, "a", 2), (1, "d", 1), (None, "c", 0)], schema)
    merge_partitions(spark, path, updates, ["p", "k"], ["v"], ["p"])
    assert sorted(f for f in os.listdir(f"{path}/version=1") if f.startswith("p=")) == \
        ["p=1", "p=__HIVE_DEFAULT_PARTITION__"]
    got = {tuple(r) for r in read_merged(spark, path, updates.schema, ["p"]).collect()}
    assert got == {(1, "a", 2), (1, "d", 1), (2, "b", 1), (None, "c", 1)}


def test_history_gives_the_figures_known_at_any_time(spark, tables):
    base = os.path.join(tables, "sf0.001")
    history = complaints.complaint_history(spark, base).persist()
    typed = complaints.complaints_typed(spark, base)
    figures = [c for c in complaints.TYPED_ORDER if c not in ("source_file", "loaded_at")]
    times = [r[0] for r in typed.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for t in (times[len(times) // 3], times[-1]):
        then = history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        known = complaints.current_complaints(typed.where(F.col("loaded_at") <= t))
        assert _rows(then.select(*figures)) == _rows(known.select(*figures))
    assert history.where("version > 1").count() > 0
    history.unpersist()


def test_every_row_is_passed_on_or_quarantined(spark, tables, scratch):
    typed = complaints.complaints_typed(spark, os.path.join(tables, "odd"))
    checked = complaints.store_checked(spark, typed, f"{scratch}/checked")
    assert _rows(checked.select(*typed.columns)) == _rows(typed)

    def broken(r):
        parts = (r.upheld, r.regulated_other, r.unregulated, r.total_complaints)
        if None not in parts and sum(parts[:3]) != parts[3]:
            return True
        return (None not in (r.complaint_index, r.upheld, r.total_clients) and r.total_clients > 0
                and abs(r.complaint_index - 1e6 * r.upheld / r.total_clients) > 0.01)
    assert all(r.consistent != broken(r) for r in checked.collect())


def test_missing_banks_are_added_once(spark, tables, scratch):
    base = os.path.join(tables, "sf0.001")
    path = f"{scratch}/dimension"
    first = banks.bank_dimension_refresh(spark, base, path).collect()
    old = read_table(spark, base, "bank_dimension").collect()
    assert normalized([r[:5] for r in first if not r.inserted]) == normalized([tuple(r)[:5] for r in old])
    new = [r for r in first if r.inserted]

    def norm(t):
        t = (t or "").strip(" ")
        return t.zfill(8) if t.isdigit() else t
    known = {norm(r.tax_id) for r in old}
    wanted = {}
    for r in banks.banks_clean(spark, base).collect():
        if r.name and norm(r.tax_id) and norm(r.tax_id) not in known:
            entry = (r.name, r.segment is None, r.segment or "")
            wanted[norm(r.tax_id)] = min(wanted.get(norm(r.tax_id), entry), entry)
    assert {r.tax_id: (r.bank_name, r.segment is None, r.segment or "") for r in new} == wanted and new
    assert len({r.bank_id for r in first}) == len({r.bank_id for r in old}) + len(new)
    again = banks.add_missing_banks(spark, path, read_table(spark, base, "bank_registry"))
    assert normalized(again.collect()) == normalized(first)


def test_changes_of_snapshots_read_only_differing_parts(spark, scratch):
    schema = "k int, a int, b int, note string"
    old = [(k, k, None, "x") for k in range(200)] + [(None, 1, 1, "x"), (500, 1, 1, "x"), (500, 1, 2, "x")]
    new = [r for r in old if r[0] != 7]
    new[3], new[9] = (3, None, 3, "x"), (*new[9][:3], "not compared")
    new.append((1000, 0, 0, "x"))
    for name, rows in (("old", old), ("new", new)):
        store_snapshot(spark.createDataFrame(rows, schema).repartition(3), f"{scratch}/{name}", ["k"], ["a", "b"])
    digests = [{tuple(r) for r in spark.read.parquet(f"{scratch}/{name}/digests").collect()} for name in ("old", "new")]
    same = {r[0] for r in digests[0] & digests[1]}
    # Three keys differ, in as many parts at most; the other parts that have rows agree.
    assert 1 <= len({r[0] for r in digests[0] | digests[1]} - same) <= 3
    # Deliberately broken for the test: reading any file of an unchanged part would fail.
    for name in ("old", "new"):
        for part in same:
            folder = f"{scratch}/{name}/rows/_key_part={part}"
            for file in os.listdir(folder):
                with open(f"{folder}/{file}", "wb") as out:
                    out.write(b"no table")
    got = stored_changes(spark, f"{scratch}/old", f"{scratch}/new", spark.createDataFrame([], schema).schema, ["k"], ["a", "b"])
    assert {tuple(r) for r in got.collect()} == {(3, None, 3, "x", "changed"), (7, 7, None, "x", "deleted"), (1000, 0, 0, "x", "new")}


def test_equal_and_empty_snapshots_have_no_changes(spark, scratch):
    schema = spark.createDataFrame([], "k int, a int").schema
    for name, rows in (("one", [(1, 1)]), ("same", [(1, 1)]), ("empty", [])):
        store_snapshot(spark.createDataFrame(rows, schema), f"{scratch}/{name}", ["k"], ["a"])

    def changes(old, new):
        return [tuple(r) for r in stored_changes(spark, f"{scratch}/{old}", f"{scratch}/{new}", schema, ["k"], ["a"]).collect()]
    assert changes("one", "same") == [] == changes("empty", "empty")
    assert changes("empty", "one") == [(1, 1, "new")]
    assert changes("one", "empty") == [(1, 1, "deleted")]


def test_the_join_of_stored_quarters_shuffles_nothing(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = complaints.complaint_quarters_wide(spark, os.path.join(tables, "sf0.01"))
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 6
    assert "Exchange" not in plan
