"""Topic decoding, landed-file parsing and charset repair against plain Python."""

from __future__ import annotations

import json
import math
import os
import unicodedata
from datetime import datetime, timedelta

import pytest

from confluo.functions.text import trim_space
from confluo.plans import complaints, queue, topic
from confluo.schemas import COMPLAINT_FIELDS, COMPLAINT_HEADER
from confluo.session import read_table


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _py_decode(value):
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f, h in zip(COMPLAINT_FIELDS, COMPLAINT_HEADER):
        v = _num(obj.get(h))
        out[f] = v
    return out


def test_topic_decode_against_json_module(spark, tables):
    base = os.path.join(tables, "sf0.01")
    raw = {(r.partition_id, r.msg_offset): r.value for r in read_table(spark, base, "topic_messages").collect()}
    got = {(r.partition_id, r.msg_offset): r for r in topic.topic_decode(spark, base).collect()}
    assert got.keys() == raw.keys()
    malformed = 0
    for k, value in raw.items():
        exp = _py_decode(value)
        r = got[k]
        if exp is None:
            malformed += 1
            assert r.status == "malformed"
            continue
        assert r.status == "ok"
        assert r.institution == (exp["institution"] if isinstance(exp["institution"], str) else None)
        assert r.quarter == exp["quarter"]
        for f in ["upheld", "regulated_other", "unregulated", "total_complaints", "total_clients"]:
            v = exp[f]
            assert r[f] == (int(float(v)) if v is not None else None), (k, f)
        assert r.year == (int(exp["year"]) if exp["year"] is not None else None)
        tax = exp["institution_tax_id"]
        assert r.institution_tax_id == (f"{int(tax):08d}" if tax is not None else None)
        idx = exp["complaint_index"]
        if isinstance(idx, str):
            assert r.complaint_index == pytest.approx(float(idx.strip().replace(",", ".")))
        scr = exp["scr_clients"]
        if isinstance(scr, str):
            s = scr.strip()
            want = float(s.replace(".", "").replace(",", ".")) if "," in s else float(s)
            assert r.scr_clients == pytest.approx(want)
    assert malformed > 0


def test_a_filter_does_not_parse_messages_again(spark):
    messages = spark.createDataFrame([(0, 1, datetime(2021, 1, 1), '{"Ano": 2021}'), (0, 2, datetime(2021, 1, 1), '{"Ano": 20')],
                                     "partition_id int, msg_offset bigint, published_at timestamp, value string")
    ok = topic.decode_messages(messages).where("status = 'ok'")
    assert [(r.msg_offset, r.year) for r in ok.collect()] == [(1, 2021)]
    assert ok._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_trim_removes_every_white_space_character_at_the_ends_only(spark):
    spaces = [chr(c) for c in (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    texts = [s + "a" + s + "b" + s for s in spaces] + ["".join(spaces), "\u200ba\x1f", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", trim_space("t")).collect()
    assert dict(map(tuple, rows)) == {t: t.strip("".join(spaces)) for t in texts}


def test_late_messages_against_python(spark, tables):
    base = os.path.join(tables, "sf0.01")
    rows = [r for r in topic.topic_decode(spark, base).collect() if r.status == "ok"]
    expected = {}
    for r in rows:
        if r.year is None or not r.quarter or r.quarter[0] not in "1234":
            continue
        q = int(r.quarter[0])
        end = datetime(r.year + 1, 1, 1) if q == 4 else datetime(r.year, 3 * q + 1, 1)
        delta = r.published_at - end
        if delta > timedelta(days=180):
            expected[(r.partition_id, r.msg_offset)] = delta.days
    got = {(r.partition_id, r.msg_offset): r.days_late for r in topic.topic_late_messages(spark, base).collect()}
    assert got == expected and got


def _split_lines(text):
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n") if ln not in ("", "\r")]


def _fold(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).lower()
    for d in "–\u0096�":
        s = s.replace(d, "-")
    return " ".join(s.replace("_", " ").split(" ")).strip()


def test_queue_publish_lines_restore_files(spark, tables):
    base = os.path.join(tables, "sf0.01")
    files = {r.path: r.content for r in read_table(spark, base, "landing_files").collect() if "/complaints/" in r.path}
    lines = {}
    for r in queue.queue_publish_lines(spark, base).collect():
        lines.setdefault(r.path, []).append((r.line_no, r.body))
    assert lines.keys() == files.keys()
    for path, content in files.items():
        bodies = [b for _, b in sorted(lines[path])]
        assert sorted(n for n, _ in lines[path]) == list(range(len(bodies)))
        expected = [ln for ln in (x[:-1] if x.endswith("\r") else x for x in content.decode("latin-1").split("\n")) if ln]
        assert "\r\n".join(bodies) == "\r\n".join(expected)


def test_queue_recode_against_codec(spark, tables):
    base = os.path.join(tables, "sf0.01")
    for r in queue.queue_lines_recode(spark, base).limit(500).collect():
        assert "\x96" not in r.body
    raw = read_table(spark, base, "queue_messages").where("line_no = 0").limit(5).collect()
    got = {r.message_id: r.body for r in queue.queue_lines_recode(spark, base).collect()}
    for r in raw:
        want = "".join(bytes([ord(c)]).decode("cp1252", errors="strict") if 0x80 <= ord(c) <= 0x9F and ord(c) not in
                       (0x81, 0x8D, 0x8F, 0x90, 0x9D) else c for c in r.body)
        assert got[r.message_id] == want


def test_wide_report_json_blocks(spark, tables):
    base = os.path.join(tables, "sf0.1")
    from confluo.plans import employers
    blocks = employers.wide_report_json(spark, base).collect()
    total = employers.bank_employer_join(spark, base).count()
    assert sorted(b.block_id for b in blocks) == list(range(len(blocks)))
    assert sum(b.rows for b in blocks) == total
    for b in blocks:
        data = json.loads(b.data)["data"]
        assert 0 < len(data) <= 1000 and len(data) == b.rows
        assert len(data[0]) == 26


def test_partitioned_store_overwrites_only_present_partitions(spark, tables, scratch):
    base = os.path.join(tables, "sf0.01")
    out = os.path.join(scratch, "store")
    typed = complaints.complaints_partitioned_store(spark, base, out_path=out)
    assert spark.read.parquet(out).count() == typed.count()
    from confluo.sinks.files import write_partitioned
    one = typed.where("year = 2021 AND quarter_no = 1").limit(3)
    write_partitioned(one, out, ["year", "quarter_no"])
    back = spark.read.parquet(out)
    assert back.where("year = 2021 AND quarter_no = 1").count() == 3
    assert back.where("year = 2020 AND quarter_no = 1").count() == typed.where("year = 2020 AND quarter_no = 1").count()


def test_approximations_within_error(spark, tables):
    base = os.path.join(tables, "sf0.01")
    typed = [r for r in complaints.complaints_typed(spark, base).collect() if r.institution_clean]
    exact = {}
    for r in typed:
        exact.setdefault((r.year, r.quarter_no), set()).add(r.institution_clean)
    for r in complaints.approx_distinct_institutions(spark, base).collect():
        d = len(exact[(r.year, r.quarter_no)])
        assert abs(r.estimate - d) <= 0.05 * d + 1
    cur = [r for r in complaints.complaint_current(spark, base).collect() if r.complaint_index is not None]
    by = {}
    for r in cur:
        by.setdefault((r.year, r.quarter_no), []).append(r.complaint_index)
    for r in complaints.approx_index_quantiles(spark, base).collect():
        vals = sorted(by[(r.year, r.quarter_no)])
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks) or \
                (min(ranks) - 0.01 * n <= target <= max(ranks) + 0.01 * n)
