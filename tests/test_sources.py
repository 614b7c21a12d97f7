"""Round trips: landed file bytes written to disk and read back through the file readers."""

from __future__ import annotations

import os

from confluo.sources.delimited import Field, read_directory, read_typed
from confluo.session import read_table


def _land(spark, tables, scratch, where):
    files = read_table(spark, os.path.join(tables, "sf0.01"), "landing_files").where(where)
    out = []
    for r in files.select("path", "content").collect():
        p = os.path.join(scratch, r.path.replace("/", "_"))
        with open(p, "wb") as fh:
            fh.write(r.content)
        out.append((r.path, p))
    return files, out


def test_typed_read_with_decimal_comma(spark, scratch):
    # made-up rows for the test: a quoted field, a grouped decimal comma, blanks and junk
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a;b;c;d\n\"X\";1.234,56; 7 ;123.0\nY; ;abc;\n")
    df = read_typed(spark, path, [Field("name"), Field("amount", "double", ",", True), Field("n", "long"),
                                  Field("w", "whole")])
    assert [tuple(r) for r in df.collect()] == [('"X"', 1234.56, 7, 123), ("Y", None, None, None)]


def test_directory_reads_only_csv(spark, scratch):
    for name, body in [("a.csv", "x,y\n1,p\n"), ("b.csv", "x,y\n2,q\n"), ("c.txt", "x,y\n3,r\n")]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body)
    df = read_directory(spark, scratch)
    assert sorted(r.x for r in df.collect()) == [1, 2]
