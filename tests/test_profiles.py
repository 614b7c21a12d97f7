"""Bank master records and rank correlations against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from confluo.operators.ranks import rank_correlation
from confluo.plans import profiles
from confluo.plans.banks import banks_clean, dimension_first_per_name
from confluo.plans.complaints import complaint_current, complaints_typed
from confluo.session import read_table


def _mentions(spark, base):
    """(source, tax id, name, bank_id) of every row, cleaned."""
    rows = [("registry", r.tax_id, r.name, None) for r in banks_clean(spark, base).collect()]
    rows += [("dimension", r.tax_id, r.bank_name, r.bank_id) for r in read_table(spark, base, "bank_dimension").collect()]
    for table in ("employers_prev", "employers_curr"):
        rows += [("employer", None, r.name, None) for r in read_table(spark, base, table).select("name").collect()]
    rows += [("complaint", r.institution_tax_id, r.institution_clean, None) for r in complaints_typed(spark, base).collect()]
    for source, tax, name, bank_id in rows:
        tax, name = (tax or "").strip(), (name or "").strip()
        if tax and set(tax) <= set("0123456789"):
            tax = tax.zfill(8)
        if tax or name:
            yield source, tax or None, name or None, bank_id


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bank_master_puts_every_name_and_tax_id_in_one_bank(spark, tables, scale):
    base = os.path.join(tables, scale)
    mentions, parent = list(_mentions(spark, base)), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for _, tax, name, _ in mentions:
        nodes = [n for n in (("tax", tax), ("name", name)) if n[1]]
        parent[root(nodes[0])] = root(nodes[-1])
    banks = defaultdict(lambda: (set(), set(), set(), Counter()))
    for source, tax, name, bank_id in mentions:
        taxes, names, ids, rows = banks[root(("tax", tax) if tax else ("name", name))]
        taxes |= {tax} - {None}
        names |= {name} - {None}
        ids |= {bank_id} - {None}
        rows[source] += 1
    expected = {("tax:" + min(t) if t else "name:" + min(n)):
                (sorted(t), sorted(n), sorted(i), *[c[s] for s in ("registry", "dimension", "employer", "complaint")])
                for t, n, i, c in banks.values()}
    got = profiles.bank_master(spark, base).collect()
    assert len(got) == len(expected)
    assert {r[0]: tuple(r)[1:] for r in got} == expected


def test_rank_correlation_shares_ranks_and_keeps_null_groups(spark):
    rows = [("a", 1.0, 5.0), ("a", 2.0, 5.0), ("a", 2.0, 7.0), ("a", 9.0, 6.0), ("a", None, 1.0), (None, 1.0, 3.0),
            (None, 2.0, 1.0), ("same", 1.0, 1.0), ("same", 1.0, 2.0), ("one", 1.0, 1.0), ("none", None, 1.0)]
    got = {r.g: (r.pairs, r.correlation) for r in
           rank_correlation(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()}
    part = pd.DataFrame([r[1:] for r in rows[:4]])
    assert got.pop("a") == (4, pytest.approx(part[0].rank().corr(part[1].rank())))
    assert got == {None: (2, pytest.approx(-1.0)), "same": (2, None), "one": (1, None)}


def test_complaint_rates_are_joined_without_a_broadcast(spark, tables):
    rates = profiles._complaint_rates(spark, os.path.join(tables, "sf0.001"))
    assert "BroadcastHashJoin" not in rates._jdf.queryExecution().executedPlan().toString()
