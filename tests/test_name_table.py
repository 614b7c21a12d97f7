"""The stored name table, word similarity and the jobs on them, against full matches and brute force."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import numpy as np
import pytest

from confluo.functions.similarity import similarity_py
from confluo.plans.topic import topic_enrich, topic_enrich_asof, topic_rejects_replay

# Made-up bank names and spellings.
BANKS = ["BANCO SOL S.A.", "BANCO SOLAR S.A.", "BANCO DO NORTE", "CAIXA ÉVORA", "CAIXA EVORA LTDA", "BANCO LUA", "BANCO LUNA"]
NAMES = ["BANCO SOL S.A", "BANCO SOLA S.A.", "BANCO DO NORTE", "CAIXA EVORA", "BANCO LUMA", "outro nome", "BANCO DO SUL", ""]


def day(k):
    return dt.datetime(2021, 1, 1 + k)


def expected_banks(names, banks):
    """The best bank of each name: highest score, then smallest name, then smallest id."""
    found = {}
    for name, seen in names:
        scored = sorted((-similarity_py(name, b), b, i) for i, b in banks if b and similarity_py(name, b) >= 90)
        score, bank, number = scored[0] if scored else (None, None, None)
        before = found.get(name, (seen,))[0]
        found[name] = (min(seen, before), number, bank, -score if scored else None)
    return found


def test_a_second_replay_recovers_nothing(spark, tables, scratch):
    base, key = f"{tables}/sf0.001", ["partition_id", "msg_offset"]
    now, then = topic_enrich(spark, base), topic_enrich_asof(spark, base).select(key)
    recovered = topic_rejects_replay(spark, base, scratch)
    assert sorted(recovered.collect()) == sorted(now.join(then, key, "left_anti").select(recovered.columns).collect())
    assert recovered.count() > 0 and topic_rejects_replay(spark, base, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/enriched").count() == now.count()
