"""Values, files and names at the edges: oversized numbers, late files, blanks in fields, long chains of names."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from confluo.functions.numbers import parse_whole_number
from confluo.operators.graph import connected_components
from confluo.operators.matching import scored_pairs
from confluo.plans.topic import decode_messages, late_messages
from confluo.sinks.files import write_delimited, write_json_lines


def test_oversized_numbers_are_null(spark):
    texts = ["12", "123.0", "1e30", "12345678901234567890"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number("t").alias("n"))
    assert [r["n"] for r in df.collect()] == [12, 123, None, None]


def test_delimited_output_keeps_blanks_and_quotes(spark, scratch):
    # Made-up field values.
    rows = [("  left", "right  ", 'say "x"'), (" ", None, "a;b"), ("plain", "é", '"')]
    write_delimited(spark.createDataFrame(rows, "a string, b string, c string"), f"{scratch}/csv")
    back = spark.read.schema("a string, b string, c string").option("sep", ";").option("header", True) \
        .option("escape", '"').csv(f"{scratch}/csv")
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_only_one_whole_object_decodes(spark):
    # Made-up and deliberately corrupted messages.
    values = ['{"Ano": 2021, "Trimestre": "1º"}', '{"Ano": 999999, "Trimestre": "4º"}', '{"Ano": 1e30}',
              '{"Tipo": "a } b"}', '{"Ano":2021} x', '{"Ano":2021}}', "{'Ano':2021}", '{"Ano":20', "", None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition_id int, msg_offset long, value string") \
        .withColumn("published_at", F.timestamp_seconds(F.lit(1_700_000_000)))
    decoded = decode_messages(df)
    rows = {r["msg_offset"]: r for r in decoded.collect()}
    assert [rows[i]["status"] for i in range(10)] == ["ok"] * 4 + ["malformed"] * 6
    assert rows[2]["year"] is None and rows[3]["kind"] == "a } b"
    assert [r["msg_offset"] for r in late_messages(decoded).collect()] == [0]


def test_a_chain_of_any_length_is_one_component(spark):
    names = [f"n{(i * 7919) % 1000:03d}" for i in range(150)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "name string")
    got = {r["name"]: r["cluster"] for r in connected_components(nodes, edges).collect()}
    assert got == {**dict.fromkeys(names, min(names)), "alone": "alone"}


def test_pairs_at_low_thresholds_are_found(spark):
    left = spark.createDataFrame([("ABCDEFGHIJ",)], "a string")
    right = spark.createDataFrame([("XBCXEFXHIX",), ("QQQ",)], "b string")
    assert [(r["b"], r["score"]) for r in scored_pairs(left, right, threshold=60).collect()] == [("XBCXEFXHIX", 60.0)]
    with pytest.raises(ValueError):
        scored_pairs(left, right, threshold=40)


def test_no_json_blocks_read_back_as_no_rows(spark, scratch):
    empty = spark.createDataFrame([], "block_id bigint, rows int, data string")
    write_json_lines(empty, f"{scratch}/blocks")
    assert spark.read.schema(empty.schema).json(f"{scratch}/blocks").count() == 0
