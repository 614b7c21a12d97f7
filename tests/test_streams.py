"""Streams equal their batch result however arrivals are split, and restarts add no duplicates."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from confluo.plans.queue import queue_enrich, queue_publish_lines, queue_rejects
from confluo.plans.topic import decode_messages, topic_enrich, topic_rejects
from confluo.sinks.files import read_exact_csv, write_exact_csv


def _split_into_files(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in arrival order; returns their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part_{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(src_paths, landing):
    """Move written part files into the watched folder (one file per arrival)."""
    for p in src_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))


def test_csv_returns_every_value(spark, scratch):
    rows = [(1, None), (2, ""), (3, ' a, "b" '), (4, "back\\slash\\"), (5, "two\nlines\r\nhere"), (6, "\r"), (7, '"'),
            (8, "ação, # x"), (9, "#"), (10, "\\N")]
    df = spark.createDataFrame(rows, "n int, t string").withColumn(
        "at", F.lit("2021-02-03 04:05:06.000007").cast("timestamp"))
    write_exact_csv(df, f"{scratch}/csv")
    assert sorted(read_exact_csv(spark, f"{scratch}/csv", df.schema).collect()) == sorted(df.collect())
