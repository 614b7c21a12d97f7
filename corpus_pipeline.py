"""From raw documents to packed training sequences.

Bad documents go, lines that recur across documents go, one document of each
group of near copies stays, documents with benchmark questions go, and the
rest is packed. Every stage gets what the one before left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from confluo.llm.common import stored
from confluo.llm.decontamination import drop_contaminated
from confluo.llm.lines import remove_repeated_lines
from confluo.llm.near_duplicates import keep_one_of_each_group
from confluo.llm.packing import pack_corpus
from confluo.llm.quality import keep_good_documents
from confluo.session import read_table

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass; each stage's result is stored and read again."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return rows
