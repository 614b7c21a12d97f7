"""Employer rating jobs: the snapshot diff and what the wide report builds on it.

``employers_prev`` and ``employers_curr`` are two snapshots of employer
ratings, each row matched to a bank name (``name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.operators.blocks import json_blocks
from confluo.operators.diff import changed_values, keyed_diff, repeated_keys, store_snapshot, stored_changes
from confluo.plans.banks import banks_clean
from confluo.schemas import EMPLOYER_COLUMNS, EMPLOYER_COMPARED, EMPLOYER_KEY
from confluo.session import read_table, work_dir


def _snapshots(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    prev = read_table(spark, base_dir, "employers_prev").select(*EMPLOYER_COLUMNS)
    curr = read_table(spark, base_dir, "employers_curr").select(*EMPLOYER_COLUMNS)
    return prev, curr


def employer_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employer flagged identical, changed, new or deleted between the snapshots."""
    prev, curr = _snapshots(spark, base_dir)
    return keyed_diff(prev, curr, EMPLOYER_KEY, EMPLOYER_COMPARED)


def employer_changes(spark: SparkSession, base_dir: str, snapshots_path: str | None = None) -> DataFrame:
    """Employers that are new, changed or deleted, reading only the parts of the stored snapshots that differ."""
    path = snapshots_path or work_dir(spark, "employer_snapshots")
    prev, curr = _snapshots(spark, base_dir)
    for name, snapshot in (("prev", prev), ("curr", curr)):
        store_snapshot(snapshot, f"{path}/{name}", EMPLOYER_KEY, EMPLOYER_COMPARED)
    return stored_changes(spark, f"{path}/prev", f"{path}/curr", curr.schema, EMPLOYER_KEY, EMPLOYER_COMPARED)


def employer_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot keys occurring more than once, which the diff cannot pair."""
    prev, curr = _snapshots(spark, base_dir)
    return (repeated_keys(prev, EMPLOYER_KEY).select(F.lit("prev").alias("snapshot"), *EMPLOYER_KEY, "rows")
            .unionByName(repeated_keys(curr, EMPLOYER_KEY).select(F.lit("curr").alias("snapshot"), *EMPLOYER_KEY, "rows")))


def employer_change_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """For changed employers, each compared column that changed, with old and new value."""
    prev, curr = _snapshots(spark, base_dir)
    return changed_values(prev, curr, EMPLOYER_KEY, EMPLOYER_COMPARED)


def _segment_of(spark: SparkSession, base_dir: str) -> DataFrame:
    banks = banks_clean(spark, base_dir).where(F.col("name").isNotNull())
    return banks.groupBy(F.col("name").alias("_name")).agg(F.min("segment").alias("segment"))


def employer_rating_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average ratings of the latest snapshot per bank segment."""
    _, curr = _snapshots(spark, base_dir)
    seg = _segment_of(spark, base_dir)
    joined = curr.join(seg, curr.name == seg._name, "left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("employers"),
        *[F.avg(c).alias(f"avg_{c}") for c in ["rating_overall", "rating_pay", "rating_career",
                                               "recommend_pct", "outlook_pct"]])


def employers_unknown_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-snapshot rows whose bank name matches no cleaned registry name."""
    _, curr = _snapshots(spark, base_dir)
    names = banks_clean(spark, base_dir).where(F.col("name").isNotNull()).select(F.col("name").alias("_name")).distinct()
    return curr.join(names, curr.name == names._name, "left_anti").select("employer_name", "name", "match_percent")


def banks_without_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned registry banks with no employer row in the latest snapshot."""
    _, curr = _snapshots(spark, base_dir)
    banks = banks_clean(spark, base_dir).where(F.col("name").isNotNull()).distinct()
    rated = curr.where(F.col("name").isNotNull()).select(F.col("name").alias("_name")).distinct()
    return banks.join(rated, banks.name == rated._name, "left_anti").select("segment", "tax_id", "name")


BANK_EMPLOYER_FIELDS = ["segment", "tax_id", "bank_name", *EMPLOYER_COLUMNS, "flag"]


def bank_employer_records(banks: DataFrame, diff: DataFrame) -> DataFrame:
    """Cleaned banks joined to the diff on name: the 26-field bank-employer record."""
    b = banks.where(F.col("name").isNotNull()).select("segment", "tax_id", F.col("name").alias("bank_name"))
    return b.join(diff, b.bank_name == diff.name).select(*BANK_EMPLOYER_FIELDS)


def bank_employer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned banks joined to the employer snapshot diff on bank name."""
    return bank_employer_records(banks_clean(spark, base_dir), employer_diff(spark, base_dir))


def wide_report_json(spark: SparkSession, base_dir: str, out_path: str | None = None,
                     block_size: int = 1000) -> DataFrame:
    """Bank-employer records as JSON blocks of at most ``block_size`` rows, a line for each block."""
    from confluo.sinks.files import write_json_lines
    blocks = json_blocks(bank_employer_join(spark, base_dir), BANK_EMPLOYER_FIELDS, block_size)
    path = out_path or work_dir(spark, "wide_report_json")
    write_json_lines(blocks, path)
    return spark.read.schema("block_id bigint, rows int, data string").json(path)


def wide_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 77-column wide report: bank-employer records joined to the seven-quarter complaint row."""
    from confluo.plans.complaints import WIDE_MEASURES, WIDE_QUARTERS, complaint_quarters_wide
    from confluo.functions.keys import period_label
    be = bank_employer_join(spark, base_dir)
    wide = complaint_quarters_wide(spark, base_dir)
    joined = be.join(wide, be.bank_name == wide.institution)
    measures = [f"{period_label(y, q)}_{m}" for y, q in WIDE_QUARTERS for m in WIDE_MEASURES]
    employer = [c for c in EMPLOYER_COLUMNS if c not in ("employer_name", "name")]
    return joined.select("segment", "tax_id", *employer, "flag", "category", "kind",
                         "institution_tax_id", "complaint_index", *measures, "institution")
