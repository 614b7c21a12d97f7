"""The layered lake: raw tables to trusted Parquet, then the delivery table.

Trusted datasets are written and read back from storage, so the delivery
plan starts from files (lineage cut) exactly as a separate job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.operators.records import drop_null_keys
from confluo.plans.banks import trust_banks
from confluo.schemas import COMPLAINT_FIELDS, EMPLOYER_COLUMNS
from confluo.session import read_table, work_dir
from confluo.sinks.files import write_parquet

TRUSTED_COMPLAINT_COLUMNS = ["tax_id" if c == "institution_tax_id" else c for c in COMPLAINT_FIELDS]
# Delivery puts the join key first, then the other complaint fields in file order.
DELIVERY_COMPLAINT_COLUMNS = ["tax_id"] + [c for c in TRUSTED_COMPLAINT_COLUMNS if c != "tax_id"]


def store_trusted(spark: SparkSession, df: DataFrame, dataset: str, out_path: str | None = None) -> DataFrame:
    """Overwrite a trusted dataset with ``df`` and return it read back from storage."""
    path = out_path or f"{work_dir(spark, 'trusted')}/{dataset}"
    write_parquet(df, path)
    return spark.read.parquet(path)


def trust_employers(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Both employer snapshots, every row kept, columns unchanged."""
    return prev.select(*EMPLOYER_COLUMNS).unionByName(curr.select(*EMPLOYER_COLUMNS))


def trust_complaints(raw: DataFrame) -> DataFrame:
    """Complaint fields as text, the tax id renamed; rows without a tax id dropped."""
    return drop_null_keys(raw, ["institution_tax_id"]).select(
        *[F.col(c).alias("tax_id" if c == "institution_tax_id" else c) for c in COMPLAINT_FIELDS])


def deliver(banks: DataFrame, employers: DataFrame, complaints: DataFrame) -> DataFrame:
    """Complaints of banks that have employer ratings, deduplicated.

    Banks join employers on name, complaints join that on the tax id as
    exact text. Every input column is in the output, so duplicates are removed
    from the inputs and the wide result needs no shuffle of its own. The spaces
    of ``ccs_clients`` are trimmed last, so rows differing only in padding stay.
    """
    be = banks.select("name", "segment", "tax_id").distinct().join(
        employers.select(*EMPLOYER_COLUMNS).distinct(), "name")
    joined = complaints.select(*DELIVERY_COMPLAINT_COLUMNS).distinct().join(be, "tax_id")
    employer_rest = [c for c in EMPLOYER_COLUMNS if c != "name"]
    cols = [*DELIVERY_COMPLAINT_COLUMNS, "name", "segment", *employer_rest]
    return joined.select(*cols).withColumn("ccs_clients", F.trim(F.col("ccs_clients")))


def trusted_employers(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw-to-trusted employer step: both snapshots stored unchanged."""
    prev = read_table(spark, base_dir, "employers_prev")
    curr = read_table(spark, base_dir, "employers_curr")
    return store_trusted(spark, trust_employers(prev, curr), "employers", out_path)


def trusted_complaints(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw-to-trusted complaint step: text fields, tax id renamed, rows without it dropped."""
    return store_trusted(spark, trust_complaints(read_table(spark, base_dir, "complaint_reports")),
                         "complaints", out_path)


def layered_delivery(spark: SparkSession, base_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Raw to trusted to delivery: write the three trusted datasets, read them back,
    join, deduplicate and overwrite the delivery dataset; returns the delivery read back."""
    lake = lake_dir or work_dir(spark, "lake")
    banks = store_trusted(spark, trust_banks(read_table(spark, base_dir, "bank_registry")),
                          "banks", f"{lake}/trusted/banks")
    employers = store_trusted(spark, trust_employers(read_table(spark, base_dir, "employers_prev"),
                                                     read_table(spark, base_dir, "employers_curr")),
                              "employers", f"{lake}/trusted/employers")
    complaints = store_trusted(spark, trust_complaints(read_table(spark, base_dir, "complaint_reports")),
                               "complaints", f"{lake}/trusted/complaints")
    delivery = f"{lake}/delivery/complaints_banks_employers"
    write_parquet(deliver(banks, employers, complaints), delivery)
    return spark.read.parquet(delivery)
