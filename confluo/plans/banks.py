"""Bank registry and bank dimension jobs.

``bank_registry`` holds the rows of the ';' and tab registry files as read
(all text); ``bank_dimension`` is the database lookup table of banks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.functions.keys import normalize_tax_id
from confluo.functions.text import PRUDENTIAL_MARKER, remove_literal, strip_marker
from confluo.operators.records import define_function, derive_column, first_per_key
from confluo.session import read_table, work_dir


# Users' own cleaning rules in SQL: signature, type and body.
LEGAL_FORM = ("bank_legal_form(name STRING)", "STRING",
              "CASE WHEN name RLIKE ' S[./]A[.]?$' THEN 'S.A.' WHEN name RLIKE ' LTDA[.]?$' THEN 'LTDA.' END")
SHORT_NAME = ("bank_short_name(name STRING)", "STRING", "regexp_replace(name, ' (S[./]A|LTDA)[.]?$', '')")


def clean_banks(registry: DataFrame) -> DataFrame:
    """Registry rows with the prudential marker removed and the name trimmed."""
    return registry.select("segment", "tax_id", strip_marker(F.col("name"), PRUDENTIAL_MARKER).alias("name"))


def trust_banks(registry: DataFrame) -> DataFrame:
    """The rows of the ';' and tab registry files; marker removed without trimming."""
    both = registry.where(F.col("source_file").endswith(".csv") | F.col("source_file").endswith(".tsv"))
    return both.select("segment", "tax_id", remove_literal(F.col("name"), PRUDENTIAL_MARKER).alias("name"))


def first_per_name(dimension: DataFrame) -> DataFrame:
    """One dimension row per exact name: the smallest bank_id."""
    named = dimension.where(F.col("bank_name").isNotNull())
    return first_per_key(named, ["bank_name"], ["bank_id"]).select(
        "bank_id", "bank_name", "segment", "tax_id", "created_at")


def banks_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows for the wide report: prudential marker dropped from names."""
    return clean_banks(read_table(spark, base_dir, "bank_registry"))


def bank_legal_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned registry banks with their legal form, and the name without it, by functions defined in SQL."""
    for function in (LEGAL_FORM, SHORT_NAME):
        define_function(spark, *function)
    named = derive_column(banks_clean(spark, base_dir), "short_name", "bank_short_name(name)")
    return derive_column(named, "legal_form", "bank_legal_form(name)")


def dimension_first_per_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bank dimension reduced to one row per name, so name lookups never multiply rows."""
    return first_per_name(read_table(spark, base_dir, "bank_dimension"))


def dimension_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names on several dimension rows, with their ids and segments."""
    dim = read_table(spark, base_dir, "bank_dimension").where(F.col("bank_name").isNotNull())
    per = dim.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("bank_id")).alias("bank_ids"),
        F.array_sort(F.collect_set("segment")).alias("segments"))
    return per.where(F.col("rows") > 1)


def tax_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry tax ids listed under more than one cleaned bank name."""
    banks = banks_clean(spark, base_dir).where(F.col("tax_id").isNotNull() & F.col("name").isNotNull())
    pairs = banks.select(normalize_tax_id("tax_id").alias("tax_id"), "name").distinct()
    per = pairs.groupBy("tax_id").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("name")).alias("names"))
    return per.where(F.col("n") > 1).select("tax_id", "n", "names")


def registry_file_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Banks listed in both the ';' file and the tab file of the same batch."""
    reg = read_table(spark, base_dir, "bank_registry").where(
        F.col("tax_id").isNotNull() & F.col("name").isNotNull())
    batch = F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1)
    per = reg.groupBy(batch.alias("batch"), "tax_id", "name").agg(
        F.count_if(F.col("source_file").endswith(".csv")).alias("csv_rows"),
        F.count_if(F.col("source_file").endswith(".tsv")).alias("tsv_rows"))
    return per.where((F.col("csv_rows") > 0) & (F.col("tsv_rows") > 0))


def registry_dimension_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax ids of registry and dimension: where each occurs and whether the names agree."""
    reg = banks_clean(spark, base_dir).select(normalize_tax_id("tax_id").alias("tax_id"), "name") \
        .where(F.col("tax_id").isNotNull())
    dim = read_table(spark, base_dir, "bank_dimension").select(
        normalize_tax_id("tax_id").alias("tax_id"), F.col("bank_name").alias("name")).where(F.col("tax_id").isNotNull())
    reg_ids = reg.select("tax_id").distinct().withColumn("in_registry", F.lit(True))
    dim_ids = dim.select("tax_id").distinct().withColumn("in_dimension", F.lit(True))
    agree = reg.where(F.col("name").isNotNull()).distinct().join(
        dim.where(F.col("name").isNotNull()).distinct(), ["tax_id", "name"]).select("tax_id").distinct() \
        .withColumn("_agree", F.lit(True))
    both = reg_ids.join(dim_ids, "tax_id", "full_outer").join(agree, "tax_id", "left")
    in_reg = F.coalesce(F.col("in_registry"), F.lit(False))
    in_dim = F.coalesce(F.col("in_dimension"), F.lit(False))
    return both.select("tax_id", in_reg.alias("in_registry"), in_dim.alias("in_dimension"),
                       F.when(in_reg & in_dim, F.coalesce(F.col("_agree"), F.lit(False))).alias("same_name"))


def trusted_banks(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Raw-to-trusted bank step: write the trusted banks Parquet dataset and return it read back."""
    from confluo.plans.layered import store_trusted
    return store_trusted(spark, trust_banks(read_table(spark, base_dir, "bank_registry")), "banks", out_path)


def add_missing_banks(spark: SparkSession, dimension_path: str, registry: DataFrame) -> DataFrame:
    """Append the registry banks whose tax id the stored dimension lacks; returns the dimension read back.

    A new row takes the smallest name of its tax id, then the smallest segment.
    Its ``bank_id`` follows the greatest one in use. A second load adds nothing.
    """
    stored = spark.read.parquet(dimension_path)
    known = stored.select(normalize_tax_id("tax_id").alias("tax_id"))
    banks = clean_banks(registry).select(normalize_tax_id("tax_id").alias("tax_id"), "name", "segment") \
        .where((F.col("name") != "") & (F.col("tax_id") != ""))
    missing = first_per_key(banks.join(known, "tax_id", "left_anti"), ["tax_id"],
                            ["name", F.col("segment").isNull(), "segment"])
    last_id = stored.agg(F.coalesce(F.max("bank_id"), F.lit(0))).first()[0]
    missing.select((F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("bank_id"),
                   F.col("name").alias("bank_name"), "segment", "tax_id", F.current_timestamp().alias("created_at"),
                   F.lit(True).alias("inserted")).write.mode("append").parquet(dimension_path)
    return spark.read.schema(stored.schema).parquet(dimension_path)


def bank_dimension_refresh(spark: SparkSession, base_dir: str, dimension_path: str | None = None) -> DataFrame:
    """The bank dimension after loading the registry banks it lacks, new rows marked ``inserted``."""
    path = dimension_path or work_dir(spark, "bank_dimension")
    read_table(spark, base_dir, "bank_dimension").select(
        "bank_id", "bank_name", "segment", "tax_id", "created_at", F.lit(False).alias("inserted")) \
        .write.mode("overwrite").parquet(path)
    return add_missing_banks(spark, path, read_table(spark, base_dir, "bank_registry"))
