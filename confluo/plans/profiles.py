"""Bank profiles combining the registry, the dimension, complaints and employer ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.functions.keys import PERIOD_LABELS, normalize_tax_id, period_index
from confluo.functions.text import clean_text
from confluo.operators.graph import connected_components
from confluo.operators.ranks import rank_correlation
from confluo.plans.banks import banks_clean, first_per_name
from confluo.plans.complaints import complaint_current, complaints_typed
from confluo.plans.matching import fuzzy_bank_match
from confluo.schemas import EMPLOYER_COLUMNS
from confluo.session import checkpoint_root, read_table, too_large_to_broadcast

#: What employees say of a bank: its ratings, and how many recommend it or expect it to do well.
EMPLOYEE_MEASURES = [c for c in EMPLOYER_COLUMNS if c.startswith("rating_")] + ["recommend_pct", "outlook_pct"]


def bank_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per dimension bank name: segment, latest quarter's complaints, current rating.

    Complaints are summed per (institution, quarter) and reduced to the
    latest quarter with ``max_by`` in the same aggregate pass; ratings are a
    plain average per bank name. Both join the one-row-per-name dimension.
    """
    dim = first_per_name(read_table(spark, base_dir, "bank_dimension"))
    cur = complaint_current(spark, base_dir)
    per_period = cur.select("institution_clean", "total_complaints", "upheld",
                            period_index(F.col("year"), F.col("quarter_no")).alias("p")) \
        .where(F.col("p").isNotNull()) \
        .groupBy("institution_clean", "p").agg(F.sum("total_complaints").alias("t"), F.sum("upheld").alias("u"))
    latest = per_period.groupBy(F.col("institution_clean").alias("_inst")).agg(
        F.max_by(F.struct("p", "t", "u"), F.col("p")).alias("_l"))
    labels = F.array(*[F.lit(x) for x in PERIOD_LABELS])
    latest = latest.select("_inst", F.element_at(labels, F.col("_l.p") + 1).alias("latest_period"),
                           F.col("_l.t").alias("latest_total_complaints"), F.col("_l.u").alias("latest_upheld"))
    ratings = read_table(spark, base_dir, "employers_curr").where(F.col("name").isNotNull()).groupBy(
        F.col("name").alias("_name")).agg(F.avg("rating_overall").alias("rating_overall"),
                                          F.count(F.lit(1)).alias("employer_rows"))
    out = dim.join(latest, dim.bank_name == latest._inst, "left").join(ratings, dim.bank_name == ratings._name, "left")
    return out.select("bank_id", "bank_name", "segment", "latest_period", "latest_total_complaints",
                      "latest_upheld", "rating_overall",
                      F.coalesce(F.col("employer_rows"), F.lit(0)).alias("employer_rows"))


def consolidate_banks(mentions: DataFrame) -> DataFrame:
    """One row per bank from its ``mentions`` (source, tax_id, name, bank_id).

    Mentions that share a tax id or a name belong to the same bank, directly
    or through others. They are counted by tax id and name first, so a bank
    with very many rows is one small group in every later step. ``source`` is
    registry, dimension, employer or complaint; each gets a count of its rows.
    """
    cleaned = mentions.select("source", clean_text(normalize_tax_id(clean_text("tax_id"))).alias("tax_id"),
                              clean_text("name").alias("name"), "bank_id").where("tax_id is not null or name is not null")
    sources = ["registry", "dimension", "employer", "complaint"]
    checkpoint_root(mentions.sparkSession)
    known = cleaned.groupBy("tax_id", "name").agg(
        F.collect_set("bank_id").alias("bank_ids"),
        *[F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in sources]) \
        .withColumn("_tax", F.concat(F.lit("tax:"), "tax_id")).withColumn("_name", F.concat(F.lit("name:"), "name")) \
        .withColumn("_node", F.coalesce("_tax", "_name")).checkpoint()
    links = known.where("_tax is not null and _name is not null").select(F.col("_tax").alias("src"), F.col("_name").alias("dst"))
    banks = connected_components(known.select("_node").distinct(), links, "_node")
    merged = known.join(banks, "_node").groupBy("cluster").agg(
        F.array_sort(F.collect_set("tax_id")).alias("tax_ids"), F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("bank_ids")))).alias("bank_ids"),
        *[F.sum(f"{s}_rows").alias(f"{s}_rows") for s in sources])
    key = F.coalesce(F.concat(F.lit("tax:"), F.get("tax_ids", F.lit(0))), F.concat(F.lit("name:"), F.get("names", F.lit(0))))
    return merged.select(key.alias("bank_key"), *merged.columns[1:])


def bank_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One master record per bank of registry, dimension, employer ratings and complaints.

    It lists every tax id, name and ``bank_id`` that the bank goes by, and how
    many rows each source has of it.
    """
    employers = read_table(spark, base_dir, "employers_prev").select("name") \
        .union(read_table(spark, base_dir, "employers_curr").select("name"))
    parts = {
        "registry": banks_clean(spark, base_dir).select("tax_id", "name"),
        "dimension": read_table(spark, base_dir, "bank_dimension").select("tax_id", F.col("bank_name").alias("name"), "bank_id"),
        "employer": employers,
        "complaint": complaints_typed(spark, base_dir).select(F.col("institution_tax_id").alias("tax_id"),
                                                              F.col("institution_clean").alias("name")),
    }
    mentions = None
    for source, rows in parts.items():
        rows = rows.withColumn("source", F.lit(source))
        mentions = rows if mentions is None else mentions.unionByName(rows, allowMissingColumns=True)
    return consolidate_banks(mentions)


def _complaint_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upheld complaints per million clients of each dimension bank name, over all quarters."""
    current = complaint_current(spark, base_dir).where("upheld is not null and total_clients is not null")
    per_name = current.groupBy("institution_clean").agg(F.sum("upheld").alias("upheld"), F.sum("total_clients").alias("clients"))
    sums = too_large_to_broadcast(per_name).join(fuzzy_bank_match(spark, base_dir), "institution_clean").groupBy("bank_name").agg(
        F.sum("upheld").alias("upheld"), F.sum("clients").alias("clients"))
    return sums.where("clients <> 0").select("bank_name", F.round(F.lit(1e6) * F.col("upheld") / F.col("clients"), 6).alias("rate"))


def rating_complaint_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How employee ratings of banks go with their upheld complaints, over all banks and in each segment.

    Spearman's rank correlation of a bank's complaint rate with each mean
    rating; below zero, banks that are rated worse draw more complaints.
    """
    def filled(measure: str):
        value = F.col(measure).cast("double")
        return F.when(~F.isnan(value), value)
    checkpoint_root(spark)
    banks = first_per_name(read_table(spark, base_dir, "bank_dimension")).select("bank_name", "segment")
    ratings = read_table(spark, base_dir, "employers_curr").groupBy(F.col("name").alias("bank_name")).agg(
        *[F.round(F.avg(filled(m)), 6).alias(m) for m in EMPLOYEE_MEASURES])
    rated = too_large_to_broadcast(banks).join(_complaint_rates(spark, base_dir), "bank_name") \
        .join(too_large_to_broadcast(ratings), "bank_name")
    everywhere = F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("segment"))
    scopes = F.array(everywhere, F.struct(F.lit("segment").alias("scope"), "segment"))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("rating")) for m in EMPLOYEE_MEASURES])
    values = rated.select("rate", F.explode(measures).alias("m"), scopes.alias("scopes")) \
        .select("rate", "m.*", F.explode("scopes").alias("s")).select("s.*", "measure", "rate", "rating").checkpoint()
    found = rank_correlation(values, ["scope", "segment", "measure"], "rate", "rating")
    reported = spark.range(1).select(everywhere.alias("s")) \
        .union(banks.select(F.struct(F.lit("segment").alias("scope"), "segment")).distinct()) \
        .select("s.*", F.explode(F.array(*map(F.lit, EMPLOYEE_MEASURES))).alias("measure"))
    same = [reported[c].eqNullSafe(found[c]) for c in ("scope", "segment", "measure")]
    return reported.join(found, same, "left").select(reported["scope"], reported["segment"], reported["measure"],
                                                     F.coalesce("pairs", F.lit(0)).alias("banks"), "correlation")
