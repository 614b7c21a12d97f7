"""Complaint report jobs: typing, corrections, and the quarterly analytics.

Every job here reads the ``complaint_reports`` table (raw text rows of the
quarterly complaint files, with the file and load time) and derives its
result with Spark joins and aggregates. ``type_complaints`` and
``current_complaints`` are the shared steps the other jobs start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.functions.keys import (PERIOD_LABELS, PERIODS, normalize_tax_id, period_index,
                                    period_label_col)
from confluo.functions.numbers import (first_digit, parse_double, parse_double_comma, parse_long,
                                       parse_whole_number)
from confluo.functions.text import CONGLOMERATE_MARKER, clean_text, encode_line, strip_marker
from confluo.operators.records import (collect_issues, drop_null_keys, issue, latest_per_key, merge_partitions,
                                       read_merged, split_quarantine)
from confluo.schemas import (COMPLAINT_FIELDS, COMPLAINT_HEADER, SCR_DECIMAL_COMMA_PERIODS)
from confluo.session import read_table, work_dir
from confluo.sinks.files import write_bucketed, write_partitioned
from confluo.sinks.messages import to_folder

TYPED_ORDER = [
    "source_file", "loaded_at", "year", "quarter_no", "category", "kind", "institution_tax_id",
    "institution", "institution_clean", "complaint_index", "upheld", "regulated_other",
    "unregulated", "total_complaints", "total_clients", "ccs_clients", "scr_clients",
]
QUARTER = ["year", "quarter_no"]
CURRENT_KEY = ["year", "quarter_no", "kind", "institution_clean", "institution_tax_id"]
# Tie-break among the latest rows of a key: greatest counts first, nulls lowest.
CURRENT_ORDER = [
    "loaded_at", "upheld", "regulated_other", "unregulated", "total_complaints", "total_clients",
    "ccs_clients", "scr_clients", "complaint_index", "category", "source_file", "institution",
]


def type_complaint_fields(df: DataFrame) -> DataFrame:
    """Type the 14 raw complaint fields of ``df`` in place; other columns pass through.

    Adds ``quarter_no``, ``institution_clean`` and an ``_issues`` array of
    (column, text) for values that were present but did not parse. The work
    is done in three projections (trimmed text, parsed values, issues), so
    each trimmed or parsed value is a column computed once per row.
    """
    passthrough = [c for c in df.columns if c not in COMPLAINT_FIELDS]
    texts = df.select(*passthrough, *[clean_text(F.col(c)).alias(f"_t_{c}") for c in COMPLAINT_FIELDS])
    t = {c: F.col(f"_t_{c}") for c in COMPLAINT_FIELDS}
    year = parse_long(t["year"])
    quarter_no = first_digit(t["quarter"])
    comma_period = None
    for y, q in SCR_DECIMAL_COMMA_PERIODS:
        cond = (year == y) & (quarter_no == q)
        comma_period = cond if comma_period is None else (comma_period | cond)
    scr = F.when(F.coalesce(comma_period, F.lit(False)),
                 parse_double_comma(t["scr_clients"], grouping=True)).otherwise(parse_double(t["scr_clients"]))
    typed = {
        "year": year,
        "quarter_no": quarter_no,
        "category": t["category"],
        "kind": t["kind"],
        "institution_tax_id": t["institution_tax_id"],
        "institution": t["institution"],
        "institution_clean": clean_text(strip_marker(t["institution"], CONGLOMERATE_MARKER)),
        "complaint_index": parse_double_comma(t["complaint_index"], grouping=False),
        "upheld": parse_long(t["upheld"]),
        "regulated_other": parse_long(t["regulated_other"]),
        "unregulated": parse_long(t["unregulated"]),
        "total_complaints": parse_long(t["total_complaints"]),
        "total_clients": parse_whole_number(t["total_clients"]),
        "ccs_clients": parse_double(t["ccs_clients"]),
        "scr_clients": scr,
    }
    parsed = texts.select(*passthrough, *[v.alias(k) for k, v in typed.items()],
                          *[F.col(f"_t_{c}") for c in COMPLAINT_FIELDS])
    checked = [("year", "year"), ("quarter", "quarter_no"), ("complaint_index", "complaint_index"),
               *[(c, c) for c in ["upheld", "regulated_other", "unregulated", "total_complaints",
                                  "total_clients", "ccs_clients", "scr_clients"]]]
    checks = [issue(raw, F.col(f"_t_{raw}"), F.col(out)) for raw, out in checked]
    return parsed.select(*passthrough, *typed.keys(), collect_issues(checks).alias("_issues"))


def type_complaints(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed complaint rows and the quarantine of values that did not parse.

    Every raw row yields one typed row (an unparseable value becomes null);
    the quarantine holds source_file, loaded_at, the raw institution, the
    column and its text.
    """
    typed = type_complaint_fields(raw).select(*TYPED_ORDER, "_issues")
    rows, issues = split_quarantine(typed)
    quarantine = issues.select("source_file", "loaded_at", "institution", "column_name", "raw_value")
    return rows, quarantine


def typed_complaints(raw: DataFrame) -> DataFrame:
    return type_complaints(raw)[0]


def current_complaints(typed: DataFrame) -> DataFrame:
    """Latest version of each (year, quarter, kind, institution, tax id) record.

    Rows loaded last win; among those the greatest counts win, nulls lowest.
    The result does not depend on input order, so re-running or merging
    corrections in any split order gives the same table.
    """
    return latest_per_key(typed.where(F.col("institution_clean").isNotNull()), CURRENT_KEY, CURRENT_ORDER) \
        .select(*TYPED_ORDER)


# ---------------------------------------------------------------- registered jobs

def complaints_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complaint report row with typed values and a cleaned institution name."""
    return typed_complaints(read_table(spark, base_dir, "complaint_reports"))


def complaints_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The values of complaint report rows that did not parse, with row, column and text."""
    return type_complaints(read_table(spark, base_dir, "complaint_reports"))[1]


def complaint_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections applied: one current record per institution, quarter, kind and tax id."""
    return current_complaints(complaints_typed(spark, base_dir))


def merge_complaints(spark: SparkSession, table_path: str, typed: DataFrame) -> DataFrame:
    """Merge typed rows into the stored table of current records and return that table.

    Only the quarters with new rows are written. Rows may come in any split
    and order, and again: the table stays the same.
    """
    merge_partitions(spark, table_path, typed.where(F.col("institution_clean").isNotNull()), CURRENT_KEY,
                     CURRENT_ORDER, QUARTER)
    return read_merged(spark, table_path, typed.schema, QUARTER).select(*TYPED_ORDER)


def store_current_complaints(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge every report row into the stored table of current complaint records."""
    return merge_complaints(spark, table_path or work_dir(spark, "complaint_current"),
                            complaints_typed(spark, base_dir))


def merge_complaints_by_load_year(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The stored table of current records after merging the report rows one load year after another."""
    path = table_path or work_dir(spark, "complaint_current_merge")
    raw = read_table(spark, base_dir, "complaint_reports")
    years = [r.y for r in raw.select(F.year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        loaded = F.col("loaded_at").isNull() if y is None else (
            (F.col("loaded_at") >= F.make_timestamp(F.lit(y), *[F.lit(x) for x in (1, 1, 0, 0, 0)]))
            & (F.col("loaded_at") < F.make_timestamp(F.lit(y + 1), *[F.lit(x) for x in (1, 1, 0, 0, 0)])))
        merge_complaints(spark, path, typed_complaints(raw.where(loaded)))
    return read_merged(spark, path, typed_complaints(raw).schema, QUARTER).select(*TYPED_ORDER)


def complaint_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each complaint record with the time it was valid.

    A load that repeats the figures before it makes no new version.
    """
    typed = complaints_typed(spark, base_dir).where(F.col("institution_clean").isNotNull())
    loads = latest_per_key(typed, [*CURRENT_KEY, "loaded_at"], CURRENT_ORDER[1:])
    in_time = Window.partitionBy(*CURRENT_KEY).orderBy("loaded_at")
    figures = F.struct(*[c for c in TYPED_ORDER if c not in ("source_file", "loaded_at")])
    versions = loads.withColumn("_same", figures.eqNullSafe(F.lag(figures).over(in_time))).where(~F.col("_same"))
    return versions.select(*[c for c in TYPED_ORDER if c != "loaded_at"],
                           F.row_number().over(in_time).cast("int").alias("version"),
                           F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_time).alias("valid_to"))


def ingest_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows received per complaint source file, with first and last load time."""
    raw = read_table(spark, base_dir, "complaint_reports")
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def distinct_complaint_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct complaint records (file and load ignored) with how many copies arrived."""
    raw = read_table(spark, base_dir, "complaint_reports")
    return raw.groupBy(*COMPLAINT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def complaints_with_tax_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaint rows that carry an institution tax id (only null ids dropped)."""
    return drop_null_keys(read_table(spark, base_dir, "complaint_reports"), ["institution_tax_id"])


def encode_complaint_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint row rendered back to a ';' line, nulls as empty fields."""
    raw = read_table(spark, base_dir, "complaint_reports")
    return raw.select("source_file", encode_line(COMPLAINT_FIELDS, ";").alias("line"))


def topic_publish_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint row as one flat JSON message keyed by the complaint file header."""
    raw = read_table(spark, base_dir, "complaint_reports")
    payload = F.struct(*[F.col(f).alias(h) for f, h in zip(COMPLAINT_FIELDS, COMPLAINT_HEADER)])
    return raw.select("source_file", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def publish_complaints(spark: SparkSession, base_dir: str, topic_path: str | None = None) -> DataFrame:
    """Send each complaint row as one JSON message to a topic folder; returns the messages sent.

    Publishing to the same folder again replaces the messages.
    """
    path = topic_path or work_dir(spark, "complaint_topic")
    messages = topic_publish_json(spark, base_dir)
    to_folder(messages, path)
    return spark.read.schema(messages.schema).parquet(path)


def complaint_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule failures of typed complaint rows: totals vs parts, index vs upheld per million clients."""
    return consistency_failures(store_checked(spark, complaints_typed(spark, base_dir)).where(~F.col("consistent")))


def complaints_consistent(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed complaint rows that break neither consistency rule, from the stored checked dataset."""
    return store_checked(spark, complaints_typed(spark, base_dir)).where("consistent").select(*TYPED_ORDER)


def store_checked(spark: SparkSession, typed: DataFrame, out_path: str | None = None) -> DataFrame:
    """Store typed rows by whether they pass the consistency rules, and return them read back.

    ``consistent=true`` is the dataset for later jobs, ``consistent=false`` the
    quarantine with each failing row once and its ``_failures``. One write
    makes both, so every row is in exactly one of them.
    """
    path = out_path or work_dir(spark, "complaints_checked")
    checked = consistency_checks(typed).withColumn("consistent", F.size("_failures") == 0)
    checked.write.mode("overwrite").partitionBy("consistent").parquet(path)
    return spark.read.schema(checked.schema).parquet(path)


def consistency_checks(typed: DataFrame) -> DataFrame:
    """Adds a ``_failures`` array of (rule, expected, actual) to each typed row."""
    parts = F.col("upheld") + F.col("regulated_other") + F.col("unregulated")
    total_bad = (F.col("upheld").isNotNull() & F.col("regulated_other").isNotNull()
                 & F.col("unregulated").isNotNull() & F.col("total_complaints").isNotNull()
                 & (F.col("total_complaints") != parts))
    quotient = F.lit(1_000_000.0) * F.col("upheld") / F.col("total_clients")
    index_ok_inputs = (F.col("complaint_index").isNotNull() & F.col("upheld").isNotNull()
                       & F.col("total_clients").isNotNull() & (F.col("total_clients") > 0))
    index_bad = index_ok_inputs & (F.abs(F.col("complaint_index") - quotient) > 0.01)
    failures = F.filter(F.array(
        F.when(total_bad, F.struct(F.lit("total_mismatch").alias("rule"), parts.cast("double").alias("expected"),
                                   F.col("total_complaints").cast("double").alias("actual"))),
        F.when(index_bad, F.struct(F.lit("index_mismatch").alias("rule"), quotient.alias("expected"),
                                   F.col("complaint_index").alias("actual"))),
    ), lambda x: x.isNotNull())
    return typed.withColumn("_failures", failures)


def consistency_failures(checked: DataFrame) -> DataFrame:
    """One row per failed rule of each row that ``consistency_checks`` marked."""
    return checked.select("source_file", "year", "quarter_no", "institution",
                          F.explode("_failures").alias("_f")).select(
        "source_file", "year", "quarter_no", "institution",
        F.col("_f.rule").alias("rule"), F.col("_f.expected").alias("expected"), F.col("_f.actual").alias("actual"))


def _period_totals(current: DataFrame) -> DataFrame:
    """Sum of total complaints per institution and reporting period (the 15 quarters)."""
    idx = period_index(F.col("year"), F.col("quarter_no"))
    return (current.select("institution_clean", "year", "quarter_no", "total_complaints", idx.alias("period_idx"))
            .where(F.col("period_idx").isNotNull())
            .groupBy("institution_clean", "period_idx", "year", "quarter_no")
            .agg(F.sum("total_complaints").alias("total")))


def institution_quarter_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-over-quarter change of each institution's total complaints."""
    totals = _period_totals(complaint_current(spark, base_dir))
    in_time = Window.partitionBy("institution_clean").orderBy("period_idx")
    follows = F.lag("period_idx").over(in_time) == F.col("period_idx") - 1
    return totals.withColumn("previous_total", F.when(follows, F.lag("total").over(in_time))).select(
        "institution_clean", "year", "quarter_no", F.col("total").cast("bigint").alias("total"),
        F.col("previous_total").cast("bigint").alias("previous_total"),
        (F.col("total") - F.col("previous_total")).cast("bigint").alias("change"))


def top_index_per_period(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` institutions by complaint index per quarter and category.

    ``row_number() <= top`` lets Spark cut each group to ``top`` rows before
    the shuffle (window group limit), so a huge category costs little.
    """
    cur = complaint_current(spark, base_dir).where(
        F.col("complaint_index").isNotNull() & F.col("institution_clean").isNotNull())
    w = Window.partitionBy("year", "quarter_no", "category").orderBy(
        F.col("complaint_index").desc(), F.col("institution_clean").asc_nulls_last(),
        F.col("kind").asc_nulls_last(), F.col("institution_tax_id").asc_nulls_last())
    ranked = cur.select("year", "quarter_no", "category", "institution_clean", "kind", "institution_tax_id",
                        "complaint_index", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).select(
        "year", "quarter_no", "category", F.col("rank").cast("int").alias("rank"), "institution_clean", "kind",
        "institution_tax_id", "complaint_index")


def complaint_rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of every institution's complaint index within its quarter and category.

    Ranks are computed over the distinct index values of a group (reduced
    map-side), then joined back, so no task has to sort a whole group.
    """
    cur = complaint_current(spark, base_dir).where(F.col("complaint_index").isNotNull())
    values = cur.select("year", "quarter_no", "category", "complaint_index").distinct()
    w = Window.partitionBy("year", "quarter_no", "category").orderBy(F.col("complaint_index").desc())
    ranks = values.select(F.col("year").alias("_y"), F.col("quarter_no").alias("_q"), F.col("category").alias("_c"),
                          F.col("complaint_index").alias("_i"), F.dense_rank().over(w).cast("int").alias("rank"))
    cond = (cur.year.eqNullSafe(ranks._y) & cur.quarter_no.eqNullSafe(ranks._q)
            & cur.category.eqNullSafe(ranks._c) & (cur.complaint_index == ranks._i))
    return cur.join(ranks, cond).select(
        "year", "quarter_no", "kind", "institution_clean", "institution_tax_id", "category", "complaint_index", "rank")


def _segment_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    from confluo.plans.banks import clean_banks
    banks = clean_banks(read_table(spark, base_dir, "bank_registry"))
    return banks.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("_name")).agg(
        F.min("segment").alias("segment"))


def complaints_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints and clients per bank segment and quarter."""
    cur = complaint_current(spark, base_dir)
    seg = _segment_by_name(spark, base_dir)
    joined = cur.join(seg, cur.institution_clean == seg._name, "left")
    return joined.groupBy("segment", "year", "quarter_no").agg(
        F.countDistinct("institution_clean").alias("institutions"),
        F.sum("upheld").alias("upheld"),
        F.sum("total_complaints").alias("total_complaints"),
        F.sum("total_clients").alias("total_clients"))


def complaint_category_year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly totals per category and kind over the current records."""
    cur = complaint_current(spark, base_dir)
    return cur.groupBy("year", "category", "kind").agg(
        F.countDistinct("quarter_no").cast("int").alias("quarters"),
        F.countDistinct("institution_clean").alias("institutions"),
        F.sum("upheld").alias("upheld"),
        F.sum("unregulated").alias("unregulated"),
        F.sum("total_complaints").alias("total_complaints"))


def complaint_kind_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Institutions reported both as a conglomerate and as a single institution."""
    cur = complaint_current(spark, base_dir)
    per = cur.groupBy("institution_clean").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.count_distinct(F.struct("year", "quarter_no")).alias("periods"))
    return per.where(F.size("kinds") > 1)


def institution_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per institution: quarters reported, first and last, and the quarters skipped between.

    Institutions without a row in any listed quarter have 0, nulls and an empty list.
    """
    cur = complaint_current(spark, base_dir)
    idx = cur.select("institution_clean", period_index(F.col("year"), F.col("quarter_no")).alias("p"))
    per = idx.groupBy("institution_clean").agg(F.collect_set("p").alias("ps"),
                                               F.min("p").alias("first"), F.max("p").alias("last"))
    labels = F.array(*[F.lit(x) for x in PERIOD_LABELS])
    between = F.when(F.col("first").isNotNull(), F.sequence(F.col("first"), F.col("last"))) \
        .otherwise(F.array().cast("array<int>"))
    missing_idx = F.filter(between, lambda i: ~F.array_contains(F.col("ps"), i))
    return per.select(
        "institution_clean",
        F.size("ps").cast("int").alias("periods_present"),
        F.when(F.col("first").isNotNull(), F.element_at(labels, F.col("first") + 1)).alias("first_period"),
        F.when(F.col("last").isNotNull(), F.element_at(labels, F.col("last") + 1)).alias("last_period"),
        F.transform(missing_idx, lambda i: F.element_at(labels, i + 1)).alias("missing"))


def complaints_pivot_all_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current total complaints per institution, one column per quarter."""
    cur = complaint_current(spark, base_dir)
    labelled = cur.select("institution_clean", "total_complaints",
                          period_label_col(F.col("year"), F.col("quarter_no")).alias("period"))
    wide = labelled.groupBy("institution_clean").pivot("period", PERIOD_LABELS).agg(F.sum("total_complaints"))
    return wide.select("institution_clean", *[F.col(p).cast("bigint").alias(f"{p}_total_complaints")
                                              for p in PERIOD_LABELS])


def approx_distinct_institutions(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct institution names per quarter (HyperLogLog++, relative error ``rsd``)."""
    typed = complaints_typed(spark, base_dir).where(F.col("institution_clean").isNotNull())
    return typed.groupBy("year", "quarter_no").agg(
        F.approx_count_distinct("institution_clean", rsd).alias("estimate"),
        F.count(F.lit(1)).alias("rows"))


def approx_index_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of the complaint index per quarter (rank error n/accuracy)."""
    cur = complaint_current(spark, base_dir).where(F.col("complaint_index").isNotNull())
    q = F.percentile_approx("complaint_index", [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("year", "quarter_no").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "quarter_no", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def complaints_unknown_tax_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaint tax ids unknown to the bank registry, per institution, with row counts."""
    typed = complaints_typed(spark, base_dir).where(F.col("institution_tax_id").isNotNull())
    keyed = typed.select(normalize_tax_id("institution_tax_id").alias("tax_id"), "institution_clean")
    registry = read_table(spark, base_dir, "bank_registry").where(F.col("tax_id").isNotNull()) \
        .select(normalize_tax_id("tax_id").alias("tax_id")).distinct()
    unknown = keyed.join(registry, "tax_id", "left_anti")
    return unknown.groupBy("tax_id", "institution_clean").agg(F.count(F.lit(1)).alias("rows"))


WIDE_QUARTERS = [(2021, 1), (2021, 2), (2021, 3), (2021, 4), (2022, 1), (2022, 3), (2022, 4)]
WIDE_MEASURES = ["upheld", "regulated_other", "unregulated", "total_complaints", "total_clients",
                 "ccs_clients", "scr_clients"]


def quarters_wide(typed: DataFrame, quarters: list[tuple[int, int]] = WIDE_QUARTERS) -> DataFrame:
    """Inner-join per-quarter slices on the raw institution text into one wide row.

    All joins share the same key, so Spark shuffles each slice once by name
    at most, and not at all if ``typed`` is stored in buckets of ``institution``.
    """
    from confluo.functions.keys import period_label
    slices = []
    for i, (y, q) in enumerate(quarters):
        p = period_label(y, q)
        part = typed.where((F.col("year") == y) & (F.col("quarter_no") == q) & F.col("institution").isNotNull())
        cols = [F.col("institution").alias("_name")]
        if i == 0:
            cols += [F.col(c) for c in ["category", "kind", "institution_tax_id", "complaint_index"]]
        cols += [F.col(m).alias(f"{p}_{m}") for m in WIDE_MEASURES]
        slices.append(part.select(*cols))
    wide = slices[0]
    for s in slices[1:]:
        wide = wide.join(s, "_name")
    measures = [f"{period_label(y, q)}_{m}" for y, q in quarters for m in WIDE_MEASURES]
    return wide.select(clean_text(strip_marker(F.col("_name"), CONGLOMERATE_MARKER)).alias("institution"),
                       "category", "kind", "institution_tax_id", "complaint_index", *measures)


def complaint_quarters_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven quarterly complaint tables joined on institution into 49 measure columns."""
    listed = (F.col("year") * 10 + F.col("quarter_no")).isin([y * 10 + q for y, q in WIDE_QUARTERS])
    named = complaints_typed(spark, base_dir).where(listed & F.col("institution").isNotNull())
    return quarters_wide(write_bucketed(named, work_dir(spark, "complaint_quarters"), ["institution"], ["year", "quarter_no"]))


def complaints_partitioned_store(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Store typed complaints partitioned by year and quarter; return the typed rows.

    Rewriting replaces only the (year, quarter_no) partitions present in the
    input. Without ``out_path`` the store goes to a new folder under the
    session's checkpoint root.
    """
    return store_by_quarter(spark, complaints_typed(spark, base_dir), out_path)


def store_by_quarter(spark: SparkSession, typed: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write typed rows partitioned by quarter and return the store, whose readers skip other quarters."""
    path = out_path or work_dir(spark, "complaints_by_quarter")
    write_partitioned(typed, path, QUARTER)
    return spark.read.schema(typed.schema).parquet(path).select(*TYPED_ORDER)


__all__ = [n for n in dir() if not n.startswith("_")] + ["PERIODS"]
