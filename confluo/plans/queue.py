"""Queue jobs: complaint file lines sent one message per line, drained and enriched.

``queue_messages`` holds what the queue delivered: message id, uploaded file
(object key), line number, send time and the ';' line as text. Messages can
be delivered more than once; copies share the message id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.functions.text import field, repair_cp1252, split_fields, trim_space
from confluo.operators.matching import best_match
from confluo.plans.banks import first_per_name
from confluo.schemas import COMPLAINT_FIELDS
from confluo.session import read_table, too_large_to_broadcast

NAME_FIELD = 5  # the institution name, counting fields from 0
MESSAGE_COLUMNS = ["message_id", "object_key", "line_no", "sent_at", "body"]


def is_header(body: str | Column) -> Column:
    """A line is a header when its text before the first ';', trimmed, is 'Ano'."""
    b = F.col(body) if isinstance(body, str) else body
    return trim_space(F.substring_index(b, ";", 1)) == "Ano"


def data_lines(messages: DataFrame) -> DataFrame:
    """Each data message once: redelivered copies collapse, header lines by content go."""
    return messages.dropDuplicates(["message_id"]).where(~is_header("body")).select(*MESSAGE_COLUMNS)


def institution_field(lines: DataFrame) -> DataFrame:
    """Field 5 of the ';' line, unchanged; only lines with 6+ fields and a non-empty name."""
    fields = split_fields("body", ";")
    with_fields = lines.select("*", fields.alias("_fields"))
    return with_fields.where((F.size("_fields") > NAME_FIELD) & (F.get("_fields", NAME_FIELD) != "")) \
        .select("*", F.get("_fields", NAME_FIELD).alias("institution"),
                F.size("_fields").cast("int").alias("field_count")).drop("_fields")


def dimension_by_name(dimension: DataFrame) -> DataFrame:
    """Dimension rows with a non-empty name, one per name (smallest bank_id)."""
    return first_per_name(dimension.where(F.col("bank_name").isNotNull() & (F.length("bank_name") > 0)))


def judge_lines(lines: DataFrame, dimension: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Every data line with the bank its name matches (score >= 90) or the reason it has none.

    Distinct names are matched once, unless a name table (``operators.name_table``)
    has ``resolved`` them already; the banks are joined back to the lines on the
    exact name. ``reason`` is null for matched lines.
    """
    fields = split_fields("body", ";")
    named = lines.select("*", fields.alias("_fields"), F.get(fields, NAME_FIELD).alias("_name"))
    dim = dimension_by_name(dimension)
    matches = match_table(named.select("_name"), "_name", dim) if resolved is None else known_matches(resolved, dim)
    reason = (F.when(F.size("_fields") <= NAME_FIELD, F.lit("short_line"))
              .when(F.col("_name") == "", F.lit("empty_name"))
              .when(F.col("_d_bank_name").isNull(), F.lit("no_match")))
    return named.join(matches, "_name", "left").select(
        *lines.columns, reason.alias("reason"), *[F.get("_fields", i).alias(c) for i, c in enumerate(COMPLAINT_FIELDS)],
        F.col("_d_segment").alias("segment"), F.col("_d_tax_id").alias("tax_id"),
        F.col("_d_bank_name").alias("bank_name"))


def matched_lines(judged: DataFrame) -> DataFrame:
    """The lines with a bank: message id, the 14 fields and the three bank columns."""
    return judged.where(F.col("reason").isNull()).select("message_id", *COMPLAINT_FIELDS, "segment", "tax_id", "bank_name")


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The lines without a bank, with the reason."""
    return judged.where(F.col("reason").isNotNull()).select(
        "message_id", "object_key", "line_no", "sent_at", "reason", "body")


def match_table(names: DataFrame, name_col: str, dim: DataFrame) -> DataFrame:
    """Distinct names with the dimension row of their best match (score >= 90).

    ``dim`` has one row per name; its columns come back prefixed ``_d_``.
    """
    matches = best_match(names.select(F.col(name_col).alias("a")), dim.select(F.col("bank_name").alias("b")))
    return _with_rows(matches.select(F.col("a").alias(name_col), "b"), dim)


def known_matches(resolved: DataFrame, dim: DataFrame) -> DataFrame:
    """As ``match_table``, with the matches that a name table holds; the names are in ``_name``."""
    return _with_rows(resolved.select(F.col("name").alias("_name"), F.col("bank_name").alias("b")), dim)


def _with_rows(matches: DataFrame, dim: DataFrame) -> DataFrame:
    prefixed = dim.select(*[F.col(c).alias(f"_d_{c}") for c in dim.columns])
    return matches.join(too_large_to_broadcast(prefixed), F.col("b") == F.col("_d_bank_name")).drop("b")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_lines(read_table(spark, base_dir, "queue_messages"))


def judged_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line of the queue with its bank or the reason it has none."""
    messages, dimension = read_table(spark, base_dir, "queue_messages"), read_table(spark, base_dir, "bank_dimension")
    # Copies of a message add no names, so matching need not wait until they are gone.
    names = messages.where(~is_header("body")).select(field("body", NAME_FIELD).alias("name"))
    return judge_lines(data_lines(messages), dimension, best_match(names, dimension, "name", "bank_name"))


def queue_data_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drained queue: data messages once each, headers and redeliveries removed."""
    return _lines(spark, base_dir)


def queue_institution_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """The institution name of each usable queue data message, with its field count."""
    return institution_field(_lines(spark, base_dir)).select("message_id", "institution", "field_count")


def queue_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue data lines fuzzy-matched to the bank dimension, with segment, tax id and name."""
    return matched_lines(judged_lines(spark, base_dir))


def queue_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue data messages the enrichment drops, with the reason."""
    return rejected_lines(judged_lines(spark, base_dir)).select("message_id", "reason", "body")


def queue_lines_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queue text with ISO-8859-1 mis-decodings of Windows-1252 repaired."""
    msgs = read_table(spark, base_dir, "queue_messages").dropDuplicates(["message_id"])
    return msgs.select("message_id", repair_cp1252("body").alias("body"))


def queue_redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: messages, deliveries, redelivered messages, headers, first and last send."""
    msgs = read_table(spark, base_dir, "queue_messages")
    per_msg = msgs.groupBy("object_key", "message_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(is_header("body").cast("int")).alias("_hdr"),
        F.min("sent_at").alias("_first"), F.max("sent_at").alias("_last"))
    return per_msg.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_n").alias("deliveries"),
        F.count_if(F.col("_n") > 1).alias("redelivered"),
        F.sum("_hdr").cast("bigint").alias("header_messages"),
        F.min("_first").alias("first_sent"),
        F.max("_last").alias("last_sent"))


def queue_match_rate_by_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file, how many data messages the enrichment kept."""
    per = judged_lines(spark, base_dir).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("data_messages"),
        F.count_if(F.col("reason").isNull()).alias("matched"))
    return per.select("object_key", "data_messages", "matched",
                      (F.col("matched") / F.col("data_messages")).alias("match_rate"))


def queue_publish_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed complaint file as one message per line, header included, read as ISO-8859-1."""
    from confluo.sources.landing import file_lines
    files = read_table(spark, base_dir, "landing_files").where(F.col("path").contains("/complaints/"))
    return file_lines(files, charset="ISO-8859-1", first_line_no=0).select("path", "line_no", "body")
