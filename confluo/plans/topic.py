"""Topic jobs: complaint records published as flat JSON messages.

``topic_messages`` holds the log: partition, offset, publish time, topic and
the JSON text. Values may be bare ``NaN``, numbers may be floats, some
messages are cut off, and one bank accounts for a large share of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from confluo.functions.numbers import parse_double, parse_double_comma, parse_whole_number
from confluo.functions.text import CONGLOMERATE_MARKER, strip_marker, trim_space
from confluo.operators.matching import scored_pairs
from confluo.plans.queue import dimension_by_name, institution_field, known_matches, match_table, queue_data_lines
from confluo.schemas import COMPLAINT_FIELDS, COMPLAINT_HEADER, DIMENSION_COLUMNS
from confluo.session import read_table, too_large_to_broadcast, work_dir
from confluo.sinks.files import latest_version, write_version

MESSAGE_KEY = ["partition_id", "msg_offset"]
DECODED_COLUMNS = ["partition_id", "msg_offset", "published_at", "status", *COMPLAINT_FIELDS]
_TEXT_FIELDS = ("quarter", "category", "kind", "institution")
_CORRUPT = "_corrupt_record"
# A bare NaN token read into a text field comes back as this text.
_BARE_NAN = '"NaN"'
# One flat object and nothing after it; braces may stand in quoted text only.
_ONE_OBJECT = r'\s*+\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+'
_JSON_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in COMPLAINT_HEADER]
                            + [T.StructField(_CORRUPT, T.StringType())])


def _text(c: Column) -> Column:
    """A JSON text value: null for a bare NaN."""
    return F.when(c != _BARE_NAN, c)


def _number(c: Column) -> Column:
    return trim_space(_text(c))


def decode_messages(messages: DataFrame, *passed_on: str) -> DataFrame:
    """Decode JSON messages into typed complaint columns; non-objects are 'malformed'.

    Every field is read as text first (numbers keep their printed form), then
    parsed: counts as numbers, the index with a decimal comma, SCR clients
    with a decimal comma when it has one, the tax id as an 8-digit root.
    Columns named in ``passed_on`` are kept at the end.
    """
    json = F.from_json("value", _JSON_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true",
                                               "allowSingleQuotes": "false"})
    # As rows of a one-element array: a later filter on the status would otherwise parse the text again for each of its tests.
    parsed = messages.select(*MESSAGE_KEY, "published_at", *passed_on, F.inline(F.array(F.struct(
        json.alias("_j"), F.col("value").rlike(f"^{_ONE_OBJECT}\\z").alias("_whole")))))
    ok = F.col("_whole") & F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull()
    # Each trimmed text is a column of its own, so that it is made once however often a parser looks at it.
    texts = {f: (_text if f in _TEXT_FIELDS else _number)(F.col("_j").getField(h)) for f, h in zip(COMPLAINT_FIELDS, COMPLAINT_HEADER)}
    read = parsed.select(*MESSAGE_KEY, "published_at", *passed_on, F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
                         *[F.when(ok, text).alias(f"_t_{f}") for f, text in texts.items()])
    t = {f: F.col(f"_t_{f}") for f in COMPLAINT_FIELDS}
    tax, scr = parse_double(t["institution_tax_id"]), t["scr_clients"]
    fields = {
        "year": parse_whole_number(t["year"]),
        "institution_tax_id": F.when(tax == tax.try_cast("bigint"), F.format_string("%08d", tax.try_cast("bigint"))),
        "complaint_index": parse_double_comma(t["complaint_index"], grouping=False),
        **{c: parse_whole_number(t[c]) for c in ("upheld", "regulated_other", "unregulated", "total_complaints", "total_clients")},
        "ccs_clients": parse_double(t["ccs_clients"]),
        "scr_clients": F.when(scr.contains(","), parse_double_comma(scr, grouping=True)).otherwise(parse_double(scr)),
    }
    return read.select(*MESSAGE_KEY, "published_at", "status", *[fields.get(f, t[f]).alias(f) for f in COMPLAINT_FIELDS], *passed_on)


def match_name(decoded: DataFrame) -> Column:
    """The name a message is matched by: institution without the marker, trimmed."""
    return strip_marker(F.col("institution"), CONGLOMERATE_MARKER)


def judge_messages(messages: DataFrame, dimension: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Every message decoded, with the dimension row its name matches (score >= 90) or the reason it has none.

    Distinct names are matched once, unless a name table (``operators.name_table``)
    has ``resolved`` them already; messages join the banks on the exact name,
    which AQE broadcasts when small or splits when one name is hot. ``reason``
    is null for matched messages, and the dimension's columns are prefixed ``_d_``.
    """
    decoded = decode_messages(messages, "value")
    named = decoded.withColumn("_name", match_name(decoded))
    reason = (F.when(F.col("status") == "malformed", F.lit("malformed"))
              .when(F.col("_name").isNull() | (F.col("_name") == ""), F.lit("missing_name"))
              .when(F.col("_d_bank_name").isNull(), F.lit("no_match")))
    dim = dimension_by_name(dimension)
    matches = match_table(named.select("_name"), "_name", dim) if resolved is None else known_matches(resolved, dim)
    return named.join(matches, "_name", "left").withColumn("reason", reason)


def with_dimension(judged: DataFrame) -> DataFrame:
    """Message columns followed by the matched dimension row, whose value wins where names clash."""
    kept = [c for c in DECODED_COLUMNS if c not in DIMENSION_COLUMNS]
    return judged.select(*kept, *[F.col(f"_d_{c}").alias(c) for c in DIMENSION_COLUMNS])


def matched_messages(judged: DataFrame) -> DataFrame:
    """The messages with a bank, with every dimension column."""
    return with_dimension(judged.where(F.col("reason").isNull()))


def rejected_messages(judged: DataFrame) -> DataFrame:
    """The messages without a bank, with the reason and the raw value."""
    return judged.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason", "value")


def best_bank_over_time(names: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per distinct name (column ``_name``) its ``_timeline``: the dimension row it matched best, from when on.

    A row is better by score, then by smaller name, then by smaller
    ``bank_id``. Each entry holds from its ``created_at`` until the next one,
    so a timeline has only the rows that beat all earlier ones.
    """
    dim = dimension.where((F.length("bank_name") > 0) & F.col("created_at").isNotNull())
    pairs = scored_pairs(names.select(F.col("_name").alias("a")).where(F.length("a") > 0).distinct(),
                         dim.select(F.col("bank_name").alias("b")).distinct())
    rank = F.struct(-F.col("score"), F.col("b"), F.col("bank_id"))
    so_far = Window.partitionBy("a").orderBy("created_at")
    best = pairs.join(too_large_to_broadcast(dim), F.col("b") == F.col("bank_name")).withColumn("_best", F.min(rank).over(so_far)) \
        .where(F.col("_best") == rank)
    entry = F.struct("created_at", *[c for c in DIMENSION_COLUMNS if c != "created_at"])
    return best.groupBy(F.col("a").alias("_name")).agg(F.array_sort(F.collect_set(entry)).alias("_timeline"))


def enrich_messages_asof(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Messages matched as by ``judge_messages``, each against the dimension rows created by its publish time."""
    named = decoded.where(F.col("status") == "ok").withColumn("_name", match_name(decoded))
    seen = F.filter("_timeline", lambda bank: bank["created_at"] <= F.col("published_at"))
    found = named.join(best_bank_over_time(named, dimension), "_name") \
        .withColumn("_bank", F.try_element_at(seen, F.lit(-1))).where(F.col("_bank").isNotNull())
    return with_dimension(found.select("*", *[F.col("_bank")[c].alias(f"_d_{c}") for c in DIMENSION_COLUMNS]))


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def judged_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return judge_messages(_messages(spark, base_dir), read_table(spark, base_dir, "bank_dimension"))


def topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages decoded into typed complaint columns, malformed ones flagged."""
    return decode_messages(_messages(spark, base_dir))


def topic_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages fuzzy-matched to the bank dimension, with every dimension column."""
    return matched_messages(judged_messages(spark, base_dir))


def topic_enrich_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages matched against the dimension as it stood when each was published."""
    return enrich_messages_asof(topic_decode(spark, base_dir), read_table(spark, base_dir, "bank_dimension"))


def topic_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages that cannot be enriched, with the reason."""
    return rejected_messages(judged_messages(spark, base_dir))


def topic_rejects_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that matched no bank when published but match one of the whole dimension now.

    ``out_dir/enriched`` stores every enriched message once. A run takes up
    the messages that are not in it: those that matched when published are
    added as they were then, and those that match only now are added and
    returned. The others go to ``out_dir/rejects`` with their reason. So a
    second run against the same dimension recovers nothing. Names are scored
    once for both questions.
    """
    out = out_dir or work_dir(spark, "topic_replay")
    run = (latest_version(spark, f"{out}/enriched") or 0) + 1
    messages = _messages(spark, base_dir)
    if run > 1:
        messages = messages.join(spark.read.parquet(f"{out}/enriched").select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
    decoded = decode_messages(messages, "value")
    named = decoded.withColumn("_name", match_name(decoded))
    timelines = best_bank_over_time(named.where("status = 'ok'"), read_table(spark, base_dir, "bank_dimension"))
    then = F.filter("_timeline", lambda bank: bank["created_at"] <= F.col("published_at"))
    judged = named.join(timelines, "_name", "left").withColumn("_then", F.try_element_at(then, F.lit(-1))) \
        .withColumn("_bank", F.coalesce("_then", F.try_element_at("_timeline", F.lit(-1))))
    reason = (F.when(F.col("status") == "malformed", F.lit("malformed"))
              .when(F.coalesce(F.col("_name"), F.lit("")) == "", F.lit("missing_name"))
              .when(F.col("_bank").isNull(), F.lit("no_match")))
    judged.withColumn("reason", reason).drop("_timeline").write.mode("overwrite").parquet(f"{out}/judged/run={run}")
    judged = spark.read.parquet(f"{out}/judged/run={run}")
    found = judged.where("reason is null").select("*", *[F.col("_bank")[c].alias(f"_d_{c}") for c in DIMENSION_COLUMNS])
    both = with_dimension(found.where("_then is not null")).withColumn("recovered", F.lit(False)) \
        .unionByName(with_dimension(found.where("_then is null")).withColumn("recovered", F.lit(True)))
    stored = write_version(spark, f"{out}/enriched", both, run)
    rejected_messages(judged).write.mode("overwrite").parquet(f"{out}/rejects")
    return stored.where("recovered").drop("recovered")


def topic_dedup_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct decoded complaint records with their first publication and number of copies."""
    ok = topic_decode(spark, base_dir).where(F.col("status") == "ok")
    first = F.min_by(F.struct("partition_id", "msg_offset"), F.struct("published_at", "partition_id", "msg_offset"))
    per = ok.groupBy(*COMPLAINT_FIELDS).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return per.select(*COMPLAINT_FIELDS, "_first.partition_id", "_first.msg_offset", "copies")


def late_messages(decoded: DataFrame, lateness_days: int = 180) -> DataFrame:
    """Messages published more than ``lateness_days`` after the end of the quarter they report."""
    q = F.substring(F.col("quarter"), 1, 1)
    ok = decoded.where((F.col("status") == "ok") & F.col("year").between(1, 9998) & q.isin("1", "2", "3", "4"))
    quarter_no = q.cast("int")
    end_year = F.when(quarter_no == 4, F.col("year") + 1).otherwise(F.col("year"))
    end_month = F.when(quarter_no == 4, F.lit(1)).otherwise(quarter_no * 3 + 1)
    quarter_end = F.make_timestamp_ntz(end_year.cast("int"), end_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    published = F.col("published_at").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", quarter_end, published)
    late = ok.select(*MESSAGE_KEY, "year", quarter_no.alias("quarter_no"), "published_at",
                     F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"), micros.alias("_us"))
    return late.where(F.col("_us") > F.lit(lateness_days * 86_400_000_000)).drop("_us")


def topic_late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic messages published more than 180 days after the quarter they report."""
    return late_messages(topic_decode(spark, base_dir))


def topic_counts_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reported quarter: messages, messages with a name, matched messages, matched upheld sum."""
    ok = judged_messages(spark, base_dir).where(F.col("status") == "ok")
    matched = F.col("reason").isNull()
    return ok.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(matched | (F.col("reason") == "no_match")).alias("with_name"),
        F.count_if(matched).alias("matched"),
        F.coalesce(F.sum(F.when(matched, F.col("upheld"))), F.lit(0)).cast("bigint").alias("upheld_sum"))


def topic_top_banks(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` dimension banks with the most matched topic messages.

    Counts are a hash aggregate (map-side partials absorb the hot bank); the
    top rows are taken with an ordered limit, which keeps ``top`` rows per
    partition before merging.
    """
    enriched = topic_enrich(spark, base_dir)
    counts = enriched.groupBy("bank_id", "bank_name").agg(F.count(F.lit(1)).alias("messages"))
    order = [F.col("messages").desc(), F.col("bank_name").asc(), F.col("bank_id").asc()]
    topn = counts.orderBy(*order).limit(top)
    return topn.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "bank_id", "bank_name", "messages")


def topic_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per matched bank, the raw spellings that matched it in the queue and the topic, with counts."""
    queued = institution_field(queue_data_lines(spark, base_dir)).select(
        F.col("institution").alias("variant"), F.lit("queue").alias("source"), F.col("institution").alias("_name"))
    decoded = topic_decode(spark, base_dir).where(F.col("status") == "ok")
    published = decoded.select(F.col("institution").alias("variant"), F.lit("topic").alias("source"),
                               match_name(decoded).alias("_name"))
    variants = queued.unionByName(published).groupBy("variant", "source", "_name").agg(F.count(F.lit(1)).alias("messages"))
    matches = match_table(variants, "_name", dimension_by_name(read_table(spark, base_dir, "bank_dimension")))
    return variants.join(matches, "_name").select(F.col("_d_bank_name").alias("bank_name"), "variant", "source", "messages")
