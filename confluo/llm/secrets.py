"""Finding credentials in texts: strong patterns, and weak parts that count only together.

A strong pattern (an assignment to a secret's name, an access id, a long hex
string) is reported wherever it stands. A login name, a short password, a bare
40-character key or an endpoint is common in harmless text; such a part is
reported only if its complement stands in the same scope, a scope being a
stretch of text without a blank line.

All of it is SQL expressions inside the scan. The parts of a document never
leave its row, so nothing is shuffled and no frequent key can pile up in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from confluo.llm.common import let
from confluo.session import read_table

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = f"(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?({VALUE})"
MIN_SECRET = 8
#: Runs are matched whole, so a minimum length drops the same runs as a test of each match.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"

LOGIN = f"(?i)(?<![\\p{{L}}\\p{{N}}])(?:user(?:name)?|login|account|client_?id)[\"']?\\x20*[:=]\\x20*[\"']?({VALUE})"
#: Forty hexadecimal digits are a checksum, as of a commit, and no key.
BARE_KEY = "(?<![A-Za-z0-9+/_.-])(?![0-9a-fA-F]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])"
ENDPOINT = "\\b[a-z][a-z0-9+.-]{1,20}://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+"
SCOPE_BREAK = "\\n[\\x20\\t\\r]*\\n"

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "login", "short", "bare", "endpoint")
_SPAN = "array<struct<start:int,kind:int,end:int,size:int>>"
#: Matches whose places are summed up together; lists grow by copying, so they are kept this short.
BLOCK = 256


def find_spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All leftmost matches that don't overlap, as (start, kind, end, size of ``group``) in code points.

    Spark returns matches without positions; the pieces between the matches
    give them: a match starts where all pieces and matches before it end.
    """
    all_of = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.lit(None).cast("array<string>")
    number = KINDS.index(kind) if kind in KINDS else -1

    def length(parts: Column, i: Column) -> Column:
        return F.length(F.get(parts["gaps"], i)) + F.length(F.get(parts["found"], i))

    def placed(parts: Column) -> Column:
        last = F.size(parts["found"]) - 1
        blocks = F.sequence(F.lit(0), F.floor(last / BLOCK).cast("int"))

        def members(block: Column) -> Column:
            return F.sequence(block * BLOCK, F.least(block * BLOCK + (BLOCK - 1), last))

        def step(acc: Column, i: Column) -> Column:
            end = acc["at"] + length(parts, i)
            found = F.get(parts["found"], i)
            span = F.struct((end - F.length(found)).alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                            F.length(F.get(parts["sizes"], i) if group else found).alias("size"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        def spans_of(starts: Column) -> Column:
            return F.flatten(F.transform(blocks, lambda block: F.aggregate(
                members(block), F.struct(F.get(starts, block).alias("at"), F.array().cast(_SPAN).alias("spans")), step,
                lambda acc: acc["spans"])))
        whole = F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda block: F.aggregate(
            members(block), F.lit(0), lambda total, i: total + length(parts, i)))
        return let(F.aggregate(whole, F.array(F.lit(0)), lambda starts, size: F.concat(
            starts, F.array(F.element_at(starts, -1) + size))), spans_of)

    parts = F.struct(all_of.alias("found"), F.split(text, pattern).alias("gaps"), sizes.alias("sizes"))
    return F.when(text.rlike(pattern), let(parts, placed)).otherwise(F.array().cast(_SPAN))


def _ordered(numbers: Column) -> Column:
    """Sorted numbers, ready for ``_below``: all of them, and the first of each block."""
    return let(F.array_sort(numbers), lambda all_: F.struct(all_.alias("all"), F.transform(
        F.filter(F.sequence(F.lit(0), F.size(all_)), lambda i: (i % BLOCK == 0) & (i < F.size(all_))),
        lambda i: F.get(all_, i)).alias("firsts")))


def _below(ordered: Column, number: Column) -> Column:
    """How many of the ordered numbers are smaller; looks at the blocks' first numbers, then at one block."""
    before = F.greatest(F.size(F.filter(ordered["firsts"], lambda x: x < number)) - 1, F.lit(0)) * BLOCK
    return let(before, lambda skipped: skipped + F.size(F.filter(
        F.slice(ordered["all"], skipped + 1, F.lit(BLOCK)), lambda x: x < number)))


def _beside(parts: Column, others: Column, breaks: Column) -> Column:
    """The ``parts`` that have one of ``others`` in their scope; a scope's number is that of the breaks before it."""
    def held(scopes: Column) -> Column:
        return F.filter(parts, lambda s: let(_below(breaks, s["start"]), lambda scope: _below(scopes, scope + 1)
                                             > _below(scopes, scope)))
    return let(_ordered(F.array_distinct(F.transform(others, lambda s: _below(breaks, s["start"])))), held)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` of every row with its spans.

    ``base`` has the strong spans, ``linked`` the weak parts that have their
    complement in their scope: a secret for a login name; a login name, access
    id or endpoint for a short or bare secret; a secret, but no long hex
    string, or an access id for an endpoint. Each span has start, end (exclusive, in code points) and the index of its kind in
    ``KINDS``. Null and empty texts have no spans; repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*keys).alias("keys"), text.alias("text"))
    parts = F.struct(find_spans(F.col("text"), "assign", ASSIGN, 2).alias("assign"),
                     find_spans(F.col("text"), "access", ACCESS).alias("access"),
                     find_spans(F.col("text"), "hex", HEX).alias("hex"),
                     find_spans(F.col("text"), "login", LOGIN).alias("login"))
    rows = rows.select("keys", "text", F.explode(F.array(parts)).alias("p"))
    base = F.concat(F.filter(F.col("p.assign"), lambda s: s["size"] >= MIN_SECRET), F.col("p.access"), F.col("p.hex"))
    short = F.transform(F.filter(F.col("p.assign"), lambda s: s["size"] < MIN_SECRET), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("short")).alias("kind"), s["end"].alias("end"),
        s["size"].alias("size")))

    def link(w: Column) -> Column:
        names = F.concat(F.col("p.login"), F.col("p.access"))
        secrets = F.concat(F.filter(base, lambda s: s["kind"] != KINDS.index("access")), w["weak"])
        opening = F.concat(F.filter(base, lambda s: s["kind"] != KINDS.index("hex")), w["weak"])
        return F.concat(_beside(F.col("p.login"), secrets, w["breaks"]),
                        _beside(w["weak"], F.concat(names, w["ends"]), w["breaks"]),
                        _beside(w["ends"], opening, w["breaks"]))

    weak = F.struct(F.concat(short, find_spans(F.col("text"), "bare", BARE_KEY)).alias("weak"),
                    find_spans(F.col("text"), "endpoint", ENDPOINT).alias("ends"),
                    _ordered(F.transform(find_spans(F.col("text"), "break", SCOPE_BREAK), lambda s: s["start"]))
                    .alias("breaks"))
    linkable = (F.size("p.login") > 0) | (F.size("p.access") > 0) | F.col("text").contains("://")
    linked = F.when(linkable, let(weak, link)).otherwise(F.array().cast(_SPAN))
    return rows.select("keys", F.explode(F.array(F.struct(base.alias("base"), linked.alias("linked")))).alias("s")) \
        .select("keys.*", "s.base", "s.linked")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the credentials in every document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.concat("base", "linked")).alias("spans"))
