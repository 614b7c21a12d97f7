"""Allowing and blocking pages by URL: prefix rules first, then a large list of URLs.

The list is looked up in two steps. A blocked Bloom filter of a fixed size
(each URL sets its bits within one block) is broadcast and turns away nearly
all pages inside the scan. Only the possible hits are shuffled to a hash join
with the list itself, which removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from confluo.llm.common import let, lower_ascii

#: Size bound of the filter: blocks of 256 bits, 8 MB in all. A list beyond some ten million URLs only
#: lets more pages through to the join; raise it then.
FILTER_BLOCKS = 2 ** 18
PROBES = 6
_WORDS = 4
#: Query parameters that say where a visitor came from, not which page is shown.
TRACKING = "^(?:utm_[a-z]+|gclid|fbclid|msclkid|dclid)(?:=|$)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty where it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    return lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling of a page's address: no scheme, ``www.``, fragment or ``/`` at the path's end.

    The query stays, as many sites tell their pages apart by it alone; its
    parameters are sorted, and those that only track visitors are left out.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^?#]*\\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(F.regexp_replace(host, "^www\\.", ""), F.regexp_replace(path, "/+$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def first_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(text, verdict) of the longest rule that fits, else null."""
    case = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        case = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(case)
    return case


def _bits(key: Column) -> tuple[Column, list[Column]]:
    """The block of a key and its mask over the block's words."""
    block = F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")
    second = F.xxhash64(F.lit(1), key)
    places = F.transform(F.sequence(F.lit(0), F.lit(PROBES - 1)), lambda i: F.call_function(
        "shiftrightunsigned", second, i * 8).bitwiseAND(F.lit(64 * _WORDS - 1).cast("long")).cast("int"))

    def word(w: int) -> Column:
        return F.aggregate(F.filter(places, lambda p: F.floor(p / 64) == w), F.lit(0).cast("long"), lambda m, p:
                           m.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(p, F.lit(64)))))
    return block, [word(w) for w in range(_WORDS)]


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter as a table of at most ``FILTER_BLOCKS`` rows: block and its words."""
    block, words = _bits(F.col(key))
    masks = keys.where(F.col(key).isNotNull()).select(block.alias("block"),
                                                      *(m.alias(f"w{k}") for k, m in enumerate(words)))
    return masks.groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(_WORDS)))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, in_list) for every page.

    ``listed`` has a column ``url``; nulls and repeats in it do no harm. A rule
    decides where one fits; of the other pages, those whose canonical URL is
    listed are blocked. Pages without a URL fit no rule and no list: allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("key")) \
        .withColumn("first", first_rule(F.col("host"), F.col("path"), rules))
    keys = listed.select(canonical(F.col("url")).alias("listed")).where("listed <> ''").distinct()

    block, words = _bits(F.col("key"))
    probe = rows.withColumn("at", block).withColumn("mask", F.array(*words))
    table = F.broadcast(bloom_filter(keys, "listed"))
    passes = F.lit(True)
    for k in range(_WORDS):
        passes = passes & (F.col(f"w{k}").bitwiseAND(F.get("mask", F.lit(k))) == F.get("mask", F.lit(k)))
    probed = probe.join(table, probe["at"] == table["block"], "left") \
        .withColumn("maybe", F.coalesce(passes, F.lit(False)) & F.col("first").isNull())
    hits = probed.select("page_id", "host", "path", "first", F.when(F.col("maybe"), F.col("key")).alias("key"))

    turned_away = hits.where("key is null").withColumn("in_list", F.lit(False))
    exact = hits.where("key is not null").join(keys, F.col("key") == F.col("listed"), "left") \
        .withColumn("in_list", F.col("listed").isNotNull()).drop("listed")
    verdict = F.coalesce("first.verdict", F.when(F.col("in_list"), "block").otherwise("allow"))
    return turned_away.unionByName(exact).select("page_id", "host", "path", F.col("first.rule").alias("rule"),
                                                 verdict.alias("verdict"), "in_list")
