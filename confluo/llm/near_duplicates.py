"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ in
few of them. Fingerprints that may lie within the radius meet in a shard (they
agree in two whole blocks of bits). Each shard has its BK-tree, in which every
child hangs on an edge labelled with its distance to the parent, and a search
follows only the edges within the radius of the query's distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from confluo.llm.common import fresh, stored
from confluo.operators.graph import connected_components
from confluo.session import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles hashed, and pairs of query and node followed, at a time.
CHUNK = 1 << 16
FRONTIER = 1 << 21


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: a bit is set if more than half of the shingles' hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    firsts, lasts = starts[:n], ends[-n:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, CHUNK):
        part = [digest(joined[s:e], SEED) for s, e in zip(firsts[k:k + CHUNK].tolist(), lasts[k:k + CHUNK].tolist())]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; fingerprints are longs with the same 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = np.array([fingerprint(t, width) for t in b.column(2).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(made)],
                                             ["doc_id", "text_hash", "fingerprint"])
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
                       "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _roots(links: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over ``links`` (pairs)."""
    label = np.arange(n)
    while len(links):
        a, b = label[links[:, 0]], label[links[:, 1]]
        links = links[a != b]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    return label


def bk_links(prints: np.ndarray, shards: np.ndarray, radius: int) -> np.ndarray:
    """Links (index pairs) that join all fingerprints within ``radius`` of each other in one shard.

    ``shards`` is sorted. The trees of all shards grow and are searched level
    by level together. A node lies at the edge's distance from the parent, and
    so does all that hangs below it: edges within the radius link whole
    subtrees at once, and a search skips subtrees that are linked already. So
    a large group of near copies costs no more than its size, and the result
    holds enough links to connect what is connected, not every pair.
    """
    n = len(prints)
    first = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1])))
    root = np.repeat(first, np.diff(np.append(first, n)))
    parent, edge, depth = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    rest, at, links, level = np.flatnonzero(root != np.arange(n)), None, [], 0
    at = root[rest]
    while len(rest):
        level += 1
        d = np.bitwise_count(prints[rest] ^ prints[at]).astype(np.int64)
        near = d <= radius
        links.append(np.column_stack((rest[near], at[near])))
        key = at * 65 + d
        order = np.argsort(key, kind="stable")
        rest, at, d, key = rest[order], at[order], d[order], key[order]
        lead = np.concatenate(([True], key[1:] != key[:-1]))
        heads = rest[lead]
        parent[heads], edge[heads], depth[heads] = at[lead], d[lead], level
        at = np.repeat(heads, np.diff(np.append(np.flatnonzero(lead), len(rest))))[~lead]
        rest = rest[~lead]

    made = np.concatenate(links) if links else np.empty((0, 2), np.int64)
    group = _roots(made, n)
    low, high = group.copy(), group.copy()
    for k in range(level, 0, -1):
        nodes = np.flatnonzero(depth == k)
        np.minimum.at(low, parent[nodes], low[nodes])
        np.maximum.at(high, parent[nodes], high[nodes])

    kids = np.flatnonzero(parent >= 0)
    label = parent[kids] * 65 + edge[kids]
    order = np.argsort(label)
    kids, label = kids[order], label[order]
    found = [np.column_stack((np.arange(n), group))[group != np.arange(n)]]
    waiting = [(np.arange(n), root)]
    while waiting:
        query, node = waiting.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        open_ = (low[node] != group[query]) | (high[node] != group[query])
        query, node = query[open_], node[open_]
        if not len(query):
            continue
        d = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        hit = (d <= radius) & (group[query] != group[node])
        found.append(np.unique(np.column_stack((group[query[hit]], group[node[hit]])), axis=0))
        low_at = np.searchsorted(label, node * 65 + np.maximum(d - radius, 0))
        high_at = np.searchsorted(label, node * 65 + np.minimum(d + radius, 64), "right")
        size = high_at - low_at
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        if len(inner):
            waiting.append((np.repeat(query, size), kids[np.repeat(low_at, size) + inner]))
    return np.concatenate(found)


def _shard_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; the last shard of a batch waits for the next one."""
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def solve(cut: int | None) -> Iterator[pa.RecordBatch]:
            shard, prints = (np.concatenate(x) for x in zip(*kept))
            kept[:] = [(shard[cut:], prints[cut:])] if cut is not None else []
            shard, prints = shard[:cut], prints[:cut]
            starts = np.concatenate(([True], shard[1:] != shard[:-1]))
            alone = starts & np.append(starts[1:], True)
            shard, prints = shard[~alone], prints[~alone]
            if len(shard):
                pairs = bk_links(prints.view(np.uint64), shard, radius)
                yield pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])],
                                                 ["src", "dst"])
        for b in batches:
            if b.num_rows:
                shard = b.column(0).to_numpy()
                kept.append((shard, b.column(1).to_numpy()))
                if shard[0] != shard[-1]:
                    before = sum(len(x) for x, _ in kept[:-1])
                    yield from solve(before + int(np.searchsorted(shard, shard[-1])))
        if kept:
            yield from solve(None)
    return run


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    With ``radius + 2`` blocks of bits, two such values agree in at least two
    blocks, so every pair of blocks makes a shard key and no link is missed.
    """
    blocks = radius + 2
    edges = [round(k * 64 / blocks) for k in range(blocks + 1)]
    keys = []
    for number, pair in enumerate(combinations(range(blocks), 2)):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))))
    rows = prints.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")
    return rows.repartition("shard").sortWithinPartitions("shard", "fingerprint") \
        .mapInArrow(_shard_links(radius), "src long, dst long").where("src <> dst") \
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id, stays) of every row.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``radius`` bits. ``stays`` marks the (doc_id, text) of each group
    that represents it. Rows without words have fingerprint 0 and link like
    any other. A null doc_id counts only where a group has no other.
    """
    rows = stored(with_fingerprints(docs, width), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    prints = rows.groupBy("fingerprint").agg(first)
    groups = connected_components(prints.select("fingerprint"), fingerprint_links(prints, radius), "fingerprint")
    groups = stored(groups.join(prints, "fingerprint"), "fingerprint-groups")
    firsts = groups.groupBy("cluster").agg(F.min("first").alias("first"))
    named = groups.select("fingerprint", "cluster").join(firsts, "cluster")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint",
                                                  F.col("first.doc_id").alias("component_id"), stays.alias("stays"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays, once."""
    staying = near_duplicate_groups(docs).where("stays").select(F.col("doc_id").alias("_id"),
                                                                F.col("text_hash").alias("_hash")).distinct()
    row, number = fresh(docs, "row"), "_number"
    marked = docs.select(F.struct("*").alias(row), F.col("doc_id").alias("_doc"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    found = marked.join(staying, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
    once = F.row_number().over(Window.partitionBy("_doc", "_text").orderBy("_text"))
    return found.withColumn(number, once).where(f"{number} = 1").select(f"{row}.*")
