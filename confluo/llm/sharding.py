"""Resharding a corpus with the fewest moved bytes.

Old shard sizes and new capacities make a transport problem: a minimum-cost
flow says how many bytes go from which shard to which. Within a shard the
documents have a fixed order (a hash of id and text), so each flow is a range
of hashes and the whole plan is one CASE expression. Only documents that
change their shard are written; the rest stays in the files it is in.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from confluo.llm.common import with_positions
from confluo.session import read_table, work_dir

SHARDS = 8
#: Ranges of hashes for which a shard's bytes are summed up before a cut is placed exactly.
BINS = 4096
_BIN_WIDTH = 2 ** 64 // BINS


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Bytes to send from each old to each new shard at the least total cost (successive shortest paths).

    The capacities must hold the whole supply.
    """
    n, m = len(supply), len(capacity)
    if sum(supply) > sum(capacity):
        raise ValueError("the new shards are too small for the data")
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    price = [0] * (n + m)
    while any(left):
        far = [None] * (n + m)
        via = [-1] * (n + m)
        queue = []
        for i in range(n):
            if left[i]:
                far[i] = 0
                queue.append((0, i))
        done = set()
        while queue:
            d, v = heapq.heappop(queue)
            if v in done:
                continue
            done.add(v)
            if v < n:
                steps = [(n + j, cost[v][j]) for j in range(m)]
            else:
                steps = [(i, -cost[i][v - n]) for i in range(n) if flow[i][v - n]]
            for w, c in steps:
                new = d + c + price[v] - price[w]
                if far[w] is None or new < far[w]:
                    far[w], via[w] = new, v
                    heapq.heappush(queue, (new, w))
        most = max(d for d in far if d is not None)
        price = [p + (most if d is None else d) for p, d in zip(price, far)]
        end = min((v for v in range(n, n + m) if room[v - n] and far[v] is not None), key=lambda v: price[v])
        path = [end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        path.reverse()
        amount = min(left[path[0]], room[end - n])
        for a, b in zip(path, path[1:]):
            if a >= n:
                amount = min(amount, flow[b][a - n])
        for a, b in zip(path, path[1:]):
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return flow


def _cuts(rows: DataFrame, flow: list[list[int]]) -> dict[int, list[tuple[int, int]]]:
    """For each old shard the new shards in order, each with the hash from which it takes the documents."""
    bins = F.floor(F.col("place") / _BIN_WIDTH).cast("int")
    sizes: dict[int, dict[int, int]] = {}
    for r in rows.groupBy("old_shard", bins.alias("bin")).agg(F.sum("size").alias("size")).collect():
        sizes.setdefault(r["old_shard"], {})[r["bin"]] = r["size"]
    cuts: dict[int, list[tuple[int, int]]] = {}
    inside = []
    for i, sent in enumerate(flow):
        goes = sorted((j for j, b in enumerate(sent) if b), key=lambda j: (j != i, j))
        cuts[i] = [(-2 ** 63, goes[0])] if goes else []
        until, passed, found = 0, 0, iter(sorted(sizes.get(i, {}).items()))
        at, size = next(found, (0, 0))
        for j, then in zip(goes, goes[1:]):
            until += sent[j]
            while passed + size <= until:
                passed += size
                at, size = next(found)
            inside.append((i, at, until - passed, then))
    if inside:
        spark = rows.sparkSession
        wanted = F.broadcast(spark.createDataFrame(inside, "_old int, _bin int, _bytes long, _next int"))
        picked = F.broadcast(spark.createDataFrame(sorted({x[:2] for x in inside}), "_o int, _b int"))
        near = rows.join(picked, (F.col("old_shard") == F.col("_o")) & (bins == F.col("_b")))
        before = F.sum("size").over(Window.partitionBy("old_shard", "_b").orderBy("place")) - F.col("size")
        exact = near.withColumn("_before", before).join(
            wanted, (F.col("old_shard") == F.col("_old")) & (F.col("_b") == F.col("_bin"))) \
            .where(F.col("_before") >= F.col("_bytes")).groupBy("_old", "_bin", "_bytes", "_next") \
            .agg(F.min("place").alias("place")).collect()
        placed = {(r["_old"], r["_bin"], r["_bytes"], r["_next"]): r["place"] for r in exact}
        for x in inside:
            cuts[x[0]].append((placed.get(x, -2 ** 63 + (x[1] + BINS // 2 + 1) * _BIN_WIDTH - 1), x[3]))
    return cuts


def plan_shards(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``old_shard``, ``size`` (UTF-8 bytes and a line end), ``place`` and the new ``shard``.

    The new shards' sizes differ by a few documents at most. Null texts have
    size 1. ``old_shard`` is a number from 0; rows with none are taken as
    lying in shard 0. Only sums leave the executors: one for each old shard
    and range of hashes.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.withColumns({"old_shard": F.coalesce(old_shard, F.lit(0)).cast("int"), "size": size,
                             "place": F.xxhash64("doc_id", "text")})
    narrow = rows.select("old_shard", "size", "place")
    held = {r["old_shard"]: r["size"] for r in narrow.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    if not held:
        return rows.withColumn("shard", F.lit(0))
    old = [held.get(i, 0) for i in range(max(held) + 1)]
    total = sum(old)
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_flow(old, room, [[int(i != j) for j in range(shards)] for i in range(len(old))])
    shard = F.lit(None).cast("int")
    for i, ranges in _cuts(narrow, flow).items():
        for start, j in ranges:
            shard = F.when((F.col("old_shard") == i) & (F.col("place") >= start), F.lit(j)).otherwise(shard)
    return rows.withColumn("shard", shard)


def rewrite_moved(planned: DataFrame, path: str) -> DataFrame:
    """Write the documents that change their shard below ``path`` (a folder for each new shard).

    Returns the whole new layout: what stays, from its old files, and what
    moved, from the new ones.
    """
    moves = F.col("shard") != F.col("old_shard")
    planned.where(moves).write.partitionBy("shard").parquet(path)
    moved = planned.sparkSession.read.schema(planned.schema).parquet(path)
    return planned.where(~moves).unionByName(moved)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring documents that were stored by source into eight shards of equal size."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    old = F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int")
    layout = rewrite_moved(plan_shards(docs, old), work_dir(spark, "moved-documents"))
    rows = layout.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard",
                         "old_shard", "place")
    return with_positions(rows, "shard", ["place", "doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
