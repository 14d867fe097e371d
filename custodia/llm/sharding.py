"""Placing documents in shards with a weighted hash tree.

Regions hold racks and racks hold shards. From the root down, every child
draws a hash weighted by the shards below it and the best draw wins, so a
row's way depends only on its key and the weights. When weights change in one
subtree, rows only move into, out of or inside that subtree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Regions of racks of (shard, weight).
Tree = tuple[tuple[tuple[tuple[int, float], ...], ...], ...]

ROWS_PER_RUN = 100_000


def shard_tree(shards: int) -> Tree:
    """Two regions of two racks of two shards; further shards each open a region.

    A new region only attracts rows, so one more shard takes rows only into itself.
    """
    base = tuple(tuple(tuple((s, 1.0) for s in range(r, min(r + 2, shards))) for r in range(g, min(g + 4, shards), 2))
                 for g in range(0, min(8, shards), 4))
    return base + tuple((((s, 1.0),),) for s in range(8, shards))


def _weight(node) -> float:
    return node[1] if isinstance(node[0], int) else sum(map(_weight, node))


def _choose(key: Column, node, path: str) -> Column:
    if isinstance(node[0], int):
        return F.lit(node[0])
    if len(node) == 1:
        return _choose(key, node[0], f"{path}/0")
    draws = []
    for i, child in enumerate(node):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{i}")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.log(uniform) / F.lit(_weight(child)))
    best = F.greatest(*draws)
    out = _choose(key, node[-1], f"{path}/{len(node) - 1}")
    for i in range(len(node) - 2, -1, -1):
        out = F.when(draws[i] == best, _choose(key, node[i], f"{path}/{i}")).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; a null key is a key of its own."""
    return _choose(key, tree, "").cast("int")


def place_in_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: its size, checksum, shard, place in the shard and shard once there is one more.

    Places (``slot``) run from 0 without gaps in each shard. Keys are dealt to
    runs of about ``ROWS_PER_RUN`` rows by hash; only the runs' row counts are
    added up, so no task sees a whole shard. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    runs = max(1, math.ceil(docs.count() / shards / ROWS_PER_RUN))
    rows = rows.select("*", F.lit("key").alias("law"), shard_of(F.col("doc_id"), shard_tree(shards)).alias("shard"),
                       shard_of(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("run")), F.lit(runs)).alias("_run"))
    before = W.partitionBy("shard").orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_run").count().select(
        "shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(W.partitionBy("shard", "_run").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("_place", place).join(starts, ["shard", "_run"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot"), "grown_shard"))
