"""Which nodes of a graph reach which others, and in how many steps.

In a well-connected graph nearly every node reaches every other one, so the
pairs grow with the square of the nodes. Until the end they are kept as bits:
one row holds what a node reaches among up to 32,768 others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.storage import cut_lineage

# What Spark's bitmap functions hold in one value.
BITS = 8 * 4096
_ROWS = 1024
# So many pairs are listed by one task.
_PAIRS = 1 << 20


def _number(nodes: DataFrame) -> DataFrame:
    """``node`` with its ``place`` in one of the ``part``s of up to ``BITS`` nodes."""
    groups = 1 + nodes.count() // BITS
    within = Window.partitionBy("group").orderBy("node")
    placed = nodes.withColumn("group", F.pmod(F.hash("node"), F.lit(groups))).withColumn("at", F.row_number().over(within) - 1)
    return placed.select("node", (F.col("group") + groups * F.floor(F.col("at") / BITS)).cast("int").alias("part"), (F.col("at") % BITS).alias("place"))


def _bit_tasks() -> tuple[Callable, Callable]:
    """The functions for ``mapInArrow``; made here, they travel whole, so executors need no copy of this module."""

    def matrix(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)

    def keep_new(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the ``known`` bits off ``new`` (null if none is left) and add the others to ``known``."""
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                known = matrix(batch["known"])
                new = matrix(batch["new"]) & ~known
                bits = [row.tobytes() if any_new else None for row, any_new in zip(new, new.any(axis=1))]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"], batch["part"], pa.array(bits, pa.binary()), pa.array([row.tobytes() for row in known | new], pa.binary())],
                    ["node", "part", "new", "known"])

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                row, place = np.nonzero(np.unpackbits(matrix(batch["new"]), axis=1, bitorder="little"))
                ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                places = pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["node"], batch["part"], batch["depth"], places], ["node", "part", "depth", "places"])

    return keep_new, list_places


def reach(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``reached`` and the least ``depth`` for all that each of ``nodes`` reaches, itself at depth 0.

    ``edges`` lead from ``node`` to ``next``. What lies ``depth`` steps from a
    node lies one step less from one of its neighbours, so each round passes on
    only what the last one found, and a cycle ends the search.
    """
    keep_new, list_places = _bit_tasks()
    edges = cut_lineage(edges.where("node is not null and next is not null").distinct(), "reach")
    nodes = cut_lineage(nodes.select("node").where("node is not null").distinct(), "reach")
    numbered = cut_lineage(_number(nodes.union(edges.select("node")).union(edges.select("next")).distinct()), "reach")
    own = numbered.groupBy("node", "part").agg(F.bitmap_construct_agg("place").alias("new"))
    rounds = [cut_lineage(own.withColumn("known", F.col("new")), "reach")]
    # Bitmaps are small in files and large in memory, so that the planner would take them for tables to broadcast.
    steps = edges.hint("merge")
    none = F.lit(None).cast("binary")
    while not (newest := rounds[-1].where("new is not null")).isEmpty():
        passed_on = newest.withColumnRenamed("node", "next").join(steps, "next").select("node", "part", "new", none.alias("known"))
        state = rounds[-1].select("node", "part", none.alias("new"), "known")
        met = passed_on.union(state).groupBy("node", "part").agg(F.bitmap_or_agg("new").alias("new"), F.bitmap_or_agg("known").alias("known"))
        rounds.append(cut_lineage(met.mapInArrow(keep_new, "node string, part int, new binary, known binary"), "reach"))
    found = reduce(DataFrame.union, (r.where("new is not null").select("node", "part", F.lit(depth).alias("depth"), "new") for depth, r in enumerate(rounds)))
    found = found.join(nodes, "node", "left_semi")
    tasks = 1 + (found.agg(F.sum(F.bitmap_count("new"))).first()[0] or 0) // _PAIRS
    places = found.repartition(tasks, "node").mapInArrow(list_places, "node string, part int, depth int, places array<int>")
    names = numbered.withColumnRenamed("node", "reached")
    return places.select("node", "part", "depth", F.explode("places").alias("place")).join(names, ["part", "place"]).select("node", "reached", "depth")
