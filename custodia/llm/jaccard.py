"""Joining documents whose word shingles overlap, by prefixes under several orders.

Sort two similar sets by any common order and their first elements must meet.
Documents that share a prefix shingle are brought into one group, group by
group again under the next order, and only those that stay together under
every order are compared exactly. Frequent shingles come last in each order,
so passages that many documents share rarely bring documents together. A
quarter of all shingles is counted over all texts: those that only one text has
match nothing and come first, so a text with enough of its own meets no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custodia.llm.graph import connected_components
from custodia.llm.texts import Words, distinct, map_columns, mix, windows
from custodia.storage import cut_lineage

ORDERS = 3
# How many of the most frequent shingles the orders know; only speed depends on it.
FREQUENT = 1 << 15
# Bits, in words of 64, of the filter that tells which other shingles are repeated.
REPEATED_WORDS = 1 << 19
# Shingles that one comparison task holds at a time.
BLOCK_SHINGLES = 2_000_000
# Documents whose shingles a task holds at a time while it reads texts.
BATCH_ROWS = 1_000
# Tables of ids up to this length are sent to all tasks; longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Overlap:
    """Two sets of ``words``-word shingles link when their Jaccard similarity is ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def sets(self, text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The word hashes and sorted distinct shingle hashes of each text."""
        for own in Words(text):
            yield own, distinct(windows(own, self.words))

    def prefix(self, size: int) -> int:
        return size - -(-self.percent * size // 100) + 1


def _frequent_shingles(docs: DataFrame, overlap: Overlap) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which shingles occur twice or more within a batch of documents.

    The most frequent ones come with their level of frequency, all of them as a
    bit filter of fixed size.
    """

    def repeated(text: pa.Array) -> dict[str, np.ndarray]:
        every = np.sort(np.concatenate([s for _, s in overlap.sets(text)] or [np.zeros(0, np.uint64)]))
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        times = np.diff(first, append=len(every))
        return {"shingle": every[first[times > 1]].view(np.int64), "n": times[times > 1]}

    seen = cut_lineage(docs.select(F.col("text").alias("_text")).mapInArrow(map_columns(["_text"], repeated), "shingle long, n long"), "jaccard")
    most = seen.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingles = most["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    bits = seen.groupBy(F.expr(f"shiftrightunsigned(shingle, 6) & {REPEATED_WORDS - 1}L").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 as int))")).alias("bits")).toArrow()
    repeats = np.zeros(REPEATED_WORDS, np.int64)
    repeats[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return shingles[order], np.log2(np.maximum(most["n"].to_numpy().astype(float), 1))[order].astype(np.uint64) + np.uint64(1), repeats.view(np.uint64)


def _counted(shingles: np.ndarray) -> np.ndarray:
    """Which shingles are counted over all texts."""
    return shingles >> np.uint64(62) == 0


def _first(shingles: np.ndarray, count: int, order: int, frequent: np.ndarray, level: np.ndarray,
           repeats: np.ndarray) -> np.ndarray:
    """The first ``count`` shingles, sorted by frequency level, then by a hash of their own in each order.

    Counted ones follow after all others.
    """
    key = mix(shingles ^ np.uint64(order * 0x51ED270B0F5A3C9D & (1 << 64) - 1)) >> np.uint64(6)
    often = repeats[(shingles >> np.uint64(6)) & np.uint64(REPEATED_WORDS - 1)] >> (shingles & np.uint64(63)) & np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        often = np.where(frequent[at] == shingles, level[at], often)
    key |= often << np.uint64(58)
    key[_counted(shingles)] |= np.uint64(1 << 63)
    if count < len(key):
        front = np.argpartition(key, count - 1)[:count]
        shingles, key = shingles[front], key[front]
    return shingles[np.argsort(key)]


def _single_shingles(sets: DataFrame) -> DataFrame:
    """How many of its ``counted`` shingles a ``text`` shares with no other: ``text`` and ``single``, if there are any."""
    owners = sets.select("text", F.explode("counted").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("text").alias("text"))
    return owners.where("n = 1").groupBy("text").agg(F.count("*").cast("int").alias("single"))


def _prefix_left(first: str) -> Column:
    """``first`` without the places that the ``single`` shingles of a text take before it.

    A counted shingle at its end means that the text has too few others; then all are kept.
    """
    whole = F.shiftrightunsigned(F.element_at(first, -1), 62) == 0
    return F.when(whole, F.col(first)).otherwise(F.slice(first, F.lit(1), F.greatest(F.lit(0), F.size(first) - F.col("single"))))


def _together(prefixes: DataFrame, percent: int) -> DataFrame:
    """Groups of ``id`` connected by shared ``shingle`` values within ``part``; ids that share none are left out.

    Sets whose sizes differ too much cannot be similar. So the sets that share a
    shingle are walked by size, and only runs without such a jump are connected.
    """
    by_size = W.partitionBy("part", "shingle").orderBy("n", "id")
    jump = F.coalesce(100 * F.lag("n").over(by_size) < percent * F.col("n"), F.lit(True))
    runs = prefixes.withColumn("_start", F.when(jump, F.col("id")))
    edges = runs.select(F.col("id").alias("a"), F.last("_start", True).over(by_size.rowsBetween(W.unboundedPreceding, 0)).alias("b"))
    return connected_components(edges)


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it has few rows of a few numbers each."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _links(ids: list[int], sides: list[bool], sets: list[np.ndarray], percent: int, across: bool) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all similar sets, and to how many each set is similar; ``across`` compares only sets of different sides."""
    sizes, side = np.array([len(s) for s in sets]), np.array(sides)
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    begin = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    known, times = every[begin], np.diff(begin, append=len(every))
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    out, similar = [], np.zeros(len(sets), np.int64)
    for i, own in enumerate(sets):
        at = np.searchsorted(known, own)
        at = at[times[at] > 1]
        n = times[at]
        if not len(at):
            continue
        common = np.bincount(owner[np.repeat(begin[at] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))[:i]
        near = 100 * common >= percent * (sizes[i] + sizes[:i] - common)
        if across:
            near &= side[:i] != side[i]
        similar[:i] += near
        similar[i] += np.count_nonzero(near)
        for j in np.flatnonzero(near).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                out.append((ids[i], ids[j]))
    return out, similar


def _compare(percent: int):
    """For ``mapInArrow`` over rows sorted by ``task``: links ``a``, ``b`` within each task, and for each ``a`` its number ``n`` of similar sets."""

    def run(batches):
        task, ids, sides, sets, seen = None, [], [], [], set()

        def links() -> pa.RecordBatch:
            found, similar = [], np.zeros(0, np.int64)
            if len(ids) > 1:
                _, one, other = task.rsplit("/", 2)
                found, similar = _links(ids, sides, sets, percent, one != other)
            counted = np.flatnonzero(similar).tolist()
            return pa.RecordBatch.from_pydict({
                "a": pa.array([x[0] for x in found] + [ids[i] for i in counted], pa.int64()),
                "b": pa.array([x[1] for x in found] + [None] * len(counted), pa.int64()),
                "n": pa.array([None] * len(found) + similar[counted].tolist(), pa.int64())})

        for batch in batches:
            shingles = batch.column("shingles")
            for i, (t, x, s) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("task", "id", "side")))):
                if t != task:
                    if len(ids) > 1:
                        yield links()
                    task, ids, sides, sets, seen = t, [], [], [], set()
                own = shingles[i].values.to_numpy().view(np.uint64).copy()
                row = x, hash(own.tobytes())
                if row in seen:  # a repeated row is no other text
                    continue
                seen.add(row)
                ids.append(x)
                sides.append(s)
                sets.append(own)
        yield links()

    return run


def link_documents(docs: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (``xxhash64``), ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, ``n_links``
    the number of different texts that are similar to the document's; those of
    texts with one ``doc_id`` are added up. Words are
    compared with A-Z in lower case; texts with equal words are one class and
    compared once. A text without words is linked with nothing; a shorter one
    than a shingle is one shingle. A row without ``doc_id`` gets the component
    of its class, or null. All links between different texts are found; groups
    with more than ``BLOCK_SHINGLES`` shingles are compared in pairs of blocks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, overlap))

    def digest(text: pa.Array) -> dict[str, pa.Array]:
        keys, sizes, firsts, counted = [], [], [], []
        for own, shingles in overlap.sets(text):
            keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            sizes.append(len(shingles))
            firsts.append(_first(shingles, overlap.prefix(len(shingles)), 0, *shared.value).view(np.int64) if len(shingles) else None)
            counted.append(shingles[_counted(shingles)].view(np.int64))
        return {"text_key": pa.array(keys, pa.binary()), "n_shingles": pa.array(sizes, pa.int64()), "first": pa.array(firsts, pa.list_(pa.int64())),
                "counted": pa.array(counted, pa.list_(pa.int64()))}

    rows = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("_text")).mapInArrow(
        map_columns(["_text"], digest, BATCH_ROWS), "doc_id long, text_hash long, text_key binary, n_shingles long, first array<long>, counted array<long>"), "jaccard")
    classes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("id"))
    one_each = rows.join(classes.withColumnRenamed("id", "doc_id"), ["doc_id", "text_key"]).select(
        F.xxhash64("text_key").alias("text"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "first", "counted")
    singles = _single_shingles(one_each)
    prefixes = cut_lineage(one_each.drop("counted").join(singles, "text", "left").fillna(0, ["single"]).withColumn("first", _prefix_left("first")).where(
        F.size("first") > 0), "jaccard")
    groups = _together(prefixes.select(F.lit(0).alias("part"), "id", "n", F.explode("first").alias("shingle")), overlap.percent).join(
        prefixes.groupBy(F.col("id").alias("node")).agg(F.min("single").alias("single")), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("part"), "single")

    def reread(text: pa.Array) -> dict[str, pa.Array]:
        sets = [s for _, s in overlap.sets(text)]
        orders = [[_first(s, overlap.prefix(len(s)), k, *shared.value).view(np.int64) if len(s) else [] for s in sets] for k in range(1, ORDERS)]
        made = {f"first{k}": pa.array(x, pa.list_(pa.int64())) for k, x in enumerate(orders, 1)}
        return made | {"shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))}

    arrays = "".join(f", first{k} array<long>" for k in range(1, ORDERS))
    sets = cut_lineage(docs.select("doc_id", F.col("text").alias("_text")).join(_small(groups), "doc_id").mapInArrow(
        map_columns(["_text"], reread, BATCH_ROWS), f"doc_id long, part long, single int{arrays}, shingles array<long>"), "jaccard").withColumnRenamed("doc_id", "id")
    parts = sets.select("id", "part")
    for k in range(1, ORDERS):
        firsts = sets.select("id", F.size("shingles").alias("n"), F.explode(_prefix_left(f"first{k}")).alias("shingle"))
        parts = _together(firsts.join(_small(parts), "id"), overlap.percent).select(F.col("node").alias("id"), F.col("component").alias("part"))
    sizes = sets.select("id", F.size("shingles").alias("n")).join(_small(parts), "id")
    blocks = sizes.groupBy("part").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (sets.select("id", "shingles").join(_small(parts.join(blocks, "part")), "id").withColumn("own", own)
             .select("id", "part", "shingles", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.concat_ws("/", "part", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     "id", (F.col("own") > F.col("other")).alias("side"), "shingles"))
    links = cut_lineage(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(overlap.percent), "a long, b long, n long"), "jaccard")
    found = connected_components(links.where("b IS NOT NULL").select("a", "b")).select(F.col("node").alias("id"), "component")
    similar = links.where("n IS NOT NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    of_class = classes.join(found.join(similar, "id"), "id", "left").select("text_key", F.coalesce("component", "id").alias("component_id"), "n_links")
    return (rows.drop("first", "counted").join(of_class, "text_key", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def without_near_copies(docs: DataFrame, overlap: Overlap = Overlap()) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component, once if its row is repeated.

    A row without ``doc_id`` stays unless its text has a copy that stays; texts
    without words all stay.
    """
    links = cut_lineage(link_documents(docs, overlap), "jaccard")
    gone = _small(links.where("n_shingles > 0 AND component_id IS NOT NULL AND NOT doc_id <=> component_id").select(F.col("doc_id").alias("gone_id"), "text_hash").distinct())
    repeated = links.where("n_shingles > 0").groupBy("doc_id").count().where("count > 1").limit(1).count()
    kept = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"]), "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept
