"""Phrases that occur far more often than their parts suggest, per language.

A longer phrase can only be frequent if all its parts are, so phrases grow by
one word a round. The corpus is kept as one sequence of phrase ids; two
neighbouring ids packed into 64 bits name the phrase that is one word longer.

Each task counts these packed phrases in a quotient filter. An invertible
permutation spreads them evenly; a phrase's upper bits, the quotient, say where
it is kept, and the whole rest, the remainder, is stored beside its count. So
nothing is lost, and the phrase can be computed back. Filters of all tasks are
sorted alike and merged quotient by quotient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.texts import Words, distinct, mix
from custodia.storage import cut_lineage

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
# A task gets at most so many phrases to look up at a time (64 MB); more of them take more passes.
TABLE_KEYS = 1 << 23
# Tokens that share a quotient, about.
_QUOTIENT_TOKENS = 1 << 17
_FOLD = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_DIVIDE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MULTIPLY
    return keys ^ (keys >> np.uint64(32))


def restore(keys: np.ndarray) -> np.ndarray:
    """The values before ``permute``."""
    keys = (keys ^ (keys >> np.uint64(32))) * _DIVIDE
    return keys ^ (keys >> np.uint64(32))


def _tally(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and the sum of ``n`` (or the number of times) for each."""
    order = np.argsort(keys, kind="stable") if n is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys)) if order is None else np.add.reduceat(n[order], first) if len(first) else n[:0]


def pack_filter(keys: np.ndarray, n: np.ndarray, bits: int) -> Iterator[dict[str, object]]:
    """A filter's sorted permuted keys and their counts as one row per quotient of ``bits`` bits, the remainders in whole bytes."""
    quotient = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(quotient, prepend=-1))
    width = 8 - bits // 8
    rest = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :width]
    narrow = n.astype(np.uint32)
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(keys)]):
        yield {"quotient": int(quotient[a]), "remainders": rest[a:b].tobytes(), "counts": narrow[a:b].tobytes()}


def unpack_filter(quotient: int, remainders: bytes, counts: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts of a row of ``pack_filter``."""
    width = 8 - bits // 8
    whole = np.zeros((len(remainders) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
    keys = whole.view(np.uint64).ravel()
    return keys | (np.uint64(quotient) << np.uint64(64 - bits)), np.frombuffer(counts, np.uint32).astype(np.int64)


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows as one array, and where each row ends in it."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    ids = np.frombuffer(data, np.uint32, (at[-1] - at[0]) // 4, at[0]) if data is not None else np.zeros(0, np.uint32)
    return ids, (at[1:] - at[0]) // 4


def _rows(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``ids`` as packed rows; of several zeros in a row only the first is kept, and no empty row."""
    keep = ids != 0
    keep[1:] |= ids[:-1] != 0
    ends = distinct(np.concatenate([[0], np.cumsum(keep)[ends - 1]])) if len(ids) else np.zeros(1, np.int64)
    packed = np.ascontiguousarray(ids[keep], np.uint32)
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(packed)]).cast(pa.binary())


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Each id packed with the next one; 0 where either is 0, and at the end."""
    after = np.append(ids[1:], np.uint32(0)) if len(ids) else ids
    return np.where((ids != 0) & (after != 0), (ids.astype(np.uint64) << np.uint64(32)) | after, np.uint64(0))


def _pair_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, ends = _sequence(batch.column(0))
    return _pairs(ids), ends


def count_pairs(ids: DataFrame, bits: int, min_count: int) -> DataFrame:
    """``key`` and ``n`` of all pairs of neighbouring ids that occur ``min_count`` times or more, counted in quotient filters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        schema = pa.schema([("quotient", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary())])

        def rows() -> Iterator[pa.RecordBatch]:
            made = list(pack_filter(keys, n, bits))
            for a in range(0, len(made), 10_000):
                yield pa.RecordBatch.from_pylist(made[a:a + 10_000], schema=schema)

        for batch in batches:
            pairs = _pairs(_sequence(batch.column(0))[0])
            more, times = _tally(permute(pairs[pairs != 0]))
            keys, n = _tally(np.concatenate([keys, more]), np.concatenate([n, times]))
            if len(keys) > 1 << 22:
                yield from rows()
                keys, n = keys[:0], n[:0]
        yield from rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts = None, []

        def whole() -> Iterator[pa.RecordBatch]:
            if parts:
                keys, n = _tally(*(np.concatenate(x) for x in zip(*parts)))
                often = n >= min_count
                yield pa.RecordBatch.from_pydict({"key": restore(keys[often]).view(np.int64), "n": n[often]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["quotient"] != at:
                    yield from whole()
                    at, parts = row["quotient"], []
                parts.append(unpack_filter(row["quotient"], row["remainders"], row["counts"], bits))
        yield from whole()

    filters = ids.mapInArrow(count, "quotient long, remainders binary, counts binary")
    return filters.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(merge, "key long, n long")


def number_keys(keys: DataFrame) -> DataFrame:
    """The rows with ``id``, counted from 1 without gaps in the order of ``key``."""
    ranges = cut_lineage(keys.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "phrases")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return cut_lineage(ranges.withColumn("place", place).join(starts, "range").withColumn("id", F.col("start") + F.col("place")).drop("range", "start", "place"), "phrases")


def replace_by_ids(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], numbered: DataFrame) -> DataFrame:
    """The sequences of keys that ``keys_of`` finds in ``rows``, as packed ids of ``numbered``; 0 stands for other keys.

    The keys go to the tasks in parts of ``TABLE_KEYS``, one pass each.
    """
    total = numbered.count()
    firsts = range(0, max(total, 1), TABLE_KEYS)
    for first in firsts:
        part = numbered.where(F.col("id").between(first + 1, first + TABLE_KEYS)).select("key").toArrow()["key"].to_numpy()
        shared = rows.sparkSession.sparkContext.broadcast(np.sort(part))

        def look_up(batches: Iterator[pa.RecordBatch], first=first, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if first:
                    ids, ends = _sequence(batch.column(0))
                    keys, ids = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64), ids.copy()
                else:
                    keys, ends = keys_of(batch)
                    keys, ids = keys.view(np.int64), np.zeros(len(keys), np.uint32)
                table = shared.value
                if len(table) and len(keys):
                    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
                    found = (table[at] == keys) & (keys != 0)
                    ids[found] = at[found] + first + 1
                if first == firsts[-1]:
                    yield pa.RecordBatch.from_arrays([_rows(ids, ends)], ["ids"])
                else:
                    cuts = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
                    yield pa.RecordBatch.from_pydict({"ids": [ids[a:b].tobytes() for a, b in cuts], "keys": [keys[a:b].tobytes() for a, b in cuts]})

        rows = cut_lineage(rows.mapInArrow(look_up, "ids binary" if first == firsts[-1] else "ids binary, keys binary"), "phrases")
    return rows


def _word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word and its text's language, with 0 between pieces and after each text; and where texts end."""
    names = batch.column(0).dictionary_encode()
    # Spread once more, or the word "de" of language "es" would have the key of the word "es" of language "de".
    code = mix(np.array([x[0] if len(x) else 0 for x in Words(names.dictionary, fold=False, separators=b"")], np.uint64) ^ _MULTIPLY)
    found = Words(batch.column(1), separators=b" \t" + BREAKS)
    text = np.repeat(np.arange(len(found)), np.diff(found.bounds))
    keys = mix(found.hashes ^ code[names.indices.to_numpy()][text]) if len(text) else found.hashes
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    piece = np.searchsorted(np.flatnonzero(is_break[found.raw]), found.starts)
    new = np.flatnonzero((np.diff(piece) != 0) & (np.diff(text) == 0)) + 1
    places = np.concatenate([new, found.bounds[1:]])
    order = np.argsort(places, kind="stable")
    is_end = np.concatenate([np.zeros(len(new), bool), np.ones(len(found), bool)])[order]
    return np.insert(keys, places[order], 0), (places[order] + np.arange(1, len(places) + 1))[is_end]


def _grow(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """The phrases named by ``pairs`` of neighbouring ``shorter`` ones.

    ``starts`` holds the counts of a phrase's first word, first two words and so on; ``ends`` those of its last words.
    """
    first = shorter.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("begin"), "starts")
    last = shorter.select(F.col("id").alias("tail"), F.substring_index("phrase", " ", -1).alias("word"), "ends")
    ids = pairs.select("id", "n", F.shiftrightunsigned("key", 32).alias("head"), F.col("key").bitwiseAND(0xFFFFFFFF).alias("tail"))
    return ids.join(first, "head").join(last, "tail").select(
        "id", "head", "tail", "lang", F.concat_ws(" ", "begin", "word").alias("phrase"), "n",
        F.array_append("starts", F.col("n")).alias("starts"), F.array_append("ends", F.col("n")).alias("ends"))


def _worst_cut(size: int, total: Column) -> Column:
    """``score``, ``k``, ``l`` and ``r`` of the cut of a phrase of ``size`` words that suggests it least."""
    exact = lambda c: c.cast("decimal(18,0)")

    def cut(k: int) -> Column:
        left, right = F.col("starts")[k - 1], F.col("ends")[size - k - 1]
        score = F.call_function("div", exact(F.col("n") * 1000) * exact(total), exact(left) * exact(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*map(cut, range(1, size))))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of every language.

    ``docs`` holds ``text`` and ``lang`` (null: ``und``). Words are lower-cased
    (A-Z) and end at blanks and tabs; phrases do not reach over punctuation or
    line breaks. ``n`` is the number of all words of the language, ``a`` that of
    the phrase, ``l`` and ``r`` those of its parts at the cut with the lowest
    ``score``, floor(1000 a n / (l r)). A phrase that only occurs inside one
    longer phrase is left out. Ranks follow score, count and phrase. Null and
    empty texts have no words; every copy of a text counts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    word = F.explode(F.split(F.translate("text", *_FOLD), "[ \t.,;:!?\n\x0B\f\r]+"))
    words = cut_lineage(texts.select("lang", word.alias("phrase")).where("phrase <> ''").groupBy("lang", "phrase").agg(F.count("*").alias("n")), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    bits = int(np.clip(np.log2(max(1, totals.agg(F.sum("total")).first()[0] or 0) / _QUOTIENT_TOKENS), 1, 24))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _ = _word_keys(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys[::2].view(np.int64))], [*batch.schema.names, "key"])

    level = number_keys(words.where(F.col("n") >= min_count).mapInArrow(key, "lang string, phrase string, n long, key long"))
    ids = replace_by_ids(texts, _word_keys, level)
    levels = [level.select("id", "lang", "phrase", "n", F.array("n").alias("starts"), F.array("n").alias("ends"))]
    for size in range(2, max_words + 1):
        pairs = number_keys(count_pairs(ids, bits, min_count))
        levels.append(cut_lineage(_grow(levels[-1], pairs), "phrases"))
        if size < max_words:
            ids = replace_by_ids(ids, _pair_keys, pairs)
    found = []
    for size, own in enumerate(levels[1:], 2):
        if size < max_words:
            longer = levels[size].select(F.explode(F.array("head", "tail")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("outer"))
            own = own.join(longer, "id", "left").where("outer IS NULL OR outer < n")
        found.append(own.join(totals, "lang").select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), _worst_cut(size, F.col("total")).alias("cut")))
    rows = reduce(DataFrame.unionByName, found).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
