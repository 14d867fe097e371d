"""Finding benchmark items inside documents with SimHash fingerprints.

Documents are read through windows as long as the items. Every window and item
has a 64-bit fingerprint of its words. If two fingerprints differ in at most 15
bits, one of their eight blocks differs in at most one bit, so looking up each
block with every single bit flipped finds all such pairs. Their 5-word shingles,
weighted by how often they occur, then decide. Only windows that share at least
one shingle with an item are made: without one the similarity would be 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.storage import cut_lineage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 15
BLOCKS = 8
# Tables of numbers up to this length are sent to all tasks; longer ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _words(text: Column) -> Column:
    """Lower-cased runs without ASCII white space."""
    return F.filter(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    n = SHINGLE_WORDS
    return F.expr(f"if(size({words}) >= {n}, transform(sequence(1, size({words}) - {n - 1}), i -> xxhash64(slice({words}, i, {n}))), array())")


def _fingerprint(words: str) -> Column:
    """A bit is set when it is set in the hashes of more than half of the words."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (all, b) -> all | if(
        2 * aggregate({words}, 0, (n, w) -> n + getbit(xxhash64(w), b)) > size({words}), shiftleft(1L, b), 0L))""")


def _blocks(flips: bool) -> Column:
    masks = "array(0, 1, 2, 4, 8, 16, 32, 64, 128)" if flips else "array(0)"
    return F.explode(F.expr(f"""flatten(transform(sequence(0, {BLOCKS - 1}), k -> transform({masks}, m ->
        k * 256L + ((shiftrightunsigned(print, 8 * k) & 255L) ^ m))))"""))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``similarity`` and ``start_word`` of the best match of each document and item.

    ``text_hash`` (``xxhash64`` of the text) tells rows with equal or null ids
    apart. Similarity is the weighted Jaccard similarity of the 5-word shingles,
    0.8 or more. Null texts, texts and items under five words match nothing; a
    document shorter than an item is compared as a whole. Repeated rows give one match.
    """
    items = (benchmark.where("text IS NOT NULL").select("item_id", _words(F.col("text")).alias("words")).distinct()
             .where(F.size("words") >= SHINGLE_WORDS).withColumn("length", F.size("words")))
    seeds = items.select("length", F.posexplode(_shingles("words")).alias("offset", "shingle")).distinct()
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    shingles = texts.select("doc_id", "text_hash", _words(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.size("words").alias("n"), F.posexplode(_shingles("words")).alias("at", "shingle"))
    places = shingles.join(_small(seeds), "shingle").select(
        "doc_id", "text_hash", "length", F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("length"))).alias("start")).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("length", "start")).alias("places"))
    places = cut_lineage(places, "decontaminate")
    windows = (texts.join(_small(places.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "places")),
                          F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
               .select("doc_id", "text_hash", _words(F.col("text")).alias("all"), "places").distinct()
               .select("doc_id", "text_hash", "all", F.explode("places").alias("place"))
               .select("doc_id", "text_hash", F.col("place.length").alias("length"), F.col("place.start").alias("start"),
                       F.expr("slice(all, place.start + 1, place.length)").alias("words"))
               .withColumn("print", _fingerprint("words")))
    windows = cut_lineage(windows, "decontaminate")
    items = items.withColumn("print", _fingerprint("words"))
    place = ["doc_id", "text_hash", "length", "start", "print", F.col("words").alias("window")]
    near = (windows.select(*place, _blocks(True).alias("block"))
            .join(_small(items.select("item_id", "length", F.col("print").alias("item_print"), "words", _blocks(False).alias("block"))), ["length", "block"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "text_hash", "start", "item_id", "window", "words").distinct())
    key = ["doc_id", "text_hash", "start", "item_id"]
    counted = (near.select(*key, F.explode(F.concat(
                   F.transform(_shingles("window"), lambda x: F.struct(x.alias("shingle"), F.lit(1).alias("here"), F.lit(0).alias("there"))),
                   F.transform(_shingles("words"), lambda x: F.struct(x.alias("shingle"), F.lit(0).alias("here"), F.lit(1).alias("there"))))).alias("x"))
               .groupBy(*key, "x.shingle").agg(F.sum("x.here").alias("here"), F.sum("x.there").alias("there")))
    scored = counted.groupBy(*key).agg((F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start")))
    return (scored.where(F.col("similarity") >= MIN_SIMILARITY).groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best"))
            .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.start")).alias("start_word")))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns, nulls and repeated rows stay as they are."""
    found = _small(find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("found_in"), "text_hash").distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_in"]) & (F.xxhash64(docs["text"]) == found["text_hash"]), "left_anti")
