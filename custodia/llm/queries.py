"""The operators applied to whole tables of a folder, each ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import bpe, chat, decontaminate, html, jaccard, language, lm, phrases, quality, repair, sharding, toxicity, urls
from custodia.sources.tables import read_table


def _held_out(parts: int, remainder: int) -> Column:
    """Whether a document belongs to the part that models must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~_held_out(5, 0)))
    return language.predict_language(docs, model, [F.col("doc_id"), _held_out(5, 0)]).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"), ["doc_id", "lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed in eight shards."""
    return sharding.place_in_shards(read_table(spark, folder, "documents"), 8)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs.where(~_held_out(3, 1)), read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, [F.col("doc_id"), _held_out(3, 1)])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judge_urls(read_table(spark, folder, "pages"))


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    return bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file or _tokenizer_file(), ["doc_id"]).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose 4-word shingles overlap by 85 percent or more, and how many texts each is similar to."""
    return jaccard.link_documents(read_table(spark, folder, "documents"), jaccard.Overlap(4, 85)).select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, its place and the similarity."""
    return decontaminate.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html.extract_text(read_table(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Log10 probabilities of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    return lm.score_documents(docs, ~_held_out(5, 1), tokenizer_file or _tokenizer_file(), [F.col("doc_id"), _held_out(5, 1)])


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Checksums of every conversation's turns and of what a model learns from, read back from the training text."""
    made = chat.format_conversations(turns).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])), "").alias("learned"))
    read = made.withColumn("turns", chat.read_turns(F.col("formatted")))
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """What was wrong with every conversation, the cheapest edits and a checksum of the repaired turns."""
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair.repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(each, "\n"), 256)).drop("turns")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))
