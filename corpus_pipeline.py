"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes all documents that the one before has kept and is stored
before the next begins. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import bpe, decontaminate, jaccard, quality, toxicity
from custodia.sources.tables import read_table
from custodia.storage import cut_lineage


def _nested(docs: DataFrame) -> DataFrame:
    """Each row as its ``text`` and one ``document`` with all other columns, so that none can clash with a stage's own."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document"), "text")


def _columns(docs: DataFrame, replaced: tuple[str, ...] = ()) -> list[Column]:
    """The columns of ``docs`` again, from what an operator made of its nested rows."""
    return [F.col("_text").alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c not in replaced]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that fail the quality rules of their language and source."""
    judged = quality.judge_quality(_nested(docs), ["document"], "document.lang", "document.source", keep_text=True)
    return judged.where("kept").select(*_columns(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model rejects; it learns from the labelled documents."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(_nested(docs), model, [F.col("document")], keep_text=True).where("predicted = 0").select(*_columns(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return jaccard.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    return decontaminate.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the packed token ids, their number and the text that they decode to; like-named columns are replaced."""
    tokens = bpe.encode_documents(_nested(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["document"], keep_text=True)
    return tokens.select(*_columns(docs, ("ids", "n_tokens", "decoded")), "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus")
    return docs
