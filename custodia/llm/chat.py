"""Conversations as training texts with marked turns and a loss mask.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. ``read_turns`` is the parser of that grammar.
Every turn is written, read back and compared with its source. Where they
differ, as with texts that hold control strings themselves, the turn is escaped
and compared again: each ``<|`` gets a backslash, and each ``<\\|`` one more, so
that the parser gets the exact text back. Other turns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break inside an escaped role, as the first line break ends a role.
_BREAK = "<|br|>"


def unescape(text: Column) -> Column:
    """What was written before ``_escape``: one backslash less in each ``<\\|``."""
    return F.regexp_replace(text, F.lit(r"<\\(\\*+)\|"), F.lit("<$1|"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*+)\|"), F.lit(r"<$1\\|"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``; null if it breaks the grammar."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.lit(2**31 - 1))
        return F.struct(unescape(F.replace(role, F.lit(_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    def legal(piece: Column) -> Column:
        return piece.startswith(START) & (F.instr(F.substring(piece, 2, 2**31 - 1), START) == 0) & piece.contains("\n") & ~piece.contains("<|im_end|>")

    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.when(F.forall(turns, legal) & (F.element_at(pieces, -1) == ""), F.transform(turns, turn))


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments`` of every conversation; the joined segments are its training text.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Rows are ordered by ``turn`` (nulls first), then role and text;
    repeated rows are turns of their own. A null role or text is empty.
    ``segments`` is ``array<struct<text, loss>>``: a model learns to write those
    with ``loss``, which are the texts of the assistant's turns.
    """
    source = F.struct(F.col("role"), F.col("text"))
    escaped = F.struct(F.replace(_escape(F.col("role")), F.lit("\n"), F.lit(_BREAK)).alias("role"), _escape(F.col("text")).alias("text"))

    def same(kept: Column) -> Column:
        return F.coalesce(read_turns(_written(kept["role"], kept["text"])) == F.array(source), F.lit(False))

    rows = turns.select("conv_id", "turn", *(F.make_valid_utf8(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")))
    kept = F.when(same(source), source).when(same(escaped), escaped).otherwise(F.raise_error(F.lit("a turn cannot be read back")))
    rows = rows.select("conv_id", F.struct("turn", kept.alias("kept"), (F.col("role") == "assistant").alias("loss")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def segments(row: Column) -> Column:
        head, no = F.concat(F.lit(START), row["kept"]["role"], F.lit("\n")), F.lit(False)
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (head, no), (row["kept"]["text"], row["loss"]), (F.lit(END), no))))

    return whole.select("conv_id", F.flatten(F.transform("rows", segments)).alias("segments"))
