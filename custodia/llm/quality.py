"""Quality rules whose limits follow each language and source.

A mergeable quantile sketch per language and source summarises every ratio
that marks junk. The limit of a ratio lies far above the group's median,
measured by the spread below the median, so junk that makes up less than half
of a group does not move it. Small groups use their language's merged sketch,
small languages that of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.texts import Words, distinct, map_columns, schema_of, windows
from custodia.storage import cut_lineage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_ROWS = 200
SPREADS = 4.0
# What each ratio may exceed the median by in any group.
MARGINS = {"symbol_ratio": 0.03, "upper_ratio": 0.2, "dup_line_ratio": 0.35, "repeat_ratio": 0.35}

_SPACE = b" \t\n\x0b\x0c\r"
_STARTS = np.array([b not in _SPACE and not 128 <= b < 192 for b in range(256)])
_SYMBOL = np.array([b in b"[#*$%&|<>]"[1:-1] for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_MEASURES = "n_words long, word_chars long, n_symbols long, n_upper long, n_lines long, n_dup_lines long, n_repeat_words long"


def _repeated_words(words: np.ndarray) -> int:
    """Words that lie in a 3-word window which occurs twice or more."""
    if len(words) < 4:
        return 0
    seen = windows(words, 3)
    if len(distinct(seen)) == len(seen):
        return 0
    _, back, counts = np.unique(seen, return_inverse=True, return_counts=True)
    inside, twice = np.zeros(len(words), bool), counts[back] > 1
    for k in range(3):
        inside[k:k + len(seen)] |= twice
    return int(np.count_nonzero(inside))


def _measure(text: pa.Array) -> dict[str, list]:
    words = Words(text, fold=False)
    raw, at = words.raw, words.offsets.tolist()
    out: dict[str, list] = {x.split()[0]: [] for x in _MEASURES.split(", ")}
    for a, b, own in zip(at, at[1:], words):
        part = raw[a:b]
        lines = [x for x in part.tobytes().split(b"\n") if x.strip(_SPACE)]
        for name, n in zip(out, (len(own), np.count_nonzero(_STARTS[part]), np.count_nonzero(_SYMBOL[part]),
                                 np.count_nonzero(_UPPER[part]), len(lines), len(lines) - len(set(lines)), _repeated_words(own))):
            out[name].append(int(n))
    return out


def measure_quality(docs: DataFrame, carry: list[str], keep_text: bool = False) -> DataFrame:
    """``carry`` columns of every row (and ``_text`` with ``keep_text``) with counts over its whole ``text`` (null: no words)."""
    rows = docs.select(*carry, F.col("text").alias("_text"))
    return rows.mapInArrow(map_columns(["_text"], _measure, keep=keep_text), schema_of(rows, _MEASURES, keep_text))


def _limits(sketches: DataFrame) -> list:
    """For each ratio a column with its limit, from the row's sketches."""
    at = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    return [(at(r, 0.5) + F.lit(SPREADS) * (at(r, 0.5) - at(r, 0.1)) + F.lit(m)).alias(r) for r, m in MARGINS.items()]


def judge_quality(docs: DataFrame, carry: list[str], lang: str = "lang", source: str = "source", keep_text: bool = False) -> DataFrame:
    """Every row's ``carry`` columns, counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words lie in repeated
    3-word windows. ``kept``: not failed, and no ratio above the limit of the
    row's language and source. Null languages and sources are groups as well;
    an empty table gives no rows. ``lang`` and ``source`` name columns or fields
    of ``carry``. The counts are stored once, as limits and verdicts both read them.
    """
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measured = cut_lineage(measure_quality(docs, carry, keep_text).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                           | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))), "quality")
    rows = measured.withColumn("_group", F.struct(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                                                  F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")))
    rows = rows.withColumn("_ratios", F.struct(
        ratio("n_symbols", "word_chars").alias("symbol_ratio"), ratio("n_upper", "word_chars").alias("upper_ratio"),
        ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"), ratio("n_repeat_words", "n_words").alias("repeat_ratio")))
    by_source = rows.where(~F.col("base_failed")).groupBy("_group").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(f"_ratios.{r}").alias(r) for r in MARGINS))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in MARGINS)]
    by_lang = by_source.groupBy(F.col("_group.lang").alias("_lang")).agg(*merged)
    overall = by_source.groupBy().agg(*merged).where("n > 0")
    limits = (by_source.select("_group", "n", F.struct(*_limits(by_source)).alias("own"))
              .join(by_lang.select("_lang", F.col("n").alias("lang_n"), F.struct(*_limits(by_lang)).alias("of_lang")),
                    F.col("_group.lang") == F.col("_lang"))
              .join(F.broadcast(overall.select(F.lit(1).alias("_one"), F.struct(*_limits(overall)).alias("of_all"))), F.lit(1) == F.col("_one"))
              .select("_group", F.when(F.col("n") >= MIN_GROUP_ROWS, F.col("own"))
                      .when(F.col("lang_n") >= MIN_GROUP_ROWS, F.col("of_lang")).otherwise(F.col("of_all")).alias("_limits")))
    within = F.lit(True)
    for r in MARGINS:
        within &= F.coalesce(F.col(f"_ratios.{r}") <= F.col(f"_limits.{r}"), F.lit(True))
    return (rows.join(limits, "_group", "left").withColumn("kept", ~F.col("base_failed") & within)
            .drop("_group", "_ratios", "_limits"))
