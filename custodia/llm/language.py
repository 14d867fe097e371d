"""Language identification with one bit-sliced Bloom filter for all languages.

Every slot of the filter holds a mask with one bit per language. A character
n-gram that is typical of a language sets that language's bit in its slots;
looking an n-gram up is one AND over its slots and yields every language that
contains it. A text's language is the one whose bit is set most often, after
the hits that a filter of that fill gives by chance are taken off.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.texts import map_columns, mix, schema_of, utf8_buffer

UNDETERMINED = "und"
GRAM_BYTES = 4
_LETTER = re.compile(r"[^\W\d_]")
_PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[i // 64, slot]`` has bit ``i % 64`` set when an n-gram of ``languages[i]`` hashes to the slot."""

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray  # per language, how often an unknown n-gram seems to be contained

    def contained_in(self, grams: np.ndarray) -> np.ndarray:
        a, b = _slots(grams, self.masks.shape[1])
        return self.masks[:, a] & self.masks[:, b]


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    """Which slots, or n-grams, have the bit of a language."""
    return masks[language // 64] >> np.uint64(language % 64) & np.uint64(1) > 0


def _slots(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    h = mix(grams.astype(np.uint64))
    return (h & np.uint64(size - 1)).astype(np.int64), ((h >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)


def _gram_pieces(column: pa.Array):
    """(first text, n-grams, their texts' indexes) of the lower-cased letters, piece by piece."""
    raw, offsets = utf8_buffer(pc.utf8_lower(column.cast(pa.string())))
    plain = np.full(256, 32, np.uint8)
    plain[97:123] = np.arange(97, 123)
    plain[128:] = np.arange(128, 256)
    for a in range(0, len(raw), _PIECE):
        b = plain[raw[a:a + _PIECE + GRAM_BYTES - 1]]
        if len(b) < GRAM_BYTES:
            return
        n = len(b) - GRAM_BYTES + 1
        gram = np.zeros(n, np.uint32)
        for k in range(GRAM_BYTES):
            gram = (gram << np.uint32(8)) | b[k:k + n]
        at = np.arange(a, a + n)
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = (offsets[text + 1] >= at + GRAM_BYTES) & (gram != 0x20202020)
        yield gram[whole], text[whole]


def _gram_counts(lang: pa.Array, text: pa.Array) -> dict[str, list]:
    codes = lang.dictionary_encode()
    names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for gram, of in _gram_pieces(text):
        keys, back = np.unique(np.concatenate([keys, code[of] << np.uint64(32) | gram]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, np.ones(len(gram))]), len(keys)).astype(np.int64)
    return {"lang": pa.array([names[k] for k in (keys >> np.uint64(32)).tolist()], pa.string()),
            "gram": (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), "n": counts}


def learn_languages(docs: DataFrame, max_rows: int = 40_000, min_share: float = 3e-5, rival_share: float = 0.2,
                    slots: int = 1 << 20) -> LanguageFilter:
    """Fit the filter on a sample of about ``max_rows`` labelled rows (``text``, ``lang``).

    An n-gram belongs to a language when it makes up ``min_share`` of its n-grams
    and at least ``rival_share`` of the share it has in any other language; so a
    few foreign passages do not count. At most 1 / ``min_share`` n-grams per
    language reach the driver. With no labelled text the filter knows no language.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    counts = (rows.mapInArrow(map_columns(["lang", "text"], _gram_counts), "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").where(F.col("n") >= min_share * F.col("total"))
    found = shares.select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toArrow().to_pandas()
    languages = tuple(sorted(found["lang"].unique()))
    masks = np.zeros((-(-len(languages) // 64), slots), np.uint64)
    if len(found):
        best = found.groupby("gram")["share"].transform("max")
        found = found[found["share"] >= rival_share * best]
    for i, lang in enumerate(languages):
        for at in _slots(found.loc[found["lang"] == lang, "gram"].to_numpy(), slots):
            masks[i // 64, at] |= np.uint64(1 << i % 64)
    fill = np.array([np.count_nonzero(_has(masks, i)) / slots for i in range(len(languages))])
    return LanguageFilter(languages, masks, fill**2)


def predict_language(docs: DataFrame, model: LanguageFilter, carry: list[Column]) -> DataFrame:
    """``carry`` columns of every row, with ``lang_pred`` and ``score`` (the winner's share of all corrected hits).

    A text that is null or has no letter is ``und`` with score 0. A text whose
    n-grams no language contains gets the first language with score 0, as do
    ties; with nothing learned every text is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.masks, model.chance))

    def judge(text: pa.Array) -> dict[str, list]:
        languages, masks, chance = shared.value
        known = LanguageFilter(languages, masks, chance)
        hits, total = np.zeros((len(languages), len(text))), np.zeros(len(text))
        for gram, of in _gram_pieces(text):
            if not len(of):
                continue
            low, held = of[0], known.contained_in(gram)
            total[low:of[-1] + 1] += np.bincount(of - low)
            for i in range(len(languages)):
                hits[i, low:of[-1] + 1] += np.bincount((of - low)[_has(held, i)], minlength=of[-1] + 1 - low)
        if languages:
            real = np.maximum(0, (hits - total * chance[:, None]) / (1 - np.minimum(chance, 0.999))[:, None])
            winner, of_all = real.argmax(0), real.sum(0)
            score = np.divide(real.max(0), of_all, out=np.zeros(len(text)), where=of_all > 0)
        spoken = [bool(languages) and x is not None and bool(_LETTER.search(x)) for x in text.to_pylist()]
        return {"lang_pred": [languages[winner[i]] if s else UNDETERMINED for i, s in enumerate(spoken)],
                "score": [float(score[i]) if s else 0.0 for i, s in enumerate(spoken)]}

    rows = docs.select(*carry, F.col("text").alias("_text"))
    return rows.mapInArrow(map_columns(["_text"], judge), schema_of(rows, "lang_pred string, score double"))
