"""Phrase mining against a plain count of all phrases, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from custodia.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string"


def brute_phrases(docs, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            w = [x for x in re.split("[ \t]", piece) if x]
            totals[lang] += len(w)
            own.update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: n for p, n in own.items() if len(p) > 1 and n >= min_count}
        covered = {q[i:i + k] for q in often for k in range(2, len(q)) for i in range(len(q) - k + 1) if often[q] >= own[q[i:i + k]]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("table_keys", [phrases.TABLE_KEYS, 7])
def test_phrases_equal_a_plain_count(spark, monkeypatch, table_keys):
    monkeypatch.setattr(phrases, "TABLE_KEYS", table_keys)
    monkeypatch.setattr(phrases, "_QUOTIENT_TOKENS", 10)
    r = random.Random(2)
    some = ["New York city", "a b a b a", "É é", "the", "x" * 5000, "of", "the end.", "  z", "one\ttwo", "q\x0bq", "", "!"]
    docs = [(" ".join(r.choice(some) for _ in range(r.randrange(12))), r.choice(["en", "en", "fr", None, "und"])) for _ in range(150 if table_keys > 7 else 40)]
    docs += [(None, "en"), ("", None), ("copied words all over", "de"), ("copied words all over", "de"), ("copied words all over", "de")]
    got = phrases.mine_phrases(spark.createDataFrame([(i, t, lang, "extra") for i, (t, lang) in enumerate(docs)], DOCS), 3, top=40)
    assert sorted(tuple(x) for x in got.collect()) == brute_phrases(docs, 3, 40)


def test_words_that_name_a_language_are_words_like_others(spark):
    docs = [(text, lang) for lang in ("en", "fr", "de", None) for text in ["en fr de und", "fr fr en de"] * 3 + ["de en"] * 2]
    got = phrases.mine_phrases(spark.createDataFrame([(i, t, lang, "") for i, (t, lang) in enumerate(docs)], DOCS), 3)
    assert sorted(tuple(x) for x in got.collect()) == brute_phrases(docs, 3, 2000)


def test_empty_table_has_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 24])
def test_filters_lose_nothing(bits):
    keys = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 500, dtype=np.uint64)
    assert (phrases.restore(phrases.permute(keys)) == keys).all()
    keys.sort()
    back = [phrases.unpack_filter(*row.values(), bits) for row in phrases.pack_filter(keys, np.arange(500), bits)]
    assert (np.concatenate([k for k, _ in back]) == keys).all() and (np.concatenate([n for _, n in back]) == np.arange(500)).all()
