"""Span detection and redaction against a brute-force scan of the same rules."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from custodia.functions import pii
from custodia.plans import text as tx

ALNUM = regex.compile(r"[\p{L}\p{Nd}]")


def brute_spans(text):
    """Leftmost start, then rule order, then longest end; every candidate slice is tried."""
    if not text:
        return []
    out, p, n = [], 0, len(text)
    compiled = [(c, regex.compile(pat)) for c, pat in pii.RULES]
    while p < n:
        found = None
        if p == 0 or not ALNUM.match(text[p - 1]):
            for cat, rx in compiled:
                if cat == "NAME":
                    if not text[:p].endswith(pii.NAME_PHRASE):
                        continue
                    rx = regex.compile(r"[^.,]+")
                for end in range(n, p, -1):
                    if end < n and ALNUM.match(text[end]):
                        continue
                    if rx.fullmatch(text[p:end]):
                        found = (p, end, cat, text[p:end])
                        break
                if found:
                    break
        if found:
            out.append(found)
            p = found[1]
        else:
            p += 1
    return out


# Made-up sentences for the test, with personal data in many shapes.
ODD = [
    None, "", "   ",
    "Bonjour, je m'appelle Zoé Ménier. Mon e-mail: zoé.ménier@exemple.fr, tél +33 6 12 34 56 78.",
    "Carte 4970 1012 3456 7890 puis 4970101234567890x et NIR 2 90 01 33 063 001 11 ; SSN 123-45-6789.",
    "IBAN FR76 3000 6000 0112 3456 7890 189, fixe 01 23 45 67 89, IP 192.168.0.1. Passeport 12AB34567.",
    "Né le 03/04/1985 ou le 3 avril 1985, j'ai 42 ans, 3500 euros, 12 rue de la Paix, Paris. FEMME homme femmes",
    "je m'appelle femme. 1234567890123 et x1234567890123 🙂 +44 20 7946 0958",
    "emoji 👍🏽 avant 06 12 34 56 78 et après 😀 06 12 34 56 78",
]


def _spans(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = df.select("id", pii.pii_spans(F.col("t")).alias("s"), pii.redact(F.col("t")).alias("r")).collect()
    return {r.id: ([(s.start, s.end, s.category, s.text) for s in r.s], r.r) for r in rows}


def test_odd_texts_match_brute_force(spark):
    got = _spans(spark, ODD)
    for i, t in enumerate(ODD):
        assert got[i][0] == brute_spans(t), t


def test_redaction_round_trip(spark):
    got = _spans(spark, ODD)
    for i, t in enumerate(ODD):
        spans, red = got[i]
        if t is None:
            assert red is None
            continue
        rebuilt, pos = [], 0
        for s, e, c, x in spans:
            label = f"[{c}]"
            j = red.index(label, pos)
            rebuilt.append(red[pos:j] + x)
            pos = j + len(label)
        assert "".join(rebuilt) + red[pos:] == t


def test_transcripts_match_brute_force(spark, tiny):
    tab = pq.read_table(f"{tiny}/transcripts.parquet", columns=["ticket_id", "transcription"]).to_pylist()
    short = [r for r in tab if r["transcription"] is None or len(r["transcription"]) < 1500]
    got = _spans(spark, [r["transcription"] for r in short])
    for i, r in enumerate(short):
        assert got[i][0] == brute_spans(r["transcription"]), r["ticket_id"]


def test_selected_categories_keep_other_spans(spark):
    df = spark.createDataFrame([("NIR 190013306300111 et carte 4970101234567890, mail a@b.fr",)], "t string")
    out = df.select(pii.redact(F.col("t"), tx.SELECTED_CATEGORIES)).first()[0]
    assert out == "NIR [NATIONAL_ID] et carte [PAYMENT_CARD], mail a@b.fr"


def test_sentiment_lexicon(spark):
    # made-up sentences for the test
    df = spark.createDataFrame([(1, "Merci, merci ! Mais problème."), (2, "probleme sans accent"), (3, None)],
                               "id int, t string")
    mean, hits = tx.lexicon_sentiment(F.col("t"))
    got = {r.id: (r.m, r.h) for r in df.select("id", mean.alias("m"), hits.alias("h")).collect()}
    assert got[1][1] == 3 and got[1][0] == pytest.approx((0.6 + 0.6 - 0.5) / 3)
    assert got[2] == (0.0, 0)
    assert got[3][0] is None


# Made-up runs of the characters that e-mail addresses may hold, with other personal data inside them.
RUNS = [
    "a-b-c-12AB34567-d", "x-foo@bar.fr", "42 ans-foo@bar.fr", "a-٣-foo@bar.fr", "٣foo@bar.fr", "--+33 6 12 34 56 78", "a.b.c.", "..a@b", "a@b.c-é@d.fr",
    "femme-homme-x", "rouge-femme.a@b.fr", "1.2.3.4-5", "-----", "a_1234567890123%b", "a-b é-1 ans", "12 rue X.foo@bar.fr", "je m'appelle -a.", "a-b٣c-d@e.fr g",
]


def test_runs_with_other_data_match_brute_force(spark):
    got = _spans(spark, RUNS)
    for i, t in enumerate(RUNS):
        assert got[i][0] == brute_spans(t), t


@pytest.mark.parametrize("part", ["a-", "-", "ab_", "é+"])
def test_long_tokens_take_linear_time(spark, part):
    text = "Mail a@b.fr " + part * (1_000_000 // len(part)) + " et 42 ans"
    df = spark.createDataFrame([(text,)], "t string")
    started = time.monotonic()
    assert df.select(pii.redact(F.col("t"))).first()[0] == text.replace("a@b.fr", "[EMAIL]").replace("42 ans", "[AGE]")
    assert time.monotonic() - started < 20
