"""The corpus operators on small rows, all of them made up for these tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custodia.llm import bpe, decontaminate, html, jaccard, language, lm, quality, sharding, texts, toxicity, urls

ODD = [None, "", "  \n", "a", "É", "x" * 5000, "word " * 3000]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, stock: int = 3000) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(stock)}" for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_word_hashes_follow_words_across_pieces(monkeypatch):
    monkeypatch.setattr(texts, "PIECE_BYTES", 7)
    rows = [*ODD, "Aa aA\tb\vb é", " é b"]
    seen = {}
    for t, own in zip(rows, texts.Words(pa.array(rows))):
        expected = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        assert len(own) == len(expected)
        assert all(seen.setdefault(w, h) == h for w, h in zip(expected, own.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_languages_are_learned_and_odd_texts_are_defined(spark):
    stock = {"aa": "lorem dolor amet ipsum", "bb": "quick brown jumps lazy"}
    rows = [(i, " ".join(random.Random(i).choices(stock[k].split(), k=30)), k) for i in range(60) for k in stock]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 40"))
    got = language.predict_language(docs.where("doc_id >= 40"), model, [F.col("lang")]).collect()
    assert got and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language.predict_language(odd, model, []).collect()} == {("und", 0.0)}
    none = language.learn_languages(docs.where("false"))
    assert language.predict_language(docs.limit(1), none, []).first().lang_pred == "und"


def test_quality_counts_and_limits(spark):
    clean = [(i, " ".join(words(i, 80))) for i in range(300)]
    marked = [(1000, " ".join(f"{w}###" for w in words(5, 80))), (1001, "one two three " * 40), (1002, "a b c\nx\n\na b c\nx #")]
    got = {r.doc_id: r for r in quality.judge_quality(table(spark, clean + marked + [(2000 + i, t) for i, t in enumerate(ODD)]), ["doc_id", "lang", "source"]).collect()}
    assert len(got) == 310 and all(got[i].kept for i, _ in clean)
    assert not got[1000].base_failed and not got[1000].kept
    assert got[1001].base_failed and got[1001].n_repeat_words == 120
    r = got[1002]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (9, 9, 1, 1, 8)
    assert got[2000].n_words == 0 and got[2004].word_chars == 1
    assert quality.judge_quality(table(spark, []), ["doc_id", "lang", "source"]).count() == 0


def test_shards_are_gapless_and_one_more_only_takes(spark):
    docs = table(spark, [(i, "é" * (i % 3) or None) for i in range(2000)])
    for n in (1, 8, 11):
        got = sharding.place_in_shards(docs, n).collect()
        for s in range(n):
            own = sorted(r.slot for r in got if r.shard == s)
            assert own == list(range(len(own))) and len(own) > 1000 / n
        assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {n}


def test_weight_change_moves_rows_only_into_its_subtree(spark):
    tree = sharding.shard_tree(8)
    heavier = (((tree[0][0][0], (1, 3.0)), tree[0][1]), tree[1])
    rows = spark.range(3000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).collect()
    assert all(r.b < 4 for r in rows if r.a != r.b) and any(r.a != r.b for r in rows)


def test_ids_equal_those_of_the_tokenizers_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    signs = [*"aAbsS'tdmrveE \n\t01.,!<|>éßİΣς日\x1c\x85\xa0\u0301", "hello", "aaaa", "<|endoftext|>", "<|startoftext|>"]
    r = random.Random(4)
    rows = [*ODD, *("".join(r.choices(signs, k=r.randrange(50))) for _ in range(2000))]
    known = Tokenizer.from_file(tokenizer_file)
    got = {x.doc_id: x for x in bpe.encode_documents(table(spark, list(enumerate(rows))), tokenizer_file, ["doc_id"]).collect()}
    for i, t in enumerate(rows):
        ids = known.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_scores_match_word_counts_and_probabilities_add_up(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 3)
    monkeypatch.setattr(lm, "STEPS", 5)
    docs = table(spark, [(0, "a b b"), (1, "B c"), (2, None), (3, "zz " * 100)])
    got = {r.doc_id: r for r in lm.score_documents(docs, docs.where("doc_id < 3"), tokenizer_file, [F.col("doc_id")]).collect()}
    counts = Counter({"a": 1, "b": 3, "c": 1, "end": 3})
    for i, own in enumerate((["a", "b", "b", "end"], ["b", "c", "end"], ["end"], ["zz"] * 100 + ["end"])):
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (8 + 2.5)) for w in own))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), 8)
        assert got[i].score < 0
    model = lm.train_model(packed(spark, [np.arange(40) % 7]), 20, 19)
    one = np.array([3, 1])
    assert sum(10 ** (model.score([np.append(one, t)])[0] - _end(model, np.append(one, t))) for t in range(20)) == pytest.approx(10 ** (model.score([one])[0] - _end(model, one)), rel=1e-3)


def packed(spark, ids):
    return spark.createDataFrame([(np.asarray(x, "<u4").tobytes(),) for x in ids], "ids binary")


def test_attention_model_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(lm, "STEPS", 5)
    rows = [[i % 50, 50 + i % 7, 60 + i] for i in range(6000)]
    model = lm.train_model(packed(spark, rows).repartition(5), 6100, 6099)
    counts = np.bincount(np.concatenate([*rows, [6099] * 6000]), minlength=6100) + 0.5
    assert np.exp(model.share) == pytest.approx(counts / np.bincount(model.group, counts)[model.group], rel=1e-4)
    assert len({model.group[i] for i in range(60, 6060)}) == 1 and model.group[0] != model.group[60]
    usual, never = model.score([np.array([3, 53, 63]), np.array([53, 3, 63])])
    assert usual > never + 1


def test_gradients_tell_how_the_loss_changes():
    r = np.random.default_rng(2)
    shapes = {k: (lm.WIDTH, lm.WIDTH) for k in ("query", "key", "value", "mix")} | {
        "embed": (lm.CLASSES, lm.WIDTH), "place": (lm.WINDOW, lm.WIDTH), "out": (lm.WIDTH, lm.CLASSES), "pair": (lm.CLASSES, lm.CLASSES)}
    weights = {k: (r.standard_normal(s) * 0.5).astype(np.float32) for k, s in shapes.items()}
    x, y = r.integers(0, lm.CLASSES, (2, 8, lm.WINDOW))
    counts = r.random(x.shape) < 0.7

    def loss(changed):
        model = lm.AttentionModel(weights | changed, None, None, 0)
        return -model.next_class(model.attend(x)["h"][counts], x[counts], y[counts])[0].astype(float).mean()

    for k, g in lm.AttentionModel(weights, None, None, 0).gradients(x, y, counts).items():
        size = np.linalg.norm(g)
        step = np.float32(0.01 / size) * g
        assert (loss({k: weights[k] + step}) - loss({k: weights[k] - step})) / 0.02 == pytest.approx(size, rel=0.02)


def _end(model, ids) -> float:
    """The log10 probability that a text ends after ``ids``."""
    x, y, counts, _ = model.windows([ids])
    x, y, once = model.group[x], y, counts
    logp, _ = model.next_class(model.attend(x)["h"][once], x[once], model.group[y[once]])
    return float((logp[-1] + model.share[y[once][-1]]) / np.log(10))


def test_benchmark_items_are_found_when_edited_and_clean_texts_are_left(spark):
    item = words(1, 40)
    edited = [*item[:20], "changed", *item[20:]][1:]
    rows = [(1, " ".join(words(2, 50) + item + words(3, 50))), (2, " ".join(words(4, 9) + [w.upper() for w in item])), (3, " ".join(words(5, 200))),
            (4, " ".join(words(6, 70) + item[:20])), (5, " ".join(item[:36])), *((10 + i, t) for i, t in enumerate(ODD))]
    docs = table(spark, rows + [rows[0], (None, rows[0][1])])
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words"), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_benchmark_items(docs, bench).collect()}
    assert set(got) == {(1, 7), (2, 7), (5, 7), (None, 7)} and got[1, 7].similarity == 1 and got[1, 7].start_word == 50
    kept = decontaminate.without_benchmark_items(docs, bench)
    assert kept.columns == docs.columns and kept.count() == 2 + len(ODD)
    near = decontaminate.find_benchmark_items(table(spark, [(1, " ".join(edited))]), bench).collect()
    assert not near or near[0].similarity >= 0.8


def test_visible_text_lays_out_blocks_lists_and_tables():
    page = """<title>no</title><p>one<p>two<br>three &amp; <span hidden>no</span>four<ol start=2><li>x<li>y</ol>
    <table><tr><th>Name<th>N<tr><td>longer<td>2</table><div style="display: none">no<p>no</div><script>no</script>end"""
    assert html.visible_text(page) == "one\n\ntwo\nthree & four\n\n2. x\n3. y\n\nName    N\nlonger  2\n\nend"
    assert [html.visible_text(x) for x in (None, "", "<div>" * 5000 + "x", "a < b")] == ["", "", "x", "a < b"]


@pytest.mark.parametrize("page, text", [
    ("<ul><li hidden>a<li>b<li>c</ul>", "- b\n- c"), ('<div><p style="display:none">x<p>y</div>z', "y\n\nz"),
    ("<table><tr hidden><td>a<tr><td>b</table>", "b"), ("<ul><li>a<template><li>x</template>b</ul>", "- ab"),
    ("<ul><li>a<section hidden><ul><li>x<li>y</ul></section>b</ul>", "- a\nb"), ("<p>a<button hidden><p>x</button>b", "ab"),
    ("<html><head><title>t</title><meta charset=utf-8><p>a<p>b", "a\n\nb"), ("<head><title>t</title>\n a <b>b</b>", "a b"),
    ("<head><noscript><img alt=x></noscript><style>x</style></head><body>a", "a"), ("<head><noscript>x<body>a", "a"),
])
def test_hidden_elements_and_heads_end_where_browsers_end_them(page, text):
    assert re.sub("\n +", "\n", html.visible_text(page)) == text


@pytest.mark.parametrize("page, text", [
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>.", "so x=2."),
    ("<p>a<svg><defs><text>no</text></defs><title>no</title><metadata/><path/><text>b</text><text>c</text></svg>d", "a\nb\nc\nd"),
    ("a<textarea>\nb <i>c</i>\nd &amp; e</textarea>f", "a b <i>c</i>\nd & e f"), ("<textarea hidden>a<p></textarea>b", "b"),
    ("a<select><option disabled>b<option>c<option>d</select>e", "a c e"), ("<select><option>b<option selected hidden>c</select>", "c"),
    ("<select multiple><option>b<option hidden>x<option>c</select>", "b\nc"), ("a<select></select><option>b", "ab"),
    ("<select><optgroup label=x><option>b</optgroup><option selected>c", "c"),
])
def test_formulas_drawings_and_fields_show_their_text(page, text):
    assert html.visible_text(page) == text


@pytest.mark.parametrize("block", [300, 1 << 21])
def test_similar_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    r, rows = random.Random(9), []
    for g in range(12):
        base = words(g, 60 + g)
        for _ in range(8):
            own = list(base)
            for _ in range(r.randrange(4)):
                own[r.randrange(len(own))] = f"n{r.random()}"
            rows.append((r.randrange(10**6), " ".join(own)))
    rows += [(10**7 + i, t) for i, t in enumerate(ODD + ["A", "a  b c", "a b C"])]
    docs = table(spark, rows + [(None, rows[0][1]), rows[0]])
    sets = {}
    for i, t in rows:
        own = (t or "").lower().split()
        sets[i] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            break
    got = jaccard.link_documents(docs, jaccard.Overlap(4, 85)).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got if x.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(got) == len(rows) + 2
    texts_of = {i: tuple((t or "").lower().split()) for i, t in rows}
    similar = {i: {texts_of[j] for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])} - {texts_of[i]} for i in sets}
    assert {x.doc_id: x.n_links for x in got if x.doc_id is not None} == {i: len(x) for i, x in similar.items()}
    assert max(map(len, similar.values())) > 2


def test_toxic_words_are_learned(spark):
    # "badword" stands for an insult.
    rows = [(i, " ".join(words(i, 40) + ["badword"] * (i % 4 == 0))) for i in range(400)]
    docs = table(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels), [F.col("doc_id")]).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    assert all(got[1000 + i].predicted == 0 for i in range(len(ODD)))


def test_url_rules(spark):
    rows = {"http://a.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "x://b.com/fr/#a": ("b.com", "/fr/", "com/fr/", "allow"), "x://b.org?/": ("b.org", "", None, "allow"),
            "http://cheap-pills.net/a": ("cheap-pills.net", "/a", None, "block"), None: ("", "", None, "allow"), "a/b": ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert got == dict(enumerate(rows.values()))


def test_a_filter_holds_more_languages_than_a_mask_word_has_bits(spark):
    # made-up languages, each with letters in an order of its own
    letters = "abcdefghijklmnopqrstuvwxyz"
    speak = lambda i, seed: " ".join("".join(random.Random(i).sample(letters, 26))[k:k + 6] for k in random.Random(seed).choices(range(20), k=40))
    rows = [(i * 3 + k, speak(i, k), f"l{i:02}", "s", None) for i in range(70) for k in range(3)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.learn_languages(docs)
    assert len(model.languages) == 70
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs, model, [F.col("doc_id")]).collect()}
    assert got == {r[0]: r[2] for r in rows}


def test_texts_to_learn_from_are_told_by_a_table_or_a_condition(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(lm, "STEPS", 5)
    docs = table(spark, [(0, "a b b"), (1, "B c"), (2, None), (3, "a zz, c " * 50), (None, "b")])
    by_table, by_condition = ({r.doc_id: r for r in lm.score_documents(docs, training, tokenizer_file, [F.col("doc_id")]).collect()}
                              for training in (docs.where("doc_id < 3"), F.col("doc_id") < 3))
    for i, one in by_table.items():
        assert by_condition[i][:4] == one[:4]
        assert by_condition[i][4:] == pytest.approx(one[4:], rel=1e-2)
    assert len(by_condition) == 5


def test_long_words_merge_like_short_ones(spark, tokenizer_file):
    from tokenizers import Tokenizer

    r = random.Random(5)
    rows = ["".join(r.choices("aehinorst", k=n)) for n in (1, 2, 9, 60, 700, 3000)] + ["a" * n for n in range(1, 40)]
    known = Tokenizer.from_file(tokenizer_file)
    for x in bpe.encode_documents(table(spark, list(enumerate(rows))), tokenizer_file, ["doc_id"]).collect():
        assert np.frombuffer(x.ids, "<u4").tolist() == known.encode(rows[x.doc_id], add_special_tokens=False).ids
