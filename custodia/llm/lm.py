"""Scoring texts with a small attention model and with word counts of the corpus.

The model reads subword ids. It predicts the class of the next subword from the
ones before it, by masked self-attention plus a table of neighbouring classes;
a subword's share within its class completes its probability. Classes, shares
and the table are counted over the whole corpus. The attention weights are
trained on all of it: each task fits them to its texts, and their mean over all
tasks is where the next round begins. Texts are read in overlapping windows:
each token counts once, in the window where it has the most context before it.

The word counts cover the whole corpus. The most frequent words travel to the
tasks; the others are looked up by a join.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.bpe import WordBpe, encode_documents, encode_texts, pack_ids
from custodia.llm.texts import Words, map_columns, schema_of
from custodia.storage import cut_lineage

CLASSES = 128
WIDTH = 16
WINDOW = 32
STRIDE = 24
# Each text is learned from in one of the rounds.
ROUNDS = 3
# Steps to train for at least; a small corpus is gone through several times for them.
STEPS = 800
STEP_WINDOWS = 64
FREQUENT_WORDS = 1 << 17
_END_WORD = np.uint64(0x656E64)
_BATCH_WINDOWS = 64
_BATCH_TOKENS = 500_000
_BATCH_TEXTS = 500 * ROUNDS
_SCALE = np.float32(WIDTH**-0.5)
_BEFORE = np.tri(WINDOW, dtype=np.float32)
_ONES = np.ones(CLASSES, np.float32)


def _neighbours(n: np.ndarray) -> np.ndarray:
    """The number of each subword as a neighbour, from its count: the most frequent have their own, the others share the last."""
    near = np.full(len(n), CLASSES - 1)
    near[np.argsort(-n, kind="stable")[:CLASSES - 1]] = np.arange(min(len(n), CLASSES - 1))
    return near


def _classes(n: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """A class for every subword id: subwords with like neighbours share one, rare and unseen ones the last.

    ``n`` counts each subword, ``traits`` the neighbours on both sides of each.
    """
    out = np.full(len(n), CLASSES - 1)
    by_count = np.argsort(-n, kind="stable")
    alone, seen = by_count[:CLASSES // 4], by_count[CLASSES // 4:np.count_nonzero(n > 1)]
    out[alone[n[alone] > 1]] = np.arange(np.count_nonzero(n[alone] > 1))
    if len(seen):
        x = np.sqrt(traits[seen], dtype=np.float32)
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
        first, count = CLASSES // 4, CLASSES - 1 - CLASSES // 4
        centres = x[np.linspace(0, min(len(seen) - 1, 4 * count), count).astype(int)]
        for _ in range(12):
            of = (x @ centres.T).argmax(1)
            for k in range(count):
                if (of == k).any():
                    centre = (x[of == k] * n[seen][of == k, None]).sum(0)
                    centres[k] = centre / np.linalg.norm(centre)
        out[seen] = first + of
    return out


def _exp(x: np.ndarray) -> None:
    """Replace ``x`` by its exponentials, of 60 at most."""
    if x.max(initial=0) > 60:
        np.minimum(x, 60, out=x)
    np.exp(x, out=x)


def _sums(rows: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class; they are sorted by it."""
    out = np.zeros((CLASSES, rows.shape[1]), np.float32)
    ones = np.ones(len(rows), np.float32)
    ends = np.searchsorted(group, np.arange(CLASSES + 1))
    if rows.shape[1] <= WIDTH:  # wide rows add up faster in products
        seen = np.flatnonzero(np.diff(ends))
        out[seen] = np.add.reduceat(rows, ends[seen])
        return out
    ends = ends.tolist()
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        if a < b:
            np.matmul(ones[a:b], rows[a:b], out=out[k])
    return out


@dataclass
class AttentionModel:
    """``weights`` by name; ``group`` and ``share`` hold the class and log share of each subword id."""

    weights: dict[str, np.ndarray]
    group: np.ndarray
    share: np.ndarray
    end: int

    def attend(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """What masked self-attention makes of each place of a batch of windows; ``a`` adds up to ``total``."""
        w = self.weights
        e = w["embed"][x]
        e += w["place"]
        flat = e.reshape(-1, WIDTH)
        q, k, v = ((flat @ m).reshape(e.shape) for m in (w["query"] * _SCALE, w["key"], w["value"]))
        a = q @ k.transpose(0, 2, 1)
        _exp(a)
        a *= _BEFORE
        total = (a.reshape(-1, WINDOW) @ _ONES[:WINDOW] + np.float32(1e-30)).reshape(*x.shape, 1)
        o = a @ v
        o /= total
        return {"e": e, "q": q, "k": k, "v": v, "a": a, "total": total, "o": o, "h": e + (o.reshape(-1, WIDTH) @ w["mix"]).reshape(e.shape)}

    def next_class(self, h: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of class ``y`` after ``x`` at each place, and those of all classes times a factor."""
        z = h @ self.weights["out"]
        z += self.weights["pair"].take(x, 0)
        own = z.ravel().take(np.arange(0, z.size, CLASSES) + y)
        _exp(z)
        return own - np.log(z @ _ONES), z

    def gradients(self, x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss over the places that count changes with each weight."""
        w, f = self.weights, self.attend(x)
        flat = lambda t: t.reshape(-1, t.shape[-1])
        at = np.flatnonzero(counts)
        at = at[np.argsort(x.ravel()[at].astype(np.uint16), kind="stable")]
        h, before, after = flat(f["h"]).take(at, 0), x.ravel()[at], y.ravel()[at]
        _, dz = self.next_class(h, before, after)
        dz *= (np.float32(1 / len(at)) / (dz @ _ONES))[:, None]
        dz.ravel()[np.arange(0, dz.size, CLASSES) + after] -= np.float32(1 / len(at))
        dh = np.zeros_like(f["h"])
        flat(dh)[at] = dz @ w["out"].T
        do = (flat(dh) @ w["mix"].T).reshape(dh.shape)
        do /= f["total"]
        ds = do @ f["v"].transpose(0, 2, 1)
        ds -= (flat(do * f["o"]) @ _ONES[:WIDTH]).reshape(*x.shape, 1)
        ds *= f["a"]
        dq, dk, dv = flat(ds @ f["k"]), flat(ds.transpose(0, 2, 1) @ f["q"]), flat(f["a"].transpose(0, 2, 1) @ do)
        dq *= _SCALE
        de = flat(dh) + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        e = flat(f["e"]).T
        order = np.argsort(x.ravel().astype(np.uint16), kind="stable")
        return {"embed": _sums(de.take(order, 0), x.ravel()[order]), "place": de.reshape(dh.shape).sum(0), "query": e @ dq, "key": e @ dk,
                "value": e @ dv, "mix": flat(f["o"]).T @ flat(dh), "out": (dz.T @ h).T, "pair": _sums(dz, before)}

    def windows(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, next ids, which places count, and the text of each window; every token counts once."""
        sizes = np.array([len(d) + 1 for d in docs])
        count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        text = np.repeat(np.arange(len(docs)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        stream = np.concatenate([x for d in docs for x in ([self.end], d)] + [[self.end]]).astype(np.int64)
        at = (number * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < sizes[text][:, None]
        at = np.minimum(at + (np.cumsum(sizes) - sizes)[text][:, None], len(stream) - 2)
        return stream[at], stream[at + 1], inside & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - STRIDE)), text

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text, given as subword ids, with its end."""
        x, y, counts, text = self.windows(docs)
        total = np.zeros(len(docs))
        for a in range(0, len(x), _BATCH_WINDOWS):
            part = slice(a, a + _BATCH_WINDOWS)
            once, before = np.flatnonzero(counts[part]), self.group[x[part]]
            after = y[part].ravel()[once]
            logp, _ = self.next_class(self.attend(before)["h"].reshape(-1, WIDTH).take(once, 0), before.ravel()[once], self.group[after])
            total += np.bincount(text[part][once // WINDOW], logp + self.share[after], len(docs))
        return total / np.log(10)


def _token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The ids of all texts, of a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_TEXTS):
            yield [np.frombuffer(x, "<u4").astype(np.int64) for x in batch.column(0).slice(start, _BATCH_TEXTS).to_pylist()]


def _count(texts: DataFrame, end: int, size: int, keys: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """How often each number below ``size`` is among the ``keys`` of all subwords and their next ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int32)
        for docs in _token_ids(batches):
            stream = np.concatenate([[end], *(np.append(d, end) for d in docs)])
            for own in keys(stream[:-1], stream[1:]):
                np.add.at(n, own, np.int32(1))  # of the same type, which is many times faster
        at = np.flatnonzero(n).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"at": at, "n": n[at].astype(np.int64)})

    found = texts.mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def _named(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The weights that lie in a row in ``flat``, by name and in the shapes of ``like``."""
    ends = np.cumsum([w.size for w in like.values()])
    return {k: part.reshape(w.shape) for (k, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


def _in_a_row(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()], dtype=np.float32)


@dataclass
class _Descent:
    """Weights in a row on their way down the gradients, with running means of these and of their squares."""

    weights: np.ndarray
    rate: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    step: int = 0

    def move(self, g: np.ndarray) -> None:
        self.step += 1
        self.mean += np.float32(0.1) * (g - self.mean)
        g *= g
        g -= self.square
        g *= np.float32(0.01)
        self.square += g
        np.sqrt(self.square, out=g)
        g *= np.float32((1 - 0.99**self.step) ** -0.5)
        g += np.float32(1e-8)
        np.divide(self.mean, g, out=g)
        g *= self.rate
        g *= np.float32(1 / (1 - 0.9**self.step))
        self.weights -= g


def _fit(model: AttentionModel, docs: list[np.ndarray], repeats: int, descent: _Descent, random: np.random.Generator) -> int:
    """Move the weights along the gradients of all windows of ``docs``, and return how many there are."""
    x, y, counts, _ = model.windows(docs)
    x, y = model.group[x], model.group[y]
    for _ in range(repeats):
        order = random.permutation(len(x))
        for a in range(0, len(x), STEP_WINDOWS):
            rows = order[a:a + STEP_WINDOWS]
            gradients = model.gradients(x[rows], y[rows], counts[rows])
            descent.move(_in_a_row({k: gradients[k] for k in model.weights}))
    return len(x)


def _train_round(texts: DataFrame, model: AttentionModel, number: int, repeats: int, rate: float) -> None:
    """Replace the weights by the mean of those that the tasks reach, each on its part of the round's texts."""
    shared = texts.sparkSession.sparkContext.broadcast(vars(model))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value["weights"]
        reached = _in_a_row(start)
        own = AttentionModel(**shared.value | {"weights": _named(reached, start)})
        rates = _in_a_row({k: np.full(w.shape, rate * (0.1 if k == "pair" else 1)) for k, w in start.items()})
        descent, random = _Descent(reached, rates, np.zeros_like(reached), np.zeros_like(reached)), np.random.Generator(np.random.PCG64(number))
        seen = 0
        for docs in _token_ids(batches):
            docs = docs[number::ROUNDS]
            part = np.cumsum([len(d) for d in docs]) // _BATCH_TOKENS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(docs)]
            seen += sum(_fit(own, docs[a:b], repeats, descent, random) for a, b in zip(cuts, cuts[1:]) if a < b)
        if seen:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(reached), dtype=np.int32), "value": reached.astype(float) * seen, "n": np.full(len(reached), seen)})

    found = texts.mapInArrow(train, "at int, value double, n long").groupBy("at").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow().sort_by("at")
    values = found["value"].to_numpy().astype(np.float32)
    if len(values):
        model.weights = _named(values, model.weights)


def train_model(texts: DataFrame, size: int, end: int, rate: float = 4e-3) -> AttentionModel:
    """Fit on all ``texts``, whose only column packs subword ids below ``size``; ``end`` closes a text."""
    n = _count(texts, end, size, lambda before, after: [after])
    near = _neighbours(n)
    traits = _count(texts, end, size * 2 * CLASSES, lambda before, after: [
        after * 2 * CLASSES + near[before], (before * 2 + 1) * CLASSES + near[after]])
    group = _classes(n, traits.reshape(size, 2 * CLASSES))
    share = np.log((n + 0.5) / np.bincount(group, n + 0.5, CLASSES)[group]).astype(np.float32)
    pairs = _count(texts, end, CLASSES**2, lambda before, after: [group[before] * CLASSES + group[after]]).reshape(CLASSES, CLASSES).astype(float)
    pairs += 5 * (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    unused = np.bincount(group, minlength=CLASSES) == 0  # no probability is left to classes without subwords
    random = np.random.Generator(np.random.PCG64(1))
    small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    model = AttentionModel({
        "embed": small(CLASSES, WIDTH), "place": small(WINDOW, WIDTH), "query": small(WIDTH, WIDTH), "key": small(WIDTH, WIDTH),
        "value": small(WIDTH, WIDTH), "mix": small(WIDTH, WIDTH), "out": small(WIDTH, CLASSES),
        "pair": np.where(unused, -1e4, np.log(pairs / pairs.sum(1, keepdims=True))).astype(np.float32)}, group, share, end)
    repeats = -(-STEPS * STEP_WINDOWS * STRIDE // max(int(n.sum()), STEP_WINDOWS * STRIDE))
    for number in range(ROUNDS):
        _train_round(texts, model, number, repeats, rate * (1 - number / ROUNDS) ** 2)
    return model


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash, A-Z in lower case) and ``n`` over all texts, with one end per text."""

    def count(text: pa.Array) -> dict[str, np.ndarray]:
        every = np.sort(np.concatenate([Words(text).hashes, np.full(len(text), _END_WORD)]))
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
        return {"word": every[first].view(np.int64), "n": np.diff(first, append=len(every))}

    return (docs.select(F.col("text").alias("_text")).mapInArrow(map_columns(["_text"], count), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def score_documents(docs: DataFrame, training: DataFrame | Column, tokenizer_file: str, carry: list[Column]) -> DataFrame:
    """``carry`` columns of every row with the scores of its whole text.

    ``training`` holds the texts to learn from, or is the condition that tells
    them among ``docs``; then each text is encoded only once.

    ``n_tokens`` counts its words and its end, ``n_known`` those that ``training``
    has, ``train_tokens`` all of ``training``. ``base_score`` is the log10
    probability by word counts (0.5 added to each, one word kept for the
    unknown), ``score`` that of the attention model, which is fitted on all of
    ``training``. A null text is empty: only its end counts.
    """
    spark = docs.sparkSession
    among = isinstance(training, Column)
    counts = cut_lineage(count_words(docs.where(training) if among else training), "word-counts")
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    known = WordBpe.read(vocabulary)
    share = tokens + 0.5 * (words + 1)
    shared = spark.sparkContext.broadcast((vocabulary, frequent["word"].to_numpy(), np.log10((frequent["n"].to_numpy() + 0.5) / share)))
    loaded: list[WordBpe] = []

    def read(text: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        vocabulary, word, logp = shared.value
        if not loaded:
            loaded.append(WordBpe.read(vocabulary))
        found = Words(text)
        own = np.insert(found.hashes, found.bounds[1:], _END_WORD).view(np.int64)
        sizes = np.diff(found.bounds) + 1
        of = np.repeat(np.arange(len(text)), sizes)
        at = np.minimum(np.searchsorted(word, own), max(0, len(word) - 1))
        usual = word[at] == own if len(word) else np.zeros(len(own), bool)
        n_known = np.bincount(of[usual], minlength=len(text))
        rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes - n_known)]), pa.int32()), pa.array(own[~usual]))
        return {"row": np.arange(len(text)) + int.from_bytes(os.urandom(7), "little"), "n_tokens": sizes, "known": n_known,
                "part": np.bincount(of[usual], logp[at[usual]], len(text)).astype(float), "rest": rest, "ids": pack_ids(*encode_texts(loaded[0], text))}

    rows = docs.select(*carry, (training if among else F.lit(False)).alias("_learn"), F.col("text").alias("_text"))
    rows = cut_lineage(rows.mapInArrow(map_columns(["_text"], read, _BATCH_TEXTS), schema_of(
        rows, "row long, n_tokens long, known long, part double, rest array<long>, ids binary")), "lm")
    texts = rows.where("_learn").select("ids") if among else cut_lineage(encode_documents(training, tokenizer_file, [], decode=False), "lm")
    model = spark.sparkContext.broadcast(vars(train_model(texts, len(known.tokens), known.special["<|endoftext|>"])))

    def score(ids: pa.Array) -> dict[str, np.ndarray]:
        own = AttentionModel(**model.value)
        parts = (ids.slice(a, 200).to_pylist() for a in range(0, len(ids), 200))
        return {"score": np.concatenate([np.zeros(0), *(own.score([np.frombuffer(x, "<u4") for x in part]) for part in parts)])}

    scored = rows.drop("_learn", "rest")
    scored = cut_lineage(scored.mapInArrow(map_columns(["ids"], score), schema_of(scored, "score double")), "lm")
    rest = (rows.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / share)).alias("more"), F.count("n").alias("also")))
    kept = [f"`{f.name}`" for f in docs.select(*carry).schema.fields]
    return scored.join(rest, "row", "left").select(
        *kept, "n_tokens", (F.col("known") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
