"""Encoding and decoding with byte-pair merges, first in step, then through an index of pair positions.

The distinct words of a batch lie in one array of symbols. Each step merges the
pair of lowest rank in every word at once, which is all that most words need.
For longer ones an index maps the
rank of every mergeable pair to all places where the pair stands; the ranks
that occur are applied in ascending order, each at all its places at once, and
the places that a merge touches are filed under their new ranks.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.texts import distinct, map_columns, schema_of

_WORD_END = "</w>"
# Contractions, runs of letters, single digits and runs of other signs.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The characters of the Unicode property White_Space, which no token crosses.
_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_NEVER = np.int64(1 << 40)
# Steps in which all words merge together; longer words go on through the index.
_STEPS = 12


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def _every_second(at: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The places that merge: in a run like "aaa", where one place ``follows`` another, every second one from the left."""
    if not follows.any():
        return at
    index = np.arange(len(at))
    return at[(index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0]


@dataclass(frozen=True)
class WordBpe:
    """A word-end BPE vocabulary: lower-cased words, white space dropped."""

    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray  # symbol of each byte inside a word
    last: np.ndarray  # symbol of each byte at a word's end
    pairs: np.ndarray  # sorted left * size + right
    ranks: np.ndarray
    merged: np.ndarray  # by rank

    @classmethod
    def read(cls, text: str, merges: int | None = None) -> WordBpe:
        """From the JSON of a tokenizer file; ``merges`` keeps only the first ones."""
        spec = json.loads(text)
        vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        rules = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"][:merges]]
        tokens = [""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in (vocab | special).items():
            tokens[i] = token
        keys = np.array([vocab[a] * len(tokens) + vocab[b] for a, b in rules], np.int64)
        order, signs = np.argsort(keys), _byte_signs()
        return cls(tokens, special, np.array([vocab[s] for s in signs], np.int32), np.array([vocab[s + _WORD_END] for s in signs], np.int32),
                   keys[order], order, np.array([vocab[a + b] for a, b in rules], np.int32))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NEVER)

    def _merge_in_step(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols after up to ``_STEPS`` merges in each word, and the places of pairs that still merge; -1 ends a word."""
        rank = np.append(self.rank(symbol[:-1], symbol[1:]), _NEVER)
        for _ in range(_STEPS):
            ends = np.flatnonzero(symbol == -1)
            sizes = np.diff(ends, prepend=-1)
            lowest = np.minimum.reduceat(rank, ends - sizes + 1)
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank < _NEVER))
            if not len(at):
                break
            at = _every_second(at, np.diff(at, prepend=-2) == 1)
            symbol[at] = self.merged[rank[at]]
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            symbol, rank = symbol[left], rank[left]
            at -= np.arange(len(at))
            for near in (at, at[at > 0] - 1):
                rank[near] = self.rank(symbol[near], symbol[near + 1])
        return symbol, np.flatnonzero(rank < _NEVER)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids begin in them."""
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends = np.cumsum(sizes + 1) - 1  # a gap of -1 after each word keeps words apart
        data = np.frombuffer(b"\0".join(coded) + b"\0", np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1], symbol[ends] = self.last[data[ends - 1]], -1
        symbol, pairs = self._merge_in_step(symbol)
        after, before = np.arange(1, len(symbol) + 1, dtype=np.int32), np.arange(-1, len(symbol) - 1, dtype=np.int32)
        after[-1] = before[0] = len(symbol) - 1
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def file(at: np.ndarray) -> None:
            rank = self.rank(symbol[at], symbol[after[at]])
            found = rank < _NEVER
            at, rank = at[found], rank[found]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                r = int(rank[a])
                if r not in places:
                    heapq.heappush(active, r)
                places[r].append(at[a:b])

        file(pairs)
        while active:
            r = heapq.heappop(active)
            at = distinct(np.concatenate(places.pop(r)))
            at = at[self.rank(symbol[at], symbol[after[at]]) == r]
            if not len(at):
                continue
            at = _every_second(at, np.concatenate([[False], after[at[:-1]] == at[1:]]))
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[r], -2
            after[at] = after[gone]
            before[after[at]] = at
            file(distinct(np.concatenate([before[at], at])))
        left = symbol != -2
        ids = symbol[left]
        return ids[ids >= 0], np.concatenate([[0], np.cumsum(ids >= 0)[ids == -1]])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The tokens of each text, joined by blanks; ``bounds`` says where the ids of each begin and end."""
        shown = pa.array(self.tokens, pa.large_string()).take(pa.array(ids))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), shown), pa.scalar(" ", pa.large_string()))


def _runs(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _pieces(chunk: str, special: list[str]) -> list[str]:
    """The words of a chunk; special tokens stand for themselves."""
    cuts = [(chunk.find(s), s) for s in special if s in chunk] if "<|" in chunk else []
    if cuts:
        at, s = min(cuts)
        return [*_pieces(chunk[:at], special), s, *_pieces(chunk[at + len(s):], special)]
    if not chunk.isascii():
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")  # also at a word's end
    word = chunk.lower()
    return [word] if word.isalpha() else _PIECE.findall(word)


def _encode_chunks(bpe: WordBpe, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all chunks in a row and where each begins; every distinct word is merged once."""
    special = list(bpe.special)
    plain = pc.ascii_is_alpha(chunks)  # each of these is one word
    parts = [_pieces(c, special) for c in chunks.filter(pc.invert(plain)).to_pylist()]
    words = pa.concat_arrays([pc.ascii_lower(chunks.filter(plain)).cast(pa.large_string()), pa.array(chain.from_iterable(parts), pa.large_string())])
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(len(chunks) + 1, np.int64)
    words, other = words.dictionary_encode(), ~plain.to_numpy(zero_copy_only=False)
    count = np.ones(len(chunks), np.int64)
    count[other] = [len(p) for p in parts]
    first = np.cumsum(~other) - 1
    first[other] = len(chunks) - len(parts) + np.cumsum(count[other]) - count[other]
    known, word = words.dictionary.to_pylist(), words.indices.to_numpy()[_runs(first, count)]
    ids, starts = bpe.merge(known)
    begin, sizes = starts[:-1].copy(), np.diff(starts)
    for k, token in enumerate(special):
        if token in known:
            begin[known.index(token)], sizes[known.index(token)] = len(ids) + k, 1
    ids = np.concatenate([ids, list(bpe.special.values())]).astype(np.uint32)
    ends = np.concatenate([[0], np.cumsum(sizes[word])])
    return ids[_runs(begin[word], sizes[word])], ends[np.concatenate([[0], np.cumsum(count)])]


def encode_texts(bpe: WordBpe, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where those of each text begin and end."""
    split = pc.split_pattern_regex(text.fill_null(""), _WHITE_SPACE)
    chunks = split.flatten().dictionary_encode()
    ids, starts = _encode_chunks(bpe, chunks.dictionary)
    chunk = chunks.indices.to_numpy()
    sizes = np.diff(starts)[chunk]
    return ids[_runs(starts[chunk], sizes)], np.concatenate([[0], np.cumsum(sizes)])[split.offsets.to_numpy()]


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


# Enough texts for most words to repeat, few enough for a task's memory.
ROWS_AT_ONCE = 2000


def encode_documents(docs: DataFrame, tokenizer_file: str, carry: list[str], decode: bool = True, keep_text: bool = False) -> DataFrame:
    """``carry`` columns of every row with ``ids`` and ``decoded``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned
    32-bit integers, as training shards store them; ``decoded`` is the text
    that these ids stand for, left out without ``decode``. A null, empty or blank text has no ids. Special
    tokens written out in a text become their ids. With ``keep_text`` the text
    follows the carried columns as ``_text``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    loaded: list[WordBpe] = []

    def encode(text: pa.Array) -> dict[str, pa.Array]:
        if not loaded:
            loaded.append(WordBpe.read(shared.value))
        ids, bounds = encode_texts(loaded[0], text)
        made = {"ids": pack_ids(ids, bounds)}
        return made | {"decoded": loaded[0].decode(ids, bounds).cast(pa.string())} if decode else made

    rows = docs.select(*carry, F.col("text").alias("_text"))
    return rows.mapInArrow(map_columns(["_text"], encode, ROWS_AT_ONCE, keep_text),
                           schema_of(rows, "ids binary, decoded string" if decode else "ids binary", keep_text))
