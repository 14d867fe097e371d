"""Vectorised word hashing over Arrow text columns.

Operators that compare words look at 64-bit hashes of them. The hashes of a
whole Arrow batch are computed by numpy straight from the UTF-8 buffer, piece
by piece, so the working memory stays a small multiple of the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 18
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_TABLE = 1 << 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _random_odd(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PLACE = _random_odd(_TABLE, 7)
_BYTE = _random_odd(256, 11)
_JOIN = _random_odd(64, 13)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them (nulls are empty)."""
    if pa.types.is_null(column.type):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers faster than ``numpy.unique``, which hashes them."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


class Words:
    """Hashes of the words of each text of a column.

    A word is a run of bytes that are not separators: white space by default,
    every ASCII character but letters and digits with ``letters_only``. A-Z
    count as a-z with ``fold``. ``stem`` keeps only that many first bytes.
    ``starts`` tells where each word begins in ``raw``, the bytes of all texts.
    """

    def __init__(self, column: pa.Array, fold: bool = True, letters_only: bool = False, stem: int | None = None, separators: bytes = _SPACES):
        keep = np.ones(256, bool)
        if letters_only:
            keep[:128] = [chr(c).isalnum() for c in range(128)]
        else:
            keep[list(separators)] = False
        value = _BYTE.copy()
        if fold:
            value[65:91] = value[97:123]
        self.raw, self.offsets = utf8_buffer(column)
        raw, begin = self.raw, np.zeros(len(self.raw) + 1, bool)
        begin[self.offsets[:-1]] = True
        hashes, starts, a = [], [], 0
        while a < len(raw):
            b = self._cut(raw, begin, keep, a)
            inside = keep[raw[a:b]]
            first = inside.copy()
            first[1:] &= ~inside[:-1] | begin[a + 1:b]
            at = np.flatnonzero(first)
            if len(at):
                place = np.arange(at[0], b - a, dtype=np.int32)
                place -= np.repeat(at.astype(np.int32), np.diff(at, append=b - a))
                h = value[raw[a + at[0]:b]] * _PLACE[place & (_TABLE - 1)]
                if b - a > _TABLE:
                    h *= ((place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1))
                h[~inside[at[0]:]] = 0
                if stem:
                    h[place >= stem] = 0
                hashes.append(mix(np.add.reduceat(h, at - at[0])))
                starts.append(at + a)
            a = b
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @staticmethod
    def _cut(raw, begin, keep, a: int) -> int:
        """Where a piece that starts at ``a`` may end without splitting a word."""
        b, step = a + PIECE_BYTES, 1 << 12
        while b < len(raw):
            near = np.flatnonzero(~keep[raw[b:b + step]] | begin[b:min(b + step, len(raw))])
            if len(near):
                return b + int(near[0])
            b += step
        return len(raw)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield self.hashes[a:b]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter non-empty text is one run as a whole."""
    n = len(words)
    if not n:
        return words
    if n < size:
        return mix(np.array([(words * _JOIN[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64))
    h = words[:n - size + 1] * _JOIN[0]
    for k in range(1, size):
        h += words[k:n - size + 1 + k] * _JOIN[k]
    return mix(h)


def schema_of(rows: DataFrame, made: str, keep: bool = False) -> StructType:
    """The schema of ``rows`` with its last column, the text that a task reads, replaced or followed (``keep``) by the ``made`` columns."""
    return StructType([*rows.schema.fields[:None if keep else -1], *StructType.fromDDL(made).fields])


def map_columns(inputs: list[str], compute: Callable[..., dict[str, object]], rows: int | None = None, keep: bool = False):
    """A function for ``mapInArrow`` that replaces the ``inputs`` columns by what ``compute`` returns for them, or adds it with ``keep``.

    With ``rows``, ``compute`` sees no more than that many rows at a time, which bounds what it holds in memory.
    """

    def run(batches):
        for whole in batches:
            for start in range(0, len(whole), rows or len(whole) or 1):
                batch = whole.slice(start, rows)
                columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if keep or n not in inputs}
                made = compute(*(batch.column(batch.schema.get_field_index(n)) for n in inputs))
                columns |= {n: x if isinstance(x, pa.Array) else pa.array(x) for n, x in made.items()}
                yield pa.RecordBatch.from_pydict(columns)

    return run
