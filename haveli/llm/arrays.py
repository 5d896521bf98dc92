"""Arrow text columns as flat numpy arrays, for operators that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of a batch: bytes ``data[start[i]:end[i]]``; text d has words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` of text in each, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            begun = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, begun + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets of the texts; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes that are not in the ``separators`` table, within each text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = ASCII_LOWER[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and the n + 1 offsets at which words start."""
    size = words.end - words.start
    before = np.concatenate([[0], np.cumsum(size)])
    to = before + np.arange(len(before))
    out = np.full(to[-1], 32, np.uint8)
    each = np.arange(before[-1])
    out[each + np.repeat(to[:-1] - before[:-1], size)] = words.data[each + np.repeat(words.start - before[:-1], size)]
    return out, to


_ODD = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}
_KEPT = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, ``n`` of them at least; tables up to a fixed size are kept."""
    if len(_POWERS.get(base, ())) >= n:
        return _POWERS[base]
    steps = np.full(max(n, 1 << 10), base, np.uint64)
    steps[0] = 1
    steps = np.cumprod(steps, dtype=np.uint64)
    if len(steps) <= _KEPT:
        _POWERS[base] = steps
    return steps


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def segment_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start[i]:end[i]]`` for each i, equal for equal contents wherever they lie."""
    if not len(values):
        return np.zeros(len(start), np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_ODD, len(values))[: len(values)], out=total[1:])
    inverse = _powers(pow(_ODD, -1, 1 << 64), len(values) + 1)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words, seed: int) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal to that of ``segment_hashes``.

    Powers are counted from each word's start, so no table grows with the text.
    """
    if not len(words.start):
        return np.zeros(0, np.uint64)
    table = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)
    size = words.end - words.start
    begins = np.cumsum(size) - size
    within = np.arange(begins[-1] + size[-1]) - np.repeat(begins, size)
    values = table[words.data[np.repeat(words.start, size) + within]]
    values *= _powers(_ODD, int(size.max()))[within]
    return mix(np.add.reduceat(values, begins) + size.astype(np.uint64))
