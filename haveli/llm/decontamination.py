"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every ``window`` consecutive words of a benchmark item are a test string;
an item with fewer words is one. Scanning looks at the last two words of
the place where a test string could end. A table tells how far the next
possible end lies, so most words are never looked at. Where it says 0,
the test strings with those last two words are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import Words, byte_set, slices, split_words, word_hashes

#: ASCII digits and letters and every byte of other characters make words.
NO_WORD = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_SEED = 21
_LANE = 512


class TestStrings(NamedTuple):
    """Test strings of one length, sorted by their last block, and the table of safe shifts."""

    codes: np.ndarray
    item: np.ndarray
    block: np.ndarray
    shift: np.ndarray


class Patterns(NamedTuple):
    vocabulary: np.ndarray
    groups: list[TestStrings]
    items: list[str | None]


def _block(codes: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Number of the block of ``width`` words that ends at word ``end``, both included."""
    block = codes[end].astype(np.int64)
    return block + (codes[end - 1].astype(np.int64) << 24) if width == 2 else block


def _slot(block: np.ndarray, size: int) -> np.ndarray:
    return ((block * 0x9E3779B97F4A7C1 >> 20) & (size - 1)).astype(np.int64)


def compile_patterns(items: list[tuple[str | None, str | None]], window: int = 10) -> Patterns:
    """Test strings of (item id, text) pairs; texts without words have none."""
    words = split_words(pa.array([t for _, t in items], pa.string()), NO_WORD, lower=True)
    hashes = word_hashes(words, _SEED)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    codes = (codes + 1).astype(np.int32)  # 0 is any word that no item has
    strings: dict[int, set] = {}
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        size = min(window, b - a)
        for at in range(a, b - size + 1 if size else a):
            strings.setdefault(int(size), set()).add((i, *codes[at : at + size].tolist()))
    groups = []
    for size, rows in sorted(strings.items()):
        table = np.array(sorted(rows), np.int64)
        item, own = table[:, 0], table[:, 1:].astype(np.int32)
        width = min(2, size)
        slots = 1 << max(10, int(np.ceil(np.log2(8 * len(own) * size))))
        shift = np.full(slots, size - width + 1, np.int32)
        for end in range(width - 1, size):
            np.minimum.at(shift, _slot(_block(own.T, np.array(end), width), slots), size - 1 - end)
        block = _block(own.T, np.array(size - 1), width)
        order = np.argsort(block, kind="stable")
        groups.append(TestStrings(own[order], item[order], block[order], shift))
    return Patterns(vocabulary, groups, [None if i is None else str(i) for i, _ in items])


def _possible_ends(codes: np.ndarray, strings: TestStrings) -> np.ndarray:
    """Word positions where a test string may end. Equal stretches of the words are scanned side by side."""
    size = strings.codes.shape[1]
    width, slots = min(2, size), len(strings.shift)
    at = np.arange(size - 1, len(codes), _LANE)
    stop = np.minimum(at + _LANE, len(codes))
    found = []
    while len(at):
        step = strings.shift[_slot(_block(codes, at, width), slots)]
        found.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def occurrences(words: Words, patterns: Patterns, at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """(item number, first word, end) arrays of all test strings that occur within one text of ``words``."""
    hashes = word_hashes(words, _SEED)
    if not len(hashes) or not len(patterns.vocabulary):
        return
    codes = np.searchsorted(patterns.vocabulary, hashes)
    codes[codes == len(patterns.vocabulary)] = 0
    codes = np.where(patterns.vocabulary[codes] == hashes, codes + 1, 0).astype(np.int32)
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for strings in patterns.groups:
        size = strings.codes.shape[1]
        ends = _possible_ends(codes, strings)
        ends = ends[text_of[ends] == text_of[ends - size + 1]]
        block = _block(codes, ends, min(2, size))
        low, high = (np.searchsorted(strings.block, block, side) for side in ("left", "right"))
        total = np.cumsum(high - low)
        while len(ends):
            k = max(1, int(np.searchsorted(total, at_once, "right")))
            n = (high - low)[:k]
            end = np.repeat(ends[:k], n)
            pattern = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[:k], n)
            for j in range(size):
                same = codes[end - size + 1 + j] == strings.codes[pattern, j]
                end, pattern = end[same], pattern[same]
            yield strings.item[pattern], end - size + 1, end + 1
            ends, low, high, total = ends[k:], low[k:], high[k:], total[k:] - total[k - 1]


_FOUND = "n_words long, spans array<struct<first: long, end: long>>, items array<string>"


def _search(texts: pa.Array, patterns: Patterns) -> pa.Array:
    """Each text's number of words, the ranges of words that lie in occurrences, and the items concerned."""
    words = split_words(texts, NO_WORD, lower=True)
    depth = np.zeros(len(words.start) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
    for item, first, end in occurrences(words, patterns):
        np.add.at(depth, first, 1)
        np.add.at(depth, end, -1)
        pairs.append(np.unique(np.stack([text_of[first], item], axis=1), axis=0))
    spans: list[list] = [[] for _ in range(len(texts))]
    items: list[list] = [[] for _ in range(len(texts))]
    for row, item in np.unique(np.concatenate(pairs), axis=0).tolist():
        items[row].append(patterns.items[item])
    hit = np.cumsum(depth)[:-1] > 0
    for row in np.unique(text_of[hit]).tolist():
        a, b = words.first[row], words.first[row + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))).tolist()
        spans[row] = [{"first": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]
    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    columns = [pa.array(np.diff(words.first)), pa.array(spans, span), pa.array(items, pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])


def benchmark_searches(
    benchmark: DataFrame,
    item_column: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 16 << 20,
) -> list[Callable[[Column], Column]]:
    """Functions from a text column to (n_words, spans, items), one for each block of about ``block_bytes`` of items.

    Each block's test strings are sent to all executors.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(item_column).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1

    def search(n: int) -> Callable[[Column], Column]:
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).collect()
        shared = context.broadcast(compile_patterns([(r.id, r.text) for r in block], window))

        def found(texts: pa.Array) -> pa.Array:
            parts = slices([pa.record_batch([texts], ["text"])], "text")
            return pa.concat_arrays([_search(part.column("text"), shared.value) for part in parts])

        # Not "deterministic", so that Spark doesn't search again for each field that is used.
        return F.arrow_udf(found, _FOUND).asNondeterministic()

    return [search(n) for n in range(blocks)]


def hit_words(spans: Column) -> Column:
    """How many words lie in any of the (first, end) ranges."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["first"], s["end"]))).alias("n"),
            F.greatest(s["end"], x["end"]).alias("end"),
        ),
        lambda s: s["n"],
    )


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """(id, n_words, n_hit, items, spans) for every row of ``documents``.

    A-Z are lower-cased; words are runs of ASCII letters, digits and all
    characters beyond ASCII. ``n_hit`` counts the words inside any
    occurrence of a test string, ``spans`` holds their word ranges (from
    ``first`` up to ``end``), ``items`` the distinct ids, as strings and
    sorted, of the items found. A null or empty text has no words. An item
    without an id still marks words but isn't named.
    """
    searches = benchmark_searches(benchmark, item_column, item_text, window, block_bytes)
    blocks = [f"block{n}" for n in range(len(searches))]
    found = [search(F.col(text)).alias(name) for search, name in zip(searches, blocks)]
    rows = documents.select(F.col(id_column).alias("id"), *found)
    rows = rows.select(
        "id",
        F.col("block0.n_words").alias("n_words"),
        *[F.flatten(F.array(*[f"{b}.{c}" for b in blocks])).alias(c) for c in ("spans", "items")],
    )
    return rows.select(
        F.col("id").alias(id_column),
        "n_words",
        hit_words(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
        "spans",
    )
