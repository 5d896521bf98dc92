"""Removing passages that occur more than once in a corpus.

The method is recompression, restricted to short symbols. Rounds rename
runs of two equal neighbours and pairs of neighbours into larger
symbols. A symbol's name is a hash of what it stands for, and a name's
own bits tell whether it may open or close a pair, so every task gives
the same name to the same words without asking the others. Away from its
ends, a passage is therefore cut into the same symbols wherever it
occurs, and every window of it picks the same one of them as its anchor.

Consecutive windows with one anchor make a phrase, the top symbol. An
equal phrase elsewhere shows that all its windows repeat. Phrases that
only share their anchor, at the ends of a repeated passage, are checked
window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import (
    WHITE_SPACE,
    Words,
    byte_set,
    mix,
    segment_hashes,
    slices,
    spaced,
    split_words,
    word_hashes,
)
from haveli.sources.scratch import Scratch

#: A text is known by a hash of it and its length, so copies of a text share their results.
TEXT_KEY = ["text_key", "text_size"]
_BOTH_LANES = (11, 12)


def _with_key(documents: DataFrame, text: str) -> DataFrame:
    text = F.coalesce(F.col(text), F.lit(""))
    return documents.select("*", F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("text_size"))


def symbols(names: np.ndarray, text_of: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Recompress words into symbols: their names, first words, the context that a symbol depends on, largest size.

    A round is run only while context and size leave most of a window
    to choose an anchor from.
    """
    at = np.arange(len(names))
    context, size = 0, 1
    for n in range(64):
        sees = (2 if n == 0 else 1) * size
        if 4 * (context + sees + 2 * size) > window:
            break
        context, size = context + sees, 2 * size
        if len(names) < 2:
            continue
        beside = text_of[at[1:]] == text_of[at[:-1]]
        if n == 0:
            same = beside & (names[1:] == names[:-1])
            joins = same.copy()
            joins[1:] &= ~same[:-1]
            joins[:-1] &= ~same[1:]
        else:
            opens = mix(names + np.uint64(n)) & np.uint64(1) == 1
            joins = beside & opens[:-1] & ~opens[1:]
        left = np.flatnonzero(joins)
        names = names.copy()
        names[left] = mix(names[left] * np.uint64(3) + mix(names[left + 1] + np.uint64(n)))
        keep = np.ones(len(names), bool)
        keep[left + 1] = False
        names, at = names[keep], at[keep]
    return names, at, context, size


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def phrases(words: Words, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``text``, ``first`` and ``last`` window (from 0), ``anchor`` and ``phrase`` hash."""
    n, counts = len(words.start), np.diff(words.first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    empty = np.zeros(0, np.int64)
    if n < window:
        return dict(text=empty, first=empty, last=empty, anchor=empty, phrase=empty)
    lanes = [word_hashes(words, seed) for seed in _BOTH_LANES]
    names, at, context, size = symbols(lanes[0], text_of, window)
    rank = np.full(n, np.iinfo(np.uint64).max)
    span = np.minimum(np.diff(np.append(at, n)), 7).astype(np.uint64)
    rank[at] = (((np.uint64(7) - span) << np.uint64(61)) | (mix(names) >> np.uint64(3))) & ~np.uint64(0xFFFFFFFF)
    rank[at] |= at.astype(np.uint64)
    best = _sliding_min(rank[context : n - context - size + 1], window - 2 * context - size + 1)
    best = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)[: n - window + 1]
    starts = np.flatnonzero(text_of[: n - window + 1] == text_of[window - 1 :])
    if not len(starts):
        return dict(text=empty, first=empty, last=empty, anchor=empty, phrase=empty)
    cut = (np.diff(starts) != 1) | (np.diff(best[starts]) != 0) | (np.diff(text_of[starts]) != 0)
    opens = np.concatenate([[0], np.flatnonzero(cut) + 1])
    first, last = starts[opens], starts[np.append(opens[1:], len(starts)) - 1]
    one, two = (segment_hashes(lane, first, last + window) for lane in lanes)
    # An anchor's name takes in the words that it depends on; they lie in every window that picks it.
    place = best[first]
    anchor = segment_hashes(lanes[0], place - context, place + size + context)
    text = text_of[first]
    begin = words.first[text]
    return dict(
        text=text,
        first=first - begin,
        last=last - begin,
        anchor=anchor.view(np.int64),
        phrase=(one ^ mix(two)).view(np.int64),
    )


def _phrase_rows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            found = phrases(split_words(part.column("text"), byte_set(WHITE_SPACE)), window)
            rows = pa.array(found["text"])
            columns = [part.column(k).take(rows) for k in TEXT_KEY]
            columns += [pa.array(found[k].astype(np.int32)) for k in ("first", "last")]
            columns += [pa.array(found[k]) for k in ("anchor", "phrase")]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT_KEY, "first", "last", "anchor", "phrase"])

    return run


def _beside_equal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge phrases, sorted by anchor and phrase, by the rows before and after them.

    ``whole``: an equal phrase lies beside it. ``probe``: a different
    phrase with the same anchor does, so its windows need a look. The
    first and last row of a task can't see all neighbours and are probes.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        opens = held is None or held.num_rows == 1
        if held is not None:
            table = pa.Table.from_batches([held, batch]).combine_chunks()
            batch = table.to_batches()[0]
        yield from _judged(batch, opens, False)
        held = batch.slice(max(0, batch.num_rows - 2))
    if held is not None:
        yield from _judged(held, held.num_rows == 1, True)


def _judged(batch: pa.RecordBatch, opens: bool, closes: bool) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` with a verdict; its first row was judged before unless it ``opens``, its last waits unless it ``closes``."""
    anchor, phrase = (batch.column(k).to_numpy() for k in ("anchor", "phrase"))
    near = anchor[1:] == anchor[:-1]
    same = near & (phrase[1:] == phrase[:-1])
    other = near & ~same
    whole = np.append(same, False) | np.append(False, same)
    probe = np.append(other, closes) | np.append(opens, other)
    chosen = whole | probe
    chosen[0] &= opens
    chosen[-1] &= closes
    rows = pa.array(np.flatnonzero(chosen))
    columns = [batch.column(k).take(rows) for k in (*TEXT_KEY, "first", "last")]
    columns += [pa.array(whole[chosen]), pa.array(probe[chosen])]
    yield pa.RecordBatch.from_arrays(columns, [*TEXT_KEY, "first", "last", "whole", "probe"])


def _windows_of(spans: pa.Array, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and word index of every window start in lists of (first, last) structs."""
    rows = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    flat = spans.flatten()
    first, last = (flat.field(k).to_numpy().astype(np.int64) for k in ("first", "last"))
    count = last - first + 1
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row = np.repeat(rows, count)
    return row, np.repeat(first, count) + inner + begin[row]


def _window_rows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            words = split_words(part.column("text"), byte_set(WHITE_SPACE))
            row, at = _windows_of(part.column("spans"), words.first)
            columns = [part.column(k).take(pa.array(row)) for k in TEXT_KEY]
            columns.append(pa.array((at - words.first[row]).astype(np.int32)))
            for seed in _BOTH_LANES:
                columns.append(pa.array(segment_hashes(word_hashes(words, seed), at, at + window).view(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, [*TEXT_KEY, "first", "one", "two"])

    return run


def _kept_rows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            words = split_words(part.column("text"), byte_set(WHITE_SPACE))
            _, at = _windows_of(part.column("spans").fill_null([]), words.first)
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
            keep = np.cumsum(depth)[:-1] == 0
            first = np.concatenate([[0], np.cumsum(keep)])[words.first]
            data, to = spaced(Words(words.data, words.start[keep], words.end[keep], first))
            data = data.tobytes()
            kept = [data[to[a] : to[b] - 1].decode() if a < b else "" for a, b in zip(first[:-1], first[1:])]
            n = np.diff(words.first)
            columns = [part.column("id"), pa.array(n), pa.array(n - np.diff(first)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "kept"])

    return run


def _spans(rows: DataFrame) -> DataFrame:
    """One row for each text with its distinct (first, last) spans: at most one for each of its words."""
    rows = rows.select(*TEXT_KEY, "first", "last").distinct()
    return rows.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row of ``documents``, without the passages that repeat.

    A word goes if it lies in ``window`` consecutive words of its text
    that also start anywhere else, in the same text or another: no copy
    stays. Words are runs of anything but ASCII white space and compared
    unchanged; ``kept`` has those that stay, joined by one space.
    Overlapping occurrences count. A text with fewer words than a window
    stays whole; a null text has no words. Repeated rows are copies of
    each other and lose their windows.
    """
    work = Scratch(documents.sparkSession, "repeats")
    rows = _with_key(documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text")
    key = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in TEXT_KEY)
    keyed = rows.select(*TEXT_KEY, "text")
    found = keyed.mapInArrow(_phrase_rows(window), f"{key}, first int, last int, anchor long, phrase long")
    found = work.write("phrases", found)
    judged = found.repartitionByRange("anchor", "phrase", *TEXT_KEY, "first").sortWithinPartitions("anchor", "phrase")
    judged = work.write(
        "judged", judged.mapInArrow(_beside_equal, f"{key}, first int, last int, whole boolean, probe boolean")
    )
    work.drop("phrases")

    probes = work.write("probes", _spans(judged.where("probe")))
    texts = keyed.join(probes, TEXT_KEY)
    windows = work.write("windows", texts.mapInArrow(_window_rows(window), f"{key}, first int, one long, two long"))
    repeated = windows.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two")
    single = windows.join(work.write("repeated", repeated), ["one", "two"]).withColumn("last", F.col("first"))

    whole = judged.where("whole").select(*TEXT_KEY, "first", "last")
    spans = work.write("spans", _spans(whole.unionByName(single.select(*TEXT_KEY, "first", "last"))))
    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(spans, TEXT_KEY, "left")
        .select("id", "text", "spans")
        .mapInArrow(_kept_rows(window), f"id {kind}, n_words long, n_removed long, kept string")
        .withColumnRenamed("id", id_column)
    )
