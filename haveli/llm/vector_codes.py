"""Compressing vectors to short codes with a learned codebook for each part of the vector.

Everything is computed in whole numbers, so results don't depend on how
rows are spread over tasks. A part's distances to a few fixed pivots are
computed once. By the triangle inequality they tell, in every round, how
near a codebook entry can be at best: entries are tried in the order of
that bound, and the rest are skipped once it exceeds the nearest found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.sources.scratch import Scratch

_AT_ONCE = 16


class Compressed(NamedTuple):
    """Codes of all vectors, and the entries they stand for: part, entry, position in the part."""

    codes: DataFrame
    codebooks: np.ndarray


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points that lie far apart: each next one is farthest from those before it."""
    chosen = [0]
    away = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(points)):
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point to each pivot."""
    return np.sqrt(np.stack([((points - p) ** 2).sum(axis=1) for p in pivots], axis=1))


def nearest_entries(
    points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest entry (ties: the first), its squared distance, and how many distances it took."""
    entry_pivots = distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for own, other in zip(to_pivots.T, entry_pivots.T):
        np.maximum(bound, np.abs(own[:, None] - other), out=bound)
    bound -= 1e-9 * (1 + to_pivots.max(initial=0) + entry_pivots.max())  # rounding must not exclude an entry
    order = np.argsort(bound, axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max)  # squared distance x entries + entry
    open_, tried = np.arange(len(points)), 0
    for a in range(0, len(entries), _AT_ONCE):
        at = order[open_, a : a + _AT_ONCE]
        going = bound[open_, at[:, 0]] <= np.sqrt(best[open_] // len(entries))
        open_, at = open_[going], at[going]
        if not len(open_):
            break
        square = ((points[open_, None, :] - entries[at]) ** 2).sum(axis=2)
        best[open_] = np.minimum(best[open_], (square * len(entries) + at).min(axis=1))
        tried += at.size
    return best % len(entries), best // len(entries), tried


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _prepare(shared, scale: int):
    """Whole-number components, and each part's distances to its pivots."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        parts, count, width = pivots.shape
        for batch in batches:
            whole = np.floor(_matrix(batch.column("vector"), parts * width) * np.float64(scale)).astype(np.int64)
            near = [distances(whole[:, p * width : (p + 1) * width], pivots[p]) for p in range(parts)]
            columns = [
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.reshape(-1)))
                for x in (whole, np.concatenate(near, axis=1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "whole", "near"])

    return run


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part: its components, the nearest entries and the squared distances."""
    parts, count, width = pivots.shape
    whole, near = _matrix(batch.column("whole"), parts * width), _matrix(batch.column("near"), parts * count)
    for p in range(parts):
        own = whole[:, p * width : (p + 1) * width]
        entry, square, _ = nearest_entries(own, near[:, p * count : (p + 1) * count], codebooks[p], pivots[p])
        yield own, entry, square


def _small(batches: Iterable[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    return (batch.slice(a, rows) for batch in batches for a in range(0, batch.num_rows, rows))


def _totals(shared):
    """A task's count and component sums of the parts nearest to each entry."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, pivots = shared.value
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in _small(batches):
            for p, (own, entry, _) in enumerate(_assigned(batch, codebooks, pivots)):
                order = np.argsort(entry)
                used, begins = np.unique(entry[order], return_index=True)
                counted = np.concatenate([own, np.ones((len(own), 1), np.int64)], axis=1)
                total[p, used] += np.add.reduceat(counted[order], begins, axis=0)
        cell = np.flatnonzero(np.repeat(total[:, :, -1] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.reshape(-1)[cell])], ["cell", "total"])

    return run


def _codes(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks, pivots = shared.value
        for batch in _small(batches):
            _, entry, square = zip(*_assigned(batch, codebooks, pivots))
            code = np.stack(entry, axis=1).astype(np.int32)
            code = pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * len(entry), pa.array(code.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), code, pa.array(sum(square))], ["id", "code", "error"])

    return run


def _check(size: int, least: int, largest: float, rows: int, parts: int, entries: int) -> None:
    if size != least or size % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {least} to {size}")
    if 4 * largest**2 * max(size, 1) * entries >= 2**63 or largest * rows >= 2**63:
        raise ValueError(f"components up to {largest:.0f} after scaling are too large for exact 64-bit distances")


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    pivots: int = 8,
) -> Compressed:
    """``codes`` has (id, code, error) for every vector; ``codebooks`` the entries that the codes number.

    A component x counts as floor(``scale`` * x). Vectors are cut into
    ``parts`` equal parts, each with a codebook of its own: at first the
    parts of the ``entries`` vectors with the smallest ids (repeated ids are
    ordered by their vectors, null ids come last). In each of ``rounds``
    rounds every part goes to its nearest entry, the first of equals, and
    entries become the floor of their parts' mean; unused ones stay.
    ``code`` holds the nearest final entry of each part, ``error`` the
    squared distances to them, summed.

    Null vectors and those with null or non-finite components are left out.
    Without any vector both results are empty. Vectors of different lengths,
    and components whose squared distances leave 64 bits, raise an error.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    kind = kept.schema["id"].dataType.simpleString()
    largest = F.max(F.array_max(F.transform("vector", F.abs)))
    size, least, largest, rows = kept.agg(F.max(F.size("vector")), F.min(F.size("vector")), largest, F.count("*")).first()
    work = Scratch(spark, "vector-codes")
    if not rows:
        return Compressed(spark.createDataFrame([], f"id {kind}, code array<int>, error long"), np.zeros((parts, 0, 0), np.int64))
    _check(size, least, (largest or 0) * scale + 1, rows, parts, entries)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    seeds = np.floor(np.array([r.vector for r in first]).reshape(len(first), size) * scale).astype(np.int64)
    codebooks = np.stack(np.split(seeds, parts, axis=1))
    fixed = np.stack([choose_pivots(own, min(pivots, len(own))) for own in codebooks])
    prepared = kept.mapInArrow(
        _prepare(spark.sparkContext.broadcast(fixed), scale), f"id {kind}, whole array<long>, near array<double>"
    )
    prepared = work.write("prepared", prepared)
    for _ in range(rounds):
        found = prepared.mapInArrow(_totals(spark.sparkContext.broadcast((codebooks, fixed))), "cell long, total long")
        total = np.zeros((parts, len(first), size // parts + 1), np.int64)
        for cell, value in found.groupBy("cell").agg(F.sum("total")).collect():
            total.reshape(-1)[cell] = value
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
    codes = prepared.mapInArrow(
        _codes(spark.sparkContext.broadcast((codebooks, fixed))), f"id {kind}, code array<int>, error long"
    )
    codes = work.write("codes", codes)
    work.drop("prepared")
    return Compressed(codes, codebooks)
