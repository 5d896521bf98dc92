"""Nearest neighbours by multi-index hashing.

Vectors get binary codes from learned rotations: directions are turned so
that signs lose as little as possible. Codes are split into 16-bit
substrings, each with its own index. Two codes that differ in at most r
bits differ in at most r // m bits in one of their m substrings, so
looking up near substrings finds every code within r bits; those are
ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CodeModel(NamedTuple):
    """``planes`` give a code's bits by their sign after ``mean`` is taken off; ``radius`` is how far to look."""

    mean: np.ndarray
    planes: np.ndarray
    radius: int


def _rotation(x: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """A rotation after which the signs of ``x`` are close to ``x``, by alternating between both."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(x.T @ np.where(x @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return turn


def encode(vectors: np.ndarray, model: CodeModel) -> np.ndarray:
    """16-bit substrings of each vector's code, one row each."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.packbits((unit - model.mean) @ model.planes >= 0, axis=1).view(np.uint16)


def fit_codes(sample: np.ndarray, k: int = 5, bits: int = 256, found: float = 0.995, seed: int = 3) -> CodeModel:
    """Learn rotations and the radius within which the share ``found`` of the sample's true neighbours lie."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    axes = np.linalg.eigh((unit - mean).T @ (unit - mean))[1][:, ::-1][:, :bits]
    x = (unit - mean) @ axes
    turns = -(-bits // x.shape[1])
    planes = np.hstack([axes @ _rotation(x, seed + n) for n in range(turns)])[:, :bits]
    model = CodeModel(mean, planes, bits)
    codes = encode(sample, model)
    asked = np.arange(0, len(sample), max(1, len(sample) // 500))
    near = unit[asked] @ unit.T
    near[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    if not best.size:
        return model
    apart = np.bitwise_count(codes[asked][:, None] ^ codes[best]).sum(axis=2)
    return model._replace(radius=int(np.quantile(apart, found, method="higher")))


class BlockIndex:
    """The substring indexes of one block of codes: their different values and the rows that have each."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(c, return_inverse=True) for c in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        each = radius // len(code)
        maybe = np.zeros(len(self.codes), bool)
        for own, (values, value_of) in zip(code, self.tables):
            maybe |= (np.bitwise_count(values ^ own) <= each)[value_of]
        rows = np.flatnonzero(maybe)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _search(shared, k: int, dimension: int):
    """Each query's ``k`` nearest rows of every block."""

    def nearest(ids, vectors, lengths, index, query_id, query, query_length, code, radius):
        want = min(k, len(ids) - int((ids == query_id).any()))
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= want:
                break
            radius += len(code)
        rough = vectors[rows] @ query / (lengths[rows] * query_length)
        if len(rows) > k:  # keep all that may tie with the last one
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
        score = (vectors[rows] * query).sum(axis=1) / (lengths[rows] * query_length)
        order = np.lexsort((ids[rows], -score))[:k]
        return ids[rows[order]], score[order]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, query_ids, queries = shared.value
        query_codes, query_lengths = encode(queries, model), np.sqrt((queries * queries).sum(axis=1))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"), dimension)
            index, lengths = BlockIndex(encode(vectors, model)), np.sqrt((vectors * vectors).sum(axis=1))
            own = [
                nearest(ids, vectors, lengths, index, *query, model.radius)
                for query in zip(query_ids, queries, query_lengths, query_codes)
            ]
            sizes = [len(found) for found, _ in own]
            columns = [np.repeat(query_ids, sizes), *(np.concatenate(x) for x in zip(*own))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_column: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = 10_000,
    query_block: int = 50_000,
) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` nearest rows of ``vectors`` by cosine, itself left out.

    Ids are longs; equal scores go to the smaller id. Vectors that are
    null, zero, hold a null or a non-finite number, or have another length
    than most take no part. Rotations and radius are learned from at most
    ``sample_rows`` rows, the first in hash order; all rows are indexed.
    Queries go to the executors in blocks of about ``query_block``, one
    scan of the table for each. A query that finds too few rows within the
    radius looks further.
    """
    spark = vectors.sparkSession

    def usable(frame: DataFrame) -> DataFrame:
        own = F.col(vector).cast("array<double>")
        rows = frame.select(F.col(id_column).cast("long").alias("id"), own.alias("vector")).dropna()
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    nothing = "query_id long, rank int, id long, score double"
    if common is None:
        return spark.createDataFrame([], nothing).withColumnRenamed("id", id_column)
    rows, asked = (x.where(F.size("vector") == common.n) for x in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(sample_rows).toArrow().column("vector").combine_chunks()
    model = fit_codes(_matrix(sample, common.n), k)
    blocks = -(-asked.count() // query_block)
    found = spark.createDataFrame([], "query_id long, id long, score double")
    for n in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toArrow()
        if block.num_rows:
            own = (model, block.column("id").to_numpy(), _matrix(block.column("vector").combine_chunks(), common.n))
            shared = spark.sparkContext.broadcast(own)
            found = found.unionByName(
                rows.mapInArrow(_search(shared, k, common.n), "query_id long, id long, score double")
            )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
