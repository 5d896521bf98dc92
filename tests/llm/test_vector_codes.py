"""Vector codes against a plain search over all codebook entries."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from haveli.llm.jobs import compressed_embeddings
from haveli.llm.vector_codes import choose_pivots, compress, distances, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id string"


def plain_codes(rows: list[tuple], entries: int = 256):
    """{vec_id: (code, error)} and the final codebooks, by comparing every part with every entry."""
    kept = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    whole = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 1024).astype(int)
    parts = np.split(whole, 4, axis=1)
    books = [p[:entries].copy() for p in parts]

    def nearest():
        squares = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        return [s.argmin(axis=1) for s in squares], sum(s.min(axis=1) for s in squares)

    for _ in range(4):
        for part, book, own in zip(parts, books, nearest()[0]):
            for e in set(own.tolist()):
                book[e] = [math.floor(x) for x in np.floor_divide(part[own == e].sum(axis=0), (own == e).sum())]
    codes, error = nearest()
    return [(i, tuple(c), e) for (i, _), c, e in zip(kept, np.stack(codes, axis=1).tolist(), error.tolist())], np.stack(books)


def made_up_vectors(n: int) -> list[tuple]:
    random = np.random.default_rng(5)
    rows = [(i, random.normal(0, 0.2, 16).astype(np.float32).tolist(), i % 3 or None, "x", "y") for i in range(n)]
    rows += [(i, rows[7][1], 1, None, None) for i in range(n, n + 40)]  # copies, so that distances tie
    rows += [(3, rows[3][1], 0, None, None), (-5, None, 1, None, None), (-4, [0.5] * 15 + [None], 1, None, None)]
    return rows + [(-3, [float("nan")] * 16, 1, None, None), (-2, [float("inf")] * 16, 1, None, None)]


@pytest.mark.parametrize("n", [500, 20])
def test_equals_plain_search(spark, n):
    rows = made_up_vectors(n)
    found = compress(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, books = plain_codes(rows)
    assert (found.codebooks == books).all()
    assert sorted((r.id, tuple(r.code), r.error) for r in found.codes.collect()) == sorted(expected)


def test_job_columns(spark, scratch_dir):
    rows = [r for r in made_up_vectors(300) if r[0] != 3]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    expected, books = plain_codes(rows)
    labels, by_label = {i: label for i, _, label, *_ in rows}, Counter()
    for i, _, error in expected:
        by_label[labels[i]] += error
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    assert sorted(tuple(r) for r in compressed_embeddings(spark, scratch_dir).collect()) == sorted(
        (i, "".join(f"{c:02x}" for c in code), error, by_label[labels[i]], digest) for i, code, error in expected
    )


def test_bounds_save_distances_on_clustered_parts():
    random = np.random.default_rng(2)
    centres = random.integers(-900, 900, (256, 16))
    points = centres[random.integers(0, 256, 4000)] + random.integers(-15, 15, (4000, 16))
    pivots = choose_pivots(centres, 8)
    entry, square, tried = nearest_entries(points, distances(points, pivots), centres, pivots)
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()
    assert tried < 0.1 * every.size


def test_empty_and_unequal_vectors(spark):
    none = compress(spark.createDataFrame([(1, None, 1, "", "")], SCHEMA))
    assert none.codes.count() == 0 and none.codebooks.size == 0
    with pytest.raises(ValueError, match="one length"):
        compress(spark.createDataFrame([(1, [1.0] * 8, 1, "", ""), (2, [1.0] * 4, 1, "", "")], SCHEMA))
    with pytest.raises(ValueError, match="too large"):
        compress(spark.createDataFrame([(1, [1e30] * 8, 1, "", "")], SCHEMA))
