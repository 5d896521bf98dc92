"""Nearest vectors against a scan of all of them."""

import numpy as np

from haveli.llm.vector_search import nearest_vectors


def _exact(ids, vectors, asked, k):
    out = {}
    for q in asked:
        one = vectors[ids.index(q)]
        score = {i: float(v @ one / np.sqrt((v @ v) * (one @ one))) for i, v in zip(ids, vectors) if i != q}
        out[q] = sorted(score.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32).astype(float)
    vectors[100:400] = vectors[100]  # copies tie and go to the smaller id
    ids = list(range(3000))
    bad = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + bad
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6)
    found = nearest_vectors(frame, frame.where("vec_id % 50 = 0"), query_block=40).collect()
    exact = _exact(ids, vectors, range(0, 3000, 50), 5)
    assert len(found) == 5 * len(exact)
    right = 0
    for r in found:
        one, other = vectors[r.query_id], vectors[r.vec_id]
        assert abs(r.score - one @ other / np.sqrt((one @ one) * (other @ other))) < 1e-12
        right += r.vec_id in dict(exact[r.query_id])
    assert right >= 0.98 * len(found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 200] == [100, 101, 102, 103, 104]


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_vectors(frame, frame.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert nearest_vectors(frame.limit(0), frame).count() == 0
    assert nearest_vectors(frame.limit(1), frame.limit(1)).count() == 0
