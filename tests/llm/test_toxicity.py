"""Toxicity by held-out accuracy."""

import os
import random

from haveli.llm.toxicity import fit, score_toxicity, train, windows


def test_windows_cover_the_text():
    assert b"".join(w.replace(b" ", b"") for w in windows("Ab, cd_ 12 " * 30 + "x" * 99, 16)) == b"abcd" * 30 + b"x" * 99
    assert all(len(w) <= 17 for w in windows("ab cd " * 30, 16))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labelled = documents.join(labels, "doc_id")
    model = train(documents, labels.where("doc_id % 5 <> 0"))
    found = score_toxicity(labelled.where("doc_id % 5 = 0"), model).join(labels, "doc_id").toPandas()
    toxic, caught = found["toxic"] == 1, found["score"] >= 0.5
    assert (toxic & caught).sum() >= 0.6 * toxic.sum() > 0
    assert (~toxic & caught).sum() <= 0.03 * (~toxic).sum()


def test_scores_of_a_balanced_sample_fit_the_whole_mix(spark):
    # Made-up words; the telling one is also in some ordinary texts.
    pick, rows = random.Random(4), []
    for i in range(4400):
        toxic = int(i % 11 == 0)
        words = ["".join(pick.choices("aeioulmnrst", k=3)) for _ in range(30)]
        rows.append((i, " ".join(words + ["gronkface"] * (pick.random() < (0.7 if toxic else 0.1))), toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = train(frame, frame, rows_per_label=400)
    mean = score_toxicity(frame, model).agg({"score": "avg"}).first()[0]
    assert 0.7 / 11 < mean < 1.4 / 11


def test_odd_input(spark):
    rows = [(1, None), (2, ""), (3, "x" * 3000), (3, "x" * 3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for model in (fit([], []), fit(["only one kind"], [0]), fit(["you fool", "hello there"], [1, 0])):
        assert all(0 <= r.score <= 1 for r in score_toxicity(frame, model).collect())
    assert score_toxicity(frame.limit(0), model).count() == 0
