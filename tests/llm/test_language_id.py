"""Language identification: exact trigrams and held-out accuracy."""

import os

import pyspark.sql.functions as F

from haveli.llm.language_id import identify, train, trigrams


def test_trigrams_stay_within_their_text():
    alone = [trigrams([t], 997)[0].tolist() for t in ("Ab, 12 c", "", "x", "Éa")]
    found, offsets, lettered = trigrams(["Ab, 12 c", "", "x", "Éa"], 997)
    assert [found[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == alone
    assert [len(a) for a in alone] == [4, 0, 1, 2]
    assert lettered.tolist() == [True, False, True, True]


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(documents.where("doc_id % 3 <> 0"))
    found = identify(documents.where("doc_id % 3 = 0").withColumn("score", F.lit("x")), model)
    found = found.join(documents, "doc_id").where("lang IS NOT NULL AND text IS NOT NULL")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count() > 0


def test_odd_texts(spark):
    rows = [(1, "the cat", "en"), (2, "der Hund", "de"), (3, None, "en"), (4, "", None), (5, "12 %", "de"), (5, "12 %", "de")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(frame, train(frame)).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train(frame.limit(0))
    assert {r.lang_pred for r in identify(frame, nothing).collect()} == {"und"}
    assert identify(frame.limit(0), nothing).count() == 0
