"""The corpus pipeline on documents made up for these tests; insults and credentials are invented."""

import hashlib
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def _words(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulmnrst", k=6)) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "extra") for i, t in rows], COLUMNS)


def test_one_of_each_group_of_near_copies_stays(spark):
    first, other = _words(1, 400), _words(2, 400)
    rows = [(5, first), (3, first), (3, first), (9, first + " more")]
    rows += [(3, other), (None, _words(3)), (None, first), (7, None), (8, ""), (10, _words(4))]
    docs = _documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    # Two different texts under one id both stay, and so does a text without an id.
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(3, first), (3, other), (0, _words(3)), (7, ""), (10, _words(4))])
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


def test_all_stages(spark, scratch_dir):
    insults = ["gronkface", "blatherskull", "snivelworm"]
    clean = [(i, _words(i)) for i in range(300)]
    toxic = [(1000 + i, f"{_words(1000 + i, 20)} {' '.join(insults)} {_words(2000 + i, 20)}") for i in range(150)]
    passage, key = _words("item", 12), hashlib.sha1(b"made up").hexdigest()
    special = [(2000, clean[0][1]), (2001, f"{_words(5000)} {passage} end"), (2002, f'{_words(5001)} token = "{key}"'), (2003, None)]
    _documents(spark, clean + toxic + special).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i >= 1000)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == {i for i, _ in clean} | {2002, 2003}
    sequences = {}
    for p in pieces:
        sequences[p.sequence_id] = sequences.get(p.sequence_id, 0) + p.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in sequences.values())
    redacted = corpus_pipeline.redact_secrets(spark, _documents(spark, special), scratch_dir).collect()
    assert not [r for r in redacted if key in (r.text or "")] and len(redacted) == len(special)
