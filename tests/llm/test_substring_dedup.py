"""Removing repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from haveli.llm.substring_dedup import remove_repeats


def _expected(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def _texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "é", "Tür", "x,", "\x00"] + [f"word{i}" for i in range(40)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [some(rng.choice([34, 35, 36, 50, 120])) for _ in range(6)]
    texts = [None, "", " \n ", "one", " ".join(["the"] * 90), " ".join(["a", "b"] * 40), " ".join(["a"] * 36 + ["b"])]
    for _ in range(40):
        parts = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a = rng.randrange(3)
            parts += some(rng.randrange(60)) + passage[a : len(passage) - rng.randrange(3)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[-3:] + [texts[10]]


@pytest.mark.parametrize("window", [35, 3, 90])
def test_matches_all_windows(spark, window):
    texts = _texts(window)
    rows = [(i if i % 9 else None, t, "extra") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_key string").repartition(5)
    found = remove_repeats(frame, window=window).collect()
    expected = [(r[0], *e) for r, e in zip(rows, _expected(texts, window))]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
