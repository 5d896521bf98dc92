"""Benchmark search against a plain comparison of all windows."""

import random
import re

import pytest

from haveli.llm.decontamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, own in items:
        own = _words(own)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None), sorted(hit)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_matches_all_windows(spark, block_bytes):
    rng = random.Random(8)
    vocabulary = ["A", "b", "É", "x1", "Tür"] + [f"w{i}" for i in range(12)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([10, 11, 14, 25, 40])))) for i in range(12)]
    items += [(20, "only three words"), (21, "single"), (22, ""), (23, None), (None, "item without id"), items[0]]
    texts = [None, "", "...", "single", "SINGLE-single", "an item without id; only three WORDS", items[3][1]]
    for _ in range(30):
        parts = some(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            own = rng.choice(items[:12])[1].split()
            parts += own[rng.randrange(4) :] + some(rng.randrange(700))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    rows = [(i, t, "x") for i, t in enumerate(texts + texts[-2:])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    found = find_benchmark(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for r in found.collect():
        n, hits, names, hit = _expected(rows[r.doc_id][1], items)
        assert (r.n_words, r.n_hit, r["items"]) == (n, hits, names)
        assert sorted({w for s in r.spans for w in range(s.first, s.end)}) == hit


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [tuple(r)[1:4] for r in find_benchmark(documents, none).collect()] == [(2, 0, [])]
    assert find_benchmark(documents.limit(0), none).count() == 0
