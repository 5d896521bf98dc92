"""Near duplicates by SimHash against all pairs."""

import itertools
import random
import re

import numpy as np
import xxhash

from haveli.llm.simhash import byte_triples, links_within, near_duplicates, near_fingerprints


def _print_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, bits):
    """Smallest key of each key's group, comparing all pairs."""
    own = {k: k for k in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                own[a] = own[b] = min(own[a], own[b])
    return own


def test_any_shared_positions_include_a_triple():
    for bits in range(6):
        triples = [set(t) for t in byte_triples(bits)]
        assert all(any(t <= set(s) for t in triples) for s in itertools.combinations(range(8), 8 - bits))
    assert len(byte_triples(4)) == 20


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([6, 60, 400]))] for _ in range(8)]
    texts = [None, "", " \n\t", "One", "one", "two  Words", "TWO words", "a b c\x00 d e"]
    for words in base:
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts += [" ".join(words), "\n ".join(words).upper().replace("É", "é")]
    rows = [(i + 3, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(frame).collect()}
    prints = {i: _print_of(t) for i, t, _ in rows}
    own = _components(prints, 4)
    assert found == {i: (f"{p:016x}", own[i]) for i, p in prints.items()}


def test_long_posting_lists_are_cut_without_losing_links(spark):
    rng = random.Random(4)
    center, prints = rng.getrandbits(64), {}
    for i in range(120):
        one = center
        for _ in range(rng.randrange(9)):
            one ^= 1 << rng.randrange(40)
        prints[one] = one
    own = _components(prints, 4)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_fingerprints(spark.createDataFrame(signed, "fingerprint long"), list_size=7).collect()
    linked = {p: p for p in prints}
    for _ in range(30):
        for a, b in links:
            a, b = a % (1 << 64), b % (1 << 64)
            assert (a ^ b).bit_count() <= 4
            linked[a] = linked[b] = min(linked[a], linked[b])
    assert linked == own


def test_links_within_a_dense_group_span_it():
    found = np.unique(np.random.default_rng(1).integers(0, 64, 60).astype(np.uint64))
    assert sum(len(b) for _, b in links_within(found, 4)) == len(found) - 1


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
