"""Packing: an exact round trip from pieces to token ids."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from haveli.llm.packing import hilbert_key, pack


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_key(points, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", " \n", "It's A test", "ÉTÉ été don't stop 　x", "a<|endoftext|>b <|ENDOFTEXT|>", "İI ΑΣ ﬁ"]
    texts += ["many different words here " * n + f"x{n}y 12,5%" for n in (1, 90, 1500)] + ["same text"] * 40
    frame = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(frame, length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= 256 and at & (at - 1) == 0


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
