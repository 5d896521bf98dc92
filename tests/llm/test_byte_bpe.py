"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from haveli.llm.byte_bpe import ByteCodec, decode_tokens, encode_texts, merge_pairs
from haveli.llm.jobs import tokenized_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [None, "", " ", "\n\n x", "can't we'll 'tis ''s x'S", "a<|endoftext|>b", "٣ 4½ 漢字　かな", "é \x1c\x85z", "🙂🙂 !?"]


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, encoding="ascii") as file:
        return ByteCodec(file.read())


def ids_of(codec, texts, **how):
    ids, starts, ends = codec.encode(pa.array(texts, pa.string()), **how)
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


@pytest.mark.parametrize("stretch", [1 << 20, 40])
def test_random_texts_equal_library(reference, codec, stretch):
    chance = random.Random(4)
    letters = [*"''sstrevlmd  \n!1aR\t", "\xa0", "　", "é", "٣", "。", "漢", "\x1c", "🙂"]
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 14))) for _ in range(20_000)]
    assert ids_of(codec, texts, stretch=stretch) == [reference.encode_ordinary(t) for t in texts]


def test_every_character_is_cut_like_the_library_cuts_it(reference, codec):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for between in "a1":
        text = between.join(characters)
        assert ids_of(codec, [text]) == [reference.encode_ordinary(text)]


def test_long_runs(reference, codec):
    texts = ["ab" * 20_000, " " * 30_000 + "x", "né" * 99, "word " * 200_000]
    assert ids_of(codec, texts) == [reference.encode_ordinary(t) for t in texts]
    assert merge_pairs(b"unbelievably", codec.ranks) == reference.encode_ordinary("unbelievably")


def test_round_trip_and_parts(spark, reference):
    rows = [(i % 7, t, "clash") for i, t in enumerate(ODD_TEXTS * 2)]
    tokens = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), RANKS)
    found = decode_tokens(tokens, RANKS).collect()
    expected = sorted((i, reference.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in found) == expected
    for r in found:
        assert r.starts == [len(reference.decode_bytes(r.ids[:n])) for n in range(len(r.ids))]
    last = decode_tokens(tokens.selectExpr("slice(ids, -1, 1) ids", "starts"), RANKS).where("size(ids) > 0").collect()
    assert all(bytes(r.decoded) == reference.decode_bytes(r.ids) for r in last)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0


def test_job_columns(spark, reference, scratch_dir):
    rows = [(i, t, "en", "web", 0) for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    found = {r.doc_id: r for r in tokenized_documents(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        ids = reference.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
