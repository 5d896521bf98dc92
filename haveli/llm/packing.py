"""Packing tokenized documents into fixed-length training sequences along a space-filling curve.

Each document's hashed token counts are projected to three dimensions;
its place on the Hilbert curve through them is its sort key. Documents
that lie near each other on the curve use similar words and end up in
the same sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haveli.llm.arrays import ASCII_LOWER, byte_set, slices, text_bytes
from haveli.sources.scratch import Scratch

_BUCKETS, _DIMENSIONS, _BITS = 256, 3, 20


def hilbert_key(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below 2 ** ``bits``, one row each."""
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations, from the largest cubes to the smallest
        p = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def _directions() -> np.ndarray:
    return np.random.default_rng(7).choice([-1.0, 1.0], (_BUCKETS, _DIMENSIONS))


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents with token ids ``ids[offsets[d]:offsets[d + 1]]``."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    bucket = (ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    counts = np.sqrt(np.bincount(row * _BUCKETS + bucket, minlength=n * _BUCKETS).reshape(n, _BUCKETS))
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    place = counts @ _directions() / _BUCKETS**0.5  # within -1 and 1, as both have length 1
    return hilbert_key(((place + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64))


# 1 for ASCII letters, 2 for marks, 0 for all else.
_KIND = np.zeros(256, np.uint8)
_KIND[byte_set(bytes(b for b in range(128) if chr(b).isalpha()))] = 1
_KIND[byte_set(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"))] = 2


def _apart(texts: pa.Array) -> pa.Array:
    """Texts in ASCII lower case with a space between letters and marks, so that fewer different words remain.

    The tokenizer ignores case and always cuts there (but at an
    apostrophe), so the tokens are the same. Its special tokens, written
    with ``<|``, would break: texts are left alone if one may be among them.
    """
    data, offsets = text_bytes(texts)
    if pc.any(pc.match_substring(texts, "<|")).as_py() or not len(data):
        return texts.fill_null("")
    kind = _KIND[data]
    cuts = np.flatnonzero((kind[:-1] ^ kind[1:]) == 3) + 1
    out = np.insert(ASCII_LOWER[data], cuts, 32)
    ends = (offsets + np.searchsorted(cuts, offsets, "right")).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(out))


class WordEncoder:
    """Token ids of texts, for tokenizers that ignore case and whose tokens hold no white space,
    nor ASCII letters beside marks.

    Each different word is tokenized once and remembered, up to
    ``most_words`` of them.
    """

    def __init__(self, definition: str, most_words: int = 1_500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.start, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Tokenize the words as one line; each token's place in it tells its word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        line = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(line.ids, np.int32)
        places = np.fromiter(map(itemgetter(0), line.offsets), np.int64, len(ids))
        ends = np.searchsorted(places, np.cumsum(sizes) - 1, "right")
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.start = np.concatenate([self.start, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the n + 1 offsets of the texts; a null text is empty."""
        split = pc.ascii_split_whitespace(_apart(texts))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        if not different:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        if len(self.known) > self.most_words:
            self._forget()
        numbers = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        unknown = np.flatnonzero(numbers < 0)
        numbers[unknown] = len(self.known) + np.arange(len(unknown))  # as they are learned in this order
        new = [different[i] for i in unknown.tolist()]
        for at in range(0, len(new), 10_000):
            self._learn(new[at : at + 10_000])
        number = numbers[words.indices.to_numpy()]
        start = self.start[number]
        size = self.start[number + 1] - start
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(start - before[:-1], size)]
        offsets = split.offsets.to_numpy()
        return ids, before[offsets - offsets[0]]


_ENCODERS: dict[int, WordEncoder] = {}


def _encoded(shared, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition = shared.value
        encoder = _ENCODERS.setdefault(zlib.crc32(definition.encode()), None) or WordEncoder(definition)
        _ENCODERS[zlib.crc32(definition.encode())] = encoder
        squeeze = zstd.ZstdCompressor(level=1).compress
        for part in slices(batches, "text", 4 << 20):
            ids, offsets = encoder.encode(part.column("text"))
            keys = curve_keys(ids, offsets)
            packed = [squeeze(np.append(ids[a:b], end_id).astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [part.column("id"), pa.array(keys), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "key", "ids"])

    return run


def _cut(length: int):
    """Fill sequences from sorted documents; what is left at the end makes sequences of powers of two."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        sequence, used = task, 0
        waiting: list[tuple] = []  # pieces of the open sequence: id, start, token ids, tokens of the document
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        expand = zstd.ZstdDecompressor().decompress

        def rows(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, kind if i == 0 else pa.int64()) for i, c in enumerate(columns)], names)

        def placed(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
            at = 0
            for name, start, ids, total in pieces:
                yield name, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, at
                at += len(ids)

        kind = pa.int64()
        for batch in batches:
            kind, out = batch.column("id").type, []
            for name, packed in zip(batch.column("id").to_pylist(), batch.column("ids")):
                ids, at = np.frombuffer(expand(packed.as_py()), "<u4"), 0
                while at < len(ids):
                    piece = ids[at : at + length - used]
                    waiting.append((name, at, piece, len(ids)))
                    at, used = at + len(piece), used + len(piece)
                    if used == length:
                        out += placed(waiting, sequence)
                        waiting, used, sequence = [], 0, sequence + 1
            yield rows(out, kind)
        out = []
        while used:
            size = 1 << (used.bit_length() - 1)
            taken, room = [], size
            while room:
                name, start, ids, total = waiting.pop(0)
                taken.append((name, start, ids[:room], total))
                if len(ids) > room:
                    waiting.insert(0, (name, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            out += placed(taken, sequence)
            used, sequence = used - size, sequence + 1
        yield rows(out, kind)

    return run


def pack(
    documents: DataFrame,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    length: int = 4096,
    end_id: int = 2,
) -> DataFrame:
    """Pieces of all documents, placed into sequences of at most ``length`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Columns: the document's id, ``start`` (its ids before
    the piece), ``length``, ``ids_crc32`` of the piece's ids as unsigned
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Documents are cut where a sequence is
    full. Each task's last tokens make sequences whose lengths are powers
    of two, so no sequence needs padding. Copies of a document have one
    sort key and are told apart by their id, so they spread over tasks.

    ``tokenizer`` is the path of a tokenizer definition of the kind that
    ``WordEncoder`` describes; by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = Scratch(documents.sparkSession, "packing").write(
        "encoded", rows.mapInArrow(_encoded(shared, end_id), f"id {kind}, key long, ids binary")
    )
    ordered = encoded.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "ids")
    counts = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ordered.mapInArrow(_cut(length), f"id {kind}, {counts}").withColumnRenamed("id", id_column)
