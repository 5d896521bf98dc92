"""Byte-level BPE: texts to token ids and back, by the ranks of a vocabulary file.

A text is first cut into words, numbers, runs of marks, runs of white
space and English contractions. Each character is a step between a few
states ("within letters", "after an apostrophe", ...), and steps can be
joined into one before the state they start from is known. So a text's
states are found for many stretches at once, without a regular
expression. Each different slice is then merged once, pair by pair, and
remembered.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import slices, text_bytes

#: What a character is, given the one after it.
LETTER, NUMBER, MARK, APOSTROPHE, ENDING, ENDING_OF_TWO, SPACE_BEFORE, BLANK_BEFORE, BLANK = range(9)
#: Where the text is after a character. CLOSED: the next character begins a slice, whatever it is.
CLOSED, LETTERS, NUMBERS, MARKS, QUOTE, HALF_ENDING, SPACE, BLANKS = range(8)

#: State after a character that begins a slice, in the order of the character kinds.
BEGINS = [LETTERS, NUMBERS, MARKS, QUOTE, LETTERS, LETTERS, SPACE, CLOSED, BLANKS]
#: (state, character kinds, next state) where the character belongs to the slice before it.
CONTINUES = [
    (LETTERS, (LETTER, ENDING, ENDING_OF_TWO), LETTERS),
    (NUMBERS, (NUMBER,), NUMBERS),
    (MARKS, (MARK, APOSTROPHE), MARKS),
    (QUOTE, (MARK, APOSTROPHE), MARKS),
    (QUOTE, (ENDING,), CLOSED),
    (QUOTE, (ENDING_OF_TWO,), HALF_ENDING),
    (HALF_ENDING, (LETTER, ENDING, ENDING_OF_TWO), CLOSED),
    (SPACE, (LETTER, ENDING, ENDING_OF_TWO), LETTERS),
    (SPACE, (NUMBER,), NUMBERS),
    (SPACE, (MARK, APOSTROPHE), MARKS),
    (BLANKS, (BLANK,), BLANKS),
]

#: White space by the Unicode property of that name: first and last code points.
WHITE_SPACE = [(0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A)]
WHITE_SPACE += [(0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
#: Letters and numbers that Unicode 16 added, for Python versions with older tables.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79)]
NEW_NUMBERS += [(0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, MARK or BLANK for every code point."""
    of = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((of.get(unicodedata.category(chr(c))[0], MARK) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((WHITE_SPACE, BLANK), (NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            kinds[first : last + 1] = kind
    return kinds


@lru_cache(maxsize=1)
def _steps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All steps that joined characters can make.

    Returns the states they lead to from each state, the number of the
    step that joins any two, and whether a character kind continues the
    slice from each state. The first 9 steps are those of the character
    kinds; the next 9 are the same at the start of a text.
    """
    after = np.tile(BEGINS, (8, 1))
    continues = np.zeros((8, 9), bool)
    for state, kinds, following in CONTINUES:
        after[state, list(kinds)] = following
        continues[state, list(kinds)] = True
    known = [tuple(after[:, k].tolist()) for k in range(9)] + [(after[CLOSED, k].item(),) * 8 for k in range(9)]
    number = {step: n for n, step in reversed(list(enumerate(known)))}
    for first in known:  # grows while it is read
        for then in known[:18]:
            both = tuple(then[s] for s in first)
            if both not in number:
                number[both] = len(known)
                known.append(both)
    table = np.array(known, np.uint8)
    joined = [[number[tuple(row)] for row in table[:, first].tolist()] for first in table]
    return table, np.array(joined, np.uint16), continues


def _states(steps: np.ndarray, width: int = 64) -> np.ndarray:
    """The state after each step, from CLOSED: stretches are joined first, then all walked side by side."""
    table, joined, _ = _steps()
    rows = -(-len(steps) // width)
    grid = np.zeros(rows * width, np.uint16)
    grid[: len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    state = np.full(rows, CLOSED, np.uint8)
    if rows > 1:
        whole = grid[0]
        for row in grid[1:]:
            whole = joined[whole, row]
        state[1:] = _states(whole, width)[:-1]
    out = np.empty(grid.shape, np.uint8)
    for i, row in enumerate(grid):
        out[i] = state = table[row, state]
    return out.T.reshape(-1)[: len(steps)]


def slice_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions in the code points ``points`` where a slice begins; ``first`` are those where a text begins."""
    kinds = character_kinds()[points]
    ends_text = np.zeros(len(points), bool)
    ends_text[first[1:] - 1] = ends_text[-1] = True
    after = np.append(kinds[1:], BLANK)
    after[ends_text] = BLANK
    following = np.append(points[1:], 0)
    following[ends_text] = 0
    inner = (kinds == BLANK) & (after != BLANK)
    kinds[inner] = np.where(points[inner] == ord(" "), SPACE_BEFORE, BLANK_BEFORE)
    kinds[points == ord("'")] = APOSTROPHE
    for letter in "stmd":
        kinds[points == ord(letter)] = ENDING
    for letter, then in ("re", "ve", "ll"):
        kinds[(points == ord(letter)) & (following == ord(then))] = ENDING_OF_TWO
    steps = kinds.astype(np.uint16)
    steps[first] += 9
    before = np.append(np.uint8(CLOSED), _states(steps)[:-1])
    before[first] = CLOSED
    return np.flatnonzero(~_steps()[2][before, kinds])


#: Above every token id.
_NONE = 1 << 30


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: the neighbours whose union ranks lowest are joined first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))  # where the part that starts at i ends; 0 once it is part of another
    before = list(range(-1, len(piece) - 1))
    waiting: list[tuple[int, int, int]] = []

    def propose(a: int) -> None:
        if a >= 0 and end[a] < len(piece):
            z = end[end[a]]
            rank = ranks.get(piece[a:z])
            if rank is not None:
                heapq.heappush(waiting, (rank, a, z))

    for i in range(len(piece)):
        propose(i)
    while waiting:
        _, a, z = heapq.heappop(waiting)
        b = end[a]
        if not b or b >= len(piece) or end[b] != z:
            continue
        end[a], end[b] = z, 0
        if z < len(piece):
            before[z] = a
        propose(before[a])
        propose(a)
    out, a = [], 0
    while a < len(piece):
        out.append(ranks[piece[a : end[a]]])
        a = end[a]
    return out


class ByteCodec:
    """Encodes and decodes texts in Arrow arrays by the lines of a rank file (base64 token, space, rank).

    Slices that were merged before are remembered, in about ``most_bytes``
    of memory at most.
    """

    def __init__(self, rank_file: str, most_bytes: int = 32 << 20):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = np.zeros(max(ranks.values()) + 2, np.int64)
        for token, rank in ranks.items():
            size[rank + 1] = len(token)
        self.size, self.start = size[1:], np.cumsum(size)
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
        pairs = np.array([(a << 32 | b, r) for a, b, r in halves if a is not None and b is not None])
        self.pair, self.union = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.most_bytes = most_bytes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, bytes] = {}  # slice: its ids as 32-bit numbers
        self.held = 0

    def _unions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the tokens that neighbouring tokens make together, _NONE where they make none."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where(self.pair[at] == pair, self.union[at], _NONE)

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The 32-bit ids of pieces that are no tokens themselves, by one merge in every piece at a time."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), size)
        union = np.full(len(ids), _NONE)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        union[inner] = self._unions(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            begins = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            best = np.minimum.reduceat(union << 32 | np.arange(len(ids)), begins)
            going = best >> 32 < _NONE
            if not going.all():
                rest = np.repeat(going, np.diff(np.append(begins, len(ids))))
                done.append((piece[~rest], ids[~rest]))
                best = best[going] - np.cumsum(~rest)[best[going] & 0xFFFFFFFF]
                piece, ids, union = piece[rest], ids[rest], union[rest]
            at = best & 0xFFFFFFFF
            ids[at] = union[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            piece, ids, union = piece[keep], ids[keep], union[keep]
            for left in (at, at[at > 0] - 1):
                inner = left + 1 < len(ids)
                inner[inner] = piece[left[inner]] == piece[left[inner] + 1]
                union[left] = _NONE
                union[left[inner]] = self._unions(ids[left[inner]], ids[left[inner] + 1])
        piece, ids = (np.concatenate(x) for x in zip(*done))
        ids = ids[np.argsort(piece, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(piece, minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Merge pieces and remember them; the few long ones by themselves."""
        short = [p for p in pieces if len(p) <= 100 and p not in self.ranks]
        rest = (p for p in pieces if len(p) > 100 or p in self.ranks)
        self.known.update((p, np.array(merge_pairs(p, self.ranks), np.int32).tobytes()) for p in rest)
        if short:
            self.known.update(zip(short, self._merge_all(short)))
        self.held += sum(180 + len(p) + len(self.known[p]) for p in pieces)

    def _encode_stretch(self, data: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Token ids of UTF-8 bytes; texts begin at the bytes ``first``."""
        raw = data.tobytes()
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        byte = np.flatnonzero((data & 0xC0) != 0x80)
        edges = np.append(byte[slice_starts(points, np.searchsorted(byte, first))], len(data)).astype(np.int32)
        pieces = pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(raw)])
        pieces = pieces.dictionary_encode()
        different = pieces.dictionary.to_pylist()
        if self.held > self.most_bytes:
            self._forget()
        self._learn([p for p in different if p not in self.known])
        merged = [self.known[p] for p in different]
        size = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = np.frombuffer(b"".join(merged), np.int32)
        start = np.cumsum(size) - size
        number = pieces.indices.to_numpy()
        size, start = size[number], start[number]
        return ids[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]

    def encode(self, texts: pa.Array, stretch: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, the byte of its text where each begins, and the n + 1 offsets of the texts.

        Long texts are cut into stretches at a space after a visible ASCII
        character, where a slice always begins.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        first = np.unique(offsets[:-1][np.diff(offsets) > 0])
        cuts = 1 + np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > 32) & (data[:-1] < 127))
        cuts, first = np.append(cuts, len(data)), np.append(first, len(data))
        found, a = [], 0
        while a < len(data):
            b = min(x[min(np.searchsorted(x, a + stretch), len(x) - 1)] for x in (cuts, first))
            own = first[np.searchsorted(first, a) : np.searchsorted(first, b)] - a
            found.append(self._encode_stretch(data[a:b], np.union1d(own, [0])))
            a = b
        ids = np.concatenate(found)
        ends = np.cumsum(self.size[ids])
        tokens = np.searchsorted(ends, offsets, "right")
        tokens[-1] = len(ids)
        starts = ends - self.size[ids]
        return ids, starts - np.repeat(offsets[:-1], np.diff(tokens)), tokens

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        size = self.size[ids]
        return self.bytes[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


@lru_cache(maxsize=1)
def _codec(rank_file: str) -> ByteCodec:
    return ByteCodec(rank_file)


def _encode(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part in slices(batches, "text", 1 << 20):
            ids, starts, offsets = codec.encode(part.column("text"))
            offsets = pa.array(offsets, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (ids, starts)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *lists], ["id", "ids", "starts"])

    return run


def _decode(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for n in range(0, batch.num_rows, 1000):
                part = batch.slice(n, 1000)
                lists = part.column(at)
                ids = lists.flatten().to_numpy()
                tokens = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
                edges = np.append(0, np.cumsum(codec.size[ids]))[tokens]
                data = [None, pa.py_buffer(edges), pa.py_buffer(codec.decode(ids))]
                decoded = pa.Array.from_buffers(pa.large_binary(), part.num_rows, data)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded.cast(pa.binary())], [*part.schema.names, "decoded"])

    return run


def _shared_ranks(frame: DataFrame, ranks: str):
    with open(ranks, encoding="ascii") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, ranks: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, ids, starts) for every row of ``documents``: its token ids, and the UTF-8 byte where each token begins.

    ``ranks`` is the path of a rank file, as the tiktoken library reads
    it. Whole texts are encoded, without special tokens: their strings are
    ordinary text. A null or empty text has no tokens. Rows are independent,
    so repeated rows and ids give repeated results.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_encode(_shared_ranks(documents, ranks)), f"id {kind}, ids array<int>, starts array<int>")
    return found.withColumnRenamed("id", id_column)


def decode_tokens(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes of the tokens in its column ``ids``.

    Any part of a text's tokens can be decoded; ``starts`` tells where in
    the text it lies. A part may begin or end within a character, so bytes are
    returned. No tokens, or a null list, give no bytes.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(_decode(_shared_ranks(tokens, ranks)), f"{columns}, decoded binary")
