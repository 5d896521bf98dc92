"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are found through an inverted index on byte positions. Two
64-bit fingerprints with at most 4 differing bits agree in at least 4 of
their 8 bytes, and any 4 of 8 positions include one of 20 fixed triples.
So each fingerprint is filed under the values of those 20 byte triples:
every pair to be linked shares a posting list, and the lists stay short.
Within a list, pairs are tallied by the number of positional bytes they
share; those that reach the guaranteed minimum are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.llm.arrays import WHITE_SPACE, byte_set, slices, spaced, split_words
from haveli.operators.components import connected_components
from haveli.sources.scratch import Scratch

BYTES = 8


def simhash(hashes: np.ndarray) -> int:
    """Each bit is 1 if it is set in over half the 64-bit hashes; 0 for no hashes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _fingerprints_of(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    words = split_words(texts, byte_set(WHITE_SPACE), lower=True)
    joined, to = spaced(words)
    line, digest = joined.tobytes(), xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.int64)
    for d, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if a < b:
            k = min(shingle_words, b - a)
            starts, ends = to[a : b - k + 1].tolist(), (to[a + k : b + 1] - 1).tolist()
            found = [digest(line[s:e], seed) for s, e in zip(starts, ends)]
            out[d] = simhash(np.array(found, np.uint64))
    return out


def fingerprints(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """(id, fingerprint) for every row: the SimHash of its whole text's word shingles.

    A-Z are lower-cased, words are split at ASCII white space, and a
    shingle's hash is XXH64 of its words joined by a space. Repeated
    shingles count each time. A text with fewer words than a shingle is
    one shingle; a text without words, or null, has fingerprint 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = pa.array(_fingerprints_of(part.column("text"), shingle_words, seed))
            yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def byte_triples(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of 3 byte positions, one of which lies within any 8 - ``max_bits`` positions (at most 5 bits)."""
    every = list(combinations(range(BYTES), 3))
    if max_bits > 5:
        raise ValueError("max_bits is 5 at most: beyond, two fingerprints may share fewer than 3 bytes")
    if max_bits == 5:
        return every
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    return [t for t in every if sorted(group[p] for p in t) in ([0, 0, 0], [1, 1, 1], [0, 0, 1], [1, 1, 2], [0, 2, 2])]


def links_within(found: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect just those of the distinct fingerprints that pairs within ``max_bits`` connect.

    A fingerprint is compared with those not reached yet, and leaves them
    once it is reached, so a dense group costs little more than its size.
    """
    links, rest = [], found
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            differing = rest ^ one
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                links.append((np.full(len(reached), one), reached))
                front.extend(reached)
    return links


def _links_of_lists(max_bits: int):
    """A function for mapInArrow over rows sorted by posting list; a list may span batches."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts, sizes = np.concatenate([[0], cuts]), np.diff(np.concatenate([[0], cuts, [len(keys)]]))
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        links = [(a[near], b[near])]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            links += links_within(np.unique(prints[s : s + n]), max_bits)
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = [], []
        for batch in batches:
            key = batch.column("list").to_numpy(zero_copy_only=False)
            one = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(key):
                continue
            cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
            if cut or (keys and keys[-1][-1] != key[0]):
                yield from linked(np.concatenate([*keys, key[:cut]]), np.concatenate([*prints, one[:cut]]))
                keys, prints = [], []
            keys.append(key[cut:])
            prints.append(one[cut:])
        if keys:
            yield from linked(np.concatenate(keys), np.concatenate(prints))

    return run


def near_fingerprints(distinct: DataFrame, max_bits: int = 4, list_size: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` which differ in at most ``max_bits`` bits.

    A posting list of over ``list_size`` fingerprints is cut into parts,
    and every two parts are compared in a task of their own: no task
    holds more than about two parts, and no pair is lost.
    """
    lists = []
    for n, positions in enumerate(byte_triples(max_bits)):
        key = F.lit(n).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)))
        lists.append(key)
    filed = distinct.select("fingerprint", F.explode(F.array(*lists)).alias("list"))
    long = filed.groupBy("list").agg(F.ceil(F.count("*") / list_size).alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    filed = filed.join(Scratch(distinct.sparkSession, "long-lists").write("rows", long), "list", "left")
    filed = filed.select("fingerprint", "list", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
    cell = F.shiftleft(F.least("own", "other"), 16).bitwiseOR(F.greatest("own", "other"))
    filed = filed.select("fingerprint", F.when(cell == 0, F.col("list")).otherwise(F.xxhash64("list", cell)).alias("list"))
    return filed.repartition("list").sortWithinPartitions("list").mapInArrow(_links_of_lists(max_bits), "a long, b long")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    seed: int = 42,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    Fingerprints within ``max_bits`` differing bits are linked, and links
    are followed transitively; ``component_id`` is the smallest id that is
    reached, the row's own included. ``fingerprint`` is in 16 hexadecimal
    digits. Texts without words share fingerprint 0 and are linked like
    any other. Repeated rows stay, each with its result; a null id is
    kept and never names a component unless all its members are null.
    """
    work = Scratch(documents.sparkSession, "simhash")
    rows = work.write("fingerprints", fingerprints(documents, id_column, text, shingle_words, seed))
    distinct = work.write("distinct", rows.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = work.write("named", named)
    least = work.write("least", named.groupBy("component").agg(F.min("least").alias("component_id")))
    named = work.write("classes", named.join(least, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
