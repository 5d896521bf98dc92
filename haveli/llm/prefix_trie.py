"""The trie of conversations' shared beginnings: how many start alike, and what sharing their prefixes would save.

Conversations become rows of turn ids, padded to equal length and sorted.
A node of the trie is then a run of neighbouring rows, and begins where a
row differs from the one above in any column so far. Spark deals the
rows out in sorted ranges. A node that reaches into the next range is
counted on both sides and put together again at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haveli.sources.scratch import Scratch

#: Columns of the padded matrices that are sorted at once.
_WIDTH = 8
_PAD = np.iinfo(np.int64).min
_CHUNK = 100_000

NODE = "key binary, depth long, parent_key binary, conv_id long, parent_conv_id long, n_convs long, "
NODE += "n_children long, n_leaves long, saved_tokens long, ends string"


def _turn_id(role: str, text: str) -> Column:
    """96 hash bits of a turn's role and text, and the text's length in the lowest 32 bits of ``rest``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    rest = F.shiftleft(F.hash(text, role).cast("long"), 32) + F.char_length(text)
    return F.struct(F.xxhash64(role, text).alias("turn"), rest.alias("rest"))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal key as one row: the ids as text, their number and the first of them."""
    for batch in batches:
        for part in (batch.slice(a, _CHUNK) for a in range(0, batch.num_rows, _CHUNK)):
            a, b, ids = (part.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            begins = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            text = list(map(str, ids.tolist()))
            joined = [",".join(text[x:y]) for x, y in zip(begins, [*begins[1:], len(ids)])]
            columns = [pa.array(a[begins]), pa.array(b[begins]), pa.array(ids[begins])]
            columns += [pa.array(np.diff(np.append(begins, len(ids)))), pa.array(joined)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "conv_id", "n", "ids"])


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(smallest id, number of ids, SHA-256 of the joined ids) of each key, from its sorted runs."""
    key, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for a, b, conv, count, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id", "n", "ids"))):
            if (a, b) != key:
                if key:
                    done.append((first, n, digest.hexdigest()))
                key, first, n, digest = (a, b), conv, 0, hashlib.sha256()
            digest.update(f"{',' if n else ''}{ids}".encode())
            n += count
        yield _table(done, "conv_id long, n long, ends string")
    if key:
        yield _table([(first, n, digest.hexdigest())], "conv_id long, n long, ends string")


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


def _levels(turn: np.ndarray, rest: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth: the rows that reach it, in sorted order, and where among them the nodes begin."""
    length = np.diff(offsets)
    rows, group = np.arange(len(length)), np.zeros(len(length), np.int64)
    levels = [(rows, np.zeros(1, np.int64))]
    for a in range(0, int(length.max()), _WIDTH):
        going = length[rows] > a
        rows, group = rows[going], group[going]
        column = a + np.arange(_WIDTH)
        inside = column < length[rows, None]
        cell = np.where(inside, offsets[rows, None] + column, 0)
        own = np.stack([np.where(inside, values[cell], _PAD) for values in (turn, rest)], axis=2)
        keys = own.reshape(len(rows), -1)
        order = np.lexsort((*keys.T[::-1], group))
        rows, group, inside, own = rows[order], group[order], inside[order], own[order]
        begins = np.ones(inside.shape, bool)
        begins[1:] = (own[1:] != own[:-1]).any(axis=2)
        begins[1:, 0] |= group[1:] != group[:-1]
        begins = np.logical_or.accumulate(begins, axis=1)
        for j in range(min(_WIDTH, int(length.max()) - a)):
            levels.append((rows[inside[:, j]], np.flatnonzero(begins[inside[:, j], j])))
        group = np.cumsum(begins[:, -1])
    return levels


def _keys(turn: np.ndarray, rest: np.ndarray, depth: int) -> list[bytes]:
    """A name for each of a row's nodes down to ``depth``, the same in every range."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(digest.copy().digest())
        if d < depth:
            digest.update(turn[d].tobytes() + rest[d].tobytes())
    return keys


def range_nodes(
    turn: np.ndarray, rest: np.ndarray, offsets: np.ndarray, conv: np.ndarray, n: np.ndarray, ends: pa.Array,
    before: int = -1, after: int = -1,
) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of different turn sequences; ``n`` conversations have sequence i, ``conv`` is the first of them.

    The range's first row has its first ``before`` turns in common with
    the range before, its last row ``after`` turns with the next one; -1
    means that there is no such range. Nodes of common turns get a key.
    They are counted here as far as they lie here, and as children and
    saved text only in the range where they begin.
    """
    length = np.diff(offsets)
    levels = _levels(turn, rest, offsets)
    edge_rows = levels[max(0, before)][0][0], levels[max(0, after)][0][-1]
    first, last = (_keys(turn[offsets[r] :], rest[offsets[r] :], c) for r, c in zip(edge_rows, (before, after)))
    saved, leaf, node_of = (np.zeros(len(length), np.int64) for _ in range(3))
    deeper = None
    for depth in range(len(levels) - 1, -2, -1):
        if depth >= 0:
            rows, begins = levels[depth]
            count = np.diff(np.append(begins, len(rows)))
            node_of[rows] = np.repeat(np.arange(len(begins)), count)
            fresh = np.ones(len(begins), np.int64)
            fresh[0] = depth > before
            key = np.full(len(begins), None, object)
            if depth <= before:
                key[0] = first[depth]
            if depth <= after:
                key[-1] = last[depth]
            smallest = np.minimum.reduceat(conv[rows], begins)
        if deeper:
            (own_key, own_depth, own_conv, *counts), child, child_fresh = deeper
            parent = node_of[child]
            above = (key[parent], smallest[parent]) if depth >= 0 else ([None], [None])
            columns = [own_key, own_depth, above[0], own_conv, above[1], *counts]
            kinds = [pa.binary(), pa.int64(), pa.binary(), *[pa.int64()] * 6]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*arrays, columns[-1]], [f.split()[0] for f in NODE.split(", ")])
        if depth < 0:
            return
        children = any_child = np.zeros(len(begins), np.int64)
        if deeper:
            any_child = np.bincount(parent, minlength=len(begins))
            children = np.bincount(parent, child_fresh, len(begins)).astype(np.int64)
        if depth:
            size = rest[offsets[rows] + depth - 1] & 0xFFFFFFFF
            saved[rows] += size * n[rows]
            saved[rows[begins]] -= size[begins] * fresh
        ended = rows[length[rows] == depth]
        leaf[ended] = any_child[node_of[ended]] == 0
        if after == depth and length[rows[-1]] == depth:
            leaf[rows[-1]] = 0  # the next range goes on from here
        end = np.full(len(begins), -1)
        end[node_of[ended]] = ended
        columns = [key, np.full(len(begins), depth), smallest]
        columns += [np.add.reduceat(n[rows], begins), children]
        columns += [np.add.reduceat(x[rows], begins) for x in (leaf, saved)]
        columns += [ends.take(pa.array(end, pa.int64(), mask=end < 0))]
        deeper = columns, rows[begins], fresh


def _nodes(range_: pa.Table, edge: pa.Table) -> pa.Table:
    sequences = range_.column("turns").combine_chunks()
    cells = sequences.flatten()
    turn, rest = (cells.field(c).to_numpy(zero_copy_only=False) for c in ("turn", "rest"))
    offsets = np.append(0, np.cumsum(sequences.value_lengths().to_numpy(zero_copy_only=False)))
    conv, n = (range_.column(c).to_numpy() for c in ("conv_id", "n"))
    common = (edge.column(c)[0].as_py() for c in ("before", "after"))
    return pa.Table.from_batches(range_nodes(turn, rest, offsets, conv, n, range_.column("ends").combine_chunks(), *common))


def _common(a: str, b: str) -> Column:
    """How many turns two sequences have in common from the first on; -1 if either is missing."""
    short = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, short), F.slice(b, 1, short), lambda x, y: x == y)
    differs = F.array_position(same, False)
    found = F.when(differs > 0, differs - 1).otherwise(short)
    return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).otherwise(found).cast("long")


def prefix_nodes(
    turns: DataFrame,
    conversation: str = "conv_id",
    position: str = "turn",
    role: str = "role",
    text: str = "text",
    range_turns: int = 1_000_000,
) -> DataFrame:
    """One row for each different beginning of a conversation: the first ``depth`` turns, by role and text.

    ``turns`` has one row per turn; a null role or text is empty. Turns are
    taken by ``position``; repeated positions all count, ordered by their
    content. A row without a position only says that the conversation
    exists, if without turns. Rows without a conversation id are left out.

    The node's members are the conversations that begin with its turns.
    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``;
    ``n_convs``, the members; ``n_children``; ``n_leaves``, nodes without
    children in its subtree, itself included; ``saved_tokens``, characters
    that need not be stored again if every node of the subtree is stored once;
    ``ends``, the SHA-256 of the ids, ascending and joined by commas, of
    members that end here. An empty table has no nodes.

    Conversations with the same turns are counted once, as one row. Ranges
    hold about ``range_turns`` turns; one conversation's turn ids (16 bytes
    each) must fit into a task's memory.
    """
    spark = turns.sparkSession
    work = Scratch(spark, "prefix-trie")
    turn = F.when(F.col(position).isNotNull(), F.struct(F.col(position).alias("at"), _turn_id(role, text).alias("id")))
    rows = turns.select(F.col(conversation).cast("long").alias("conv_id"), turn.alias("turn")).where("conv_id IS NOT NULL")
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).getField("id").alias("turns"))
    rows = rows.withColumns({"a": F.xxhash64("turns"), "b": F.xxhash64(F.size("turns"), "turns")})
    rows = work.write("conversations", rows)

    runs = rows.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    runs = runs.mapInArrow(_joined_ids, "a long, b long, conv_id long, n long, ids string")
    runs = runs.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    different = rows.select("conv_id", "turns").join(runs.mapInArrow(_digested, "conv_id long, n long, ends string"), "conv_id")
    different = work.write("sequences", different)

    total = different.agg(F.sum(F.size("turns"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // range_turns))
    ranged = different.repartitionByRange(ranges, "turns").withColumn("range", F.spark_partition_id())
    ranged = work.write("ranges", ranged)
    edges = ranged.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    in_order = Window.orderBy("range")  # one row for each range
    edges = edges.withColumns({"previous": F.lag("last").over(in_order), "next": F.lead("first").over(in_order)})
    edges = edges.select("range", _common("first", "previous").alias("before"), _common("last", "next").alias("after"))
    nodes = ranged.groupBy("range").cogroup(edges.groupBy("range")).applyInArrow(_nodes, NODE)
    nodes = work.write("nodes", nodes)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key IS NOT NULL").groupBy("key", "depth", "parent_key").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends").alias("ends")
    )
    shared = work.write("shared", shared)
    nodes = nodes.where("key IS NULL").unionByName(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"),
        *["n_convs", "n_children", "n_leaves", "saved_tokens"],
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"),
    )
