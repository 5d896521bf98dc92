"""The prefix trie against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from haveli.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs int"


def plain_nodes(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, at, role, text, *_ in rows:
        if conv is not None:
            turns[conv] += [] if at is None else [(at, role or "", text or "")]
    sequences = {c: tuple((role, text) for _, role, text in sorted(t)) for c, t in turns.items()}
    members, children = defaultdict(set), defaultdict(set)
    for c, own in sequences.items():
        for d in range(len(own) + 1):
            members[own[:d]].add(c)
            if d:
                children[own[: d - 1]].add(own[:d])

    def below(node):
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for more_leaves, more_saved in map(below, children[node]):
            leaves, saved = leaves + more_leaves, saved + more_saved
        return leaves, saved

    out = []
    for node in list(members):
        ends = ",".join(str(c) for c in sorted(members[node]) if sequences[c] == node)
        parent = min(members[node[:-1]]) if node else None
        row = (min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below(node))
        out.append((*row, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(conversations: int, words: int, seed: int) -> list[tuple]:
    """Made-up chats over few different turns, so that many begin alike and many are equal."""
    chance, rows = random.Random(seed), []
    for c in range(conversations):
        if chance.random() < 0.3:
            own = [("user", "hello"), ("assistant", "hi")]  # a third of all are the same
        else:
            roles = ["user", "assistant", None]
            own = [(chance.choice(roles), chance.choice(["", None, *"abcdef"[:words]])) for _ in range(chance.randint(0, 6))]
        rows += [(c, t, role, text, "x", None) for t, (role, text) in enumerate(own)] or [(c, None, "user", "x", "x", 1)]
    return rows


@pytest.mark.parametrize("conversations, words, ranges", [(300, 2, 40), (200, 6, 7), (60, 1, 1)])
def test_equals_plain_dictionary(spark, conversations, words, ranges):
    rows = made_up_turns(conversations, words, ranges)
    rows += [(1000, t, "user", f"turn {t % 3}" * (t % 2), "x", 1) for t in range(30)]
    rows += [(1001, t, "user", f"turn {t % 3}" * (t % 2), "x", 1) for t in range(19)]
    rows += [(1002, 0, "user", "twice", "x", 1), (1002, 0, "user", "again", "x", 1), (None, 0, "user", "no id", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = sorted((tuple(r) for r in prefix_nodes(frame).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == plain_nodes(rows)


def test_without_turns(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_nodes(spark.createDataFrame([(5, None, None, None, "", 1), (4, None, None, None, "", 1)], SCHEMA)).collect()
    assert [tuple(r) for r in only] == plain_nodes([(5, None, None, None), (4, None, None, None)])
