"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.sources.scratch import Scratch


def _linked_to_smallest(work: Scratch, around: DataFrame, moved: DataFrame) -> DataFrame:
    """Link v of each (u, v) row in ``moved`` to the smallest of u and its neighbours in ``around``.

    The minima are written first: with both join inputs read from files,
    a node with very many links can be split over tasks.
    """
    least = around.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    least = work.write("minima", least)
    return moved.join(least, "u").select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b")).where("a <> b")


def connected_components(links: DataFrame, work_dir: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, rows with a NULL end are ignored. Each round
    links every node's larger neighbours to its smallest neighbour, then
    does the same with its smaller neighbours, until every node is linked
    to its component's smallest node alone. Rounds grow with the
    logarithm of a chain's length. No pairs within a component are
    formed, and each round is written to the shared folder, so a lost
    executor recomputes one round at most. With ``max_rounds`` set,
    running out of rounds raises.
    """
    work = Scratch(links.sparkSession, "components", work_dir)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = work.write("links", links.distinct())
    state, rounds = None, 0
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if found == state:
            work.drop("links", keep_last=1)
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        state, rounds = found, rounds + 1
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        links = work.write("links", _linked_to_smallest(work, both, both.where("v > u")).distinct())
        down = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
        itself = down.select("u", F.col("u").alias("v")).distinct()
        links = work.write("links", _linked_to_smallest(work, down, down.unionByName(itself)).distinct())
        work.drop("links", keep_last=1)
        work.drop("minima")
