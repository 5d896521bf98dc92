"""Joining a per-key aggregate back to the rows it was computed from.

Spark estimates an aggregate's output as large as its input, so a join
of rows with their own group totals is planned as a sort-merge join and
the rows are shuffled on the group key, even when the totals are tiny.
With a low-cardinality key that shuffle is both large and skewed.
Writing the aggregate to the shared folder first gives the planner its
true size: below ``spark.sql.autoBroadcastJoinThreshold`` it is
broadcast and the rows are not shuffled at all; above it the join stays a
sort-merge join, with AQE splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haveli.sources.scratch import materialize


def join_aggregate(
    rows: DataFrame,
    aggregate: DataFrame,
    keys: list[str],
    how: str = "inner",
    purpose: str = "aggregate",
) -> DataFrame:
    """Join ``aggregate`` (one row per key) back to ``rows`` on ``keys``, NULL equal to NULL.

    The aggregate is materialized first (see module notes); the key
    columns appear once in the output, taken from ``rows``.
    """
    small = materialize(aggregate, purpose)
    renamed = small.select(
        *[F.col(k).alias(f"_agg_{k}") for k in keys], *[c for c in small.columns if c not in keys]
    )
    on = [rows[k].eqNullSafe(renamed[f"_agg_{k}"]) for k in keys]
    return rows.join(renamed, on, how).drop(*[f"_agg_{k}" for k in keys])
