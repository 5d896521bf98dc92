"""Invested totals kept current by scheduled runs that add only unprocessed listing files.

Each run is a Structured Streaming query with an ``availableNow``
trigger: the checkpoint records which files earlier runs processed, so a
run picks up exactly the files that arrived since (late rows included,
whatever their scrape time), and a failed run is retried from the same
place. Each micro-batch adds its per-group sums to the latest totals and
writes the result as a new version keyed by batch id, so a replayed
batch rewrites its own version instead of adding twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.operators.analyses import investment_by_city
from haveli.schemas import LISTINGS
from haveli.streaming import versioned
from haveli.streaming.jobs import read_stream


def add_to_totals(totals: DataFrame | None, increments: DataFrame) -> DataFrame:
    """Per (year, city_name) sum of stored totals and new increments; NULL only if both are."""
    if totals is None:
        return increments
    both = totals.select("year", "city_name", "investment").unionByName(increments)
    return both.groupBy("year", "city_name").agg(F.sum("investment").alias("investment"))


def run_incremental_investment(
    spark: SparkSession,
    source: str,
    localities: DataFrame,
    totals_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """One scheduled run: add every listing file not yet processed, then stop."""
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger)
    table = versioned.VersionWriter(totals_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        increments = investment_by_city(batch, localities)
        base = versioned.read_latest(spark_, totals_dir, before=batch_id)
        table.write(add_to_totals(base, increments), batch_id)

    query = (
        rows.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame | None:
    """The current stored totals, or None before the first run."""
    return versioned.read_latest(spark, totals_dir)
