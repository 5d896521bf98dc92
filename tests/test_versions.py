"""Versioned tables of streaming jobs: replays, restarts, and what is kept of old versions."""

import os

from support import sf_dir

from haveli.operators.changes import merge_listing_changes
from haveli.streaming import jobs, versioned


def test_writer_deletes_only_its_own_old_versions(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    table = lambda n: spark.range(n)
    versioned.write_version(table(1), root, 0)  # of an earlier run
    writer = versioned.VersionWriter(root, keep=2)
    for batch in (1, 2, 3, 3, 4):
        base = versioned.read_latest(spark, root, before=batch)
        assert base.count() == batch
        writer.write(table(batch + 1), batch)
    assert versioned.complete_versions(spark, root) == [0, 3, 4]
    assert versioned.complete_versions(spark, root, above=3) == [4]
    assert versioned.latest_version(spark, root) == 4
    assert versioned.latest_version(spark, root, before=3) == 0
    assert versioned.latest_version(spark, root, before=0) is None


def test_change_feed_state_stays_small_and_right_across_a_restart(spark, scratch_dir):
    landing, state, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "state", "checkpoint"))
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "listing_changes.parquet"))
    parts = feed.repartition(12, "change_id").persist()
    for run in (0, 1):
        for i in range(6):
            piece = parts.where(f"pmod(change_id, 12) = {run * 6 + i}").coalesce(1)
            piece.write.parquet(os.path.join(landing, f"p{run}{i}"))
        query = jobs.stream_listing_changes(
            spark, os.path.join(landing, "*"), state, checkpoint, max_files_per_trigger=1, merge_every=2
        )
        query.awaitTermination()
    expected = merge_listing_changes(feed)
    found = jobs.read_current_state(spark, state).select(*expected.columns)
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert len(versioned.complete_versions(spark, f"{state}/merged")) <= 4  # two of each run
    assert len(versioned.complete_versions(spark, f"{state}/changes")) <= 9
