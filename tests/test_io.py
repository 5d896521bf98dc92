"""Sources and sinks: round trips, replacement, positional schemas, quarantine and restarts.

Input rows and files here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from support import sf_dir

from haveli.operators.changes import merge_listing_changes
from haveli.plans import export, refresh
from haveli.schemas import LISTING_CHANGES, LISTING_LINES, SUBURBS
from haveli.sources import ParquetResultStore, SourceTables, read_delimited
from haveli.sources.delimited import classify_export_lines, parse_listing_lines
from haveli.streaming import jobs

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_crlf_csv_with_other_header_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "suburbs.csv")
    with open(path, "w", newline="") as f:
        f.write("Sub_urban_ID,Sub_urban_name\r\n10003,North  Gate\r\n10004,Other\r\n")
    df = read_delimited(spark, path, SUBURBS)
    assert df.columns == ["suburban_id", "suburban_name"]
    assert rows_of(df) == [(10003, "North  Gate"), (10004, "Other")]


def test_tsv_cell_with_comma_stays_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rows.tsv")
    with open(path, "w") as f:
        f.write("ID\tSize\n1\t1,200 sq ft\n")
    df = read_delimited(spark, path, "id long, size string", sep="\t")
    assert rows_of(df) == [(1, "1,200 sq ft")]


def test_export_lines_partition_into_valid_quarantined_empty_and_header(spark):
    lines = SourceTables(spark, sf_dir("sf0.01")).listing_lines
    counts = {r["status"]: r["count"] for r in classify_export_lines(lines).groupBy("status").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert set(counts) <= {"valid", "header", "empty", "field_count", "bad_number"}
    assert counts["valid"] > 0 and counts["header"] > 0


def test_export_line_rules(spark):
    header = "\t".join(["Property_ID"] + ["x"] * 15)
    good = "\t".join(["7", "Name ", "Villa", "Ready to move", "", "100", "5", "1 sq ft", "2 BHK", "Furnished",
                      "a day ago", "12.5", "-77", "1", "2", "3"])
    bad_number = good.replace("\t100\t", "\t98.4 Lac\t")
    rows = [(1, "f", 1, header + "\r"), (2, "f", 2, good + "\r"), (3, "f", 3, ""), (4, "f", 4, "\r"),
            (5, "f", 5, good + "\tstray"), (6, "f", 6, bad_number), (7, "f", 7, "1\t2")]
    lines = spark.createDataFrame(rows, LISTING_LINES)
    status = dict(rows_of(classify_export_lines(lines).select("line_id", "status")))
    assert status == {1: "header", 2: "valid", 3: "empty", 4: "empty", 5: "field_count", 6: "bad_number", 7: "field_count"}
    valid, bad = parse_listing_lines(lines)
    (row,) = valid.collect()
    assert (row.property_name, row.project_url, row.price, row.longitude) == ("Name ", None, 100, -77.0)
    assert rows_of(bad.select("line_id", "reason")) == [(5, "field_count"), (6, "bad_number"), (7, "field_count")]


def test_refresh_twice_gives_the_same_tables(spark, scratch_dir):
    store = ParquetResultStore(spark, scratch_dir)
    source = sf_dir("sf0.001")
    first = rows_of(refresh.full_market_refresh(spark, source, store))
    snapshot = {name: rows_of(store.read(name)) for name, _ in first}
    second = rows_of(refresh.full_market_refresh(spark, source, store))
    assert first == second and len(first) == 7
    assert {name: rows_of(store.read(name)) for name, _ in second} == snapshot


def test_export_by_city_prunes_to_one_folder(spark, scratch_dir):
    source = sf_dir("sf0.01")
    t = SourceTables(spark, source)
    folder = os.path.join(scratch_dir, "by_city")
    export.export_listings_by_city(t.listings, t.localities, folder)
    everything = export.read_export(spark, folder)
    city = everything.select("city_name").first()[0]
    sub = [d for d in os.listdir(folder) if d.startswith("city_name=")]
    assert len(sub) == everything.select("city_name").distinct().count()
    one = export.read_export(spark, folder, city)
    assert "PartitionFilters" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == everything.where(F.col("city_name") == city).count()
    export.export_listings_by_city(t.listings, t.localities.where(F.col("city_name") == city), folder)
    assert export.read_export(spark, folder).select("city_name").distinct().count() == 1


@pytest.mark.parametrize("merge_every", [1, 2, 20])
def test_change_stream_restart_with_late_and_redelivered_changes(spark, scratch_dir, merge_every):
    t0 = dt.datetime(2024, 5, 1)
    batch1 = [
        (1, 10, "upsert", 100, 1, "Ready to move", None, t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=2)),
        (2, 11, "upsert", 50, 1, None, "Furnished", t0, t0),
    ]
    batch2 = [
        (3, 10, "upsert", 80, 1, None, None, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=3)),
        (2, 11, "upsert", 50, 1, None, "Furnished", t0, t0),
        (4, 11, "delete", None, None, None, None, t0 + dt.timedelta(hours=5), t0 + dt.timedelta(days=3)),
        (5, 12, "upsert", 7, 7, "Under Construction", None, t0, t0 + dt.timedelta(days=4)),
    ]
    landing, state, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "state", "ckpt"))
    spark.createDataFrame(batch1, LISTING_CHANGES).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    q = jobs.stream_listing_changes(spark, os.path.join(landing, "*"), state, ckpt, merge_every=merge_every)
    q.awaitTermination()
    spark.createDataFrame(batch2, LISTING_CHANGES).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    q = jobs.stream_listing_changes(spark, os.path.join(landing, "*"), state, ckpt, merge_every=merge_every)
    q.awaitTermination()
    got = rows_of(jobs.read_current_state(spark, state))
    expected = rows_of(merge_listing_changes(spark.createDataFrame(batch1 + batch2, LISTING_CHANGES)))
    assert got == expected
    assert [r[0] for r in got] == [10, 12]
    assert got[0][1] == 100
    assert os.path.isdir(os.path.join(state, "merged")) == (merge_every <= 2)


def test_ingest_keeps_very_late_rows_and_drops_repeats_across_a_restart(spark, scratch_dir):
    from haveli.schemas import LISTINGS

    def row(pid, at, name="Asha Greens"):
        return (pid, name, "Villa", "Ready to move", None, 1, 1, "1 sq ft", "1 BHK", "Furnished", "a day ago",
                1.0, 1.0, 1, 1, 1, "made up text", at)

    newest = dt.datetime(2024, 12, 1)
    first = [row(1, newest), row(2, newest - dt.timedelta(days=1))]
    second = [row(2, newest - dt.timedelta(days=1)), row(3, newest - dt.timedelta(days=300)), row(1, newest)]
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    spark.createDataFrame(first, LISTINGS).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    jobs.stream_listing_ingest(spark, os.path.join(landing, "*"), out, ckpt).awaitTermination()
    spark.createDataFrame(second, LISTINGS).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    jobs.stream_listing_ingest(spark, os.path.join(landing, "*"), out, ckpt).awaitTermination()
    got = sorted((r.property_id, r.listed_at) for r in jobs.read_appended(spark, out, LISTINGS).collect())
    assert got == sorted({(r[0], r[-1]) for r in first + second})


def test_replayed_micro_batch_rewrites_its_own_version(spark, scratch_dir):
    from haveli.operators.changes import STATE_COLUMNS, merge_into_state
    from haveli.streaming import versioned

    t0 = dt.datetime(2024, 6, 1)
    feed = spark.createDataFrame(
        [(1, 5, "upsert", 10, 1, None, None, t0, t0), (2, 5, "upsert", 20, 1, None, None, t0 + dt.timedelta(hours=1), t0),
         (3, 6, "delete", None, None, None, None, t0, t0)],
        LISTING_CHANGES,
    )
    state_dir = os.path.join(scratch_dir, "state")

    def apply(batch, batch_id):
        base = versioned.read_latest(spark, state_dir, before=batch_id)
        versioned.write_version(merge_into_state(base, batch).select(*STATE_COLUMNS), state_dir, batch_id)

    apply(feed.where("change_id = 1"), 0)
    apply(feed.where("change_id > 1"), 1)
    first = rows_of(versioned.read_latest(spark, state_dir))
    apply(feed.where("change_id > 1"), 1)
    assert rows_of(versioned.read_latest(spark, state_dir)) == first
    assert versioned.complete_versions(spark, state_dir) == [0, 1]
    assert rows_of(merge_into_state(None, feed).select(*STATE_COLUMNS)) == first


def test_incremental_totals_add_each_file_once(spark, scratch_dir):
    from haveli.operators.analyses import investment_by_city
    from haveli.plans import incremental

    t = SourceTables(spark, sf_dir("sf0.01"))
    rows = t.listings.withColumn("_part", F.pmod(F.xxhash64("property_id", "listed_at"), F.lit(3)))
    landing, totals, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "totals", "ckpt"))
    for part in range(3):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"p{part}"))
        incremental.run_incremental_investment(spark, os.path.join(landing, "*"), t.localities, totals, ckpt)
    incremental.run_incremental_investment(spark, os.path.join(landing, "*"), t.localities, totals, ckpt)
    got = rows_of(incremental.read_totals(spark, totals))
    assert got == rows_of(investment_by_city(t.listings, t.localities))


def test_daily_stream_counts_every_row_however_late(spark, scratch_dir):
    from haveli.schemas import LISTINGS, LOCALITIES

    def row(pid, at):
        return (pid, "n", "Villa", None, None, 1, 1, None, None, None, None, None, None, 1, 1, 1, None, at)

    localities = spark.createDataFrame([(1, "L", "C", 1.0, 1.0)], LOCALITIES)
    d0 = dt.datetime(2024, 3, 10, 12)
    first = [row(1, d0), row(2, d0 + dt.timedelta(days=20))]
    second = [row(3, d0 + dt.timedelta(days=10)), row(4, d0 - dt.timedelta(days=30)), row(5, d0 + dt.timedelta(days=20))]
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    spark.createDataFrame(first, LISTINGS).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    jobs.stream_daily_new_listings(spark, os.path.join(landing, "*"), localities, out, ckpt).awaitTermination()
    spark.createDataFrame(second, LISTINGS).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    jobs.stream_daily_new_listings(spark, os.path.join(landing, "*"), localities, out, ckpt).awaitTermination()
    got = {(r.day, r.listing_rows) for r in jobs.read_published(spark, out).collect()}
    # d0 - 30 days is 50 days behind the newest scrape time.
    assert got == {(dt.date(2024, 2, 9), 1), (dt.date(2024, 3, 10), 1), (dt.date(2024, 3, 20), 1), (dt.date(2024, 3, 30), 2)}


def test_refresh_a_chosen_subset(spark, scratch_dir):
    import pytest

    store = ParquetResultStore(spark, scratch_dir)
    tables = SourceTables(spark, sf_dir("sf0.001"))
    out = rows_of(refresh.refresh_dashboard(spark, tables, store, only=["builders_analysis"]))
    assert [name for name, _ in out] == ["builders_analysis"]
    assert not os.path.exists(os.path.join(scratch_dir, "population_spread"))
    with pytest.raises(ValueError):
        refresh.refresh_dashboard(spark, tables, store, only=["no_such_table"])


def test_line_stream_restart_equals_batch_parse(spark, scratch_dir):
    lines = SourceTables(spark, sf_dir("sf0.01")).listing_lines
    marked = lines.withColumn("_half", F.col("line_no") % 2)
    landing, good, bad, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "good", "bad", "ckpt"))
    for half in (0, 1):
        marked.where(F.col("_half") == half).drop("_half").coalesce(1).write.parquet(os.path.join(landing, f"h{half}"))
        jobs.stream_listing_file_ingest(spark, os.path.join(landing, "*"), good, bad, ckpt).awaitTermination()
    valid, quarantined = parse_listing_lines(lines)
    assert rows_of(jobs.read_batches(spark, good).select(*jobs.LOADED_EXPORT_COLUMNS)) == rows_of(valid)
    assert rows_of(jobs.read_batches(spark, bad).select(*quarantined.columns)) == rows_of(quarantined)


def test_unquoted_csv_keeps_quote_characters(spark, scratch_dir):
    path = os.path.join(scratch_dir, "quoted.csv")
    with open(path, "w", newline="") as f:
        f.write('Sub_urban_ID,Sub_urban_name\r\n1,"Old" Town\r\n2,Plain\r\n')
    df = read_delimited(spark, path, SUBURBS, quote="")
    assert rows_of(df) == [(1, '"Old" Town'), (2, "Plain")]


def test_reports_over_tsv_sources_equal_parquet_sources(spark, scratch_dir):
    from haveli.operators.analyses import bargain_limits

    parquet = SourceTables(spark, sf_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "tsv")
    for name in ["listings", "localities", "builders"]:
        table = parquet.table(name)
        if name == "listings":
            table = table.drop("description").withColumn("description", F.lit(None).cast("string"))
            table = table.select(*parquet.table(name).columns)
        table.write.option("header", True).option("sep", "\t").option("nullValue", "\\N").csv(
            os.path.join(folder, f"{name}.tsv")
        )
    options = {"header": True, "sep": "\t", "nullValue": "\\N"}
    tsv = SourceTables(spark, folder, fmt="csv", layout="{root}/{name}.tsv", options=options)
    got = bargain_limits(tsv.listings, tsv.localities, tsv.builders)
    want = bargain_limits(parquet.listings, parquet.localities, parquet.builders)
    assert rows_of(got) == rows_of(want)


def test_export_keeps_city_names_with_path_characters(spark, scratch_dir):
    from haveli.schemas import LISTINGS, LOCALITIES

    # Made-up city names with characters that need escaping in folder names.
    cities = ["North/East", "a=b", "50% Town", "veltara", "Veltara"]
    localities = spark.createDataFrame([(i, f"L{i}", c, 1.0, 1.0) for i, c in enumerate(cities)], LOCALITIES)
    rows = [(i, "n", "Villa", None, None, 1, 1, None, None, None, None, None, None, i, 1, 1, None,
             dt.datetime(2024, 1, 1)) for i in range(len(cities))]
    listings = spark.createDataFrame(rows, LISTINGS)
    folder = os.path.join(scratch_dir, "export")
    export.export_listings_by_city(listings, localities, folder)
    back = export.read_export(spark, folder)
    assert sorted(r.city_name for r in back.collect()) == sorted(cities)
    assert [r.property_id for r in export.read_export(spark, folder, "North/East").collect()] == [0]
