"""Streaming jobs over arriving listing files, export lines and the change feed.

Every job reads a folder of Parquet files as a file stream with an
explicit schema, keeps its progress and state in ``checkpoint_dir``, and
writes exactly once: either through a file sink (append, committed with
the checkpoint) or through ``foreachBatch`` into a table versioned by
batch id (see :mod:`haveli.streaming.versioned`). A job stopped at any
point and started again with the same checkpoint neither loses nor
repeats input.

``trigger`` defaults to ``{"availableNow": True}`` (process what has
arrived, then stop), which suits scheduled runs; pass
``{"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haveli.functions import age_bucket, builder_tier, demand_band, truncated_mean, utc_date
from haveli.operators.changes import STATE_COLUMNS, current_listings, latest_state, merge_into_state
from haveli.schemas import EXPORT_COLUMNS, LISTING_CHANGES, LISTING_COLUMNS, LISTING_LINES, LISTINGS
from haveli.sources.delimited import classify_export_lines, export_lines_to_listings, quarantined_export_lines
from haveli.streaming import versioned

DEFAULT_TRIGGER = {"availableNow": True}
# Columns of the listings loaded from export lines.
LOADED_EXPORT_COLUMNS = ["line_id", *EXPORT_COLUMNS]
# How far behind the newest scrape time late rows are still expected.
LATE_ROWS_ALLOWED = "14 days"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``source`` with an explicit schema."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _start(writer, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or DEFAULT_TRIGGER)).start()


# Appending jobs (file sink, exactly once through the checkpoint).


def stream_listing_ingest(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append scraped listings to ``output_dir``, dropping re-scraped repeats.

    A repeat has the same (``property_id``, ``listed_at``) as an earlier
    row. The keys of all rows stay in checkpointed state, so a repeat is
    caught however long after the first copy it arrives, and no row is
    dropped for being late. State grows by one key for each distinct
    listing; keep it off the heap with the RocksDB provider.
    """
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger)
    deduped = rows.dropDuplicates(["property_id", "listed_at"])
    writer = deduped.select(*LISTING_COLUMNS).writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, trigger)


def stream_price_cuts(
    spark: SparkSession,
    listings_source: str,
    changes_source: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Append every change that puts a property below its scraped price within ``within_days`` of the scrape.

    Both feeds are streams, and either side of a match may arrive first and
    any length of time before the other. So the keys and prices of all
    rows stay in checkpointed state: no match is lost, and copies
    of a row don't repeat it. Keep state off the heap with the RocksDB
    provider.
    """
    scrapes = read_stream(spark, listings_source, LISTINGS, max_files_per_trigger).where("price > 0")
    scrapes = scrapes.select(F.col("property_id").alias("scraped_id"), "listed_at", F.col("price").alias("listed_price"))
    changes = read_stream(spark, changes_source, LISTING_CHANGES, max_files_per_trigger)
    changes = changes.where("op <> 'delete' AND price > 0").select(
        "property_id", "change_id", "changed_at", F.col("price").alias("new_price")
    )
    soon = F.col("changed_at") <= F.col("listed_at") + F.expr(f"INTERVAL {24 * within_days} HOURS")
    matches = scrapes.dropDuplicates(["scraped_id", "listed_at"]).join(
        changes.dropDuplicates(["change_id"]),
        (F.col("scraped_id") == F.col("property_id"))
        & (F.col("changed_at") > F.col("listed_at")) & soon & (F.col("new_price") < F.col("listed_price")),
    )
    cut = (F.col("listed_price") - F.col("new_price")) / F.col("listed_price") * 100
    rows = matches.select(
        "property_id", "listed_at", "change_id", "changed_at", "listed_price", "new_price", cut.alias("cut_pct")
    )
    writer = rows.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, trigger)


PRICE_CUTS_SQL = """
SELECT DISTINCT l.property_id, l.listed_at, c.change_id, c.changed_at, l.price AS listed_price, c.price AS new_price,
       (l.price - c.price) / l.price * 100 AS cut_pct
FROM listings l JOIN listing_changes c ON l.property_id = c.property_id AND c.changed_at > l.listed_at
 AND c.changed_at <= l.listed_at + INTERVAL 720 HOURS AND c.price < l.price
WHERE c.op <> 'delete' AND c.price > 0 AND l.price > 0
"""


def stream_demand_bands(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one demand map point per arriving listing row to ``output_dir``."""
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger)
    points = rows.select("latitude", "longitude", demand_band("price_per_unit_area").alias("demand"))
    writer = points.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, trigger)


def read_appended(spark: SparkSession, output_dir: str, schema=None) -> DataFrame:
    """What a file-sink job has committed so far."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(output_dir)


# Running aggregates (checkpointed state, current totals published per batch).


def stream_investment_by_city(
    spark: SparkSession,
    source: str,
    localities: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Invested total per posting-age bucket and city, kept current as listings arrive.

    The stream is joined to the static localities table; the running sums
    live in checkpointed state, and after every micro-batch the full
    current totals are published as a new version of ``output_dir``.
    """
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger)
    joined = rows.select("locality_id", "posted_on", "price").join(
        localities.select("locality_id", "city_name"), "locality_id"
    )
    totals = joined.groupBy(age_bucket("posted_on").alias("year"), "city_name").agg(F.sum("price").alias("investment"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(versioned.VersionWriter(output_dir).write)
    return _start(writer, checkpoint_dir, trigger)


def stream_builder_profiles(
    spark: SparkSession,
    source: str,
    builders: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Builder volume, truncated mean price and tier, kept current as listings arrive.

    State holds a count and a mean per (builder name, rating); each
    published version applies the tier rule to the current values.
    """
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger)
    joined = rows.select("builder_id", "property_id", "price").join(
        builders.select("builder_id", "builder_name", "builder_rating"), "builder_id"
    )
    profiles = joined.groupBy("builder_name", "builder_rating").agg(
        F.count("property_id").alias("no_of_properties_designed"),
        truncated_mean("price").alias("average_price_charged"),
    )

    table = versioned.VersionWriter(output_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("builder_status", builder_tier("no_of_properties_designed", "builder_rating"))
        table.write(out, batch_id)

    writer = profiles.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint_dir, trigger)


def stream_daily_new_listings(
    spark: SparkSession,
    source: str,
    localities: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    late_rows_allowed: str = LATE_ROWS_ALLOWED,
) -> StreamingQuery:
    """Listing rows per UTC scrape day and city, as an event-time stream.

    Each micro-batch is counted by day and city and added to the counts
    stored so far, in a table versioned by batch id, so a replayed batch
    isn't counted twice. The stream declares its watermark,
    ``late_rows_allowed`` behind the newest scrape time, for monitoring;
    no step drops rows behind it, and every row counts however late.
    """
    rows = read_stream(spark, source, LISTINGS, max_files_per_trigger).withWatermark("listed_at", late_rows_allowed)
    cities = localities.select("locality_id", "city_name")
    table = versioned.VersionWriter(output_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        joined = batch.select("locality_id", utc_date("listed_at").alias("day")).join(cities, "locality_id")
        counts = joined.groupBy("day", "city_name").agg(F.count(F.lit(1)).alias("listing_rows"))
        base = versioned.read_latest(batch.sparkSession, output_dir, before=batch_id)
        if base is not None:
            both = base.unionByName(counts)
            counts = both.groupBy("day", "city_name").agg(F.sum("listing_rows").alias("listing_rows"))
        table.write(counts, batch_id)

    return _start(rows.writeStream.foreachBatch(add), checkpoint_dir, trigger)


def read_published(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The newest complete version of a published or upserted table."""
    return versioned.read_latest(spark, output_dir)


# The change feed.


def stream_listing_changes(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    merge_every: int = 20,
) -> StreamingQuery:
    """Maintain the current-state table from the change feed read as a stream.

    Each micro-batch stores its own latest change per property, so it
    writes in proportion to its size. After ``merge_every`` such batches
    they are merged into one table, and readers merge what came since.
    The latest (``changed_at``, ``change_id``) per property wins and
    deletes are kept as tombstones, so a late older change, a redelivery
    or a replayed batch leaves the state unchanged. Batches are deleted once
    two merged tables hold them.
    """
    feed = read_stream(spark, source, LISTING_CHANGES, max_files_per_trigger)
    stored = versioned.VersionWriter(f"{state_dir}/changes", keep=None)
    tables = versioned.VersionWriter(f"{state_dir}/merged", keep=2)

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored.write(merge_into_state(None, batch).select(*STATE_COLUMNS), batch_id)
        merged, since = _state_versions(batch.sparkSession, state_dir, before=batch_id)
        if len(since) >= merge_every:
            tables.write(_read_state(batch.sparkSession, state_dir, before=batch_id), batch_id)
            if merged is not None:
                stored.drop_up_to(batch.sparkSession, merged)

    writer = feed.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_dir, trigger)


def _state_versions(spark: SparkSession, state_dir: str, before: int | None = None) -> tuple[int | None, list[int]]:
    """The newest merged version, if any, and the batches stored since."""
    merged = versioned.latest_version(spark, f"{state_dir}/merged", before)
    return merged, versioned.complete_versions(spark, f"{state_dir}/changes", above=-1 if merged is None else merged)


def _read_state(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    merged, since = _state_versions(spark, state_dir, before)
    parts = [] if merged is None else [f"{state_dir}/merged/batch={merged}"]
    parts += [f"{state_dir}/changes/batch={v}" for v in since]
    return latest_state(spark.read.parquet(*parts).select(*STATE_COLUMNS)) if parts else None


def read_current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Properties that the change feed has left in place; None before its first batch."""
    state = _read_state(spark, state_dir)
    return None if state is None else current_listings(state)


# Raw export lines.


def stream_listing_file_ingest(
    spark: SparkSession,
    source: str,
    listings_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse arriving export lines into listings; invalid lines go to quarantine.

    Each micro-batch writes its valid rows and its quarantined lines to
    ``batch=<id>`` folders of the two tables (overwrite, so a replayed
    batch rewrites rather than duplicates).
    """
    lines = read_stream(spark, source, LISTING_LINES, max_files_per_trigger)

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = classify_export_lines(batch).where(F.col("status").isin("valid", "field_count", "bad_number"))
        classified = classified.persist()
        try:
            export_lines_to_listings(classified).write.mode("overwrite").parquet(f"{listings_dir}/batch={batch_id}")
            quarantined_export_lines(classified).write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch={batch_id}"
            )
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(route)
    return _start(writer, checkpoint_dir, trigger)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All ``batch=<id>`` folders of a per-batch table, without the batch column."""
    return spark.read.parquet(folder).drop("batch")


STREAM_DAILY_NEW_LISTINGS_SQL = """
SELECT CAST(l.listed_at AT TIME ZONE 'UTC' AS DATE) AS day, c.city_name, count(*) AS listing_rows
FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY 1, 2
"""
