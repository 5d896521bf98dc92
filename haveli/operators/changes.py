"""The listing change feed: current state, price history, state history, lateness.

Changes are identified by ``change_id`` (a redelivery is an identical
row) and ordered per property by (``changed_at``, ``change_id``);
arrival order never matters. The current state is kept as a table of the
latest change per property, deletes included as tombstones, so that a
late older change can never resurrect or overwrite a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import percent_change, seconds_between, utc_date

STATE_VALUES = ["price", "price_per_unit_area", "property_status", "is_furnished"]
# Columns of the stored state table: one latest change per property.
STATE_COLUMNS = ["property_id", "changed_at", "change_id", "is_deleted", *STATE_VALUES]
CURRENT_COLUMNS = ["property_id", *STATE_VALUES, "changed_at", "change_id"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once; redelivered rows are copies of the first delivery."""
    return changes.dropDuplicates(["change_id"])


def changes_as_state_rows(changes: DataFrame) -> DataFrame:
    """Changes in the shape of state rows (deletes carry NULL values)."""
    is_delete = F.col("op") == "delete"
    return changes.select(
        "property_id",
        "changed_at",
        "change_id",
        is_delete.alias("is_deleted"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in STATE_VALUES],
    )


def merge_into_state(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """New state table: for each property the latest of its stored and new changes.

    The latest is the largest (``changed_at``, ``change_id``), taken with
    ``max`` over a struct, which is associative and idempotent: redelivered
    or re-applied changes leave the state unchanged, a change older than
    the stored one loses, and any split of the feed into batches gives the
    same table. Partial aggregation keeps one row per property and
    partition before the shuffle.
    """
    rows = changes_as_state_rows(changes)
    return latest_state(rows if state is None else state.select(*STATE_COLUMNS).unionByName(rows))


def latest_state(rows: DataFrame) -> DataFrame:
    """The latest of each property's state rows."""
    latest = rows.groupBy("property_id").agg(
        F.max(F.struct("changed_at", "change_id", "is_deleted", *STATE_VALUES)).alias("s")
    )
    return latest.select("property_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def current_listings(state: DataFrame) -> DataFrame:
    """Properties present in the state table: the latest change is not a delete."""
    return state.where(~F.col("is_deleted")).select(*CURRENT_COLUMNS)


def merge_listing_changes(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Current state per property after applying ``changes`` to ``state`` (empty by default)."""
    return current_listings(merge_into_state(state, changes))


MERGE_LISTING_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM d)
SELECT property_id, price, price_per_unit_area, property_status, is_furnished, changed_at, change_id
FROM r WHERE rn = 1 AND op <> 'delete'
"""


# Width of the time buckets that split a property's history across tasks.
HISTORY_BUCKET_MICROS = 3_600_000_000


def with_neighbour(df: DataFrame, value: str, out: str, forward: bool, bucket_micros: int = HISTORY_BUCKET_MICROS) -> DataFrame:
    """Add ``out``: ``value`` of the property's previous (or, if ``forward``, next) change.

    Changes are ordered per ``property_id`` by (``changed_at``,
    ``change_id``). A plain window would send all of a property's changes
    to one task. Here the history is cut into time buckets: a window over
    (property, bucket) gives the neighbour inside each bucket, and a
    bucket's edge row takes it from the nearest non-empty bucket before
    (or after) it, found with a window over one summary row per (property,
    bucket). A busy property is spread over its buckets, and the
    top-level window sees at most one row per bucket of history.
    """
    order = F.struct("changed_at", "change_id")
    d = df.withColumn("_bucket", F.floor(F.unix_micros("changed_at") / F.lit(bucket_micros)))
    inside = Window.partitionBy("property_id", "_bucket").orderBy("changed_at", "change_id")
    step = F.lead if forward else F.lag
    d = d.withColumn("_inner", step(value).over(inside)).withColumn("_edge", step("change_id").over(inside).isNull())
    pick = F.min_by if forward else F.max_by
    edges = d.groupBy("property_id", "_bucket").agg(pick(F.col(value), order).alias("_edge_value"))
    across = Window.partitionBy("property_id").orderBy("_bucket")
    edges = edges.select(
        "property_id", "_bucket", step("_edge_value").over(across).alias("_outer")
    )
    joined = d.join(edges, ["property_id", "_bucket"], "left")
    return joined.withColumn(out, F.when(F.col("_edge"), F.col("_outer")).otherwise(F.col("_inner"))).drop(
        "_bucket", "_inner", "_edge", "_outer"
    )


def listing_price_history(changes: DataFrame) -> DataFrame:
    """Every price-setting change with the property's previous price and the percent change.

    Deletes and changes without a price are skipped and do not reset the
    history.
    """
    priced = distinct_changes(changes).where((F.col("op") != "delete") & F.col("price").isNotNull())
    priced = priced.select("property_id", "change_id", "changed_at", "price")
    return with_neighbour(priced, "price", "prev_price", forward=False).withColumn(
        "pct_change", percent_change("price", "prev_price").cast("double")
    ).select("property_id", "change_id", "changed_at", "price", "prev_price", "pct_change")


LISTING_PRICE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_changes WHERE op <> 'delete' AND price IS NOT NULL),
w AS (SELECT property_id, change_id, changed_at, price,
             lag(price) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS prev_price FROM d)
SELECT *, (price - prev_price) / NULLIF(prev_price, 0) * 100 AS pct_change FROM w
"""


def price_drop_alerts(history: DataFrame, drop_pct: float = 10.0) -> DataFrame:
    """Price changes that cut the asking price by at least ``drop_pct`` percent."""
    return history.where(F.col("pct_change") <= -drop_pct)


PRICE_DROP_ALERTS_SQL = f"WITH h AS ({LISTING_PRICE_HISTORY_SQL}) SELECT * FROM h WHERE pct_change <= -10"


def listing_state_history(changes: DataFrame) -> DataFrame:
    """Validity interval of every change's state, for as-of queries.

    ``valid_to`` is the next change's ``changed_at`` for the property
    (NULL for the latest); ``is_deleted`` marks deletes, whose values are
    NULL. The open rows that are not deletes equal the current state.
    """
    d = with_neighbour(distinct_changes(changes), "changed_at", "valid_to", forward=True)
    is_delete = F.col("op") == "delete"
    return d.select(
        "property_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        is_delete.alias("is_deleted"),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in STATE_VALUES],
    )


LISTING_STATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listing_changes)
SELECT property_id, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS valid_to,
       op = 'delete' AS is_deleted,
       CASE WHEN op <> 'delete' THEN price END AS price,
       CASE WHEN op <> 'delete' THEN price_per_unit_area END AS price_per_unit_area,
       CASE WHEN op <> 'delete' THEN property_status END AS property_status,
       CASE WHEN op <> 'delete' THEN is_furnished END AS is_furnished
FROM d
"""


def state_as_of(history: DataFrame, ts) -> DataFrame:
    """Properties and their state at instant ``ts`` from the state history."""
    at = F.lit(ts).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid & ~F.col("is_deleted"))


def change_feed_lateness(changes: DataFrame) -> DataFrame:
    """Per UTC arrival day: changes, how many arrived over an hour / a day late, and the worst delay."""
    d = distinct_changes(changes).withColumn("_delay", seconds_between("changed_at", "received_at"))
    return d.groupBy(utc_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_delay") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("_delay") > 86400, 1)).alias("late_1d"),
        F.max("_delay").cast("double").alias("max_delay_s"),
    )


CHANGE_FEED_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT change_id, changed_at, received_at FROM listing_changes),
x AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day,
             (epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS delay FROM d)
SELECT received_day, count(*) AS changes, count(CASE WHEN delay > 3600 THEN 1 END) AS late_1h,
       count(CASE WHEN delay > 86400 THEN 1 END) AS late_1d, CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM x GROUP BY received_day
"""


# Instant used by the stored mid-year snapshot.
MID_YEAR = "2024-07-01T00:00:00Z"


def listing_state_as_of(changes: DataFrame, as_of: str = MID_YEAR) -> DataFrame:
    """Every property's state at instant ``as_of`` (ISO text with offset), from the state history.

    A property is present when its latest change at or before ``as_of``
    is not a delete.
    """
    history = listing_state_history(changes)
    return state_as_of(history, as_of).select(
        "property_id", "change_id", "valid_from", "valid_to", *STATE_VALUES
    )


LISTING_STATE_AS_OF_SQL = f"""
WITH h AS ({LISTING_STATE_HISTORY_SQL})
SELECT property_id, change_id, valid_from, valid_to, price, price_per_unit_area, property_status, is_furnished
FROM h
WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-07-01 00:00:00+00') AND NOT is_deleted
"""
