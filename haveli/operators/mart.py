"""Wide and repaired listing tables, and the check of the change feed against scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import age_bucket, area_from_size, cut_at_carriage_return, demand_band, first_digits
from haveli.functions.geo import haversine_km
from haveli.operators.analyses import _DEMAND_BAND_SQL
from haveli.operators.changes import HISTORY_BUCKET_MICROS, STATE_VALUES, distinct_changes
from haveli.operators.geo import cubes_around, in_metres, on_globe
from haveli.operators.joins import join_aggregate
from haveli.sources.scratch import Scratch

SCRAPE = ["property_id", "listed_at"]
_POSITION = ["latitude", "longitude"]


def listing_mart(listings: DataFrame, localities: DataFrame, suburbs: DataFrame, builders: DataFrame) -> DataFrame:
    """Each scrape once, with its locality, suburb and builder and the numbers read from its texts.

    Every listing stays: what an unknown id would tell is NULL.
    """
    suburbs = suburbs.withColumn("suburban_name", cut_at_carriage_return("suburban_name"))
    wide = listings.dropDuplicates(SCRAPE)
    for dimension, key in ((localities, "locality_id"), (suburbs, "suburban_id"), (builders, "builder_id")):
        wide = wide.join(dimension, key, "left")
    added = [c for d in (localities, suburbs, builders) for c in d.columns[1:]]
    return wide.select(
        *listings.columns,
        *added,
        first_digits("number_of_bhk").alias("bedrooms"),
        area_from_size("size").alias("area"),
        age_bucket("posted_on").alias("posting_bucket"),
        demand_band("price_per_unit_area").alias("demand"),
    )


LISTING_MART_SQL = f"""
WITH l AS (SELECT DISTINCT ON (property_id, listed_at) *, replace(split_part(size, ' ', 1), ',', '') AS token FROM listings)
SELECT l.* EXCLUDE (token), c.* EXCLUDE (locality_id), split_part(s.suburban_name, chr(13), 1) AS suburban_name,
       b.* EXCLUDE (builder_id), TRY_CAST(regexp_extract(number_of_bhk, '[0-9]+') AS INTEGER) AS bedrooms,
       CASE WHEN regexp_full_match(token, '[+-]?[0-9]+([.][0-9]+)?')
            THEN TRY_CAST(regexp_extract(token, '^[+-]?[0-9]+') AS BIGINT) END AS area,
       CASE WHEN posted_on LIKE '%month%' OR posted_on LIKE '%day%' THEN 'This_year'
            WHEN posted_on LIKE '%year%' THEN 'Last_year' ELSE 'Before_last_year' END AS posting_bucket,
       {_DEMAND_BAND_SQL.format(p="price_per_unit_area")} AS demand
FROM l LEFT JOIN localities c ON l.locality_id = c.locality_id LEFT JOIN suburbs s ON l.suburban_id = s.suburban_id
LEFT JOIN builders b ON l.builder_id = b.builder_id
"""


def nearest_centres(points: DataFrame, centres: DataFrame, within_m: int = 25_000, steps: int = 4, shrink: int = 4) -> DataFrame:
    """(latitude, longitude, nearest_id): the nearest of ``centres`` for each distinct point that has one in reach.

    Space is cut into cubes, small ones first; only points without a centre
    there are looked up in larger ones. Equal distances, to the metre, go to
    the smaller id.
    """
    work = Scratch(points.sparkSession, "nearest-centres")
    open_, found = points.select(*_POSITION).distinct(), None
    offered = centres.select(
        F.col("locality_id").alias("nearest_id"), *[F.col(c).alias(f"to_{c}") for c in _POSITION], F.array(*in_metres()).alias("place")
    )
    offered = work.write("offered", offered)
    for step in range(steps - 1, -1, -1):
        radius = (within_m + 1) / shrink**step
        around = open_.withColumn("cell", F.explode(cubes_around(radius)))
        pairs = around.join(offered.withColumn("cell", F.transform("place", lambda x: F.floor(x / (2 * radius)))), "cell")
        metres = F.round(haversine_km(*_POSITION, "to_latitude", "to_longitude") * 1000).cast("long")
        # Whatever lies outside the cubes is farther away than this.
        pairs = pairs.withColumn("metres", metres).where(F.col("metres") <= (int(radius) - 1 if step else within_m))
        best = pairs.groupBy(*_POSITION).agg(F.min(F.struct("metres", "nearest_id"))["nearest_id"].alias("nearest_id"))
        best = work.write("best", best)
        found = best if found is None else found.unionByName(best)
        open_ = work.write("open", open_.join(best, _POSITION, "left_anti")) if step else open_
    return found


def repair_listings(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Each scrape once, with missing prices, positions and localities filled from its other stored values.

    Price, unit price and area in square feet give one another. A position
    that isn't on the globe becomes the mean position of its locality's
    listings; a missing or unknown locality the one whose mean position is
    nearest, within 25 km. ``filled`` names the filled columns.
    """
    size = F.regexp_extract("size", r"^([0-9][0-9,]*(?:[.][0-9]+)?) sq ft\z", 1)
    area = F.regexp_replace(size, ",", "").try_cast("decimal(18,6)")
    known = localities.select("locality_id").distinct()
    centres = on_globe(listings).join(known, "locality_id", "left_semi").groupBy("locality_id")
    centres = Scratch(listings.sparkSession, "repair").write("centres", centres.agg(*[F.avg(c).alias(c) for c in _POSITION]))
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    usable = F.coalesce(usable & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)), F.lit(False))

    rows = listings.dropDuplicates(SCRAPE).withColumn("area", area).withColumn("usable", usable)
    rows = join_aggregate(rows, known.withColumn("known", F.lit(True)), ["locality_id"], "left", "known-localities")
    rows = join_aggregate(rows, centres.withColumnsRenamed({c: f"centre_{c}" for c in _POSITION}), ["locality_id"], "left", "centres")
    lost = F.col("usable") & F.col("known").isNull()
    nearest = nearest_centres(on_globe(listings).join(known, "locality_id", "left_anti"), centres)
    nearest = nearest.withColumnsRenamed({c: f"near_{c}" for c in _POSITION})
    at = [lost, *[F.col(c) == F.col(f"near_{c}") for c in _POSITION]]
    rows = rows.join(nearest, at, "left")

    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("price", "price_per_unit_area")}
    price = F.when(F.col("price_per_unit_area") > 0, F.round(whole["price_per_unit_area"] * F.col("area")).try_cast("long"))
    fits = (F.col("price") > 0) & (F.col("price") / F.col("area").cast("double") < 9e18)
    # Half the divisor added before whole division rounds half up exactly.
    unit_price = F.when(fits, F.call_function("div", whole["price"] * 2 + F.col("area"), F.col("area") * 2))
    fills: dict[str, Column] = {
        "price": F.when(F.col("price").isNull() & (F.col("area") > 0), price),
        "price_per_unit_area": F.when(F.col("price_per_unit_area").isNull() & (F.col("area") > 0), unit_price),
        **{c: F.when(~F.col("usable"), F.col(f"centre_{c}")) for c in _POSITION},
        "locality_id": F.col("nearest_id"),
    }
    rows = rows.withColumns({f"new_{c}": fill for c, fill in fills.items()})
    same = [F.coalesce(f"new_{c}", c).alias(c) if c in fills else F.col(c) for c in listings.columns]
    names = [F.when(F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in listings.columns if c in fills]
    return rows.select(*same, F.array_compact(F.array(*names)).alias("filled"))


REPAIR_LISTINGS_SQL = """
WITH p AS (SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                              AND NOT (latitude = 0 AND longitude = 0), false) AS usable FROM listings),
k AS (SELECT locality_id, avg(latitude) AS lat, avg(longitude) AS lon FROM p
      WHERE usable AND locality_id IN (SELECT locality_id FROM localities) GROUP BY 1),
l AS (SELECT DISTINCT ON (property_id, listed_at) *,
             CASE WHEN regexp_full_match(size, '[0-9][0-9,]*([.][0-9]+)? sq ft')
                  THEN TRY_CAST(replace(split_part(size, ' ', 1), ',', '') AS DECIMAL(18, 6)) END AS area FROM p),
d AS (SELECT l.property_id, l.listed_at, k.locality_id,
             round(2 * 6371000.0 * asin(sqrt(pow(sin((radians(k.lat) - radians(l.latitude)) / 2), 2)
               + cos(radians(l.latitude)) * cos(radians(k.lat)) * pow(sin((radians(k.lon) - radians(l.longitude)) / 2), 2)))) AS metres
      FROM l, k WHERE l.usable AND (l.locality_id IS NULL OR l.locality_id NOT IN (SELECT locality_id FROM localities))),
n AS (SELECT DISTINCT ON (property_id, listed_at) * FROM d WHERE metres <= 25000
      ORDER BY property_id, listed_at, metres, locality_id),
f AS (SELECT l.*, n.locality_id AS new_locality, CASE WHEN NOT usable THEN k.lat END AS new_lat,
             CASE WHEN NOT usable THEN k.lon END AS new_lon,
             CASE WHEN price IS NULL AND price_per_unit_area > 0 AND area > 0
                  THEN CAST(round(price_per_unit_area * area) AS BIGINT) END AS new_price,
             CASE WHEN price_per_unit_area IS NULL AND price > 0 AND area > 0
                  THEN CAST((CAST(price AS HUGEINT) * 2000000 + CAST(area * 1000000 AS HUGEINT))
                            // (CAST(area * 1000000 AS HUGEINT) * 2) AS BIGINT) END AS new_unit
      FROM l LEFT JOIN k ON l.locality_id = k.locality_id
      LEFT JOIN n ON l.property_id = n.property_id AND l.listed_at = n.listed_at)
SELECT property_id, property_name, property_type, property_status, project_url, coalesce(new_price, price) AS price,
       coalesce(new_unit, price_per_unit_area) AS price_per_unit_area, size, number_of_bhk, is_furnished, posted_on,
       coalesce(new_lat, latitude) AS latitude, coalesce(new_lon, longitude) AS longitude,
       coalesce(new_locality, locality_id) AS locality_id, suburban_id, builder_id, description, listed_at,
       list_concat(list_concat(CASE WHEN new_price IS NULL THEN [] ELSE ['price'] END,
                               CASE WHEN new_unit IS NULL THEN [] ELSE ['price_per_unit_area'] END),
                   list_concat(CASE WHEN new_lat IS NULL THEN [] ELSE ['latitude', 'longitude'] END,
                               CASE WHEN new_locality IS NULL THEN [] ELSE ['locality_id'] END)) AS filled
FROM f
"""


def audit_feed_against_scrapes(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Each scrape once, with the property's latest change up to then and whether the two agree.

    ``verdict`` is ``unknown`` without such a change, ``deleted`` if it took
    the property off the market, ``differs`` with the names of the columns in
    ``differing``, or ``agrees``. A busy property's history is spread over
    tasks by time; only one row for each of its hours meets in one task.
    """
    changes = distinct_changes(changes)
    change = F.struct("changed_at", "change_id", "op", *STATE_VALUES)
    scrape = F.struct("listed_at", *STATE_VALUES)
    events = changes.select("property_id", F.col("changed_at").alias("at"), change.alias("change"))
    scrapes = listings.dropDuplicates(SCRAPE).select("property_id", F.col("listed_at").alias("at"), scrape.alias("scrape"))
    events = events.unionByName(scrapes, allowMissingColumns=True)
    events = events.withColumn("hour", F.floor(F.unix_micros("at") / F.lit(HISTORY_BUCKET_MICROS)))
    order = ["at", F.col("scrape").isNotNull(), "change.change_id"]
    inside = Window.partitionBy("property_id", "hour").orderBy(*order)
    earlier = Window.partitionBy("property_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("property_id", "hour").agg(F.max("change").alias("newest"))
    hours = hours.select("property_id", "hour", F.last("newest", ignorenulls=True).over(earlier).alias("before"))
    found = events.withColumn("change", F.last("change", ignorenulls=True).over(inside)).where("scrape IS NOT NULL")
    found = found.join(hours, ["property_id", "hour"]).withColumn("change", F.coalesce("change", "before"))
    unlike = [F.when(~F.col(f"change.{c}").eqNullSafe(F.col(f"scrape.{c}")), F.lit(c)) for c in STATE_VALUES]
    compared = F.col("change.op") != "delete"
    differing = F.when(compared, F.array_compact(F.array(*unlike))).otherwise(F.array().cast("array<string>"))
    found = found.select("property_id", "scrape.listed_at", "change.change_id", F.col("change.op").alias("op"), differing.alias("differing"))
    verdict = (
        F.when(F.col("op").isNull(), "unknown")
        .when(F.col("op") == "delete", "deleted")
        .when(F.size("differing") > 0, "differs")
        .otherwise("agrees")
    )
    return found.select(*SCRAPE, "change_id", verdict.alias("verdict"), "differing")


AUDIT_FEED_AGAINST_SCRAPES_SQL = """
WITH s AS (SELECT DISTINCT ON (property_id, listed_at) * FROM listings),
c AS (SELECT DISTINCT ON (change_id) * FROM listing_changes),
j AS (SELECT DISTINCT ON (s.property_id, s.listed_at) s.property_id, s.listed_at, c.change_id, c.op,
             [CASE WHEN c.price IS DISTINCT FROM s.price THEN 'price' END,
              CASE WHEN c.price_per_unit_area IS DISTINCT FROM s.price_per_unit_area THEN 'price_per_unit_area' END,
              CASE WHEN c.property_status IS DISTINCT FROM s.property_status THEN 'property_status' END,
              CASE WHEN c.is_furnished IS DISTINCT FROM s.is_furnished THEN 'is_furnished' END] AS names
      FROM s LEFT JOIN c ON s.property_id = c.property_id AND c.changed_at <= s.listed_at
      ORDER BY s.property_id, s.listed_at, c.changed_at DESC NULLS LAST, c.change_id DESC NULLS LAST),
d AS (SELECT *, CASE WHEN op <> 'delete' THEN [x FOR x IN names IF x IS NOT NULL] ELSE [] END AS differing FROM j)
SELECT property_id, listed_at, change_id,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'delete' THEN 'deleted'
            WHEN len(differing) > 0 THEN 'differs' ELSE 'agrees' END AS verdict, differing
FROM d
"""
