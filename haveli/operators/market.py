"""Market overviews by city, locality, builder and time.

Reports keyed by a dimension id aggregate the listings first and join the
aggregate to the dimension, so the join sees one row per key instead of
one per listing. Windows run only over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import (
    area_from_size,
    age_bucket,
    demand_band,
    locality_class,
    percent_change,
    truncated_mean,
    utc_month_start,
    utc_week_start,
)
from haveli.operators.analyses import (
    _AGE_BUCKET_SQL,
    _DEMAND_BAND_SQL,
    _LOCALITY_CLASS_SQL,
    COMPLETION_PRICE_HIKES_SQL,
)
from haveli.operators.joins import join_aggregate


def _with_city(listings: DataFrame, localities: DataFrame, *cols: str) -> DataFrame:
    return listings.select("locality_id", *cols).join(
        localities.select("locality_id", "city_name"), "locality_id"
    )


def city_market_summary(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Volume, distinct properties, price totals and status mix per city."""
    joined = _with_city(listings, localities, "property_id", "price", "price_per_unit_area", "property_status")
    status = F.col("property_status")
    return joined.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("property_id").alias("distinct_properties"),
        F.sum("price").alias("total_price"),
        F.avg("price_per_unit_area").alias("avg_unit_price"),
        F.min("price_per_unit_area").alias("min_unit_price"),
        F.max("price_per_unit_area").alias("max_unit_price"),
        F.count(F.when(status.contains("Under"), 1)).alias("under_construction_rows"),
        F.count(F.when(status.contains("Ready"), 1)).alias("ready_rows"),
    )


CITY_MARKET_SUMMARY_SQL = """
SELECT c.city_name, count(*) AS listing_rows, count(DISTINCT l.property_id) AS distinct_properties,
       CAST(sum(l.price) AS BIGINT) AS total_price, avg(l.price_per_unit_area) AS avg_unit_price,
       min(l.price_per_unit_area) AS min_unit_price, max(l.price_per_unit_area) AS max_unit_price,
       count(CASE WHEN contains(l.property_status, 'Under') THEN 1 END) AS under_construction_rows,
       count(CASE WHEN contains(l.property_status, 'Ready') THEN 1 END) AS ready_rows
FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY c.city_name
"""


def locality_market_summary(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Volume, mean unit price and price range per locality id (names never merge)."""
    per_id = listings.groupBy("locality_id").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.avg("price_per_unit_area").alias("avg_unit_price"),
        truncated_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_id.join(localities.select("locality_id", "locality_name", "city_name"), "locality_id").select(
        "locality_id", "locality_name", "city_name", "listing_rows", "avg_unit_price", "avg_price",
        "min_price", "max_price",
    )


LOCALITY_MARKET_SUMMARY_SQL = """
SELECT c.locality_id, c.locality_name, c.city_name, count(*) AS listing_rows,
       avg(l.price_per_unit_area) AS avg_unit_price, CAST(trunc(avg(l.price)) AS BIGINT) AS avg_price,
       min(l.price) AS min_price, max(l.price) AS max_price
FROM listings l JOIN localities c ON l.locality_id = c.locality_id
GROUP BY c.locality_id, c.locality_name, c.city_name
"""


def classify_localities_by_id(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Class each locality id by its own distances and its listings' mean unit price."""
    per_id = listings.groupBy("locality_id").agg(F.avg("price_per_unit_area").alias("average_price_per_cent"))
    joined = per_id.join(localities, "locality_id")
    return joined.select(
        "locality_id",
        "locality_name",
        "city_name",
        locality_class("distance_from_airport", "distance_from_railway", "average_price_per_cent").alias(
            "locality_type"
        ),
        "distance_from_airport",
        "distance_from_railway",
        "average_price_per_cent",
    )


CLASSIFY_LOCALITIES_BY_ID_SQL = f"""
WITH a AS (
  SELECT c.locality_id, c.locality_name, c.city_name, c.distance_from_airport, c.distance_from_railway,
         avg(l.price_per_unit_area) AS average_price_per_cent
  FROM listings l JOIN localities c ON l.locality_id = c.locality_id
  GROUP BY ALL)
SELECT locality_id, locality_name, city_name, {_LOCALITY_CLASS_SQL} AS locality_type,
       distance_from_airport, distance_from_railway, average_price_per_cent
FROM a
"""


def investment_rollup(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Invested totals per city and age bucket, plus per-city subtotals and a grand total."""
    joined = _with_city(listings, localities, "posted_on", "price").withColumn("year", age_bucket("posted_on"))
    rolled = joined.rollup("city_name", "year").agg(
        F.sum("price").alias("investment"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "city_year").when(F.col("_gid") == 1, "city").otherwise("total")
    return rolled.select(level.alias("level"), "year", "city_name", "investment")


INVESTMENT_ROLLUP_SQL = f"""
WITH j AS (SELECT c.city_name, {_AGE_BUCKET_SQL} AS year, l.price
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id)
SELECT 'city_year' AS level, year, city_name, CAST(sum(price) AS BIGINT) AS investment FROM j GROUP BY year, city_name
UNION ALL
SELECT 'city', NULL, city_name, CAST(sum(price) AS BIGINT) FROM j GROUP BY city_name
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(price) AS BIGINT) FROM j
"""


def top_localities_by_investment(listings: DataFrame, localities: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` localities with the largest total listed price in each city.

    Ranked by investment descending (NULLs last), then locality id; the
    window sees one row per locality, not per listing.
    """
    per_id = listings.groupBy("locality_id").agg(F.sum("price").alias("investment"))
    joined = per_id.join(localities.select("locality_id", "locality_name", "city_name"), "locality_id")
    w = Window.partitionBy("city_name").orderBy(F.col("investment").desc_nulls_last(), F.col("locality_id"))
    ranked = joined.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "city_name", "rank", "locality_id", "locality_name", "investment"
    )


TOP_LOCALITIES_BY_INVESTMENT_SQL = """
WITH a AS (SELECT c.city_name, c.locality_id, c.locality_name, CAST(sum(l.price) AS BIGINT) AS investment
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_name ORDER BY investment DESC NULLS LAST, locality_id)
                  AS INTEGER) AS rank FROM a)
SELECT city_name, rank, locality_id, locality_name, investment FROM r WHERE rank <= 5
"""


# Furnishing states compared side by side, with their output column names.
PIVOT_FURNISHINGS = [
    ("Furnished", "furnished_avg_price"),
    ("Semi-Furnished", "semi_furnished_avg_price"),
    ("Unfurnished", "unfurnished_avg_price"),
]


def furnishing_price_pivot(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Mean price per city and bedroom label, one column per furnishing state.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    joined = _with_city(listings, localities, "number_of_bhk", "is_furnished", "price")
    values = [v for v, _ in PIVOT_FURNISHINGS]
    pivoted = joined.groupBy("city_name", "number_of_bhk").pivot("is_furnished", values).agg(F.avg("price"))
    return pivoted.select(
        "city_name", "number_of_bhk", *[F.col(f"`{v}`").alias(name) for v, name in PIVOT_FURNISHINGS]
    )


FURNISHING_PRICE_PIVOT_SQL = """
SELECT c.city_name, l.number_of_bhk,
       avg(CASE WHEN l.is_furnished = 'Furnished' THEN l.price END) AS furnished_avg_price,
       avg(CASE WHEN l.is_furnished = 'Semi-Furnished' THEN l.price END) AS semi_furnished_avg_price,
       avg(CASE WHEN l.is_furnished = 'Unfurnished' THEN l.price END) AS unfurnished_avg_price
FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY c.city_name, l.number_of_bhk
"""


def unit_price_percentile_in_city(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Percent rank of each listing's unit price within its city and property type.

    pct_rank = (rows with a strictly smaller price) ÷ (n − 1), 0.0 when
    n = 1. Instead of a window over every row of a group (one task per
    group, however large), prices are first counted per (group, price);
    the running count runs over those distinct prices and is joined back
    to the rows (written out first, so Spark broadcasts it when small).
    """
    joined = _with_city(listings, localities, "property_id", "property_type", "price_per_unit_area")
    keys = ["city_name", "property_type"]
    counts = (
        joined.where(F.col("price_per_unit_area").isNotNull())
        .groupBy(*keys, "price_per_unit_area")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    running = Window.partitionBy(*keys).orderBy("price_per_unit_area").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*keys)
    ranks = counts.select(
        *keys,
        "price_per_unit_area",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_below"),
        F.sum("_n").over(whole).alias("_total"),
    )
    out = join_aggregate(joined, ranks, [*keys, "price_per_unit_area"], how="left", purpose="price-ranks")
    pct = F.when(F.col("_total") == 1, F.lit(0.0)).otherwise(F.try_divide(F.col("_below"), F.col("_total") - 1))
    return out.select(
        "property_id", "city_name", "property_type", "price_per_unit_area",
        F.when(F.col("_total").isNotNull(), pct).cast("double").alias("pct_rank"),
    )


UNIT_PRICE_PERCENTILE_IN_CITY_SQL = """
WITH j AS (SELECT l.property_id, c.city_name, l.property_type, l.price_per_unit_area
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id)
SELECT property_id, city_name, property_type, price_per_unit_area,
       CAST(percent_rank() OVER (PARTITION BY city_name, property_type ORDER BY price_per_unit_area) AS DOUBLE)
         AS pct_rank
FROM j WHERE price_per_unit_area IS NOT NULL
UNION ALL
SELECT property_id, city_name, property_type, price_per_unit_area, CAST(NULL AS DOUBLE)
FROM j WHERE price_per_unit_area IS NULL
"""


def monthly_price_index(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Mean unit price per city and UTC scrape month, with the change from the previous month present."""
    joined = _with_city(listings, localities, "listed_at", "price_per_unit_area")
    monthly = joined.groupBy("city_name", utc_month_start("listed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("listing_rows"), F.avg("price_per_unit_area").alias("avg_unit_price")
    )
    prev = F.lag("avg_unit_price").over(Window.partitionBy("city_name").orderBy("month"))
    return monthly.withColumn("prev_avg_unit_price", prev).withColumn(
        "pct_change", percent_change("avg_unit_price", "prev_avg_unit_price")
    )


MONTHLY_PRICE_INDEX_SQL = """
WITH m AS (SELECT c.city_name, CAST(date_trunc('month', l.listed_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  count(*) AS listing_rows, avg(l.price_per_unit_area) AS avg_unit_price
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY 1, 2),
w AS (SELECT *, lag(avg_unit_price) OVER (PARTITION BY city_name ORDER BY month) AS prev_avg_unit_price FROM m)
SELECT city_name, month, listing_rows, avg_unit_price, prev_avg_unit_price,
       (avg_unit_price - prev_avg_unit_price) / NULLIF(prev_avg_unit_price, 0) * 100 AS pct_change
FROM w
"""


def weekly_rolling_price_index(listings: DataFrame, localities: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly mean unit price per city with a row-weighted rolling mean over ``weeks`` weeks.

    The rolling frame is a range of days on the week start, so weeks
    without rows contribute nothing and are not counted as positions.
    """
    joined = _with_city(listings, localities, "listed_at", "price_per_unit_area")
    weekly = joined.groupBy("city_name", utc_week_start("listed_at").alias("week_start")).agg(
        F.count(F.lit(1)).alias("weekly_rows"),
        F.avg("price_per_unit_area").alias("avg_unit_price"),
        F.sum("price_per_unit_area").alias("_sum"),
        F.count("price_per_unit_area").alias("_cnt"),
    )
    frame = (
        Window.partitionBy("city_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    rolling = F.try_divide(F.sum("_sum").over(frame), F.sum("_cnt").over(frame)).cast("double")
    return weekly.withColumn("rolling_avg_unit_price", rolling).drop("_sum", "_cnt")


WEEKLY_ROLLING_PRICE_INDEX_SQL = """
WITH j AS (SELECT c.city_name, CAST(date_trunc('week', l.listed_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
                  l.price_per_unit_area AS p
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id),
w AS (SELECT city_name, week_start, count(*) AS weekly_rows, avg(p) AS avg_unit_price,
             sum(p) AS s, count(p) AS n FROM j GROUP BY 1, 2)
SELECT a.city_name, a.week_start, a.weekly_rows, a.avg_unit_price,
       CAST((SELECT sum(b.s) FROM w b WHERE b.city_name = a.city_name
              AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start) AS DOUBLE)
       / NULLIF((SELECT sum(b.n) FROM w b WHERE b.city_name = a.city_name
              AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start), 0)
         AS rolling_avg_unit_price
FROM w a
"""


def price_change_on_completion_summary(hikes: DataFrame) -> DataFrame:
    """Per city: completion pairs, their mean price hike and the share with new furnishing."""
    return hikes.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.avg("hike_in_price").alias("avg_hike"),
        F.avg(F.when(F.col("change_in_furniture") == "Yes", 1.0).otherwise(0.0)).alias("furniture_change_share"),
    )


PRICE_CHANGE_ON_COMPLETION_SUMMARY_SQL = f"""
WITH h AS ({COMPLETION_PRICE_HIKES_SQL})
SELECT city_name, count(*) AS pair_count, avg(hike_in_price) AS avg_hike,
       count(CASE WHEN change_in_furniture = 'Yes' THEN 1 END) / count(*) AS furniture_change_share
FROM h GROUP BY city_name
"""


def builder_city_presence(listings: DataFrame, builders: DataFrame, localities: DataFrame) -> DataFrame:
    """For each builder with listings: rows, number of cities and the sorted city names.

    Listings are first reduced to one row per (builder, locality), then
    to one per (builder, city), so the city list is built from at most one
    entry per city.
    """
    per_loc = (
        listings.where(F.col("builder_id").isNotNull() & F.col("locality_id").isNotNull())
        .groupBy("builder_id", "locality_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_city = (
        per_loc.join(localities.select("locality_id", "city_name"), "locality_id")
        .groupBy("builder_id", "city_name")
        .agg(F.sum("_n").alias("_n"))
    )
    per_builder = per_city.groupBy("builder_id").agg(
        F.sum("_n").alias("listing_rows"),
        F.count(F.lit(1)).alias("city_count"),
        F.sort_array(F.collect_list("city_name")).alias("cities"),
    )
    return per_builder.join(builders.select("builder_id", "builder_name"), "builder_id").select(
        "builder_id", "builder_name", "listing_rows", "city_count", "cities"
    )


BUILDER_CITY_PRESENCE_SQL = """
SELECT b.builder_id, b.builder_name, count(*) AS listing_rows, count(DISTINCT c.city_name) AS city_count,
       list_sort(list(DISTINCT c.city_name)) AS cities
FROM listings l JOIN builders b ON l.builder_id = b.builder_id JOIN localities c ON l.locality_id = c.locality_id
GROUP BY b.builder_id, b.builder_name
"""


def property_type_mix_by_city(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Listing rows per city and property type, with each type's share of the city in percent.

    The city total is a window over the aggregated rows (one per type),
    not over the listings.
    """
    joined = _with_city(listings, localities, "property_type")
    counts = joined.groupBy("city_name", "property_type").agg(F.count(F.lit(1)).alias("listing_rows"))
    total = F.sum("listing_rows").over(Window.partitionBy("city_name"))
    return counts.withColumn("share_pct", F.try_divide(F.col("listing_rows") * F.lit(100), total).cast("double"))


PROPERTY_TYPE_MIX_BY_CITY_SQL = """
WITH c AS (SELECT c.city_name, l.property_type, count(*) AS listing_rows
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY 1, 2)
SELECT city_name, property_type, listing_rows,
       CAST(listing_rows * 100 AS DOUBLE) / sum(listing_rows) OVER (PARTITION BY city_name) AS share_pct
FROM c
"""


def furnishing_premium_by_city(pivot: DataFrame) -> DataFrame:
    """How much more furnished listings ask than unfurnished ones, per city and bedroom label.

    premium_pct = (furnished mean − unfurnished mean) ÷ unfurnished mean ×
    100, from :func:`furnishing_price_pivot`; NULL when either mean is
    missing or the unfurnished mean is zero.
    """
    return pivot.select(
        "city_name",
        "number_of_bhk",
        "furnished_avg_price",
        "unfurnished_avg_price",
        percent_change("furnished_avg_price", "unfurnished_avg_price").alias("premium_pct"),
    )


FURNISHING_PREMIUM_BY_CITY_SQL = f"""
WITH p AS ({FURNISHING_PRICE_PIVOT_SQL})
SELECT city_name, number_of_bhk, furnished_avg_price, unfurnished_avg_price,
       (furnished_avg_price - unfurnished_avg_price) / NULLIF(unfurnished_avg_price, 0) * 100 AS premium_pct
FROM p
"""


def builder_rating_vs_price(listings: DataFrame, builders: DataFrame, localities: DataFrame) -> DataFrame:
    """Listing rows and mean unit price per city and whole-star builder rating band.

    ``rating_band`` is the rating rounded down (4.7 is band 4; NULL ratings
    form their own band), to show whether better-rated builders ask more.
    """
    joined = (
        listings.select("locality_id", "builder_id", "price_per_unit_area")
        .join(builders.select("builder_id", "builder_rating"), "builder_id")
        .join(localities.select("locality_id", "city_name"), "locality_id")
    )
    return joined.groupBy("city_name", F.floor("builder_rating").cast("int").alias("rating_band")).agg(
        F.count(F.lit(1)).alias("listing_rows"), F.avg("price_per_unit_area").alias("avg_unit_price")
    )


BUILDER_RATING_VS_PRICE_SQL = """
SELECT c.city_name, CAST(floor(b.builder_rating) AS INTEGER) AS rating_band, count(*) AS listing_rows,
       avg(l.price_per_unit_area) AS avg_unit_price
FROM listings l JOIN builders b ON l.builder_id = b.builder_id JOIN localities c ON l.locality_id = c.locality_id
GROUP BY 1, 2
"""


def stale_listings(listings: DataFrame, days: int = 30) -> DataFrame:
    """Properties whose latest scrape is more than ``days`` days older than the newest scrape.

    Such properties have most likely left the portal; the dashboard can
    hide them. One grouped aggregate per property; the newest scrape time
    is a scalar subquery over those per-property maxima.
    """
    latest = listings.groupBy("property_id").agg(F.max("listed_at").alias("last_listed_at"))
    newest = latest.agg(F.max("last_listed_at")).scalar()
    age = (F.unix_micros(newest) - F.unix_micros(F.col("last_listed_at"))) / F.lit(86_400_000_000.0)
    return latest.withColumn("days_since_listed", age.cast("double")).where(F.col("days_since_listed") > days)


STALE_LISTINGS_SQL = """
WITH p AS (SELECT property_id, max(listed_at) AS last_listed_at FROM listings GROUP BY property_id),
a AS (SELECT *, (epoch_us((SELECT max(last_listed_at) FROM p)) - epoch_us(last_listed_at)) / 86400000000.0
                  AS days_since_listed FROM p)
SELECT * FROM a WHERE days_since_listed > 30
"""


def locality_demand_shift(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Demand band of each locality in its first and in its last UTC scrape month.

    Monthly mean unit prices are computed per locality id; the first and
    last months with a mean are picked with ``min_by``/``max_by`` over one
    row per (locality, month), and ``shifted`` says whether the band moved.
    """
    monthly = (
        listings.where(F.col("price_per_unit_area").isNotNull())
        .groupBy("locality_id", utc_month_start("listed_at").alias("month"))
        .agg(F.avg("price_per_unit_area").alias("_avg"))
    )
    ends = monthly.groupBy("locality_id").agg(
        F.min("month").alias("first_month"),
        F.min_by("_avg", "month").alias("first_avg_unit_price"),
        F.max("month").alias("last_month"),
        F.max_by("_avg", "month").alias("last_avg_unit_price"),
    )
    out = ends.join(localities.select("locality_id", "locality_name", "city_name"), "locality_id")
    first_band, last_band = demand_band("first_avg_unit_price"), demand_band("last_avg_unit_price")
    return out.select(
        "locality_id", "locality_name", "city_name", "first_month", "first_avg_unit_price",
        first_band.alias("first_demand"), "last_month", "last_avg_unit_price", last_band.alias("last_demand"),
        (first_band != last_band).alias("shifted"),
    )


_DEMAND_SQL_FIRST = _DEMAND_BAND_SQL.format(p="e.first_avg_unit_price")
_DEMAND_SQL_LAST = _DEMAND_BAND_SQL.format(p="e.last_avg_unit_price")

LOCALITY_DEMAND_SHIFT_SQL = f"""
WITH m AS (SELECT locality_id, CAST(date_trunc('month', listed_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  avg(price_per_unit_area) AS a
           FROM listings WHERE price_per_unit_area IS NOT NULL GROUP BY 1, 2),
e AS (SELECT locality_id, min(month) AS first_month, arg_min(a, month) AS first_avg_unit_price,
             max(month) AS last_month, arg_max(a, month) AS last_avg_unit_price FROM m GROUP BY 1),
b AS (SELECT e.*, c.locality_name, c.city_name,
             {_DEMAND_SQL_FIRST} AS first_demand, {_DEMAND_SQL_LAST} AS last_demand
      FROM e JOIN localities c ON e.locality_id = c.locality_id)
SELECT locality_id, locality_name, city_name, first_month, first_avg_unit_price, first_demand,
       last_month, last_avg_unit_price, last_demand, first_demand <> last_demand AS shifted
FROM b
"""


def builder_completion_rate(listings: DataFrame, builders: DataFrame) -> DataFrame:
    """How many of each builder's under-construction properties were later listed as ready, and how soon.

    A property's construction starts with the builder's earliest row of it
    whose status contains "Under" and ends with the earliest later row, of
    any builder, whose status contains "Ready". ``median_days`` is exact.
    """
    status = F.col("property_status")
    started = listings.where(status.contains("Under")).groupBy("builder_id", "property_id")
    started = started.agg(F.min("listed_at").alias("start")).join(builders.select("builder_id", "builder_name"), "builder_id")
    ready = listings.where(status.contains("Ready")).select("property_id", F.col("listed_at").alias("end")).distinct()
    ends = started.select("builder_id", "property_id", "start").join(ready, "property_id").where("end > start")
    ends = ends.groupBy("builder_id", "property_id").agg(F.min("end").alias("end"))
    days = (F.unix_micros("end") - F.unix_micros("start")) / 86_400_000_000
    rows = started.join(ends, ["builder_id", "property_id"], "left").withColumn("days", days)
    done = F.count("days")
    return rows.groupBy("builder_id", "builder_name").agg(
        F.count(F.lit(1)).alias("under_construction_properties"),
        done.alias("completed_properties"),
        (done / F.count(F.lit(1))).alias("completion_rate"),
        F.median("days").alias("median_days"),
    )


BUILDER_COMPLETION_RATE_SQL = """
WITH s AS (SELECT l.builder_id, b.builder_name, l.property_id, min(l.listed_at) AS start
           FROM listings l JOIN builders b ON l.builder_id = b.builder_id
           WHERE contains(l.property_status, 'Under') GROUP BY ALL),
e AS (SELECT s.*, (SELECT min(r.listed_at) FROM listings r WHERE r.property_id = s.property_id
                   AND contains(r.property_status, 'Ready') AND r.listed_at > s.start) AS stop FROM s)
SELECT builder_id, builder_name, count(*) AS under_construction_properties, count(stop) AS completed_properties,
       count(stop) / count(*) AS completion_rate,
       median((epoch_us(stop) - epoch_us(start)) / 86400000000) AS median_days
FROM e GROUP BY builder_id, builder_name
"""


def size_band_unit_price(listings: DataFrame, localities: DataFrame, width: int = 500) -> DataFrame:
    """Listing rows and mean unit price per city and band of ``width`` area units.

    ``area_from`` is a band's lower end; rows whose size text has no
    readable area form the band NULL.
    """
    area = area_from_size("size")
    rows = listings.select("locality_id", "price_per_unit_area", (area - F.pmod(area, F.lit(width))).alias("area_from"))
    rows = rows.join(localities.select("locality_id", "city_name"), "locality_id")
    return rows.groupBy("city_name", "area_from").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.avg("price_per_unit_area").alias("avg_unit_price")
    )


SIZE_BAND_UNIT_PRICE_SQL = """
WITH t AS (SELECT c.city_name, l.price_per_unit_area AS p, replace(split_part(l.size, ' ', 1), ',', '') AS token
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id),
a AS (SELECT city_name, p, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+([.][0-9]+)?')
             THEN TRY_CAST(regexp_extract(token, '^[+-]?[0-9]+') AS BIGINT) END AS area FROM t)
SELECT city_name, CAST(floor(area / 500) * 500 AS BIGINT) AS area_from, count(*) AS listing_rows, avg(p) AS avg_unit_price
FROM a GROUP BY ALL
"""
