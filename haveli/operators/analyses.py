"""The market analyses over listings and their dimensions.

Each function takes DataFrames and returns a DataFrame; nothing here
collects or prints. All are lazy except ``bargain_limits``, which first
writes its small per-peer-group minima to the shared folder (see
:mod:`haveli.operators.joins`). Joins to dimensions are inner
equi-joins, so a listing with a NULL or unknown key drops out. The join
strategy is left to Spark: dimensions whose size is known to be below
``spark.sql.autoBroadcastJoinThreshold`` are broadcast, others are
shuffled, and AQE re-plans with runtime sizes.

Beside each function, ``<NAME>_SQL`` states the same result in DuckDB SQL
over tables registered under their own names; the test suite compares
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import (
    age_bucket,
    area_from_size,
    builder_tier,
    demand_band,
    first_digits,
    locality_class,
    money_change,
    share_percent,
    truncated_mean,
)
from haveli.operators.cleaning import (
    clean_suburb_names,
    complete_rows_sql,
    drop_incomplete_rows,
)
from haveli.operators.joins import join_aggregate
from haveli.schemas import LISTINGS, LOCALITIES

# Estimated residents per bedroom of a listing.
RESIDENTS_PER_BEDROOM = 4


def population_share_by_city(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Each city's percentage of estimated residents.

    Residents of a listing = 4 × the first run of digits in
    ``number_of_bhk`` (NULL without digits). A city's share is its
    resident sum × 100 ÷ the sum over all joined rows, unrounded; NULL for
    a city without residents. The grand total is a scalar subquery over
    the per-city sums, so the rows are read once and no row is collected
    by hand.
    """
    joined = listings.select("locality_id", "number_of_bhk").join(
        localities.select("locality_id", "city_name"), "locality_id"
    )
    residents = first_digits("number_of_bhk", "long") * F.lit(RESIDENTS_PER_BEDROOM)
    per_city = joined.groupBy("city_name").agg(F.sum(residents).alias("residents"))
    total = per_city.agg(F.sum("residents")).scalar()
    return per_city.select(
        "city_name", share_percent("residents", total).alias("population_percentage")
    ).orderBy(F.col("population_percentage").desc_nulls_last(), F.col("city_name"))


POPULATION_SHARE_BY_CITY_SQL = """
WITH j AS (
  SELECT c.city_name,
         4 * TRY_CAST(NULLIF(regexp_extract(l.number_of_bhk, '([0-9]+)', 1), '') AS BIGINT) AS residents
  FROM listings l JOIN localities c ON l.locality_id = c.locality_id),
per AS (SELECT city_name, CAST(sum(residents) AS BIGINT) AS residents FROM j GROUP BY city_name),
tot AS (SELECT CAST(sum(residents) AS BIGINT) AS total FROM j)
SELECT city_name, CAST(per.residents * 100 AS DOUBLE) / NULLIF(tot.total, 0) AS population_percentage
FROM per, tot
ORDER BY population_percentage DESC NULLS LAST, city_name
"""


def price_trend(listings: DataFrame, time_source: str = "number_of_bhk") -> DataFrame:
    """Mean unit price per property type and time step, with the change to the next step.

    Rows whose ``posted_on`` contains "day" are kept. The time step is
    the first run of digits in ``time_source``: by default the bedroom
    label, the established definition of the stored trend table; pass
    ``"posted_on"`` for the posting age in days. ``prev_avg_price`` is the
    mean at the next larger step of the same type (gaps are not filled)
    and ``price_change`` is (mean − that) ÷ that × 100 in decimal(10,2),
    NULL on a NULL or zero base or overflow.

    The window runs over the aggregated rows (one per type and step), so
    its partitions are bounded by the number of distinct steps, not by
    the number of listings.
    """
    steps = (
        listings.where(F.col("posted_on").contains("day"))
        .select(
            "property_type",
            first_digits(time_source, "int").alias("time_column"),
            "price_per_unit_area",
        )
        .where(F.col("time_column").isNotNull())
        .groupBy("property_type", "time_column")
        .agg(F.avg("price_per_unit_area").alias("avg_price"))
    )
    nxt = F.lead("avg_price").over(Window.partitionBy("property_type").orderBy("time_column"))
    return (
        steps.withColumn("prev_avg_price", nxt)
        .withColumn("price_change", money_change("avg_price", "prev_avg_price"))
        .orderBy("property_type", "time_column")
    )


def _price_trend_sql(time_source: str) -> str:
    return f"""
WITH r AS (
  SELECT property_type,
         TRY_CAST(NULLIF(regexp_extract({time_source}, '([0-9]+)', 1), '') AS INTEGER) AS time_column,
         price_per_unit_area
  FROM listings WHERE contains(posted_on, 'day')),
g AS (SELECT property_type, time_column, avg(price_per_unit_area) AS avg_price
      FROM r WHERE time_column IS NOT NULL GROUP BY property_type, time_column),
w AS (SELECT *, lead(avg_price) OVER (PARTITION BY property_type ORDER BY time_column) AS prev_avg_price FROM g)
SELECT property_type, time_column, avg_price, prev_avg_price,
       TRY_CAST(TRY_CAST((avg_price - prev_avg_price) / NULLIF(prev_avg_price, 0) * 100 AS VARCHAR)
                AS DECIMAL(10,2)) AS price_change
FROM w ORDER BY property_type NULLS FIRST, time_column NULLS FIRST
"""


PRICE_TREND_SQL = _price_trend_sql("number_of_bhk")
PRICE_TREND_BY_POSTING_AGE_SQL = _price_trend_sql("posted_on")


def classify_localities(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Class each locality name by transport distances and mean unit price.

    Same-named localities merge. The distances are those of the name's
    lowest-priced joined row (a NULL price counts as lowest; ties go to
    the smaller airport, then railway distance, NULLs first). One grouped
    aggregate with ``min(struct(...))``: partial aggregation keeps one
    candidate per name and partition, where a window would sort every row.
    """
    joined = listings.select("locality_id", "price", "price_per_unit_area").join(
        localities.select(
            "locality_id", "locality_name", "distance_from_airport", "distance_from_railway"
        ),
        "locality_id",
    )
    per_name = joined.groupBy("locality_name").agg(
        F.avg("price_per_unit_area").alias("average_price_per_cent"),
        F.min(F.struct("price", "distance_from_airport", "distance_from_railway")).alias("pick"),
    )
    air, rail = F.col("pick.distance_from_airport"), F.col("pick.distance_from_railway")
    return per_name.select(
        locality_class(air, rail, F.col("average_price_per_cent")).alias("locality_type"),
        "locality_name",
        air.alias("distance_from_airport"),
        rail.alias("distance_from_railway"),
        "average_price_per_cent",
    ).orderBy("locality_type", "average_price_per_cent", "locality_name")


_LOCALITY_CLASS_SQL = """CASE
    WHEN distance_from_airport < 50 AND distance_from_railway < 20 AND average_price_per_cent > 15000
      THEN '1 -> upper_class'
    WHEN distance_from_airport < 50 AND distance_from_railway < 20 THEN '2 -> mid_class'
    WHEN distance_from_railway < 35 THEN '3 -> lower_class'
    ELSE '4 -> Village' END"""

CLASSIFY_LOCALITIES_SQL = f"""
WITH j AS (
  SELECT l.price, l.price_per_unit_area, c.locality_name, c.distance_from_airport, c.distance_from_railway
  FROM listings l JOIN localities c ON l.locality_id = c.locality_id),
pick AS (
  SELECT locality_name, distance_from_airport, distance_from_railway,
         row_number() OVER (PARTITION BY locality_name ORDER BY price NULLS FIRST,
                            distance_from_airport NULLS FIRST, distance_from_railway NULLS FIRST) AS rn,
         avg(price_per_unit_area) OVER (PARTITION BY locality_name) AS average_price_per_cent
  FROM j)
SELECT {_LOCALITY_CLASS_SQL} AS locality_type,
       locality_name, distance_from_airport, distance_from_railway, average_price_per_cent
FROM pick WHERE rn = 1
ORDER BY locality_type, average_price_per_cent NULLS FIRST, locality_name
"""


def area_by_suburb(listings: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Total floor area and count of sized listings per suburb name and type.

    Suburb names are cut at their first carriage return first, so ids
    sharing a name merge. The area of a row is read by
    :func:`haveli.functions.area_from_size`; ``no_of_properties`` counts
    non-NULL sizes, unparsable ones included.
    """
    joined = listings.select("suburban_id", "property_type", "size").join(
        clean_suburb_names(suburbs), "suburban_id"
    )
    return (
        joined.groupBy("suburban_name", "property_type")
        .agg(
            F.sum(area_from_size("size")).alias("area_span_in_sqft"),
            F.count("size").alias("no_of_properties"),
        )
        .orderBy("suburban_name", "property_type", "area_span_in_sqft")
    )


_SIZE_AREA_SQL = """CASE WHEN regexp_full_match(replace(split_part(size, ' ', 1), ',', ''), '[+-]?[0-9]+([.][0-9]+)?')
  THEN TRY_CAST(regexp_extract(replace(split_part(size, ' ', 1), ',', ''), '^([+-]?[0-9]+)', 1) AS BIGINT) END"""

AREA_BY_SUBURB_SQL = f"""
WITH s AS (SELECT suburban_id, split_part(suburban_name, chr(13), 1) AS suburban_name FROM suburbs),
j AS (SELECT s.suburban_name, l.property_type, l.size
      FROM listings l JOIN s ON l.suburban_id = s.suburban_id)
SELECT suburban_name, property_type,
       CAST(sum({_SIZE_AREA_SQL}) AS BIGINT) AS area_span_in_sqft,
       count(size) AS no_of_properties
FROM j GROUP BY suburban_name, property_type
ORDER BY suburban_name NULLS FIRST, property_type NULLS FIRST, area_span_in_sqft NULLS FIRST
"""


def builder_profiles(listings: DataFrame, builders: DataFrame) -> DataFrame:
    """Listing volume, truncated mean price and tier per builder name and rating.

    Ids sharing name and rating merge; a NULL rating is its own group and
    a rookie. Sorted by volume descending, then mean price ascending
    (NULLs first), then name and rating, a total order.
    """
    joined = listings.select("builder_id", "property_id", "price").join(
        builders.select("builder_id", "builder_name", "builder_rating"), "builder_id"
    )
    per_builder = joined.groupBy("builder_name", "builder_rating").agg(
        F.count("property_id").alias("no_of_properties_designed"),
        truncated_mean("price").alias("average_price_charged"),
    )
    return per_builder.withColumn(
        "builder_status", builder_tier("no_of_properties_designed", "builder_rating")
    ).orderBy(
        F.col("no_of_properties_designed").desc(),
        F.col("average_price_charged").asc_nulls_first(),
        F.col("builder_name").asc_nulls_first(),
        F.col("builder_rating").asc_nulls_first(),
    )


BUILDER_PROFILES_SQL = """
SELECT b.builder_name, b.builder_rating,
       count(l.property_id) AS no_of_properties_designed,
       CAST(trunc(avg(l.price)) AS BIGINT) AS average_price_charged,
       CASE WHEN count(l.property_id) > 50 AND b.builder_rating > 3 THEN 'experienced_builder'
            WHEN count(l.property_id) > 5 AND b.builder_rating > 2 THEN 'upcoming_builder'
            ELSE 'rookie_builder' END AS builder_status
FROM listings l JOIN builders b ON l.builder_id = b.builder_id
GROUP BY b.builder_name, b.builder_rating
ORDER BY no_of_properties_designed DESC, average_price_charged NULLS FIRST,
         builder_name NULLS FIRST, builder_rating NULLS FIRST
"""


def average_price_by_locality(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Truncated mean price per locality name and type, over complete rows only.

    Both inputs lose their incomplete rows (any NULL or blank cell, in any
    column) before the join, as the stored dashboard table expects.
    """
    joined = drop_incomplete_rows(listings).join(drop_incomplete_rows(localities), "locality_id")
    return joined.groupBy("locality_name", "property_type").agg(
        truncated_mean("price").alias("average_price")
    )


AVERAGE_PRICE_BY_LOCALITY_SQL = f"""
WITH l AS ({complete_rows_sql("listings", LISTINGS)}),
c AS ({complete_rows_sql("localities", LOCALITIES)})
SELECT c.locality_name, l.property_type, CAST(trunc(avg(l.price)) AS BIGINT) AS average_price
FROM l JOIN c ON l.locality_id = c.locality_id
GROUP BY c.locality_name, l.property_type
"""


def bargain_limits(listings: DataFrame, localities: DataFrame, builders: DataFrame) -> DataFrame:
    """Largest negotiable percentage per listing with a locality and a builder.

    Peers share ``city_name``, ``property_type`` and ``number_of_bhk``
    (NULL equal to NULL); the peer minimum is the lowest non-NULL price
    among joined rows. Limit = ((price − peer min) ÷ price) × (100 ÷ (4 ×
    (6 − rating))), NULL on a zero price, rating 6 or NULL inputs.

    The peer minimum is a grouped aggregate joined back on the peer key
    rather than a window: partial aggregation makes a huge peer group cost
    one row per partition. The minima are written out first, so Spark
    sees their real size and broadcasts them when small; the listing rows
    are then never shuffled on the few, skewed peer keys.
    """
    joined = (
        listings.select("property_id", "locality_id", "builder_id", "property_type", "number_of_bhk", "price")
        .join(localities.select("locality_id", "city_name"), "locality_id")
        .join(builders.select("builder_id", "builder_rating"), "builder_id")
    )
    keys = ["city_name", "property_type", "number_of_bhk"]
    peers = joined.groupBy(*keys).agg(F.min("price").alias("peer_min"))
    with_min = join_aggregate(joined, peers, keys, purpose="peer-minimum")
    limit = F.try_divide(F.col("price") - F.col("peer_min"), F.col("price")) * F.try_divide(
        F.lit(100), F.lit(4) * (F.lit(6) - F.col("builder_rating"))
    )
    return with_min.select(
        "property_id",
        "city_name",
        "property_type",
        "number_of_bhk",
        "price",
        limit.cast("double").alias("maximum_bargain_limit"),
    ).orderBy(F.col("maximum_bargain_limit").desc_nulls_last())


BARGAIN_LIMITS_SQL = """
WITH j AS (
  SELECT l.property_id, c.city_name, l.property_type, l.number_of_bhk, l.price, b.builder_rating
  FROM listings l JOIN localities c ON l.locality_id = c.locality_id
                  JOIN builders b ON l.builder_id = b.builder_id),
w AS (SELECT *, min(price) OVER (PARTITION BY city_name, property_type, number_of_bhk) AS peer_min FROM j)
SELECT property_id, city_name, property_type, number_of_bhk, price,
       ((price - peer_min) / NULLIF(price, 0)) * (100 / NULLIF(4 * (6 - builder_rating), 0))
         AS maximum_bargain_limit
FROM w ORDER BY maximum_bargain_limit DESC NULLS LAST
"""


def investment_by_city(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Total listed price per posting-age bucket and city.

    Buckets follow :func:`haveli.functions.age_bucket`, including its
    literal substring rules ("7 years ago" is ``Last_year``).
    """
    joined = listings.select("locality_id", "posted_on", "price").join(
        localities.select("locality_id", "city_name"), "locality_id"
    )
    return joined.groupBy(age_bucket("posted_on").alias("year"), "city_name").agg(
        F.sum("price").alias("investment")
    )


_AGE_BUCKET_SQL = """CASE WHEN contains(posted_on, 'month') OR contains(posted_on, 'day') THEN 'This_year'
    WHEN contains(posted_on, 'year') AND (contains(posted_on, '1') OR contains(posted_on, 'a')) THEN 'Last_year'
    ELSE 'Before_last_year' END"""

INVESTMENT_BY_CITY_SQL = f"""
SELECT {_AGE_BUCKET_SQL} AS year, c.city_name, CAST(sum(l.price) AS BIGINT) AS investment
FROM listings l JOIN localities c ON l.locality_id = c.locality_id
GROUP BY 1, 2
"""


def average_price_by_bhk(listings: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Truncated mean price per suburb name, bedroom label and furnishing.

    Labels compare exactly as text and NULL is its own group value;
    suburb names are cut at their first carriage return first.
    """
    joined = listings.select("suburban_id", "number_of_bhk", "is_furnished", "price").join(
        clean_suburb_names(suburbs), "suburban_id"
    )
    return joined.groupBy("suburban_name", "number_of_bhk", "is_furnished").agg(
        truncated_mean("price").alias("average_price")
    )


AVERAGE_PRICE_BY_BHK_SQL = """
WITH s AS (SELECT suburban_id, split_part(suburban_name, chr(13), 1) AS suburban_name FROM suburbs)
SELECT s.suburban_name, l.number_of_bhk, l.is_furnished, CAST(trunc(avg(l.price)) AS BIGINT) AS average_price
FROM listings l JOIN s ON l.suburban_id = s.suburban_id
GROUP BY 1, 2, 3
"""


def completion_price_hikes(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Pair each property's under-construction rows with its ready-to-move rows.

    Before side: distinct joined rows whose status contains "Under".
    After side: distinct (furnishing, price, status, id) of rows whose
    status contains "Ready". Every pair on ``property_id`` is returned,
    whatever the time order, and rows may repeat. ``hike_in_price`` =
    after − before; ``change_in_furniture`` is "Yes" when both
    furnishings are known and differ.

    A joined row is fixed by its listing row, and listing rows equal in
    (``property_id``, ``listed_at``) are copies, so the before side is
    de-duplicated on that pair plus the columns it outputs instead of
    shuffling whole rows with their descriptions.
    """
    joined = listings.select(
        "property_id", "listed_at", "locality_id", "property_name", "property_type",
        "project_url", "price", "property_status", "is_furnished",
    ).join(localities.select("locality_id", "city_name"), "locality_id")
    before = (
        joined.where(F.col("property_status").contains("Under"))
        .select("property_id", "listed_at", "property_name", "property_type", "project_url",
                "city_name", "price", "is_furnished")
        .dropDuplicates(["property_id", "listed_at"])
    )
    after = (
        joined.where(F.col("property_status").contains("Ready"))
        .select(
            F.col("is_furnished").alias("is_furnished2"),
            F.col("price").alias("price2"),
            F.col("property_status").alias("property_status2"),
            "property_id",
        )
        .distinct()
    )
    pairs = before.join(after, "property_id")
    changed = (
        F.col("is_furnished").isNotNull()
        & F.col("is_furnished2").isNotNull()
        & (F.col("is_furnished") != F.col("is_furnished2"))
    )
    return pairs.select(
        "property_name",
        "property_type",
        "project_url",
        "city_name",
        "price",
        "price2",
        (F.col("price2") - F.col("price")).alias("hike_in_price"),
        F.when(changed, "Yes").otherwise("No").alias("change_in_furniture"),
    )


COMPLETION_PRICE_HIKES_SQL = """
WITH j AS (SELECT * FROM listings l JOIN localities c USING (locality_id)),
b AS (SELECT DISTINCT * FROM j WHERE contains(property_status, 'Under')),
a AS (SELECT DISTINCT is_furnished AS f2, price AS price2, property_status AS s2, property_id
      FROM j WHERE contains(property_status, 'Ready'))
SELECT b.property_name, b.property_type, b.project_url, b.city_name, b.price, a.price2,
       a.price2 - b.price AS hike_in_price,
       CASE WHEN b.is_furnished IS NOT NULL AND a.f2 IS NOT NULL AND b.is_furnished <> a.f2
            THEN 'Yes' ELSE 'No' END AS change_in_furniture
FROM b JOIN a ON b.property_id = a.property_id
"""


def demand_bands(listings: DataFrame) -> DataFrame:
    """One map point per listing with its demand band letter; no shuffle."""
    return listings.select("latitude", "longitude", demand_band("price_per_unit_area").alias("demand"))


_DEMAND_BAND_SQL = """CASE WHEN {p} > 15000 THEN 'v' WHEN {p} > 10000 THEN 'i' WHEN {p} > 8000 THEN 'b'
    WHEN {p} > 6000 THEN 'g' WHEN {p} > 4000 THEN 'y' WHEN {p} > 2000 THEN 'o' ELSE 'r' END"""

DEMAND_BANDS_SQL = f"""
SELECT latitude, longitude, {_DEMAND_BAND_SQL.format(p="price_per_unit_area")} AS demand FROM listings
"""


# The grouped reports stated a second way, with whole-partition window
# aggregates and one row kept per group, as an independent cross-check.
AREA_BY_SUBURB_WINDOW_SQL = f"""
WITH s AS (SELECT suburban_id, split_part(suburban_name, chr(13), 1) AS suburban_name FROM suburbs),
j AS (SELECT s.suburban_name, l.property_type, l.size FROM listings l JOIN s ON l.suburban_id = s.suburban_id),
w AS (SELECT suburban_name, property_type,
             CAST(sum({_SIZE_AREA_SQL}) OVER (PARTITION BY suburban_name, property_type) AS BIGINT) AS area_span_in_sqft,
             count(size) OVER (PARTITION BY suburban_name, property_type) AS no_of_properties,
             row_number() OVER (PARTITION BY suburban_name, property_type) AS rn
      FROM j)
SELECT suburban_name, property_type, area_span_in_sqft, no_of_properties FROM w WHERE rn = 1
"""

AVERAGE_PRICE_BY_LOCALITY_WINDOW_SQL = f"""
WITH l AS ({complete_rows_sql("listings", LISTINGS)}),
c AS ({complete_rows_sql("localities", LOCALITIES)}),
w AS (SELECT c.locality_name, l.property_type,
             CAST(trunc(avg(l.price) OVER (PARTITION BY c.locality_name, l.property_type)) AS BIGINT) AS average_price,
             row_number() OVER (PARTITION BY c.locality_name, l.property_type) AS rn
      FROM l JOIN c ON l.locality_id = c.locality_id)
SELECT locality_name, property_type, average_price FROM w WHERE rn = 1
"""

AVERAGE_PRICE_BY_BHK_WINDOW_SQL = """
WITH s AS (SELECT suburban_id, split_part(suburban_name, chr(13), 1) AS suburban_name FROM suburbs),
w AS (SELECT s.suburban_name, l.number_of_bhk, l.is_furnished,
             CAST(trunc(avg(l.price) OVER (PARTITION BY s.suburban_name, l.number_of_bhk, l.is_furnished)) AS BIGINT)
               AS average_price,
             row_number() OVER (PARTITION BY s.suburban_name, l.number_of_bhk, l.is_furnished) AS rn
      FROM listings l JOIN s ON l.suburban_id = s.suburban_id)
SELECT suburban_name, number_of_bhk, is_furnished, average_price FROM w WHERE rn = 1
"""
