"""Sketches, exact medians without collecting groups, heavy hitters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.operators.joins import join_aggregate


def _with_city(listings: DataFrame, localities: DataFrame, *cols: str) -> DataFrame:
    return listings.select("locality_id", *cols).join(
        localities.select("locality_id", "city_name"), "locality_id"
    )


def approx_distinct_properties_by_city(
    listings: DataFrame, localities: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct properties per city with a HyperLogLog++ sketch.

    Each task keeps a fixed-size sketch per city, so memory does not grow
    with the listing history; ``rsd`` is the relative standard deviation.
    """
    joined = _with_city(listings, localities, "property_id")
    return joined.groupBy("city_name").agg(
        F.approx_count_distinct("property_id", rsd).cast("double").alias("distinct_properties_estimate")
    )


APPROX_DISTINCT_PROPERTIES_BY_CITY_SQL = """
SELECT c.city_name, CAST(count(DISTINCT l.property_id) AS DOUBLE) AS distinct_properties_estimate
FROM listings l JOIN localities c ON l.locality_id = c.locality_id GROUP BY c.city_name
"""


def approx_unit_price_quantiles(
    listings: DataFrame, localities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of unit price per city and type.

    ``percentile_approx`` merges bounded per-task summaries; the rank error
    is at most n ÷ ``accuracy``.
    """
    joined = _with_city(listings, localities, "property_type", "price_per_unit_area")
    q = F.percentile_approx("price_per_unit_area", [0.5, 0.9], accuracy)
    out = joined.groupBy("city_name", "property_type").agg(q.alias("_q"))
    return out.select(
        "city_name",
        "property_type",
        F.col("_q")[0].cast("double").alias("p50_unit_price"),
        F.col("_q")[1].cast("double").alias("p90_unit_price"),
    )


def approx_top_localities(listings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Localities holding at least ``min_share`` of the listing rows, with their counts.

    One pass with map-side combining: each task reduces its rows to one
    count per locality before the shuffle, and the total is a scalar
    subquery over those counts. The counts are exact, which is within any
    error a heavy-hitter sketch would allow.
    """
    counts = (
        listings.where(F.col("locality_id").isNotNull())
        .groupBy("locality_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(min_share)).select(
        "locality_id", F.col("_n").cast("double").alias("row_count_estimate")
    )


APPROX_TOP_LOCALITIES_SQL = """
WITH c AS (SELECT locality_id, count(*) AS n FROM listings WHERE locality_id IS NOT NULL GROUP BY locality_id)
SELECT locality_id, CAST(n AS DOUBLE) AS row_count_estimate FROM c
WHERE n >= 0.02 * (SELECT sum(n) FROM c)
"""


def grouped_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    NULL values are ignored. Rather than sorting every row of a group in
    one task, values are first counted per (group, value); the running
    count runs over distinct values only, and the middle positions are
    picked from it. Group keys may be NULL.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(whole))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def holds(pos):
        return (F.col("_cum") - F.col("_c") < pos) & (pos <= F.col("_cum"))

    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(holds(lo), F.col(value))).alias("_lo"),
        F.min(F.when(holds(hi), F.col(value))).alias("_hi"),
    )
    return picked.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out))


# Scale factor that makes the median absolute deviation estimate a normal standard deviation.
MAD_SCALE = 1.4826


def price_outlier_scores(listings: DataFrame, localities: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Listings whose unit price is far from their city and type median, by a robust z-score.

    score = (price − median) ÷ (1.4826 × MAD), NULL when MAD is 0; rows
    with |score| > ``threshold`` are returned. Both medians are exact and
    computed by :func:`grouped_median`, and the per-group medians are
    written out before being joined back so that Spark can broadcast them.
    """
    keys = ["city_name", "property_type"]
    rows = _with_city(listings, localities, "property_id", "listed_at", "property_type", "price_per_unit_area").where(
        F.col("price_per_unit_area").isNotNull()
    )
    med = grouped_median(rows, keys, "price_per_unit_area", "_m")
    with_m = join_aggregate(rows, med, keys, purpose="group-median").withColumn("_dev", F.abs(F.col("price_per_unit_area") - F.col("_m")))
    mad = grouped_median(with_m, keys, "_dev", "_mad")
    scored = join_aggregate(with_m, mad, keys, purpose="group-mad").withColumn(
        "score", F.try_divide(F.col("price_per_unit_area") - F.col("_m"), F.lit(MAD_SCALE) * F.col("_mad"))
    )
    return scored.where(F.abs(F.col("score")) > threshold).select(
        "property_id", "listed_at", "city_name", "property_type", "price_per_unit_area", "score"
    )


PRICE_OUTLIER_SCORES_SQL = """
WITH r AS (SELECT l.property_id, l.listed_at, c.city_name, l.property_type, l.price_per_unit_area AS p
           FROM listings l JOIN localities c ON l.locality_id = c.locality_id WHERE l.price_per_unit_area IS NOT NULL),
m AS (SELECT city_name, property_type, median(p) AS m FROM r GROUP BY ALL),
d AS (SELECT r.*, m.m, abs(r.p - m.m) AS dev FROM r JOIN m
        ON r.city_name = m.city_name AND r.property_type IS NOT DISTINCT FROM m.property_type),
mad AS (SELECT city_name, property_type, median(dev) AS mad FROM d GROUP BY ALL),
s AS (SELECT d.property_id, d.listed_at, d.city_name, d.property_type, d.p AS price_per_unit_area,
             (d.p - d.m) / NULLIF(1.4826 * mad.mad, 0) AS score
      FROM d JOIN mad ON d.city_name = mad.city_name AND d.property_type IS NOT DISTINCT FROM mad.property_type)
SELECT * FROM s WHERE abs(score) > 3.5
"""


def _uniform(seed: int, *cols) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) from a row's identity columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_listing_sample(
    listings: DataFrame, localities: DataFrame, fraction: float = 0.01, seed: int = 42, min_rows: int = 5
) -> DataFrame:
    """About ``fraction`` of every city's joined rows, and at least ``min_rows`` per city.

    Each row gets a uniform number hashed from its identity and the seed,
    so the sample does not depend on partitioning or file order. Rows
    below ``fraction`` are kept, and of every city the ``min_rows`` lowest.
    Only about ten times ``min_rows`` rows of a city are ranked to find
    those, whatever its size.
    """
    joined = _with_city(listings, localities, "property_id", "listed_at", "price", "price_per_unit_area")
    rows = joined.withColumn("_u", _uniform(seed, F.col("property_id"), F.col("listed_at")))
    sizes = rows.groupBy("city_name").agg((10 * min_rows / F.count(F.lit(1))).alias("_lowest"))
    rows = join_aggregate(rows, sizes, ["city_name"], purpose="city-sizes")
    w = Window.partitionBy("city_name").orderBy("_u", "property_id", "listed_at")
    lowest = rows.where("_u < _lowest").withColumn("_rank", F.row_number().over(w))
    lowest = lowest.where((F.col("_rank") <= min_rows) | (F.col("_u") < fraction))
    others = rows.where((F.col("_u") >= F.col("_lowest")) & (F.col("_u") < fraction))
    cols = ["property_id", "listed_at", "city_name", "price", "price_per_unit_area"]
    return lowest.select(*cols).unionByName(others.select(*cols))
