"""Chart-ready tables for the dashboard, built from the stored analyses.

A drop-down choice is an optional argument; leaving it out returns every
group. Each feed takes the analysis result as a DataFrame, so it can run
on the freshly computed result or on the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import (
    FURNISHING_STATES,
    age_bucket_order,
    demand_color,
    first_token_number,
    strip_literal_backslash_r,
)
from haveli.operators.analyses import (
    AVERAGE_PRICE_BY_BHK_SQL,
    AVERAGE_PRICE_BY_LOCALITY_SQL,
    BUILDER_PROFILES_SQL,
    DEMAND_BANDS_SQL,
    INVESTMENT_BY_CITY_SQL,
    POPULATION_SHARE_BY_CITY_SQL,
    PRICE_TREND_BY_POSTING_AGE_SQL,
    PRICE_TREND_SQL,
)


def selector_options(result: DataFrame, column: str = "locality_name") -> DataFrame:
    """Sorted distinct values of one column, for a drop-down (NULL first if present)."""
    return result.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


SELECTOR_OPTIONS_SQL = f"""
WITH base AS ({AVERAGE_PRICE_BY_LOCALITY_SQL})
SELECT DISTINCT locality_name FROM base ORDER BY locality_name NULLS FIRST
"""


def locality_price_slice(result: DataFrame, locality_name: str | None = None) -> DataFrame:
    """Rows of the locality price table for one exact locality name, or all rows."""
    if locality_name is None:
        return result
    return result.where(F.col("locality_name") == F.lit(locality_name))


# The locality the dashboard shows first.
DEFAULT_LOCALITY = "Veltara Tech Park"

LOCALITY_PRICE_SLICE_SQL = f"""
WITH base AS ({AVERAGE_PRICE_BY_LOCALITY_SQL})
SELECT * FROM base WHERE locality_name = '{DEFAULT_LOCALITY}'
"""


def bhk_price_by_furnishing(result: DataFrame, suburban_name: str | None = None) -> DataFrame:
    """Mean price per bedroom label for the three furnishing states, with a numeric count.

    Removes literal backslash-r text from suburb names, keeps the three
    furnishing states exactly as spelled, and adds ``numeric_bhk``, the
    first token of the label as a number (NULL when it is not one).
    """
    out = result.withColumn("suburban_name", strip_literal_backslash_r("suburban_name")).where(
        F.col("is_furnished").isin(*FURNISHING_STATES)
    )
    if suburban_name is not None:
        out = out.where(F.col("suburban_name") == F.lit(suburban_name))
    return out.withColumn("numeric_bhk", first_token_number("number_of_bhk"))


BHK_PRICE_BY_FURNISHING_SQL = f"""
WITH base AS ({AVERAGE_PRICE_BY_BHK_SQL})
SELECT replace(suburban_name, '\\r', '') AS suburban_name, number_of_bhk, is_furnished, average_price,
       TRY_CAST(NULLIF(regexp_extract(number_of_bhk, '^\\s*(\\S+)', 1), '') AS DOUBLE) AS numeric_bhk
FROM base WHERE is_furnished IN ('Furnished', 'Semi-Furnished', 'Unfurnished')
"""


def recent_price_trend(
    trend: DataFrame, width: int = 30, property_type: str | None = None
) -> DataFrame:
    """Trend rows within the ``width`` largest steps of each property type.

    Keeps ``time_column >= max(time_column of the type) - width + 1``.
    The window runs over the aggregated trend (one row per type and step).
    """
    if property_type is not None:
        trend = trend.where(F.col("property_type") == F.lit(property_type))
    top = F.max("time_column").over(Window.partitionBy("property_type"))
    return (
        trend.withColumn("_top", top)
        .where(F.col("time_column") >= F.col("_top") - F.lit(width) + F.lit(1))
        .drop("_top")
        .orderBy("property_type", "time_column")
    )


def _recent_sql(base: str) -> str:
    return f"""
WITH base AS ({base}),
w AS (SELECT *, max(time_column) OVER (PARTITION BY property_type) AS top FROM base)
SELECT property_type, time_column, avg_price, prev_avg_price, price_change
FROM w WHERE time_column >= top - 30 + 1
"""


RECENT_PRICE_TREND_SQL = _recent_sql(PRICE_TREND_SQL)
RECENT_PRICE_TREND_BY_POSTING_AGE_SQL = _recent_sql(PRICE_TREND_BY_POSTING_AGE_SQL)


def builder_status_distribution(profiles: DataFrame) -> DataFrame:
    """Number and share (one decimal, half up) of builder profiles per tier."""
    per_status = profiles.groupBy("builder_status").agg(F.count(F.lit(1)).alias("builder_count"))
    total = F.sum("builder_count").over(Window.partitionBy())  # over one row per tier
    share = F.round(F.try_divide(F.col("builder_count") * F.lit(100), total), 1)
    return per_status.select(
        "builder_status", "builder_count", share.cast("double").alias("share_pct")
    ).orderBy(F.col("builder_count").desc(), F.col("builder_status"))


BUILDER_STATUS_DISTRIBUTION_SQL = f"""
WITH base AS ({BUILDER_PROFILES_SQL}),
c AS (SELECT builder_status, count(*) AS builder_count FROM base GROUP BY builder_status)
SELECT builder_status, builder_count,
       round(CAST(builder_count * 100 AS DOUBLE) / (SELECT count(*) FROM base), 1) AS share_pct
FROM c ORDER BY builder_count DESC, builder_status
"""


def demand_colors(bands: DataFrame) -> DataFrame:
    """Demand map points with the colour name of their band."""
    return bands.withColumn("color", demand_color("demand"))


DEMAND_COLORS_SQL = f"""
WITH base AS ({DEMAND_BANDS_SQL})
SELECT latitude, longitude, demand,
       CASE demand WHEN 'v' THEN 'violet' WHEN 'i' THEN 'indigo' WHEN 'b' THEN 'blue'
                   WHEN 'g' THEN 'green' WHEN 'y' THEN 'yellow' WHEN 'o' THEN 'orange'
                   WHEN 'r' THEN 'red' END AS color
FROM base
"""


def investment_series(investment: DataFrame, city_name: str | None = None) -> DataFrame:
    """Invested totals as an ordered series of posting-age buckets per city.

    ``year_order`` is 1 for Before_last_year, 2 for Last_year and 3 for
    This_year; buckets without rows are not invented.
    """
    if city_name is not None:
        investment = investment.where(F.col("city_name") == F.lit(city_name))
    return investment.withColumn("year_order", age_bucket_order("year")).orderBy(
        "city_name", "year_order"
    )


INVESTMENT_SERIES_SQL = f"""
WITH base AS ({INVESTMENT_BY_CITY_SQL})
SELECT year, city_name, investment,
       CAST(CASE year WHEN 'Before_last_year' THEN 1 WHEN 'Last_year' THEN 2 WHEN 'This_year' THEN 3 END
            AS BIGINT) AS year_order
FROM base ORDER BY city_name, year_order
"""


def population_share_labels(shares: DataFrame) -> DataFrame:
    """City shares rescaled to their own total, to one decimal; NULL shares dropped."""
    known = shares.where(F.col("population_percentage").isNotNull())
    total = known.agg(F.sum("population_percentage")).scalar()
    share = F.round(F.try_divide(F.col("population_percentage") * F.lit(100), total), 1)
    return known.select("city_name", share.cast("double").alias("share_pct"))


POPULATION_SHARE_LABELS_SQL = f"""
WITH base AS ({POPULATION_SHARE_BY_CITY_SQL}),
k AS (SELECT * FROM base WHERE population_percentage IS NOT NULL)
SELECT city_name, round(population_percentage * 100 / (SELECT sum(population_percentage) FROM k), 1) AS share_pct
FROM k
"""
