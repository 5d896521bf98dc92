"""How the market moves: what is on it now, supply by month, and prices of properties listed again."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions import seconds_between, utc_month_start
from haveli.operators.approx import grouped_median
from haveli.operators.changes import STATE_VALUES, distinct_changes, with_neighbour
from haveli.sources.scratch import materialize

SCRAPED_ONLY = ["property_name", "property_type", "locality_id", "suburban_id", "builder_id"]


def listings_on_market(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for every property now on the market, from scrapes and the change feed together.

    The later of a property's newest scrape and newest change decides its
    price, unit price, status and furnishing (the change, at equal times);
    a deciding delete takes it off the market. What only scrapes know stays
    as last scraped. Repeated rows and the order of arrival don't matter.
    """
    scraped = listings.select(
        "property_id", F.col("listed_at").alias("at"), F.lit(False).alias("changed"), F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("deleted"), *STATE_VALUES, F.struct("listed_at", *SCRAPED_ONLY).alias("scrape"),
    )
    changed = changes.select(
        "property_id", F.col("changed_at").alias("at"), F.lit(True).alias("changed"), "change_id",
        (F.col("op") == "delete").alias("deleted"), *STATE_VALUES, F.lit(None).cast(scraped.schema["scrape"].dataType).alias("scrape"),
    )
    state = F.struct("at", "changed", "change_id", "deleted", *STATE_VALUES)
    latest = scraped.unionByName(changed).groupBy("property_id").agg(F.max(state).alias("state"), F.max("scrape").alias("scrape"))
    return latest.where("NOT state.deleted").select(
        "property_id",
        *[f"scrape.{c}" for c in SCRAPED_ONLY],
        *[f"state.{c}" for c in STATE_VALUES],
        F.col("state.at").alias("updated_at"),
        F.when(F.col("state.changed"), "change").otherwise("scrape").alias("source"),
    )


CURRENT_LISTINGS_SQL = """
WITH s AS (SELECT DISTINCT ON (property_id) * FROM listings ORDER BY property_id, listed_at DESC),
c AS (SELECT DISTINCT ON (property_id) * FROM listing_changes ORDER BY property_id, changed_at DESC, change_id DESC),
j AS (SELECT coalesce(s.property_id, c.property_id) AS property_id, s.property_name, s.property_type, s.locality_id,
             s.suburban_id, s.builder_id, s.listed_at, c.changed_at, c.op,
             s.listed_at IS NULL OR coalesce(c.changed_at >= s.listed_at, false) AS by_change,
             s.price AS p1, s.price_per_unit_area AS u1, s.property_status AS s1, s.is_furnished AS f1,
             c.price AS p2, c.price_per_unit_area AS u2, c.property_status AS s2, c.is_furnished AS f2
      FROM s FULL JOIN c ON s.property_id = c.property_id)
SELECT property_id, property_name, property_type, locality_id, suburban_id, builder_id,
       CASE WHEN by_change THEN p2 ELSE p1 END AS price, CASE WHEN by_change THEN u2 ELSE u1 END AS price_per_unit_area,
       CASE WHEN by_change THEN s2 ELSE s1 END AS property_status, CASE WHEN by_change THEN f2 ELSE f1 END AS is_furnished,
       CASE WHEN by_change THEN changed_at ELSE listed_at END AS updated_at,
       CASE WHEN by_change THEN 'change' ELSE 'scrape' END AS source
FROM j WHERE NOT (by_change AND op = 'delete')
"""


def market_supply_by_month(changes: DataFrame, listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Per city and UTC month: properties that entered the market, left it and were on it at the end.

    A property enters with a change that isn't a delete while it is off the
    market, and leaves with a delete. ``median_days`` is the median time
    from entry to departure of those that left. A city's months run from its
    first entry to the last month of the feed, without gaps. Properties
    that were never scraped, or whose locality is unknown, have no city.
    """
    feed = distinct_changes(changes).select("property_id", "changed_at", "change_id", (F.col("op") == "delete").alias("gone"))
    moves = with_neighbour(feed, "gone", "was_gone", forward=False)
    moves = moves.where(F.col("gone") != F.coalesce("was_gone", F.lit(True))).drop("was_gone")
    moves = with_neighbour(moves, "changed_at", "entered_at", forward=False)
    homes = listings.groupBy("property_id").agg(F.max_by("locality_id", "listed_at").alias("locality_id"))
    homes = homes.join(localities.select("locality_id", "city_name"), "locality_id")
    moves = moves.join(homes.select("property_id", "city_name"), "property_id", "left").select(
        "city_name",
        utc_month_start("changed_at").alias("month"),
        "gone",
        F.when(F.col("gone"), seconds_between("entered_at", "changed_at") / 86400).alias("days"),
    )
    moves = materialize(moves, "market-moves")
    counts = moves.groupBy("city_name", "month").agg(
        F.count_if(~F.col("gone")).alias("entered"), F.count_if("gone").alias("left_market")
    )
    last = changes.agg(utc_month_start(F.max("changed_at"))).scalar()
    months = counts.groupBy("city_name").agg(F.min("month").alias("first"))
    months = months.select("city_name", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    medians = grouped_median(moves.where("gone"), ["city_name", "month"], "days", "median_days")
    for part in (counts, medians):
        part = part.withColumnsRenamed({"city_name": "_city", "month": "_month"})
        same = [months.city_name.eqNullSafe(part["_city"]), months.month == part["_month"]]
        months = months.join(part, same, "left").drop("_city", "_month")
    upto = Window.partitionBy("city_name").orderBy("month")
    entered, gone = (F.coalesce(c, F.lit(0)) for c in ("entered", "left_market"))
    return months.select(
        "city_name",
        "month",
        entered.alias("entered"),
        gone.alias("left_market"),
        F.sum(entered - gone).over(upto).alias("on_market"),
        "median_days",
    )


MARKET_SUPPLY_BY_MONTH_SQL = """
WITH f AS (SELECT DISTINCT ON (change_id) * FROM listing_changes),
w AS (SELECT *, lag(op) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS before FROM f),
m AS (SELECT *, lag(changed_at) OVER (PARTITION BY property_id ORDER BY changed_at, change_id) AS since
      FROM w WHERE (op = 'delete') <> (coalesce(before, 'delete') = 'delete')),
h AS (SELECT DISTINCT ON (property_id) property_id, locality_id FROM listings ORDER BY property_id, listed_at DESC),
e AS (SELECT c.city_name, CAST(date_trunc('month', m.changed_at) AS DATE) AS month, m.op = 'delete' AS gone,
             (epoch_us(m.changed_at) - epoch_us(m.since)) / 86400000000.0 AS days
      FROM m LEFT JOIN h ON m.property_id = h.property_id LEFT JOIN localities c ON h.locality_id = c.locality_id),
g AS (SELECT city_name, month, count(*) FILTER (NOT gone) AS entered, count(*) FILTER (gone) AS left_market,
             median(days) FILTER (gone) AS median_days FROM e GROUP BY 1, 2),
s AS (SELECT city_name, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP),
             (SELECT date_trunc('month', max(CAST(changed_at AS TIMESTAMP))) FROM f), INTERVAL 1 MONTH)) AS DATE) AS month FROM g GROUP BY 1)
SELECT s.city_name, s.month, coalesce(g.entered, 0) AS entered, coalesce(g.left_market, 0) AS left_market,
       CAST(sum(coalesce(g.entered, 0) - coalesce(g.left_market, 0)) OVER (PARTITION BY s.city_name ORDER BY s.month) AS BIGINT) AS on_market,
       g.median_days
FROM s LEFT JOIN g ON s.city_name IS NOT DISTINCT FROM g.city_name AND s.month = g.month
"""


def _solve_index(pairs: pd.DataFrame) -> pd.DataFrame:
    """A city's index from its sums for each pair of months: least squares, set by set of linked months."""
    months = sorted({*pairs["a"], *pairs["b"]})
    place = {m: i for i, m in enumerate(months)}
    a, b = (pairs[c].map(place).to_numpy() for c in "ab")
    n, ratio = pairs["pairs"].to_numpy(float), pairs["log_ratio"].to_numpy()
    equations, right = np.zeros((len(months), len(months))), np.zeros(len(months))
    for row, column, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
        np.add.at(equations, (row, column), sign * n)
    np.add.at(right, b, ratio)
    np.add.at(right, a, -ratio)
    first = np.arange(len(months))
    while (before := first.copy()) is not None:
        np.minimum.at(first, a, first[b])
        np.minimum.at(first, b, first[a])
        if (first == before).all():
            break
    level = np.zeros(len(months))
    free = first != np.arange(len(months))  # the first month of each set stays at 0
    level[free] = np.linalg.solve(equations[np.ix_(free, free)], right[free])
    counts = np.diag(equations).astype(np.int64)
    table = {"city_name": pairs["city_name"].iloc[0], "month": months, "pair_count": counts}
    return pd.DataFrame(table | {"base_month": [months[i] for i in first], "price_index": 100 * np.exp(level)})


def repeat_listing_price_index(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Price level per city and UTC month from properties that were listed again in a later month.

    Each pair of neighbouring listings of a property in different months
    says how prices moved between them. The index fits all pairs of a city
    by least squares. It is 100 in the earliest of the months that pairs
    link together; months without such a link have their own base.

    Pairs are summed by month pair first, so a city is solved from as many
    rows as it has pairs of months.
    """
    rows = listings.where("price > 0").join(localities.select("locality_id", "city_name"), "locality_id")
    one = F.struct("listed_at", "price")
    ends = rows.groupBy("property_id", "city_name", utc_month_start("listed_at").alias("b")).agg(
        F.min(one)["price"].alias("first_price"), F.max(one)["price"].alias("last_price")
    )
    before = Window.partitionBy("property_id", "city_name").orderBy("b")
    pairs = ends.select("city_name", "b", "first_price", F.lag(F.struct("b", "last_price")).over(before).alias("a"))
    pairs = pairs.where("a IS NOT NULL").groupBy("city_name", F.col("a.b").alias("a"), "b").agg(
        F.count("*").alias("pairs"), F.sum(F.ln(F.col("first_price") / F.col("a.last_price"))).alias("log_ratio")
    )
    schema = "city_name string, month date, pair_count long, base_month date, price_index double"
    return pairs.groupBy("city_name").applyInPandas(_solve_index, schema)
