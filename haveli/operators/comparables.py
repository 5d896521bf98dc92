"""Each property's price against that of its nearest comparable properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haveli.functions.geo import haversine_km
from haveli.operators.cleaning import latest_listing_per_property
from haveli.operators.geo import cell, cells_around, on_globe
from haveli.sources.scratch import Scratch

KIND = ["property_type", "number_of_bhk"]


def nearest_comparables(
    properties: DataFrame, count: int = 10, within_m: int = 5000, steps: int = 4, shrink: int = 4
) -> DataFrame:
    """(property_id, comparable_count, comparable_unit_price): the median of the ``count`` nearest of the same kind.

    The globe is cut into cells, and each property is offered to all cells
    that lie near it: first to small cells, which settles properties where
    many of their kind lie dense, then, for those with too few neighbours
    there, to larger ones. So work grows with the number of properties,
    even where many crowd together, and all that a property is compared
    with meets in its own cell. Of properties at one spot only the smallest
    ids can be anyone's nearest, so only those are offered.
    """
    work = Scratch(properties.sparkSession, "comparables")
    kind = F.xxhash64(F.to_json(F.struct(*KIND)))  # JSON leaves out NULLs, so they are equal to each other alone
    properties = properties.withColumn("kind", kind).drop(*KIND)
    spot = Window.partitionBy("kind", "latitude", "longitude").orderBy("property_id")
    offered = properties.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= count + 1).drop("n")
    offered = work.write("offered", offered)
    open_, found = properties.drop("price_per_unit_area"), None
    place = ["cell", "kind"]
    nearest = Window.partitionBy("property_id", *place).orderBy("distance_m", "other_id")
    for step in range(steps - 1, -1, -1):
        radius = (within_m + 1) / shrink**step
        mine = open_.withColumn("cell", cell(radius))
        cells = mine.select(*place).distinct()
        if step:  # properties in emptier cells would hardly be settled, so they wait for larger ones
            full = offered.groupBy(cell(radius).alias("cell"), "kind").agg(F.count("*").alias("n"))
            cells = full.where(F.col("n") > count // 2).drop("n").join(cells, place, "left_semi")
        cells = work.write("cells", cells)
        others = offered.select(
            F.explode(cells_around(radius)).alias("cell"),
            "kind",
            F.col("property_id").alias("other_id"),
            F.col("price_per_unit_area").alias("other_price"),
            F.col("latitude").alias("other_lat"),
            F.col("longitude").alias("other_lon"),
        )
        # Merged, each property's pairs come out together, which makes ranking them cheap, and in their own cell's task.
        others = others.join(cells, place, "left_semi").hint("merge")
        pairs = mine.join(cells, place, "left_semi").join(others, place)
        distance = F.round(haversine_km("latitude", "longitude", "other_lat", "other_lon") * 1000).cast("long")
        pairs = pairs.where("property_id <> other_id").withColumn("distance_m", distance)
        # Whatever was not offered to the cell is farther away than this.
        pairs = pairs.where(F.col("distance_m") <= (int(radius) - 1 if step else within_m))
        medians = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
        medians = medians.groupBy("property_id", *place).agg(
            F.count("*").alias("comparable_count"), F.median("other_price").alias("comparable_unit_price")
        )
        settled = medians.drop(*place).where(F.col("comparable_count") >= (count if step else 1))
        settled = work.write("settled", settled)
        found = settled if found is None else found.unionByName(settled)
        if step:
            open_ = work.write("open", open_.join(settled, "property_id", "left_anti"))
    return found


def comparable_valuation(listings: DataFrame) -> DataFrame:
    """Every priced property on the map with the median unit price of its up to 10 nearest comparables.

    Comparables have the same type and bedroom label and lie at most 5 km
    away. ``gap_pct`` tells by how many percent the property's own unit
    price exceeds that median; without comparables both are NULL.
    """
    latest = latest_listing_per_property(listings, ["price_per_unit_area", "latitude", "longitude", *KIND])
    latest = on_globe(latest).where("price_per_unit_area > 0")
    latest = Scratch(listings.sparkSession, "comparables").write("properties", latest)
    gap = (F.col("price_per_unit_area") - F.col("comparable_unit_price")) / F.col("comparable_unit_price") * 100
    return latest.join(nearest_comparables(latest), "property_id", "left").select(
        "property_id",
        "price_per_unit_area",
        F.coalesce("comparable_count", F.lit(0)).cast("long").alias("comparable_count"),
        "comparable_unit_price",
        gap.alias("gap_pct"),
    )


COMPARABLE_VALUATION_SQL = """
WITH l AS (SELECT DISTINCT ON (property_id) * FROM listings ORDER BY property_id, listed_at DESC),
p AS (SELECT * FROM l WHERE price_per_unit_area > 0 AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
d AS (SELECT a.property_id, b.property_id AS other_id, b.price_per_unit_area AS price,
             round(2 * 6371000.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS metres
      FROM p a JOIN p b ON a.property_type IS NOT DISTINCT FROM b.property_type
       AND a.number_of_bhk IS NOT DISTINCT FROM b.number_of_bhk AND a.property_id <> b.property_id),
r AS (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY metres, other_id) AS n FROM d WHERE metres <= 5000),
m AS (SELECT property_id, count(*) AS n, median(price) AS price FROM r WHERE n <= 10 GROUP BY 1)
SELECT p.property_id, p.price_per_unit_area, coalesce(m.n, 0) AS comparable_count, m.price AS comparable_unit_price,
       (p.price_per_unit_area - m.price) / m.price * 100 AS gap_pct
FROM p LEFT JOIN m ON p.property_id = m.property_id
"""
