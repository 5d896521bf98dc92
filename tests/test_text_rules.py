"""Numbers in text, completion rates and small cities in samples, by hand."""

import datetime as dt

from pyspark.sql import functions as F

from haveli.functions.text import INTEGER_TEXT, area_from_size, first_token_number, size_parses
from haveli.operators.approx import stratified_listing_sample
from haveli.operators.market import builder_completion_rate


def test_text_to_number_rules(spark):
    texts = ["1200", "1200\r", "1200\n", "12345678901234567890 sq ft", "2D", "3f", "NaN", "2 BHK", "-1.5 x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    found = rows.select(
        area_from_size("t").alias("area"),
        size_parses("t").alias("parses"),
        first_token_number("t").alias("number"),
        F.col("t").rlike(INTEGER_TEXT).alias("whole"),
    ).collect()
    assert [r.area for r in found] == [1200, None, None, None, None, None, None, 2, -1, None]
    assert [r.parses for r in found] == [True, False, False, True, False, False, False, True, True, None]
    assert [r.number for r in found] == [1200.0, 1200.0, 1200.0, 12345678901234567890.0, None, None, None, 2.0, -1.5, None]
    assert [r.whole for r in found][:3] == [True, False, False]


def test_every_city_is_sampled_whatever_the_seed(spark):
    at = dt.datetime(2024, 1, 1)
    cities = {1: 1, 2: 4, 3: 60, 4: 499, 5: 501, 6: 900}
    rows = [(1000 * c + i, at, c, 1, 1) for c, n in cities.items() for i in range(n)]
    listings = spark.createDataFrame(
        rows, "property_id long, listed_at timestamp, locality_id long, price long, price_per_unit_area long"
    ).coalesce(1)
    localities = spark.createDataFrame([(c, f"city {c}") for c in cities], "locality_id long, city_name string").coalesce(1)
    for seed in (1, 52, 76):
        counts = dict(stratified_listing_sample(listings, localities, seed=seed).groupBy("city_name").count().collect())
        assert all(counts[f"city {c}"] >= min(n, 5) for c, n in cities.items())


def test_completion_rate(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(1, 7, "Under Construction", day(3)), (1, 7, "Under Construction", day(0)), (1, 8, "Ready to move", day(2))]
    rows += [(1, 7, "Ready to move", day(9)), (2, 7, "Under Construction", day(5)), (2, 7, "Ready to move", day(5))]
    rows += [(3, 7, "Under Construction", day(0)), (3, 7, "Ready to move", day(5)), (4, None, "Under Construction", day(0))]
    listings = spark.createDataFrame(rows, "property_id long, builder_id long, property_status string, listed_at timestamp")
    builders = spark.createDataFrame([(7, "B"), (8, "B")], "builder_id long, builder_name string")
    assert [tuple(r) for r in builder_completion_rate(listings, builders).collect()] == [(7, "B", 3, 2, 2 / 3, 3.5)]
