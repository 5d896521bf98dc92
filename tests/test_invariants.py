"""Laws the reports must keep on regular and dirty tables."""

import math

import pytest
from pyspark.sql import functions as F
from support import duck_rows, sf_dir
from haveli.plans import reports
from haveli.sources.tables import SourceTables

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_population_shares_add_up_to_100(spark, data):
    shares = [r.population_percentage for r in reports.population_share_by_city(spark, sf_dir(data)).collect()]
    assert math.isclose(sum(s for s in shares if s is not None), 100.0, rel_tol=1e-9)
    labels = [r.share_pct for r in reports.population_share_labels(spark, sf_dir(data)).collect()]
    assert abs(sum(labels) - 100.0) <= 0.05 * len(labels) + 1e-9


@pytest.mark.parametrize("data", DATA)
def test_investments_add_up_to_joined_price_total(spark, data):
    source = sf_dir(data)
    total = sum(r.investment or 0 for r in reports.investment_by_city(spark, source).collect())
    _, rows = duck_rows(source, "SELECT CAST(sum(l.price) AS BIGINT) FROM listings l JOIN localities c USING (locality_id)")
    assert total == rows[0][0]
    rollup = reports.investment_rollup(spark, source).collect()
    grand = [r.investment for r in rollup if r.level == "total"]
    cities = {r.city_name: r.investment for r in rollup if r.level == "city"}
    assert grand == [total]
    for city, amount in cities.items():
        parts = [r.investment for r in rollup if r.level == "city_year" and r.city_name == city]
        assert amount == sum(p for p in parts if p is not None)


@pytest.mark.parametrize("data", DATA)
def test_map_points_keep_every_listing(spark, data):
    t = SourceTables(spark, sf_dir(data))
    n = t.listings.count()
    assert reports.demand_bands(spark, sf_dir(data)).count() == n
    assert reports.demand_colors(spark, sf_dir(data)).where(F.col("color").isNull()).count() == 0


@pytest.mark.parametrize("data", DATA)
def test_bargain_limits_stay_within_their_range(spark, data):
    rows = reports.bargain_limits(spark, sf_dir(data)).where("price > 0").collect()
    assert rows
    assert all(r.maximum_bargain_limit is None or 0.0 <= r.maximum_bargain_limit <= 25.0 for r in rows)


@pytest.mark.parametrize("data", DATA)
def test_state_history_open_rows_equal_current_state(spark, data):
    source = sf_dir(data)
    history = reports.listing_state_history(spark, source)
    open_rows = history.where(F.col("valid_to").isNull() & ~F.col("is_deleted")).select(
        "property_id", "price", "price_per_unit_area", "property_status", "is_furnished",
        F.col("valid_from").alias("changed_at"), "change_id",
    )
    current = reports.merge_listing_changes(spark, source)
    assert open_rows.exceptAll(current).count() == 0 and current.exceptAll(open_rows).count() == 0


@pytest.mark.parametrize("data", DATA)
def test_city_summary_rows_add_up(spark, data):
    source = sf_dir(data)
    rows = reports.city_market_summary(spark, source).collect()
    _, joined = duck_rows(source, "SELECT count(*) FROM listings l JOIN localities c USING (locality_id)")
    assert sum(r.listing_rows for r in rows) == joined[0][0]
