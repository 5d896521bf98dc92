"""Small hand-built inputs with worked-out answers, including NULLs, blanks, ties and zero divisors.

All rows are invented for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haveli.operators import analyses, changes, feeds, market
from haveli.schemas import BUILDERS, LISTING_CHANGES, LISTINGS, LOCALITIES, SUBURBS

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def listings_df(spark, rows):
    """Listing rows from dicts; unspecified columns get plain non-blank values."""
    base = {
        "property_id": 1, "property_name": "Asha Greens", "property_type": "Apartment",
        "property_status": "Ready to move", "project_url": "https://example.test/p/1", "price": 100,
        "price_per_unit_area": 5000, "size": "1,000 sq ft", "number_of_bhk": "2 BHK",
        "is_furnished": "Furnished", "posted_on": "3 days ago", "latitude": 12.9, "longitude": 77.6,
        "locality_id": 10, "suburban_id": 20, "builder_id": 30, "description": "a b c d e",
        "listed_at": T0,
    }
    out = []
    for i, r in enumerate(rows):
        row = dict(base, listed_at=T0 + dt.timedelta(minutes=i))
        row.update(r)
        out.append(tuple(row[f.name] for f in LISTINGS.fields))
    return spark.createDataFrame(out, LISTINGS)


def localities_df(spark, rows):
    return spark.createDataFrame(rows, LOCALITIES)


def values(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_population_share(spark):
    loc = localities_df(spark, [(1, "L1", "X", 1.0, 1.0), (2, "L2", "Y", 1.0, 1.0), (3, "L3", "Z", 1.0, 1.0)])
    df = listings_df(spark, [
        {"locality_id": 1, "number_of_bhk": "2 BHK"},
        {"locality_id": 1, "number_of_bhk": "1 RK"},
        {"locality_id": 2, "number_of_bhk": "1 BHK"},
        {"locality_id": 3, "number_of_bhk": "Studio"},
        {"locality_id": 99, "number_of_bhk": "9 BHK"},
    ])
    out = analyses.population_share_by_city(df, loc).collect()
    assert [(r.city_name, r.population_percentage) for r in out] == [("X", 75.0), ("Y", 25.0), ("Z", None)]
    labels = dict(values(feeds.population_share_labels(analyses.population_share_by_city(df, loc)), "city_name", "share_pct"))
    assert labels == {"X": 75.0, "Y": 25.0}


def test_price_trend_uses_next_larger_step_and_null_on_zero(spark):
    df = listings_df(spark, [
        {"number_of_bhk": "1 BHK", "posted_on": "9 days ago", "price_per_unit_area": 110},
        {"number_of_bhk": "2 BHK", "posted_on": "3 days ago", "price_per_unit_area": 100},
        {"number_of_bhk": "3 BHK", "posted_on": "a month ago", "price_per_unit_area": 50},
        {"number_of_bhk": "4 BHK", "posted_on": "a day ago", "price_per_unit_area": 7},
        {"number_of_bhk": "5 BHK", "posted_on": "2 days ago", "price_per_unit_area": 0},
    ])
    rows = [tuple(r) for r in analyses.price_trend(df).collect()]
    assert rows[0][:4] == ("Apartment", 1, 110.0, 100.0) and float(rows[0][4]) == 10.0
    assert rows[1][:4] == ("Apartment", 2, 100.0, 7.0)
    assert rows[2][:4] == ("Apartment", 4, 7.0, 0.0) and rows[2][4] is None
    assert rows[3][:5] == ("Apartment", 5, 0.0, None, None)


def test_locality_classes_and_lowest_price_tie_break(spark):
    loc = localities_df(spark, [
        (1, "A", "C", 49.0, 19.0), (2, "B", "C", 49.0, 19.0), (3, "D", "C", 50.0, 19.0),
        (4, "E", "C", None, 10.0), (5, "F", "C", 1.0, 35.0), (6, "G", "C", 1.0, None),
        (7, "Same", "C", 5.0, 5.0), (8, "Same", "C", 60.0, 40.0),
    ])
    df = listings_df(spark, [
        {"locality_id": 1, "price_per_unit_area": 15001}, {"locality_id": 2, "price_per_unit_area": 15000},
        {"locality_id": 3, "price_per_unit_area": 20000}, {"locality_id": 4, "price_per_unit_area": 1},
        {"locality_id": 5, "price_per_unit_area": 1}, {"locality_id": 6, "price_per_unit_area": 1},
        {"locality_id": 7, "price": 10}, {"locality_id": 8, "price": None},
    ])
    out = {r.locality_name: r for r in analyses.classify_localities(df, loc).collect()}
    assert [out[n].locality_type[0] for n in "ABDEFG"] == ["1", "2", "3", "3", "4", "4"]
    assert (out["Same"].distance_from_airport, out["Same"].distance_from_railway) == (60.0, 40.0)


def test_area_by_suburb_parses_and_counts(spark):
    sub = spark.createDataFrame([(20, "North\r")], SUBURBS)
    df = listings_df(spark, [{"size": "1,200 sq ft"}, {"size": "800.9 sq ft"}, {"size": "on request"}, {"size": None}])
    (row,) = analyses.area_by_suburb(df, sub).collect()
    assert (row.suburban_name, row.area_span_in_sqft, row.no_of_properties) == ("North", 2000, 3)


def test_builder_tiers(spark):
    cases = [(51, 3.5), (50, 5.0), (51, 3.0), (6, 2.5), (5, 5.0), (99, 2.0), (99, None)]
    builders = spark.createDataFrame([(i, f"B{i}", r) for i, (_, r) in enumerate(cases)], BUILDERS)
    rows = []
    for i, (n, _) in enumerate(cases):
        rows += [{"builder_id": i, "property_id": 1000 * i + k} for k in range(n)]
    out = {r.builder_name: r.builder_status for r in analyses.builder_profiles(listings_df(spark, rows), builders).collect()}
    assert [out[f"B{i}"] for i in range(len(cases))] == [
        "experienced_builder", "upcoming_builder", "upcoming_builder", "upcoming_builder",
        "rookie_builder", "rookie_builder", "rookie_builder",
    ]


def test_average_price_by_locality_drops_incomplete_rows(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    df = listings_df(spark, [{"price": 100}, {"price": 101}, {"price": 900, "project_url": "  "}])
    (row,) = analyses.average_price_by_locality(df, loc).collect()
    assert row.average_price == 100


def test_bargain_limits(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    builders = spark.createDataFrame([(1, "r5", 5.0), (2, "r1", 1.0), (3, "r6", 6.0)], BUILDERS)
    df = listings_df(spark, [
        {"property_id": 1, "price": 100, "builder_id": 1}, {"property_id": 2, "price": 200, "builder_id": 1},
        {"property_id": 3, "price": 200, "builder_id": 2}, {"property_id": 4, "price": 200, "builder_id": 3},
        {"property_id": 5, "price": 10, "builder_id": None},
    ])
    out = dict(values(analyses.bargain_limits(df, loc, builders), "property_id", "maximum_bargain_limit"))
    assert out == {1: 0.0, 2: 12.5, 3: 2.5, 4: None}
    zero = listings_df(spark, [{"property_id": 1, "price": 0, "builder_id": 1}, {"property_id": 2, "price": 100, "builder_id": 1}])
    assert dict(values(analyses.bargain_limits(zero, loc, builders), "property_id", "maximum_bargain_limit")) == {1: None, 2: 25.0}


def test_age_buckets_follow_substring_rules(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    texts = ["3 days ago", "14 months ago", "a year ago", "7 years ago", "5 hours ago", None]
    df = listings_df(spark, [{"posted_on": t, "price": 1} for t in texts])
    out = dict(values(analyses.investment_by_city(df, loc), "year", "investment"))
    assert out == {"This_year": 2, "Last_year": 2, "Before_last_year": 2}


def test_average_price_by_bhk_merges_same_named_suburbs(spark):
    sub = spark.createDataFrame([(1, "Other\r"), (2, "Other\r")], SUBURBS)
    df = listings_df(spark, [{"suburban_id": 1, "price": 100}, {"suburban_id": 2, "price": 201}])
    (row,) = analyses.average_price_by_bhk(df, sub).collect()
    assert (row.suburban_name, row.average_price) == ("Other", 150)


def test_completion_hikes_pair_every_after_row(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    df = listings_df(spark, [
        {"property_status": "Under Construction", "price": 100, "is_furnished": "Unfurnished", "listed_at": T0},
        {"property_status": "Under Construction", "price": 100, "is_furnished": "Unfurnished", "listed_at": T0},
        {"property_status": "Ready to move", "price": 130, "is_furnished": "Furnished"},
        {"property_status": "Ready to move", "price": 90, "is_furnished": None},
    ])
    out = values(analyses.completion_price_hikes(df, loc), "hike_in_price", "change_in_furniture")
    assert out == [(-10, "No"), (30, "Yes")]
    twice = listings_df(spark, [
        {"property_status": "Under Construction", "posted_on": "1 day ago"},
        {"property_status": "Under Construction", "posted_on": "2 days ago"},
        {"property_status": "Ready to move", "price": 120},
    ])
    assert len(analyses.completion_price_hikes(twice, loc).collect()) == 2


def test_demand_bands_and_colors(spark):
    prices = [15001, 15000, 10000, 8000, 6000, 4000, 2000, None]
    df = listings_df(spark, [{"price_per_unit_area": p, "latitude": float(i)} for i, p in enumerate(prices)])
    bands = feeds.demand_colors(analyses.demand_bands(df))
    got = [(r.demand, r.color) for r in bands.orderBy("latitude").collect()]
    assert [g[0] for g in got] == list("vibgyorr")
    assert got[0][1] == "violet" and got[-1][1] == "red"


def test_feeds(spark):
    d1 = spark.createDataFrame([("b",), ("a",), ("b",)], "locality_name string")
    assert [r[0] for r in feeds.selector_options(d1).collect()] == ["a", "b"]
    d3 = spark.createDataFrame(
        [("S\\r", "2 BHK", "Furnished", 1), ("S", "1 RK", "Unfurnished", 2), ("S", "Studio", "Furnished", 3),
         ("S", "3 BHK", None, 4)],
        "suburban_name string, number_of_bhk string, is_furnished string, average_price bigint",
    )
    out = values(feeds.bhk_price_by_furnishing(d3), "suburban_name", "number_of_bhk", "numeric_bhk")
    assert out == [("S", "1 RK", 1.0), ("S", "2 BHK", 2.0), ("S", "Studio", None)]
    d4 = spark.createDataFrame(
        [("P", t, 1.0, None, None) for t in (1, 10, 11, 40)] + [("R", 5, 1.0, None, None)],
        "property_type string, time_column int, avg_price double, prev_avg_price double, price_change decimal(10,2)",
    )
    assert values(feeds.recent_price_trend(d4), "property_type", "time_column") == [("P", 11), ("P", 40), ("R", 5)]
    d5 = spark.createDataFrame([("rookie_builder",)] * 3 + [("upcoming_builder",)], "builder_status string")
    assert [tuple(r) for r in feeds.builder_status_distribution(d5).collect()] == [
        ("rookie_builder", 3, 75.0), ("upcoming_builder", 1, 25.0)
    ]
    d7 = spark.createDataFrame([("This_year", "C", 1), ("Before_last_year", "C", 2)], "year string, city_name string, investment bigint")
    assert [r.year for r in feeds.investment_series(d7, "C").collect()] == ["Before_last_year", "This_year"]


def test_change_merge_ignores_late_and_redelivered_changes(spark):
    rows = [
        (1, 7, "upsert", 100, 10, "Ready to move", "Furnished", T0, T0),
        (2, 7, "delete", None, None, None, None, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=3)),
        (3, 7, "upsert", 90, 9, None, None, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(days=5)),
        (4, 8, "upsert", 50, 5, "Under Construction", None, T0, T0),
        (4, 8, "upsert", 50, 5, "Under Construction", None, T0, T0),
        (5, 8, "upsert", None, None, None, None, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2)),
    ]
    feed = spark.createDataFrame(rows, LISTING_CHANGES)
    out = [tuple(r) for r in changes.merge_listing_changes(feed).collect()]
    assert out == [(8, None, None, None, None, T0 + dt.timedelta(hours=2), 5)]
    first, second = feed.where("change_id IN (1, 3, 4)"), feed.where("change_id NOT IN (1, 3, 4)")
    state = changes.merge_into_state(changes.merge_into_state(None, second), first)
    assert [tuple(r) for r in changes.current_listings(state).collect()] == out
    history = changes.listing_price_history(feed)
    pcts = dict(values(history, "change_id", "pct_change"))
    assert pcts[1] is None and pcts[3] == pytest.approx(-10.0)


def test_percent_rank_with_ties(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    df = listings_df(spark, [{"property_id": i, "price_per_unit_area": p} for i, p in enumerate([5, 5, 7, 9, None])])
    out = dict(values(market.unit_price_percentile_in_city(df, loc), "property_id", "pct_rank"))
    assert out == {0: 0.0, 1: 0.0, 2: 2 / 3, 3: 1.0, 4: None}
    single = listings_df(spark, [{"property_id": 1, "price_per_unit_area": 3}])
    assert values(market.unit_price_percentile_in_city(single, loc), "pct_rank") == [(0.0,)]


def test_same_results_with_ansi_on_and_off_and_after_repartitioning(spark):
    from support import sf_dir

    from haveli.plans import reports

    source = sf_dir("odd")
    names = ["price_trend", "bargain_limits", "area_by_suburb", "population_share_by_city", "unparsable_size_values"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for ansi in ["true", "false"]:
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            for name in names:
                df = getattr(reports, name)(spark, source)
                results[(ansi, name)] = sorted(map(str, df.collect()))
                assert sorted(map(str, df.repartition(5).collect())) == results[(ansi, name)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for name in names:
        assert results[("true", name)] == results[("false", name)]


def test_stored_tables_round_trip(spark, scratch_dir):
    from haveli.sources.results import ParquetResultStore

    store = ParquetResultStore(spark, scratch_dir)
    first = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, v string")
    store.write("t", first)
    store.write("t", first.where(F.col("id") < 3))
    assert values(store.read("t"), "id", "v") == [(1, "a"), (2, None)]


def test_bucketed_neighbours_equal_a_plain_window(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(5)
    rows = []
    for cid in range(1, 400):
        pid = 1 if cid % 4 else 2
        at = T0 + dt.timedelta(minutes=rng.choice([0, 0, 5, 61, 62, 200, 1000, 3000]) + rng.randint(0, 30))
        rows.append((cid, pid, "upsert", rng.randint(1, 9), None, None, None, at, at))
    feed = spark.createDataFrame(rows, LISTING_CHANGES)
    order = Window.partitionBy("property_id").orderBy("changed_at", "change_id")
    expected = feed.select(
        "change_id", F.lag("price").over(order).alias("prev"), F.lead("changed_at").over(order).alias("next")
    )
    back = changes.with_neighbour(feed, "price", "prev", forward=False, bucket_micros=3_600_000_000)
    fwd = changes.with_neighbour(feed, "changed_at", "next", forward=True, bucket_micros=3_600_000_000)
    got = back.select("change_id", "prev").join(fwd.select("change_id", "next"), "change_id")
    assert values(got, "change_id", "prev", "next") == values(expected, "change_id", "prev", "next")


def test_top_localities_rank_nulls_last_then_id(spark):
    loc = localities_df(spark, [(i, f"L{i}", "C", 1.0, 1.0) for i in range(1, 8)])
    df = listings_df(spark, [
        {"locality_id": 1, "price": 5}, {"locality_id": 2, "price": 9}, {"locality_id": 3, "price": 9},
        {"locality_id": 4, "price": None}, {"locality_id": 5, "price": 1}, {"locality_id": 6, "price": 2},
        {"locality_id": 7, "price": 3},
    ])
    out = [(r.rank, r.locality_id) for r in market.top_localities_by_investment(df, loc).orderBy("rank").collect()]
    assert out == [(1, 2), (2, 3), (3, 1), (4, 7), (5, 6)]


def test_sample_keeps_every_row_of_a_tiny_city(spark):
    from haveli.operators import approx

    loc = localities_df(spark, [(1, "L", "Tiny", 1.0, 1.0), (2, "M", "Big", 1.0, 1.0)])
    rows = [{"locality_id": 1, "property_id": i} for i in range(3)]
    rows += [{"locality_id": 2, "property_id": 100 + i} for i in range(40)]
    out = approx.stratified_listing_sample(listings_df(spark, rows), loc).collect()
    per_city = {}
    for r in out:
        per_city[r.city_name] = per_city.get(r.city_name, 0) + 1
    assert per_city == {"Tiny": 3, "Big": 5}


def test_pivot_counts_only_exact_furnishing_values(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    df = listings_df(spark, [
        {"is_furnished": "Furnished", "price": 10}, {"is_furnished": "furnished", "price": 1000},
        {"is_furnished": None, "price": 1000}, {"is_furnished": "Unfurnished", "price": None},
    ])
    (row,) = market.furnishing_price_pivot(df, loc).collect()
    assert (row.furnished_avg_price, row.semi_furnished_avg_price, row.unfurnished_avg_price) == (10.0, None, None)


def test_rolling_weeks_skip_gaps_and_weigh_rows(spark):
    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    monday = dt.datetime(2024, 1, 1, 9)
    df = listings_df(spark, [
        {"listed_at": monday, "price_per_unit_area": 10},
        {"listed_at": monday + dt.timedelta(days=1), "price_per_unit_area": 20},
        {"listed_at": monday + dt.timedelta(weeks=2), "price_per_unit_area": 60},
        {"listed_at": monday + dt.timedelta(weeks=5), "price_per_unit_area": 100},
    ])
    out = {r.week_start: (r.weekly_rows, r.avg_unit_price, r.rolling_avg_unit_price)
           for r in market.weekly_rolling_price_index(df, loc).collect()}
    assert out == {
        dt.date(2024, 1, 1): (2, 15.0, 15.0),
        dt.date(2024, 1, 15): (1, 60.0, 30.0),
        dt.date(2024, 2, 5): (1, 100.0, 80.0),
    }


def test_text_number_rules(spark):
    from haveli.functions import area_from_size, first_digits, first_token_number

    sizes = ["1,250 sq ft", "+12.7 sq yd", "-5 sq ft", "12. sq ft", ".5 sq ft", "1e3 sq ft", " 850 sq ft", "850", None]
    df = spark.createDataFrame([(s,) for s in sizes], "size string")
    got = [r[0] for r in df.select(area_from_size("size")).collect()]
    assert got == [1250, 12, -5, None, None, None, None, 850, None]
    labels = ["2 BHK", "1 RK", "Studio", "", None, "BHK 3", "99999999999 BHK", "  4 BHK"]
    lf = spark.createDataFrame([(s,) for s in labels], "b string")
    assert [r[0] for r in lf.select(first_digits("b")).collect()] == [2, 1, None, None, None, 3, None, 4]
    assert [r[0] for r in lf.select(first_token_number("b")).collect()] == [2.0, 1.0, None, None, None, None, 99999999999.0, 4.0]


def test_orphan_keys_tell_null_from_missing(spark):
    from haveli.operators import quality

    loc = localities_df(spark, [(10, "P", "C", 1.0, 1.0)])
    sub = spark.createDataFrame([(20, "S\r")], SUBURBS)
    bld = spark.createDataFrame([(30, "B", 4.0)], BUILDERS)
    df = listings_df(spark, [
        {"property_id": 1},
        {"property_id": 2, "locality_id": None},
        {"property_id": 3, "suburban_id": 99},
        {"property_id": 4, "builder_id": None, "locality_id": 77},
    ])
    out = {r.property_id: (r.locality_issue, r.suburb_issue, r.builder_issue)
           for r in quality.orphan_listing_keys(df, loc, sub, bld).collect()}
    assert out == {2: ("null", None, None), 3: (None, "missing", None), 4: ("missing", None, "null")}


def test_column_profile_counts_blanks_only_in_text(spark):
    from haveli.operators import quality

    df = listings_df(spark, [
        {"property_name": "  ", "price": None},
        {"property_name": "", "price": 5},
        {"property_name": "A", "price": 5},
        {"property_name": None, "price": 7},
    ])
    out = {r.column_name: (r.null_count, r.blank_count, r.distinct_count)
           for r in quality.column_quality_profile(df).collect()}
    assert len(out) == 18
    assert out["property_name"] == (1, 2, 3)
    assert out["price"] == (1, 0, 2)
    assert out["listed_at"] == (0, 0, 4)


def test_name_collisions_compare_text_exactly(spark):
    from haveli.operators import quality

    loc = localities_df(spark, [
        (1, "Sector 12", "A", 1.0, 1.0), (2, "Sector 12", "B", 1.0, 1.0), (3, "Sector 12", "B", 1.0, 1.0),
        (4, "sector 12", "A", 1.0, 1.0), (5, "Sector 12 ", "A", 1.0, 1.0), (6, "Sector  12", "A", 1.0, 1.0),
    ])
    out = [(r.locality_name, r.id_count, r.city_count, r.locality_ids) for r in quality.locality_name_collisions(loc).collect()]
    assert out == [("Sector 12", 3, 2, [1, 2, 3])]
    sub = spark.createDataFrame([(9, "Other\r"), (3, "Other\r"), (4, "Other "), (5, "Gate")], SUBURBS)
    subs = [(r.suburban_name, r.id_count, r.suburban_ids) for r in quality.suburb_name_collisions(sub).collect()]
    assert subs == [("Other", 2, [3, 9])]


def test_rollup_levels_and_all_null_prices(spark):
    loc = localities_df(spark, [(1, "L1", "X", 1.0, 1.0), (2, "L2", "Y", 1.0, 1.0)])
    df = listings_df(spark, [
        {"locality_id": 1, "price": 3, "posted_on": "3 days ago"},
        {"locality_id": 1, "price": 4, "posted_on": "a year ago"},
        {"locality_id": 2, "price": None, "posted_on": "3 days ago"},
    ])
    out = {(r.level, r.year, r.city_name): r.investment for r in market.investment_rollup(df, loc).collect()}
    assert out == {
        ("city_year", "This_year", "X"): 3, ("city_year", "Last_year", "X"): 4,
        ("city_year", "This_year", "Y"): None, ("city", None, "X"): 7, ("city", None, "Y"): None,
        ("total", None, None): 7,
    }
