"""Comparable properties, the repeat-listing index and exact means, on small tables made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
from support import sf_dir
from test_hand_cases import listings_df, localities_df, values

from haveli.functions import truncated_mean
from haveli.operators import comparables, movement
from haveli.plans import reports


def plain_index(rows: list[tuple]) -> dict:
    """{(city, month): (pairs, base month, index)} from (property, city, time, price) rows, by a general solver."""
    per_property, pairs = defaultdict(dict), defaultdict(list)
    for prop, city, at, price in rows:
        if price and price > 0:
            per_property[prop, city][at] = price
    for (_, city), own in per_property.items():
        times = sorted(own)
        for s, t in zip(times, times[1:]):
            a, b = s.date().replace(day=1), t.date().replace(day=1)
            if a != b:
                pairs[city].append((a, b, math.log(own[t] / own[s])))
    out = {}
    for city, own in pairs.items():
        months = sorted({m for a, b, _ in own for m in (a, b)})
        matrix = np.zeros((len(own), len(months)))
        for i, (a, b, _) in enumerate(own):
            matrix[i, months.index(a)], matrix[i, months.index(b)] = -1, 1
        level = np.linalg.lstsq(matrix, np.array([r for *_, r in own]), rcond=None)[0]
        base = {m: m for m in months}
        for _ in months:
            for a, b, _r in own:
                base[a] = base[b] = min(base[a], base[b])
        for m in months:
            index = 100 * math.exp(level[months.index(m)] - level[months.index(base[m])])
            out[city, m] = (sum(m in (a, b) for a, b, _ in own), base[m], index)
    return out


def assert_index(found, expected):
    found = {(r.city_name, r.month): (r.pair_count, r.base_month, r.price_index) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (pairs, base, index) in expected.items():
        assert found[key][:2] == (pairs, base) and math.isclose(found[key][2], index, rel_tol=1e-9)


def test_index_with_months_that_no_pair_links(spark):
    def day(month, d=5):
        return dt.datetime(2024, month, d)

    rows = [(1, 10, day(1), 100), (1, 10, day(3), 121), (2, 10, day(3), 50), (2, 10, day(4), 60), (3, 10, day(1), 80)]
    rows += [(3, 10, day(4), 100), (3, 10, day(4), 100), (4, 10, day(6), 10), (4, 10, day(6, 9), 12), (4, 10, day(8), 15)]
    rows += [(5, 10, day(1), 0), (5, 10, day(2), 9), (6, 11, day(1), 7), (6, 11, day(2), None), (6, 11, day(9), 14)]
    listings = listings_df(spark, [dict(property_id=p, locality_id=c, listed_at=t, price=v) for p, c, t, v in rows])
    localities = localities_df(spark, [(10, "a", "Aville", 1.0, 1.0), (11, "b", "Bville", 1.0, 1.0)])
    expected = plain_index([(p, {10: "Aville", 11: "Bville"}[c], t, v) for p, c, t, v in rows])
    assert len({base for _, base, _ in expected.values()}) == 2
    assert_index(movement.repeat_listing_price_index(listings, localities), expected)


def test_index_of_stored_tables(spark):
    source = sf_dir("odd")
    listings, localities = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("listings", "localities"))
    rows = listings.join(localities, "locality_id").select("property_id", "city_name", "listed_at", "price").collect()
    assert_index(reports.repeat_listing_price_index(spark, source), plain_index([tuple(r) for r in rows]))


def test_crowded_comparables_equal_all_pairs(spark):
    """Hundreds in one building, a dense block, and a few far out: every step of the search is needed."""
    chance = random.Random(3)
    spots = [(12.9, 77.6)] * 60 + [(12.9 + chance.gauss(0, 0.0004), 77.6 + chance.gauss(0, 0.0004)) for _ in range(150)]
    spots += [(12.9 + chance.gauss(0, 0.02), 77.6 + chance.gauss(0, 0.02)) for _ in range(80)]
    spots += [(0.0, 0.0), (None, 77.6), (95.0, 1.0), (-12.0, 179.999), (-12.0, -179.999)]
    rows = [
        dict(property_id=i, latitude=a, longitude=b, price_per_unit_area=chance.randint(1, 99), number_of_bhk=chance.choice(["2 BHK", None]))
        for i, (a, b) in enumerate(spots)
    ]

    def metres(p, q):
        a, b, c, d = map(math.radians, (p["latitude"], p["longitude"], q["latitude"], q["longitude"]))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return math.floor(2 * 6371000 * math.asin(math.sqrt(h)) + 0.5)

    usable = [r for r in rows if r["latitude"] not in (None, 0.0, 95.0)]
    expected = []
    for p in usable:
        others = [q for q in usable if q is not p and q["number_of_bhk"] == p["number_of_bhk"] and metres(p, q) <= 5000]
        near = sorted((metres(p, q), q["property_id"], q["price_per_unit_area"]) for q in others)[:10]
        median = float(np.median([n[2] for n in near])) if near else None
        expected.append((p["property_id"], len(near), median))
    found = comparables.comparable_valuation(listings_df(spark, rows))
    assert values(found, "property_id", "comparable_count", "comparable_unit_price") == expected


def test_comparables_are_ranked_where_they_meet(spark, monkeypatch):
    """What is kept on the way is about a row for each property, not one for each of its comparables."""
    chance, written = random.Random(4), []
    rows = [
        dict(property_id=i, latitude=12.9 + chance.uniform(0, 0.004), longitude=77.6 + chance.uniform(0, 0.004), price_per_unit_area=7)
        for i in range(400)
    ]
    write = comparables.Scratch.write

    def counted(self, name, df):
        written.append((stored := write(self, name, df)).count())
        return stored

    monkeypatch.setattr(comparables.Scratch, "write", counted)
    found = comparables.comparable_valuation(listings_df(spark, rows))
    assert values(found, "comparable_count", "comparable_unit_price", "gap_pct") == [(10, 7.0, 0.0)] * 400
    assert sum(written) < 6 * 400


def test_mean_of_large_whole_numbers_is_exact(spark):
    rows = spark.createDataFrame([(1, 9007199254740993), (2, None), (3, 2**62), (3, 2**62 + 3), (4, -7), (4, -8)], "k int, v long")
    found = rows.groupBy("k").agg(truncated_mean("v").alias("m"))
    assert values(found, "k", "m") == [(1, 9007199254740993), (2, None), (3, 2**62 + 1), (4, -7)]
