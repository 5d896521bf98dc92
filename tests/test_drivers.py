"""Unit-price effects against a general least-squares solver, on small tables made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
from support import sf_dir
from test_hand_cases import listings_df, localities_df

from haveli.operators.drivers import ATTRIBUTES, DISTANCES, unit_price_drivers
from haveli.plans import reports

LISTED_AT = dt.datetime(2024, 3, 1)


def plain_effects(rows):
    """{(attribute, value): (rows, effect)} from dicts of attributes, distances and price, by a general solver."""
    terms, out = [], {}
    for a in ATTRIBUTES:
        counts = {}
        for r in rows:
            counts[r[a]] = counts.get(r[a], 0) + 1
        base = min(counts, key=lambda v: (-counts[v], v is not None, v or ""))
        out |= {(a, v): [n, 0.0] for v, n in counts.items()}
        terms += [(a, v) for v in counts if v != base]
    out |= {(d, None): [len(rows), None] for d in DISTANCES}
    matrix = np.array([[1.0] + [float(r[a] == v) for a, v in terms] + [r[d] for d in DISTANCES] for r in rows])
    right = np.log([r["price_per_unit_area"] for r in rows])
    found, _, rank, _ = np.linalg.lstsq(matrix, right, rcond=None)
    for i, key in enumerate([*terms, *[(d, None) for d in DISTANCES]], 1):
        without = np.linalg.matrix_rank(np.delete(matrix, i, axis=1))
        out[key][1] = math.expm1(found[i]) * 100 if without < rank else None
    return {k: tuple(v) for k, v in out.items()}


def _same(found, expected):
    found = {(r.attribute, r.value): (r.listing_rows, r.effect_pct) for r in found.collect()}
    assert found.keys() == expected.keys()
    for key, (count, effect) in expected.items():
        assert found[key][0] == count
        assert (found[key][1] is None) == (effect is None), key
        assert effect is None or math.isclose(found[key][1], effect, rel_tol=1e-6, abs_tol=1e-7), key


def _tables(spark, rng, places, factor=1):
    names = ["locality_id", "city_name", *DISTANCES]
    localities = [dict(zip(names, p), locality_name="x") for p in places]
    listings, plain = [], []
    for i in range(200):
        place = rng.choice(localities)
        own = {
            "property_type": rng.choice(["Villa", "villa ", "Apartment"]),
            "property_status": rng.choice(["Ready to move", None, " "]),
            "is_furnished": rng.choice(["Furnished", "Unfurnished"]),
            "number_of_bhk": rng.choice(["2 BHK", "3 BHK", ""]),
            "price_per_unit_area": rng.randrange(1000, 9000) * factor,
        }
        listings.append({"property_id": i, "locality_id": place["locality_id"], "listed_at": LISTED_AT, **own})
        tidy = {k: (v.strip().lower() or None) if isinstance(v, str) else v for k, v in {**place, **own}.items()}
        plain.append(tidy)
    return listings_df(spark, listings + listings[:9]), localities_df(spark, localities), plain


def test_effects_equal_a_general_solver(spark):
    rng = random.Random(4)
    places = [(i, rng.choice(["Ava", "ava", "Bor", "Cel"]), rng.uniform(1, 60), rng.uniform(1, 30)) for i in range(20)]
    listings, localities, plain = _tables(spark, random.Random(5), places)
    _same(unit_price_drivers(listings, localities), plain_effects(plain))
    scaled = _tables(spark, random.Random(5), places, factor=7)
    _same(unit_price_drivers(scaled[0], scaled[1]), plain_effects(plain))
    assert unit_price_drivers(listings.limit(0), localities).count() == 0


def test_undetermined_effects_are_null(spark):
    # One place in each city: distances can't be told from cities.
    listings, localities, plain = _tables(spark, random.Random(6), [(1, "Ava", 10.0, 3.0), (2, "Bor", 20.0, 9.0)])
    expected = plain_effects(plain)
    assert expected["distance_from_airport", None][1] is None
    _same(unit_price_drivers(listings, localities), expected)


def test_odd_rows(spark):
    found = reports.unit_price_drivers(spark, sf_dir("odd")).collect()
    assert {r.attribute for r in found} == {*ATTRIBUTES, *DISTANCES}
