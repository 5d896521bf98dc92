"""Estimating, sampling, duplicate-finding and prediction queries against brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from support import duck_rows, sf_dir

from haveli.plans import reports


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data):
    source = sf_dir(data)
    got = {r["city_name"]: r["distinct_properties_estimate"] for r in _rows(reports.approx_distinct_properties_by_city(spark, source))}
    _, exact = duck_rows(
        source,
        "SELECT c.city_name, count(DISTINCT l.property_id) FROM listings l JOIN localities c USING (locality_id) GROUP BY 1",
    )
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        assert abs(got[city] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_are_near_the_exact_rank(spark, data):
    source = sf_dir(data)
    got = _rows(reports.approx_unit_price_quantiles(spark, source))
    _, rows = duck_rows(
        source,
        "SELECT c.city_name, l.property_type, l.price_per_unit_area FROM listings l JOIN localities c USING (locality_id)",
    )
    groups = {}
    for city, kind, p in rows:
        values = groups.setdefault((city, kind), [])
        if p is not None:
            values.append(p)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["city_name"], r["property_type"])])
        n = len(values)
        for q, col in [(0.5, "p50_unit_price"), (0.9, "p90_unit_price")]:
            if n == 0:
                assert r[col] is None
                continue
            target = math.ceil(q * n)
            allowed = {values[k - 1] for k in range(1, n + 1) if abs(k - target) <= 0.01 * n}
            assert r[col] in allowed, (r, q)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data):
    source = sf_dir(data)
    got = {r["locality_id"]: r["row_count_estimate"] for r in _rows(reports.approx_top_localities(spark, source))}
    _, rows = duck_rows(source, "SELECT locality_id, count(*) FROM listings WHERE locality_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in rows)
    counts = dict(rows)
    for loc, c in counts.items():
        if c >= 0.02 * n:
            assert loc in got
    for loc, est in got.items():
        assert counts[loc] >= 0.01 * n
        assert abs(est - counts[loc]) <= 0.005 * n


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_stratified_sample_sizes_and_reproducibility(spark, data):
    source = sf_dir(data)
    sample = reports.stratified_listing_sample(spark, source, seed=7)
    first = sorted(tuple(r) for r in sample.collect())
    again = sorted(tuple(r) for r in reports.stratified_listing_sample(spark, source, seed=7).collect())
    assert first == again
    _, sizes = duck_rows(source, "SELECT c.city_name, count(*) FROM listings l JOIN localities c USING (locality_id) GROUP BY 1")
    per_city = {}
    for r in first:
        per_city[r[2]] = per_city.get(r[2], 0) + 1
    for city, n in sizes:
        t = max(0.01 * n, min(5, n))
        k = per_city.get(city, 0)
        assert k >= 1
        assert abs(k - t) <= 3 * math.sqrt(0.01 * n) + 1, (city, n, k, t)


def _components_brute_force(source):
    _, rows = duck_rows(source, "SELECT property_id, locality_id, property_name, project_url FROM listings")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for pid, loc, name, url in rows:
        parent.setdefault(pid, pid)
        keys = []
        if loc is not None and name is not None and name.strip(" ").lower() != "":
            keys.append(("n", loc, name.strip(" ").lower()))
        if url is not None:
            keys.append(("u", url))
        for k in keys:
            if k in owner:
                union(pid, owner[k])
            else:
                owner[k] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_duplicate_groups_equal_union_find(spark, data):
    source = sf_dir(data)
    got = {r["property_id"]: (r["component_id"], r["component_size"]) for r in _rows(reports.duplicate_property_groups(spark, source))}
    assert got == _components_brute_force(source)


def test_near_duplicates_precision_and_recall(spark):
    from haveli.operators.duplicates import NEAR_DUPLICATE_LISTINGS_SQL

    source = sf_dir("sf0.01")
    got = {(r["property_id_a"], r["property_id_b"]): r["jaccard"] for r in _rows(reports.near_duplicate_listings(spark, source))}
    _, exact_rows = duck_rows(source, NEAR_DUPLICATE_LISTINGS_SQL)
    exact = {(a, b): j for a, b, j in exact_rows}
    assert exact, "the test data should hold near copies"
    for pair, j in got.items():
        assert pair in exact
        assert math.isclose(j, exact[pair], rel_tol=1e-12)
    assert len(set(got) & set(exact)) >= 0.95 * len(exact)


def test_unlike_texts_are_dismissed_before_their_words_are_compared(spark, monkeypatch):
    """Texts of one locality made of the same few words often share a band by chance."""
    from test_hand_cases import listings_df

    from haveli.operators import duplicates

    chance, written = random.Random(9), {}
    texts = [chance.sample([f"word{w}" for w in range(40)], 12) for _ in range(1200)]
    texts += [[*t[:11], "other"] if i % 2 else [*t, "more"] for i, t in enumerate(texts[:60])]
    expected = {
        (i, j): both / (len(a) + len(b) - both)
        for (i, a), (j, b) in itertools.combinations(enumerate(map(set, texts)), 2)
        if (both := len(a & b)) >= 0.8 * (len(a) + len(b) - both)
    }
    write = duplicates.Scratch.write
    monkeypatch.setattr(duplicates.Scratch, "write", lambda self, name, df: written.setdefault(name, write(self, name, df)))
    rows = [dict(property_id=i, locality_id=1, description=" ".join(t)) for i, t in enumerate(texts)]
    found = {(r[0], r[1]): r[2] for r in duplicates.near_duplicate_listings(listings_df(spark, rows)).collect()}
    assert len(found) >= 0.95 * len(expected) and found.items() <= expected.items()
    assert written["candidates"].count() <= 2 * len(expected)


def test_regression_beats_city_median(spark):
    source = sf_dir("sf0.01")
    out = reports.unit_price_regression(spark, source).toPandas()
    _, rows = duck_rows(
        source,
        """WITH j AS (SELECT DISTINCT ON (property_id, listed_at) l.*, c.city_name FROM listings l JOIN localities c USING (locality_id)),
        m AS (SELECT city_name, median(price_per_unit_area) AS m FROM j WHERE property_id % 5 <> 0 AND price_per_unit_area IS NOT NULL GROUP BY 1)
        SELECT median(abs(m.m - j.price_per_unit_area) / j.price_per_unit_area), count(*)
        FROM j JOIN m USING (city_name) WHERE j.property_id % 5 = 0 AND j.price_per_unit_area IS NOT NULL""",
    )
    baseline, n = rows[0]
    assert len(out) == n
    assert (out["predicted_unit_price"] > 0).all()
    err = ((out["predicted_unit_price"] - out["actual_unit_price"]).abs() / out["actual_unit_price"]).median()
    assert err <= 0.9 * baseline


def test_regression_accepts_zero_prices_and_repeats_itself(spark):
    from haveli.operators.modeling import fit_predict_unit_price, prediction_rows
    from haveli.sources import SourceTables

    t = SourceTables(spark, sf_dir("sf0.001"))
    rows = prediction_rows(t.listings, t.localities).where("price_per_unit_area IS NOT NULL")
    rows = rows.withColumn("price_per_unit_area", F.when(F.col("property_id") % 7 == 1, 0).otherwise(F.col("price_per_unit_area")))
    train, test = rows.where("property_id % 5 <> 0"), rows.where("property_id % 5 = 0")
    first, again = (
        {(r.property_id, r.listed_at): r.predicted_unit_price for r in fit_predict_unit_price(train, test, max_iter=3).collect()}
        for _ in range(2)
    )
    assert first == again and len(first) == test.count() and min(first.values()) > 0


def test_map_zones_cover_every_usable_point(spark):
    source = sf_dir("sf0.01")
    zones = _rows(reports.map_point_clusters(spark, source, k=8))
    _, rows = duck_rows(
        source,
        "SELECT count(*) FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)",
    )
    assert 1 <= len(zones) <= 8
    assert sum(z["point_count"] for z in zones) == rows[0][0]
    again = sorted((z["zone_id"], z["point_count"]) for z in _rows(reports.map_point_clusters(spark, source, k=8)))
    assert again == sorted((z["zone_id"], z["point_count"]) for z in zones)
