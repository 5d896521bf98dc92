"""Locality names, description search and price-cut alerts; all names and texts are made up for the tests."""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from support import sf_dir
from test_hand_cases import listings_df, localities_df, values

from haveli.operators import names, search
from haveli.plans import reports
from haveli.schemas import LISTING_CHANGES
from haveli.sources import ParquetResultStore
from haveli.streaming import jobs


def one_edit(a: str, b: str) -> bool:
    letters = set(b)
    places = range(len(a) + 1)
    edits = {a[:i] + a[i + 1 :] for i in places if i < len(a)} | {a[:i] + c + a[i:] for i in places for c in letters}
    edits |= {a[:i] + c + a[i + 1 :] for i in places if i < len(a) for c in letters}
    edits |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in places if i + 1 < len(a)}
    return a != b and b in edits


def plain_names(localities: list[tuple], weight_of: Counter) -> list[tuple]:
    plain = lambda text: " ".join(text.lower().split())
    groups, weight = defaultdict(list), Counter()
    for i, name, city, *_ in sorted(localities):
        groups[plain(city), plain(name)].append((i, " ".join(name.split())))
        weight[plain(city), plain(name)] += weight_of[i]
    better = {}
    for city, name in groups:
        for other_city, other in groups:
            w = weight[city, other]
            if other_city == city and w and w >= 10 * weight[city, name] and re.sub(r"\D", "", name) == re.sub(r"\D", "", other):
                if one_edit(name, other):
                    better[city, name] = min(better.get((city, name), (1, "")), (-w, other))
    out = []
    for i, name, city, *_ in localities:
        key = first = plain(city), plain(name)
        while key in better:
            key = key[0], better[key][1]
        out.append((i, name, groups[key][0][1], key != first))
    return sorted(out)


def test_misspelt_names_follow_the_heaviest(spark):
    chance = random.Random(1)
    localities = [(1, "Green  Park ", "Ayra"), (2, "Green Prak", "ayra"), (3, "Gren Prak", "Ayra"), (4, "Sector 12", "Ayra")]
    localities += [(5, "Sector 13", "Ayra"), (6, "GREEN PARK", "Other"), (7, "Green Par", "Other"), (8, "A", "Ayra"), (9, "", "Ayra")]
    localities += [(100 + i, "".join(chance.choice("ab1 ") for _ in range(chance.randint(1, 5))), "Mix") for i in range(120)]
    weights = Counter({1: 300, 2: 20, 3: 2, 4: 100, 7: 40, 6: 1} | {100 + i: chance.choice([0, 1, 10, 100]) for i in range(120)})
    rows = [dict(property_id=n, locality_id=i) for i, w in weights.items() for n in range(w)]
    listings = listings_df(spark, rows + [dict(property_id=1, locality_id=None)])
    found = names.resolve_locality_names(localities_df(spark, [(*r, 1.0, 1.0) for r in localities]), listings.unionByName(listings))
    found = values(found, "locality_id", "locality_name", "agreed_name", "corrected")
    assert found == plain_names(localities, weights)
    assert found[:3] == [(1, "Green  Park ", "Green Park", False), (2, "Green Prak", "Green Park", True), (3, "Gren Prak", "Green Park", True)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_names_of_stored_tables(spark, data):
    listings = {(r.property_id, r.listed_at): r.locality_id for r in spark.read.parquet(f"{sf_dir(data)}/listings.parquet").collect()}
    localities = [tuple(r) for r in spark.read.parquet(f"{sf_dir(data)}/localities.parquet").collect()]
    found = values(reports.resolve_locality_names(spark, sf_dir(data)), "locality_id", "locality_name", "agreed_name", "corrected")
    assert found == plain_names(localities, Counter(listings.values()))


def test_searches_from_the_stored_index(spark, scratch_dir):
    store = ParquetResultStore(spark, scratch_dir)
    texts = ["Lake view, LAKE side", "garden flat", None, "...", "ÉTÉ garden in 2024", "old text"]
    rows = [dict(property_id=i, description=t) for i, t in enumerate(texts)] + [dict(property_id=5, description="new lake")]
    search.write_search_index(listings_df(spark, rows), store)
    found = lambda *asked: values(search.search_listings(spark, list(asked), store), "search", "rank", "property_id")
    assert found("lake", "lake") == [("lake", 1, 0), ("lake", 2, 5)]
    assert found("été Garden", "text", "!") == [("été Garden", 1, 4), ("été Garden", 2, 1)]
    one, two = (search.search_listings(spark, [s], store).drop("search").collect() for s in ("GARDEN lake view", "view garden lake lake"))
    assert one == two and len(one) == 4


def test_price_cuts_arriving_in_any_order(spark, scratch_dir):
    """Each side may come first, repeats may come late, and the job is restarted in between."""
    start = dt.datetime(2024, 5, 1)
    scrapes = [dict(property_id=p, listed_at=start, price=v) for p, v in ((1, 100), (2, 100), (3, 0), (4, 100))]
    change = lambda i, p, days, price, op="upsert": (i, p, op, price, None, None, None, start + dt.timedelta(days=days), start)
    changes = [change(1, 1, 5, 90), change(2, 1, 30, 80), change(3, 1, 30.01, 70), change(4, 1, 0, 60), change(5, 2, 1, 100)]
    changes += [change(6, 3, 1, 1), change(7, 4, 2, 50), change(8, 4, 2, None, "delete"), change(9, 9, 1, 5)]
    kinds = [f.name for f in LISTING_CHANGES.fields]
    assert kinds == ["change_id", "property_id", "op", "price", "price_per_unit_area", "property_status", "is_furnished", "changed_at", "received_at"]
    steps = [(scrapes[:1], changes[6:]), (scrapes[1:], changes[:3]), (scrapes, changes)]
    for n, (some_scrapes, some_changes) in enumerate(steps):
        listings_df(spark, some_scrapes).write.parquet(f"{scratch_dir}/in/listings/{n}")
        spark.createDataFrame(some_changes, LISTING_CHANGES).write.parquet(f"{scratch_dir}/in/changes/{n}")
        sources = (os.path.join(scratch_dir, "in", kind, "*") for kind in ("listings", "changes"))
        jobs.stream_price_cuts(spark, *sources, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    found = jobs.read_appended(spark, f"{scratch_dir}/out")
    assert values(found, "property_id", "change_id", "cut_pct") == [(1, 1, 10.0), (1, 2, 20.0), (4, 7, 50.0)]
