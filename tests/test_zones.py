"""Dense zones against a plain version that compares all pairs."""

import math
import random

import numpy as np
import pytest
from support import sf_dir
from test_hand_cases import values
from haveli.plans import reports


def plain_zones(points: list[tuple]) -> list[tuple]:
    """(property_id, zone_id, is_core, size, price) from (property_id, latitude, longitude, unit price)."""
    points = sorted(p for p in points if None not in p[1:3] and abs(p[1]) <= 90 and abs(p[2]) <= 180 and p[1:3] != (0, 0))
    lat, lon = np.radians(np.array([p[1:3] for p in points])).T
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    metres = np.floor(2 * 6371000 * np.arcsin(np.sqrt(h)) + 0.5)
    near = metres <= 500
    core = near.sum(axis=1) >= 10
    zone = np.where(core, np.arange(len(points)), -1)
    while True:
        linked = np.where(near & core & core[:, None], zone, len(points)).min(axis=1)
        new = np.where(core, np.minimum(zone, linked), -1)
        if (new == zone).all():
            break
        zone = new
    for i in np.flatnonzero(~core):
        if (around := np.flatnonzero(near[i] & core)).size:
            zone[i] = zone[around[np.argmin(metres[i, around])]]
    out = []
    for i, (name, _, _, _) in enumerate(points):
        if zone[i] >= 0:
            prices = [points[j][3] for j in np.flatnonzero(zone == zone[i]) if points[j][3] is not None]
            mean = round(float(np.mean(prices)), 6) if prices else None
            out.append((name, points[zone[i]][0], bool(core[i]), int((zone == zone[i]).sum()), mean))
    return out


def rounded(df) -> list[tuple]:
    columns = ("property_id", "zone_id", "is_core", "zone_properties", "zone_unit_price")
    return [(*r[:4], None if r[4] is None else round(r[4], 6)) for r in values(df, *columns)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_tables(spark, data):
    latest = reports.latest_listing_per_property(spark, sf_dir(data))
    points = values(latest.na.fill(-1, ["price_per_unit_area"]).na.fill(999.0), "property_id", "latitude", "longitude", "price_per_unit_area")
    points = [(i, a, b, None if price == -1 else price) for i, a, b, price in points]
    assert rounded(reports.dense_market_zones(spark, sf_dir(data))) == plain_zones(points)
