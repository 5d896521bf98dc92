"""Calendar reports keyed by UTC day, week or month do not depend on the session time zone."""

import pytest
from support import assert_same_rows, sf_dir

from haveli.operators import changes, market
from haveli.plans import reports


@pytest.mark.parametrize(
    "name,sql",
    [
        ("change_feed_lateness", changes.CHANGE_FEED_LATENESS_SQL),
        ("monthly_price_index", market.MONTHLY_PRICE_INDEX_SQL),
        ("weekly_rolling_price_index", market.WEEKLY_ROLLING_PRICE_INDEX_SQL),
    ],
)
@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_utc_calendar_keys(spark, name, sql, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        source = sf_dir("sf0.01")
        assert_same_rows(getattr(reports, name)(spark, source), source, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
