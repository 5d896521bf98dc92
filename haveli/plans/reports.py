"""Runnable reports: load the source tables, run one analysis, store it.

Each function takes a session and the folder holding the source tables
(``<source_dir>/<table>.parquet``) and returns a DataFrame. Reports the
dashboard reads are written to a result store first (by default Parquet
folders under the session's warehouse folder) and returned as read back,
so what a caller sees is what the dashboard will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haveli.operators import (
    analyses,
    approx,
    changes,
    cleaning,
    comparables,
    drivers,
    duplicates,
    feeds,
    geo,
    market,
    mart,
    modeling,
    movement,
    names,
    quality,
    search,
    zones,
)
from haveli.operators.cleaning import clean_suburb_names as _clean_suburb_names
from haveli.operators.cleaning import drop_incomplete_rows as _drop_incomplete_rows
from haveli.sources.results import default_store
from haveli.sources.tables import SourceTables

# Result table names read by the dashboard.
RESULT_TABLES = {
    "population_share_by_city": "population_spread",
    "price_trend": "price_trend_over_month",
    "builder_profiles": "builders_analysis",
    "average_price_by_locality": "property_price_per_locality",
    "investment_by_city": "investment_per_city",
    "average_price_by_bhk": "bhk_price_per_locality",
    "demand_bands": "geospatial_visualization",
}



def population_order():
    return [F.col("population_percentage").desc_nulls_last(), F.col("city_name")]


def trend_order():
    return [F.col("property_type"), F.col("time_column")]


def builder_order():
    """Builder report order: volume down, mean price up (NULLs first), then name and rating."""
    return [
        F.col("no_of_properties_designed").desc(),
        F.col("average_price_charged").asc_nulls_first(),
        F.col("builder_name").asc_nulls_first(),
        F.col("builder_rating").asc_nulls_first(),
    ]


def _stored(store, name: str, df: DataFrame, order=None) -> DataFrame:
    store = store if store is not None else default_store(df.sparkSession)
    store.write(name, df)
    out = store.read(name)
    return out.orderBy(*order) if order else out


def population_share_by_city(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Each city's share of estimated residents, stored as ``population_spread``."""
    t = SourceTables(spark, source_dir)
    df = analyses.population_share_by_city(t.listings, t.localities)
    return _stored(store, RESULT_TABLES["population_share_by_city"], df, population_order())


def price_trend(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Mean unit price per type and bedroom-count step, stored as ``price_trend_over_month``."""
    t = SourceTables(spark, source_dir)
    df = analyses.price_trend(t.listings)
    return _stored(store, RESULT_TABLES["price_trend"], df, trend_order())


def price_trend_by_posting_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unit price per type and posting age in days, with the change to the next age."""
    return analyses.price_trend(SourceTables(spark, source_dir).listings, time_source="posted_on")


def classify_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locality names classed by transport distances and mean unit price."""
    t = SourceTables(spark, source_dir)
    return analyses.classify_localities(t.listings, t.localities)


def area_by_suburb(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total floor area and sized-listing count per suburb name and type."""
    t = SourceTables(spark, source_dir)
    return analyses.area_by_suburb(t.listings, t.suburbs)


def builder_profiles(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Builder volume, truncated mean price and tier, stored as ``builders_analysis``."""
    t = SourceTables(spark, source_dir)
    df = analyses.builder_profiles(t.listings, t.builders)
    return _stored(store, RESULT_TABLES["builder_profiles"], df, builder_order())


def average_price_by_locality(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Truncated mean price per locality name and type over complete rows, stored as ``property_price_per_locality``."""
    t = SourceTables(spark, source_dir)
    df = analyses.average_price_by_locality(t.listings, t.localities)
    return _stored(store, RESULT_TABLES["average_price_by_locality"], df)


def bargain_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest negotiable percentage of every listing with a locality and a builder."""
    t = SourceTables(spark, source_dir)
    return analyses.bargain_limits(t.listings, t.localities, t.builders)


def top_bargain_limits(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The console view of the bargain report: its first ``n`` rows under a total order."""
    t = SourceTables(spark, source_dir)
    limits = analyses.bargain_limits(t.listings, t.localities, t.builders)
    return preview_rows(
        limits,
        [
            F.col("maximum_bargain_limit").desc_nulls_last(),
            F.col("property_id").asc_nulls_first(),
            F.col("city_name").asc_nulls_first(),
            F.col("property_type").asc_nulls_first(),
            F.col("number_of_bhk").asc_nulls_first(),
            F.col("price").asc_nulls_first(),
        ],
        n,
    )


def investment_by_city(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Total listed price per posting-age bucket and city, stored as ``investment_per_city``."""
    t = SourceTables(spark, source_dir)
    df = analyses.investment_by_city(t.listings, t.localities)
    return _stored(store, RESULT_TABLES["investment_by_city"], df)


def average_price_by_bhk(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Truncated mean price per suburb, bedroom label and furnishing, stored as ``bhk_price_per_locality``."""
    t = SourceTables(spark, source_dir)
    df = analyses.average_price_by_bhk(t.listings, t.suburbs)
    return _stored(store, RESULT_TABLES["average_price_by_bhk"], df)


def completion_price_hikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Under-construction and ready rows of each property paired, with the price change."""
    t = SourceTables(spark, source_dir)
    return analyses.completion_price_hikes(t.listings, t.localities)


def demand_bands(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """One demand map point per listing, stored as ``geospatial_visualization``."""
    t = SourceTables(spark, source_dir)
    return _stored(store, RESULT_TABLES["demand_bands"], analyses.demand_bands(t.listings))


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings without any NULL or blank cell."""
    return _drop_incomplete_rows(SourceTables(spark, source_dir).listings)


def clean_suburb_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suburbs with names cut at their first carriage return."""
    return _clean_suburb_names(SourceTables(spark, source_dir).suburbs)


def preview_rows(df: DataFrame, order, n: int = 20) -> DataFrame:
    """First ``n`` rows under ``order``; Spark plans this as a top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """First rows of the builder report as printed to the console."""
    t = SourceTables(spark, source_dir)
    return preview_rows(analyses.builder_profiles(t.listings, t.builders), builder_order(), n)


# Dashboard feeds, each over its analysis.


def selector_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted locality names for the dashboard's locality drop-down."""
    t = SourceTables(spark, source_dir)
    return feeds.selector_options(analyses.average_price_by_locality(t.listings, t.localities))


def locality_price_slice(
    spark: SparkSession, source_dir: str, locality_name: str | None = feeds.DEFAULT_LOCALITY
) -> DataFrame:
    """Locality price rows for one locality name (all rows with ``None``)."""
    t = SourceTables(spark, source_dir)
    return feeds.locality_price_slice(
        analyses.average_price_by_locality(t.listings, t.localities), locality_name
    )


def bhk_price_by_furnishing(
    spark: SparkSession, source_dir: str, suburban_name: str | None = None
) -> DataFrame:
    """Mean price per bedroom label for the three furnishing states, optionally for one suburb."""
    t = SourceTables(spark, source_dir)
    return feeds.bhk_price_by_furnishing(
        analyses.average_price_by_bhk(t.listings, t.suburbs), suburban_name
    )


def recent_price_trend(
    spark: SparkSession, source_dir: str, width: int = 30, property_type: str | None = None
) -> DataFrame:
    """Trend rows within the ``width`` largest steps of each type."""
    trend = analyses.price_trend(SourceTables(spark, source_dir).listings)
    return feeds.recent_price_trend(trend, width, property_type)


def recent_price_trend_by_posting_age(
    spark: SparkSession, source_dir: str, width: int = 30, property_type: str | None = None
) -> DataFrame:
    """Posting-age trend rows within the ``width`` largest ages of each type."""
    trend = analyses.price_trend(SourceTables(spark, source_dir).listings, time_source="posted_on")
    return feeds.recent_price_trend(trend, width, property_type)


def builder_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of builder profiles per tier."""
    t = SourceTables(spark, source_dir)
    return feeds.builder_status_distribution(analyses.builder_profiles(t.listings, t.builders))


def demand_colors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand map points with their colour names."""
    return feeds.demand_colors(analyses.demand_bands(SourceTables(spark, source_dir).listings))


def investment_series(spark: SparkSession, source_dir: str, city_name: str | None = None) -> DataFrame:
    """Investment per city as an ordered series of age buckets, optionally for one city."""
    t = SourceTables(spark, source_dir)
    return feeds.investment_series(analyses.investment_by_city(t.listings, t.localities), city_name)


def population_share_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """City resident shares rescaled to one-decimal pie labels."""
    t = SourceTables(spark, source_dir)
    return feeds.population_share_labels(analyses.population_share_by_city(t.listings, t.localities))


# Data quality.


def orphan_listing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows whose locality, suburb or builder key is NULL or unknown."""
    t = SourceTables(spark, source_dir)
    return quality.orphan_listing_keys(t.listings, t.localities, t.suburbs, t.builders)


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, blank and distinct counts for every listings column."""
    return quality.column_quality_profile(SourceTables(spark, source_dir).listings)


def locality_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locality names held by several ids."""
    return quality.locality_name_collisions(SourceTables(spark, source_dir).localities)


def suburb_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned suburb names held by several ids."""
    return quality.suburb_name_collisions(SourceTables(spark, source_dir).suburbs)


def unparsable_size_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size texts that yield no area, with their counts."""
    return quality.unparsable_size_values(SourceTables(spark, source_dir).listings)


def dedupe_listings(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Listings without re-scraped repeats, stored as the ``listings_deduped`` table."""
    deduped = cleaning.dedupe_listings(SourceTables(spark, source_dir).listings)
    return _stored(store, "listings_deduped", deduped)


def latest_listing_per_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently scraped row of every property."""
    return cleaning.latest_listing_per_property(SourceTables(spark, source_dir).listings)


# Market overviews.


def city_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One market overview row per city."""
    t = SourceTables(spark, source_dir)
    return market.city_market_summary(t.listings, t.localities)


def locality_market_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, unit price and price range per locality id."""
    t = SourceTables(spark, source_dir)
    return market.locality_market_summary(t.listings, t.localities)


def classify_localities_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locality ids classed by their own distances and mean unit price."""
    t = SourceTables(spark, source_dir)
    return market.classify_localities_by_id(t.listings, t.localities)


def investment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investment per city and age bucket with city subtotals and a grand total."""
    t = SourceTables(spark, source_dir)
    return market.investment_rollup(t.listings, t.localities)


def top_localities_by_investment(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` localities with the largest total listed price in each city."""
    t = SourceTables(spark, source_dir)
    return market.top_localities_by_investment(t.listings, t.localities, n)


def furnishing_price_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per city and bedroom label, one column per furnishing state."""
    t = SourceTables(spark, source_dir)
    return market.furnishing_price_pivot(t.listings, t.localities)


def unit_price_percentile_in_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent rank of each listing's unit price within its city and type."""
    t = SourceTables(spark, source_dir)
    return market.unit_price_percentile_in_city(t.listings, t.localities)


def monthly_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unit price per city and UTC month with the change from the previous month."""
    t = SourceTables(spark, source_dir)
    return market.monthly_price_index(t.listings, t.localities)


def weekly_rolling_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly mean unit price per city with a four-week rolling mean."""
    t = SourceTables(spark, source_dir)
    return market.weekly_rolling_price_index(t.listings, t.localities)


def price_change_on_completion_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city: completion pairs, mean price hike and share with new furnishing."""
    t = SourceTables(spark, source_dir)
    return market.price_change_on_completion_summary(analyses.completion_price_hikes(t.listings, t.localities))


def builder_city_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """In how many and which cities each builder has listings."""
    t = SourceTables(spark, source_dir)
    return market.builder_city_presence(t.listings, t.builders, t.localities)


# Maps.


def locality_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean position of each locality's usable map points."""
    return geo.locality_centroids(SourceTables(spark, source_dir).listings)


def listing_geo_outliers(spark: SparkSession, source_dir: str, limit_km: float = 25.0) -> DataFrame:
    """Map points farther than ``limit_km`` from their locality's centre."""
    return geo.listing_geo_outliers(SourceTables(spark, source_dir).listings, limit_km)


def geo_grid_demand_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing counts, mean unit price and demand band per hundredth-degree cell."""
    return geo.geo_grid_demand_heatmap(SourceTables(spark, source_dir).listings)


def map_point_clusters(spark: SparkSession, source_dir: str, k: int = 12) -> DataFrame:
    """Usable map points grouped into ``k`` demand zones."""
    return geo.map_point_clusters(SourceTables(spark, source_dir).listings, k)


# The change feed.


def merge_listing_changes(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Apply the whole feed to the stored state table ``listing_state`` and return the current rows.

    The stored table keeps tombstones; it is replaced whole, and because
    the merge is idempotent a rerun after a stop gives the same table.
    """
    store = store if store is not None else default_store(spark)
    state = changes.merge_into_state(None, SourceTables(spark, source_dir).listing_changes)
    store.write("listing_state", state)
    return changes.current_listings(store.read("listing_state"))


def listing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price-setting change with the previous price and percent change."""
    return changes.listing_price_history(SourceTables(spark, source_dir).listing_changes)


def price_drop_alerts(spark: SparkSession, source_dir: str, drop_pct: float = 10.0) -> DataFrame:
    """Price changes cutting the asking price by at least ``drop_pct`` percent."""
    history = changes.listing_price_history(SourceTables(spark, source_dir).listing_changes)
    return changes.price_drop_alerts(history, drop_pct)


def listing_state_history(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Validity interval of every change's state, stored as ``listing_state_history``."""
    history = changes.listing_state_history(SourceTables(spark, source_dir).listing_changes)
    return _stored(store, "listing_state_history", history)


def change_feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC arrival day: changes and how late they arrived."""
    return changes.change_feed_lateness(SourceTables(spark, source_dir).listing_changes)


# Estimates, robust statistics and samples.


def approx_distinct_properties_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct properties per city."""
    t = SourceTables(spark, source_dir)
    return approx.approx_distinct_properties_by_city(t.listings, t.localities)


def approx_unit_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per city and type."""
    t = SourceTables(spark, source_dir)
    return approx.approx_unit_price_quantiles(t.listings, t.localities)


def approx_top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Localities holding at least 2% of the listing rows."""
    return approx.approx_top_localities(SourceTables(spark, source_dir).listings)


def price_outlier_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings far from their city and type median unit price by a robust score."""
    t = SourceTables(spark, source_dir)
    return approx.price_outlier_scores(t.listings, t.localities)


def stratified_listing_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible sample of about one percent of every city's listings."""
    t = SourceTables(spark, source_dir)
    return approx.stratified_listing_sample(t.listings, t.localities, seed=seed)


def duplicate_property_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property ids linked transitively by shared name within a locality or shared link."""
    return duplicates.duplicate_property_groups(SourceTables(spark, source_dir).listings)


def near_duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of properties in one locality with nearly the same description."""
    return duplicates.near_duplicate_listings(SourceTables(spark, source_dir).listings)


def unit_price_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out unit-price predictions from a gradient-boosted model."""
    t = SourceTables(spark, source_dir)
    return modeling.unit_price_regression(t.listings, t.localities)


PREVIEW_SQL = f"{analyses.BUILDER_PROFILES_SQL} LIMIT 20"

TOP_BARGAIN_LIMITS_SQL = f"""
WITH b AS ({analyses.BARGAIN_LIMITS_SQL})
SELECT * FROM b
ORDER BY maximum_bargain_limit DESC NULLS LAST, property_id NULLS FIRST, city_name NULLS FIRST,
         property_type NULLS FIRST, number_of_bhk NULLS FIRST, price NULLS FIRST
LIMIT 20
"""


def property_type_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows and percentage share per city and property type."""
    t = SourceTables(spark, source_dir)
    return market.property_type_mix_by_city(t.listings, t.localities)


def furnishing_premium_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Furnished over unfurnished mean price premium per city and bedroom label."""
    t = SourceTables(spark, source_dir)
    return market.furnishing_premium_by_city(market.furnishing_price_pivot(t.listings, t.localities))


def listing_state_as_of(spark: SparkSession, source_dir: str, as_of: str = changes.MID_YEAR) -> DataFrame:
    """Every property's state at instant ``as_of``."""
    return changes.listing_state_as_of(SourceTables(spark, source_dir).listing_changes, as_of)


def builder_rating_vs_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows and mean unit price per city and builder rating band."""
    t = SourceTables(spark, source_dir)
    return market.builder_rating_vs_price(t.listings, t.builders, t.localities)


def stale_listings(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Properties last scraped more than ``days`` days before the newest scrape."""
    return market.stale_listings(SourceTables(spark, source_dir).listings, days)


def locality_demand_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand band of each locality in its first and last scrape month."""
    t = SourceTables(spark, source_dir)
    return market.locality_demand_shift(t.listings, t.localities)


def builder_completion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each builder's under-construction properties later listed as ready, and the median days."""
    t = SourceTables(spark, source_dir)
    return market.builder_completion_rate(t.listings, t.builders)


def size_band_unit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unit price per city and floor-area band."""
    t = SourceTables(spark, source_dir)
    return market.size_band_unit_price(t.listings, t.localities)


# Comparisons between properties, and movement of the market.


def comparable_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every priced property against the median unit price of its nearest comparable properties."""
    return comparables.comparable_valuation(SourceTables(spark, source_dir).listings)


def repeat_listing_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price level per city and month from properties listed again, whatever mix of properties is listed."""
    t = SourceTables(spark, source_dir)
    return movement.repeat_listing_price_index(t.listings, t.localities)


def market_supply_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties that entered, left and were on the market per city and month."""
    t = SourceTables(spark, source_dir)
    return movement.market_supply_by_month(t.listing_changes, t.listings, t.localities)


def current_listings(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Properties now on the market from scrapes and change feed together, stored as ``current_listings``."""
    t = SourceTables(spark, source_dir)
    return _stored(store, "current_listings", movement.listings_on_market(t.listings, t.listing_changes))


def resolve_locality_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every locality with the agreed spelling of its name, so that misspelt names don't split reports."""
    t = SourceTables(spark, source_dir)
    return names.resolve_locality_names(t.localities, t.listings)


EXAMPLE_SEARCHES = ["lake view near metro station", "vastu compliant house with garden", "luxury penthouse with gym and pool"]


def search_listings(spark: SparkSession, source_dir: str, searches: list[str] | None = None, store=None) -> DataFrame:
    """The most relevant properties for free-text searches, from a search index stored anew."""
    store = store if store is not None else default_store(spark)
    search.write_search_index(SourceTables(spark, source_dir).listings, store)
    return search.search_listings(spark, searches or EXAMPLE_SEARCHES, store)


def dense_market_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties in zones of any shape where listings lie close together, with each zone's size and unit price."""
    return zones.dense_market_zones(SourceTables(spark, source_dir).listings)


# Prepared listing tables, and checks between sources.


def listing_mart(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Each scrape with all dimensions and parsed numbers, stored as ``listing_mart`` so that analyses need no joins."""
    t = SourceTables(spark, source_dir)
    return _stored(store, "listing_mart", mart.listing_mart(t.listings, t.localities, t.suburbs, t.builders))


def repair_listings(spark: SparkSession, source_dir: str, store=None) -> DataFrame:
    """Listings with missing prices, positions and localities filled, stored as ``repaired_listings``."""
    t = SourceTables(spark, source_dir)
    return _stored(store, "repaired_listings", mart.repair_listings(t.listings, t.localities))


def audit_feed_against_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the change feed agrees with each scrape, to find faults before the two are merged."""
    t = SourceTables(spark, source_dir)
    return mart.audit_feed_against_scrapes(t.listings, t.listing_changes)


def unit_price_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each attribute and each kilometre of distance changes the unit price, all else equal."""
    t = SourceTables(spark, source_dir)
    return drivers.unit_price_drivers(t.listings, t.localities)
