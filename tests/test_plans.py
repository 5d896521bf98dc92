"""Physical plans: no Python evaluation, no window where a grouped aggregate does, filters at the scan."""

import pytest
from support import sf_dir

from haveli.plans import reports

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

LAZY_REPORTS = [
    "population_share_by_city", "price_trend_by_posting_age", "classify_localities", "area_by_suburb",
    "bargain_limits", "completion_price_hikes", "drop_incomplete_rows", "latest_listing_per_property",
    "selector_options", "bhk_price_by_furnishing", "recent_price_trend", "builder_status_distribution",
    "demand_colors", "investment_series", "population_share_labels", "orphan_listing_keys",
    "column_quality_profile", "city_market_summary", "locality_market_summary", "classify_localities_by_id",
    "investment_rollup", "top_localities_by_investment", "furnishing_price_pivot",
    "unit_price_percentile_in_city", "monthly_price_index", "weekly_rolling_price_index",
    "builder_city_presence", "listing_geo_outliers", "geo_grid_demand_heatmap", "listing_price_history",
    "change_feed_lateness", "approx_distinct_properties_by_city", "approx_unit_price_quantiles",
    "approx_top_localities", "price_outlier_scores", "stratified_listing_sample", "near_duplicate_listings",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(reports, name)(spark, sf_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["classify_localities", "area_by_suburb", "bargain_limits"])
def test_grouped_aggregates_not_windows(spark, name):
    assert "Window" not in plan_of(getattr(reports, name)(spark, sf_dir("sf0.001")))


def test_grouped_aggregates_not_windows_for_stored_averages(spark):
    from haveli.operators import analyses
    from haveli.sources.tables import SourceTables

    t = SourceTables(spark, sf_dir("sf0.001"))
    for df in [analyses.average_price_by_locality(t.listings, t.localities), analyses.average_price_by_bhk(t.listings, t.suburbs)]:
        assert "Window" not in plan_of(df)


def test_posting_filter_reaches_the_scan(spark):
    plan = plan_of(reports.price_trend_by_posting_age(spark, sf_dir("sf0.001")))
    assert "StringContains(posted_on,day)" in plan


def test_scan_reads_only_needed_columns(spark):
    df = reports.bargain_limits(spark, sf_dir("sf0.001"))
    formatted = df._jdf.queryExecution().executedPlan().treeString()
    assert "description" not in formatted and "listed_at" not in formatted


@pytest.mark.parametrize("name", ["bargain_limits", "listing_geo_outliers", "price_outlier_scores"])
def test_small_aggregates_are_broadcast_back(spark, name):
    plan = plan_of(getattr(reports, name)(spark, sf_dir("sf0.01")))
    assert "SortMergeJoin" not in plan
