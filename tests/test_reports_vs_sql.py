"""Each report equals its DuckDB statement over the same tables, on regular and dirty data."""

import pytest
from support import assert_same_rows, sf_dir

from haveli.operators import analyses
from haveli.plans import reports


WINDOW_FORMS = [
    ("area_by_suburb", analyses.AREA_BY_SUBURB_WINDOW_SQL),
    ("average_price_by_locality", analyses.AVERAGE_PRICE_BY_LOCALITY_WINDOW_SQL),
    ("average_price_by_bhk", analyses.AVERAGE_PRICE_BY_BHK_WINDOW_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", WINDOW_FORMS, ids=[c[0] for c in WINDOW_FORMS])
def test_grouped_reports_match_window_form(spark, data, name, sql):
    source = sf_dir(data)
    assert_same_rows(getattr(reports, name)(spark, source), source, sql)
