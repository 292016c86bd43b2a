"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from clicktide.operators.timeline import MIN_SLICE_ROWS_SETTING
from clicktide.plans import (
    alerts_sql,
    audience_sql,
    lateness_sql,
    reach_sql,
    students_sql,
    topics_sql,
    visits_sql,
)
from clicktide.plans.catalog import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        topics_sql,
        students_sql,
        reach_sql,
        lateness_sql,
        alerts_sql,
        visits_sql,
        audience_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert set(QUERIES) - set(SQL) == {
        "alert_return_propensity",
        "approx_audience_overlap",
        "approx_hourly_ad_reach_stream",
        "approx_reach_from_summaries",
        "click_delay_quantiles",
        "heavy_click_devices",
        "hourly_reach_forecast",
        "shop_arrival_probability",
        "silence_prediction",
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""

    def compare(name, tables):
        session = spark.newSession()
        data_dir = f"{data_root}/{tables}"
        if tables == "odd":
            # Force key slicing on the edge-case tables; the sample tables cover the unsliced path.
            session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
            data_dir = odd_dir
        return assert_matches_sql(QUERIES[name](session, data_dir), SQL[name], data_dir)

    selected = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables != "odd"
