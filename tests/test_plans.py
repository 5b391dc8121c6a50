"""Physical plans of key jobs: filters and column pruning reach the scan,
joins are hash joins, top-k is cut map-side, and no row-at-a-time Python
runs in SQL-only jobs."""

import re

import pytest

from quarry.plans import coupons, listing_events, listings, weblog
from quarry.streaming import clicks as click_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[tuple[str, str]]:
    return re.findall(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: (\[[^\]]*\])", text)


SQL_ONLY = [weblog.run_top_content_by_region, weblog.run_visits_by_region, weblog.run_visits_cube,
            listings.run_term_postings, listings.run_listing_facets, listings.run_hot_listings,
            listing_events.run_apply_status_changes, coupons.run_allocate_claims,
            click_jobs.run_clean_clicks]


@pytest.mark.parametrize("job", SQL_ONLY, ids=[j.__name__ for j in SQL_ONLY])
def test_no_nested_loops_or_python_rows(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_region_lookup_is_a_broadcast_hash_join(spark, sf001):
    text = plan(weblog.run_visits_by_region(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert any(cols.startswith("line") and "source_file" not in cols for cols, _ in scans(text))


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    text = plan(weblog.run_top_urls_per_host(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_event_filters_reach_the_scan(spark, sf001):
    text = plan(listing_events.run_apply_status_changes(spark, sf001))
    pushed = [p for cols, p in scans(text) if "kind" in cols]
    assert pushed and all("EqualTo(kind,status)" in p for p in pushed)


def test_listing_scan_reads_only_needed_columns(spark, sf001):
    text = plan(listings.run_hot_listings(spark, sf001))
    house_cols = [cols for cols, _ in scans(text) if "city_en_name" in cols]
    assert house_cols and all("title" not in c and "tags" not in c for c in house_cols)
