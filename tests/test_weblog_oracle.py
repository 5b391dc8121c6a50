"""Web-log jobs against reference SQL at scale 0.01."""

import pytest

from quarry.plans import weblog as W
from quarry.plans import weblog_sql as S
from tests.oracle import assert_same

CASES = [
    (W.run_access_log_extract, S.ACCESS_LOG_EXTRACT_SQL),
    (W.run_access_log_clean, S.ACCESS_LOG_CLEAN_SQL),
    (W.run_top_content, S.TOP_CONTENT_SQL),
    (W.run_top_content_by_region, S.TOP_CONTENT_BY_REGION_SQL),
    (W.run_visits_by_region, S.VISITS_BY_REGION_SQL),
    (W.run_top_urls_per_host, S.TOP_URLS_PER_HOST_SQL),
    (W.run_visits_cube, S.VISITS_CUBE_SQL),
    (W.run_daily_unique_visitors, S.DAILY_UNIQUE_VISITORS_SQL),
    (W.run_content_key_skew, S.CONTENT_KEY_SKEW_SQL),
    (W.run_visitor_dimension, S.VISITOR_DIMENSION_SQL),
    (W.run_route_access_by_type, S.ROUTE_ACCESS_BY_TYPE_SQL),
    (W.run_archive_old_days, S.ARCHIVE_OLD_DAYS_SQL),
    (W.run_daily_weblog_job, S.DAILY_WEBLOG_JOB_SQL),
    (W.run_content_visitors, S.CONTENT_VISITORS_SQL),
    (W.run_url_prefix_selectivity, S.URL_PREFIX_SELECTIVITY_SQL),
    (W.run_visits_with_content_totals, S.VISITS_WITH_CONTENT_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_extract_counts_cover_every_line(spark, sf001):
    import glob
    import os

    import pandas as pd

    from quarry.session import storage_root
    W.run_access_log_extract(spark, sf001).count()
    path = glob.glob(f"{storage_root(spark)}/quarry/*/access_log_extract/*/counts")[0]
    counts = dict(pd.read_parquet(path).itertuples(index=False))
    total = len(pd.read_parquet(os.path.join(sf001, "access_log.parquet")))
    assert sum(counts.values()) == total and counts["ok"] > 0 and counts["short"] > 0
