"""Click jobs (batch and streaming) against reference SQL at scale 0.01."""

import pytest

from quarry.plans import clicks as C
from quarry.plans import clicks_sql as S
from quarry.streaming import clicks as SC
from tests.oracle import assert_same



CASES = [
    (SC.run_clean_clicks, S.CLEAN_CLICKS_SQL),
    (SC.run_course_clicks, S.COURSE_CLICKS_SQL),
    (SC.run_referrer_clicks, S.REFERRER_CLICKS_SQL),
    (C.run_daily_top_keywords, S.DAILY_TOP_KEYWORDS_SQL),
    (SC.run_distinct_clicks, S.DISTINCT_CLICKS_SQL),
    (SC.run_course_clicks_hourly, S.COURSE_CLICKS_HOURLY_SQL),
    (SC.run_course_clicks_sliding, S.COURSE_CLICKS_SLIDING_SQL),
    (SC.run_click_sessions, S.CLICK_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_rerun_does_not_double_count(spark, sf001):
    first = {tuple(r) for r in SC.run_course_clicks(spark, sf001).collect()}
    again = {tuple(r) for r in SC.run_course_clicks(spark, sf001).collect()}
    assert first == again
