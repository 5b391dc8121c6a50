"""Results must not depend on how many shuffle partitions a job runs with."""

import pytest

from quarry.plans import clicks, coupons, listing_events, weblog
from quarry.sources.tables import read_table


def _sessions(spark, folder):
    return clicks.click_sessions(clicks.clean_clicks(read_table(spark, folder, "click_feed")))


JOBS = [listing_events.run_apply_status_changes, listing_events.run_viewing_states,
        coupons.run_feedback_history, weblog.run_content_key_skew, _sessions]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, sf001, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = job(spark, sf001).collect()
            results.append(sorted((tuple(r) for r in rows), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
