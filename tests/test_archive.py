"""Archiving by day with no, some and only old days, and with a rerun."""

from quarry.plans.weblog import run_archive_old_days


def test_each_day_is_in_one_place(spark, sf0001):
    days = {}
    for cutoff in ("20261101", "20261015", "20200101", "20990101"):
        rows = run_archive_old_days(spark, sf0001, cutoff).collect()
        assert all((r.location == "archive") == (r.day < cutoff) for r in rows)
        assert len({r.day for r in rows}) == len(rows)
        days[cutoff] = {r.day: r.rows for r in rows}
    assert days["20200101"] and all(d == days["20200101"] for d in days.values())
