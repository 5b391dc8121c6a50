"""Click parsing and referrer rules on single records, by plain Python."""

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from quarry.plans.clicks import clean_clicks, referrer_host


def test_referrer_host_keeps_whole_hosts(spark):
    # Referrers are made up for the test.
    referrers = ["http://www.seekr.example", "https://x.example/", "HTTP://Www.Seekr.example/s?q=a", "http://a.example?q=1",
                 "http://a.example:8080/x", "http://a.example/?", "http://a.example/#part", "-", "", None, "ftp://a.example/x",
                 "https://a.example//"]

    def host(text):
        url = urlsplit(text or "")
        bare = url.path in ("", "/") and not url.query
        return None if bare or url.scheme not in ("http", "https") else url.netloc.split(":")[0]

    rows = spark.createDataFrame([(r,) for r in referrers], "referrer string").select("referrer", referrer_host(F.col("referrer")))
    assert [tuple(r) for r in rows.collect()] == [(r, host(r)) for r in referrers]


def test_long_numbers(spark):
    # Click lines are made up for the test.
    def record(course, status):
        line = f'1.2.3.4\t2026-10-05 10:00:00\t"GET /class/{course}.html HTTP/1.1"\t{status}\t-'
        return (0, 1, None, bytearray(line.encode()))

    records = spark.createDataFrame(
        [record("12345678901234567890", 200), record("9223372036854775807", "0000000000200"), record(7, "2147483647"), record(8, 2**31)],
        "partition int, offset long, timestamp timestamp, value binary")
    assert sorted((r.course_id, r.status_code) for r in clean_clicks(records).collect()) == [
        (7, 2147483647), (9223372036854775807, 200)]
