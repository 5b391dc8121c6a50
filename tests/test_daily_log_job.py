"""Every line of a log ends in the visits or in exactly one quarantine."""

from collections import Counter

from quarry.plans.weblog import daily_weblog_job


def test_each_rejected_line_is_quarantined_once(spark, tmp_path):
    def line(time, url, size="5"):
        """An access-log line made up for the test."""
        return f'10.0.0.1 - - [{time}/Nov/2026:10:00:00 +0800] "GET / HTTP/1.1" 200 {size} "host" "{url}" "agent" x'
    good, other = "http://www.learnhub.example/video/1", "http://www.learnhub.example/video/x"
    lines = [(line("03", good), "a/access-20261103.log"), (line("04", good), "a/access-20261104.log"),
             (line("03", other), "a/access-20261104.log"), (line("04", other), None), (line("31", good), "a/access-20261103.log"),
             (line("03", good, "-"), "a/access-20261104.log"), ("cut", "a/access.log"), ("off", None)]
    ranges = spark.createDataFrame([], "start_num long, end_num long, region string")
    visits = sum(daily_weblog_job(spark, spark.createDataFrame(lines, "line string, source_file string"), ranges,
                                  str(tmp_path), day).count() for day in ("20261103", "20261104"))
    rejected = Counter(r.line for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert visits == 2 and rejected == Counter(text for text, _ in lines[2:])
