"""Log files with all kinds of line ends, taken in over one run or several."""

from quarry.streaming.log_files import take_in_logs


def line(time="[04/Nov/2026:10:00:00 +0800]", size="512"):
    """An access-log line made up for the test."""
    return f'10.0.0.1 - - {time} "GET / HTTP/1.1" 200 {size} "host" "http://www.learnhub.example/video/1" "agent" x'


FILES = {
    "web-01/access-20261104.log": f"{line()}\n{line()}\r\n\r\n{line(size='-')}\r{line('[03/Nov/2026:23:59:59 +0800]')}",
    "web-02/access-20261105.log": f"too short\n{line('[31/Nov/2026:10:00:00 +0800]')}\n\n",
    "web-02/other 1+1%.log": f"{line()}\n",
    "web-03/access-20261106.log": "\n\r\n",
}
REPORT = {
    "web-01/access-20261104.log": (4, 3, 0, 0, 1, 1, "2026-11-03 15:59:59", "2026-11-04 02:00:00"),
    "web-02/access-20261105.log": (2, 0, 1, 1, 0, 0, None, None),
    "web-02/other 1+1%.log": (1, 1, 0, 0, 0, 0, "2026-11-04 02:00:00", "2026-11-04 02:00:00"),
}


def deliver(folder, names):
    for name in names:
        file = folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(FILES[name].encode())


def report(spark, files, store):
    rows = take_in_logs(spark, str(files), str(store)).selectExpr(
        "source_file", "lines", "accepted", "short", "bad_time", "bad_traffic", "late", "string(first_ts)", "string(last_ts)").collect()
    return {r[0]: tuple(r[1:]) for r in rows}


def test_one_run_and_several(spark, tmp_path):
    files, again = tmp_path / "logs", tmp_path / "again"
    deliver(files, FILES)
    assert report(spark, files, tmp_path / "store") == REPORT
    assert report(spark, files, tmp_path / "store") == REPORT

    again.mkdir()
    assert report(spark, again, tmp_path / "steps") == {}
    for name in FILES:
        deliver(again, [name])
        report(spark, again, tmp_path / "steps")
    assert report(spark, again, tmp_path / "steps") == REPORT

    stored = spark.read.parquet(str(tmp_path / "steps" / "lines"))
    assert stored.where("outcome = 'ok'").count() == 4
    rejected = stored.where("outcome <> 'ok'").select("source_file", "outcome", "line").collect()
    assert sorted((r.source_file[:6], r.outcome) for r in rejected) == [
        ("web-01", "bad_traffic"), ("web-02", "bad_time"), ("web-02", "short")]
    assert "too short" in {r.line for r in rejected}
