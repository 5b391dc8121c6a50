"""Records with awkward texts and faults, read from CSV and JSON lines."""

import json

from quarry.plans.passenger_files import PASSENGERS, take_in_passengers

# Passenger records made up for the test.
ODD = ['a "b" \\ c', " x, y ", "line\nbreak\r\nand\rmore", "", None, "007", '"', "\\", "é日\U0001f389", "#no", "null", "\\N", "'", "a\tb"]


def field(value):
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if isinstance(value, str) else text


def test_odd_texts_faults_and_column_order(spark, tmp_path):
    names = [c.split()[0] for c in PASSENGERS.split(", ")]
    rows = [(i, i % 2, 3, text or "n", "male", 0.1 + i, 0, 1, text or "t", None, text, text) for i, text in enumerate(ODD)]
    for folder in ("csv", "json", "store"):
        (tmp_path / folder).mkdir()
    for part, order in ((0, names), (1, names[::-1])):
        lines = [",".join(order)] + [",".join(field(dict(zip(names, r))[n]) for n in order) for r in rows if r[0] % 2 == part]
        (tmp_path / "csv" / f"{part}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    good = dict(zip(names, rows[0]))
    bad = ["1,2,3", ",".join(["x", *map(field, rows[0][1:])])]
    (tmp_path / "csv" / "bad.csv").write_text("\n".join([",".join(names), *bad]) + "\n")
    (tmp_path / "csv" / "headless.csv").write_text(",".join(map(field, rows[0])) + "\n")
    unlabelled = [{k: v for k, v in zip(names, (100 + r[0], *r[1:])) if k != "survived" and v is not None} for r in rows]
    lines = [*map(json.dumps, unlabelled), '{"passenger_id": 1', json.dumps(good | {"pclass": "first"})]
    (tmp_path / "json" / "a.json").write_text("\n".join(lines))

    for _ in range(2):
        found = take_in_passengers(spark, *(str(tmp_path / f) for f in ("csv", "json", "store")))
        want = rows + [(100 + r[0], None, *r[2:]) for r in rows]
        assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == want
    rejected = spark.read.parquet(str(tmp_path / "store")).where("NOT readable").collect()
    assert sorted((r.reject_reason, r.file.rsplit("/", 1)[1]) for r in rejected) == [
        ("fields", "bad.csv"), ("header", "headless.csv"), ("json", "a.json"), ("json", "a.json"), ("passenger_id", "bad.csv")]
    assert all(r.record for r in rejected)
