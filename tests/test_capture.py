"""Parsing capture lines, quarantining, load-time fields and reading capture files."""

import datetime as dt
import os

import pytest

from geopulse.operators import ingest
from geopulse.sources import capture

# Capture lines made up for the test, including deliberately malformed ones.
GOOD = [
    '{"id":1,"text":"snow","timestamp_ms":"1388474062987","coordinates":{"type":"Point","coordinates":[-105.27,40.01]}}',
    '{"id":2,"text":"caf\\u00e9","timestamp_ms":1388474062987,"geo":{"type":"Point","coordinates":[40.01,-105.27]}}',
    '{"id":3,"created_at":"Tue Dec 31 00:14:22 -0700 2013","geo":{"type":"Point","coordinates":[40,-105]}}',
    '{"id":4,"timestamp":1388474062,"location":{"type":"Point","coordinates":[1.5,2.5]}}',
    '{"id":5,"timestamp":"Tue Dec 31","coordinates":null,"geo":{"type":"Point","coordinates":[40.01]}}',
    '{"limit":{"track":12}}',
    '{}',
    '  {"id":6,"entities":{"hashtags":[{"text":"A","indices":[0,2]},{"text":null}]}}  ',
    '\t{"id":16,"text":"brackets ] and } inside strings","nested":{"a":[1,[2,{"b":"]}"}]]}}\r',
]
BAD = [
    "",
    "   ",
    "null",
    "5",
    '"text"',
    "[1,2]",
    '[{"id":1}]',
    "<html><body>502</body></html>",
    '{"id":7,"text":"cut',
    '{"id":8}}',
    '{"id":9} x',
    '{"id":10}]',
    '{"id":11}] x',
    '{"id":12}] }',
    '{"id":13},"v":2',
    '{"id":14}, {"id":15}',
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f1", i + 1, dt.datetime(2014, 1, 1), line) for i, line in enumerate(GOOD + BAD)]
    return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, line string")


def test_corrupt_flags(lines):
    parsed = {r["line_no"]: r for r in capture.parse_lines(lines).collect()}
    for i in range(len(GOOD)):
        assert parsed[i + 1]["corrupt"] is False, GOOD[i]
    for j in range(len(BAD)):
        r = parsed[len(GOOD) + j + 1]
        assert r["corrupt"] is True, BAD[j]
        assert r["id"] is None and r["text"] is None
    assert parsed[2]["text"] == "café" and parsed[2]["timestamp_ms"] == "1388474062987"
    assert parsed[8]["hashtags"] == ["A", None]
    assert parsed[6]["id"] is None


def test_quarantine_lists_bad_lines(lines):
    got = sorted(r["line_no"] for r in capture.quarantined(lines).collect())
    assert got == list(range(len(GOOD) + 1, len(GOOD) + len(BAD) + 1))


def test_load_fields(lines):
    rows = {r["line_no"]: r for r in ingest.load_lines(lines).collect()}
    T = dt.datetime(2013, 12, 31, 7, 14, 22)
    assert len(rows) == len(GOOD)
    assert rows[1]["timestamp"] == T and (rows[1]["lon"], rows[1]["lat"]) == (-105.27, 40.01)
    assert rows[2]["timestamp"] == T and (rows[2]["lon"], rows[2]["lat"]) == (-105.27, 40.01)
    assert rows[3]["timestamp"] == T and (rows[3]["lon"], rows[3]["lat"]) == (-105.0, 40.0)
    assert rows[4]["timestamp"] == dt.datetime(2013, 12, 31, 7, 14, 22) and (rows[4]["lon"], rows[4]["lat"]) == (1.5, 2.5)
    assert rows[5]["timestamp"] is None and rows[5]["lon"] is None
    assert rows[1]["day"] == dt.date(2013, 12, 31)
    assert rows[6]["id"] is None and rows[6]["timestamp"] is None


def test_location_options(lines):
    from pyspark.sql import functions as F

    objs = capture.parse_lines(lines).where(~F.col("corrupt"))
    def loc(order, prefer):
        out = objs.select("line_no", ingest.location_from_geo(order, prefer).alias("l")).collect()
        return {r["line_no"]: (r["l"]["coordinates"] if r["l"] else None) for r in out}
    default = loc("lat_lon", "coordinates")
    assert default[1] == [-105.27, 40.01] and default[2] == [-105.27, 40.01] and default[4] == [1.5, 2.5]
    old = loc("lon_lat", "geo")
    assert old[2] == [40.01, -105.27]
    assert default[5] is None


def test_read_capture_files_round_trip(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "capture" / "2014").mkdir(parents=True)
    content = ["{\"id\":1}", "", "not json", "{\"id\":2}"]
    with open(root / "capture" / "2014" / "a.jsonl", "w") as fh:
        fh.write("\n".join(content) + "\n")
    with open(root / "capture" / "2014" / "b.jsonl", "w") as fh:
        fh.write("{\"id\":3}\r\n{\"id\":4}")
    got = capture.read_capture_files(spark, str(root)).collect()
    by_key = {(r["file_name"], r["line_no"]): r["line"] for r in got}
    assert by_key == {
        ("capture/2014/a.jsonl", 1): "{\"id\":1}",
        ("capture/2014/a.jsonl", 2): "",
        ("capture/2014/a.jsonl", 3): "not json",
        ("capture/2014/a.jsonl", 4): "{\"id\":2}",
        ("capture/2014/b.jsonl", 1): "{\"id\":3}",
        ("capture/2014/b.jsonl", 2): "{\"id\":4}",
    }
    assert os.path.exists(root / "capture" / "2014" / "a.jsonl")


def test_ingest_capture_files(spark, tmp_path):
    from geopulse.plans import loading

    root = tmp_path / "landing" / "capture"
    root.mkdir(parents=True)
    with open(root / "a.jsonl", "w") as fh:
        fh.write("\n".join(GOOD + BAD) + "\n")
    table, quarantine = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    loading.ingest_capture_files(spark, str(tmp_path / "landing"), table, quarantine)
    stored = spark.read.parquet(table)
    assert stored.count() == len(GOOD)
    assert sorted(r["line_no"] for r in spark.read.parquet(quarantine).collect()) == list(
        range(len(GOOD) + 1, len(GOOD) + len(BAD) + 1)
    )
    first = stored.where("line_no = 1").first()
    assert first["file_name"] == "capture/a.jsonl" and first["lon"] == -105.27
    loading.ingest_capture_files(spark, str(tmp_path / "landing"), table, quarantine)
    assert spark.read.parquet(table).count() == 2 * len(GOOD)
