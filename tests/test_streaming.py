"""Streaming load and counts: restarts neither lose nor repeat a file's rows."""

import os

import pytest
from pyspark.sql import functions as F

from geopulse.operators import ingest
from geopulse.operators.batch import area_pairs
from geopulse.sources import capture
from geopulse.sources.tables import Area
from geopulse.streaming import capture_stream

# Capture files made up for the test; one line per file is malformed.
FILES = {
    f"capture/2014/01/0{i}/stream-{i}.jsonl": [
        '{"id":%d,"text":"snow Snow #snow","timestamp_ms":"%d","coordinates":{"type":"Point","coordinates":[-105.27,40.01]},'
        '"entities":{"hashtags":[{"text":"snow"}]}}' % (i * 10 + k, 1388534400000 + (i * 5 + k) * 86400000)
        for k in range(4)
    ]
    + ["<html>", '{"id":%d,"text":"late snow","created_at":"Wed Jan 01 10:00:00 +0000 2014","geo":{"coordinates":[40.01,-105.27]}}' % (i * 10 + 9)]
    for i in range(1, 5)
}


def _write(landing, names, start):
    for j, name in enumerate(names):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "x") as fh:
            fh.write("\n".join(FILES[name]) + "\n")
        os.utime(path, (1_600_000_000 + start + j,) * 2)


@pytest.fixture()
def dirs(tmp_path):
    return {k: str(tmp_path / k) for k in ["landing", "posts", "quarantine", "ckpt", "log"]}


def test_ingest_stream_restart_equals_batch(spark, dirs):
    names = sorted(FILES)
    _write(dirs["landing"], names[:2], 0)
    capture_stream.ingest_stream(spark, dirs["landing"], dirs["posts"], dirs["quarantine"], dirs["ckpt"], max_files_per_trigger=1)
    _write(dirs["landing"], names[2:], 2)
    capture_stream.ingest_stream(spark, dirs["landing"], dirs["posts"], dirs["quarantine"], dirs["ckpt"], max_files_per_trigger=1)
    capture_stream.ingest_stream(spark, dirs["landing"], dirs["posts"], dirs["quarantine"], dirs["ckpt"])
    cols = ["file_name", "line_no", "id", "timestamp", "lon", "lat", "day"]
    streamed = sorted(map(tuple, spark.read.parquet(dirs["posts"]).select(*cols).collect()))
    batch = sorted(map(tuple, ingest.load_lines(capture.read_capture_files(spark, dirs["landing"])).select(*cols).collect()))
    assert streamed == batch and len(streamed) == 4 * 5
    bad = spark.read.parquet(dirs["quarantine"]).collect()
    assert sorted((r["file_name"], r["line_no"]) for r in bad) == [(n, 5) for n in names]


def test_region_count_stream(spark, dirs):
    names = sorted(FILES)
    areas = [Area(1, -105.27, 40.01, 1000.0, 0, 9999999999), Area(2, 0.0, 0.0, 10.0, 0, 9999999999)]
    areas_df = spark.createDataFrame([(1,), (2,)], "area_id long")
    _write(dirs["landing"], names[:3], 0)
    capture_stream.region_count_stream(spark, dirs["landing"], areas, dirs["log"], dirs["ckpt"])
    _write(dirs["landing"], names[3:], 3)
    capture_stream.region_count_stream(spark, dirs["landing"], areas, dirs["log"], dirs["ckpt"])
    got = {r["area_id"]: r["n_tweets"] for r in capture_stream.region_counts(spark, areas_df, dirs["log"]).collect()}
    loaded = ingest.load_lines(capture.read_capture_files(spark, dirs["landing"]))
    exact = area_pairs(loaded.select("timestamp", "lon", "lat"), areas).select(F.col("area_id").alias("a")).groupBy("a").count()
    expected = {r["a"]: r["count"] for r in exact.collect()}
    assert got == {1: expected.get(1, 0), 2: expected.get(2, 0)} and got[1] == 20


def test_counts_before_any_file(spark, dirs):
    os.makedirs(dirs["landing"])
    areas = [Area(1, -105.27, 40.01, 1000.0, 0, 9999999999)]
    capture_stream.region_count_stream(spark, dirs["landing"], areas, dirs["log"], dirs["ckpt"])
    areas_df = spark.createDataFrame([(1,)], "area_id long")
    assert [tuple(r) for r in capture_stream.region_counts(spark, areas_df, dirs["log"]).collect()] == [(1, 0)]
    assert capture_stream.daily_series(spark, dirs["log"] + "-daily").collect() == []
