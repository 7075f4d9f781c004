"""Backfill rules on hand-made stored posts, idempotence and versioned publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geopulse.operators import backfill as bf
from geopulse.plans.backfill import run_backfill
from geopulse.sources import sinks, tables

DOC_SCHEMA = (
    "doc_id string, timestamp_ms string, created_at string, timestamp timestamp, "
    "coordinates struct<type:string,coordinates:array<double>>, "
    "geo struct<type:string,coordinates:array<double>>, "
    "location struct<type:string,coordinates:array<double>>, text string"
)
T = dt.datetime(2013, 12, 31, 7, 14, 22)
P = {"type": "Point", "coordinates": [-105.27, 40.01]}
GEO_P = {"type": "Point", "coordinates": [40.01, -105.27]}

# Stored posts made up for the test: every source field combination the
# backfill distinguishes.
DOCS = [
    ("1", "1388474062987", None, None, P, None, None, "a"),
    ("2", None, "Tue Dec 31 00:14:22 -0700 2013", None, None, GEO_P, None, "b"),
    ("3", None, None, None, P, {"type": "Point", "coordinates": [1.0, 2.0]}, None, "c"),
    ("4", "abc", "Tue Dec 31 07:14:22 +0000 2013", None, None, None, None, "d"),
    ("5", None, None, None, {"type": "Point", "coordinates": None}, GEO_P, None, "e"),
    ("6", "1388474062987", None, None, None, None, None, "f"),
    ("7", None, "garbage", None, None, {"type": "Point", "coordinates": [40.01]}, None, "g"),
    ("8", "0", None, T, None, None, P, "h"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, DOC_SCHEMA)


def test_backfill_values(docs):
    out = {r["doc_id"]: r for r in bf.backfill(docs).collect()}
    ms = T + dt.timedelta(milliseconds=987)
    assert out["1"]["timestamp"] == ms and out["1"]["location"]["coordinates"] == [-105.27, 40.01]
    assert out["2"]["timestamp"] == T and out["2"]["location"]["coordinates"] == [-105.27, 40.01]
    assert out["3"]["timestamp"] is None and out["3"]["location"]["coordinates"] == [-105.27, 40.01]
    assert out["4"]["timestamp"] == T and out["4"]["location"] is None
    assert out["5"]["timestamp"] is None and out["5"]["location"]["coordinates"] == [-105.27, 40.01]
    assert out["6"]["timestamp"] == ms
    assert out["7"]["timestamp"] is None and out["7"]["location"] is None
    assert out["8"]["timestamp"] == T and out["8"]["location"]["coordinates"] == [-105.27, 40.01]
    assert out["1"]["lon"] == -105.27 and out["1"]["lat"] == 40.01
    assert out["1"]["day"] == dt.date(2013, 12, 31) and out["7"]["day"] is None
    assert out["1"]["text"] == "a"


def test_report_and_changes(docs):
    r = bf.report(docs).first()
    assert (r["inspected"], r["updated"]) == (7, 6)
    changed = {c["doc_id"]: (c["set_timestamp"], c["set_location"]) for c in bf.changes(docs).collect()}
    assert changed == {
        "1": (True, True),
        "2": (True, True),
        "3": (False, True),
        "4": (True, False),
        "5": (False, True),
        "6": (True, False),
    }


def test_backfill_is_idempotent(docs):
    once = bf.backfill(docs).drop("lon", "lat", "day")
    twice = bf.backfill(once).drop("lon", "lat", "day")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert bf.report(once).first()["updated"] == 0
    assert bf.changes(once).count() == 0


def test_publish_only_when_complete(spark, docs, tmp_path):
    root = str(tmp_path / "table")
    assert sinks.published_versions(spark, root) == []
    # A stopped attempt: data written to an attempt folder, never published.
    docs.limit(3).write.parquet(f"{root}/v000001-stopped")
    assert sinks.published_versions(spark, root) == []
    version = run_backfill(docs, root, "docs-v0")
    assert version.version == 1 and (version.inspected, version.updated) == (7, 6)
    again = run_backfill(docs, root, "docs-v0")
    assert again == version
    assert len(sinks.published_versions(spark, root)) == 1
    back = spark.read.parquet(version.path)
    assert back.count() == len(DOCS)
    assert sorted(r["doc_id"] for r in back.collect()) == sorted(d[0] for d in DOCS)
    assert back.where(F.col("doc_id") == "1").first()["timestamp"] == T + dt.timedelta(milliseconds=987)


def test_each_day_gets_few_files(spark, sf001, tmp_path):
    docs = tables.tweet_docs(spark, sf001).repartition(8)
    version = run_backfill(docs, str(tmp_path / "table"), "many-tasks")
    back = spark.read.parquet(version.path)
    files = back.select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
    assert back.count() == docs.count() and files.agg(F.max("count")).first()[0] == 1
