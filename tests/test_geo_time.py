"""Circle and interval boundaries, bounding boxes and time parsing."""

import random

import pytest
from pyspark.sql import functions as F

from geopulse.functions import geo
from geopulse.functions.time import parse_created_at, utc_day_text
from geopulse.operators import filters
from geopulse.operators.ingest import timestamp_from_millis, timestamp_from_seconds
from geopulse.sources.tables import Area


def _keep(spark, points, area):
    df = spark.createDataFrame(points, "lon double, lat double").withColumn("timestamp", F.timestamp_seconds(F.lit(150)))
    return [(r["lon"], r["lat"]) for r in filters.within_region_time(df, area).collect()]


@pytest.mark.parametrize(
    "centre,point,kept",
    [
        ((-105.27, 40.01), (-105.27, 40.01), True),
        ((-105.27, 40.01), (-105.27, 40.0549), True),
        ((-105.27, 40.01), (-105.27, 40.05495), False),
        ((179.99, 0.0), (-179.99, 0.0), True),
        ((0.0, 89.99), (180.0, 89.99), True),
        ((0.0, 0.0), (180.0, 0.0), False),
        ((0.0, 0.0), (None, 0.0), False),
        ((0.0, 0.0), (0.0, 91.0), False),
    ],
)
def test_circle_boundaries(spark, centre, point, kept):
    area = Area(1, centre[0], centre[1], 5000.0, 100, 200)
    assert (len(_keep(spark, [point], area)) == 1) == kept


def test_null_radius_and_reversed_interval_keep_nothing(spark):
    pts = [(-105.27, 40.01)]
    assert _keep(spark, pts, Area(1, -105.27, 40.01, None, 100, 200)) == []
    assert _keep(spark, pts, Area(1, -105.27, 40.01, float("nan"), 100, 200)) == []
    assert _keep(spark, pts, Area(1, -105.27, 40.01, 5000.0, 200, 100)) == []


def test_interval_ends_inclusive(spark):
    ms = [99_999, 100_000, 150_000, 200_000, 200_001, None]
    df = spark.createDataFrame([(m,) for m in ms], "ms long").select(
        "ms", F.timestamp_millis("ms").alias("timestamp")
    )
    got = sorted(r["ms"] for r in filters.within_interval(df, Area(1, 0, 0, 1.0, 100, 200)).collect())
    assert got == [100_000, 150_000, 200_000]


def test_box_never_changes_result(spark):
    rng = random.Random(7)
    centres = [(-105.27, 40.01, 5000.0), (179.99, -16.5, 30000.0), (0.0, 89.99, 100000.0), (-3.7, 40.42, 8000.0), (10.0, -89.5, 200000.0)]
    pts = []
    for lon0, lat0, r in centres:
        for _ in range(300):
            pts.append((max(-180.0, min(180.0, lon0 + rng.uniform(-1.5, 1.5))), max(-90.0, min(90.0, lat0 + rng.uniform(-1.5, 1.5)))))
    for lon0, lat0, r in centres:
        pts.append((lon0, lat0))
    df = spark.createDataFrame(pts, "lon double, lat double")
    for lon0, lat0, r in centres:
        exact = geo.valid_point(F.col("lon"), F.col("lat")) & (geo.haversine_m(F.col("lon"), F.col("lat"), lon0, lat0) <= r)
        with_box = geo.within_circle(F.col("lon"), F.col("lat"), lon0, lat0, r)
        diff = df.where(exact != with_box).count()
        assert diff == 0, (lon0, lat0, r)


def test_larger_circle_never_lowers_count(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(-106, -104), rng.uniform(39, 41)) for _ in range(500)]
    counts = [len(_keep(spark, pts, Area(1, -105.0, 40.0, r, 100, 200))) for r in (0.0, 1000.0, 20000.0, 60000.0, 3e7)]
    assert counts == sorted(counts) and counts[-1] == 500


def test_created_at_strict(spark):
    cases = {
        "Tue Dec 31 00:14:22 -0700 2013": "2013-12-31 07:14:22",
        "Tue Dec 31 07:14:22 +0000 2013": "2013-12-31 07:14:22",
        "Mon Dec 31 07:14:22 +0000 2013": "2013-12-31 07:14:22",
        "Fri Feb 30 00:14:22 +0000 2013": None,
        "Tue Dec 31 00:14:22 2013": None,
        "2013-12-31T07:14:22Z": None,
        "Tue Dec 31 00:14:22 -0700 2013 extra": None,
        "garbage": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "created_at string")
    got = {r["created_at"]: r["t"] for r in df.select("created_at", parse_created_at(F.col("created_at")).cast("string").alias("t")).collect()}
    assert got == cases


def test_epoch_fields(spark):
    values = ["1388474062987", "-1", "0", "abc", "", "1.388474062987E12", "12345678901234567890", None, "99999999999999999"]
    df = spark.createDataFrame([(v, v) for v in values], "timestamp_ms string, timestamp_text string")
    rows = df.select(
        "timestamp_ms",
        timestamp_from_millis().cast("string").alias("ms"),
        timestamp_from_seconds().cast("string").alias("s"),
    ).collect()
    got = {r["timestamp_ms"]: (r["ms"], r["s"]) for r in rows}
    assert got["1388474062987"][0] == "2013-12-31 07:14:22"
    assert got["-1"] == ("1969-12-31 23:59:59", "1969-12-31 23:59:59")
    assert got["0"] == ("1970-01-01 00:00:00", "1970-01-01 00:00:00")
    for bad in ["abc", "", "1.388474062987E12", "12345678901234567890", None, "99999999999999999"]:
        assert got[bad] == (None, None), bad
    assert got["1388474062987"][1] is None


@pytest.mark.parametrize("zone", ["UTC", "America/Denver", "Asia/Tokyo"])
def test_day_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark.range(1).select(utc_day_text(F.timestamp_seconds(F.lit(1388448000))).alias("d")).first()["d"]
        assert got == "2013-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("zone", ["America/Denver", "Pacific/Kiritimati"])
def test_counts_ignore_session_zone(spark, sf001, zone):
    from geopulse.plans import regions

    base = [tuple(r) for r in regions.region_count_by_day(spark, sf001, area_id=2).collect()]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        moved = [tuple(r) for r in regions.region_count_by_day(spark, sf001, area_id=2).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert moved == base and len(base) > 0


def test_sample_json_round_trip(spark, sf001):
    import json

    from geopulse.plans import inspection
    from geopulse.sources import tables

    docs = tables.tweet_docs(spark, sf001)
    got = inspection.sample_tweet(spark, sf001).first()
    smallest = docs.orderBy("doc_id").first()
    assert got["doc_id"] == smallest["doc_id"]
    parsed = json.loads(got["json"])
    assert set(parsed) == set(docs.columns)
    back = spark.createDataFrame([(got["json"],)], "j string").select(F.from_json("j", docs.schema).alias("r")).first()["r"]
    assert back == smallest
