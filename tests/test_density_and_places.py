"""Map cells against a plain count, and swapped places, on made-up and odd rows."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from geopulse.functions.time import utc_day
from geopulse.operators.posts import lat_column, lon_column
from geopulse.plans import cleaning, regions
from geopulse.sources import sinks, tables


def test_density_equals_a_plain_count(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = tables.tweet_docs(spark, data_dir)
    rows = docs.select("user_id", utc_day(F.col("timestamp")).alias("day"), lon_column(docs), lat_column(docs)).collect()
    posts, authors = defaultdict(int), defaultdict(set)
    for user, day, lon, lat in rows:
        if day is None or lon is None or lat is None or not (-180 <= lon <= 180 and -90 <= lat <= 90):
            continue
        for z in range(15):
            x, y = (min(math.floor(part * 2**z), 2**z - 1) for part in ((lon + 180) / 360, (lat + 90) / 180))
            posts[z, x, y, day] += 1
            authors[z, x, y, day] |= {user} - {None}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in regions.post_density(spark, data_dir).collect()}
    assert got == {k: (n, len(authors[k])) for k, n in posts.items()} and got


def test_only_swapped_places_are_corrected(spark, tmp_path):
    nan = float("nan")
    cases = [  # location, geo, coordinates, corrected
        ([40.0, -105.0], [40.0, -105.0], None, True),
        ([40.0, -105.0], [40.0, -105.0, 3.0], [-105.0, 40.0], True),
        ([40.0, -105.0], [40.0, -105.0], [40.0, -105.0], False),
        ([-105.0, 40.0], [40.0, -105.0], None, False),
        ([7.0, 7.0], [7.0, 7.0], None, False),
        ([nan, 1.0], [nan, 1.0], None, False),
        ([40.0, -105.0, 1.0], [40.0, -105.0, 1.0], None, False),
        ([40.0, None], [40.0, None], None, False),
        ([200.0, 95.0], None, None, False),
        (None, [40.0, -105.0], None, False),
    ]
    point = lambda c: None if c is None else ("Point", c)
    schema = "doc_id string, " + ", ".join(f"{c} struct<type:string,coordinates:array<double>>" for c in ("location", "geo", "coordinates"))
    stored = spark.createDataFrame([(str(i), *map(point, c[:3])) for i, c in enumerate(cases)], schema)
    version = cleaning.correct_places(stored, str(tmp_path / "once"), "stored")
    assert (version.inspected, version.updated) == (10, 2)
    rows = {r["doc_id"]: r for r in sinks.read_version(spark, version).collect()}
    for i, (location, _, _, wrong) in enumerate(cases):
        got = rows[str(i)]
        assert got["corrected"] == wrong
        assert str(got["location"] and got["location"]["coordinates"]) == str(location[::-1] if wrong else location)
    again = cleaning.correct_places(sinks.read_version(spark, version), str(tmp_path / "twice"), "once")
    assert again.updated == 0


def test_every_stored_place_is_returned(spark, sf001):
    found = cleaning.correct_swapped_places(spark, sf001)
    assert found.count() == tables.tweet_docs(spark, sf001).count() and found.where("corrected").count() > 0
