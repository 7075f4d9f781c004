"""Vocabulary, gapless series and layout comparison against the counts they extend."""

import pytest
from pyspark.sql import functions as F

from geopulse.operators.vocabulary import area_vocabulary
from geopulse.plans import regions, words
from geopulse.sources import tables


def test_vocabulary_of_made_up_posts(spark):
    rows = [
        ("Snow snow, ICE", ["Snow", "ice-cream", None, ""], 1.0),
        ("snow", None, 1.0),
        (None, ["snow"], 1.0),
        ("snow elsewhere", None, 50.0),
    ]
    posts = spark.createDataFrame(rows, "text string, hashtags array<string>, lon double").select(
        "*", F.lit(1.0).alias("lat"), F.timestamp_seconds(F.lit(1000)).alias("timestamp")
    )
    areas = [tables.Area(1, 1.0, 1.0, 100.0, 0, 2000), tables.Area(2, 1.0, 1.0, None, 0, 2000)]
    got = sorted(map(tuple, area_vocabulary(posts, areas).collect()))
    assert got == [(1, "ice", 1, 1), (1, "ice-cream", 1, 1), (1, "snow", 5, 3)]


def test_vocabulary_equals_exact_searches(spark, sf001):
    found = {(r["area_id"], r["word"]): r["occurrences"] for r in words.area_vocabulary(spark, sf001).collect()}
    searches = tables.load_searches(tables.watch_words(spark, sf001))
    exact = {s.word_id: s.word for s in searches if s.mode == "exact" and s.include_hashtags and s.word}
    totals = words.word_frequency_batch(spark, sf001).where(F.col("word_id").isin(list(exact))).collect()
    assert any(r["occurrences"] for r in totals)
    assert all(found.get((r["area_id"], exact[r["word_id"]]), 0) == r["occurrences"] for r in totals)


def test_gapless_series(spark, sf001):
    full = words.word_frequency_by_day_batch_zero_days(spark, sf001).cache()
    daily = words.word_frequency_by_day_batch(spark, sf001)
    assert daily.exceptAll(full).count() == 0
    assert full.select("area_id", "word_id", "day").distinct().count() == full.count()
    assert full.agg(F.sum("occurrences")).first() == daily.agg(F.sum("occurrences")).first()
    last = tables.tweet_docs(spark, sf001).select(F.unix_seconds(F.max("timestamp")), F.unix_seconds(F.min("timestamp"))).first()
    days = {r["area_id"]: r["n"] for r in full.groupBy("area_id").agg(F.countDistinct("day").alias("n")).collect()}
    for area in tables.load_areas(tables.watch_areas(spark, sf001)):
        first_day, last_day = max(area.start_s, last[1]) // 86400, min(area.end_s, last[0]) // 86400
        expected = max(0, last_day - first_day + 1) if area.start_s <= area.end_s else 0
        assert days.get(area.area_id, 0) == expected, area


@pytest.mark.parametrize("area_id", [1, 2])
def test_layouts_give_one_count(spark, sf01, area_id):
    stored, clustered = regions.region_count_clustered(spark, sf01, area_id).orderBy(F.desc("layout")).collect()
    assert stored["n_tweets"] == clustered["n_tweets"] == regions.region_count(spark, sf01, area_id).first()[0]
    assert clustered["n_tweets"] <= clustered["rows_read"] <= stored["rows_read"]
    assert stored["rows_read"] <= tables.tweet_docs(spark, sf01).count()
