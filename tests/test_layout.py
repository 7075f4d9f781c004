"""The day-and-place layout: same answers as the raw table, and the plan prunes."""

import pytest
from pyspark.sql import functions as F

from geopulse.operators import frequency, inspect, layout
from geopulse.operators.posts import post_view
from geopulse.sources import tables


@pytest.fixture(scope="module")
def both(spark, sf01, tmp_path_factory):
    docs = tables.tweet_docs(spark, sf01)
    path = str(tmp_path_factory.mktemp("clustered") / "posts")
    layout.write_clustered(layout.with_flat_place_and_day(docs), path)
    clustered = spark.read.parquet(path)
    areas = tables.load_areas(tables.watch_areas(spark, sf01))
    searches = tables.load_searches(tables.watch_words(spark, sf01))
    return post_view(docs), post_view(clustered), clustered, areas, searches


def test_rows_and_columns_kept(spark, sf01, both):
    _, _, clustered, _, _ = both
    docs = tables.tweet_docs(spark, sf01)
    assert clustered.count() == docs.count()
    assert set(docs.columns) < set(clustered.columns)
    assert clustered.select("doc_id").distinct().count() == docs.count()


def test_same_counts_on_both_tables(both):
    raw, clustered, _, areas, searches = both
    picked = [s for s in searches if s.word_id in (1, 3, 15)]
    for area in areas:
        assert frequency.region_count(raw, area).first() == frequency.region_count(clustered, area).first()
        for s in picked:
            assert frequency.word_frequency(raw, area, s).first() == frequency.word_frequency(clustered, area, s).first()
        a = frequency.word_frequency_by_day(raw, area, picked[0]).collect()
        b = frequency.word_frequency_by_day(clustered, area, picked[0]).collect()
        assert a == b


def test_plan_prunes_days_and_places(both):
    _, clustered, _, areas, _ = both
    area = next(a for a in areas if a.area_id == 5)
    plan = frequency.region_count(clustered, area)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "lat" in pushed and "lon" in pushed and "timestamp" in pushed


def test_jobs_read_a_named_layout_table(spark, sf01, tmp_path):
    from geopulse.plans import regions, words

    folder = str(tmp_path / "data")
    docs = tables.tweet_docs(spark, sf01)
    layout.write_clustered(layout.canonical_posts(docs), tables.table_path(folder, "tweet_posts"))
    for name in (tables.WATCH_AREAS, tables.WATCH_WORDS):
        tables.read_table(spark, sf01, name).write.parquet(tables.table_path(folder, name))
    assert regions.region_count(spark, folder, 2, table="tweet_posts").first() == regions.region_count(spark, sf01, 2).first()
    assert (
        words.word_frequency_by_day(spark, folder, 1, 5, table="tweet_posts").collect()
        == words.word_frequency_by_day(spark, sf01, 1, 5).collect()
    )
    assert sorted(words.word_frequency_batch(spark, folder, table="tweet_posts").collect()) == sorted(
        words.word_frequency_batch(spark, sf01).collect()
    )


def test_place_key_takes_bits_in_turn(spark):
    places = [(-180.0, -90.0), (180.0, 90.0), (-105.27, 40.01), (179.99, -0.5), (0.0, 0.0)]
    rows = spark.createDataFrame(places, "lon double, lat double").select("lon", "lat", layout.place_key(F.col("lon"), F.col("lat")).alias("k"))
    for lon, lat, key in rows.collect():
        x, y = int((lon + 180) / 360 * (2**31 - 1)), int((lat + 90) / 180 * (2**31 - 1))
        assert key == sum((x >> b & 1) << (2 * b + 1) | (y >> b & 1) << (2 * b) for b in range(31))
    odd = spark.createDataFrame([(None, 1.0), (1.0, 91.0), (float("nan"), 0.0)], "lon double, lat double")
    assert [r[0] for r in odd.select(layout.place_key(F.col("lon"), F.col("lat"))).collect()] == [None] * 3


def test_a_small_circle_reads_few_rows_of_its_day(spark, tmp_path):
    # Made-up posts on an even grid of places, all of one day.
    grid = spark.range(40_000).select(
        (F.col("id") % 200 * 0.1).alias("lon"), (F.floor(F.col("id") / 200) * 0.1).alias("lat"),
        F.timestamp_seconds(F.lit(1000)).alias("timestamp"), F.to_date(F.lit("1970-01-01")).alias("day"),
    )
    layout.write_clustered(grid.repartition(4), str(tmp_path / "grid"))
    area = tables.Area(1, 10.0, 10.0, 30_000.0, 0, 2000)
    counted, read = inspect.collect_with_rows_read(frequency.region_count(spark.read.parquet(str(tmp_path / "grid")), area))
    assert counted[0]["n_tweets"] == frequency.region_count(grid, area).first()[0] > 20
    assert read <= 2500
