"""All-areas and all-searches jobs against one-area, one-search jobs run one by one."""

import os
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from geopulse.functions.text import Search
from geopulse.operators import batch, frequency
from geopulse.operators.matching import with_normalized, with_tokens
from geopulse.operators.posts import post_view
from geopulse.sources import tables
from geopulse.sources.sinks import session_conf


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    docs = tables.tweet_docs(spark, sf001)
    areas_df = tables.watch_areas(spark, sf001)
    areas = tables.load_areas(areas_df)
    searches = tables.load_searches(tables.watch_words(spark, sf001))
    return post_view(docs), areas_df, areas, searches


def test_region_count_batch(inputs):
    posts, areas_df, areas, _ = inputs
    got = {r["area_id"]: r["n_tweets"] for r in batch.region_count_batch(posts, areas_df, areas).collect()}
    assert set(got) == {a.area_id for a in areas}
    for a in areas:
        assert got[a.area_id] == frequency.region_count(posts, a).first()["n_tweets"], a


def test_word_frequency_batch_and_daily(inputs):
    posts, areas_df, areas, searches = inputs
    picked_areas = [a for a in areas if a.area_id in (1, 2, 5, 11, 14)]
    picked = [s for s in searches if s.word_id in (1, 2, 3, 5, 8, 9, 13, 15, 19, 21)]
    totals = {
        (r["area_id"], r["word_id"]): r["occurrences"]
        for r in batch.word_frequency_batch(posts, areas_df.where(F.col("area_id").isin([a.area_id for a in picked_areas])), picked_areas, picked).collect()
    }
    assert len(totals) == len(picked_areas) * len(picked)
    daily = batch.word_frequency_by_day_batch(posts, picked_areas, picked)
    sums = {(r["area_id"], r["word_id"]): r["s"] for r in daily.groupBy("area_id", "word_id").agg(F.sum("occurrences").alias("s")).collect()}
    for a in picked_areas:
        for s in picked:
            one = frequency.word_frequency(posts, a, s).first()["occurrences"]
            assert totals[(a.area_id, s.word_id)] == one, (a.area_id, s.word_id)
            assert sums.get((a.area_id, s.word_id), 0) == one


@pytest.mark.parametrize("by_day", [False, True])
def test_joined_searches_give_the_same_totals(spark, inputs, monkeypatch, by_day):
    posts, areas_df, areas, searches = inputs

    def count(areas, searches):
        found = batch.word_frequency_by_day_batch(posts, areas, searches) if by_day else batch.word_frequency_batch(posts, areas_df, areas, searches)
        return sorted(map(tuple, found.collect()))

    columns = count(areas, searches)
    monkeypatch.setattr(tables, "MAX_LISTED", 5)
    table = tables.searches_for_all(tables.watch_words(spark, os.path.dirname(areas_df.inputFiles()[0])))
    assert {tuple(r)[:4] for r in table.drop("valid").collect()} == {(s.word_id, s.word, s.mode, s.include_hashtags) for s in searches}
    assert count(tables.areas_for_all(areas_df), table) == columns
    monkeypatch.setattr(batch, "MAX_SEARCH_COLUMNS", 5)
    assert count(areas, searches) == columns


def test_a_thousand_searches_in_one_pass(spark, inputs):
    posts, areas_df, areas, _ = inputs
    area = next(a for a in areas if a.area_id == 2)
    tokens = with_tokens(with_normalized(posts, tags=False)).select(F.explode("norm_tokens").alias("t")).distinct()
    words = [r["t"] for r in tokens.orderBy(F.xxhash64("t")).limit(600).collect()]
    searches = [Search(i, w[: 1 + i % 9] if i % 2 else w, "substring" if i % 2 else "exact", i % 3 > 0) for i, w in enumerate(words * 3)]
    found = batch.word_frequency_batch(posts, areas_df.where("area_id = 2"), [area], searches)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [doc_id") <= 1
    got = {r["word_id"]: r["occurrences"] for r in found.collect()}
    assert len(got) == len(searches) > 1000 and sum(got.values()) > 0
    for s in sorted(searches, key=lambda s: -got[s.word_id])[:6] + searches[:6]:
        assert got[s.word_id] == frequency.word_frequency(posts, area, s).first()["occurrences"], s


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_areas_are_joined_on_cells(spark, inputs, threshold):
    posts, areas_df, areas, _ = inputs
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = batch.region_count_batch(posts, areas_df, areas)
        assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()
        got = {r["area_id"]: r["n_tweets"] for r in joined.collect()}
    assert got == {a.area_id: frequency.region_count(posts, a).first()["n_tweets"] for a in areas}


def test_an_area_touches_few_cells_each_once(spark, inputs):
    _, _, areas, _ = inputs
    cells = batch.area_cells(batch.area_parameters(spark, areas))
    keys = cells.select("area_id", "cell_lat", "cell_lon")
    assert keys.distinct().count() == keys.count()
    assert keys.groupBy("area_id").count().agg(F.max("count")).first()[0] <= 8


def test_more_than_ten_thousand_areas(spark, inputs):
    posts, _, _, _ = inputs
    # Made-up circles on a grid that covers the hot region many times over.
    areas = [
        tables.Area(i, -106.0 + (i % 110) * 0.02, 39.0 + (i // 110) * 0.02, 1500.0 * (1 + i % 3), 0, 2**63 - 1)
        for i in range(11_000)
    ]
    areas_df = spark.createDataFrame([(*astuple(a)[:4], 0, 2**62) for a in areas], "area_id long, lon double, lat double, radius_m double, start_s long, end_s long")
    got = {r["area_id"]: r["n_tweets"] for r in batch.region_count_batch(posts, areas_df, areas).collect()}
    assert tables.areas_for_all(areas_df) is areas_df
    assert got == {r["area_id"]: r["n_tweets"] for r in batch.region_count_batch(posts, areas_df, areas_df).collect()}
    assert len(got) == len(areas) and sum(got.values()) > 0
    busiest = sorted(areas, key=lambda a: -got[a.area_id])[:3]
    assert all(got[a.area_id] == frequency.region_count(posts, a).first()["n_tweets"] for a in [*busiest, areas[0]])
