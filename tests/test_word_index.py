"""Searches answered from the word index equal those over all posts, and read little."""

import pytest
from pyspark.sql import functions as F

from geopulse.functions.text import Search
from geopulse.operators import frequency, inspect, word_index
from geopulse.operators.posts import post_view
from geopulse.plans import words
from geopulse.sources import tables


@pytest.fixture(scope="module")
def index(spark, sf01):
    return words.build_word_index(spark, sf01)


def test_index_of_made_up_posts(spark):
    rows = [("a", "Snow snow, ICE", ["Snow", "ice-cream", None, ""]), ("b", None, ["snow"]), ("c", "", None)]
    posts = spark.createDataFrame(rows, "doc_id string, text string, hashtags array<string>")
    posts = posts.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("timestamp", "timestamp"), ("lon", "double"), ("lat", "double"))])
    got = sorted(tuple(r)[:4] for r in word_index.word_index(posts).collect())
    assert got == [("ice", "a", 1, 0), ("ice-cream", "a", 0, 1), ("snow", "a", 2, 1), ("snow", "b", 0, 1)]


def test_searches_equal_those_over_all_posts(spark, sf01, index):
    posts = post_view(tables.tweet_docs(spark, sf01))
    areas = {a.area_id: a for a in tables.load_areas(tables.watch_areas(spark, sf01))}
    searches = [s for s in tables.load_searches(tables.watch_words(spark, sf01)) if s.mode == "exact"][:5]
    for area in (areas[1], areas[2]):
        for s in searches:
            assert word_index.word_frequency(index, area, s).first() == frequency.word_frequency(posts, area, s).first(), s


def test_a_search_reads_little_but_its_own_word(spark, sf01, index):
    area = tables.load_area(tables.watch_areas(spark, sf01), 2)
    common = index.groupBy("word").count().orderBy(F.desc("count"), "word").limit(20).collect()[-1]
    _, read = inspect.collect_with_rows_read(word_index.word_frequency(index, area, Search(1, common["word"], "exact", True)))
    assert read <= common["count"] + 1000 < index.count() / 10


def test_only_exact_searches(index):
    with pytest.raises(ValueError):
        word_index.word_frequency(index, tables.Area(1, 0.0, 0.0, 1.0, 0, 1), Search(1, "a", "substring", True))
