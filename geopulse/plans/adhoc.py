"""Counts for a circle, interval and word given as arguments rather than saved rows.

These take a posts table path (the stored table, or one in the day-and-place
layout) and the options of a one-off question: the circle as (lon, lat,
radius_m), the closed interval as epoch seconds, and for words the match
options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import frequency
from geopulse.operators.posts import post_view
from geopulse.sources.tables import Area, make_search


def _area(lon: float, lat: float, radius_m: float | None, start_s: int, end_s: int) -> Area:
    radius = None if radius_m is None else float(radius_m)
    return Area(None, float(lon), float(lat), radius, int(start_s), int(end_s))


def count_region(
    spark: SparkSession, posts_path: str, lon: float, lat: float, radius_m: float, start_s: int, end_s: int
) -> DataFrame:
    """n_tweets: posts inside the circle and the closed interval."""
    posts = post_view(spark.read.parquet(posts_path), with_tags=False)
    return frequency.region_count(posts, _area(lon, lat, radius_m, start_s, end_s))


def count_word(
    spark: SparkSession,
    posts_path: str,
    word: str,
    radius_m: float,
    lon: float,
    lat: float,
    start_s: int,
    end_s: int,
    include_hashtags: bool = True,
    regex: bool = False,
    match_type: str = "exact",
) -> DataFrame:
    """occurrences of the word in the text (and hashtags) of posts inside the circle and interval."""
    search = make_search(spark, word, match_type, regex, include_hashtags)
    posts = post_view(spark.read.parquet(posts_path), with_tags=include_hashtags)
    return frequency.word_frequency(posts, _area(lon, lat, radius_m, start_s, end_s), search)


def count_word_by_day(
    spark: SparkSession,
    posts_path: str,
    word: str,
    radius_m: float,
    lon: float,
    lat: float,
    start_s: int,
    end_s: int,
    include_hashtags: bool = True,
    regex: bool = False,
    match_type: str = "exact",
) -> DataFrame:
    """day, occurrences: the same count per UTC day with kept posts, ordered by day."""
    search = make_search(spark, word, match_type, regex, include_hashtags)
    posts = post_view(spark.read.parquet(posts_path), with_tags=include_hashtags)
    return frequency.word_frequency_by_day(posts, _area(lon, lat, radius_m, start_s, end_s), search)
