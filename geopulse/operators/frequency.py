"""Counts inside one area: posts, word occurrences, and their daily series.

Plan shape: scan -> region and time filter (literal bounds) -> per-row count
-> partial aggregate -> exchange -> final aggregate. Only partial sums cross
the network; the daily series shuffles one row per (map task, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import Search
from geopulse.functions.time import utc_day
from geopulse.operators.filters import within_region_time
from geopulse.operators.matching import occurrences_column, text_count_column, with_normalized, with_tokens
from geopulse.operators.posts import sorted_small
from geopulse.sources.tables import Area


def region_count(posts: DataFrame, area: Area) -> DataFrame:
    """n_tweets: rows inside the area's circle and interval."""
    kept = within_region_time(posts, area)
    return kept.agg(F.count(F.lit(1)).cast("bigint").alias("n_tweets"))


def _day_text(posts: DataFrame):
    day = F.col("day") if "day" in posts.columns else utc_day(F.col("timestamp"))
    return day.cast("string")


def region_count_by_day(posts: DataFrame, area: Area) -> DataFrame:
    """day (yyyy-MM-dd, UTC), n_tweets for days with kept rows, ordered by day."""
    kept = within_region_time(posts, area)
    return (
        kept.groupBy(_day_text(kept).alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_tweets"))
        .transform(lambda d: sorted_small(d, "day"))
    )


def _counted(posts: DataFrame, area: Area, search: Search, text_only: bool) -> DataFrame:
    kept = within_region_time(posts, area)
    tags = search.include_hashtags and not text_only
    frame = with_tokens(with_normalized(kept, tags=tags))
    n = text_count_column(search, True) if text_only else occurrences_column(search, True)
    return frame.select(_day_text(frame).alias("day"), n.alias("n"))


def word_frequency(posts: DataFrame, area: Area, search: Search, text_only: bool = False) -> DataFrame:
    """occurrences: summed per-row counts over rows kept by the area; 0 when none."""
    counted = _counted(posts, area, search, text_only).select("n")
    return counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("occurrences"))


def word_frequency_by_day(posts: DataFrame, area: Area, search: Search, text_only: bool = False) -> DataFrame:
    """day, occurrences per UTC day with kept rows (0 for days without hits), by day."""
    counted = _counted(posts, area, search, text_only)
    return (
        counted.groupBy("day")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("occurrences"))
        .transform(lambda d: sorted_small(d, "day"))
    )
