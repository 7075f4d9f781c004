"""Posts and authors by day and map cell at nested zoom levels, for heat maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import valid_point
from geopulse.functions.time import utc_day

FINEST_LEVEL = 14


def _cell(part: Column) -> Column:
    """Column or row of the finest level for a share of the map's width or height."""
    cells = 1 << FINEST_LEVEL
    return F.least(F.floor(part * cells), F.lit(cells - 1)).cast("int")


def post_density(posts: DataFrame) -> DataFrame:
    """level, x, y, day, n_tweets, n_authors for posts (user_id, timestamp, lon, lat).

    A level has 2**level columns and rows of equal width in degrees. Posts are first
    summed by finest cell, day and author, so that a busy account or place is one
    row before it is counted at all levels; a coarser cell is the finer one's upper bits.
    """
    lon, lat = F.col("lon"), F.col("lat")
    kept = posts.where(F.col("timestamp").isNotNull() & valid_point(lon, lat))
    finest = kept.select(
        _cell((lon + 180.0) / 360.0).alias("x"), _cell((lat + 90.0) / 180.0).alias("y"), utc_day(F.col("timestamp")).alias("day"), "user_id"
    )
    finest = finest.groupBy("x", "y", "day", "user_id").agg(F.count("*").alias("n"))
    levels = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
    coarser = lambda c: F.expr(f"shiftright({c}, {FINEST_LEVEL} - level)").alias(c)
    authors = levels.select("level", coarser("x"), coarser("y"), "day", "user_id", "n").groupBy("level", "x", "y", "day", "user_id")
    return authors.agg(F.sum("n").alias("n")).groupBy("level", "x", "y", "day").agg(
        F.sum("n").cast("bigint").alias("n_tweets"), F.count("user_id").alias("n_authors")
    )
