"""Table layouts that make time and circle lookups read little data.

The flat query table holds ``lon``/``lat`` doubles and a ``day`` partition
column. Rows are rebalanced by day (adaptive execution splits a busy day over
several tasks and sizes the files, so no day lands whole in one task) and
sorted within each task by day and by a Z-order curve over longitude and latitude,
so rows that follow each other are near each other both ways. Parquet keeps the
least and greatest values of every row group and page, and skips those outside a
circle's bounding box, while ``day`` prunes whole folders. Unlike a range
repartition, this needs no sampling pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.operators.posts import day_column, hashtag_texts, lat_column, lon_column
from geopulse.sources.sinks import write_parquet

# Most rows of a Parquet page, the least that a reader can skip. Files grow by about
# a twelfth against pages of any length.
PAGE_ROWS = 250


def with_flat_place_and_day(docs: DataFrame) -> DataFrame:
    """All input columns plus lon, lat (items 1 and 2 of location) and UTC day."""
    extra = {}
    if "lon" not in docs.columns:
        extra["lon"] = lon_column(docs)
    if "lat" not in docs.columns:
        extra["lat"] = lat_column(docs)
    if "day" not in docs.columns:
        extra["day"] = day_column(docs)
    return docs.withColumns(extra) if extra else docs


def canonical_posts(docs: DataFrame) -> DataFrame:
    """doc_id, id, text, hashtags, timestamp, lon, lat, day of stored posts."""
    return docs.select(
        "doc_id",
        "id",
        "text",
        hashtag_texts(docs).alias("hashtags"),
        "timestamp",
        lon_column(docs).alias("lon"),
        lat_column(docs).alias("lat"),
        day_column(docs).alias("day"),
    )


def _spread_bits(value: Column) -> Column:
    """A zero bit before each of the lower 31 bits."""
    for shift in (16, 8, 4, 2, 1):
        # Groups of ``shift`` ones, as far apart as they are wide.
        mask = sum(((1 << shift) - 1) << at for at in range(0, 63, 2 * shift)) & (2**63 - 1)
        value = F.shiftleft(value, shift).bitwiseOR(value).bitwiseAND(F.lit(mask))
    return value


def place_key(lon: Column, lat: Column) -> Column:
    """Place on a Z-order curve: the bits of longitude and latitude in turn."""
    steps = float(2**31 - 1)
    x, y = (F.floor(part * steps) for part in ((lon + 180.0) / 360.0, (lat + 90.0) / 180.0))
    within = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    return F.when(within, F.shiftleft(_spread_bits(x), 1).bitwiseOR(_spread_bits(y)))


def clustered(df: DataFrame) -> DataFrame:
    """Rebalance rows by day and sort them by day and place; rows without a usable place come first."""
    return df.hint("rebalance", "day").sortWithinPartitions(F.col("day"), place_key(F.col("lon"), F.col("lat")))


def write_clustered(df: DataFrame, path: str) -> None:
    """Write a table with lon, lat and day, partitioned by day and laid out by place."""
    write_parquet(clustered(df), path, partition_by=["day"], page_rows=PAGE_ROWS)
