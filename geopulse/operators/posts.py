"""The flat view of stored posts that region and word queries run on.

A stored post keeps its place as a GeoJSON struct and its hashtags inside
``entities``. Queries need flat ``lon``/``lat`` doubles and a hashtag text
array; this view derives them lazily, so Catalyst prunes every other column of
the scan. A table written by :mod:`geopulse.operators.layout` already holds the
flat columns, and the view then passes them through, which lets the region
test reach the Parquet scan and ``day`` prune partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.geo import point_lat, point_lon
from geopulse.functions.time import utc_day

TAGS_TYPE = T.ArrayType(T.StringType())


def _has_field(df: DataFrame, path: str) -> bool:
    dtype: T.DataType = df.schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return False
        dtype = dtype[part].dataType
        if isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
    return True


def hashtag_texts(df: DataFrame) -> Column:
    """``entities.hashtags[].text`` in stored order; NULL when a level is missing."""
    if "hashtags" in df.columns:
        return F.col("hashtags")
    if _has_field(df, "entities.hashtags.text"):
        return F.col("entities.hashtags.text")
    return F.lit(None).cast(TAGS_TYPE)


def lon_column(df: DataFrame) -> Column:
    return F.col("lon") if "lon" in df.columns else point_lon(F.col("location"))


def lat_column(df: DataFrame) -> Column:
    return F.col("lat") if "lat" in df.columns else point_lat(F.col("location"))


def day_column(df: DataFrame) -> Column:
    return F.col("day") if "day" in df.columns else utc_day(F.col("timestamp"))


def post_view(docs: DataFrame, with_tags: bool = True, with_day: bool = False) -> DataFrame:
    """doc_id, text, [hashtags], timestamp, lon, lat, [day] of stored posts.

    ``day`` is included when the input stores it (a partition column) or when
    asked for; stored columns are passed through untouched.
    """
    cols = [F.col("doc_id"), F.col("text"), F.col("timestamp")]
    if with_tags:
        cols.append(hashtag_texts(docs).alias("hashtags"))
    cols += [lon_column(docs).alias("lon"), lat_column(docs).alias("lat")]
    if with_day or "day" in docs.columns:
        cols.append(day_column(docs).alias("day"))
    return docs.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the session's parallelism when the input has fewer partitions.

    Costly per-row work (normalization, the area test) then uses every core
    even when a small input arrives in a few large row groups. Inputs that
    already have enough partitions, as any large table does, pass unchanged,
    so no shuffle is added at scale. Streaming frames pass unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Order a small aggregate (one row per day or per area) in a single task.

    A global ``orderBy`` samples its input to pick range bounds, an extra job;
    a per-day or per-area result is tiny, so it is gathered into one partition
    and sorted there instead; the aggregation before it stays parallel. Use only on outputs whose size is bounded by the
    number of groups, never on rows of posts.
    """
    return df.repartition(1).sortWithinPartitions(*order)
