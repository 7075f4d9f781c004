"""Region and time filters: the first step of every count.

Parameters become literals, so the interval test is a plain range on the
``timestamp`` column (pushed to Parquet, and to ``day`` partitions when the
table has them) and the circle test starts with a padded bounding box on flat
coordinates before the haversine distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import geo
from geopulse.functions.time import (
    MAX_EPOCH_MILLIS,
    MIN_EPOCH_MILLIS,
    SECONDS_PER_DAY,
)
from geopulse.sources.tables import Area


def clamp_millis(ms: int) -> int:
    return max(MIN_EPOCH_MILLIS, min(MAX_EPOCH_MILLIS, ms))


def interval_predicate(ts: Column, start_s: int, end_s: int, day: Column | None = None) -> Column:
    """``start_s*1000 <= epoch millis of ts <= end_s*1000``, both ends inclusive.

    Written as ``ts >= start`` and ``ts < end + 1 ms`` so that sub-millisecond
    parts cannot sneak past the end, and so both bounds are literals.
    """
    if start_s > end_s:
        return F.lit(False)
    lo_ms, hi_ms = start_s * 1000, end_s * 1000 + 1
    if hi_ms <= MIN_EPOCH_MILLIS or lo_ms > MAX_EPOCH_MILLIS:
        return F.lit(False)
    pred = ts.isNotNull()
    if lo_ms > MIN_EPOCH_MILLIS:
        pred = pred & (ts >= F.timestamp_millis(F.lit(clamp_millis(lo_ms))))
    if hi_ms <= MAX_EPOCH_MILLIS:
        pred = pred & (ts < F.timestamp_millis(F.lit(clamp_millis(hi_ms))))
    if day is not None:
        lo_day = max(start_s, MIN_EPOCH_MILLIS // 1000) // SECONDS_PER_DAY
        hi_day = min(end_s, MAX_EPOCH_MILLIS // 1000) // SECONDS_PER_DAY
        pred = pred & day.between(F.date_from_unix_date(F.lit(lo_day)), F.date_from_unix_date(F.lit(hi_day)))
    return pred


def region_predicate(lon: Column, lat: Column, area: Area) -> Column:
    return geo.within_circle(lon, lat, area.lon, area.lat, area.radius_m)


def within_interval(posts: DataFrame, area: Area) -> DataFrame:
    """Rows whose timestamp lies in the area's closed interval; place ignored."""
    day = F.col("day") if "day" in posts.columns else None
    return posts.where(interval_predicate(F.col("timestamp"), area.start_s, area.end_s, day))


def within_radius(posts: DataFrame, area: Area) -> DataFrame:
    """Rows whose point lies in the area's circle; time ignored."""
    return posts.where(region_predicate(F.col("lon"), F.col("lat"), area))


def with_distance(posts: DataFrame, area: Area) -> DataFrame:
    return posts.withColumn("distance_m", geo.haversine_m(F.col("lon"), F.col("lat"), area.lon, area.lat))


def within_region_time(posts: DataFrame, area: Area) -> DataFrame:
    """Rows inside both the circle and the interval of one area."""
    if area.empty:
        return posts.where(F.lit(False))
    return within_radius(within_interval(posts, area), area)
