"""Spherical-cap membership as Column expressions.

A region is a circle on a sphere of radius 6,378,100 m, given by a centre in
degrees and a radius in metres. Membership uses the haversine distance and is
guarded by a padded bounding box on plain ``lon``/``lat`` columns, so that a
Parquet scan of a table with flat coordinates can skip row groups by min/max
statistics before any trigonometry runs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres on which circle membership is defined.
EARTH_RADIUS_M = 6378100.0

# Relative and absolute padding of the bounding box, in degrees, so that
# rounding never rejects a point the exact distance test keeps.
_BOX_PAD_REL = 1e-9
_BOX_PAD_ABS = 1e-9


def point_lon(point: Column) -> Column:
    """First item of a GeoJSON point's ``coordinates`` array, NULL when missing."""
    return F.get(point.getField("coordinates"), 0)


def point_lat(point: Column) -> Column:
    """Second item of a GeoJSON point's ``coordinates`` array, NULL when missing."""
    return F.get(point.getField("coordinates"), 1)


def make_point(lon: Column, lat: Column) -> Column:
    """A GeoJSON point struct ``{type: 'Point', coordinates: [lon, lat]}``."""
    return F.struct(
        F.lit("Point").alias("type"),
        F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"),
    )


def valid_point(lon: Column, lat: Column) -> Column:
    """Both coordinates present and inside [-180, 180] x [-90, 90]; NaN is invalid."""
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )


def haversine_m(lon: Column, lat: Column, lon0, lat0) -> Column:
    """Great-circle distance in metres between (lon, lat) and (lon0, lat0).

    ``lon0``/``lat0`` may be Python floats (folded into literals) or Columns.
    """
    lon0c = lon0 if isinstance(lon0, Column) else F.lit(float(lon0))
    lat0c = lat0 if isinstance(lat0, Column) else F.lit(float(lat0))
    half_dlat = F.radians(lat - lat0c) / 2.0
    half_dlon = F.radians(lon - lon0c) / 2.0
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat0c)) * F.cos(F.radians(lat)) * F.pow(
        F.sin(half_dlon), 2
    )
    return 2.0 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


@dataclass(frozen=True)
class Box:
    """Latitude band plus zero, one or two longitude ranges (None = any longitude)."""

    lat_min: float
    lat_max: float
    lon_ranges: tuple[tuple[float, float], ...] | None


def bounding_box(lon0: float, lat0: float, radius_m: float) -> Box | None:
    """Padded box containing the cap, or None when the cap covers the sphere.

    The latitude band is ``lat0 +- delta``. The longitude half-width is
    ``asin(sin(delta) / cos(lat0))``; it is dropped when the cap reaches a pole
    and split in two when it crosses the antimeridian.
    """
    delta = radius_m / EARTH_RADIUS_M
    if delta >= math.pi:
        return None
    ddeg = math.degrees(delta)
    pad = ddeg * _BOX_PAD_REL + _BOX_PAD_ABS
    lat_min = lat0 - ddeg - pad
    lat_max = lat0 + ddeg + pad
    if lat_max >= 90.0 or lat_min <= -90.0:
        return Box(max(lat_min, -90.0), min(lat_max, 90.0), None)
    ratio = math.sin(delta) / math.cos(math.radians(lat0))
    if ratio >= 1.0:
        return Box(lat_min, lat_max, None)
    half = math.degrees(math.asin(ratio))
    half = half + half * _BOX_PAD_REL + _BOX_PAD_ABS
    lo, hi = lon0 - half, lon0 + half
    if lo < -180.0 and hi > 180.0:
        ranges = None
    elif lo < -180.0:
        ranges = ((-180.0, hi), (lo + 360.0, 180.0))
    elif hi > 180.0:
        ranges = ((lo, 180.0), (-180.0, hi - 360.0))
    else:
        ranges = ((lo, hi),)
    return Box(lat_min, lat_max, ranges)


def box_predicate(lon: Column, lat: Column, box: Box) -> Column:
    """Column test for a Box; plain comparisons, so Parquet can push them down."""
    pred = lat.between(box.lat_min, box.lat_max)
    if box.lon_ranges is not None:
        lon_pred = None
        for lo, hi in box.lon_ranges:
            part = lon.between(lo, hi)
            lon_pred = part if lon_pred is None else (lon_pred | part)
        pred = pred & lon_pred
    return pred


def within_circle(lon: Column, lat: Column, lon0: float, lat0: float, radius_m) -> Column:
    """True when (lon, lat) is a valid point within ``radius_m`` metres of the centre.

    The rim counts as inside. A NULL or NaN radius keeps nothing. A radius of
    half the circumference or more keeps every valid point.
    """
    if radius_m is None or (isinstance(radius_m, float) and math.isnan(radius_m)):
        return F.lit(False)
    radius_m = float(radius_m)
    valid = valid_point(lon, lat)
    if radius_m >= math.pi * EARTH_RADIUS_M:
        return valid
    box = bounding_box(lon0, lat0, radius_m)
    pred = valid
    if box is not None:
        pred = pred & box_predicate(lon, lat, box)
    return pred & (haversine_m(lon, lat, lon0, lat0) <= F.lit(radius_m))
