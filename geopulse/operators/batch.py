"""Counts for every saved area (and every saved search) in one pass over the posts.

Membership is an equi-join of posts and areas on grid cells, followed by the
exact circle and interval test. Every area uses cells about as large as its
bounding box, so it touches only a few of them whatever its size, and a post
looks itself up once for each cell size in use. Work per post thus grows with
the areas near it, not with all areas.

Word counts for all searches are computed per post before the join, once per
post however many areas contain it; the join then only carries the counts to the
areas, where they are summed. A few searches are a column each; more are joined
as a table (:mod:`geopulse.operators.many_searches`).

Areas are a list, whose values become part of the plan, or a table of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import geo
from geopulse.functions.text import EXACT, Search, count_equal
from geopulse.functions.time import SECONDS_PER_DAY, utc_day
from geopulse.operators.filters import clamp_millis, interval_predicate
from geopulse.operators.matching import occurrences_column, with_normalized, with_tokens
from geopulse.operators.many_searches import search_hits
from geopulse.operators.posts import spread
from geopulse.sources.tables import AREA_COLUMNS, Area, area_from_row

# Most areas whose boxes are also applied as one prefilter before the join.
MAX_PREFILTER_AREAS = 64
# Sizes of grid cells in degrees; one cell of the last size holds the whole sphere.
CELL_SIZES = (0.1, 2.0, 40.0, 800.0)
# Most rows of a driver-side table built as one JVM literal.
MAX_LITERAL_ROWS = 1000
# Most (area, search) result rows broadcast when filling in zero counts.
MAX_BROADCAST_RESULTS = 1_000_000
# Most searches that are a column each, so that the projection stays small.
MAX_SEARCH_COLUMNS = 64

PARAM_SCHEMA = (
    "area_id bigint, start_ms bigint, end_ms bigint, lat_min double, lat_max double, "
    "lon1_lo double, lon1_hi double, lon2_lo double, lon2_hi double, "
    "lon0 double, lat0 double, radius_m double, whole boolean"
)


def _covers_sphere(area: Area) -> bool:
    return float(area.radius_m) >= math.pi * geo.EARTH_RADIUS_M


def _box(area: Area) -> geo.Box | None:
    return None if _covers_sphere(area) else geo.bounding_box(area.lon, area.lat, float(area.radius_m))


def area_parameters(spark: SparkSession, areas: list[Area] | DataFrame) -> DataFrame:
    """One row of test parameters per area that can keep rows.

    A table of areas is worked out by Spark's tasks, so it never is on the driver.
    """
    if isinstance(areas, DataFrame):
        names = [part.split()[0] for part in PARAM_SCHEMA.split(", ")]

        def work_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = frame.astype(object).where(frame.notna(), None).to_dict("records")
                yield pd.DataFrame(area_parameter_rows(list(map(area_from_row, rows))), columns=names)

        return areas.select(*AREA_COLUMNS).mapInPandas(work_out, PARAM_SCHEMA)
    rows = area_parameter_rows(areas)
    if len(rows) <= MAX_LITERAL_ROWS:
        return literal_table(spark, rows, PARAM_SCHEMA)
    return spark.createDataFrame(rows, PARAM_SCHEMA)


def area_parameter_rows(areas: list[Area]) -> list[tuple]:
    rows = []
    for a in areas:
        if a.empty:
            continue
        box = _box(a)
        lat_min, lat_max = (-90.0, 90.0) if box is None else (box.lat_min, box.lat_max)
        ranges = ((-180.0, 180.0),) if box is None or box.lon_ranges is None else box.lon_ranges
        (lo1, hi1), (lo2, hi2) = ranges[0], (ranges[1] if len(ranges) > 1 else (1.0, -1.0))
        rows.append(
            (a.area_id, clamp_millis(a.start_s * 1000), clamp_millis(a.end_s * 1000), lat_min, lat_max, lo1, hi1, lo2, hi2,
             float(a.lon), float(a.lat), float(a.radius_m), _covers_sphere(a))
        )
    return rows


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of driver-side values as a JVM literal (no Python tasks to read it)."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    types = [part.strip().split(" ", 1)[1] for part in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, n, t in zip(row, names, types)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _keeps(p: dict[str, Column], lon: Column, lat: Column, ms: Column) -> Column:
    """The exact circle-and-interval test of a post against one area's parameters."""
    in_time = ms.between(p["start_ms"], p["end_ms"])
    in_box = lat.between(p["lat_min"], p["lat_max"]) & (
        lon.between(p["lon1_lo"], p["lon1_hi"]) | lon.between(p["lon2_lo"], p["lon2_hi"])
    )
    near = p["whole"] | (geo.haversine_m(lon, lat, p["lon0"], p["lat0"]) <= p["radius_m"])
    return in_time & in_box & near


def prefilter(posts: DataFrame, areas: list[Area] | DataFrame) -> DataFrame:
    """Posts that some area could keep: valid point, inside the union of intervals
    (pushed to the scan) and, for a modest number of areas, of boxes."""
    if isinstance(areas, DataFrame):
        can_keep = areas.where(F.col("radius_m").isNotNull() & ~F.isnan("radius_m") & (F.col("start_s") <= F.col("end_s")))
        start, end = can_keep.agg(F.min("start_s"), F.max("end_s")).first()
        # An area that covers the sphere stands for them all.
        areas = [] if start is None else [Area(None, 0.0, 0.0, 2 * math.pi * geo.EARTH_RADIUS_M, start, end)]
    live = [a for a in areas if not a.empty]
    if not live:
        return posts.where(F.lit(False))
    lon, lat = F.col("lon"), F.col("lat")
    day = F.col("day") if "day" in posts.columns else None
    span = interval_predicate(F.col("timestamp"), min(a.start_s for a in live), max(a.end_s for a in live), day)
    pred = span & geo.valid_point(lon, lat)
    if len(live) <= MAX_PREFILTER_AREAS:
        boxes = None
        for a in live:
            box = _box(a)
            test = F.lit(True) if box is None else geo.box_predicate(lon, lat, box)
            boxes = test if boxes is None else (boxes | test)
        pred = pred & boxes
    return posts.where(pred)


def _cell(value: Column, size: Column) -> Column:
    return F.floor((value + F.lit(180.0)) / size).cast("int")


def _cell_size() -> Column:
    """The smallest cell size that is at least the longer side of an area's box."""
    width = F.greatest(
        F.col("lat_max") - F.col("lat_min"), F.col("lon1_hi") - F.col("lon1_lo"), F.col("lon2_hi") - F.col("lon2_lo")
    )
    size = F.lit(CELL_SIZES[-1])
    for smaller in reversed(CELL_SIZES[:-1]):
        size = F.when(width <= smaller, F.lit(smaller)).otherwise(size)
    return size


def area_cells(params: DataFrame) -> DataFrame:
    """The parameter table with a row for each grid cell an area's box touches.

    A box touches at most two cells each way. The two longitude ranges of an
    area split at the antimeridian can share a cell, which is kept once.
    """
    size = F.col("cell_size")

    def touched(low: str, high: str) -> Column:
        cells = F.sequence(_cell(F.col(low), size), _cell(F.col(high), size))
        return F.when(F.col(low) <= F.col(high), cells).otherwise(F.array().cast("array<int>"))

    lon_cells = F.array_union(touched("lon1_lo", "lon1_hi"), touched("lon2_lo", "lon2_hi"))
    sized = params.withColumn("cell_size", _cell_size())
    return sized.withColumn("cell_lat", F.explode(touched("lat_min", "lat_max"))).withColumn("cell_lon", F.explode(lon_cells))


def area_pairs(posts: DataFrame, areas: list[Area] | DataFrame) -> DataFrame:
    """One row per (post, area keeping it): the post's columns plus ``area_id``.

    ``posts`` needs ``timestamp``, ``lon`` and ``lat``; apply :func:`prefilter`
    first to cut rows no area keeps.
    """
    params = area_parameters(posts.sparkSession, areas)
    cells = area_cells(params).alias("_p")
    sizes = F.explode(F.array(*map(F.lit, CELL_SIZES))).alias("_size")
    keyed = posts.select("*", F.unix_millis(F.col("timestamp")).alias("_ms"), sizes).alias("_q")
    on = (
        (F.col("_q._size") == F.col("_p.cell_size"))
        & (_cell(F.col("_q.lat"), F.col("_q._size")) == F.col("_p.cell_lat"))
        & (_cell(F.col("_q.lon"), F.col("_q._size")) == F.col("_p.cell_lon"))
    )
    p = {name: F.col(f"_p.{name}") for name in params.columns}
    joined = keyed.join(cells, on & _keeps(p, F.col("_q.lon"), F.col("_q.lat"), F.col("_q._ms")))
    return joined.select(*[F.col(f"_q.{c}") for c in posts.columns], F.col("_p.area_id").alias("area_id"))


def _day(posts: DataFrame) -> Column:
    return F.col("day") if "day" in posts.columns else utc_day(F.col("timestamp"))


def region_count_batch(posts: DataFrame, areas_df: DataFrame, areas: list[Area] | DataFrame) -> DataFrame:
    """area_id, n_tweets for every saved area, 0 for areas keeping nothing."""
    keep_cols = ["timestamp", "lon", "lat"] + (["day"] if "day" in posts.columns else [])
    pairs = area_pairs(prefilter(posts.select(*keep_cols), areas), areas)
    counts = pairs.groupBy("area_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    all_areas = areas_df.select(F.col("area_id").cast("bigint").alias("area_id"))
    if isinstance(areas, list) and len(areas) <= MAX_BROADCAST_RESULTS:
        counts = F.broadcast(counts)
    return all_areas.join(counts, "area_id", "left").select(
        "area_id", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n_tweets")
    )


SEARCH_SCHEMA = "word_id bigint, word string, mode string, include_hashtags boolean, valid boolean"


def _with_each_word(frame: DataFrame, searches: list[Search] | DataFrame) -> DataFrame:
    """``frame`` once for every search, as results name every pair."""
    if isinstance(searches, DataFrame):
        return frame.crossJoin(searches.select("word_id"))
    return frame.withColumn("word_id", F.explode(F.array(*[F.lit(s.word_id).cast("bigint") for s in searches])))


def _joined_sums(posts: DataFrame, areas: list[Area] | DataFrame, searches: DataFrame, by_day: bool) -> DataFrame:
    """Occurrences where there are any and, by day, 0 for the other days on which an area keeps posts."""
    candidates = spread(prefilter(posts, areas)).withColumn("day", _day(posts).cast("string"))
    keep, group = ["timestamp", "lon", "lat", "day"], ["area_id", "day"] if by_day else ["area_id"]
    hits = area_pairs(search_hits(candidates, searches, keep), areas)
    sums = hits.groupBy(*group, "word_id").agg(F.sum("n").cast("bigint").alias("occurrences"))
    if not by_day:
        return sums
    days = area_pairs(candidates.select(*keep), areas).select(*group).distinct()
    sums = _with_each_word(days, searches).join(sums, [*group, "word_id"], "left")
    return sums.withColumn("occurrences", F.coalesce("occurrences", F.lit(0).cast("bigint")))


def _occurrence_sums(
    posts: DataFrame, areas: list[Area] | DataFrame, searches: list[Search] | DataFrame, by_day: bool
) -> DataFrame:
    if isinstance(searches, list) and len(searches) > MAX_SEARCH_COLUMNS:
        rows = [(s.word_id, s.word, s.mode, s.include_hashtags, s.valid) for s in searches]
        searches = posts.sparkSession.createDataFrame(rows, SEARCH_SCHEMA)
    if isinstance(searches, DataFrame):
        return _joined_sums(posts, areas, searches, by_day)
    candidates = spread(prefilter(posts, areas))
    tags = any(s.include_hashtags for s in searches)
    frame = with_exact_hits(with_tokens(with_normalized(candidates, tags=tags)), searches, tags)
    counts = {f"n{i}": _count(s, frame) for i, s in enumerate(searches)}
    keys = ["timestamp", "lon", "lat"]
    extra = [_day(frame).cast("string").alias("day")] if by_day else []
    counted = frame.select(*keys, *extra, *[c.alias(k) for k, c in counts.items()])
    pairs = area_pairs(counted, areas)
    group = ["area_id", "day"] if by_day else ["area_id"]
    sums = pairs.groupBy(*group).agg(*[F.sum(k).alias(k) for k in counts])
    per_word = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(s.word_id).cast("bigint").alias("word_id"),
                    F.col(f"n{i}").cast("bigint").alias("occurrences"),
                )
                for i, s in enumerate(searches)
            ]
        )
    )
    return sums.select(*group, per_word)


def with_exact_hits(frame: DataFrame, searches: list[Search], tags: bool) -> DataFrame:
    """Add the tokens (and tags) equal to any exact search word, found in one pass.

    Each exact search then counts its word in these few hits instead of
    scanning all tokens again.
    """
    words = sorted({s.word for s in searches if s.mode == EXACT})
    if len(words) < 2:
        return frame
    cols = {"_exact_tokens": F.filter("norm_tokens", lambda t: t.isin(words))}
    if tags:
        cols["_exact_tags"] = F.filter("norm_tags", lambda h: h.isin(words))
    return frame.withColumns(cols)


def _count(search: Search, frame: DataFrame) -> Column:
    if search.mode != EXACT or "_exact_tokens" not in frame.columns:
        return occurrences_column(search, tokens_column=True)
    n = count_equal(F.col("_exact_tokens"), search.word)
    if search.include_hashtags:
        n = n + count_equal(F.col("_exact_tags"), search.word)
    return n


def word_frequency_batch(posts: DataFrame, areas_df: DataFrame, areas: list[Area] | DataFrame, searches: list[Search] | DataFrame) -> DataFrame:
    """area_id, word_id, occurrences for every (area, search) pair, 0 when nothing counts."""
    if searches == []:
        return posts.sparkSession.createDataFrame([], "area_id bigint, word_id bigint, occurrences bigint")
    sums = _occurrence_sums(posts, areas, searches, by_day=False)
    grid = _with_each_word(areas_df.select(F.col("area_id").cast("bigint").alias("area_id")), searches)
    if isinstance(areas, list) and isinstance(searches, list) and len(areas) * len(searches) <= MAX_BROADCAST_RESULTS:
        sums = F.broadcast(sums)
    return grid.join(sums, ["area_id", "word_id"], "left").select(
        "area_id", "word_id", F.coalesce(F.col("occurrences"), F.lit(0).cast("bigint")).alias("occurrences")
    )


def word_frequency_by_day_batch(posts: DataFrame, areas: list[Area] | DataFrame, searches: list[Search] | DataFrame) -> DataFrame:
    """area_id, word_id, day, occurrences for every day an area keeps rows."""
    if searches == []:
        return posts.sparkSession.createDataFrame([], "area_id bigint, word_id bigint, day string, occurrences bigint")
    sums = _occurrence_sums(posts, areas, searches, by_day=True)
    return sums.select("area_id", "word_id", "day", "occurrences")


def word_frequency_every_day_batch(
    posts: DataFrame, areas_df: DataFrame, areas: list[Area] | DataFrame, searches: list[Search] | DataFrame
) -> DataFrame:
    """The daily series of every pair without gaps: days on which nothing counts are 0.

    An area's days are those of its interval, ends included, between the first
    and the last day of all posts, as intervals may be open-ended.
    """
    counted = word_frequency_by_day_batch(posts, areas, searches)
    first, last = posts.agg(
        *[F.unix_date(utc_day(end("timestamp"))).cast("bigint") for end in (F.min, F.max)]
    ).first()
    if first is None or searches == []:
        return counted.where(F.lit(False))
    start = F.greatest("start_s", F.lit(first * SECONDS_PER_DAY))
    end = F.least("end_s", F.lit((last + 1) * SECONDS_PER_DAY - 1))
    days = F.sequence(*[F.floor(s / SECONDS_PER_DAY).cast("int") for s in (start, end)])
    inside = (F.col("start_s") <= F.col("end_s")) & (start <= end)
    grid = areas_df.select(F.col("area_id").cast("bigint").alias("area_id"), F.explode(F.when(inside, days)).alias("day"))
    grid = _with_each_word(grid.withColumn("day", F.date_from_unix_date("day").cast("string")), searches)
    return grid.join(counted, ["area_id", "word_id", "day"], "left").select(
        "area_id", "word_id", "day", F.coalesce("occurrences", F.lit(0).cast("bigint")).alias("occurrences")
    )
