"""Readers for the stored post table and the saved areas and searches.

Tables are Parquet datasets named ``<name>.parquet`` under a data folder. Saved
areas and searches are small dimension tables; single-query jobs read one row
of them and turn it into literals, so the region and time tests reach the scan
as plain comparisons. Any collect here is guarded by a row limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.text import EXACT, REGEX, SUBSTRING, Search, normalize_text, normalize_value, resolve_mode

TWEET_DOCS = "tweet_docs"
TWEET_LINES = "tweet_lines"
WATCH_AREAS = "watch_areas"
WATCH_WORDS = "watch_words"

# Most rows of a saved-areas or saved-searches table that jobs may bring to the
# driver (an area is about 100 bytes, a search a short word): 10 MB at most.
MAX_COLLECTED_PARAMETERS = 100_000
# Most areas and searches that the jobs for all of them take as lists; beyond it
# they stay tables.
MAX_LISTED = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tweet_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TWEET_DOCS)


def tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TWEET_LINES)


def watch_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WATCH_AREAS)


def watch_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WATCH_WORDS)


@dataclass(frozen=True)
class Area:
    """A circle and a closed interval of epoch seconds."""

    area_id: int | None
    lon: float
    lat: float
    radius_m: float | None
    start_s: int
    end_s: int

    @property
    def empty(self) -> bool:
        """True when no row can be kept: no radius or a reversed interval."""
        no_radius = self.radius_m is None or math.isnan(self.radius_m)
        return no_radius or self.start_s > self.end_s


def collect_bounded(df: DataFrame, limit: int = MAX_COLLECTED_PARAMETERS) -> list:
    """Collect a small table, failing instead of pulling an unbounded one."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"parameter table has more than {limit} rows")
    return rows


def area_from_row(row) -> Area:
    radius = row["radius_m"]
    return Area(
        area_id=row["area_id"],
        lon=float(row["lon"]),
        lat=float(row["lat"]),
        radius_m=None if radius is None else float(radius),
        start_s=int(row["start_s"]),
        end_s=int(row["end_s"]),
    )


AREA_COLUMNS = ["area_id", "lon", "lat", "radius_m", "start_s", "end_s"]


def load_areas(areas: DataFrame) -> list[Area]:
    return [area_from_row(r) for r in collect_bounded(areas.select(*AREA_COLUMNS).orderBy("area_id"))]


def areas_for_all(areas: DataFrame) -> list[Area] | DataFrame:
    """Areas for the jobs that count for all of them: a list if they are few, else the table."""
    rows = areas.select(*AREA_COLUMNS).limit(MAX_LISTED + 1).collect()
    return areas if len(rows) > MAX_LISTED else sorted(map(area_from_row, rows), key=lambda a: a.area_id)


def load_area(areas: DataFrame, area_id: int) -> Area:
    found = load_areas(areas.where(F.col("area_id") == F.lit(area_id)))
    if len(found) != 1:
        raise KeyError(f"area {area_id} not found")
    return found[0]


def resolve_searches(words: DataFrame) -> list[dict]:
    """Normalize each saved search and test its pattern with the JVM's regex engine.

    The saved-search table is small and bounded, so its rows are collected;
    the word goes through the same normalization function as post text.
    ``valid`` is whether ``java.util.regex.Pattern`` compiles the normalized
    word, and ``plain`` whether it is one run of letters and numbers; both are
    asked of the JVM in one job over a literal table, with no Python tasks.
    Both are needed for every row, as a job may count it in another mode than
    the saved one.
    """
    cols = ["word_id", "word", "match_type", "regex", "include_hashtags"]
    rows = [r.asDict() for r in collect_bounded(words.select(*cols).orderBy("word_id"))]
    if not rows:
        return []
    spark = words.sparkSession
    for r in rows:
        r["norm_word"] = normalize_value(r["word"]) if r["word"] is not None else ""
    literal = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(r["norm_word"]).cast("string").alias("w"))
            for i, r in enumerate(rows)
        ]
    )
    checks = spark.range(1).select(F.inline(literal)).select(
        "i",
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("w")).isNotNull().alias("valid"),
        F.col("w").rlike(r"^[\p{L}\p{N}]+$").alias("plain"),
    )
    for c in checks.collect():
        rows[c["i"]]["valid"] = c["valid"]
        rows[c["i"]]["plain"] = c["plain"]
    return rows


def search_from_row(row) -> Search:
    return Search(
        word_id=row["word_id"],
        word=row["norm_word"] if row["norm_word"] is not None else "",
        mode=resolve_mode(row["match_type"], row["regex"]),
        include_hashtags=bool(row["include_hashtags"]),
        valid=bool(row["valid"]),
        plain=None if row["plain"] is None else bool(row["plain"]),
    )


def load_searches(words: DataFrame) -> list[Search]:
    return [search_from_row(r) for r in resolve_searches(words)]


def searches_for_all(words: DataFrame) -> list[Search] | DataFrame:
    """Searches for the jobs that count all of them: a list if they are few, else a
    table with word_id, word (normalized), mode, include_hashtags and valid."""
    if len(words.select("word_id").limit(MAX_LISTED + 1).collect()) <= MAX_LISTED:
        return load_searches(words)
    word = F.coalesce(normalize_text(F.coalesce("word", F.lit(""))), F.lit(""))
    mode = F.when(F.col("regex"), REGEX).when(F.col("match_type") == SUBSTRING, SUBSTRING).otherwise(EXACT)
    valid = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("word")).isNotNull()
    found = words.select(F.col("word_id").cast("bigint").alias("word_id"), word.alias("word"), mode.alias("mode"), F.coalesce("include_hashtags", F.lit(False)).alias("include_hashtags"))
    return found.withColumn("valid", valid)


def load_search(words: DataFrame, word_id: int) -> Search:
    found = load_searches(words.where(F.col("word_id") == F.lit(word_id)))
    if len(found) != 1:
        raise KeyError(f"search {word_id} not found")
    return found[0]


def make_search(
    spark: SparkSession,
    word: str,
    match_type: str | None = "exact",
    regex: bool = False,
    include_hashtags: bool = True,
) -> Search:
    """A search from its options, normalized and checked like a saved one."""
    row = spark.range(1).select(
        F.lit(None).cast("bigint").alias("word_id"),
        F.lit(word).alias("word"),
        F.lit(match_type).cast("string").alias("match_type"),
        F.lit(bool(regex)).alias("regex"),
        F.lit(bool(include_hashtags)).alias("include_hashtags"),
    )
    return load_searches(row)[0]
