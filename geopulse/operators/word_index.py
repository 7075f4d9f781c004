"""An index from each word to the posts that hold it, for searches asked again and again.

An exact search reads the rows of its own word instead of every post. The index is
written in the order of its words, so Parquet's value ranges let a reader skip all
others; the posts of one word are in order of time, so an interval skips most of a
frequent word too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import EXACT, Search
from geopulse.operators.filters import within_region_time
from geopulse.operators.layout import PAGE_ROWS
from geopulse.operators.matching import with_normalized, with_tokens
from geopulse.sources.sinks import write_parquet
from geopulse.sources.tables import Area


def word_index(posts: DataFrame) -> DataFrame:
    """word, doc_id, in_text, in_tags, timestamp, lon, lat for every word of every post.

    Words are the text's tokens and the whole hashtags, both normalized. Rows are
    dealt out by ranges of word and doc_id, so the posts of a frequent word are shared
    among tasks, and are counted where they land.
    """
    frame = with_tokens(with_normalized(posts))
    tags = F.coalesce(F.filter("norm_tags", lambda t: t.isNotNull() & (t != "")), F.array().cast("array<string>"))

    def marked(words, in_text):
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(in_text).alias("in_text")))

    # The outer form infers no filter on the array, which would tokenize each text again.
    words = F.inline_outer(F.concat(marked(F.col("norm_tokens"), 1), marked(tags, 0)))
    found = frame.select("doc_id", "timestamp", "lon", "lat", words).where(F.col("word").isNotNull())
    counted = found.repartitionByRange("word", "doc_id").groupBy("word", "doc_id").agg(
        F.sum("in_text").cast("bigint").alias("in_text"),
        F.sum(1 - F.col("in_text")).cast("bigint").alias("in_tags"),
        *[F.first(c).alias(c) for c in ("timestamp", "lon", "lat")],
    )
    return counted.sortWithinPartitions("word", "timestamp")


def write_word_index(posts: DataFrame, path: str) -> None:
    write_parquet(word_index(posts), path, page_rows=PAGE_ROWS)


def word_frequency(index: DataFrame, area: Area, search: Search) -> DataFrame:
    """occurrences of an exact search inside an area, from the index alone."""
    if search.mode != EXACT:
        raise ValueError("the index answers exact searches only")
    kept = within_region_time(index.where(F.col("word") == search.word), area)
    n = F.col("in_text") + F.col("in_tags") if search.include_hashtags else F.col("in_text")
    return kept.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("occurrences"))
