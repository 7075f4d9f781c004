"""Per-post text work: normalization, tokens, hashtags and word counts.

Each function adds columns to a frame of posts (see
:func:`geopulse.operators.posts.post_view`) and keeps one row per post. The
counts are JVM expressions over the normalized columns; only normalization
itself runs in an Arrow UDF, and only for non-ASCII values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions import text as tx
from geopulse.functions.text import Search


def with_normalized(posts: DataFrame, text: bool = True, tags: bool = True) -> DataFrame:
    """Add ``norm_text`` and/or ``norm_tags``."""
    out = posts
    if text:
        out = out.withColumn("norm_text", tx.normalize_text(F.col("text")))
    if tags:
        out = out.withColumn("norm_tags", tx.normalize_tags(F.col("hashtags")))
    return out


def normalize_posts(posts: DataFrame) -> DataFrame:
    """doc_id, norm_text, norm_tags."""
    return with_normalized(posts).select("doc_id", "norm_text", "norm_tags")


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """doc_id, tokens of the normalized text."""
    return with_normalized(posts, tags=False).select(
        "doc_id", tx.tokens(F.col("norm_text")).alias("tokens")
    )


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag element: doc_id, pos (0-based), tag, norm_tag."""
    exploded = posts.select("doc_id", F.posexplode("hashtags").alias("pos", "tag"))
    return exploded.select(
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "tag",
        tx.normalize_text(F.col("tag")).alias("norm_tag"),
    )


def with_tokens(frame: DataFrame) -> DataFrame:
    """Add ``norm_tokens`` in its own projection, so many counts share one tokenization."""
    return frame.withColumn("norm_tokens", tx.tokens(F.col("norm_text")))


def text_count_column(search: Search, tokens_column: bool = False) -> Column:
    """Text count of a search over ``norm_text`` (and ``norm_tokens`` when present)."""
    norm = F.col("norm_text")
    toks = F.col("norm_tokens") if tokens_column else tx.tokens(norm)
    return tx.text_count(norm, toks, search)


def tag_count_column(search: Search) -> Column:
    """Hashtag count of a search over ``norm_tags``."""
    return tx.tag_count(F.col("norm_tags"), search)


def occurrences_column(search: Search, tokens_column: bool = False) -> Column:
    """Text count plus, when the search includes hashtags, the hashtag count."""
    n = text_count_column(search, tokens_column)
    if search.include_hashtags:
        n = n + tag_count_column(search)
    return n


def count_per_post(posts: DataFrame, search: Search, part: str) -> DataFrame:
    """doc_id, n for ``part`` in {'text', 'tags', 'both'} (both follows the search)."""
    if part == "text":
        frame = with_tokens(with_normalized(posts, tags=False))
        n = text_count_column(search, True)
    elif part == "tags":
        frame = with_normalized(posts, text=False)
        n = tag_count_column(search)
    else:
        frame = with_tokens(with_normalized(posts, tags=search.include_hashtags))
        n = occurrences_column(search, True)
    return frame.select("doc_id", n.cast("bigint").alias("n"))


def tweet_occurrences(posts: DataFrame, search: Search) -> DataFrame:
    """doc_id, occurrences of one search in every post."""
    return count_per_post(posts, search, "both").withColumnRenamed("n", "occurrences")
