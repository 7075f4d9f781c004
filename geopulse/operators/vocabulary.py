"""All words used inside each saved area, for finding topics without a search word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators.batch import area_pairs, prefilter
from geopulse.operators.matching import with_normalized, with_tokens
from geopulse.operators.posts import spread
from geopulse.sources.tables import Area


def area_vocabulary(posts: DataFrame, areas: list[Area] | DataFrame) -> DataFrame:
    """area_id, word, occurrences, n_tweets for every word in posts an area keeps.

    Words are the text's tokens and the whole hashtags, both normalized.
    ``n_tweets`` counts the posts holding the word: each post gives its words one by
    one and its distinct words once more, so no grouping by post is needed, and the
    counts are one aggregation that combines before its shuffle.
    """
    frame = with_tokens(with_normalized(spread(prefilter(posts, areas))))
    tags = F.filter("norm_tags", lambda tag: tag.isNotNull() & (tag != ""))
    tags = F.coalesce(tags, F.array().cast("array<string>"))
    all_words = frame.select("timestamp", "lon", "lat", F.concat("norm_tokens", tags).alias("words"))

    def counted(words, occurrences, posts):
        return F.transform(
            words,
            lambda w: F.struct(w.alias("word"), F.lit(occurrences).alias("occurrences"), F.lit(posts).alias("n_tweets")),
        )

    both = F.concat(counted(F.col("words"), 1, 0), counted(F.array_distinct("words"), 0, 1))
    per_post = all_words.select("timestamp", "lon", "lat", both.alias("words"))
    # The outer form infers no filter on the array, which would tokenize each text again.
    used = area_pairs(per_post, areas).select("area_id", F.inline_outer("words")).where(F.col("word").isNotNull())
    return used.groupBy("area_id", "word").agg(
        F.sum("occurrences").cast("bigint").alias("occurrences"), F.sum("n_tweets").cast("bigint").alias("n_tweets")
    )
