"""Word jobs: normalization, per-post counts and area totals.

Search defaults follow the saved-search table: word 1 is an exact search, 2 a
substring search, 3 and 8 regular expressions, 4 a text-only search. Area and
batch jobs take ``table``, the posts table to read (``tweet_docs`` by default,
or a table in the day-and-place layout).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from geopulse.functions.text import REGEX, SUBSTRING, Search
from geopulse.operators import batch, frequency, matching, vocabulary, word_index
from geopulse.operators.posts import post_view
from geopulse.session import new_output_dir
from geopulse.sources import tables


def _posts(
    spark: SparkSession,
    data_dir: str,
    with_tags: bool = True,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    return post_view(tables.read_table(spark, data_dir, table), with_tags=with_tags)


def _search(spark: SparkSession, data_dir: str, word_id: int) -> Search:
    return tables.load_search(tables.watch_words(spark, data_dir), word_id)


def _area(spark: SparkSession, data_dir: str, area_id: int):
    return tables.load_area(tables.watch_areas(spark, data_dir), area_id)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFKC then lower case of every post's text and hashtags."""
    return matching.normalize_posts(_posts(spark, data_dir))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-and-number tokens of every post's normalized text."""
    return matching.tokenize_posts(_posts(spark, data_dir, with_tags=False))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of every post, raw and normalized."""
    return matching.extract_hashtags(_posts(spark, data_dir))


def _per_post(spark, data_dir, word_id, part, mode=None) -> DataFrame:
    search = _search(spark, data_dir, word_id)
    if mode is not None:
        search = replace(search, mode=mode)
    posts = _posts(spark, data_dir, with_tags=part != "text")
    return matching.count_per_post(posts, search, part)


def text_count_exact(spark: SparkSession, data_dir: str, word_id: int = 1) -> DataFrame:
    """Per post, text tokens equal to the search word."""
    return _per_post(spark, data_dir, word_id, "text", "exact")


def text_count_substring(spark: SparkSession, data_dir: str, word_id: int = 2) -> DataFrame:
    """Per post, text tokens containing the search word."""
    return _per_post(spark, data_dir, word_id, "text", SUBSTRING)


def text_count_regex(spark: SparkSession, data_dir: str, word_id: int = 8) -> DataFrame:
    """Per post, regular-expression matches in the whole normalized text."""
    return _per_post(spark, data_dir, word_id, "text", REGEX)


def hashtag_count_exact(spark: SparkSession, data_dir: str, word_id: int = 1) -> DataFrame:
    """Per post, hashtags equal to the search word."""
    return _per_post(spark, data_dir, word_id, "tags", "exact")


def hashtag_count_substring(spark: SparkSession, data_dir: str, word_id: int = 2) -> DataFrame:
    """Per post, hashtags containing the search word."""
    return _per_post(spark, data_dir, word_id, "tags", SUBSTRING)


def hashtag_count_regex(spark: SparkSession, data_dir: str, word_id: int = 3) -> DataFrame:
    """Per post, hashtags in which the pattern matches at least once."""
    return _per_post(spark, data_dir, word_id, "tags", REGEX)


def tweet_occurrences(spark: SparkSession, data_dir: str, word_id: int = 1) -> DataFrame:
    """Per post, occurrences under the saved search's own options."""
    search = _search(spark, data_dir, word_id)
    return matching.tweet_occurrences(_posts(spark, data_dir, search.include_hashtags), search)


def word_frequency(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Occurrences of a saved search inside a saved area."""
    search = _search(spark, data_dir, word_id)
    posts = _posts(spark, data_dir, search.include_hashtags, table)
    return frequency.word_frequency(posts, _area(spark, data_dir, area_id), search)


def word_frequency_substring(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 2,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Word frequency with the search forced to substring mode."""
    search = replace(_search(spark, data_dir, word_id), mode=SUBSTRING)
    posts = _posts(spark, data_dir, search.include_hashtags, table)
    return frequency.word_frequency(posts, _area(spark, data_dir, area_id), search)


def word_frequency_regex(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 8,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Word frequency with the search forced to regular-expression mode."""
    search = replace(_search(spark, data_dir, word_id), mode=REGEX)
    posts = _posts(spark, data_dir, search.include_hashtags, table)
    return frequency.word_frequency(posts, _area(spark, data_dir, area_id), search)


def word_frequency_text_only(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 4,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Word frequency over post text alone; hashtags are never read."""
    search = replace(_search(spark, data_dir, word_id), include_hashtags=False)
    posts = _posts(spark, data_dir, with_tags=False, table=table)
    return frequency.word_frequency(posts, _area(spark, data_dir, area_id), search, text_only=True)


def word_frequency_by_day(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 1,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Daily series of a saved search's occurrences inside a saved area."""
    search = _search(spark, data_dir, word_id)
    posts = _posts(spark, data_dir, search.include_hashtags, table)
    return frequency.word_frequency_by_day(posts, _area(spark, data_dir, area_id), search)


def word_frequency_by_day_regex(
    spark: SparkSession,
    data_dir: str,
    area_id: int = 1,
    word_id: int = 3,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Daily series in regular-expression mode; text matches count every day."""
    search = replace(_search(spark, data_dir, word_id), mode=REGEX)
    posts = _posts(spark, data_dir, search.include_hashtags, table)
    return frequency.word_frequency_by_day(posts, _area(spark, data_dir, area_id), search)


def word_frequency_batch(spark: SparkSession, data_dir: str, table: str = tables.TWEET_DOCS) -> DataFrame:
    """Occurrences for every pair of saved area and saved search, in one job."""
    areas_df = tables.watch_areas(spark, data_dir)
    searches = tables.searches_for_all(tables.watch_words(spark, data_dir))
    posts = _posts(spark, data_dir, table=table)
    return batch.word_frequency_batch(posts, areas_df, tables.areas_for_all(areas_df), searches)


def word_frequency_by_day_batch(
    spark: SparkSession,
    data_dir: str,
    table: str = tables.TWEET_DOCS,
) -> DataFrame:
    """Daily occurrences for every pair of saved area and saved search."""
    areas = tables.areas_for_all(tables.watch_areas(spark, data_dir))
    searches = tables.searches_for_all(tables.watch_words(spark, data_dir))
    posts = _posts(spark, data_dir, table=table)
    return batch.word_frequency_by_day_batch(posts, areas, searches)


def word_frequency_by_day_batch_zero_days(
    spark: SparkSession, data_dir: str, table: str = tables.TWEET_DOCS
) -> DataFrame:
    """Daily occurrences for every pair, with a 0 for days without posts, for charts."""
    areas_df = tables.watch_areas(spark, data_dir)
    searches = tables.searches_for_all(tables.watch_words(spark, data_dir))
    posts = _posts(spark, data_dir, table=table)
    return batch.word_frequency_every_day_batch(posts, areas_df, tables.areas_for_all(areas_df), searches)


def area_vocabulary(spark: SparkSession, data_dir: str, table: str = tables.TWEET_DOCS) -> DataFrame:
    """Every word used inside each saved area, with its occurrences and posts."""
    areas = tables.areas_for_all(tables.watch_areas(spark, data_dir))
    return vocabulary.area_vocabulary(_posts(spark, data_dir, table=table), areas)


def build_word_index(spark: SparkSession, data_dir: str, table: str = tables.TWEET_DOCS) -> DataFrame:
    """Write the index from words to posts, with time and place, and read it back."""
    path = new_output_dir(spark, "word-index")
    posts = _posts(spark, data_dir, table=table)
    word_index.write_word_index(posts, path)
    return spark.read.schema(word_index.word_index(posts).schema).parquet(path)
