"""Occurrences of any number of searches in one pass over the posts.

Searches are a table that is joined, not part of the plan. Each post gives the
terms that a search could be looking for: its tokens and hashtags, and, for
substring searches, their parts of the lengths that are searched for. An equi-join
finds the searches, so work grows with the text and the hits, not with the number
of searches. Only regular expressions are tried one by one on each post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import EXACT, REGEX, SUBSTRING, Search
from geopulse.operators.matching import occurrences_column, with_normalized, with_tokens
from geopulse.sources.tables import collect_bounded

NO_TEXT = "array<string>"


def _parts(term: Column, lengths: list[int]) -> Column:
    """The distinct parts of a term that have one of the given lengths."""

    def of_length(n: int) -> Column:
        places = F.sequence(F.lit(1), F.length(term) - n + 1)
        found = F.transform(places, lambda at: F.substring(term, at, F.lit(n)))
        return F.when(F.length(term) >= n, found).otherwise(F.array().cast(NO_TEXT))

    return F.array_distinct(F.concat(*map(of_length, lengths)))


def _terms(values: str, mode: str, in_tags: bool, lengths: list[int]) -> Column:
    found = F.filter(values, lambda v: v.isNotNull())
    if mode == SUBSTRING:
        found = F.flatten(F.transform(found, lambda v: _parts(v, lengths))) if lengths else F.array().cast(NO_TEXT)
    found = F.coalesce(found, F.array().cast(NO_TEXT))
    return F.transform(found, lambda v: F.struct(F.lit(mode).alias("mode"), v.alias("word"), F.lit(in_tags).alias("in_tags")))


def search_hits(posts: DataFrame, searches: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, word_id and n for the posts in which a search occurs; a post may
    give several rows for one search, whose n add up.

    ``searches`` has word_id, word (normalized), mode, include_hashtags and valid.
    Regular expressions become part of the plan, so there is a limit to their number.
    """
    lengths = searches.where(F.col("mode") == SUBSTRING).select(F.length("word").alias("n")).distinct()
    lengths = sorted(r["n"] for r in collect_bounded(lengths))
    frame = with_tokens(with_normalized(posts))
    terms = [_terms(v, mode, v == "norm_tags", lengths) for v in ("norm_tokens", "norm_tags") for mode in (EXACT, SUBSTRING)]
    terms = frame.select(*keep, F.explode(F.concat(*terms)).alias("term")).select(*keep, "term.*")
    wanted = searches.select("word_id", "mode", "word", "include_hashtags")
    hits = terms.join(wanted, ["mode", "word"]).where(~F.col("in_tags") | F.col("include_hashtags"))
    hits = hits.select(*keep, "word_id", F.lit(1).cast("bigint").alias("n"))

    patterns = [Search(**r.asDict()) for r in collect_bounded(searches.where((F.col("mode") == REGEX) & F.col("valid")))]
    if not patterns:
        return hits
    counts = F.array(*[F.struct(F.lit(s.word_id).cast("bigint").alias("word_id"), occurrences_column(s).alias("n")) for s in patterns])
    found = F.filter(counts, lambda c: c["n"] > 0)
    return hits.unionByName(frame.select(*keep, F.inline(found)))
