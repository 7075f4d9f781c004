"""Text normalization, tokenization and word counting.

Matching is defined on text under Unicode NFKC followed by the
locale-independent full lower-case mapping. Spark has no NFKC function, so the
normalization is an Arrow-batched UDF; everything else (tokenizing, comparing,
regular expressions) stays in JVM expressions.

To keep Python traffic small, only values that contain a non-ASCII character
are sent to the UDF: for pure ASCII text NFKC is the identity and lower-casing
is Spark's own ``lower``. ASCII rows reach the UDF as NULLs, which cost almost
nothing in an Arrow batch.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDFs by value, so executors need not have the package
# installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens are maximal runs of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

def _normalize_one(value: str) -> str:
    return unicodedata.normalize("NFKC", value).lower()


def normalize_arrow(values: pa.Array) -> pa.Array:
    """NFKC, then full lower case, over an Arrow string array (NULLs kept).

    Python's ``str.lower`` applies the full, locale-independent mapping,
    including the final-sigma rule and ``İ`` to ``i`` plus a combining dot.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    out = [None if v is None else _normalize_one(v) for v in values.to_pylist()]
    return pa.array(out, type=pa.string())


def normalize_value(value: str | None) -> str | None:
    """The same normalization for one Python string (search words, tests)."""
    if value is None:
        return None
    return normalize_arrow(pa.array([value], type=pa.string()))[0].as_py()


@F.arrow_udf(T.StringType())
def _normalize_strings(values: pa.Array) -> pa.Array:
    return normalize_arrow(values)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _normalize_string_lists(lists: pa.Array) -> pa.Array:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = normalize_arrow(lists.flatten())
    offsets = pc_offsets(lists)
    return pa.ListArray.from_arrays(offsets, flat, mask=lists.is_null())


def pc_offsets(lists: pa.ListArray) -> pa.Array:
    """Offsets of a list array rebased to start at zero (slices keep their parent's)."""
    offsets = lists.offsets
    first = offsets[0].as_py()
    if first == 0:
        return offsets
    return pa.array([o - first for o in offsets.to_pylist()], type=offsets.type)


def _has_non_ascii(text: Column) -> Column:
    return F.octet_length(text) != F.length(text)


def normalize_text(text: Column) -> Column:
    """NFKC then lower case of a string column; NULL stays NULL."""
    needs_udf = F.when(_has_non_ascii(text), text)
    return F.coalesce(_normalize_strings(needs_udf), F.lower(text))


def normalize_tags(tags: Column) -> Column:
    """Element-wise normalization of an array of strings; NULL elements stay NULL."""
    joined = F.array_join(tags, "")
    needs_udf = F.when(_has_non_ascii(joined), tags)
    return F.coalesce(_normalize_string_lists(needs_udf), F.transform(tags, F.lower))


def tokens(norm_text: Column) -> Column:
    """Maximal runs of letters and numbers; an empty array for NULL text."""
    found = F.regexp_extract_all(norm_text, F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def _zero_if_null(n: Column) -> Column:
    return F.coalesce(n.cast("bigint"), F.lit(0).cast("bigint"))


def count_equal(values: Column, word: str) -> Column:
    """Elements equal to the word, as the size drop of ``array_remove`` (no lambda)."""
    return _zero_if_null(F.size(values) - F.size(F.array_remove(values, F.lit(word))))


def count_tokens_equal(toks: Column, word: str) -> Column:
    """Tokens equal to the (already normalized) word."""
    return count_equal(toks, word)


def count_tokens_containing(toks: Column, word: str, norm_text: Column | None = None, plain: bool | None = None) -> Column:
    """Tokens containing the word, each token counted once.

    When the word is itself a run of letters and numbers and the normalized
    text is given, this is one regular-expression pass over the text: a match
    may only start where a token starts and runs to that token's end, so every
    containing token matches exactly once, in time linear in the token.
    A word with any other character is in no token.
    """
    if word == "":
        return _zero_if_null(F.size(toks))
    if plain is None:
        plain = is_plain_word(word)
    if not plain:
        return F.lit(0).cast("bigint")
    if norm_text is not None:
        pattern = "(?<![\\p{L}\\p{N}])[\\p{L}\\p{N}]*?" + word + "[\\p{L}\\p{N}]*+"
        return _zero_if_null(F.regexp_count(norm_text, F.lit(pattern)))
    return _zero_if_null(F.size(F.filter(toks, lambda t: t.contains(F.lit(word)))))


def is_plain_word(word: str) -> bool:
    """Whether a word is one run of letters and numbers, so a token can contain it."""
    return word != "" and all(c.isalpha() or c.isnumeric() for c in word)


def count_regex_matches(norm_text: Column, pattern: str, valid: bool) -> Column:
    """Non-overlapping left-to-right matches of a Java pattern; 0 for an invalid one."""
    if not valid:
        return F.lit(0).cast("bigint")
    return _zero_if_null(F.regexp_count(norm_text, F.lit(pattern)))


def count_tags_equal(norm_tags: Column, word: str) -> Column:
    """Whole tags equal to the word; NULL tags never match."""
    return count_equal(norm_tags, word)


def count_tags_containing(norm_tags: Column, word: str) -> Column:
    """Tags containing the word, each tag counted once."""
    return _zero_if_null(F.size(F.filter(norm_tags, lambda h: h.contains(F.lit(word)))))


def count_tags_matching(norm_tags: Column, pattern: str, valid: bool) -> Column:
    """Tags with at least one match of the pattern; 0 for an invalid pattern."""
    if not valid:
        return F.lit(0).cast("bigint")
    return _zero_if_null(F.size(F.filter(norm_tags, lambda h: h.rlike(pattern))))


EXACT, SUBSTRING, REGEX = "exact", "substring", "regex"


@dataclass(frozen=True)
class Search:
    """A saved search resolved for counting.

    ``word`` is already normalized. ``mode`` is ``regex`` when the regex flag
    is set, ``substring`` only for the exact spelling ``substring`` of the
    match type, and ``exact`` otherwise. ``valid`` is False for a pattern Java
    cannot compile.
    """

    word_id: int | None
    word: str
    mode: str
    include_hashtags: bool
    valid: bool = True
    plain: bool | None = None


def resolve_mode(match_type: str | None, regex: bool | None) -> str:
    """Counting mode of a search's match type and regex flag."""
    if regex:
        return REGEX
    if match_type == SUBSTRING:
        return SUBSTRING
    return EXACT


def text_count(norm_text: Column, toks: Column, search: Search) -> Column:
    """Per-row text count of a search."""
    if search.mode == REGEX:
        return count_regex_matches(norm_text, search.word, search.valid)
    if search.mode == SUBSTRING:
        return count_tokens_containing(toks, search.word, norm_text, search.plain)
    return count_tokens_equal(toks, search.word)


def tag_count(norm_tags: Column, search: Search) -> Column:
    """Per-row hashtag count of a search."""
    if search.mode == REGEX:
        return count_tags_matching(norm_tags, search.word, search.valid)
    if search.mode == SUBSTRING:
        return count_tags_containing(norm_tags, search.word)
    return count_tags_equal(norm_tags, search.word)
