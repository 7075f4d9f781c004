"""Per-post counts for every saved search against a plain-Python count of the same rules."""

import unicodedata

import pytest
import regex

from geopulse.functions.text import EXACT, REGEX, SUBSTRING
from geopulse.operators import matching
from geopulse.operators.posts import post_view
from geopulse.sources import tables

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def _norm(value):
    return None if value is None else unicodedata.normalize("NFKC", value).lower()


def _java_like(pattern: str) -> str:
    # Java's \s and \S are ASCII-only unless asked otherwise.
    return pattern.replace(r"\s", r"[ \t\n\x0B\f\r]").replace(r"\S", r"[^ \t\n\x0B\f\r]")


def brute_count(text, tags, search) -> int:
    w = search.word
    n = 0
    norm = _norm(text)
    if norm is not None:
        if search.mode == REGEX:
            if search.valid:
                n += sum(1 for _ in regex.finditer(_java_like(w), norm))
        else:
            toks = TOKEN.findall(norm)
            n += sum(1 for t in toks if (w in t if search.mode == SUBSTRING else t == w))
    if search.include_hashtags and tags is not None:
        for tag in tags:
            h = _norm(tag)
            if h is None:
                continue
            if search.mode == REGEX:
                n += 1 if search.valid and regex.search(_java_like(w), h) else 0
            elif search.mode == SUBSTRING:
                n += 1 if w in h else 0
            else:
                n += 1 if h == w else 0
    return n


@pytest.fixture(scope="module")
def odd(spark, data_root):
    import os

    d = os.path.join(data_root, "odd")
    posts = post_view(tables.tweet_docs(spark, d))
    rows = {r["doc_id"]: (r["text"], r["hashtags"]) for r in posts.select("doc_id", "text", "hashtags").collect()}
    searches = tables.load_searches(tables.watch_words(spark, d))
    return posts, rows, searches


def test_every_saved_search(odd):
    posts, rows, searches = odd
    for search in searches:
        if search.mode == REGEX and search.word == "":
            continue
        got = {r["doc_id"]: r["occurrences"] for r in matching.tweet_occurrences(posts, search).collect()}
        assert len(got) == len(rows)
        wrong = [(k, got[k], brute_count(*rows[k], search)) for k in rows if got[k] != brute_count(*rows[k], search)]
        assert not wrong, (search, wrong[:3])


def test_modes_cover_all_three(odd):
    _, _, searches = odd
    assert {s.mode for s in searches} == {EXACT, SUBSTRING, REGEX}
