"""Normalization, tokenization and the six counting variants on hand-made posts."""

import pytest


from geopulse.functions.text import EXACT, REGEX, SUBSTRING, Search, normalize_value, resolve_mode
from geopulse.operators import matching

# Posts made up for the test: text, hashtags, and expected counts of the text
# and the tags for exact `flood`, substring `flood` and regex `flo+d`.
POSTS = [
    (1, "Flood in Boulder!", ["boulder"], (1, 0), (1, 0), (1, 0)),
    (2, "flood FLOOD flooding floodflood", None, (2, 0), (4, 0), (5, 0)),
    (3, "#Flood warning", ["Flood"], (1, 1), (1, 1), (1, 1)),
    (4, "ＦＬＯＯＤ ﬂood", ["ＦＬＯＯＤ"], (2, 1), (2, 1), (2, 1)),
    (5, "flood_2013 flood's http://t.co/flood", ["flood_2013"], (3, 0), (3, 1), (3, 1)),
    (6, None, ["floodflood", "flood"], (0, 1), (0, 2), (0, 2)),
    (7, "", [], (0, 0), (0, 0), (0, 0)),
    (8, "flood™ flash flood", [None, "flood"], (1, 1), (2, 1), (2, 1)),
]


@pytest.fixture(scope="module")
def posts(spark):
    rows = [(str(i), t, h) for i, t, h, *_ in POSTS]
    return spark.createDataFrame(rows, "doc_id string, text string, hashtags array<string>")


def _counts(posts, search, part):
    rows = matching.count_per_post(posts, search, part).collect()
    return {r["doc_id"]: r["n"] for r in rows}


@pytest.mark.parametrize(
    "mode,word,column",
    [(EXACT, "flood", 3), (SUBSTRING, "flood", 4), (REGEX, "flo+d", 5)],
)
def test_six_variants(posts, mode, word, column):
    search = Search(None, word, mode, include_hashtags=True)
    text = _counts(posts, search, "text")
    tags = _counts(posts, search, "tags")
    both = _counts(posts, search, "both")
    no_tags = _counts(posts, Search(None, word, mode, include_hashtags=False), "both")
    for pid, *_rest in POSTS:
        expected_text, expected_tags = POSTS[pid - 1][column]
        assert text[str(pid)] == expected_text, (pid, mode)
        assert tags[str(pid)] == expected_tags, (pid, mode)
        assert both[str(pid)] == expected_text + expected_tags
        assert no_tags[str(pid)] == expected_text


def test_normalization_examples():
    assert normalize_value("ＳＮＯＷ") == "snow"
    assert normalize_value("ﬂood") == "flood"
    assert normalize_value("flood™") == "floodtm"
    assert normalize_value("①") == "1"
    assert normalize_value("İ") == "i̇"
    assert normalize_value("ΟΔΟΣ") == "οδος"
    assert normalize_value("niño") == "niño"


def test_normalize_columns_match_python(spark):
    # Made-up values covering ASCII, compatibility forms, casing rules and NULLs.
    values = ["Plain ASCII Text", "ＳＮＯＷ ﬂood™ ①", "İstanbul ΟΔΟΣ", "Café 雪の日 🚗", None, "", "  tabs\tand\nlines "]
    tags = [["ABC", None, "ＦＬＯＯＤ"], None, [], ["ΣΑΣ"], [None], ["x"], ["Ünïcode", "plain"]]
    df = spark.createDataFrame(list(zip(range(len(values)), values, tags)), "doc_id long, text string, hashtags array<string>")
    out = {r["doc_id"]: r for r in matching.with_normalized(df).collect()}
    for i, (v, t) in enumerate(zip(values, tags)):
        assert out[i]["norm_text"] == normalize_value(v)
        expected_tags = None if t is None else [normalize_value(x) for x in t]
        assert out[i]["norm_tags"] == expected_tags


def test_normalizing_twice_changes_nothing(spark):
    values = ["ＳＮＯＷ ﬂood™", "İ", "ΟΔΟΣ", "Ａｂｃ"]
    once = [normalize_value(v) for v in values]
    assert [normalize_value(v) for v in once] == once


def test_tokens(spark):
    df = spark.createDataFrame(
        [("a", "rt @user: snow_day #snow don't 雪の日 http://t.co/x1 ①"), ("b", None), ("c", "!!!")],
        "doc_id string, text string",
    )
    got = {r["doc_id"]: r["tokens"] for r in matching.tokenize_posts(df).collect()}
    assert got["a"] == ["rt", "user", "snow", "day", "snow", "don", "t", "雪の日", "http", "t", "co", "x1", "1"]
    assert got["b"] == []
    assert got["c"] == []


def test_mode_resolution():
    assert resolve_mode("substring", False) == SUBSTRING
    assert resolve_mode("Substring", False) == EXACT
    assert resolve_mode(None, False) == EXACT
    assert resolve_mode("fuzzy", None) == EXACT
    assert resolve_mode("substring", True) == REGEX


def test_invalid_pattern_counts_zero(posts):
    search = Search(None, "(", REGEX, include_hashtags=True, valid=False)
    assert set(_counts(posts, search, "both").values()) == {0}


def test_empty_word(posts):
    exact = _counts(posts, Search(None, "", EXACT, True), "both")
    assert set(exact.values()) == {0}
    sub = _counts(posts, Search(None, "", SUBSTRING, True), "tags")
    assert sub["8"] == 1 and sub["6"] == 2 and sub["7"] == 0


def test_substring_never_below_exact(posts):
    for word in ["flood", "o", "boulder", ""]:
        ex = _counts(posts, Search(None, word, EXACT, True), "both")
        sub = _counts(posts, Search(None, word, SUBSTRING, True), "both")
        assert all(sub[k] >= ex[k] for k in ex)


def test_hashtags_of_missing_levels(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", {"hashtags": None}), ("c", {"hashtags": [{"text": "X"}, {"text": None}]})],
        "doc_id string, entities struct<hashtags:array<struct<text:string>>>",
    )
    from geopulse.operators.posts import hashtag_texts

    got = {r["doc_id"]: r["h"] for r in df.select("doc_id", hashtag_texts(df).alias("h")).collect()}
    assert got == {"a": None, "b": None, "c": ["X", None]}
    tags = matching.extract_hashtags(df.select("doc_id", hashtag_texts(df).alias("hashtags"))).collect()
    assert [(r["doc_id"], r["pos"], r["tag"], r["norm_tag"]) for r in tags] == [("c", 0, "X", "x"), ("c", 1, None, None)]


def test_regex_word_is_normalized_too(spark):
    from geopulse.sources.tables import load_searches

    words = spark.createDataFrame(
        [(1, r"\S+", "exact", True, False), (2, "(", "exact", True, True), (3, "ＳＮＯＷ", None, False, True)],
        "word_id long, word string, match_type string, regex boolean, include_hashtags boolean",
    )
    s1, s2, s3 = load_searches(words)
    assert s1.word == r"\s+" and s1.mode == REGEX and s1.valid
    assert not s2.valid
    assert s3.word == "snow" and s3.mode == EXACT

