"""Random texts: Spark normalization, tokens and counts equal a plain-Python version."""

import unicodedata

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geopulse.functions.text import EXACT, REGEX, SUBSTRING, Search
from geopulse.operators import matching

# Characters chosen to stress normalization and tokenizing: ASCII, full-width
# letters, ligatures, trademark and circled digits, combining marks, CJK,
# an astral-plane emoji, Greek capitals (final sigma), dotted capital I,
# underscores, apostrophes, hash and at signs, and several kinds of space.
ALPHABET = list("abcSNOWflod019 _'#@.-/") + list("ＳＮＯＷｆｌｏｏｄ１") + [
    "ﬂ", "ﬁ", "™", "①", "́", "̃", "雪", "の", "日", "\U0001F697",
    "Σ", "Ο", "Δ", "İ", "é", "Ñ", " ", "　", "\t", "\n", "​",
]
TOKEN = regex.compile(r"[\p{L}\p{N}]+")

texts = st.lists(st.text(alphabet=ALPHABET, max_size=40) | st.none(), min_size=30, max_size=60)


def _norm(v):
    return None if v is None else unicodedata.normalize("NFKC", v).lower()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=texts, word=st.sampled_from(["snow", "flood", "o", "雪の日", "1", "σ", "i̇"]))
def test_tokens_and_counts_match_python(spark, values, word):
    rows = [(str(i), v, None if v is None else [v, None]) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "doc_id string, text string, hashtags array<string>")
    toks = {r["doc_id"]: r["tokens"] for r in matching.tokenize_posts(df).collect()}
    norm = {r["doc_id"]: (r["norm_text"], r["norm_tags"]) for r in matching.normalize_posts(df).collect()}
    counts = {}
    for mode in (EXACT, SUBSTRING, REGEX):
        search = Search(None, word, mode, include_hashtags=True)
        counts[mode] = {r["doc_id"]: r["occurrences"] for r in matching.tweet_occurrences(df, search).collect()}
    for i, v in enumerate(values):
        k = str(i)
        n = _norm(v)
        assert norm[k][0] == n
        assert norm[k][1] == (None if v is None else [n, None])
        expected = TOKEN.findall(n) if n is not None else []
        assert toks[k] == expected, (v, toks[k], expected)
        tags = [] if v is None else [n]
        assert counts[EXACT][k] == expected.count(word) + tags.count(word)
        assert counts[SUBSTRING][k] == sum(word in t for t in expected) + sum(word in t for t in tags)
        regex_text = len(regex.findall(regex.escape(word), n)) if n is not None else 0
        assert counts[REGEX][k] == regex_text + sum(1 for t in tags if word in t)
