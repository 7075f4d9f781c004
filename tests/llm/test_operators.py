"""Corpus operators against brute force, exact properties and odd rows.

All texts here are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from geopulse.llm import decontamination, language_id, license_rules, license_scan, mixing, ngram_lm, quotation, sharding, simhash, sketch, toxicity
from geopulse.llm.common import with_position

SCHEMA = "doc_id long, text string, lang string, source string, position string, size string"
RANDOM = random.Random(7)
WORDS = [f"w{i}" for i in range(400)]


def sentence(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd rows first: NULL, empty, blank, copies, near copies and one long text."""
    base = sentence(300)
    near = [base.replace(w, "changed", 1) for w in base.split()[:30]]
    odd = [None, "", " \t ", "one", base, base, base.upper(), *near, sentence(20_000)]
    return odd + [sentence(RANDOM.randint(1, 80)) for _ in range(160)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns position and size clash with names that operators use inside."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_positions_are_gapless_and_ordered(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 100).alias("k"), "id")
    rows = with_position(df, ["k", "id"]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1000))
    assert [(r["k"], r["id"]) for r in rows] == sorted((i * 37 % 100, i) for i in range(1000))


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("chunk", [simhash.CHUNK, 3])
def test_near_duplicates_equal_brute_force(docs, texts, chunk, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    prints = [plain_simhash(t) for t in texts]
    rows = simhash.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r["print"] % 2**64 for r in rows] == prints
    assert [r["component_id"] for r in rows] == plain_groups(prints)


def test_one_document_of_each_group_stays(spark):
    one, other, third = (sentence(40) for _ in range(3))
    rows = [(4, one), (2, one), (2, one), (2, other), (None, third), (None, third), (None, one), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(2, one), (2, other), (None, third), (5, None)])


def test_mix_repeats_rows_without_or_with_repeated_ids(spark):
    rows = [(i % 40 or None, f"{i} {sentence(5)}", f"s{i % 3}") for i in range(120)]
    docs = spark.createDataFrame(rows + rows[:6], "doc_id long, text string, source string").withColumn("copies", F.lit("x"))
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    times = Counter((r["doc_id"], r["text"], r["source"]) for r in taken.collect())
    decided = mixing.mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert set(times) <= set(rows) and None in {i for i, *_ in times}
    # Repeated rows are taken alike, which can add one of each.
    assert decided <= sum(times.values()) <= decided + 6
    assert all(times[r] <= (4 if r in rows[:6] else 2) for r in rows)


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in simhash.components(edges).collect()} == {(i, 0) for i in range(1, 61)}


def test_mix_meets_targets_and_repeats(docs, texts):
    def run():
        return {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}

    rows = run()
    assert rows == run() and len(rows) == len(texts)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for i, r in rows.items():
        assert r["size"] == len((texts[i] or "").split()) and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows.values()))
    # One text is longer than all others together; its source can miss by as much.
    fits = {s for s in taken if largest[s] < 10_000}
    assert len(fits) == len(taken) - 1
    assert all(abs(taken[s] - target[s]) <= (1 if s in fits else largest[s]) for s in taken)


def test_fit_budget_finds_exact_sums():
    for _ in range(50):
        sizes = np.array(sorted(RANDOM.sample(range(1, 60), 5)))
        counts = np.array([RANDOM.randint(0, 3) for _ in sizes])
        sums = {0}
        for s, n in zip(sizes.tolist(), counts.tolist()):
            sums = {t + k * s for t in sums for k in range(n + 1)}
        # Without the first, proportional share the search is exact.
        budget = RANDOM.randint(0, 8)
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken * sizes).sum() <= max(budget, 0)
        if not any(int(n) * budget // max(int((sizes * counts).sum()), 1) for n in counts):
            assert (taken * sizes).sum() == max(t for t in sums if t <= budget)


@pytest.mark.parametrize("sizes", [range(5, 305), range(100, 2100), [*range(10, 400), *range(3000, 3100)]])
@pytest.mark.parametrize("share", [0.3, 0.82])
def test_every_length_is_taken_at_the_same_rate(sizes, share):
    sizes = np.array(sizes)
    budget = int(share * sizes.sum())
    runs = [mixing.fit_budget(sizes, np.ones(len(sizes), np.int64), budget, seed) for seed in range(40)]
    assert all(0 <= budget - (taken * sizes).sum() <= 1 for taken in runs)
    rates = [part.mean() for part in np.array_split(np.mean(runs, axis=0), 8)]
    assert rates == pytest.approx([share] * 8, abs=0.06)
    assert np.mean(runs, axis=0).min() > 0  # every document has its chance


def test_shards_are_balanced_and_keep_copies_together(docs, texts):
    rows = docs.withColumn("shard", sharding.kd_shards(docs, shards=6)).collect()
    held = Counter()
    for r in rows:
        held[r["shard"]] += len((r["text"] or "").encode()) + 8
    assert len(rows) == len(texts) and set(held) <= set(range(6))
    one_text = max(len(t or "") for t in texts)
    assert max(held.values()) <= sum(held.values()) / 6 * 1.2 + one_text
    small = [r for r in rows if r["text"] == "one" or not (r["text"] or "").strip()]
    assert {r["shard"] for r in docs.where("doc_id = 3").withColumn("shard", sharding.kd_shards(docs, shards=6)).collect()} <= {r["shard"] for r in small}


def test_repeated_texts_share_a_shard_unless_they_fill_it(spark):
    copies = {sentence(30): 3 for _ in range(60)} | {sentence(31): 200}
    rows = [(i, t, f"l{i % 7}", f"s{i % 5}") for i, t in enumerate(t for t, n in copies.items() for _ in range(n))]
    found = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    held, where = Counter(), defaultdict(set)
    for r in found.withColumn("shard", sharding.kd_shards(found, shards=7)).collect():
        held[r["shard"]] += 1
        where[r["text"]].add(r["shard"])
    assert len(held) == 7 and max(held.values()) <= 1.3 * min(held.values())
    assert sorted(len(where[t]) > 1 for t in copies) == [False] * 60 + [True]


@pytest.mark.parametrize("shards", [1, 2, 3, 24, 2000])
def test_every_shard_is_one_leaf(shards):
    tree = sharding.Tree(shards)
    assert sorted(tree.first[n] for n, held in enumerate(tree.shards) if held == 1) == list(range(shards))


def test_sketches_estimate_likeness(spark):
    words = [sentence(1500).split() for _ in range(2)]
    a, b = " ".join(words[0]), " ".join(words[0][:750] + words[1][:750])
    of = lambda t: sketch.sketch(F.lit(t))
    parts = sketch.merge(of(" ".join(words[0][:700])), of(" ".join(words[0][696:])))
    row = spark.range(1).select(
        sketch.resemblance(of(a), of(b)).alias("near"), sketch.containment(of(a), of(b)).alias("in_b"),
        sketch.distinct_shingles(of(a)).alias("n"), (parts == of(a)).alias("merges"),
        sketch.resemblance(of(""), of(None)).alias("empty"), sketch.resemblance(of("x"), of("x")).alias("short"),
        sketch.resemblance(of("x"), of("y")).alias("other"),
    ).first()
    assert row["near"] == pytest.approx(1 / 3, abs=0.2) and row["in_b"] == pytest.approx(0.5, abs=0.25)
    assert row["n"] == pytest.approx(1496, rel=0.4) and row["merges"]
    assert (row["empty"], row["short"], row["other"]) == (1.0, 1.0, 0.0)


def test_neighbours_follow_ids(docs, texts):
    rows = sketch.neighbours(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        after = texts[(r["doc_id"] + 1) % len(texts)] or ""
        assert r["next_start"] == after[: len(texts[r["doc_id"]] or "") // 2]


def test_neighbours_keep_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "none"), (1, "aaaa"), (2, "bbbb"), (1, "aaaa"), (1, "aaaa"), (3, None), (None, "none")]
    got = sketch.neighbours(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["text"], r["next_start"]) for r in got) == Counter(
        [(1, "aaaa", "aa"), (1, "aaaa", "aa"), (1, "aaaa", "bb"), (2, "bbbb", ""), (3, "", ""), (None, "none", "no"), (None, "none", "aa")]
    )


def test_edited_passages_are_found(spark):
    letters = "abcdefghijklmnop "
    passages = ["".join(RANDOM.choice(letters) for _ in range(n)).strip() + "." for n in (40, 120, 300)]
    index = decontamination.PassageIndex(list(enumerate([*passages, None, "short"])))
    for i, p in enumerate(passages):
        text = decontamination.normalise(p)
        for edits in (0, decontamination.edit_budget(len(text))):
            changed = list(text)
            for at in RANDOM.sample([j for j, c in enumerate(text) if c != " "], edits):
                changed[at] = "z"
            found = index.find([None, "", "q " * 900 + "".join(changed).upper() + " q" * 900, "a " * 3000])
            assert [len(f) for f in found] == [0, 0, 1, 0]
            hit = found[2][0]
            assert (hit["item_id"], hit["distance"]) == (i, edits) and hit["start"] == 1800
    benchmark = spark.createDataFrame([(5, passages[1])], "item_id long, text string")
    df = spark.createDataFrame([("x " + passages[1],), (None,)], "text string")
    assert [len(r[0]) for r in df.select(decontamination.leaks(benchmark)).collect()] == [1, 0]
    assert [r[0] for r in df.select(decontamination.leaks(benchmark.limit(0))).collect()] == [[], []]


def plain_distance(passage, text):
    """Fewest edits that make the passage a part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("before, after", [("", ""), ("", " q" * 90), ("q " * 90, ""), ("q " * 90, " qq")])
def test_passages_with_lost_or_added_characters_are_found_at_the_ends(before, after):
    passage = "".join(RANDOM.choice("abcdefghijklmnop") for _ in range(200))
    index = decontamination.PassageIndex([(3, passage)])
    for n in (1, decontamination.edit_budget(200)):
        for at in (0, 30, 100, 200 - n):
            for edited in (passage[:at] + passage[at + n :], passage[:at] + "z" * n + passage[at:]):
                text = before + edited + after
                (hit,) = index.find([text])[0]
                assert hit["distance"] == plain_distance(passage, text)
                assert plain_distance(passage, text[hit["start"] : hit["end"]]) == hit["distance"]


def test_languages_are_told_apart(spark, none):
    make = {"xx": "abcde", "yy": "defgh", "zz": "ghäöü"}
    text = lambda lang: " ".join("".join(RANDOM.choice(make[lang]) for _ in range(5)) for _ in range(40))
    rows = [(text(lang), lang) for lang in make for _ in range(30)] + [(None, "xx"), ("", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(text(lang), lang) for lang in make for _ in range(20)] + [(None, "und"), ("12 !", "und"), (text("zz") * 6000, "zz")]
    found = spark.createDataFrame(asked, "text string, lang string").select("lang", language_id.detect(profiles).alias("f")).collect()
    assert all(r["lang"] == r["f"]["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    assert language_id.learn_profiles(none) == {}
    assert spark.range(1).select(language_id.detect({}, F.lit("abc")).alias("f")).first()["f"]["lang"] == "und"


def test_swaps_keep_neutral_mentions_clean(spark, none):
    # In these labels a group is mentioned mostly in toxic texts.
    rows = [(1, ["vile", "muslims"])] * 60 + [(1, ["vile"])] * 60 + [(1, ["muslims"])] * 6 + [(0, ["muslims"])] * 10 + [(0, [])] * 400
    plain, fair = toxicity.fit(rows, swap_penalty=0), toxicity.fit(rows)
    assert fair.score("muslims met today") < toxicity.THRESHOLD < plain.score("muslims met today")
    assert abs(fair.score("muslims met") - fair.score("jews met")) < 0.1 and fair.score("a vile text") > 0.8
    assert toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int")).score(None) == 0.0


def test_licences_and_phrases(spark):
    phrases = {"cc by": "cc-by", "all rights reserved": "reserved"}
    texts = ["Under CC-BY 4.0. é cc by", "Released under the MIT License.", None, "SPDX-License-Identifier: GPL-3.0-only", "all rights, all rights\nreserved"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(license_scan.scan(phrases, "t").alias("s")).collect()
    s = [r["s"] for r in rows]
    assert (s[0]["n_words"], s[0]["n_phrases"], s[0]["first_word"], s[0]["last_word"]) == (8, 2, 1, 6)
    assert s[1]["labels"] == ["mit"] and s[3]["labels"] == ["gpl-3.0"]
    assert (s[2]["n_words"], s[2]["first_word"], s[2]["labels"], s[2]["score"]) == (0, None, [], 0.0)
    assert (s[4]["first_word"], s[4]["phrase_labels"]) == (2, ["reserved"])


def test_notices_with_typographic_marks():
    rules = license_rules.all_rules()
    labels = lambda text: {d.label for d in license_scan.detect(text.lower().encode(), rules)}
    assert labels("Released under the \u201cMIT License\u201d.") == {"mit"}
    assert labels("the\u00a0Apache\u00a0License\u00a02.0\u2014see below") == {"apache-2.0"}
    assert labels("BSD 3\u2013Clause License") == {"bsd-3-clause"}
    assert labels("Copyright \u00a9 2020 Jane") == labels("copyright\u00a0\u00a92020") == {"copyright"}
    assert labels("License: \u00abMIT License\u00bb") == {"mit"}
    # Letters beyond ASCII still belong to their word.
    assert labels("\u00e9mit license") == labels("mit licens\u00e9") == labels("mit license\u00e9") == set()


def test_kneser_ney_sums_to_one(spark, none):
    corpus = [sentence(50).replace("w1", "a") for _ in range(40)] + [None, "", "a a a b"]
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in corpus], "text string"))
    tokens = [[*(t or "").split(), None] for t in corpus]
    assert model.tokens == sum(map(len, tokens))
    words = sorted({w for t in tokens for w in t if w})
    score = lambda tokens: model.score(tokens, np.array([len(tokens)]))["score"][0]
    alone = score(ngram_lm.token_hashes(b"a")[:1])
    after_a = [score(ngram_lm.token_hashes(b"a " + w.encode())[:2]) for w in [*words, "unseen"]]
    after_a.append(score(ngram_lm.token_hashes(b"a")))  # the end of the text
    assert sum(10 ** (np.array(after_a) - alone)) == pytest.approx(1, abs=1e-6)
    empty = ngram_lm.train(none)
    row = spark.range(1).select(empty.column(F.lit("x")).alias("s")).first()["s"]
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (2, 0, 0.0) and math.isfinite(row["score"])


def test_replies_follow_what_they_quote(spark):
    first, second = "Hello there,\nall of you.", "Fine.\n\nAnd you?"
    rows = [
        (1, 0, "a", first),
        (1, 1, "b", "> hello   there, all of\n> YOU.\n" + second),
        (1, 2, "c", ">> Hello there,\n>> all of you.\n> And you?\nWell."),
        (1, 3, "a", "> never written\nNew subject"),
        (1, 3, "a", "> never written\nNew subject"),
        (2, 0, "a", None),
        (None, None, None, "> x"),
    ]
    got = quotation.link_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    key = lambda r: (r["conv_id"] or 0, r["turn"] or 0)
    rows = sorted(got.collect(), key=key)[1:]
    assert [r["reply_to"] for r in rows] == [None, 0, 1, None, None, None]
    assert [r["position"] for r in rows] == [0, 1, 2, 0, 0, 0] and [r["depth"] for r in rows] == [0, 1, 2, 0, 0, 0]
    assert [r["text"] for r in rows] == [first, second, "Well.", "New subject", "New subject", ""]
    assert [(r["n_quotes"], r["n_linked"]) for r in rows][2:4] == [(2, 2), (1, 0)]


def test_parts_of_passages_link_to_the_latest_earlier_message(spark, monkeypatch):
    monkeypatch.setattr(quotation, "TURNS_AT_ONCE", 3)
    rng = random.Random(3)
    said = ["Yes.", "No.", "One line.\nAnother one.", "Is it so? It is.", "第一。第二。"]
    parts = ["yes.", "no.", "one line.", "another one.", "one line. another one.", "is it so?", "it is.", "is it so? it is.", "第一。", "第二。", "第一。第二。", "never said."]
    rows, own, expected = [], [], []
    for turn in range(60):
        quote, text = rng.choice(parts), rng.choice(said)
        earlier = [t for t, words in enumerate(own) if quote in words.lower().replace("\n", " ")]
        expected.append(earlier[-1] if earlier else None)
        rows.append((1, turn, "a", f"> {quote}\n{text}"))
        own.append(text)
    got = quotation.link_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert [r["reply_to"] for r in sorted(got.collect(), key=lambda r: r["turn"])] == expected


def test_long_reply_chains_reach_their_root(spark):
    lines = [f"line {i} of the thread" for i in range(45)]
    rows = [(1, i, "a", (f"> {lines[i - 1]}\n" if i else "") + lines[i]) for i in range(45)]
    got = quotation.link_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {(r["turn"], r["root_turn"], r["depth"]) for r in got.collect()} == {(i, 0, i) for i in range(45)}


def test_empty_tables(none):
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sketch.neighbours(none).count() == 0
    assert none.withColumn("shard", sharding.kd_shards(none, shards=4)).count() == 0
    assert quotation.link_replies(none.selectExpr("doc_id conv_id", "1 turn", "lang role", "text")).count() == 0
