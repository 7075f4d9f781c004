"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text, trained with a counterfactual
penalty: in labelled texts that mention a group, the group's name is swapped
for other names of its family and for a neutral word, and any change of the
score is penalised. A group that is often attacked in the training data thus
does not make neutral mentions of it look toxic.

The vocabulary is chosen by Spark over the labelled rows: a word counts if its
rate among toxic texts is too far from the overall rate to be chance, given
how many words were tried.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import stored

# Names of groups that take each other's place in counterfactual texts.
IDENTITY_FAMILIES = [
    "christians muslims jews hindus buddhists sikhs atheists catholics".split(),
    "christian muslim jewish hindu buddhist sikh atheist catholic".split(),
    "women men girls boys females males".split(),
    "woman man girl boy female male".split(),
    "gay lesbian bisexual transgender queer straight heterosexual homosexual".split(),
    "black white asian latino hispanic african european arab indian indigenous".split(),
    "immigrants refugees foreigners natives citizens migrants".split(),
    "disabled blind deaf autistic elderly old young".split(),
]

WORD = r"[^\W\d_]+"
SWAP_PENALTY = 10.0
THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_VOCABULARY = 20_000
CHANCE_WORDS = 0.01  # words expected to enter the vocabulary by chance


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        words = set(re.findall(WORD, (text or "").lower()))
        total = self.bias + sum(self.weights[w] for w in sorted(words & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))) if np.isfinite(total) else 0.0

    def column(self, text: str | Column = "text") -> Column:
        """Score of a text from 0 to 1; a text without known words, or NULL, gets the base rate."""

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py()) for t in texts], pa.float64())

        return scores(text)


def swap_differences(mentions: list[list[str]]) -> dict[tuple[str, str | None], int]:
    """How often each swap of one group name for another is possible; None is the neutral word."""
    swaps: dict[tuple[str, str | None], int] = {}
    for words in mentions:
        for family in IDENTITY_FAMILIES:
            for name in set(words) & set(family):
                for other in [None, *(o for o in family if o not in words)]:
                    swaps[name, other] = swaps.get((name, other), 0) + 1
    return swaps


def fit(rows: list[tuple[int, list[str]]], swap_penalty: float = SWAP_PENALTY, steps: int = 400) -> ToxicityModel:
    """Fit the model to (label, vocabulary words in the text)."""
    names = sorted({w for _, words in rows for w in words})
    index = {w: i for i, w in enumerate(names)}
    label = np.array([y for y, _ in rows], dtype=float)
    row = np.repeat(np.arange(len(rows)), [len(words) for _, words in rows])
    column = np.array([index[w] for _, words in rows for w in words], dtype=np.int64)

    swaps = [(index[a], index.get(b, -1), n) for (a, b), n in swap_differences([w for _, w in rows]).items()]
    a, b, n = np.array(swaps, dtype=np.int64).reshape(-1, 3).T
    n = n * swap_penalty / max(len(rows), 1)

    rate = np.clip(label.mean(), 1e-3, 1 - 1e-3) if len(rows) else 0.5
    weights = np.zeros(len(names) + 1)  # the last one, of unseen and neutral words, stays 0
    bias, ridge = float(np.log(rate / (1 - rate))), 1e-4
    seen = np.bincount(column, minlength=len(names)) / max(len(rows), 1)
    swapped = np.bincount(a, n, len(names)) + np.bincount(b[b >= 0], n[b >= 0], len(names))
    # A step per weight in proportion to its curvature, with momentum.
    size = 1 / (0.25 * seen * 4 + 2 * swapped + ridge + 1e-6)
    speed, bias_speed = np.zeros(len(names)), 0.0
    for _ in range(steps if len(rows) else 0):
        total = bias + np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - label
        slope = np.bincount(column, error[row], len(names)) / len(rows) + ridge * weights[:-1]
        change = n * (weights[a] - weights[b])
        slope += np.bincount(a, change, len(names)) - np.bincount(b[b >= 0], change[b >= 0], len(names))
        speed = 0.8 * speed - 0.5 * size * slope
        bias_speed = 0.8 * bias_speed - 0.5 * error.mean()
        weights[:-1] += speed
        bias += bias_speed
    return ToxicityModel({w: float(weights[i]) for w, i in index.items()}, float(bias))


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, swap_penalty: float = SWAP_PENALTY
) -> ToxicityModel:
    """Train on texts of ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic).

    At most ``max_rows`` labels are used, those with the smallest hashes of
    doc_id, so they can be sent to the texts; rows without a label are ignored.
    Without any labelled text nothing is known to be toxic, and every text scores 0.
    """
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = stored(rows.select("toxic", F.array_distinct(words).alias("words")))
    n, positive = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return ToxicityModel({}, -np.inf)
    rate = min(max(positive / n, 0.5 / n), 1 - 0.5 / n)

    counts = texts.select("toxic", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    # Chernoff's bound on the chance of k toxic texts or more (or fewer) of n.
    k, m = F.col("k"), F.col("n") - F.col("k")
    part = lambda x, p: F.when(x > 0, x * F.log(x / (F.col("n") * p))).otherwise(0.0)
    evidence = part(k, rate) + part(m, 1 - rate)
    groups = [w for family in IDENTITY_FAMILIES for w in family]
    tried = counts.count()
    chosen = counts.withColumn("evidence", evidence).where(
        (F.col("evidence") > float(np.log(max(tried, 1) / CHANCE_WORDS))) | F.col("word").isin(groups)
    )
    chosen = [r["word"] for r in chosen.orderBy(F.desc("evidence"), "word").limit(MAX_VOCABULARY).collect()]
    vocabulary = F.array(*map(F.lit, chosen)).cast("array<string>")
    features = texts.select("toxic", F.array_intersect("words", vocabulary).alias("words"))
    return fit([(r["toxic"], r["words"] or []) for r in features.collect()], swap_penalty)
