"""Scanning documents for licence notices with ordered signature rules.

A document is first searched for a few anchor words; only where one occurs are
the rules tried, and each of them only if its own keyword occurs. Of detections
that overlap, one that lies inside another of equal or better priority is
dropped: "MIT License" inside "released under the MIT License" adds nothing.

Besides the rules, phrases given as words are counted wherever their words
stand next to each other, whatever separates them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.llm import license_rules
from geopulse.llm.license_rules import GAP, WORD_BYTE

# How sure a detection of each priority is.
CONFIDENCE = {
    license_rules.TAG: 1.0,
    license_rules.TEXT: 0.95,
    license_rules.NOTICE: 0.9,
    license_rules.NAME: 0.6,
    license_rules.GENERAL: 0.3,
}
SCAN_TYPE = (
    "n_words long, n_phrases long, first_word long, last_word long, "
    "phrase_labels array<string>, labels array<string>, score double"
)
RESULT = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "n_phrases", "first_word", "last_word")]
    + [(n, pa.list_(pa.string())) for n in ("phrase_labels", "labels")]
    + [("score", pa.float64())]
)
# Maps every byte of a word to "w" and every other one to a blank.
_WORDS = bytes(ord("w") if re.match(rb"[" + WORD_BYTE + rb"]", bytes([b])) else ord(" ") for b in range(256))


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    label: str
    priority: int


def count_words(text: bytes) -> int:
    marks = text.translate(_WORDS)
    return marks.count(b" w") + marks.startswith(b"w")


def detect(text: bytes, rules: list[license_rules.Rule]) -> list[Detection]:
    """Detections in lowered UTF-8 text that no other one contains, by place."""
    if not any(anchor in text for anchor in license_rules.ANCHORS):
        return []
    present: dict[bytes, bool] = {}
    found = []
    for rule in rules:
        for word in rule.keywords:
            if word not in present:
                present[word] = word in text
        if any(present[w] for w in rule.keywords):
            found += [Detection(*m.span(), rule.label, rule.priority) for m in rule.pattern.finditer(text)]
    # By start, longest first: what contains a detection comes before it.
    # reach[p]: how far kept detections of priority p extend.
    reach, kept = [0] * len(CONFIDENCE), []
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.priority, d.label)):
        if max(reach[: d.priority + 1]) < d.end:
            kept.append(d)
            reach[d.priority] = max(reach[d.priority], d.end)
    return kept


def phrase_places(text: bytes, pattern: re.Pattern) -> list[int]:
    """Byte offsets of all places of a phrase, overlapping ones included."""
    return [m.start() for m in pattern.finditer(text)]


def phrase_pattern(phrase: str) -> re.Pattern:
    first, *others = (re.escape(w.encode()) for w in phrase.split())
    rest = b"".join(GAP + w for w in others)
    return re.compile(rb"(?<![" + WORD_BYTE + rb"])" + first + rb"(?=" + rest + rb"(?![" + WORD_BYTE + rb"]))")


def scan(phrases: dict[str, str], text: str | Column = "text") -> Column:
    """Scan a text by the rules and for ``phrases`` (words to label).

    A struct: the number of words, of all places of phrases, the smallest and
    the largest word at which a phrase starts (from 0; NULL if there is none),
    the distinct phrase labels and all distinct labels, both sorted, and how
    sure the best detection is, from 0 to 1. NULL is as an empty text.
    """
    wanted = [(phrase.split()[0].encode(), phrase_pattern(phrase), label) for phrase, label in phrases.items()]

    @F.arrow_udf(SCAN_TYPE)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = license_rules.all_rules()
        for texts in batches:
            rows = []
            for value in texts.cast(pa.binary()):
                body = (value.as_py() or b"").lower()
                places = [(at, label) for first, p, label in wanted if first in body for at in phrase_places(body, p)]
                starts = [at for at, _ in places]
                detections = detect(body, rules)
                from_phrases = sorted({label for _, label in places})
                sure = [CONFIDENCE[d.priority] for d in detections] + [CONFIDENCE[license_rules.NAME]] * bool(places)
                rows.append(
                    {
                        "n_words": count_words(body),
                        "n_phrases": len(places),
                        "first_word": count_words(body[: min(starts)]) if places else None,
                        "last_word": count_words(body[: max(starts)]) if places else None,
                        "phrase_labels": from_phrases,
                        "labels": sorted({*from_phrases, *(d.label for d in detections)}),
                        "score": max(sure, default=0.0),
                    }
                )
            yield pa.array(rows, RESULT)

    return scan_texts(text)
