"""Language vectors of many short texts in a script with many letters, made up for the test."""

import random
import subprocess
import sys
from pathlib import Path

import numpy as np

from geopulse.llm import language_id


def short_texts(n, letters):
    r = random.Random(5)
    return ["".join(chr(0x4E00 + r.randrange(letters)) for _ in range(50)) for _ in range(n)]


def test_blocks_give_the_same_vectors(monkeypatch):
    texts = [None, "", "one two", *short_texts(200, 90), "a b " * 300]
    table = language_id.Encoder().encode(texts)
    monkeypatch.setattr(language_id, "MOST_CELLS", 0)
    monkeypatch.setattr(language_id, "BLOCK_TRIGRAMS", 100)
    assert np.array_equal(language_id.Encoder().encode(texts), table)


def test_memory_stays_bounded():
    """10,000 texts with about 500,000 different trigrams, in a process of their own."""
    code = (
        "import resource, numpy as np; from geopulse.llm import language_id; from tests.llm.test_language_memory import short_texts;"
        "before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss;"
        "v = language_id.Encoder().encode(short_texts(10_000, 5000));"
        "assert np.allclose(np.linalg.norm(v, axis=1), 1, atol=1e-5);"
        "print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)"
    )
    root = Path(__file__).parents[2]
    found = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert int(found.stdout) < 1 << 20  # kilobytes
