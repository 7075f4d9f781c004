"""How many tokens a tokenizer makes of each text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.llm.encoding import Cutter, Memory, open_encoder


@cache
def _lengths(path: str) -> Memory:
    """Numbers of tokens, kept for all tasks that a Python process runs."""
    encode = open_encoder(path).encode
    return Memory(lambda parts: map(len, encode(parts)))


def count_tokens(path: str, text: str | Column = "text") -> Column:
    """Number of tokens of each text by the tokenizer file ``path``.

    A .json file is read by the library tokenizers, a .model file by
    sentencepiece; the executors need the file under the same path. Counts equal
    those of the whole text without begin or end tokens, however long it is. NULL
    and empty texts have 0. Only the counts leave the Python workers.
    """

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = open_encoder(path)
        cutter = Cutter(encoder.ends)
        for texts in batches:
            found = [0] * len(texts)
            whole = (encoder.ready(t.as_py()) for t in texts)
            for group in cutter.even_groups(whole):
                known = _lengths(path).learn(set(chain.from_iterable(parts for _, parts in group)))
                for index, parts in group:
                    found[index] += sum(map(known.__getitem__, parts))
            yield pa.array(found, pa.int64())

    return counts(text)
