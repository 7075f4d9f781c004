"""Token ids of texts by a tokenizer file, each repeated word encoded once.

No token reaches from a word across the white space after it, so a text's
tokens are those of its parts: a word with the white space before it. Parts are
what is encoded; most of them repeat, and long texts can be taken in slices.
Which kinds of white space end a part is read from the vocabulary. Tokenizers
that treat the start of a text in their own way get whole texts.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

ASCII_SPACE = " \t\n\r\v\f"
# Steps of a tokenizer file that change a part as they change the whole text.
LOCAL_STEPS = {"Sequence", "NFC", "NFD", "Lowercase", "Replace", "Split", "ByteLevel", "Digits", "Punctuation"}

BATCH_BYTES = 1 << 20  # of text in one call of a tokenizer
SLICE_CHARS = 1 << 20  # of a long text at a time


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable
    ones stand for themselves, the others for 256 and up in their order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Cutter:
    """Cuts texts where one of the characters ``ends`` follows a word; never if there are none."""

    def __init__(self, ends: str):
        self.part = re.compile(rf"\s*\S+(?:[^\S{ends}]\s*\S*)*|\s+" if ends else r"(?s:.+)")
        self.border = re.compile(rf"(?<=\S)(?=[{ends}])" if ends else r"\Z")

    def parts(self, text: str) -> list[str]:
        return self.part.findall(text)

    def slices(self, text: str) -> Iterator[str]:
        """The text in slices that end where parts do."""
        at = 0
        while at < len(text):
            border = self.border.search(text, at + SLICE_CHARS)
            to = border.start() if border else len(text)
            yield text[at:to]
            at = to

    def even_groups(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
        """All texts as (index, parts) in groups of about equal size: long texts
        come in slices, short ones share a group."""
        group, size = [], 0
        for index, text in enumerate(texts):
            for piece in self.slices(text or ""):
                if group and size + len(piece) > 2 * SLICE_CHARS:
                    yield group
                    group, size = [], 0
                group.append((index, self.parts(piece)))
                size += len(piece)
        if group:
            yield group


class Encoder:
    """A tokenizer of the library ``tokenizers`` (.json) or ``sentencepiece`` (.model).

    ``start`` is the blank that the library puts before a text, if it does; what
    :meth:`encode` gets must begin with it. No begin, end, truncation or padding is
    applied. Strings of special tokens inside a text are handled as the library
    does by default, or as ordinary text if ``plain``. ``tokens`` has the bytes
    of each id, and ``ends`` the white space that always ends a part.
    """

    def __init__(self, path: str, plain: bool = False):
        self.start = self.blank = ""
        local = self._open_pieces(path) if path.endswith(".model") else self._open_json(path, plain)
        inside = {c for t in self.tokens for c in re.findall(r"\S(\s)", t.decode(errors="replace"))}
        self.ends = "".join(c for c in ASCII_SPACE if local and c not in inside)

    def _open_json(self, path: str, plain: bool) -> bool:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        t = Tokenizer.from_file(path)
        t.no_truncation()
        t.no_padding()
        t.encode_special_tokens = plain
        self.encode = lambda texts: [e.ids for e in t.encode_batch_fast(texts, add_special_tokens=False)]
        names, values = [t.id_to_token(i) or "" for i in range(max(t.get_vocab().values()) + 1)], byte_characters()
        self.tokens = [bytes(values[c] for c in n) if values.keys() >= set(n) else n.encode() for n in names]
        steps = json.dumps([json.loads(t.to_str())[k] for k in ("normalizer", "pre_tokenizer")])
        added = t.get_added_tokens_decoder().values()
        return (
            LOCAL_STEPS.issuperset(re.findall(r'"type": "(\w+)"', steps))
            and '"add_prefix_space": true' not in steps
            and not any(a.lstrip or a.rstrip or re.search(r"\s", a.content) for a in added)
        )

    def _open_pieces(self, path: str) -> bool:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = model.normalizer_spec
        blank = "▁"  # how pieces write a blank
        self.tokens = [
            bytes([int(x.piece[3:5], 16)]) if x.type == x.BYTE else x.piece.replace(blank, " ").encode() for x in model.pieces
        ]
        local = not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        self.start = " " if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = rules.add_dummy_prefix and not local
        cut = len(self.start) if rules.add_dummy_prefix else 0
        p = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.encode = lambda texts: p.encode([t[cut:] for t in texts], num_threads=1)
        return local

    def ready(self, text: str | None) -> str:
        """The text as :meth:`encode` wants it; what stands for a blank in the vocabulary is one."""
        return self.start + (text.replace(self.blank, " ") if self.blank else text) if text else ""


@cache
def open_encoder(path: str, plain: bool = False) -> Encoder:
    """The encoder of a file, opened once in each Python process."""
    return Encoder(path, plain)


class Memory:
    """What ``work`` makes of each part seen lately, for parts of ``most`` characters in all."""

    def __init__(self, work: Callable[[list[str]], Iterable[Any]], most: int = 1 << 23):
        self.work, self.most = work, most
        self.known: dict[str, Any] = {}
        self.chars = 0

    def learn(self, parts: set[str]) -> dict[str, Any]:
        """A table that holds all ``parts``; new ones are worked on in batches of even size."""
        if self.chars > self.most:
            self.known, self.chars = {}, 0
        for batch in even_batches(parts.difference(self.known)):
            self.known.update(zip(batch, self.work(batch)))
            self.chars += sum(map(len, batch))
            gc.freeze()  # what is remembered holds no cycles to look for
        return self.known


def even_batches(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Texts in lists of about ``most`` bytes, longer texts alone."""
    batch, size = [], 0
    for text in texts:
        n = len(text) if text.isascii() else len(text.encode())
        if batch and size + n > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += n
    if batch:
        yield batch
