"""Token ids of many texts with a given tokenizer, looking up each distinct word once.

The tokenizers here never merge across a single space between words, so a text's ids are
those of its words in turn. Words repeat far more often than texts do; a task keeps the
ids of those it has met. Texts with other white space next to a space, or with the text of
a marker such as the end of a document, are encoded whole; a marker has an id of its own.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable

#: Words whose ids a task keeps; further ones are encoded each time they occur.
KEPT_WORDS = 1_200_000

_RUN = re.compile(r" \s|\s ")
_LONE_CONTROL = re.compile("[\x1c-\x1f]")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers."""

    def __init__(self, ids, before: str):
        self._ids, self._before = ids, before
        self._marks = {mark: ids(mark) for mark in ".,;:!?"}
        self._folds_case = ids("A") == ids("a")

    def __missing__(self, word: str) -> bytes:
        # Tokens end between a letter and a mark, so the word before the mark may be known.
        if word[-1:] in self._marks and word[-2:-1].isalpha():
            found = self[word[:-1]] + self._marks[word[-1]]
        elif self._folds_case and word.isascii() and word != word.lower():
            found = self[word.lower()]
        else:
            found = self._ids(self._before + word)
        if len(self) < KEPT_WORDS:
            self[word] = found
        return found


class Encoder:
    """Encodes texts with the tokenizer in ``path``.

    ``keeps_spaces``: whether a space belongs to the word after it (byte-level
    vocabularies) or is dropped (vocabularies with word ends).
    """

    def __init__(self, path: str, keeps_spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._markers = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._whole = lambda text: _packed(tokenizer.encode(text, add_special_tokens=False).ids)
        self._first = _Words(self._whole, "")
        self._later = _Words(self._whole, " ") if keeps_spaces else self._first
        self._keeps_spaces = keeps_spaces

    def __call__(self, text: str | None) -> bytes:
        """The text's ids, four bytes each; none for a null text."""
        if not isinstance(text, str) or not text:
            return b""
        if any(marker in text for marker in self._markers):
            return self._whole(text)
        if not self._keeps_spaces:
            return self._whole(text) if _LONE_CONTROL.search(text) else b"".join(map(self._first.__getitem__, text.split()))
        if _RUN.search(text):
            return self._whole(text)
        first, *later = text.split(" ")
        return self._first[first] + b"".join(map(self._later.__getitem__, later))


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder(path: str, keeps_spaces: bool) -> Encoder:
    """The process's encoder for a tokenizer, which keeps its words from task to task."""
    if (path, keeps_spaces) not in _encoders:
        _encoders[path, keeps_spaces] = Encoder(path, keeps_spaces)
    return _encoders[path, keeps_spaces]


def encode_all(path: str, keeps_spaces: bool, texts: Iterable[str | None], end: int) -> list[bytes]:
    """Ids of every text with the id ``end`` behind them."""
    ids, last = encoder(path, keeps_spaces), end.to_bytes(4, "little")
    return [ids(t) + last for t in texts]
