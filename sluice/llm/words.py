"""Words of many texts as 64-bit codes, computed with array operations.

A word's code is a polynomial over its UTF-8 bytes modulo 2**64, mixed at the end. It
depends on the word alone, so codes from different tasks can be compared, counted and
joined. Two of a billion distinct words share a code with a chance of a few percent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from unicodedata import category, decimal

import numpy as np

#: Bytes of text that are hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 3
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)

#: Bytes that part words when only ASCII white space does.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that part words when everything but letters does (bytes over 127 belong to letters).
NOT_LETTERS = ~((np.arange(256) >= 128) | np.isin(np.arange(256), [*range(65, 91), *range(97, 123)]))

#: The same when digits belong to words too.
NOT_LETTERS_OR_DIGITS = NOT_LETTERS & ~np.isin(np.arange(256), range(48, 58))

#: First and last characters of scripts that put no blanks between words: Thai and Lao, Burmese,
#: Khmer, Chinese and Japanese with their half-width forms and rare characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))


class _Parted(dict):
    """What each character becomes: itself, a blank, nothing, or a word of its own."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        kind = category(char)
        if kind == "Nd":
            found = str(decimal(char))
        elif point < 128 or kind[0] in "LM":
            found = f" {char} " if any(a <= point <= b for a, b in UNSPACED) else char
        else:  # soft hyphens and the like are invisible inside words, but a zero width space parts them
            found = "" if kind == "Cf" and point != 0x200B else " "
        self[point] = found
        return found


_parted = _Parted()


def part_letters(text: str) -> str:
    """``text`` with blanks for non-ASCII signs and spaces and around characters of scripts without blanks, and with ASCII digits.

    Split by ``NOT_LETTERS_OR_DIGITS`` afterwards, copies that differ in the kind of quotes, dashes or
    spaces have the same words, and a Chinese sentence has a word per character.
    """
    if text.isascii() or all(_parted[ord(c)] == c for c in set(text)):
        return text
    return text.translate(_parted)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """One code per run of ``size`` words; the whole sequence where it is shorter."""
    size = min(size, len(codes))
    total = np.zeros(max(len(codes) - size + 1, 0) if size else 0, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(3) + codes[k : len(codes) - size + 1 + k])
    return total


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < size:
        size = max(size, CHUNK_BYTES + 1)
        steps = np.full(size, _STEP, np.uint64)
        back = np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverse = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverse


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(bounds) - 1`` of a batch.

    Words ``bounds[i]:bounds[i + 1]`` belong to text ``first + i``.
    """

    first: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    buffer: np.ndarray
    _sums: np.ndarray

    def codes(self, prefix: int | None = None) -> np.ndarray:
        """One code per word, or per first ``prefix`` bytes of each word."""
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return self._coded(self.starts, ends)

    def suffix_codes(self, size: int) -> np.ndarray:
        """One code per last ``size`` bytes of each word."""
        return self._coded(np.maximum(self.starts, self.ends - size), self.ends)

    def texts(self) -> np.ndarray:
        """Per word, the position of its text in the batch."""
        return self.first + np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def _coded(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, inverse = _power_tables(len(self.buffer) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])


def split_words(texts: Sequence[bytes], parted_by: np.ndarray, chunk: int = CHUNK_BYTES) -> Iterator[Words]:
    """Split encoded texts at the bytes marked in ``parted_by``, half a megabyte at a time."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < chunk):
            size += len(texts[last]) + 1
            last += 1
        part = texts[first:last]
        buffer = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
        inside = np.zeros(len(buffer) + 1, np.int8)
        inside[1:] = ~parted_by[buffer]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        text_starts = np.cumsum([0, *(len(t) + 1 for t in part)])
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_LETTERS[buffer] * _power_tables(len(buffer) + 1)[0][: len(buffer)], out=sums[1:])
        yield Words(first, np.searchsorted(starts, text_starts), starts, ends, buffer, sums)
        first = last
