"""What counts as a word, shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Other Unicode spaces belong to words.  Byte
strings split at exactly those six characters, and UTF-8 never uses their
codes inside another character, so the UTF-8 form is split, not the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SPACES = " \t\n\v\f\r"


def utf8_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for a missing text."""
    return text.encode("utf-8").split() if text else []


@dataclass
class Stretch:
    """The words of some texts as arrays: a hash of each, its edges in ``data``, and its text's number."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


#: Bytes of text that are worked on at a time.
STRETCH_BYTES = 1 << 20


class WordHasher:
    """Splits and hashes whole stretches of text in array operations.

    The hash of a word sums a random value per byte times a power of an odd
    base, modulo 2^64.  Sums over all bytes so far give it for every word by
    one subtraction; the inverse power makes it independent of the place.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.int64).astype(np.uint64)
        self.values[list(SPACES.encode())] = 0
        self.space = np.zeros(256, bool)
        self.space[list(SPACES.encode())] = True
        self._powers(STRETCH_BYTES + 4096)

    def _powers(self, n: int) -> None:
        up, down = np.full((2, n), 1, np.uint64)
        up[1:], down[1:] = self.BASE, pow(self.BASE, -1, 1 << 64)
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def stretches(self, texts: Iterable[str | None]) -> Iterator[Stretch]:
        """The words of ``texts`` in order, about ``STRETCH_BYTES`` at a time.

        A longer text continues in the next stretch, cut at a space.
        """
        parts: list[bytes] = []
        numbers: list[int] = []
        size = 0
        for number, text in enumerate(texts):
            rest = text.encode("utf-8") if text else b""
            while rest:
                part = rest
                if len(rest) > STRETCH_BYTES:
                    cut = re.search(rb"[ \t\n\v\f\r]", rest[STRETCH_BYTES:])
                    part = rest[:STRETCH_BYTES + cut.start()] if cut else rest
                if parts and size + len(part) > STRETCH_BYTES:
                    yield self._hashed(parts, numbers)
                    parts, numbers, size = [], [], 0
                parts.append(part)
                numbers.append(number)
                size += len(part) + 1
                rest = rest[len(part):]
        if parts:
            yield self._hashed(parts, numbers)

    def _hashed(self, parts: list[bytes], numbers: list[int]) -> Stretch:
        data = np.frombuffer(b"\n".join(parts), np.uint8)
        if len(data) > len(self.up):
            self._powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        edges = np.flatnonzero(np.diff(self.space[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = (sums[ends] - sums[starts]) * self.down[starts]
        hashes ^= hashes >> np.uint64(32)
        firsts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        text = np.asarray(numbers)[np.searchsorted(firsts, starts, "right") - 1]
        return Stretch(data, hashes, starts, ends, text)
