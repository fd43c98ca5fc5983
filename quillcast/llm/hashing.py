"""Hashes of words and byte strings for many texts at once, computed on NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Lower-cases A-Z; white space (space, tab to carriage return) becomes a space, all other bytes stay.
BLANK_SEPARATED = bytes(32 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z; keeps digits, letters and all bytes of other scripts, everything else becomes a space.
ALPHANUMERIC = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                     for b in range(256))

_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** (0 .. n - 1)`` modulo 2**64."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` bytes; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


class Spans:
    """Hash of any stretch of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Hashes of every stretch of ``length`` bytes."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.empty(0, np.uint64)


@dataclass
class Words:
    """The words of several texts in a row: where they stand, the text of each, and the first word of each text."""
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    spans: Spans

    @property
    def hashes(self) -> np.ndarray:
        return self.spans.hash(self.start, self.end)


def words(texts: list[bytes], table: bytes) -> Words:
    """Words of ``texts`` after ``table`` has mapped their bytes; words stand between spaces."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
    edges = np.diff((data != 32).astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    first = np.searchsorted(start, text_starts)
    count = np.diff(first)
    return Words(data, start, end, np.repeat(np.arange(len(texts)), count), first[:-1], count, Spans(data))
