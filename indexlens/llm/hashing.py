"""Vectorised hashing of the words of many texts at once.

The words of a batch are found and hashed with a handful of NumPy operations
over the joined bytes, so no Python code runs per word.  A word's hash depends
on its bytes alone: the same word has the same hash in every text, batch and
process.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes that separate words: space and the control characters tab to return.
WORD_BREAKS = b" \t\n\x0b\x0c\r"

#: Bytes hashed at a time.  It bounds the temporary arrays, whatever the texts' length.
WINDOW_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BREAK = np.zeros(256, bool)
_BREAK[list(WORD_BREAKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: One random 64-bit value per byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class SpanHasher:
    """Hashes of arbitrary byte spans of a buffer, from running sums.

    The sum of ``value[byte] * base**position`` over a span, divided by the
    power at its start, is a polynomial hash that doesn't depend on where the
    span lies.  Arithmetic is modulo 2**64, where an odd base has an inverse.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) >= size:
            return
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        self._powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 2**64)
        self._inverses = np.cumprod(steps, dtype=np.uint64)

    def sums(self, buffer: np.ndarray) -> np.ndarray:
        """Running sums for ``spans``; one longer than the buffer."""
        self._grow(len(buffer) + 1)
        sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * self._powers[:len(buffer)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


_HASHER = SpanHasher()


class Words(NamedTuple):
    """Words of a batch in order; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    hashes: np.ndarray
    parts: list[np.ndarray]


def hash_words(texts: list[str | None], lower: bool = True, parts: tuple[int, ...] = ()) -> Words:
    """Hash every word of every text; a null text has none.

    ``lower`` folds A-Z.  For each length in ``parts`` the result also holds the
    hashes of the words' first so many bytes, or last ones if it is negative.
    """
    data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    buffer = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    firsts = np.cumsum([0] + [len(x) + 1 for x in data])
    starts_all, hashes_all = [], []
    parts_all: list[list[np.ndarray]] = [[] for _ in parts]
    at = 0
    while at < len(buffer):
        end = _window_end(buffer, at)
        window = _LOWER[buffer[at:end]] if lower else buffer[at:end]
        inside = np.zeros(len(window) + 2, np.int8)
        inside[1:-1] = ~_BREAK[window]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = _HASHER.sums(window)
        starts_all.append(starts + at)
        hashes_all.append(_HASHER.spans(sums, starts, ends))
        for found, size in zip(parts_all, parts):
            found.append(_HASHER.spans(sums, starts, np.minimum(ends, starts + size)) if size > 0
                         else _HASHER.spans(sums, np.maximum(starts, ends + size), ends))
        at = end
    bounds = np.searchsorted(np.concatenate(starts_all), firsts)
    return Words(bounds, np.concatenate(hashes_all), [np.concatenate(x) for x in parts_all])


def _window_end(buffer: np.ndarray, at: int) -> int:
    """End of the next window: just after a word break, so that no word is cut."""
    end = min(at + WINDOW_BYTES, len(buffer))
    while end < len(buffer):
        breaks = np.flatnonzero(_BREAK[buffer[at:end]])
        if len(breaks):
            return at + int(breaks[-1]) + 1
        end = min(end + WINDOW_BYTES, len(buffer))
    return end
