"""Rabin-Karp hashes of every window of a sequence, and anchors that equal windows share.

All functions work on arrays of unsigned 64-bit numbers and wrap around.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** 0 up to base ** (2 ** bits - 1)."""
    factors = np.full(1 << bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over all bits of the result, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal spans have equal hashes wherever they lie."""
    bits = max(12, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(BASE, bits)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(INVERSE, bits)[starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` values, by start."""
    starts = np.arange(max(len(values) - length + 1, 0))
    return span_hashes(values, starts, starts + length)


def sliding(values: np.ndarray, width: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """The minimum (or maximum) of every ``width`` values in a row, in about log2(width) passes."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(values: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For every window of ``length`` values, the smallest hash of a run of ``gram`` values in it.

    Equal windows have the same anchor, and neighbouring windows mostly share
    theirs, so a text has far fewer anchors than windows.
    """
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    return sliding(window_hashes(values, gram), length - gram + 1)


def anchor_places(values: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a sequence's windows, and how often their runs occur in the sequence."""
    anchors = np.unique(window_anchors(values, length, gram))
    runs = window_hashes(values, gram) if len(anchors) else anchors
    return np.unique(runs[np.isin(runs, anchors)], return_counts=True)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in the UTF-8 bytes of a text."""
    letter = np.zeros(len(data) + 2, dtype=bool)
    letter[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    return span_hashes(mix(data.astype(np.uint64) + np.uint64(1)), *word_spans(data))
