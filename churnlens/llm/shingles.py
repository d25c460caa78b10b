"""Hashes of words and word windows, computed with NumPy over whole texts.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``. All of those
are single bytes in UTF-8, so texts are cut and hashed as bytes. Hashes have 64
bits and depend on the words' bytes alone, so every task computes the same.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Longer texts are hashed piece by piece, cut at white space.
_PIECE = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        factors = np.full(size, base, dtype=_U)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 byte of each word of a text given as bytes."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of a text; none for null or blank texts."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, dtype=_U)
    out, done = [], 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        begin, end = starts[done:upto] - low, ends[done:upto] - low
        values = (data[low:ends[upto - 1]].astype(_U) + _U(1)) * _power(_BASE, int(end[-1]))
        sums = np.zeros(len(values) + 1, dtype=_U)
        np.cumsum(values, out=sums[1:])
        out.append((sums[end] - sums[begin]) * _power(_INVERSE, int(begin[-1]) + 1)[begin])
        done = upto
    return mix(np.concatenate(out) + (ends - starts).astype(_U))


def join_windows(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    """Hashes of windows made of a window of ``left`` and the one of ``right`` that starts ``offset`` words later."""
    n = min(len(left), len(right) - offset)
    if n <= 0:
        return np.empty(0, dtype=_U)
    return mix(left[:n] * _U(0xD6E8FEB86659FD93) + right[offset:offset + n])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words, by repeated doubling."""
    out, length = None, 0
    power, width = words, 1
    while True:
        if size & width:
            out = power if out is None else join_windows(out, power, length)
            length += width
        if length == size:
            return out
        power, width = join_windows(power, power, width), width * 2
