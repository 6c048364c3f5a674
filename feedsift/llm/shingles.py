"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RNG = np.random.Generator(np.random.PCG64(7))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(0, 2**62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.full((2, max(size, 1 << 16)), [[_BASE], [_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse): bytes i to j hash to ``(sums[j] - sums[i]) * inverse[i]``, wherever they stand."""
    power, inverse = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * power[:len(raw)], out=sums[1:])
    return sums, inverse


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``: a polynomial in its bytes, lower-cased in ASCII.

    Words end at blanks, tabs and line breaks. A running sum of all terms
    gives every word's polynomial as the difference at its ends.
    """
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums, inverse = running_sums(raw)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of SHINGLE_WORDS consecutive words.

    A shorter text is one shingle; without words the set is empty.
    """
    words = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for place in range(size):
        total += words[place:place + count] * _PLACE[place]
    found = np.sort(mix(total))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
