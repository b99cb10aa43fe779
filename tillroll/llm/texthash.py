"""Vectorised hashing of words, word shingles and byte strings over blocks of texts.

Texts are handled as UTF-8 bytes.  A block of texts is one byte buffer with the
offset of each text in it, so NumPy hashes every word of the block in a few
passes instead of looping over words.  Words are runs of bytes other than space
and the control characters 9-13; ASCII letters are lower-cased on request.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U64 = np.uint64
SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(29))
    x = x * U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(32))


#: One random-looking odd number per byte value, and one per word of a shingle.
_BYTE_CODE = mix(np.arange(1, 257, dtype=U64)) | U64(1)
_WORD_CODE = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=U64)) | U64(1)


class _Powers:
    """Powers of an odd base modulo 2**64, extended when a longer text arrives."""

    def __init__(self, base: int):
        self.base = base
        self.table = np.ones(1, dtype=U64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.table):
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, self.base, dtype=U64)
            steps[0] = 1
            self.table = np.cumprod(steps, dtype=U64)
        return self.table[:n]


_POWERS = _Powers(_BASE)
_INVERSES = _Powers(pow(_BASE, -1, 1 << 64))

_CHECK_BASE = 0xC2B2AE3D27D4EB4F
_CHECK_CODE = mix(np.arange(2001, 2257, dtype=U64)) | U64(1)
_CHECK_POWERS = _Powers(_CHECK_BASE)
_CHECK_INVERSES = _Powers(pow(_CHECK_BASE, -1, 1 << 64))


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of texts of about ``limit`` bytes."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= limit):
            size += len(texts[last])
            last += 1
        part = texts[first:last]
        offsets = np.zeros(len(part) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in part], out=offsets[1:])
        yield first, np.frombuffer(b"".join(part), dtype=np.uint8), offsets
        first = last


def word_hashes(buf: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in the block, and the number of words before each text."""
    solid = ~_SPACE[buf]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(buf)]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    first_word = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=U64), first_word
    at = np.flatnonzero(solid)
    owner = np.cumsum(begins)[at] - 1
    within = at - starts[owner]
    letters = buf[at]
    codes = _BYTE_CODE[_LOWER[letters] if lower else letters]
    codes *= _POWERS.upto(int(within.max()) + 1)[within]
    return mix(np.add.reduceat(codes, np.searchsorted(at, starts))), first_word


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each run of five words; of the whole sequence when there are fewer (none for none)."""
    n = len(words)
    if n == 0:
        return words
    if n < SHINGLE_WORDS:
        return mix(np.array([np.sum(words * _WORD_CODE[:n], dtype=U64) + U64(n)], dtype=U64))
    total = words[: n - SHINGLE_WORDS + 1] * _WORD_CODE[0]
    for k in range(1, SHINGLE_WORDS):
        total = total + words[k : n - SHINGLE_WORDS + 1 + k] * _WORD_CODE[k]
    return mix(total)


class WindowHashes:
    """Hash of any byte range of a buffer in constant time, from one running sum.

    ``check`` gives a second, independent hash; both together have 128 bits.
    """

    def __init__(self, buf: np.ndarray, check: bool = False):
        codes, powers, inverses = (_CHECK_CODE, _CHECK_POWERS, _CHECK_INVERSES) if check else (_BYTE_CODE, _POWERS, _INVERSES)
        self.sums = np.zeros(len(buf) + 1, dtype=U64)
        np.cumsum(codes[buf] * powers.upto(len(buf)), dtype=U64, out=self.sums[1:])
        self.shift = inverses.upto(len(buf) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges ``start`` (inclusive) to ``end`` (exclusive)."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(U64))

    def every(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position that has as many."""
        count = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:count]) * self.shift[:count] + U64(size))
