"""Token ids of whole texts from remembered words, for byte-level BPE vocabularies.

The split pattern of these vocabularies never joins the character before a space
with that space, unless it is white space too.  So a text can be cut before every
space that follows another character, and around a line break between two visible
ones, and each part encoded alone.  Corpora repeat
most of their words: parts are hashed and grouped by the million, and an encoder
only sees each of them once while it is remembered.
"""

from __future__ import annotations

import gc
import string
from array import array
from collections.abc import Callable, Sequence

import numpy as np

from tillroll.llm.texthash import WindowHashes, blocks

#: Parts remembered per Python worker before the older half goes, which bounds its memory.
REMEMBERED_PARTS = 500_000
BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_MARKS = string.punctuation.encode()


def _after_wide_space(buf: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space of more than one byte."""
    at = np.maximum(at, 3)
    one, two, three = buf[at - 1], buf[at - 2], buf[at - 3]
    found = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    found |= (three == 0xE1) & (two == 0x9A) & (one == 0x80)
    found |= (three == 0xE2) & (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF))
    found |= (three == 0xE2) & (two == 0x81) & (one == 0x9F)
    return found | (three == 0xE3) & (two == 0x80) & (one == 0x80)


class WordCache:
    """Ids of texts, given an encoder of their parts."""

    def __init__(self, encode: Callable[[str], Sequence[int]], remembered: int = REMEMBERED_PARTS):
        self.encode = encode
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, part: bytes) -> bytes:
        ids = self.known.get(part) or self.older.get(part)
        if ids is None:
            word = part.rstrip(_MARKS)
            if word and len(word) < len(part) and word.decode()[-1].isalpha():  # marks after a letter are a piece of their own
                ids = self._ids(word) + self._ids(part[len(word) :])
            else:
                ids = array("i", self.encode(part.decode())).tobytes()
        self.known[part] = ids
        return ids

    def ids(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in UTF-8, one after the other, and the offset of each text's ids."""
        found, sizes = [], []
        for _, buf, offsets in blocks(texts, BLOCK_BYTES):
            if len(self.known) > self.remembered // 2:
                self.known, self.older = {}, self.known
            cut = buf == 32
            cut[1:] &= ~_WHITE[buf[:-1]]
            wide = np.flatnonzero(cut[1:] & (buf[:-1] > 127)) + 1
            cut[wide[_after_wide_space(buf, wide)]] = False
            line = np.flatnonzero((buf[1:-1] == 10) & _VISIBLE[buf[:-2]] & _VISIBLE[buf[2:]]) + 1
            cut[line] = cut[line + 1] = True
            cut[offsets[:-1][offsets[:-1] < len(buf)]] = True
            start = np.flatnonzero(cut)
            if not len(start):
                sizes.append(np.zeros(len(offsets) - 1, np.int64))
                continue
            end = np.append(start[1:], len(buf))
            _, sample, which = np.unique(WindowHashes(buf).between(start, end), return_index=True, return_inverse=True)
            raw, known = buf.tobytes(), self.known
            gc.disable()  # encoders keep millions of small tuples, none of them in a cycle
            try:
                parts = map(raw.__getitem__, map(slice, start[sample].tolist(), end[sample].tolist()))
                ids = [known.get(part) or self._ids(part) for part in parts]
            finally:
                gc.enable()
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            place = np.cumsum(size) - size
            count = size[which]
            after = np.cumsum(count)
            at = np.repeat(place[which] - after + count, count) + np.arange(after[-1])
            found.append(np.frombuffer(b"".join(ids), np.int32)[at])
            sizes.append(np.diff(np.append(0, after)[np.searchsorted(start, offsets)]))
        total = np.concatenate([np.zeros(1, np.int64), *sizes])
        return np.concatenate(found) if found else np.zeros(0, np.int32), np.cumsum(total)
