"""Fingerprints of documents that stay alike when parts of the text change.

A fingerprint holds a text's least probable features.  Every window of 64 bytes is a
feature; its byte entropy says how usual it is, because most windows of ordinary
text have nearly the same.  ``feature_ranks`` counts the entropies of all windows of
a corpus and ranks them from rare to common.  A window is selected if it has the best
rank in enough of the neighbourhoods that it lies in, which depends on the text
around it alone, so an edit elsewhere doesn't matter.

Selected features are hashed into a chain of small Bloom filters in order of the
text.  Two fingerprints are compared by the bits that their filters share beyond
those that they would share by chance.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from tillroll.llm.texthash import blocks, mix

#: Bytes of a feature, and features that compete in a neighbourhood (both a power of two).
WINDOW = NEIGHBOURS = 64
#: Neighbourhoods in which a feature must come first to be selected.
FIRST_IN = 16
#: Steps of the entropy scale; features below ``PLAIN`` (rulers, padding) come last whatever their number.
LEVELS, PLAIN = 1000, 333
#: Each filter takes this many features and sets a few bits for each.
FILTER_FEATURES, FILTER_BITS, BITS_PER_FEATURE = 160, 2048, 5
#: Texts are handled in blocks that fit the processor's cache.
BLOCK_BYTES = 1 << 17

_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**16).astype(np.int64)
#: By how much the weight of a byte value grows with its n-th occurrence in the window.
_GAIN = np.append(0, np.diff(_WEIGHT))
_MOST = int(_WEIGHT[WINDOW])
_LETTER = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(5001, 5001 + WINDOW, dtype=np.uint64)) | np.uint64(1)


def entropy_levels(buf: np.ndarray) -> np.ndarray:
    """The step on the entropy scale of the window that starts at each byte that has a whole one."""
    size = len(buf)
    if size < WINDOW:
        return np.zeros(0, np.int64)
    # How often each byte's value occurs among the next and the last 63 bytes.
    ahead, behind = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for apart in range(1, WINDOW):
        same = (buf[:-apart] == buf[apart:]).view(np.uint8)
        ahead[:-apart] += same
        behind[apart:] += same
    weight = np.empty(size - WINDOW + 1, np.int64)
    weight[0] = _WEIGHT[np.bincount(buf[:WINDOW], minlength=256)].sum()
    weight[1:] = _GAIN[1:][behind[WINDOW:]] - _GAIN[1:][ahead[:-WINDOW]]
    return (_MOST - np.cumsum(weight)) * LEVELS // _MOST


def _padded(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with a window's padding after each: (first text, bytes, starts, number of features of each)."""
    gap = bytes(WINDOW - 1)
    for first, buf, offsets in blocks([text + gap for text in texts], BLOCK_BYTES):
        sizes = np.diff(offsets) - len(gap)
        yield first, buf, offsets[:-1], np.where(sizes > 0, np.maximum(sizes - len(gap), 1), 0)


def _feature_places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def feature_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of each entropy level (0: rarest) among all features of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, buf, starts, counts in _padded([t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()]):
                if counts.any():
                    total += np.bincount(entropy_levels(buf)[_feature_places(starts, counts)], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS + 1), pa.int32()), pa.array(total)], ["level", "n"])

    counted = docs.select(text).mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(LEVELS + 1, np.int64)
    total[counted["level"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((total, np.arange(LEVELS + 1) < PLAIN))] = np.arange(LEVELS + 1)
    return ranks


def _selected(buf: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the features that come first in enough neighbourhoods; the leftmost of equals does."""
    kind = np.int32 if len(buf) < 1 << 20 else np.int64
    width = (len(buf) + NEIGHBOURS).bit_length()
    best = np.full(len(buf) + NEIGHBOURS, np.iinfo(kind).max, kind)  # as many empty places before the first feature
    best[places + NEIGHBOURS] = ranks[entropy_levels(buf)[places]] << width | places
    reach = 1
    while reach < NEIGHBOURS:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    first = best[best != np.iinfo(kind).max] & ((1 << width) - 1)
    return np.flatnonzero(np.bincount(first, minlength=1) >= FIRST_IN)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text; empty for an empty text."""
    found = []
    for _, buf, starts, counts in _padded(texts):
        if not counts.any():
            found += [b""] * len(starts)
            continue
        chosen = _selected(buf, _feature_places(starts, counts), ranks)
        owner = np.searchsorted(starts, chosen, "right") - 1
        hashes = mix((_LETTER[buf[chosen[:, None] + np.arange(WINDOW)]] * _PLACE).sum(axis=1, dtype=np.uint64))
        once = np.sort(np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1])  # a repeated feature counts once
        owner, hashes = owner[once], hashes[once]
        number = np.bincount(owner, minlength=len(starts))
        chain = -(-number // FILTER_FEATURES)
        before = np.cumsum(chain) - chain
        order = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        bits = np.zeros((int(chain.sum()), FILTER_BITS), bool)
        for part in range(BITS_PER_FEATURE):
            bits[before[owner] + order // FILTER_FEATURES, (hashes >> np.uint64(11 * part)).astype(np.int64) % FILTER_BITS] = True
        packed = np.packbits(bits, axis=1).tobytes()
        size = FILTER_BITS // 8
        found += [packed[a * size : (a + n) * size] for a, n in zip(before.tolist(), chain.tolist())]
    return found


def fingerprint(ranks: np.ndarray) -> Callable[[Column], Column]:
    """The function that gives a text column's fingerprints under ``ranks``.

    Equal texts have equal fingerprints.  A text shorter than a window is one
    feature; null and empty texts have the empty fingerprint.
    """

    @arrow_udf(StringType())
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([b64encode(d).decode() for d in digests([t or b"" for t in texts.cast(pa.binary()).to_pylist()], ranks)], pa.string())

    return encoded


def _filters(written: str | None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b64decode(written or ""), np.uint8)).reshape(-1, FILTER_BITS)


def compare(one: str | None, other: str | None) -> float:
    """Likeness of two fingerprints, from 0 to 1.

    Each filter of the shorter chain is held against the one of the other chain that
    it shares most with; filters count by the bits they have set.
    """
    if (one or "") == (other or ""):
        return 1.0
    if not one or not other:
        return 0.0
    few, many = (_filters(f).astype(np.float32) for f in sorted((one, other), key=lambda f: (len(f), f)))
    set_few, set_many = few.sum(axis=1), many.sum(axis=1)
    best = np.zeros(len(few))
    for low in range(0, len(many), 1024):
        part, set_part = many[low : low + 1024], set_many[low : low + 1024]
        chance = np.outer(set_few, set_part) / FILTER_BITS
        most = np.minimum.outer(set_few, set_part)
        best = np.maximum(best, ((few @ part.T - chance) / np.maximum(most - chance, 1)).max(axis=1))
    return float(np.clip(np.average(best, weights=set_few), 0, 1))


@arrow_udf(DoubleType())
def likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    """How alike the texts behind two fingerprints are, from 0 to 1; two empty ones are equal."""
    return pa.array([compare(a, b) for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())
