"""Finds passages of benchmark items in documents.

Documents are read in windows of the size of an item.  Each window and item has a
128-bit SimHash of its weighted five-word shingles.  The fingerprint is cut into
sixteen blocks; two fingerprints within 31 bits of each other must agree in some
block but for one bit, so looking up every block and its one-bit neighbours finds
all of them.  An exact comparison of the weighted shingles then decides.

A window that shares no shingle with an item has no similarity to it, so windows
are only made around shared shingles, and only of the sizes of the items holding them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texthash import U64, blocks, mix, shingle_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 31
BLOCKS = 16
MIN_WORDS = 5
#: Bytes of benchmark text sent to the executors at a time; a larger benchmark takes several passes.
BENCHMARK_BYTES = 32 << 20
_FILTER_BITS = 22
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """128 values of +1 or -1 for each shingle."""
    halves = np.stack([mix(shingles + U64(1)), mix(shingles ^ U64(0x5BF03635))], axis=1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


class BenchmarkIndex:
    """Finds ``items`` (id, text), which can be a part of a benchmark.

    Weights depend on the whole benchmark: ``total`` is its number of items, and
    ``repeated`` has the shingles in more than one of them, ascending, and in how
    many.  Without these, ``items`` are the whole benchmark.
    """

    def __init__(self, items: list[tuple[int, bytes]], total: int | None = None, repeated: tuple[np.ndarray, np.ndarray] | None = None):
        self.ids, self.sets, found = [], [], defaultdict(list)
        for first, buf, offsets in blocks([text for _, text in items]):
            words, bounds = word_hashes(buf, offsets)
            for i in range(len(offsets) - 1):
                shingles = shingle_hashes(words[bounds[i] : bounds[i + 1]])
                if bounds[i + 1] - bounds[i] >= MIN_WORDS:
                    for shingle in np.unique(shingles).tolist():
                        found[shingle].append(len(self.ids))
                    self.ids.append(items[first + i][0])
                    self.sets.append(shingles)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(np.array(list(found), U64) >> U64(64 - _FILTER_BITS)).astype(np.int64)] = True
        # Rare shingles weigh more, in sixteenths so that sums are exact.
        total = max(1, len(self.ids) if total is None else total)
        if repeated is None:
            often = sorted((s, len(h)) for s, h in found.items() if len(h) > 1)
            repeated = np.array([s for s, _ in often], U64), np.array([n for _, n in often], np.int64)
        self.rarest = round(16 * (1 + np.log(total)))
        self.repeated, counts = repeated
        self.weights = np.rint(16 * (1 + np.log(total / counts))).astype(np.int16)
        self.sizes = [len(s) for s in self.sets]
        self.sizes_of = {s: {self.sizes[item] for item in h} for s, h in found.items()}
        self.prints = np.concatenate([self._windows(s, len(s)) for s in self.sets]) if self.sets else np.zeros((0, BLOCKS), np.uint8)
        self.near: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for item, fingerprint in enumerate(self.prints):
            for block, value in enumerate(fingerprint.tolist()):
                for flipped in (0, *(1 << b for b in range(8))):
                    self.near[block][value ^ flipped].append(item)

    def _weights(self, shingles: np.ndarray) -> np.ndarray:
        out = np.full(len(shingles), self.rarest, np.int64)
        if len(self.repeated):
            at = np.minimum(np.searchsorted(self.repeated, shingles), len(self.repeated) - 1)
            known = self.repeated[at] == shingles
            out[known] = self.weights[at[known]]
        return out

    def _windows(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """SimHash of every run of ``size`` shingles, as 16 bytes each."""
        sums = np.zeros((len(shingles) + 1, 8 * BLOCKS), np.int64)
        np.cumsum(_signs(shingles) * self._weights(shingles)[:, None], axis=0, out=sums[1:])
        return np.packbits(sums[size:] - sums[:-size] > 0, axis=1)

    def _similarity(self, item: int, window: np.ndarray) -> float:
        ours, theirs = np.unique(self.sets[item]), np.unique(window)
        weigh = lambda shingles: int(self._weights(shingles).sum())
        shared = weigh(np.intersect1d(ours, theirs, assume_unique=True))
        return shared / (weigh(ours) + weigh(theirs) - shared)

    def _hits(self, shingles: np.ndarray) -> dict[int, list[int]]:
        """Places of the shingles that items hold, by the size of the item."""
        places = np.flatnonzero(self.filter[(shingles >> U64(64 - _FILTER_BITS)).astype(np.int64)])
        found = defaultdict(list)
        for place, shingle in zip(places.tolist(), shingles[places].tolist()):
            for size in self.sizes_of.get(shingle, ()):
                found[size].append(place)
        return found

    def _compare(self, stretch: np.ndarray, low: int, size: int, wanted: int, best: dict[int, tuple[float, int]]) -> None:
        """Note in ``best`` the windows of a stretch that are similar to items of the size ``wanted``."""
        for start, fingerprint in enumerate(self._windows(stretch, size)):
            for item in {i for block, v in enumerate(fingerprint.tolist()) for i in self.near[block].get(v, ())}:
                if self.sizes[item] == wanted and _POPCOUNT[fingerprint ^ self.prints[item]].sum() <= RADIUS:
                    score = self._similarity(item, stretch[start : start + size])
                    if score >= SIMILARITY and score > best.get(item, (0, 0))[0]:
                        best[item] = score, low + start

    def find(self, shingles: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item in a text."""
        best: dict[int, tuple[float, int]] = {}
        for wanted, hits in self._hits(shingles).items():
            size = min(wanted, len(shingles))
            # Only windows around a shared shingle can be similar.
            edges = np.zeros(len(shingles) + 1, np.int64)
            np.add.at(edges, np.maximum(0, np.array(hits) - size + 1), 1)
            np.add.at(edges, np.array(hits) + 1, -1)
            starts = np.flatnonzero(np.cumsum(edges)[: len(shingles) - size + 1] > 0)
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                # Long runs are read in overlapping stretches, so memory stays small.
                for low in range(int(run[0]), int(run[-1]) + 1, 1 << 14):
                    high = min(int(run[-1]) + 1, low + (1 << 14))
                    self._compare(shingles[low : high + size - 1], low, size, wanted, best)
        for item, (score, start) in sorted(best.items()):
            yield item, start, score


def _shingle_spread(items: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """The number of items long enough to be found, and the shingles in more than one of them with their counts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, buf, offsets in blocks(batch.column(0).cast(pa.binary()).to_pylist()):
                words, bounds = word_hashes(buf, offsets)
                sets = [np.unique(shingle_hashes(words[a:b])).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= MIN_WORDS]
                # A null stands for each item.
                shingles = pa.concat_arrays([pa.nulls(len(sets), pa.int64()), *map(pa.array, sets)])
                yield pa.RecordBatch.from_arrays([shingles], ["shingle"])

    counts = items.select("text").mapInArrow(collect, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    table = counts.where("n > 1 or shingle is null").toArrow()
    known = table.filter(table["shingle"].is_valid())
    shingles = known["shingle"].to_numpy().view(U64)
    order = np.argsort(shingles)
    total = sum(table.filter(table["shingle"].is_null())["n"].to_pylist())
    return total, (shingles[order], known["n"].to_numpy()[order])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each item found in a document.

    A document of ``docs`` (doc_id, text) holds an item of ``benchmark`` (item_id,
    text) if some run of its words as long as the item has a weighted shingle
    overlap of at least 0.8 with it; the best such run is reported.  Words are runs
    of characters other than space and the control characters 9-13, with A-Z
    lower-cased.  Items under five words say too little and are never found, nor is
    anything in null or shorter texts.  Equal items are each reported.  Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES
    # Every pass weighs shingles by the whole benchmark, so the number of passes changes no result.
    spread = _shingle_spread(items) if passes > 1 else ()
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        index = BenchmarkIndex([(i, t.encode()) for i, t in zip(part["item_id"].to_pylist(), part["text"].to_pylist())], *spread)
        matches = texts.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(index)), "doc_id long, item_id long, first_word long, similarity double")
        found = matches if found is None else found.unionByName(matches)
    return found


def _finder(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids = batch.column(0)
            for first, buf, offsets in blocks([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]):
                words, bounds = word_hashes(buf, offsets)
                for i in range(len(offsets) - 1):
                    if bounds[i + 1] - bounds[i] >= MIN_WORDS:
                        shingles = shingle_hashes(words[bounds[i] : bounds[i + 1]])
                        rows += [(ids[first + i].as_py(), index.value.ids[item], start, score) for item, start, score in index.value.find(shingles)]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "first_word", "similarity"])

    return run


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
