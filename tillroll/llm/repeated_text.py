"""Exact substring de-duplication with a distributed, sparse suffix array.

Every byte covered by a 100-byte string that starts earlier in the corpus goes.
Sorting one suffix per byte would multiply the corpus by a hundred, so the array
holds a few suffixes only.  Each 100-byte string names one of its positions, the
leftmost one whose next 48 bytes have the smallest hash: equal strings name the
same position, so comparing the named suffixes misses nothing.

1. The named suffixes are range-partitioned by their leading bytes with splitters
   that Spark samples, then sorted within each partition, key by key.  Neighbours
   with equal surroundings repeat each other as a whole.  Those that only share
   their start are left open, as are those at the ends of a partition.
2. The 100-byte strings around open suffixes are sorted the same way; here the
   first and last row of each partition settle strings that continue across it.

The first key is the first eight bytes themselves; what follows is compared by
hashes, which keep equal prefixes together.  Bytes only go when two independent
64-bit hashes agree.  A string that occurs in a third of all documents spans
several partitions, since the document id is part of the sort key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import stored
from tillroll.llm.texthash import U64, WindowHashes

REPEAT_BYTES = 100
PREFIX_BYTES = 48
#: Texts are read in pieces of at most this many bytes, which overlap so that no string is cut.
PIECE_BYTES = 1 << 20
_POSITION_BITS = U64(21)
_DOCUMENT = ["doc_id", "version"]


def _leading(buf: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers that sort like them."""
    first = np.lib.stride_tricks.sliding_window_view(buf, 8)[at]
    return (first.view(">u8").ravel().astype(U64) ^ (U64(1) << U64(63))).view(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, offsets, text of each piece, its place in the text), about ``PIECE_BYTES`` at a time."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for place in range(0, max(1, len(text) - REPEAT_BYTES + 1), PIECE_BYTES - REPEAT_BYTES):
            part = text[place : place + PIECE_BYTES - 1]
            if len(part) < REPEAT_BYTES:
                continue
            if size + len(part) > PIECE_BYTES:
                yield _joined(held)
                held, size = [], 0
            held.append((row, place, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, places, parts = zip(*held)
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.frombuffer(b"".join(parts), np.uint8), offsets, np.array(rows), np.array(places, np.int64)


def _named_suffixes(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece, start, count, lead, prefix, surroundings, check) of each named suffix of a block.

    ``count`` strings from ``start`` on name the suffix; ``lead`` is its first bytes
    and ``prefix`` the hash of some more, ``surroundings`` and ``check`` are hashes
    of all bytes of these strings.
    """
    hashes = WindowHashes(buf)
    prefix = hashes.every(PREFIX_BYTES)
    span = REPEAT_BYTES - PREFIX_BYTES + 1
    # The position in the low bits makes the leftmost of equal prefixes the smallest.
    ranked = ((prefix >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(prefix), dtype=U64)
    padded = np.concatenate([ranked, np.full(-len(ranked) % span, ~U64(0))]).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(buf) - REPEAT_BYTES + 1
    named = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & ((U64(1) << _POSITION_BITS) - U64(1))

    piece = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = np.arange(count) + REPEAT_BYTES <= offsets[piece + 1]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (named[1:] != named[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(fresh)
    end = np.append(start[1:], count)
    inside = whole[start]
    start, end = start[inside], end[inside]
    suffix, last = named[start].astype(np.int64), end - 1 + REPEAT_BYTES
    around, check = hashes.between(start, last), WindowHashes(buf, check=True).between(start, last)
    return piece[start], start, end - start, _leading(buf, suffix), *(h.view(np.int64) for h in (prefix[suffix], around, check))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lead", "prefix", "around", "check", *_DOCUMENT, "start", "count"]
    for batch in batches:
        ids, versions = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
        for buf, offsets, rows, places in _pieces(texts):
            piece, start, count, *keys = _named_suffixes(buf, offsets)
            row = rows[piece]
            columns = [*keys, ids[row], versions[row], start - offsets[piece] + places[piece], count]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _each_place_once(batches: Iterator[pa.RecordBatch], place: slice) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows; of rows with equal ``place`` columns, which repeated documents give, only the first."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        fresh = np.zeros(batch.num_rows, dtype=bool)
        for column in columns[place]:
            fresh[1:] |= column[1:] != column[:-1]
        here = [column[0] for column in columns[place]]
        fresh[0] = here != last
        last = [column[-1] for column in columns[place]]
        if fresh.all():
            yield columns
        elif fresh.any():
            yield [column[fresh] for column in columns]


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes in order -> those that repeat (``open`` false) and those left open."""
    edge = None  # prefix of the partition's first rows, which may go on from another partition
    last = None  # (prefix, around, check) of the row before
    held = np.zeros((5, 0), dtype=np.int64)  # the latest first row of a run, until the next run is seen
    held_open = False

    def rows(*columns, is_open):
        kinds = [pa.array(c, pa.int64()) for c in columns]
        return pa.RecordBatch.from_arrays([*kinds, pa.array(np.full(len(columns[0]), is_open), pa.bool_())], [*_DOCUMENT, "start", "count", "open"])

    for _, prefix, around, check, *place, count in _each_place_once(batches, slice(4, 7)):
        if edge is None:
            edge = prefix[0]
        new = np.ones(len(prefix), dtype=bool)
        new[1:] = (prefix[1:] != prefix[:-1]) | (around[1:] != around[:-1]) | (check[1:] != check[:-1])
        new[0] = last != (prefix[0], around[0], check[0])
        last = (prefix[-1], around[-1], check[-1])
        yield rows(*(c[~new] for c in (*place, count)), is_open=False)
        heads = np.concatenate([held, np.stack([c[new] for c in (prefix, *place, count)])], axis=1)
        same = heads[0, 1:] == heads[0, :-1]
        unsure = heads[0] == edge
        unsure[1:] |= same
        unsure[:-1] |= same
        unsure[0] |= held_open
        yield rows(*heads[1:, :-1][:, unsure[:-1]], is_open=True)
        held, held_open = heads[:, -1:], unsure[-1]
    yield rows(*held[1:], is_open=True)


def _open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string around the open suffixes of each text."""
    names = ["lead", "string", "check", *_DOCUMENT, "start"]
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for i in range(batch.num_rows):
            text = np.frombuffer(texts[i].as_py(), np.uint8)
            regions = np.array(batch.column(3)[i].values.to_numpy(zero_copy_only=False))
            start, count = regions >> 24, regions & 0xFFFFFF
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            for low in range(0, len(at), 1 << 20):
                part = at[low : low + (1 << 20)]
                first = int(part.min())
                near, begin = text[first : int(part.max()) + REPEAT_BYTES], part - first
                string, check = (WindowHashes(near, check=c).between(begin, begin + REPEAT_BYTES).view(np.int64) for c in (False, True))
                document = (np.full(len(part), batch.column(c)[i].as_py()) for c in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (_leading(near, begin), string, check, *document, part)], names)


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings in order -> repeats, plus the first and the last row of the partition."""
    names = ["string", "check", *_DOCUMENT, "start", "kind"]
    before = None
    for _, *columns in _each_place_once(batches, slice(3, 6)):
        string, check = columns[:2]
        kind = np.full(len(string), "", dtype=object)
        repeat = np.zeros(len(string), dtype=bool)
        repeat[1:] = (string[1:] == string[:-1]) & (check[1:] == check[:-1])
        if before is None:
            kind[0] = "first"
        else:
            repeat[0] = before[:2] == [string[0], check[0]]
        kind[repeat] = "repeat"
        out = kind != ""
        yield pa.RecordBatch.from_arrays([*(pa.array(c[out]) for c in columns), pa.array(kind[out], pa.string())], names)
        before = [c[-1] for c in columns]
    if before is not None:
        yield pa.RecordBatch.from_arrays([*(pa.array([v], pa.int64()) for v in before), pa.array(["last"])], names)


def _versions(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text), where ``version`` tells texts under one ``doc_id`` apart and is 0 for a single row."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    repeated = stored(texts.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated")), "repeated_ids")
    version = F.when(F.col("repeated"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    return texts.join(repeated, "doc_id", "left").select("doc_id", version.alias("version"), "text")


def repeated_regions(texts: DataFrame) -> DataFrame:
    """(doc_id, version, start, length) in bytes: regions that together cover all repeated 100-byte strings."""
    texts = texts.where(f"octet_length(text) >= {REPEAT_BYTES}")
    place = "doc_id long, version long, start long"
    order = ["lead", "prefix", "around", "check", *_DOCUMENT]
    suffixes = texts.mapInArrow(_suffixes, f"lead long, prefix long, around long, check long, {place}, count long")
    compared = stored(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order, "start").mapInArrow(_compare_suffixes, f"{place}, count long, open boolean"),
        "suffixes",
    )
    unsettled = compared.where("open").groupBy(*_DOCUMENT).agg(F.collect_list(F.expr("start * 16777216 + count")).alias("regions"))
    strings = texts.join(unsettled, _DOCUMENT).select(*_DOCUMENT, "text", "regions").mapInArrow(_open_strings, f"lead long, string long, check long, {place}")
    order = ["lead", "string", "check", *_DOCUMENT]
    settled = stored(
        strings.repartitionByRange(*order).sortWithinPartitions(*order, "start").mapInArrow(_compare_strings, f"string long, check long, {place}, kind string"),
        "strings",
    )
    # One first and one last row per partition: a first row repeats the string that ends an earlier partition.
    here = F.struct(*_DOCUMENT, "start")
    ends = settled.where("kind = 'last'").select("string", "check", here.alias("earlier"))
    across = settled.where("kind = 'first'").join(ends, ["string", "check"]).where(F.col("earlier") < here).select(*_DOCUMENT, "start").distinct()
    whole = F.lit(REPEAT_BYTES).cast("long").alias("length")
    return (
        compared.where("not open").select(*_DOCUMENT, "start", F.expr(f"count + {REPEAT_BYTES - 1}").alias("length"))
        .unionByName(settled.where("kind = 'repeat'").select(*_DOCUMENT, "start", whole))
        .unionByName(across.select(*_DOCUMENT, "start", whole))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, regions in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)))):
            text = text or b""
            if not regions:
                out.append((doc_id, len(text), [], text))
                continue
            packed = np.array(regions, dtype=np.int64)
            start, end = packed >> 24, (packed >> 24) + (packed & 0xFFFFFF)
            size = len(text) + 1
            covered = np.cumsum(np.bincount(start, minlength=size) - np.bincount(end, minlength=size)) > 0
            turns = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0)).reshape(-1, 2)
            kept = np.frombuffer(text, np.uint8)[~covered[:-1]].tobytes()
            out.append((doc_id, len(text), [{"start": int(a), "end": int(b)} for a, b in turns], kept))
        ids, sizes, spans, kept = zip(*out) if out else ([], [], [], [])
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((ids, sizes, spans, kept), kinds)], ["doc_id", "n_bytes", "removed", "kept"])


def cut_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for each row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes.  ``removed`` lists the maximal runs of bytes that lie in
    a 100-byte string starting earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one, even overlapping.  Strings are judged on the input,
    and never cross documents.  ``kept`` holds the remaining bytes; a cut can fall
    inside a character.  A null text counts as empty, and texts under 100 bytes
    stay whole.  A row given twice is one document, and both rows get its result;
    different texts under one ``doc_id`` are documents of their own, in a fixed
    order.  Rows without a ``doc_id`` are left out, and other columns ignored.
    """
    texts = _versions(docs)
    regions = repeated_regions(texts).groupBy(*_DOCUMENT).agg(F.collect_list(F.expr("start * 16777216 + length")).alias("regions"))
    return texts.join(regions, _DOCUMENT, "left").select("doc_id", "text", "regions").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
