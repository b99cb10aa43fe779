"""Token ids stored as directly addressable codes, with any token readable alone.

Each id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
id; a continuation bitmap says which ids go on, and only these have a chunk on the
next level.  A rank directory over each bitmap gives the number of set bits before
any place, which is the id's place on the next level.  Reading token *i* touches
one byte per level and no other token.

The store is a Parquet table with one row per shard of consecutive documents, so it
can lie on any file system Spark writes to and is complete or absent as a whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.word_cache import WordCache

#: Tokens per shard, beyond which the next document starts a new one.
SHARD_TOKENS = 1 << 20
#: Places between two entries of a rank directory.
RANK_STEP = 512
END_OF_TEXT = 0
ROWS_AT_ONCE = 1500
#: Parts of texts remembered per Python worker; the library's encoder leaves more memory for them than others.
REMEMBERED_PARTS = 1_000_000

LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
SHARD = f"part int, shard int, doc_ids array<long>, sizes array<long>, levels array<{LEVEL}>"
_LEVEL_TYPE = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_BITS = np.array([bin(i).count("1") for i in range(256)], np.int64)


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of non-negative 32-bit ids."""
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 255
        ranks = np.concatenate([[0], np.cumsum(more)])[:: RANK_STEP].astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": np.packbits(more, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


class DirectCodes:
    """Reads single tokens or ranges of a shard's levels."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(v["chunks"], np.uint8), np.frombuffer(v["more"], np.uint8), np.frombuffer(v["ranks"], "<u4")) for v in levels]

    @staticmethod
    def _rank(more: np.ndarray, ranks: np.ndarray, place: int) -> int:
        """Set bits before ``place``."""
        block = place // RANK_STEP
        whole = _BITS[more[block * RANK_STEP // 8 : place // 8]].sum()
        rest = int(more[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(ranks[block]) + int(whole) + int(_BITS[rest])

    def __getitem__(self, place: int) -> int:
        value = 0
        for depth, (chunks, more, ranks) in enumerate(self.levels):
            value |= int(chunks[place]) << 8 * depth
            if not more[place // 8] >> place % 8 & 1:
                break
            place = self._rank(more, ranks, place)
        return value

    def between(self, start: int, end: int) -> np.ndarray:
        """Ids from place ``start`` up to ``end``."""
        values = np.zeros(end - start, np.uint32)
        at = np.arange(end - start)
        for depth, (chunks, more, ranks) in enumerate(self.levels):
            values[at] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * depth)
            low = start // 8
            goes_on = np.unpackbits(more[low : (end + 7) // 8], bitorder="little")[start - 8 * low : end - 8 * low].astype(bool)
            if not goes_on.any():
                break
            start = self._rank(more, ranks, start)
            end = start + int(goes_on.sum())
            at = at[goes_on]
        return values


#: The characters that byte-level vocabularies write bytes as: printable ones as themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_WRITTEN = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_encoders: dict[int, WordCache] = {}


def library_encoder(vocabulary: str) -> WordCache:
    """The worker's encoder for a vocabulary in the tokenizers library's JSON format."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        model = tokenizer.model

        def encode(part: str) -> list[int]:
            if part.removeprefix(" ").isalpha():  # one piece: the model alone does
                return [t.id for t in model.tokenize(part.encode().decode("latin-1").translate(_WRITTEN))]
            return tokenizer.encode(part, add_special_tokens=False).ids

        _encoders.clear()
        _encoders[key] = WordCache(encode, REMEMBERED_PARTS)
    return _encoders[key]


def write_token_store(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) and store the ids at ``path``.

    Documents are stored in ascending order of ``doc_id`` (which must not be null;
    equal ids stand together), each followed by the id 0.  A null text counts as
    empty.  ``vocabulary`` is the JSON text of a byte-level BPE tokenizer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, rows, held = [], [], 0

        def packed() -> pa.RecordBatch:
            levels = pa.array([to_levels(np.concatenate(rows))], pa.list_(_LEVEL_TYPE))
            sizes = pa.array([[len(r) for r in rows]], pa.list_(pa.int64()))
            columns = [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())), sizes, levels]
            return pa.RecordBatch.from_arrays(columns, ["part", "shard", "doc_ids", "sizes", "levels"])

        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                some = batch.slice(low, ROWS_AT_ONCE)
                ids, offsets = encoder.ids([text or b"" for text in some.column(1).cast(pa.binary()).to_pylist()])
                for doc_id, a, b in zip(some.column(0).to_pylist(), offsets, offsets[1:]):
                    doc_ids.append(doc_id)
                    rows.append(np.append(ids[a:b], np.int32(END_OF_TEXT)))
                    held += len(rows[-1])
                    if held >= SHARD_TOKENS:
                        yield packed()
                        doc_ids, rows, held, shard = [], [], 0, shard + 1
        if rows:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are its own, the
    end id included, as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    sizes = shards.select("part", "shard", F.expr("aggregate(sizes, 0L, (total, size) -> total + size)").alias("size"))
    # One row per part, of which there are as many as tasks that wrote.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before_part = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before_part"))
    in_part = F.sum("size").over(Window.partitionBy("part").orderBy("shard")) - F.col("size")
    first = sizes.select("part", "shard", in_part.alias("in_part")).join(before_part, "part").select("part", "shard", (F.col("before_part") + F.col("in_part")).alias("first"))
    return shards.join(first, ["part", "shard"]).select("first", "doc_ids", "sizes", "levels").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            first, doc_ids, sizes, levels = (column[i].as_py() for column in batch.columns)
            codes = DirectCodes(levels)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            ids = [codes.between(int(a), int(b)).astype("<u4").tobytes() for a, b in zip(starts, ends)]
            columns = [pa.array(doc_ids, pa.int64()), pa.array(starts + first, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
