"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

A BPE vocabulary defines the tokens of a piece of text by merging pairs in order
of rank.  The same tokens follow from left to right: the tokens of every prefix
end in the one vocabulary entry that *fits* after the tokens before it, which
means that merging both entries together would leave them apart.

``MergeTransducer`` reads a piece byte by byte.  Its state lists the places at
which a longer entry may still start, each as its node in the tree of entries and
the token before it, and the token that ends the text read so far.  These last
tokens, followed back from the end of the piece, are its tokens.  States and moves
are worked out when first needed and then looked up.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.word_cache import WordCache

#: How these vocabularies cut text into pieces, each of which is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States kept before the transducer starts anew, which bounds its memory.
MAX_STATES = 250_000
#: Texts encoded together, and ids that the decoder takes at a time.
ROWS_AT_ONCE = 1500
DECODED_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file of ``base64(bytes) rank`` lines at a path the caller can open."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.none = len(ranks) + 1  # above all ranks
        self.entry = {rank: token for token, rank in ranks.items()}
        # A tree of all entries: (node * 256 + byte) -> node, the entry that ends at each node, and whether longer ones go on.
        self.branch: dict[int, int] = {}
        self.ends_at, self.goes_on = [-1], [True]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.goes_on[node] = True
                step = node << 8 | byte
                if step not in self.branch:
                    self.branch[step] = len(self.ends_at)
                    self.ends_at.append(-1)
                    self.goes_on.append(False)
                node = self.branch[step]
            self.ends_at[node] = rank
        self.spines: dict[int, tuple[list[int], list[int], bool]] = {}
        self._start_anew()

    def _start_anew(self) -> None:
        # A state's openings are (node << 32 | token before + 1), the longest first; the newest one follows the last token.
        self.numbers = {(0,): 0}
        self.states = [(0,)]
        self.moves: dict[int, int] = {}  # (state * 256 + byte) -> next state
        self.pairs: dict[int, bool] = {}

    def _spines(self, token: int) -> tuple[list[bytes], list[bytes], bool]:
        """What ends and what starts ``token`` while it is merged from its bytes, from short to long.

        Also whether the merges lead to the entry at all.
        """
        if token not in self.spines:
            parts = [self.entry[token][i : i + 1] for i in range(len(self.entry[token]))]
            ends, starts = [parts[-1]], [parts[0]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, self.none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == self.none:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if parts[-1] != ends[-1]:
                    ends.append(parts[-1])
                if parts[0] != starts[-1]:
                    starts.append(parts[0])
            self.spines[token] = ends, starts, len(parts) == 1
        return self.spines[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: nothing).

        Merging both side by side joins them if, at some time, what ends the one
        and what starts the other form an entry of a lower rank than the next
        merge of either.  Of equal ranks the leftmost pair merges first.
        """
        _, starts, whole = self._spines(token)
        if before < 0 or not whole:
            return whole
        ends = self._spines(before)[0]
        left = right = 0
        while True:
            next_left = self.ranks[ends[left + 1]] if left + 1 < len(ends) else self.none
            next_right = self.ranks[starts[right + 1]] if right + 1 < len(starts) else self.none
            across = self.ranks.get(ends[left] + starts[right], self.none)
            if across < next_left and across <= next_right and across < self.none:
                return False
            if next_left == next_right == self.none:
                return True
            if next_left <= next_right:
                left += 1
            else:
                right += 1

    def _last(self, openings: tuple[int, ...], byte: int) -> int:
        """The token that ends the text read so far after one more byte."""
        branch, ends_at, pairs = self.branch, self.ends_at, self.pairs
        for opening in openings:
            child = branch.get(opening >> 32 << 8 | byte)
            if child is None or (token := ends_at[child]) < 0:
                continue
            before = opening & 0xFFFFFFFF
            pair = before << 32 | token
            fits = pairs.get(pair)
            if fits is None:
                fits = pairs[pair] = self.fits(before - 1, token)
            if fits:
                return token
        raise ValueError("the vocabulary has no entry for a byte")

    def _move(self, state: int, byte: int) -> int:
        openings = self.states[state]
        branch, goes_on = self.branch, self.goes_on
        alive = []
        for opening in openings:
            child = branch.get(opening >> 32 << 8 | byte)
            if child is not None and goes_on[child]:
                alive.append(child << 32 | opening & 0xFFFFFFFF)
        alive.append(self._last(openings, byte) + 1)
        reached = tuple(alive)
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
        self.moves[state << 8 | byte] = number
        return number

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.states) > self.max_states:
            self._start_anew()
        state, passed, moves, states = 0, [0], self.moves, self.states
        for byte in piece[:-1]:
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            passed.append(state)
        # Most new words differ from all others in their last bytes, so no state is made for the end.
        token = self._last(states[state], piece[-1])
        out, at, entry = [token], len(piece) - len(self.entry[token]), self.entry
        while at:
            token = states[passed[at]][-1] - 1
            out.append(token)
            at -= len(entry[token])
        out.reverse()
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_states: int = MAX_STATES):
        self.transducer = MergeTransducer(ranks, max_states)
        self.split = regex.compile(pattern)
        self.whole_words = pattern == SPLIT_PATTERN  # which keeps a space and letters together
        self.words = WordCache(self._encode_part)
        entries = [self.transducer.entry.get(i, b"") for i in range(max(self.transducer.entry) + 1)]
        self.letters = np.frombuffer(b"".join(entries), np.uint8)
        self.sizes = np.array([len(e) for e in entries])
        self.places = np.cumsum(self.sizes) - self.sizes

    def _encode_part(self, text: str) -> list[int]:
        if self.whole_words and text.removeprefix(" ").isalpha():
            return self.transducer.encode_piece(text.encode())
        return [token for piece in self.split.findall(text) for token in self.transducer.encode_piece(piece.encode())]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in UTF-8, one after the other, and the offset of each text's ids."""
        return self.words.ids(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        size = self.sizes[ids]
        after = np.cumsum(size)
        at = np.repeat(self.places[ids] - after + size, size) + np.arange(after[-1] if len(ids) else 0)
        return self.letters[at].tobytes()

    def decode_stream(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of runs of ids; a character split over runs comes out once it is complete."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for run in ids:
            yield decoder.decode(self.decode(run))
        yield decoder.decode(b"", final=True)


_coders: dict[tuple[int, str, int], ByteBpe] = {}


def _coder(key: tuple[int, str, int], ranks: dict[bytes, int]) -> ByteBpe:
    """The worker's coder for a vocabulary, kept over tasks with the words it has seen."""
    if key not in _coders:
        _coders.clear()
        _coders[key] = ByteBpe(ranks, *key[1:])
    return _coders[key]


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_states: int = MAX_STATES
) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs`` (doc_id, text).

    ``ids`` are the token ids of the whole text without special tokens; ``decoded``
    is the text that a streaming decoder makes of them.  A null text counts as
    empty and gives no ids.  Rows, repeated ones too, are handled one by one;
    a null ``doc_id`` stays null.  Other columns are ignored.  The vocabulary is
    sent to every executor; its size doesn't depend on the documents.  Fewer
    ``max_states`` take less memory and more time, and give the same ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    key = (hash(frozenset(ranks.items())), pattern, max_states)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(key, shared.value)
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                ids, offsets = coder.encode([text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                runs = ([ids[i : min(i + DECODED_AT_ONCE, b)] for i in range(a, b, DECODED_AT_ONCE)] for a, b in zip(offsets, offsets[1:]))
                decoded = pa.array(["".join(coder.decode_stream(r)) for r in runs], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
