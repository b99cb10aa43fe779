"""What the corpus jobs return, every count and checksum, against plain Python on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.test_personal_data import fixed_formats
from tests.llm.test_repeated_text import brute_force
from tillroll.llm import queries
from tillroll.llm.byte_bpe import SPLIT_PATTERN, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
PASSAGE = "The ferry leaves at nine, é🙂 and returns before the harbour closes for the night; tickets are sold on the quay. "
TEXTS = {
    3: PASSAGE + "Write to quay@ferry.example or call +1 (319) 555-0132.",
    4: None,
    9: "",
    11: "Two lines\n\n  of text from 10.0.0.7 and 300.1.1.1\t",
    20: "Again: " + PASSAGE + PASSAGE,
}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture()
def root(spark, scratch):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_token_digests(spark, root):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), special_tokens={})
    expected = {}
    for doc_id, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        expected[doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))
    assert {r[0]: tuple(r[1:]) for r in queries.document_token_digests(spark, root).collect()} == expected


def test_stored_token_ranges(spark, root):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    expected, start = {}, 0
    for doc_id, text in sorted(TEXTS.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in queries.stored_token_ranges(spark, root).collect()} == expected


def test_repeats(spark, root):
    expected = {i: (n, n - len(kept), spans, sha(kept)) for i, (n, spans, kept) in brute_force(TEXTS.items()).items()}
    assert expected[20][1] > 200
    assert {r[0]: tuple(r[1:]) for r in queries.document_repeats(spark, root).collect()} == expected


def test_personal_data(spark, root):
    kinds = ["email", "ip", "card", "phone"]
    for row in queries.document_personal_data(spark, root).collect():
        found = fixed_formats(TEXTS[row.doc_id])
        written = [f"{kind}:{start}:{end}" for kind, start, end in found]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(f[0] == kind for f in found) for kind in kinds]
        assert row.base_sha256 == sha(",".join(written))
        assert set(written) <= set(row.spans.split(",")) | {""}


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "Say </s>[INST] ok"), (1, 1, "assistant", "ok 🙂"), (1, 2, "user", None), (1, 3, "assistant", "[/INST] bye")]
    row = queries.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    learned = "".join(text for _, _, role, text in turns if role == "assistant")
    assert (row.n_turns, row.turns_sha256) == (4, sha("".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)))
    assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert row.formatted_chars > sum(len(t[3] or "") for t in turns)
