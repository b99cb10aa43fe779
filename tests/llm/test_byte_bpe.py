"""The transducer against the tiktoken library on real vocabularies and odd texts."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_and_decode, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "a", "  two  spaces ", "tab\t x\n\n y \n", "It's we'll I'D 'tis", "a" * 700, " x   y　", "日本語 テキスト", "🙂🙂 é", "1234567 12,5%", "x" + " " * 50 + "y\n ", "\x1c \x1f x", "İ ß ǅ"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def coders(request):
    ranks = read_ranks(os.path.join(FOLDER, request.param))
    return ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_library(coders, data_dir):
    import duckdb

    own, library = coders
    texts = [r[0] or "" for r in duckdb.sql(f"SELECT text FROM '{data_dir}/sf0.01/documents.parquet'").fetchall()]
    rng = random.Random(2)
    texts += ["".join(rng.choice("aeiou thnsr.,'\n  éß語") for _ in range(400)) for _ in range(60)]
    texts += ODD
    ids, offsets = own.encode([t.encode() for t in texts])
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text), text[:80]
        assert own.decode(ids[a:b]) == text.encode()
    for text in ODD:
        ids, _ = own.encode([text.encode()])
        assert "".join(own.decode_stream(ids[i : i + 1] for i in range(len(ids)))) == text


@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60) | st.text(" \t\n\x85\xa0\u2003\u3000ab's.é", max_size=30))
def test_any_text(text):
    own, library = _pair()
    assert own.encode([text.encode()])[0].tolist() == library.encode_ordinary(text)


def _pair(made=[]):
    if not made:
        ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
        made += [ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})]
    return made


def test_rows(spark):
    ranks = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (2, None, None), (None, "", "y")], "doc_id long, text string, ids string")
    rows = sorted(map(tuple, encode_and_decode(docs, ranks).collect()), key=str)
    ids = _pair()[1].encode_ordinary("one two")
    assert rows == sorted([(1, ids, "one two"), (1, ids, "one two"), (2, [], ""), (None, [], "")], key=str)
    assert encode_and_decode(docs.limit(0), ranks).count() == 0


def test_states_do_not_keep_settled_tokens():
    """States differ in what can still follow, not in the tokens on the way there."""
    transducer = ByteBpe(read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))).transducer
    rng = random.Random(5)
    for _ in range(20_000):
        transducer.encode_piece((" " + "".join(rng.choice(("an", "er", "tion", "th", "ou", "en", "st", "in")) for _ in range(5))).encode())
    assert len(transducer.states) < 6_000
