"""Directly addressable codes: exact round trips, random access and the library's own ids."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import token_store
from tillroll.llm.token_store import DirectCodes, read_token_store, to_levels, write_token_store
from tillroll.llm.word_cache import WordCache


def test_any_token_alone():
    rng = np.random.default_rng(4)
    for ids in (np.zeros(0, np.int64), np.array([0]), np.array([255, 256, 65535, 65536, 2**32 - 1]), rng.integers(0, 70000, 5000), rng.integers(0, 200, 1024)):
        codes = DirectCodes(to_levels(ids))
        assert [codes[i] for i in range(len(ids))] == ids.tolist()
        for _ in range(40 if len(ids) else 0):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2))
            assert codes.between(a, b).tolist() == ids[a:b].tolist()


def test_store_holds_library_ids(spark, scratch, data_dir, monkeypatch):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 3000)
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    rng = random.Random(6)
    odd = ["", None, " ", "  a  b ", "\n \n", "<|endoftext|> x", "end<|endoftext|>", "it's, 's. ,", "a" * 3000, "日本 語。 ok"]
    odd += ["".join(rng.choice("ab ,.\n\té'") for _ in range(200)) for _ in range(50)]
    rows = [(-i * 3, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").where("doc_id > 0")
    )
    write_token_store(docs, vocabulary, f"{scratch}/tokens")
    got = sorted(read_token_store(spark, f"{scratch}/tokens").collect(), key=lambda r: r.doc_id)
    start = 0
    expected = sorted(docs.collect())
    assert len(got) == len(expected)
    for row, (doc_id, text) in zip(got, expected):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_store(spark, scratch):
    vocabulary = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), vocabulary, f"{scratch}/none")
    assert read_token_store(spark, f"{scratch}/none").collect() == []


def test_marks_and_line_breaks_are_not_encoded_with_each_word():
    asked = []
    cache = WordCache(lambda part: asked.append(part) or [len(part)])
    ids, _ = cache.ids([b"One two.\nThree four!!\nFive two***", b"one.\n\nTwo"])
    assert sorted(asked) == sorted(["One", " two", ".", "\n", "Three", " four", "!!", "Five", "***", "one.\n\nTwo"])
    assert ids.tolist() == [3, 4, 1, 1, 5, 5, 2, 1, 4, 4, 3, 9]
