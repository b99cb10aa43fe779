"""Benchmark passages against a brute-force comparison of all windows."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import decontamination
from tillroll.llm.decontamination import BenchmarkIndex, find_benchmark_passages, without_benchmark_passages


def windows(text, item):
    """Best plain shingle overlap of any window of the item's size."""
    words, wanted = (text or "").lower().split(), item.lower().split()
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    target = grams(wanted)
    return max((len(target & (g := grams(words[i : i + len(wanted)]))) / len(target | g) for i in range(max(1, len(words) - len(wanted) + 1))), default=0)


def test_same_documents_as_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(15, 70))) for _ in range(30)] + ["too short to count"]
    docs = []
    for i in range(250):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([0, 3, 30, 200]))]
        if i % 2:
            leak = rng.choice(items).split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                leak[rng.randrange(len(leak))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak[: rng.choice([None, None, len(leak) // 2])]
        docs.append((i, rng.choice([" ", "\n", "  "]).join(text).upper() if i % 3 == 0 else " ".join(text), i))
    docs += [(900, None, 0), (901, "", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (77, items[0]), (78, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(frame, benchmark).collect()}
    expected = {(d, i) for d, text, _ in docs for i, item in [*enumerate(items[:-1]), (77, items[0])] if windows(text, item) >= 0.8}
    assert got == expected
    clean = without_benchmark_passages(frame, benchmark)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _, _ in docs} - {d for d, _ in expected}
    assert without_benchmark_passages(frame, benchmark.limit(0)).count() == len(docs)


def test_same_matches_in_several_passes(spark, monkeypatch):
    rng = random.Random(8)
    phrases = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(6)]
    items = [" ".join([rng.choice(phrases), *(f"i{i}w{j}" for j in range(30)), rng.choice(phrases)]) for i in range(40)]
    docs = []
    for i in range(120):  # passages with one end replaced by a phrase of other items, or a changed word
        words = rng.choice(items).split()
        words[-rng.randrange(1, 12) :] = rng.choice(phrases).split()
        words[rng.randrange(len(words))] = rng.choice(["changed", words[0]])
        docs.append((i, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (99, "too short")], "item_id long, text string")
    matches = lambda: {tuple(r) for r in find_benchmark_passages(frame, benchmark).collect()}
    once = matches()
    assert once
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", sum(map(len, items)) // 3)
    assert matches() == once


def test_blocks_find_every_fingerprint_within_the_radius():
    index = BenchmarkIndex([(1, b"one two three four five six seven eight nine ten")])
    rng = np.random.default_rng(1)
    for _ in range(2000):
        bits = np.unpackbits(index.prints[0])
        bits[rng.choice(128, 31, replace=False)] ^= 1
        assert any(0 in index.near[block].get(value, ()) for block, value in enumerate(np.packbits(bits).tolist()))
