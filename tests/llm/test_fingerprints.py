"""Features and fingerprints against a window-by-window computation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tillroll.llm.fingerprints import FIRST_IN, LEVELS, _feature_places, _padded, _selected, compare, digests, entropy_levels, feature_ranks, fingerprint, likeness


def made_up_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(words))


def entropy(window: bytes) -> float:
    return -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values())


def test_entropy_of_every_window():
    text = (made_up_text(1, 80) + "-" * 100 + "éé 123 " * 20).encode()
    levels = entropy_levels(np.frombuffer(text, np.uint8))
    assert len(levels) == len(text) - 63
    for i, level in enumerate(levels):
        assert abs(level - entropy(text[i : i + 64]) / 6 * LEVELS) <= 1.01


def test_selection_equals_counting_neighbourhoods():
    texts = [made_up_text(2, 60).encode(), b"", b"short", made_up_text(3, 12).encode(), b"z" * 64, b"ab" * 90]
    ranks = np.random.default_rng(1).permutation(LEVELS + 1)
    (_, buf, starts, counts), = _padded(texts)
    got = set(_selected(buf, _feature_places(starts, counts), ranks).tolist())
    wanted = set()
    for text, start in zip(texts, starts.tolist()):
        padded = np.frombuffer(text + bytes(63), np.uint8)
        n = max(1, len(text) - 63) if text else 0
        order = ranks[entropy_levels(padded)][:n].tolist() if n else []
        firsts = Counter()
        for low in range(-63, n) if n else []:
            near = range(max(low, 0), min(low + 64, n))
            firsts[min(near, key=lambda i: (order[i], i))] += 1
        wanted |= {start + i for i, times in firsts.items() if times >= FIRST_IN}
    assert got == wanted


def test_likeness_follows_the_shared_part(spark):
    one, other = made_up_text(4, 6000), made_up_text(5, 6000)
    half = one[: len(one) // 2] + other[len(other) // 2 :]
    texts = [one, other, half, "ab", "cd", "", None, "ab", one[3000:]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    ranks = feature_ranks(docs.repartition(4))
    prints = {row.doc_id: row.mark for row in docs.select("doc_id", fingerprint(ranks)("text").alias("mark")).collect()}
    assert prints[3] == prints[7] != prints[4]
    assert prints[5] == prints[6] == ""
    assert compare(prints[0], prints[1]) < 0.1
    assert 0.4 < compare(prints[0], prints[2]) < 0.7
    assert compare(prints[0], prints[8]) > 0.6  # what is cut off at the start shifts the chain of filters
    assert compare(prints[2], prints[0]) == compare(prints[0], prints[2])
    pairs = spark.createDataFrame([(prints[0], prints[0]), ("", None), ("", prints[3])], "a string, b string")
    assert [row[0] for row in pairs.select(likeness("a", "b")).collect()] == [1.0, 1.0, 0.0]


def test_long_and_repeated_texts():
    ranks = np.arange(LEVELS + 1)
    long = made_up_text(6, 60000).encode()
    first, again, tail = digests([long, long, long[-900:]], ranks)
    assert first == again
    assert len(first) > 20 * 256
    assert len(tail) == 256


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sorted(feature_ranks(docs)) == list(range(LEVELS + 1))
    assert docs.select(fingerprint(np.arange(LEVELS + 1))("text")).collect() == []
