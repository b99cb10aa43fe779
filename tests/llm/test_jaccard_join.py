"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from tillroll.llm import jaccard_join
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import keep_one_per_group, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return {(i, len(sets[i]), label[i]) for i in ids}


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    passage = [rng.choice(words) for _ in range(25)]
    rows, texts = [], []
    for _ in range(60):
        size = rng.choice([1, 3, 4, 5, 6, 9, 12, 40, 90])
        text = [rng.choice(words) for _ in range(size)] + (passage if rng.random() < 0.4 else [])
        texts.append(text)
        for _ in range(rng.choice([0, 0, 1, 4])):  # copies, each with a few changed words
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    texts += [["same"] * 400, ["SAME"] * 30, ["Éa", "éa"], ["éa", "éa"]]
    eight = [f"e{i}" for i in range(8)]  # four shingles, and a ninth word at either end makes five
    texts += [eight, [*eight, "last"], ["first", *eight]]
    rng.shuffle(texts)
    rows = [(i * 3, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(9001, None), (9002, ""), (9003, " \n\t"), (9004, " \n "), (9005, rows[0][1].upper() + "\n")]


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n int")
    got = {tuple(r) for r in near_duplicate_groups(docs.repartition(5)).collect()}
    assert got == brute_force(rows)
    kept = {r.doc_id for r in keep_one_per_group(docs).collect()}
    assert kept == {i for i, _, c in got if i == c}


def test_shingles_shared_by_many(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    rows = made_up_rows()
    template = " ".join(f"t{i}" for i in range(30))  # most of these texts is the same, but too little to link them all
    rows += [(20000 + i, f"{template} {' '.join(f'v{i // 3}_{k}' for k in range(10))} w{i}") for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == brute_force(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_components_of_chain_star_and_ring(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    ring = [(i, 300 + (i - 299) % 9) for i in range(300, 309)]
    links = spark.createDataFrame(chain + star + ring + [(5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}, **{i: 300 for i in range(300, 309)}}
