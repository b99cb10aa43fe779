"""Repeated 100-byte strings against a brute-force search."""

from __future__ import annotations

import random

import pyarrow as pa

from tillroll.llm.repeated_text import cut_repeated_text


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - 99):
            part = raw[i : i + 100]
            if part in seen:
                covered[i : i + 100] = b"\x01" * 100
            seen.add(part)
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        spans = [r for r in bytes(covered).split(b"\x00") if r]
        out[doc_id] = (len(raw), len(spans), kept)
    return out


def made_up_rows():
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choice("abcdefgh éü\n") for _ in range(n))

    passages = [prose(n) for n in (60, 99, 100, 101, 130, 400, 900)]
    rows = []
    for i in range(90):
        parts = [prose(rng.choice([0, 5, 80, 300])) if rng.random() < 0.6 else rng.choice(passages) for _ in range(rng.randrange(5))]
        rows.append("".join(parts))
    rows += ["a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 120, "abc" * 90, passages[6], passages[6], passages[6][:-1], passages[5] + passages[5]]
    rows += [passages[4] + rng.choice("xyz") * 3 + passages[3] for _ in range(20)]
    rng.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)] + [(5000, None), (5001, ""), (5002, "short")]


def test_cuts_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in cut_repeated_text(docs.repartition(7)).collect()}
    assert got == brute_force(rows)


def test_string_spread_over_many_partitions(spark):
    """One passage in every text, with so many partitions that its rows span several."""
    rng = random.Random(3)
    passage = "".join(rng.choice("mnopqrst ") for _ in range(160))
    rows = [(i, f"{rng.random():.16f}{passage}{rng.random():.16f}") for i in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in cut_repeated_text(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert got == brute_force(rows)


def test_repeated_rows_and_ids(spark):
    """A row given twice keeps its text in both rows; another text under the same id is a document of its own."""
    rng = random.Random(5)
    passage, other = ("".join(rng.choice("cdefgh ij") for _ in range(n)) for n in (400, 250))
    rows = [(1, passage), (1, passage), (2, "x" + passage), (3, other), (3, other + passage[:150] + other), (3, None), (None, passage)]
    got = sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in cut_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [g for g in got if g[0] < 3] == [(1, 400, passage.encode())] * 2 + [(2, 401, b"x")]
    assert [g[1] for g in got if g[0] == 3] == [0, 250, 650]
    # Of the second text's three parts, one copy of ``other`` stays in all, whichever of the two texts counts as earlier.
    assert b"".join(g[2] for g in got if g[0] == 3) == other.encode()


def test_equal_hashes_need_an_equal_check():
    """Strings whose first hashes collide are told apart by the second."""
    from tillroll.llm import repeated_text

    names = ["lead", "string", "check", "doc_id", "version", "start"]
    rows = [(7, 5, 1, 1, 0, 0), (7, 5, 2, 2, 0, 0), (7, 5, 2, 3, 0, 4), (7, 6, 2, 4, 0, 0)]
    found = pa.Table.from_batches(repeated_text._compare_strings([pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])])).to_pylist()
    assert [r["doc_id"] for r in found if r["kind"] == "repeat"] == [3]

    names = ["lead", "prefix", "around", "check", "doc_id", "version", "start", "count"]
    rows = [(7, 5, 9, 1, 1, 0, 0, 3), (7, 5, 9, 2, 2, 0, 0, 3), (7, 5, 9, 2, 3, 0, 4, 3)]
    found = pa.Table.from_batches(repeated_text._compare_suffixes([pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows])])).to_pylist()
    assert [r["doc_id"] for r in found if not r["open"]] == [3]


def test_no_documents(spark):
    assert cut_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pieces_of_a_long_text(spark, monkeypatch):
    from tillroll.llm import repeated_text

    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 500)
    rng = random.Random(8)
    text = "".join(rng.choice("uvwxyz") for _ in range(3000))
    texts = [text.encode(), (text[1400:2600] + "." + text[:700]).encode()]
    named = {}
    for row_texts, key in ((texts[:1], 0), (texts[1:], 1)):
        found = set()
        for buf, offsets, rows, places in repeated_text._pieces(row_texts):
            piece, start, count, *_ = repeated_text._named_suffixes(buf, offsets)
            for p, s, c in zip(piece, start - offsets[piece] + places[piece], count):
                found |= set(range(s, s + c))
        named[key] = found
    assert named == {0: set(range(2901)), 1: set(range(len(texts[1]) - 99))}
