"""Shared lines against exact counts."""

from __future__ import annotations

import random
from collections import defaultdict

from tillroll.llm.line_spread import drop_shared_lines, without_shared_lines


def expected(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc_id, text, site in sorted(rows, key=lambda r: r[0]):
        for i, line in enumerate((text or "").split("\n")):
            key = line.strip(" \t\r\x0b\f")
            if any(c.isalnum() for c in key):
                first.setdefault(key, (doc_id, i))
                sites[key] |= {site} - {None}
    out = {}
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text is not None else []
        bad = [i for i, line in enumerate(lines) if len(sites[k := line.strip(" \t\r\x0b\f")]) >= min_sites and first[k] != (doc_id, i)]
        out[doc_id] = (len(lines), len(bad), None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in bad))
    return out


def test_same_as_exact_counts(spark):
    rng = random.Random(9)
    notices = [f"This made-up notice number {i} stands on many pages." for i in range(12)]
    rows = []
    for i in range(400):
        site = None if rng.random() < 0.05 else f"site{rng.randrange(30)}"
        lines = [rng.choice(["", "short", f"A sentence that only document {i} has.", "  " + notices[0] + "\t"])]
        lines += [n for k, n in enumerate(notices) if rng.random() < 0.006 * (k + 1)]
        rows.append((i, "\n".join(lines), site))
    rows += [(1000, None, "site1"), (1001, "", None), (1002, notices[11], "site2"), (1003, "\n".join([notices[11]] * 3), "site2")]
    rows += [(2000 + i, f"Share.\n}}\nPage {i} of the made-up guide.", f"site{i}") for i in range(20)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, number int")
    for least in (10, 20):
        got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in drop_shared_lines(docs, min_sites=least).collect()}
        assert got == expected(rows, least)
        assert got[2007] == (3, 1, "}\nPage 7 of the made-up guide.")
    kept = without_shared_lines(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1000, 1001} <= ids and not ids & {1002, 1003}
    assert drop_shared_lines(docs.limit(0)).count() == 0
