"""Personal data against plain regular expressions.  All of it is made up for the test."""

from __future__ import annotations

import random
import re

from tillroll.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def fixed_formats(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_fixed_formats_and_added_spans(spark):
    rng = random.Random(12)
    bits = ["a@b.c", "x_y@d-e.f.g", "@", ".", "1.2.3.4", "300.1.1.1", "010.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (319) 555-0132", "+", "5", " ", "-", "é🙂", "\n", "a.b@c@d.ef", "_"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(14))) for _ in range(300)]
    texts += [None, "", "1" * 3000, "a" * 20000 + "@", "+1" + "." * 5000]
    secret = "0cab398dc11d1a2a11dc6572c8df8bd228c864f3"
    plain = "The committee met in 1998 and again in 2004 to discuss chapter 12 of the report."
    texts += [f'the token = "{secret}" stays', plain]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in rows[i] if s.base] == fixed_formats(text), text
        base = [(s.start, s.end) for s in rows[i] if s.base]
        assert all(s.base or all(s.end <= a or b <= s.start for a, b in base) for s in rows[i])
    at = texts[-2].index(secret)
    assert [(s.kind, s.start, s.end) for s in rows[len(texts) - 2]] == [("secret", at, at + 40)]
    assert rows[len(texts) - 1] == []


def test_short_and_plain_passwords(spark):
    cases = [
        ("login with password=Tr0ub4dor today", "Tr0ub4dor"),
        ("password=correcthorse", "correcthorse"),
        ('{"password": "q7$Vw-kpa", "user": 5}', "q7$Vw-kpa"),
        ("Her pwd: hunter22.", "hunter22"),
        ("token = '0cab398dc11d1a2a11dc6572c8df8bd228c864f3'", "0cab398dc11d1a2a11dc6572c8df8bd228c864f3"),
        ("The secret: patience. Password: required", None),
        ("connect(password=None)", None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    rows = {r.doc_id: [(s.kind, cases[r.doc_id][0][s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert rows == {i: [("secret", secret)] if secret else [] for i, (_, secret) in enumerate(cases)}


def test_repeated_rows_and_no_documents(spark):
    """Rows given twice, and other texts under the same id, keep their own places."""
    text = "write to a@b.org or c@d.org, token = '0cab398dc11d1a2a11dc6572c8df8bd228c864f3'"
    rows = [(1, text), (1, text), (1, "at 10.0.0.1"), (1, None), (2, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_personal_data(docs).collect())
    secret = text.index("0cab")
    spans = [("email", 9, 16), ("email", 20, 27), ("secret", secret, secret + 40)]
    assert found == [(1, []), (1, spans), (1, spans), (1, [("ip", 3, 11)]), (2, spans)]
    assert find_personal_data(docs.where("false")).collect() == []
