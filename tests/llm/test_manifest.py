"""The Merkle manifest against a plain construction of the same trees."""

from __future__ import annotations

from hashlib import sha256

from tillroll.llm.manifest import check_documents, write_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def made_up_rows():
    rows, sizes = [], {None: 1, "": 2, "de": 8, "en": 600, "fr": 9, "é": 65}
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            rows.append((i * 7 % 997, [None, "", "Ab\n€", "x" * 5000][i % 4], lang, [None, "s"][i % 2], [None, i][i % 3 > 0], "clash"))
    return rows


def roots(rows) -> tuple[dict, str]:
    by_lang = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        by_lang.setdefault(row[2], []).append(leaf(row))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: tree_root(by_lang[lang]) for lang in order}
    return subroots, tree_root(list(subroots.values()))


def test_roots_and_proofs(spark, scratch):
    rows = made_up_rows()
    subroots, root = roots(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    write_manifest(docs, f"{scratch}/manifest")
    # A copy in which one text is changed and one document is missing.
    copy = docs.where("doc_id <> 14").selectExpr("doc_id", "if(doc_id = 21, 'changed', text) as text", "lang", "source", "n_chars")
    got = {row.doc_id: row for row in check_documents(copy, f"{scratch}/manifest").collect()}
    assert set(got) == {row[0] for row in rows}
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row), subroots[row[2]], root)
        folded = found.leaf
        for run in found.proof:
            folded = digest(run.before + folded + run.after)
        assert folded == root
        assert found.verified == (row[0] not in (14, 21))
    assert got[14].folded_root is None
    assert got[21].folded_root not in (None, root)


def test_repeated_rows_and_missing_ids(spark, scratch):
    rows = [(5, "same", "en", "s", 4, "")] * 9 + [(5, "other", "en", "s", 5, ""), (None, "no id", "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_manifest(docs, f"{scratch}/manifest")
    got = check_documents(docs.where("text <> 'other'"), f"{scratch}/manifest").collect()
    assert {row.root for row in got} == {roots(rows)[1]}
    assert sorted((row.doc_id or 0, row.verified) for row in got) == [(0, True), (5, False)] + [(5, True)] * 9


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    write_manifest(docs, f"{scratch}/manifest")
    assert check_documents(docs, f"{scratch}/manifest").collect() == []
