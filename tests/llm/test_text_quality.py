"""Text measures and verdicts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillroll.llm.text_quality import judge_texts, keep_good_texts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_measures(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a b c d e", "a b c d e a b c d e f", "x " * 300, "one\n\none\n one\none", "#*$%&|<> 🙂é 　x y", "z" * 50000]
    texts += [" ".join(rng.choice("ab" if i % 3 else "abcdefghijklmnop") + rng.choice(["", ".", "\n"]) for _ in range(rng.randrange(80))) for i in range(120)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judge_texts(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_bad_lines_go_and_gutted_texts_too(spark):
    prose = "The river rose during the night and the lower road was closed until noon.\nNobody in the village was surprised, since it does so every spring."
    menu = "Home | News | Sport | Weather | Contact"
    texts = {
        1: (prose, prose),
        2: (f"{menu}\n{prose}\nAll rights reserved.\n\nRead more", f"{prose}\n"),
        3: (f"{menu}\n{menu} | About\nImprint | Jobs | Press | Partners | Terms\nA short text remains here.", None),
        4: (None, None),
    }
    docs = spark.createDataFrame([(i, t[0], "s", None) for i, t in texts.items()], "doc_id long, text string, source string, clean_text int")
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t[1] for i, t in texts.items() if t[1]}
    assert judge_texts(docs.limit(0)).count() == 0
