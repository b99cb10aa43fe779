"""Quality rules for texts, line first: drop bad lines, then texts that lose too much.

Everything is a column expression, so the rules run inside the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bind import bind

#: Words are runs of characters other than space and the control characters 9-13.
_WORD = r"[^\x20\x09-\x0D]"
_BREAK = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5

#: Lines that end a sentence, in any of several scripts, closing marks included.
SENTENCE_END = r"""[.!?…:;。！？।؟]["'”’»)\]]*\s*$"""
#: Separators between the entries of a menu or a breadcrumb trail.
MENU_MARKS = r"[|»›•·>]"
#: Phrases of page furniture, compared in lower case.
BOILERPLATE = r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies|enable javascript|lorem ipsum|skip to (main )?content|sign in to continue|subscribe to our newsletter)\b"
#: A line without a sentence end counts as prose from this many words on.
PROSE_WORDS = 12
#: A text is rejected if it keeps less than this share of the characters in its words.
KEPT_SHARE = 0.5


def line_fails(line: Column) -> Column:
    """Whether a line with a word breaks a rule for punctuation, navigation or boilerplate."""
    words = F.size(F.split(F.trim(line), _BREAK))
    marks = F.regexp_count(line, F.lit(MENU_MARKS))
    furniture = line.rlike(BOILERPLATE) & (words <= 2 * PROSE_WORDS)
    return (~line.rlike(SENTENCE_END) & (words < PROSE_WORDS)) | ((marks >= 2) & (3 * marks >= words)) | furniture


def _measures(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    split = docs.select("*", F.array_remove(F.split(text, _BREAK), "").alias("_words"), filled.alias("_filled"))
    places = F.sequence(F.lit(0), F.size("_words") - REPEAT_WORDS)
    hashed = lambda words: F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WORDS)]))
    runs = F.when(F.size("_words") > REPEAT_WORDS, bind("_words", hashed))
    counted = split.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"),
        runs.alias("_runs"),
    ).drop("_words", "_filled")
    # Sorted with their places, equal runs become neighbours.  Texts without any skip all of this.
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    in_order = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("place"))))

    def repeated_places(runs: Column) -> Column:
        twin = lambda item, i: (item["run"] == F.get(runs, i - 1)["run"]) | (item["run"] == F.get(runs, i + 1)["run"])
        return F.array_sort(F.transform(F.filter(runs, lambda item, i: F.coalesce(twin(item, i), F.lit(False))), lambda item: item["place"]))

    def covered(places: Column) -> Column:
        width = F.transform(places, lambda place, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(places, i + 1) - place, F.lit(REPEAT_WORDS))))
        return F.aggregate(width, F.lit(0).cast("long"), lambda total, n: total + n)

    total = F.when(repeats, bind(bind(in_order, repeated_places), covered))
    return counted.select("*", F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words")).drop("_runs")


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measures and a verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id, text, n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in a run of five that occurs twice or more in the text),
    base_failed (under ten words, or over a fifth of them repeated), clean_text
    (without the lines that break a rule) and kept.  A text is kept if it passes
    the base rules and its clean text holds at least half of the characters in its
    words.  A null text counts as empty and fails.  Rows are judged one by one;
    other columns are ignored.
    """
    measured = _measures(docs.select("doc_id", "text"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    good = F.array_join(F.filter(lines, lambda line: ~(line.rlike(_WORD) & line_fails(line))), "\n")
    cleaned = measured.select(
        "*",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        good.alias("clean_text"),
    )
    left = F.when(F.length("clean_text") == F.length("text"), F.col("word_chars")).otherwise(F.length(F.regexp_replace("clean_text", _BREAK, "")))
    return cleaned.withColumn("kept", ~F.col("base_failed") & (left >= KEPT_SHARE * F.col("word_chars")))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected texts, and without the bad lines of the others."""
    judged = judge_texts(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"))
    row = F.struct(*[F.col("clean_text").alias(c) if c == "text" else F.col("doc_id")[c].alias(c) for c in docs.columns])
    # Spark would move a filter below the measures and work them out again for it.
    return judged.select(F.inline(F.when(F.col("kept"), F.array(row))))
