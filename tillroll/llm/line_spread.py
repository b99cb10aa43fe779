"""Removes lines that many sites share, such as notices and page furniture.

A HyperLogLog sketch per line estimates on how many sites it stands; Spark merges
the sketches while it aggregates, so a line in a third of all documents costs one
sketch per task.  Only lines whose estimate lies near the threshold are counted
exactly.  Everything is a DataFrame operation inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bind import bind
from tillroll.llm.components import stored

MIN_SITES = 10
#: Lines without a letter or digit, such as brackets and rules, are layout and not boilerplate.
_HAS_WORD = r"[\p{L}\p{N}]"
#: log2 of the sketch's buckets; its standard error is 1.04 / sqrt(buckets).
SKETCH_BITS = 8
_MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)

_KEY = ["line", "check"]


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, check, first) of the lines on at least ``min_sites`` sites.

    ``lines`` has the two hashes of each line, its site and its place (doc_id,
    number).  ``first`` is the smallest place.  A null site counts for none.
    """
    sketched = lines.groupBy(*_KEY).agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min("place").alias("first"), F.count("site").alias("n")
    )
    spread = stored(
        sketched.where(F.col("n") >= min_sites).select(*_KEY, "first", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites * (1 - _MARGIN)),
        "shared_lines",
    )
    sure = F.col("sites") > min_sites * (1 + _MARGIN)
    exact = (
        lines.join(spread.where(~sure).select(*_KEY), _KEY, "left_semi")
        .select(*_KEY, "site").distinct().groupBy(*_KEY).agg(F.count("site").alias("n_sites")).where(F.col("n_sites") >= min_sites)
    )
    return spread.where(sure).select(*_KEY, "first").unionByName(spread.join(exact, _KEY, "left_semi").select(*_KEY, "first"))


def drop_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) for each row of ``docs`` (doc_id, text, ``site``).

    Lines are compared without white space at their ends.  Of a line on at least
    ``min_sites`` sites only the first occurrence stays, that with the smallest
    ``doc_id``, so no wording is lost from the corpus.  Short lines count like
    long ones; lines without a letter or digit stay.  A null text stays null, with
    no lines.  ``doc_id`` must be unique and not null.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.col(site).cast("string").alias("site")).where("doc_id is not null")
    each = texts.select("doc_id", "site", F.posexplode(F.split("text", "\n")).alias("number", "content")).withColumn("content", F.trim(F.regexp_replace("content", r"[\t\r\x0B\f]+$|^[\t\r\x0B\f]+", "")))
    lines = stored(
        each.where(F.col("content").rlike(_HAS_WORD)).select(
            F.xxhash64("content").alias("line"), F.hash("content").alias("check"), "site", F.struct("doc_id", "number").alias("place")
        ),
        "lines",
    )
    repeats = lines.join(shared_lines(lines, min_sites), _KEY).where("place <> first").select("place.*")
    removed = repeats.groupBy("doc_id").agg(F.collect_list("number").alias("numbers"))
    content = F.split("text", "\n")
    joined = texts.join(removed, "doc_id", "left").withColumn("content", content)
    stay = F.array_except(F.sequence(F.lit(0), F.size("content") - 1), "numbers")
    text = F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(bind("content", lambda content: F.transform(stay, lambda i: F.get(content, i))), "\n"))
    count = lambda column: F.coalesce(F.when(F.col(column).isNotNull(), F.size(column)), F.lit(0)).cast("long")
    return joined.select("doc_id", count("content").alias("n_lines"), count("numbers").alias("n_removed"), text.alias("text"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the shared lines cut from their texts; texts of nothing else are left out."""
    cut = drop_shared_lines(docs).where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select("doc_id", F.col("text").alias("cut_text"))
    joined = docs.join(cut, "doc_id")
    return joined.select(*[F.col("cut_text").alias("text") if c == "text" else docs[c] for c in docs.columns])
