"""Runnable corpus jobs: each reads its tables below a folder and returns one row per result.

Where an operator returns texts, spans or files, these jobs reduce them to counts
and checksums, so that runs can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import encode_and_decode, read_ranks
from tillroll.llm.chat_format import format_conversations, formatted_text, learned_text, read_turns
from tillroll.llm.decontamination import find_benchmark_passages
from tillroll.llm.jaccard_join import near_duplicate_groups
from tillroll.llm.line_spread import drop_shared_lines
from tillroll.llm.manifest import check_documents, write_manifest
from tillroll.llm.personal_data import FORMATS, find_personal_data
from tillroll.llm.repeated_text import cut_repeated_text
from tillroll.llm.text_quality import judge_texts
from tillroll.llm.token_store import read_token_store, write_token_store
from tillroll.llm.url_rules import Rule, judge_urls
from tillroll.llm.whitening import whiten
from tillroll.session import fresh_dir

#: Country domains and language sections that a crawl keeps or leaves out.
CRAWL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group and shingle count of every document."""
    return near_duplicate_groups(_documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return find_benchmark_passages(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each crawled page by its URL, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), CRAWL_RULES)


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return drop_shared_lines(_documents(spark, root))


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of each document's tokens, and the checksum of the text decoded from them."""
    coded = encode_and_decode(_documents(spark, root), read_ranks(_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of all turns and of what training learns from, read back from the formatted conversations."""
    whole = format_conversations(turns).select("conv_id", "valid", formatted_text().alias("formatted"), learned_text().alias("learned"))
    read = whole.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return judge_texts(_documents(spark, root)).drop("text", "clean_text")


def stored_token_ranges(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token store, read it back, and return each one's range and checksum."""
    with open(_vocabulary("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        vocabulary = file.read()
    path = fresh_dir(spark, "token_store")
    write_token_store(_documents(spark, root), vocabulary, path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what is left."""
    return cut_repeated_text(_documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_documents(spark, root))
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(base, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every complete embedding's place on each of the 32 axes along which embeddings vary most."""
    white = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    axes = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("axis", "value"))
    return axes.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"),
        "identity_error",
    )


def document_proofs(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Write the manifest of ``docs`` and check every document of a copy against it."""
    path = fresh_dir(docs.sparkSession, "manifest")
    write_manifest(docs, path)
    checked = check_documents(copy, path)
    beside = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", "verified")
