"""A training corpus from raw documents, in stages that can each be rerun alone.

``run(spark, root)`` reads ``documents`` and ``benchmark`` below ``root`` and returns
the tokens of what is left.  Every stage writes its rows below the session's
``spark.checkpoint.dir`` before the next one reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_bpe import encode_and_decode, read_ranks
from tillroll.llm.components import stored
from tillroll.llm.decontamination import without_benchmark_passages
from tillroll.llm.jaccard_join import keep_one_per_group
from tillroll.llm.line_spread import without_shared_lines
from tillroll.llm.text_quality import keep_good_texts

#: Encoders outlive their stage in the executors' Python workers, so they leave memory to the stages of a next run.
TOKEN_STATES = 100_000


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop bad lines, and documents that fail the quality rules."""
    return keep_good_texts(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop repeats of lines that many sources share."""
    return without_shared_lines(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_per_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, and keep the text decoded from the ids beside them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_and_decode(docs, ranks, max_states=TOKEN_STATES)


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", unshared_lines),
    ("near duplicates", one_per_group),
    ("benchmark decontamination", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, root)
