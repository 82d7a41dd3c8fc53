"""From raw documents to packed training sequences.

The stages, in order: drop documents whose language cannot be told, drop
outliers in text quality, keep one of each group of near-duplicates, repeat or
thin out documents so that sources reach their weights, and pack what is left
into sequences. Each stage reads what the one before it kept.

Documents are told apart by ``row_id``, which the first stage adds, so rows
without a ``doc_id`` or with the same one are judged one by one. Null texts are
dropped with the texts of no language. An empty table passes through empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import n_words_of, read_documents
from roadstats.llm.cross_parsing import UNKNOWN, identify_documents
from roadstats.llm.dominance_packing import pack_documents
from roadstats.llm.entropy_mix import mix_sources
from roadstats.llm.pigeonring_dedup import near_duplicates
from roadstats.llm.robust_quality import judge, text_statistics
from roadstats.llm.tokens import tokenizer_path
from roadstats.sources.staged import written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; it is learned from the labelled ones.

    ``row_id`` numbers them in the order of ``doc_id``, those without one last.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_id", F.monotonically_increasing_id())
    found = identify_documents(ordered, docs.select("text", "lang"))
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*ordered.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge(written(text_statistics(docs).drop("text"), "statistics"))
    return docs.join(judged.filter("kept").select("row_id"), "row_id", "left_semi").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    first = near_duplicates(docs, key="row_id").filter("row_id = component_id").select("row_id")
    return docs.join(first, "row_id", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have weights 1, 2, 3 in turn."""
    sized = written(docs.select("row_id", "source", n_words_of(F.col("text")).alias("size")), "mix-sizes")
    copies = mix_sources(sized, [1, 2, 3], key="row_id").filter("copies > 0").select("row_id", "copies")
    repeated = docs.join(copies, "row_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read again."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
