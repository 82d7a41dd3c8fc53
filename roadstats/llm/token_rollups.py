"""Token totals by source, language and tokenizer, maintained from signed changes.

Instead of counting a corpus again, every batch of changes adds its signed
sums to the totals: an insert adds a document and its tokens, a delete takes
them away, and a revised count adds the difference. A batch counts once,
however often it is sent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tokens import worker_encoder
from roadstats.sources.staged import subfolders, write_once

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
STORED = TOTALS + ", batch string"


def token_counts(text: Column, tokenizer: str) -> Column:
    """Number of tokens of whole texts; 0 for a null text."""

    @F.pandas_udf("long")
    def counted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(tokenizer)
        for part in parts:
            yield pd.Series([len(encoder.encode(t)) // 4 for t in part], dtype="int64")

    return counted(text.cast("binary"))


def signed_sums(changes: DataFrame) -> DataFrame:
    """What a batch adds to the totals.

    ``changes`` has the key columns, ``change`` (``insert``, ``delete`` or
    ``revise``), ``tokens`` and, for revisions, ``old_tokens``. Null counts are 0
    and null keys a group of their own. Any other change is an error.
    """
    tokens, old = (F.coalesce(c, F.lit(0)).cast("long") for c in ("tokens", "old_tokens"))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    sign = F.coalesce(sign, F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    signed = changes.select(*KEYS, sign.alias("documents"), F.when(F.col("change") == "revise", tokens - old).otherwise(tokens * sign).alias("tokens"))
    return signed.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """Totals kept as one folder of signed sums per committed batch, and stored totals.

    Repeating a batch changes nothing, whether its first attempt was
    committed or was lost half-way. ``fold`` stores the totals with the ids of
    the batches in them, so that later reads open only newer batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch to the totals; returns False if it was committed before."""
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(f"batch ids hold letters, digits, - and _: {batch_id!r}")
        return write_once(signed_sums(changes), f"{self.folder}/batch={batch_id}")

    def _stored(self) -> tuple[DataFrame, int]:
        """The newest stored totals with the ids of their batches, and their number (0 for none)."""
        names = subfolders(self.spark, f"{self.folder}/_stored")
        newest = max((int(name.removeprefix("upto=")) for name in names if name.startswith("upto=")), default=0)
        if not newest:
            return self.spark.createDataFrame([], STORED), 0
        return self.spark.read.schema(STORED).parquet(f"{self.folder}/_stored/upto={newest}"), newest

    def _sums(self, stored: DataFrame) -> tuple[DataFrame, list[str]]:
        """Stored totals plus all batches that are not in them, and the ids of these batches."""
        known = {row.batch for row in stored.filter("batch is not null").select("batch").collect()}
        committed = {name.removeprefix("batch=") for name in subfolders(self.spark, self.folder) if name.startswith("batch=")}
        newer = sorted(committed - known)
        rows = stored.filter("batch is null").drop("batch")
        if newer:
            rows = rows.unionByName(self.spark.read.schema(TOTALS).parquet(*(f"{self.folder}/batch={name}" for name in newer)))
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.filter("documents != 0 or tokens != 0"), newer

    def fold(self) -> int:
        """Store the current totals; returns how many batches were added to the stored ones."""
        stored, number = self._stored()
        sums, newer = self._sums(stored)
        if newer:
            ids = stored.filter("batch is not null").unionByName(
                self.spark.createDataFrame([(name,) for name in newer], "batch string"), allowMissingColumns=True
            )
            write_once(sums.unionByName(ids, allowMissingColumns=True), f"{self.folder}/_stored/upto={number + 1}")
        return len(newer)

    def totals(self) -> DataFrame:
        """Current documents and tokens per source, language and tokenizer, without empty groups."""
        return self._sums(self._stored()[0])[0]
