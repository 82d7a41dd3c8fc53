"""Helpers shared by the corpus operators: word patterns, ranks in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words are runs of anything but the ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"
RANK_BUCKETS = 64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.coalesce(F.array_remove(F.split(text, BLANKS), ""), F.array().cast("array<string>"))


def n_words_of(text: Column) -> Column:
    """Number of words without building them as separate strings more than once."""
    pieces = F.split(F.coalesce(text, F.lit("")), BLANKS)
    edges = F.when(F.element_at(pieces, 1) == "", 1).otherwise(0) + F.when(
        (F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1
    ).otherwise(0)
    return (F.size(pieces) - edges).cast("long")


def rank_in_group(df: DataFrame, group: list[str], order: list[str], rank: str) -> DataFrame:
    """Add ``rank``: positions 0, 1, ... within each group, with no group in one task.

    Rows of a group are dealt to ``RANK_BUCKETS`` buckets by a hash of the
    ``order`` columns. Buckets are ranked on their own and shifted by the
    number of rows in earlier buckets. ``group`` columns must not be null.
    """
    bucketed = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(RANK_BUCKETS)).cast("int"))
    keys = [*group, "__bucket"]
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (
        bucketed.join(starts, keys)
        .withColumn(rank, F.col("__start") + F.row_number().over(inside) - 1)
        .select(*df.columns, rank)
    )
