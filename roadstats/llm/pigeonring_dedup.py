"""SimHash near-duplicates, with candidates from pigeonring chains.

A fingerprint is cut into segments arranged in a ring. If two fingerprints
differ in at most ``t`` of their bits, then from some segment on every chain of
``l`` consecutive segments differs in at most ``l * t / m`` bits. With 7
segments and 2 bits such a chain starts with 3 equal segments, and the next 3
together differ in one bit at most, so half of them is equal too. About 40
bits must agree before two fingerprints meet, which leaves hardly any false
candidates.

Candidates are then compared through midpoints. Two fingerprints differ in at
most 2 bits exactly if changing one bit or none in each can make them equal.
No value has more than 65 such neighbours, so however many near copies there
are, the work grows in proportion and no group is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstats.llm.common import read_documents
from roadstats.operators.components import components
from roadstats.sources.staged import written

SEED = 42
ROWS_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of word shingles, as a signed number; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        joined = [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in joined], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[at : at + ROWS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([simhash(t, shingle) for t in part], dtype="int64")

    return hashed(text.cast("binary"))


def chain_keys(value: Column, max_bits: int, segments: int) -> Column:
    """Keys of which two fingerprints within ``max_bits`` share at least one."""
    edges = [i * 64 // segments for i in range(segments)]
    end = lambda i: edges[i % segments] + 64 * (i // segments)
    equal = (segments - 1) // max_bits
    single = min(segments, (2 * segments - 1) // max_bits)
    keys = []
    for i in range(segments):
        first, more = end(i + equal) - end(i), end(i + single) - end(i + equal)
        ring = F.shiftleft(value, edges[i]).bitwiseOR(F.shiftrightunsigned(value, 64 - edges[i])) if i else value
        upper = more // 2
        for half, (skip, width) in enumerate(((first, upper), (first + upper, more - upper))):
            head = F.shiftrightunsigned(ring, 64 - first)
            tail = F.shiftrightunsigned(F.shiftleft(ring, skip), 64 - width)
            keys.append(F.xxhash64(F.lit(2 * i + half), head, tail))
    return F.array(*keys)


def close_pairs(values: DataFrame, max_bits: int = 2, segments: int = 7) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values within ``max_bits`` of each other.

    Every edge joins two values within that distance. Values linked through a
    shared neighbour are joined to the smallest one there instead of pairwise.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    keyed = values.select("fp", F.explode(chain_keys(F.col("fp"), max_bits, segments)).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).filter("low != high")
    candidates = written(keyed.join(shared, "key").select("fp").distinct(), "candidates")
    flips = F.array(F.lit(0).cast("long"), *(F.lit(v - (1 << 64) if v >> 63 else v).cast("long") for v in (1 << j for j in range(64))))
    near = candidates.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    met = near.groupBy("middle").agg(F.collect_set("fp").alias("members")).filter(F.size("members") > 1)
    hub = F.array_min("members") if max_bits == 2 else F.when(F.array_contains("members", F.col("middle")), F.col("middle"))
    edges = met.select(F.explode("members").alias("a"), hub.alias("b"))
    return edges.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id") -> DataFrame:
    """(key, fp, component_id) for every document; near-duplicates share a component.

    ``component_id`` is the smallest key whose fingerprint can be reached in
    steps of at most ``max_bits`` bits. Null and empty texts have fingerprint
    zero and are linked like any others. A component of null keys only has a
    null id. An empty table gives an empty table.
    """
    marked = written(docs.select(key, fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    values = written(marked.groupBy("fp").agg(F.min(key).alias("first")), "fingerprints")
    reached = components(close_pairs(values, max_bits)).withColumnsRenamed({"node": "fp"})
    placed = values.join(reached, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = placed.join(first, "component").select("fp", "component_id")
    return marked.join(classes, "fp").select(key, "fp", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every row of ``documents``."""
    found = near_duplicates(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
