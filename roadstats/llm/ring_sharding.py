"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring of hash values. A key goes to the next
point clockwise from its own hash. Once that shard has reached its bound, the
key continues clockwise to the next shard with room. No shard then exceeds its
bound, and a change of the shard count moves few keys.

Keys are placed by cell, a narrow arc of the ring. The number of cells is
fixed, so the placement handles a small table of cell sizes however many rows
there are.
"""

from __future__ import annotations

import bisect
import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import xxhash

from roadstats.llm.common import read_documents
from roadstats.sources.staged import written

CELL_BITS = 17
VIRTUAL_NODES = 512


def ring_points(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sorted (position, shard) of every virtual node; positions are 64-bit."""
    return sorted((xxhash.xxh64_intdigest(f"{s}#{v}"), s) for s in range(n_shards) for v in range(virtual_nodes))


def place_cells(
    cells: list[tuple[int, int]], n_shards: int, slack: float, virtual_nodes: int = VIRTUAL_NODES
) -> dict[int, int]:
    """Shard of each (cell, size): clockwise from the cell to the first shard with room.

    Large cells are placed first, so small ones fill what room is left. A
    cell for which no shard has room goes to the emptiest one; that happens
    only where single cells are large beside a shard.
    """
    points = ring_points(n_shards, virtual_nodes)
    positions = [p for p, _ in points]
    bound = (1 + slack) * sum(size for _, size in cells) / n_shards
    load = [0] * n_shards
    emptiest = [(0, s) for s in range(n_shards)]
    placed = {}
    for cell, size in sorted(cells, key=lambda c: (-c[1], c[0])):
        while load[emptiest[0][1]] != emptiest[0][0]:
            heapq.heapreplace(emptiest, (load[emptiest[0][1]], emptiest[0][1]))
        shard = emptiest[0][1]
        if load[shard] + size <= bound:
            at = bisect.bisect_left(positions, cell << (64 - CELL_BITS)) % len(points)
            while load[points[at][1]] + size > bound:
                at = (at + 1) % len(points)
            shard = points[at][1]
        load[shard] += size
        placed[cell] = shard
    return placed


def assign_shards(
    docs: DataFrame, n_shards: int, size: str = "size", key: str = "doc_id", slack: float = 0.001
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row so that shards hold nearly equal sizes.

    No shard holds more than ``1 + slack`` times the mean size, unless single
    rows are larger than the room left. ``slot`` numbers the rows of a shard
    from 0 without gaps. Rows without a key are spread by the hash of the
    whole row, repeated keys share a cell, and null sizes count as 0. Result
    columns replace input columns of their names. An empty table gives an
    empty table.
    """
    columns = [c for c in docs.columns if c not in {"shard", "slot"}]
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*columns))
    rows = docs.select(*columns, F.shiftrightunsigned(hashed, 64 - CELL_BITS).cast("int").alias("__cell"))
    sums = rows.groupBy("__cell").agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size"), F.count(F.lit(1)).alias("n"))
    cells = sums.toPandas()  # at most 2 ** CELL_BITS rows
    shards = place_cells([(int(c), int(s)) for c, s in zip(cells["__cell"], cells["size"])], n_shards, slack)
    placed = pd.DataFrame({"__cell": cells["__cell"], "shard": cells["__cell"].map(shards), "n": cells["n"]})
    placed = placed.sort_values(["shard", "__cell"])
    placed["__start"] = placed.groupby("shard")["n"].cumsum() - placed["n"]
    table = docs.sparkSession.createDataFrame(
        placed[["__cell", "shard", "__start"]].astype("int64"), "__cell int, shard int, __start long"
    )
    in_cell = Window.partitionBy("__cell").orderBy(key, F.xxhash64(*columns))
    return (
        rows.withColumn("__rank", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(table), "__cell")
        .select(*columns, "shard", (F.col("__start") + F.col("__rank")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` in one of 24 shards of nearly equal bytes."""
    docs = read_documents(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    sized = written(
        docs.select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
        ),
        "shard-sizes",
    )
    return assign_shards(sized, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
