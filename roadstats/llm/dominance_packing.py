"""Best-fit packing of tokenized documents after a dominance reduction.

Documents become pieces of at most one sequence's length. Pieces of the same
length are interchangeable, so the packing is planned on the number of pieces
of each length, a table that no corpus makes larger than the sequence length.

The plan first fixes small sets that provably dominate every other way to
place their largest piece (Martello and Toth): a piece nothing fits beside, two
pieces that fill a sequence exactly, and the best partner of a piece where no
two others could replace it. What remains is packed by best fit, longest first.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import rank_in_group, read_documents
from roadstats.llm.tokens import tokenizer_path, worker_encoder
from roadstats.sources.staged import written

END = (1).to_bytes(4, "little")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids_crc32) for every piece of every document."""

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, step = worker_encoder(tokenizer), 4 * capacity
        for part in parts:
            rows = []
            for name, text in zip(part["key"], part["text"]):
                ids = encoder.encode(text) + END
                for piece, at in enumerate(range(0, len(ids), step)):
                    ours = ids[at : at + step]
                    rows.append((name, piece, at // 4, len(ours) // 4, zlib.crc32(ours)))
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    # Keys travel as text, since pandas would round large numbers beside nulls.
    source = docs.select(F.col(key).cast("string").alias("key"), F.col("text").cast("binary").alias("text"))
    cuts = source.mapInPandas(cut, "key string, piece int, start long, length long, ids_crc32 long")
    return cuts.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "piece", "start", "length", "ids_crc32")


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Take provably best sets out of ``counts`` (length: pieces); returns (times, lengths)."""
    fixed = []

    def take(times: int, lengths: list[int]) -> None:
        fixed.append((times, lengths))
        for length in lengths:
            counts[length] -= times
            if not counts[length]:
                del counts[length]
                sizes.pop(bisect.bisect_left(sizes, length))

    sizes = sorted(counts)
    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while length in counts:
                room = capacity - length
                others = lambda size: counts.get(size, 0) - (size == length)
                fitting = bisect.bisect_right(sizes, room)
                smallest = []
                for size in sizes[:fitting]:
                    smallest += [size] * min(3 - len(smallest), others(size))
                    if len(smallest) == 3:
                        break
                if not smallest:
                    take(counts[length] if room < sizes[0] else 1, [length])
                    changed = True
                    continue
                best = next(s for s in reversed(sizes[:fitting]) if others(s) > 0)
                pairs_fit = len(smallest) > 1 and smallest[0] + smallest[1] <= room
                triples_fit = len(smallest) > 2 and sum(smallest) <= room
                if best < room and (triples_fit or pairs_fit and _best_pair(sizes[:fitting], others, room) > best):
                    break
                take(counts[length] // 2 if best == length else min(counts[length], counts[best]), [length, best])
                changed = True
    return fixed


def _best_pair(sizes: list[int], others, room: int) -> int:
    """Largest sum of two available pieces that fit into ``room``."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or low == high and others(sizes[low]) < 2 or others(sizes[high]) < 1:
            high -= 1
        elif others(sizes[low]) < 1:
            low += 1
        else:
            best = max(best, total)
            low += 1
    return best


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Runs of pieces (length, first, pieces, sequence, offset) that place every piece.

    Piece number ``first + i`` of a length goes to sequence ``sequence + i``
    at ``offset``. The number of runs depends on the lengths, not on how many
    pieces there are.
    """
    counts = {int(k): int(v) for k, v in counts.items()}
    next_piece, runs, next_sequence = dict.fromkeys(counts, 0), [], 0

    def place(length: int, times: int, sequence: int, offset: int) -> None:
        runs.append((length, next_piece[length], times, sequence, offset))
        next_piece[length] += times

    for times, lengths in dominating_sets(counts, capacity):
        offset = 0
        for length in lengths:
            place(length, times, next_sequence, offset)
            offset += length
        next_sequence += times

    free: dict[int, list[tuple[int, int]]] = {}  # room left: runs of open sequences
    rooms: list[int] = []

    def put_back(room: int, sequence: int, times: int) -> None:
        if room and times:
            if room not in free:
                bisect.insort(rooms, room)
            free.setdefault(room, []).append((sequence, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, times = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                each = min(capacity // length, left)
                room, sequence, times = capacity, next_sequence, left // each
                next_sequence += times
                for k in range(each - 1):
                    place(length, times, sequence, k * length)
                left -= times * (each - 1)
                room -= length * (each - 1)
            used = min(times, left)
            place(length, used, sequence, capacity - room)
            put_back(room - length, sequence, used)
            put_back(room, sequence + used, times - used)
            left -= used
    return pd.DataFrame(runs, columns=["length", "first", "pieces", "sequence", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids and an end id. Only documents longer than a
    sequence are cut. Returns one row per piece with its place: ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A null
    or empty text is its end id alone; repeated rows are packed one by one;
    other columns are not read. An empty table gives an empty table.
    """
    pieces = written(cut_pieces(docs, tokenizer, capacity, key), "pieces")
    counts = pieces.groupBy("length").count().toPandas()  # at most one row per length
    runs = plan_sequences(dict(zip(counts["length"], counts["count"])), capacity).sort_values(["length", "first"])
    starts = (runs["length"].to_numpy() << 44) + runs["first"].to_numpy()
    first, sequence, offset = (runs[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    ranked = rank_in_group(pieces, ["length"], [key, "piece", "ids_crc32"], "__rank")
    return ranked.withColumn("__at", place("length", "__rank")).select(*pieces.columns, "__at.sequence_id", "__at.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_path())
