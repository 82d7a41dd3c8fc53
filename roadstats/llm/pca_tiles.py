"""Embedding near-duplicates by a tiled comparison in principal-component order.

Unit vectors are rotated so that their leading components carry most of the
variation. Vectors of one label are cut into tiles, and pairs of tiles are
compared as blocks: first the leading components alone, with the product of
the remaining ones bounded by the norms of what is left. Pairs that can no
longer reach the threshold are dropped before the next components are added.

Two vectors within the threshold also lie close in the first component, so
only tiles of the same or neighbouring bands of that component meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators.components import components
from roadstats.sources.staged import written

TILE_ROWS = 512
ROUNDING = 1e-9


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes of the unit vectors of each dimension, strongest first."""

    def moments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for dim, group in part.groupby("dim"):
                unit = _unit(group["vector"])
                yield pd.DataFrame({"dim": dim, "cell": np.arange(dim * dim), "value": (unit.T @ unit).ravel()})

    sums = vectors.select("dim", "vector").mapInPandas(moments, "dim int, cell int, value double")
    table = sums.groupBy("dim", "cell").agg(F.sum("value").alias("value")).toPandas()  # one row per matrix cell
    axes = {}
    for dim, group in table.sort_values(["dim", "cell"]).groupby("dim"):
        strength, basis = np.linalg.eigh(group["value"].to_numpy().reshape(dim, dim))
        axes[int(dim)] = basis[:, np.argsort(-strength)]
    return axes


def close_in_tiles(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine reaches the threshold."""
    dim = a.shape[1]
    cuts = sorted({min(dim, c) for c in (8, 16, 32)} | {dim})
    rest = lambda x, at: np.sqrt(np.maximum(0, (x[:, at:] ** 2).sum(axis=1)))
    so_far = a[:, : cuts[0]] @ b[:, : cuts[0]].T
    i, j = np.nonzero(so_far + np.outer(rest(a, cuts[0]), rest(b, cuts[0])) >= threshold - ROUNDING)
    so_far = so_far[i, j]
    for start, stop in zip(cuts, cuts[1:]):
        so_far += np.einsum("ij,ij->i", a[i, start:stop], b[j, start:stop])
        alive = so_far + rest(a, stop)[i] * rest(b, stop)[j] >= threshold - ROUNDING
        i, j, so_far = i[alive], j[alive], so_far[alive]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _lowest_reached(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches through the links (i, j) of one block."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, i, before[j])
        np.minimum.at(low, j, before[i])
        if (low == before).all():
            return low


def link_embeddings(
    rows: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """(key, n_links, component_id, kept) for every vector.

    Vectors are linked when they have the same non-null label and number of
    dimensions and their cosine in double precision is at least ``threshold``.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do rows without a key. ``component_id`` is the
    smallest key reached by links, and the row with that key is kept; rows
    without a key are kept. An empty table gives an empty table.

    Exact copies are compared once and counted, so their number costs nothing.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
    usable = (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(F.col(key).isNotNull() & F.col(label).isNotNull() & usable, F.lit(False))
    double = F.col(vector).cast("array<double>")
    code = {"code": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
    clean = rows.filter(usable).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), double.alias("vector")
    )
    distinct = clean.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    numbered = distinct.withColumns({**code, "dim": F.size("vector"), "node": F.monotonically_increasing_id()})
    distinct = written(numbered, "vectors")
    axes = principal_axes(distinct)
    width = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    def rotate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for dim, group in part.groupby("dim"):
                turned = _unit(group["vector"]) @ axes[int(dim)]
                yield group.assign(band=np.floor(turned[:, 0] / width).astype("int32"), vector=list(turned))

    turned = written(
        distinct.select("node", "copies", "label", "dim", "vector").mapInPandas(
            rotate, "node long, copies long, label long, dim int, vector array<double>, band int"
        ),
        "rotated",
    )
    tiles = turned.groupBy("label", "dim", "band").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    around = [F.struct((F.col("band") + d).alias("band"), F.lit(d).alias("side"), F.col("tiles").alias("there")) for d in (-1, 0, 1)]
    meets = tiles.select("label", "dim", F.explode(F.array(*around)).alias("m")).select("label", "dim", "m.band", "m.there", "m.side")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    here, there = F.struct("band", "tile"), F.struct((F.col("band") - F.col("side")).alias("band"), F.col("other").alias("tile"))
    blocks = (
        turned.join(tiles, ["label", "dim", "band"])
        .withColumn("tile", own)
        .join(meets, ["label", "dim", "band"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("there") - 1)))
        .select("node", "copies", "vector", "label", "dim", F.least(here, there).alias("low"), F.greatest(here, there).alias("high"), (here <= there).alias("first"))
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        nodes, copies, first = (block[c].to_numpy() for c in ("node", "copies", "first"))
        values = np.array(block["vector"].tolist(), np.float64)
        if first.all() and block["low"].iloc[0] == block["high"].iloc[0]:
            i, j = close_in_tiles(values, values, threshold)
            i, j = i[i < j], j[i < j]
        else:
            a, b = np.flatnonzero(first), np.flatnonzero(~first)
            i, j = close_in_tiles(values[a], values[b], threshold)
            i, j = a[i], b[j]
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        found = pd.DataFrame({"node": nodes, "links": links, "low": _lowest_reached(nodes, i, j)})
        return found[found["links"] > 0]

    linked = blocks.groupBy("label", "dim", "low", "high").applyInPandas(compare, "node long, links long, low long")
    linked = written(linked, "links")
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        distinct.drop("vector")
        .join(counts, "node", "left")
        .join(components(linked.select("node", "low")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(lowest, "component").select(
        "label", "code", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    # Rows that link with nothing have no ``check``; their key spreads them over the join's tasks.
    marked = rows.select(F.col(key).alias("__key"), F.xxhash64(label).alias("label"), F.when(usable, double).alias("vector")).select(
        "__key", "label", F.when(F.col("vector").isNull(), F.xxhash64("__key")).otherwise(code["code"]).alias("code"),
        F.when(F.col("vector").isNotNull(), code["check"]).alias("check"),
    )
    component = F.coalesce("component_id", F.col("__key").cast("long"))
    return marked.join(found, ["label", "code", "check"], "left").select(
        F.col("__key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("__key") == component, F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every row of ``embeddings``."""
    return link_embeddings(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
