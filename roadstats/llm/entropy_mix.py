"""Mixing sources to target weights by entropy balancing.

Every document starts with rate 1. The rates closest to that in relative
entropy that give each source its target number of tokens are exponentially
tilted in document size: ``rate = exp(lambda * size)``, at most the allowed
number of copies. Newton iterations on the convex dual find one ``lambda`` per
source over the counts of documents by size. The rates are then rounded into
whole copies so that each source's tokens stay near its target. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.common import n_words_of, rank_in_group, read_documents
from roadstats.sources.staged import written

#: Newton steps planned at once, and the relative error at which they end.
STEPS_PER_JOB = 6
TOLERANCE = 1e-7
MAX_JOBS = 12


def source_targets(cells: DataFrame, weights: list[int], max_repeat: int) -> DataFrame:
    """Token target of each source: its weight's share, at most ``max_repeat`` times its size.

    ``cells`` has ``source``, ``size`` and ``n``. Sources take the ``weights``
    in turn, ordered by code point with null last. What a capped source cannot
    take is shared among the others by weight, until none is above its cap.
    """
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    in_order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    position = F.row_number().over(in_order) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), position % len(weights)))
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    cap = max_repeat * F.col("source_size")
    room = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = weighed.withColumn("__level", room / left).withColumn("__capped", cap <= F.col("__level") * F.col("weight"))
    level = F.min(F.when(~F.col("__capped"), F.struct(F.col("source_size") / F.col("weight"), "__level"))).over(everything)
    return shared.withColumn("__at", level["__level"]).select(
        "source",
        "source_size",
        F.when(F.col("__capped"), cap.cast("double")).otherwise(F.col("__at") * F.col("weight")).alias("target"),
    )


def _rate(tilt: Column, size: Column, max_repeat: int) -> Column:
    return F.exp(F.least(tilt * size, F.log(F.lit(float(max_repeat)))))


def document_rates(cells: DataFrame, targets: DataFrame, max_repeat: int) -> DataFrame:
    """Add ``rate`` to every cell of equal source and size.

    Solves ``log(sum of rate * tokens) = log(target)`` for each source at
    once. A step that would leave the bracket known to hold the root is
    replaced by its middle.
    """
    scaled = written(
        cells.filter("size > 0").join(
            cells.filter("size > 0").groupBy("__source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("__mean"), F.min("size").alias("__least")),
            "__source",
        ).select("__source", "size", "n", "__mean", "__least"),
        "mix-cells",
    )
    open_targets = targets.filter((F.col("target") > 0) & (F.col("target") < max_repeat * F.col("source_size")))
    bounds = scaled.groupBy("__source").agg((F.first("__mean") / F.first("__least")).alias("__widest"))
    state = written(
        open_targets.select("__source", "target").join(bounds, "__source").select(
            "__source",
            "target",
            F.lit(0.0).alias("tilt"),
            (-800.0 * F.col("__widest")).alias("low"),
            (F.log(F.lit(float(max_repeat))) * F.col("__widest") + 1.0).alias("high"),
            F.lit(1.0).alias("error"),
        ),
        "mix-tilt",
    )
    size = F.col("size") / F.col("__mean")
    rate = _rate(F.col("tilt"), size, max_repeat)
    tokens = rate * F.col("size") * F.col("n")
    free = F.col("tilt") * size < F.log(F.lit(float(max_repeat)))
    for _ in range(MAX_JOBS):
        for _ in range(STEPS_PER_JOB):
            sums = scaled.join(state, "__source").groupBy("__source", "target", "tilt", "low", "high").agg(
                F.sum(tokens).alias("__tokens"), F.sum(F.when(free, tokens * size).otherwise(0.0)).alias("__slope")
            )
            gap = F.log(F.greatest("__tokens", F.lit(1e-300))) - F.log("target")
            newton = F.col("tilt") - gap * F.col("__tokens") / F.col("__slope")
            bracketed = sums.withColumn("__gap", gap).withColumns(
                {
                    "low": F.when(F.col("__gap") < 0, F.col("tilt")).otherwise(F.col("low")),
                    "high": F.when(F.col("__gap") >= 0, F.col("tilt")).otherwise(F.col("high")),
                    "__next": F.when(F.col("__slope") > 0, newton),
                }
            )
            inside = (F.col("__next") > F.col("low")) & (F.col("__next") < F.col("high"))
            state = bracketed.select(
                "__source",
                "target",
                F.when(F.abs("__gap") < TOLERANCE, F.col("tilt"))
                .when(inside, F.col("__next"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
                "low",
                "high",
                F.abs("__gap").alias("error"),
            )
        state = written(state, "mix-tilt")
        if not state.filter(F.col("error") >= TOLERANCE).limit(1).count():
            break
    else:
        raise RuntimeError(f"no tilt found within {MAX_JOBS * STEPS_PER_JOB} steps for some sources")
    tilts = state.select("__source", "tilt")
    solved = scaled.join(tilts, "__source", "left").select(
        "__source", "size", "n", F.when(F.col("tilt").isNotNull(), rate).alias("__solved")
    )
    full = targets.select("__source", F.when(F.col("target") > 0, float(max_repeat)).otherwise(0.0).alias("__all"))
    return solved.join(full, "__source").select("__source", "size", "n", F.coalesce("__solved", "__all").alias("rate"))


def whole_copies(rates: DataFrame, targets: DataFrame, max_repeat: int) -> DataFrame:
    """Copies per cell: ``copies`` for every document and one more for the first ``extra`` of them.

    Fractions are carried from larger to smaller sizes, which keeps a source
    within half of its largest document of its target. What is left is made
    up with documents of falling size, one size from each power of two.
    """
    whole = F.when(F.col("rate") >= max_repeat - 1e-9, F.lit(max_repeat - 1)).otherwise(F.floor("rate")).cast("int")
    parts = rates.withColumn("copies", whole).withColumn("__part", F.col("n") * (F.col("rate") - F.col("copies")))
    falling = Window.partitionBy("__source").orderBy(F.desc("size"))
    so_far = F.sum("__part").over(falling.rowsBetween(Window.unboundedPreceding, 0))
    rounded = parts.withColumn("__sum", F.floor(so_far + 0.5 + 1e-9)).withColumn(
        "extra", F.greatest(F.lit(0), F.least("n", F.col("__sum") - F.coalesce(F.lag("__sum").over(falling), F.lit(0))))
    )
    rounded = written(rounded.select("__source", "size", "n", "copies", "extra"), "mix-rounded")
    taken = (F.col("copies") * F.col("n") + F.col("extra")) * F.col("size")
    rungs = (
        rounded.groupBy("__source", F.floor(F.log2("size")).alias("__rung"))
        .agg(F.max(F.struct("size", "n", "extra")).alias("__cell"))
        .groupBy("__source")
        .agg(F.sort_array(F.collect_list("__cell"), asc=False).alias("__ladder"))
    )
    missing = rounded.groupBy("__source").agg(F.sum(taken).alias("__taken")).join(targets, "__source")
    start = F.struct(
        (F.col("target") - F.col("__taken")).alias("rest"),
        F.array().cast("array<struct<size:bigint,change:bigint>>").alias("changes"),
    )

    def step(at: Column, cell: Column) -> Column:
        wanted = F.round(at.rest / cell.size).cast("bigint")
        change = F.greatest(-cell.extra, F.least(cell.n - cell.extra, wanted)).cast("bigint")
        return F.struct(
            (at.rest - change * cell.size).alias("rest"),
            F.concat(at.changes, F.array(F.struct(cell.size.cast("bigint").alias("size"), change.alias("change")))).alias("changes"),
        )

    changes = (
        rungs.join(missing, "__source")
        .select("__source", F.explode(F.aggregate("__ladder", start, step, lambda x: x.changes)).alias("__c"))
        .select("__source", "__c.size", "__c.change")
    )
    return rounded.join(changes, ["__source", "size"], "left").select(
        "__source", "size", "copies", (F.col("extra") + F.coalesce("change", F.lit(0))).alias("extra")
    )


def mix_sources(
    docs: DataFrame, weights: list[int], max_repeat: int = 3, size: str = "size", key: str = "doc_id"
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every document.

    ``docs`` has ``source``, the ``key`` and a column of token counts named by
    ``size``, and is read several times, so it should be a written table.
    Sources take the ``weights`` in turn, ordered by code point with null
    last; the mix holds as many tokens as the documents. A document is
    repeated at most ``max_repeat`` times. A document without tokens or with a
    null count gets no copies. Repeated keys are rounded one by one. Result columns replace input
    columns of their names. An empty table gives an empty table.
    """
    results = {"source_size", "target", "copies"}
    columns = [c for c in docs.columns if c not in results]
    label = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    marked = docs.select(*columns, label.alias("__source"), F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long")).alias("__size"))
    cells = written(
        marked.groupBy("__source", "source", F.col("__size").alias("size")).agg(F.count(F.lit(1)).alias("n")), "mix-cells"
    )
    targets = source_targets(cells, weights, max_repeat).withColumn("__source", label)
    targets = written(targets.drop("source"), "mix-targets")
    plan = whole_copies(document_rates(cells, targets, max_repeat), targets, max_repeat)
    plan = written(plan.withColumnRenamed("size", "__size").withColumnRenamed("copies", "__copies"), "mix-copies")
    ranked = rank_in_group(marked, ["__source", "__size"], [key], "__rank")
    more = F.when(F.col("__rank") < F.col("extra"), 1).otherwise(0)
    return ranked.join(plan, ["__source", "__size"], "left").join(targets, "__source").select(
        *columns,
        "source_size",
        "target",
        F.coalesce(F.col("__copies") + more, F.lit(0)).cast("int").alias("copies"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    docs = read_documents(spark, data_dir)
    sized = written(docs.select("doc_id", "source", n_words_of(F.col("text")).alias("size")), "mix-sizes")
    mixed = mix_sources(sized, [1, 2, 3])
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
