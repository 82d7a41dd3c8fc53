"""Quality rules: robust multivariate outliers among documents of one language and source.

Each document becomes a short vector of transformed text statistics. For every
group of documents, the half whose covariance has the least determinant gives
centre and scatter. It is searched for by concentration steps: fit the half that
lies closest to the current estimate, and repeat. Many random starts take their
first steps on a sample of the group; the best go on over all its documents until
nothing changes. Documents whose Mahalanobis distance from the estimate is beyond
a chi-square quantile are rejected.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstats.llm.common import read_documents, words_of
from roadstats.sources.staged import written

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Vector components and, for each, the spread below which differences are immaterial.
COMPONENTS = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1}

#: Rows of a group on which all starts take their first steps, rows that a start is drawn from,
#: starts that go on over the whole group, steps of each phase and of the last one at most.
SAMPLE, SUBSET, FINALISTS, FIRST_STEPS, LAST_STEPS = 300, 6, 3, 2, 30


def chi2_cdf(x: float, dof: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half, term, total = x / 2, 1.0, 0.0
    for k in range(dof // 2):
        total += term
        term *= half / (k + 1)
    return 1 - math.exp(-half) * total


def chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1e3
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, dof) < p else (low, mid)
    return high


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word, symbol, repeated-line and repeated-phrase counts of the whole ``text``.

    ``n_repeat_words`` counts the words covered by 3-word windows that occur
    at least twice in the text. A null text has no words, lines or symbols.
    """
    keep = [c for c in docs.columns if c not in {*STATISTICS, "n_lines"}]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*keep, words_of(F.col("text")).alias("__words"), lines.alias("__lines"))
    words, n = F.col("__words"), F.size("__words")
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    hashed = split.withColumn(
        "__windows", F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    )
    same = lambda x, i: (x.h == F.get(F.col("__windows"), i - 1).h) | (x.h == F.get(F.col("__windows"), i + 1).h)
    repeated = hashed.withColumn("__repeated", F.filter("__windows", same))
    covered = F.array_distinct(F.flatten(F.transform("__repeated", lambda x: F.array(x.i, x.i + 1, x.i + 2))))
    return repeated.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
    )


def base_failed(min_words: int, max_repeat_percent: int) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def _vector(stats: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return stats.withColumns(
        {
            "__x0": F.log(F.greatest("word_chars", F.lit(1)) / words),
            "__x1": F.log1p(F.col("n_symbols") / words),
            "__x2": F.col("n_dup_lines") / lines,
            "__x3": F.col("n_repeat_words") / words,
        }
    )


def _with_groups(vectors: DataFrame, min_group: int) -> DataFrame:
    """Add ``__group``: language and source, or a wider pool where those hold few documents.

    Small groups of one language are judged together; languages that are
    still small are judged as one pool.
    """
    fit = vectors.filter("not __base_failed").groupBy("__lang", "__source").agg(F.count(F.lit(1)).alias("n"))
    small = fit.filter(F.col("n") < min_group).groupBy("__lang").agg(F.sum("n").alias("n_lang"))
    names = fit.join(small, "__lang", "left").select(
        "__lang",
        "__source",
        F.when(F.col("n") >= min_group, F.concat_ws("\x1f", F.lit("source"), "__lang", "__source"))
        .when(F.col("n_lang") >= min_group, F.concat_ws("\x1f", F.lit("lang"), "__lang"))
        .otherwise("all")
        .alias("__group"),
    )
    return vectors.join(written(names, "groups"), ["__lang", "__source"], "left")


def _distance(p: int) -> list[dict[str, Column]]:
    """Squared Mahalanobis distance by forward substitution, as columns that build on each other."""
    steps = []
    for i in range(p):
        inner = sum((F.col(f"__l{i}{j}") * F.col(f"__y{j}") for j in range(i)), F.lit(0.0))
        steps.append({f"__y{i}": (F.col(f"__x{i}") - F.col(f"__m{i}") - inner) / F.col(f"__l{i}{i}")})
    return [*steps, {"__d2": sum((F.col(f"__y{i}") * F.col(f"__y{i}") for i in range(1, p)), F.col("__y0") * F.col("__y0"))}]


def _cholesky(p: int) -> list[dict[str, Column]]:
    """Lower triangular factor of the covariance columns ``__c<i><j>``, one column at a time."""
    steps = []
    for j in range(p):
        done = sum((F.col(f"__l{j}{k}") * F.col(f"__l{j}{k}") for k in range(j)), F.lit(0.0))
        steps.append({f"__l{j}{j}": F.sqrt(F.greatest(F.col(f"__c{j}{j}") - done, F.lit(1e-12)))})
        below = {}
        for i in range(j + 1, p):
            cross = sum((F.col(f"__l{i}{k}") * F.col(f"__l{j}{k}") for k in range(j)), F.lit(0.0))
            below[f"__l{i}{j}"] = (F.col(f"__c{i}{j}") - cross) / F.col(f"__l{j}{j}")
        steps.append(below)
    return steps


def _chain(df: DataFrame, steps: list[dict[str, Column]]) -> DataFrame:
    for step in steps:
        df = df.withColumns(step) if step else df
    return df


def _small(df: DataFrame, purpose: str) -> DataFrame:
    """A table of few rows per group, written as one file: many files would look too large to be broadcast."""
    return written(df.repartition(1), purpose)


def _triangle() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(COMPONENTS)) for j in range(i + 1)]


def _fitted(rows: DataFrame, keys: list[str], factor: float = 1.0) -> DataFrame:
    """Centre, Cholesky factor of the scatter, and its log-determinant ``__det``, for each of ``keys``."""
    floors, p = list(COMPONENTS.values()), len(COMPONENTS)
    moments = rows.groupBy(*keys).agg(
        *(F.avg(f"__x{i}").alias(f"__m{i}") for i in range(p)),
        *(F.covar_pop(f"__x{i}", f"__x{j}").alias(f"__v{i}{j}") for i, j in _triangle()),
    )
    scatter = {f"__c{i}{j}": factor * F.col(f"__v{i}{j}") + (floors[i] ** 2 if i == j else 0.0) for i, j in _triangle()}
    determinant = sum((2 * F.log(f"__l{i}{i}") for i in range(1, p)), 2 * F.log("__l00"))
    names = [*keys, *(f"__m{i}" for i in range(p)), *(f"__l{i}{j}" for i, j in _triangle())]
    return _chain(moments.withColumns(scatter), _cholesky(p)).select(*names, determinant.alias("__det"))


def _concentrated(vectors: DataFrame, current: DataFrame, keys: list[str], coverage: float) -> DataFrame:
    """The estimates after one step from the ``current`` ones: fit the share of the group closest to each."""
    p = len(COMPONENTS)
    near = _chain(vectors.join(current, "__group"), _distance(p))
    # Small written tables are broadcast, so no group meets in one task.
    cuts = _small(near.groupBy(*keys).agg(F.percentile_approx("__d2", coverage, 10000).alias("__cut")), "cuts")
    consistency = coverage / chi2_cdf(chi2_quantile(coverage, p), p + 2)
    return _small(_fitted(near.join(cuts, keys).filter("__d2 <= __cut"), keys, consistency), "scatter")


def _best(current: DataFrame, n: int) -> DataFrame:
    """The ``n`` estimates of each group with the least determinants."""
    least = Window.partitionBy("__group").orderBy("__det", "__start")
    return _small(current.withColumn("__n", F.row_number().over(least)).filter(F.col("__n") <= n).drop("__n"), "best")


def _estimates(vectors: DataFrame, coverage: float, starts: int) -> DataFrame:
    """Minimum-determinant centre and scatter of each group of ``vectors`` (__group, __x0 ..., __u).

    ``__u`` is a random number for each row. The sample of a group has about
    ``SAMPLE`` rows and every start about ``SUBSET`` of them.
    """
    keys, share = ["__group", "__start"], lambda h: F.pmod(h, F.lit(1 << 30)) / (1 << 30)
    sizes = _small(vectors.groupBy("__group").agg(F.count(F.lit(1)).alias("__size")), "sizes")
    sample = written(vectors.join(sizes, "__group").filter(share(F.col("__u")) * F.col("__size") < SAMPLE), "sample")
    each = sample.withColumn("__start", F.explode(F.sequence(F.lit(1), F.lit(starts))))
    chosen = share(F.xxhash64("__u", "__start")) * F.least("__size", F.lit(SAMPLE)) < SUBSET
    current = written(_fitted(each.filter(chosen), keys), "starts")
    for _ in range(FIRST_STEPS):
        current = _concentrated(sample.drop("__size"), current, keys, coverage)
    current = _best(current, FINALISTS)
    for _ in range(FIRST_STEPS):
        current = _concentrated(vectors, current, keys, coverage)
    current = _best(current, 1)
    for _ in range(LAST_STEPS):
        after = _concentrated(vectors, current, keys, coverage)
        both = after.join(current.select("__group", F.col("__det").alias("__before")), "__group")
        moved = both.agg(F.max(F.abs(F.col("__det") - F.col("__before")))).first()[0]
        current = after
        if not moved or moved < 1e-6:
            break
    return current.drop("__start", "__det")


def judge(
    counted: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    coverage: float = 0.5,
    tail: float = 1e-5,
    min_group: int = 200,
    starts: int = 100,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to documents with text statistics.

    ``counted`` comes from :func:`text_statistics` and is read several times,
    so it should be a written table. ``distance`` is null where the base rule
    failed or a group holds too few documents to estimate from.
    """
    counted = counted.withColumn("__base_failed", base_failed(min_words, max_repeat_percent))
    columns = [c for c in counted.columns if c not in {"base_failed", "distance", "kept", "n_lines", "__base_failed"}]
    label = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    vectors = _vector(counted.withColumns({"__lang": label("lang"), "__source": label("source")}))
    grouped = _with_groups(vectors, min_group)
    numbers = [f"__x{i}" for i in range(len(COMPONENTS))]
    drawn = F.xxhash64(*numbers, F.monotonically_increasing_id()).alias("__u")
    fit = written(grouped.filter("not __base_failed").select("__group", *numbers, drawn), "vectors")
    estimates = _estimates(fit, coverage, starts)
    judged = _chain(grouped.join(estimates, "__group", "left"), _distance(len(COMPONENTS)))
    far = F.col("__d2") > chi2_quantile(1 - tail, len(COMPONENTS))
    return judged.select(
        *columns,
        F.col("__base_failed").alias("base_failed"),
        F.when(~F.col("__base_failed"), F.sqrt("__d2")).alias("distance"),
        (~F.col("__base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
    )


def reject_outliers(docs: DataFrame, **rules) -> DataFrame:
    """Add text statistics, ``base_failed``, ``distance`` and ``kept`` to every document.

    ``docs`` needs ``text``, ``lang`` and ``source``; all its columns are
    returned, and a result column replaces an input column of its name. A
    document fails the base rule when it has fewer than ``min_words`` words or
    when repeated phrases cover more than ``max_repeat_percent`` of them. The
    others are kept unless they lie beyond the ``1 - tail`` quantile of the
    distances expected in their group. Null languages and sources form groups
    of their own, groups under ``min_group`` documents are pooled, and a null
    or empty text fails the base rule. An empty table gives an empty table.
    """
    return judge(written(text_statistics(docs), "statistics"), **rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every row of ``documents``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    judged = judge(written(text_statistics(docs).drop("text"), "statistics"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
