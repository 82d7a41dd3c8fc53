"""Interpolated modified Kneser-Ney language model over word pairs.

Spark counts the model in three passes over hash ranges and writes it as
sorted arrays to the shared folder: one array of word hashes with their counts,
and one array of word pairs with theirs. Workers map the arrays into memory, so
scoring neither joins nor loads them, and all workers of a machine share one
copy in its page cache.

A word is known by its 64-bit hash and its number is its position in the
sorted hashes. A pair is the number of its first word followed by that of the
second, so all pairs of one context lie together.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstats.llm.common import read_documents
from roadstats.llm.cross_parsing import held_out
from roadstats.session import fresh_dir
from roadstats.sources.staged import written

#: Hashes of the marks that end a text and that stand before its first word; no word holds a blank.
END, START = xxh64_intdigest(b" end"), xxh64_intdigest(b" start")
WORDS_AT_ONCE = 3_000_000
SCORED_AT_ONCE = 1_000_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def save_array(folder: str, values: np.ndarray) -> str:
    """Write an array to a new file of ``folder``; returns the file's name.

    A repeated task writes another file, and only the one whose name it
    returns is used.
    """
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{values.dtype.str[1:]}"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values))
    return name


def map_array(folder: str, name: str) -> np.ndarray:
    """Map an array into memory: in place on a mounted folder, else from a private copy."""
    store, path = _store(folder)
    kind = np.dtype(f"<{name.rpartition('.')[2]}")
    if not store.get_file_info(f"{path}/{name}").size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.NamedTemporaryFile() as copy:  # the mapping outlives the file's name
        with store.open_input_stream(f"{path}/{name}") as source:
            while chunk := source.read(1 << 24):
                copy.write(chunk)
        copy.flush()
        return np.memmap(copy.name, kind, "r")


@dataclass
class Model:
    """Where the arrays of each hash range lie, and the few numbers that all ranges share."""

    folder: str
    words: list[dict] = field(default_factory=list)
    pairs: list[dict] = field(default_factory=list)
    reached: list[dict] = field(default_factory=list)
    tokens: int = 0
    types: int = 0
    pair_types: int = 0
    discounts: tuple[float, ...] = (0.0, 0.0, 0.0)
    word_discounts: tuple[float, ...] = (0.0, 0.0, 0.0)
    word_rest: float = 1.0


class Ranges:
    """Sorted arrays of consecutive ranges, looked up with sorted keys."""

    def __init__(self, folder: str, files: list[dict], keys: str):
        self.parts = [{k: map_array(folder, v) if isinstance(v, str) else v for k, v in f.items()} for f in files]
        self.keys = keys
        self.first = np.array([p[keys][0] for p in self.parts], np.uint64)

    def find(self, wanted: np.ndarray) -> Iterator[tuple[dict, slice, np.ndarray, np.ndarray]]:
        """(part, slice of ``wanted``, positions in the part, whether they match) for each part that is met."""
        edges = np.append(np.searchsorted(wanted, self.first), len(wanted))
        for part, low, high in zip(self.parts, edges, edges[1:]):
            if low < high:
                at = np.minimum(np.searchsorted(part[self.keys], wanted[low:high]), len(part[self.keys]) - 1)
                yield part, slice(low, high), at, part[self.keys][at] == wanted[low:high]


def word_hashes(text: bytes | None) -> list[int]:
    return [*map(xxh64_intdigest, (text or b"").lower().split()), END]


def _batches(parts: Iterator[pd.DataFrame], limit: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(rows, word hashes of their texts in a row, length of each text), about ``limit`` words at a time."""
    rows, hashes, sizes, held = [], [], [], 0
    for part in parts:
        for row in part.itertuples(index=False):
            own = np.array(word_hashes(row.text), np.uint64)
            rows.append(row[:-1])
            hashes.append(own)
            sizes.append(len(own))
            held += len(own)
            if held >= limit:
                yield rows, np.concatenate(hashes), np.array(sizes)
                rows, hashes, sizes, held = [], [], [], 0
    if rows:
        yield rows, np.concatenate(hashes), np.array(sizes)


def _split(range_of: np.ndarray, *values: np.ndarray) -> pd.DataFrame:
    """One row per range with its slice of each sorted array as bytes."""
    names, starts = np.unique(range_of, return_index=True)
    edges = [*starts, len(range_of)]
    columns = {f"v{k}": [v[a:b].tobytes() for a, b in zip(edges, edges[1:])] for k, v in enumerate(values)}
    return pd.DataFrame({"range": names.astype(np.int32), **columns})


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _number(words: Ranges, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, count) of each hash; -1 and 0 where the model lacks the word."""
    distinct, back = np.unique(hashes, return_inverse=True)
    numbers, counts = np.full(len(distinct), -1, np.int64), np.zeros(len(distinct), np.int64)
    for part, own, at, same in words.find(distinct):
        numbers[own] = np.where(same, part["base"] + at, -1)
        counts[own] = np.where(same, part["counts"][at], 0)
    return numbers[back], counts[back]


def _contexts(numbers: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """Number of the word before each token, ``start`` before the first of a text."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[np.concatenate(([0], np.cumsum(sizes)[:-1]))] = start
    return before


def _compact(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits, or in 64 where one of them needs more."""
    return counts.astype("<u4" if not len(counts) or counts.max() < 1 << 32 else "<u8")


def _discounts(counted: np.ndarray) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts from how many n-grams occur once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1.0, float(n)) for n in counted)
    y = n1 / (n1 + 2 * n2)
    return tuple(min(k, max(0.05, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _discount(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def train(docs: DataFrame, ranges: int | None = None) -> Model:
    """Count a model over all words of ``text``; null texts count as empty.

    ``ranges`` is the number of hash ranges, by default the session's number
    of shuffle partitions. The driver receives file names and a few sums per
    range.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "language-model")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    width = (1 << 64) // ranges + 1
    model = Model(folder)

    def count_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, hashes, _ in _batches(parts, WORDS_AT_ONCE):
            keys, counts = np.unique(hashes, return_counts=True)
            yield _split(keys // np.uint64(width), keys, counts.astype("<u4"))

    def store_words(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _sum_by_key(_joined(part["v0"], "<u8"), _joined(part["v1"], "<u4"))
        names = save_array(folder, keys), save_array(folder, counts.astype("<u8"))
        return pd.DataFrame({"range": part["range"].iloc[:1], "keys": names[0], "counts": names[1], "n": len(keys), "total": counts.sum()})

    found = texts.mapInPandas(count_words, "range int, v0 binary, v1 binary").groupBy("range")
    stored = found.applyInPandas(store_words, "range int, keys string, counts string, n long, total long")
    for row in stored.toPandas().sort_values("range").itertuples():
        model.words.append({"keys": row.keys, "counts": row.counts, "base": model.types})
        model.types += int(row.n)
        model.tokens += int(row.total)
    if not model.types:
        return model
    if model.types >= (1 << 32) - 1:
        raise ValueError(f"{model.types} distinct words do not fit the 32 bits of a word's number")

    start, per_range = model.types, model.types // ranges + 1
    files = model.words

    def count_pairs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Ranges(folder, files, "keys")
        for _, hashes, sizes in _batches(parts, WORDS_AT_ONCE):
            numbers, _ = _number(words, hashes)
            pairs = (_contexts(numbers, sizes, start) << 32) | numbers
            keys, counts = np.unique(pairs.astype(np.uint64), return_counts=True)
            yield _split((keys >> np.uint64(32)) // np.uint64(per_range), keys, counts.astype("<u4"))

    def store_pairs(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _sum_by_key(_joined(part["v0"], "<u8"), _joined(part["v1"], "<u4"))
        own = int(part["range"].iloc[0])
        context = (keys >> np.uint64(32)).astype(np.int64) - own * per_range
        tally = lambda which, weight=None: np.bincount(context[which], weight, minlength=per_range + 1).astype(np.int64)
        kinds = np.stack([tally(slice(None), counts)] + [tally(np.minimum(counts, 3) == k) for k in (1, 2, 3)], axis=1)
        names = save_array(folder, keys), save_array(folder, _compact(counts)), save_array(folder, _compact(kinds.ravel()))
        word, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        rows = _split(word // np.uint64(per_range), word.astype("<u4"), before.astype("<u4"))
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        rows = [(*row, None, None, None, None, None) for row in rows.itertuples(index=False)]
        rows.append((-1 - own, None, None, *names, len(keys), seen))
        return pd.DataFrame(rows, columns=["range", "v0", "v1", "keys", "counts", "kinds", "n", "seen"], dtype=object)

    found = texts.mapInPandas(count_pairs, "range int, v0 binary, v1 binary").groupBy("range")
    schema = "range int, v0 binary, v1 binary, keys string, counts string, kinds string, n long, seen array<long>"
    stored = written(found.applyInPandas(store_pairs, schema), "pairs")
    summary = stored.filter("range < 0").drop("v0", "v1").toPandas().sort_values("range", ascending=False)
    for row in summary.itertuples():
        model.pairs.append({"keys": row.keys, "counts": row.counts, "kinds": row.kinds, "base": (-1 - row.range) * per_range})
    model.pair_types = int(summary["n"].sum())
    model.discounts = _discounts(np.sum(summary["seen"].tolist(), axis=0))

    def store_reached(part: pd.DataFrame) -> pd.DataFrame:
        own = int(part["range"].iloc[0])
        word = _joined(part["v0"], "<u4").astype(np.int64) - own * per_range
        before = np.bincount(word, _joined(part["v1"], "<u4"), minlength=per_range).astype("<u4")
        seen = [int((before == k).sum()) for k in (1, 2, 3, 4)] + [int((before >= 3).sum())]
        return pd.DataFrame({"range": [own], "before": save_array(folder, before), "seen": [seen]})

    reached = stored.filter("range >= 0").select("range", "v0", "v1").groupBy("range")
    summary = reached.applyInPandas(store_reached, "range int, before string, seen array<long>").toPandas()
    for row in summary.sort_values("range").itertuples():
        model.reached.append({"before": row.before, "base": row.range * per_range})
    seen = np.sum(summary["seen"].tolist(), axis=0)
    model.word_discounts = _discounts(seen[:4])
    model.word_rest = float(np.dot(model.word_discounts, [seen[0], seen[1], seen[4]]) / model.pair_types)
    return model


class Scorer:
    """The mapped model; gives log10 probabilities of tokens in a row."""

    def __init__(self, model: Model):
        self.model = model
        self.words = Ranges(model.folder, model.words, "keys")
        self.pairs = Ranges(model.folder, model.pairs, "keys")
        self.reached = [map_array(model.folder, r["before"]) for r in model.reached]
        self.reached_base = np.array([r["base"] for r in model.reached])
        self.pair_base = np.array([p["base"] for p in model.pairs])

    def _by_number(self, numbers: np.ndarray, bases: np.ndarray, arrays: list[np.ndarray], width: int) -> np.ndarray:
        """Rows of ``width`` values kept by word number; zeros where there are none."""
        distinct, back = np.unique(numbers, return_inverse=True)
        found = np.zeros((len(distinct), width), np.int64)
        edges = np.append(np.searchsorted(distinct, bases), len(distinct))
        for base, values, low, high in zip(bases, arrays, edges, edges[1:]):
            at = distinct[low:high] - base
            known = at < len(values) // width
            found[low:high][known] = values.reshape(-1, width)[at[known]]
        return found[back]

    def score(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log10 probability, training count) of every token."""
        m = self.model
        if not m.types:
            return np.zeros(len(hashes)), np.zeros(len(hashes), np.int64)
        numbers, counts = _number(self.words, hashes)
        before = self._by_number(numbers, self.reached_base, self.reached, 1)[:, 0]
        alone = (before - _discount(before, m.word_discounts)) / m.pair_types + m.word_rest / (m.types + 1)
        context = _contexts(numbers, sizes, m.types)
        total, *kinds = self._by_number(context, self.pair_base, [p["kinds"] for p in self.pairs.parts], 4).T
        keys = ((context << 32) | numbers).astype(np.uint64)
        keys[(context < 0) | (numbers < 0)] = np.uint64(2**64 - 1)
        order = np.argsort(keys)
        ordered, together = keys[order], np.zeros(len(keys), np.int64)
        for part, own, at, same in self.pairs.find(ordered):
            together[order[own]] = np.where(same, part["counts"][at], 0)
        rest = sum(d * k for d, k in zip(m.discounts, kinds))
        paired = (together - _discount(together, m.discounts) + rest * alone) / np.maximum(1, total)
        return np.log10(np.where(total > 0, paired, alone)), counts


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    A text's tokens are its words, with A-Z in lower case, and one end mark.
    ``score`` is its log10 probability; perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of an add-one unigram
    model. A null text scores as an empty one. A model without training text
    gives scores of 0. Result columns replace input columns of their names.
    """
    results = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    kept = [c for c in docs.columns if c != "text" and c not in results]

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in results.items()))
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for _, hashes, sizes in _batches((part.to_frame("text") for part in texts), SCORED_AT_ONCE):
            values, counts = scorer.score(hashes, sizes)
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            base = np.log10((counts + 1) / (model.tokens + model.types + 1))
            yield pd.DataFrame(
                {
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(values, starts),
                }
            )

    found = docs.select(*kept, scored(F.col("text").cast("binary")).alias("__scores"))
    return found.select(*kept, "__scores.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every row of ``documents`` by a model of six sevenths of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", held_out(7, 2))
    model = train(docs.filter("not held_out"))
    scored = score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
