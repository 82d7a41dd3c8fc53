"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of a sample of each language. A text
is parsed into phrases, each the longest match with the sample that continues
from where the last one ended. The fewer phrases a language needs, the closer
the text is to it (Ziv and Merhav). Phrase counts are normalised by the text's
length and by the cost of pointing into the sample.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import read_documents

UNKNOWN = "und"
WINDOW = 1024
CHARS_AT_ONCE = 4_000_000


def automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """Next state by symbol for each state of the suffix automaton of ``symbols``; state 0 is the root."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at != -1:
            target = moves[at][symbol]
            if length[at] + 1 != length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        last = new
    return moves


class Parser:
    """The suffix automaton of a sample, with the transitions of all states laid into one row.

    A state is named by its place in the row, and its transition by a symbol
    lies that many cells further on, in a cell no other state uses. A cell holds
    its state in the upper half and the next one in the lower. The row grows
    with the sample, not with states times symbols.
    """

    def __init__(self, sample: np.ndarray, n_symbols: int) -> None:
        moves = automaton(sample)
        places, named, taken = [0] * len(moves), set(), set()
        draw, reach, place = random.Random(0), len(moves), 0
        for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):  # the root comes first, at 0
            while place in named or any(place + symbol in taken for symbol in moves[state]):
                place = int(draw.random() * reach)
                reach += 1  # so that a free place is found soon however full the row is
            places[state] = place
            named.add(place)
            taken.update([place + symbol for symbol in moves[state]])
        self.cells = np.full(reach + n_symbols, -1, np.int64)
        self.restart = np.zeros(n_symbols, np.int64)
        for place, steps in zip(places, moves):
            for symbol, target in steps.items():
                self.cells[place + symbol] = place << 32 | places[target]
        for symbol, target in moves[0].items():
            self.restart[symbol] = places[target]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and whether a phrase ended before the symbol."""
        cells = self.cells[states + symbols]
        ended = cells >> 32 != states
        return np.where(ended, self.restart[symbols], cells & 0xFFFFFFFF), ended


@dataclass
class Languages:
    """What :func:`learn_languages` keeps: a symbol per character and one parser per language.

    Symbol 0 stands for anything but a letter and 1 for letters that no sample
    has; every other letter has a symbol of its own.
    """

    names: list[str]
    symbols: np.ndarray
    parsers: list[Parser]
    pointer_bits: list[float]


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, runs of non-letters as one, and where each text starts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = table[codes]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    ends = np.cumsum([len(t) + 1 for t in lowered])
    kept = np.concatenate(([0], np.cumsum(keep)))
    return symbols[keep], kept[np.concatenate(([0], ends))]


def learn_languages(samples: dict[str, list[str]]) -> Languages:
    """Parsers from sample texts per language name."""
    names = sorted(samples)
    letters = sorted({c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha()})
    symbols = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)], np.int32)
    symbols[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
    parsers, bits = [], []
    for name in names:
        sample = _symbols(samples[name], symbols)[0]
        parsers.append(Parser(sample, len(letters) + 2))
        bits.append(float(np.log2(max(2, len(sample)))))
    return Languages(names, symbols, parsers, bits)


def count_phrases(symbols: np.ndarray, starts: np.ndarray, parser: Parser) -> np.ndarray:
    """Phrases that each text needs; texts are parsed side by side in windows of ``WINDOW`` symbols."""
    sizes = np.diff(starts)
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = starts[owner] + number * WINDOW
    length = np.minimum(WINDOW, starts[owner + 1] - at)
    order = np.argsort(-length, kind="stable")
    at, owner, length = at[order], owner[order], length[order]
    phrases = np.ones(len(at), np.int64)
    state = np.zeros(len(at), np.int64)
    active = np.searchsorted(-length, -np.arange(1, WINDOW + 1), side="right")
    for step, n in enumerate(active):
        if not n:
            break
        state[:n], ended = parser.step(state[:n], symbols[at[:n] + step])
        phrases[:n] += ended
    return np.bincount(owner, phrases, minlength=len(sizes))


def classify(texts: list[str], languages: Languages) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if not texts or not languages.names:
        return names, scores
    symbols, starts = _symbols(texts, languages.symbols)
    letters = np.concatenate(([0], np.cumsum(symbols != 0)))
    some = letters[starts[1:]] > letters[starts[:-1]]
    bits = np.stack([count_phrases(symbols, starts, p) * b for p, b in zip(languages.parsers, languages.pointer_bits)])
    rates = np.sort(bits / np.maximum(1, np.diff(starts)), axis=0)
    names[some] = np.array(languages.names, object)[bits.argmin(axis=0)][some]
    scores[some] = 1 - rates[0, some] / rates[1, some] if len(bits) > 1 else 1.0
    return names, scores


def sample_languages(labelled: DataFrame, docs_per_language: int = 64, chars_per_doc: int = 1000) -> dict[str, list[str]]:
    """A bounded sample of ``text`` for each non-null ``lang``.

    About ``docs_per_language`` different texts are chosen by a hash, however
    often each is repeated, and up to ``chars_per_doc`` characters of each are
    taken, so the model's size depends on the number of languages alone. They
    start at a place chosen by the hash, as many texts may open alike.
    """
    labelled = labelled.filter("lang is not null and text is not null").withColumn("__hash", F.xxhash64("text"))
    texts = F.greatest(F.approx_count_distinct("__hash"), F.lit(1))
    share = labelled.groupBy("lang").agg(F.least(F.lit(1.0), docs_per_language / texts).alias("share"))
    chance = F.shiftrightunsigned("__hash", 11) / 2.0**53
    chosen = labelled.join(F.broadcast(share), "lang").filter(chance < F.col("share"))  # one row per language
    places = F.greatest(F.length("text") - chars_per_doc + 1, F.lit(1))
    start = (F.pmod("__hash", places) + 1).cast("int")
    chosen = chosen.select("lang", F.substring("text", start, F.lit(chars_per_doc)).alias("text")).distinct()
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: texts[: 2 * docs_per_language] for lang, texts in samples.items()}


def identify(text: Column, spark: SparkSession, languages: Languages) -> Column:
    """Column of (lang_pred, score) for whole texts.

    ``score`` is the share of phrases saved against the second-best language.
    Null texts and texts without a letter are ``und`` with score 0, as is all
    text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.fillna("").tolist()
            cuts = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // CHARS_AT_ONCE)) + 1
            found = [classify(texts[a:b], shared.value) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
            yield pd.DataFrame(
                {"lang_pred": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])}
            )

    return predicted(text)


def identify_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` text and lang.

    Result columns replace input columns of their names.
    """
    languages = learn_languages(sample_languages(labelled))
    found = docs.withColumn("__found", identify(F.col("text"), docs.sparkSession, languages))
    columns = [c for c in docs.columns if c not in {"lang_pred", "score"}]
    return found.select(*columns, "__found.lang_pred", "__found.score")


def held_out(folds: int, fold: int, key: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", held_out(5, 0))
    found = identify_documents(docs.select("doc_id", "held_out", "text"), docs.filter("not held_out").select("text", "lang"))
    return found.drop("text")
