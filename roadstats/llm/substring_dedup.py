"""Removes passages that occur more than once in a corpus, wherever they are.

Suffix automata find them: an automaton of reference passages is streamed with
documents' passages, and the longest suffix that it knows from elsewhere (the
matching statistic) tells at every word whether a repeated passage ends there.

The reference is the corpus itself, so it is sharded such that equal windows
always share a shard. The anchor of a window is the least hash among its short
runs of words; neighbouring windows with the same anchor form one passage, which
goes to the shard of that anchor. Anchors seen once need no automaton. A very
frequent anchor would make a shard that grows with the corpus, so its windows
are dealt out one by one. Equal passages travel once with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import read_documents
from roadstats.sources.staged import written

#: An anchor seen more often has its windows dealt out one by one; bounds the words of one automaton.
FREQUENT = 2_000
#: Bytes of text worked on at once, and words after which a longer text is taken up anew.
CHUNK, BLOCK = 1 << 20, 1 << 17
#: Windows of one passage at most: their verdicts fit in one number.
PASSAGE = 60
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    return tuple(
        np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))
    )


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))).view(np.int64)


@dataclass
class Passages:
    """Passages of some texts, as arrays with one place for each."""

    text: np.ndarray  # number of the text
    anchor: np.ndarray
    first: np.ndarray  # first word, counted over all texts
    windows: np.ndarray
    name: np.ndarray  # hash of the words
    window_names: np.ndarray  # for every word, the hash of the window that begins there
    offsets: np.ndarray  # first word of each block
    words: bytes
    starts: np.ndarray  # of words, in bytes
    ends: np.ndarray

    def slice(self, first: int, n: int) -> bytes:
        return self.words[self.starts[first] : self.ends[first + n - 1]]


def find_passages(blocks: list[tuple[int, list[bytes]]], size: int) -> Passages:
    """Passages of ``blocks`` (number of the text, words), for windows of ``size`` words."""
    short = max(1, size // 3)
    lengths = np.array([len(w) for _, w in blocks], np.int64)
    words = b" ".join(chain.from_iterable(w for _, w in blocks))
    widths = np.fromiter(map(len, chain.from_iterable(w for _, w in blocks)), np.int64, lengths.sum())
    ends = (widths + 1).cumsum() - 1
    starts = ends - widths
    powers, inverse = _powers(1 << max(21, len(words).bit_length()))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(_letters()[np.frombuffer(words, np.uint8)] * powers[: len(words)], out=sums[1:])

    def named(first: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        begin = starts[first]
        return _mixed((sums[ends[first + n - 1]] - sums[begin]) * inverse[begin])

    block = np.repeat(np.arange(len(blocks)), lengths)
    n = len(block) - size + 1
    offsets = lengths.cumsum() - lengths
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Passages(none, none, none, none, none, none, offsets, words, starts, ends)
    runs = named(np.arange(len(block) - short + 1), short)
    least, reach = runs, 1
    while 2 * reach <= size - short + 1:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:n], least[size - short + 1 - reach :][:n])
    inside = np.flatnonzero(block[:n] == block[size - 1 :])
    anchor, place = least[inside], np.arange(len(inside))
    new = np.ones(len(inside), bool)
    # In periodic text the next window may have an equal anchor at another place.
    new[1:] = (anchor[1:] != anchor[:-1]) | (runs[inside[:-1]] == anchor[:-1]) | (np.diff(inside) != 1)
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % PASSAGE == 0
    heads = np.flatnonzero(new)
    first, windows = inside[heads], np.diff(np.append(heads, len(inside)))
    numbers = np.array([t for t, _ in blocks], np.int64)
    names = named(first, windows + size - 1)
    return Passages(numbers[block[first]], anchor[heads], first, windows, names, named(np.arange(n), size), offsets, words, starts, ends)


def _blocks(texts: list[bytes | None], size: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Words of texts in chunks of bounded size; blocks of a long text share all but one word of a window."""
    chunk, held = [], 0
    for number, text in enumerate(texts):
        words = (text or b"").split()
        for at in range(0, max(1, len(words) - size + 1), BLOCK):
            chunk.append((number, words[at : at + BLOCK + size - 1]))
            held += len(text or b"") * min(1, BLOCK / max(1, len(words)))
            if held > CHUNK:
                yield chunk
                chunk, held = [], 0
    if chunk:
        yield chunk


def _anchors(size: int):
    """Column function: the anchors of a text's passages."""

    @F.arrow_udf("array<bigint>")
    def anchors(texts: pa.Array) -> pa.Array:
        found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
        for chunk in _blocks(texts.to_pylist(), size):
            its = find_passages(chunk, size)
            edges = np.searchsorted(its.text, np.arange(chunk[0][0], chunk[-1][0] + 2))
            for i, (lo, hi) in enumerate(zip(edges, edges[1:]), chunk[0][0]):
                found[i].append(its.anchor[lo:hi])
        return pa.array([np.concatenate(f) if f else [] for f in found], pa.list_(pa.int64()))

    return anchors


def _listed(column: pa.Array) -> np.ndarray:
    return np.unique(column.flatten().to_numpy(zero_copy_only=False))


def _candidates(size: int):
    """Task function: passages with repeated anchors, and which text holds them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual, frequent = _listed(batch["usual"]), _listed(batch["frequent"])
            keys = batch["content"].to_numpy()
            for chunk in _blocks(batch["text"].to_pylist(), size):
                its = find_passages(chunk, size)
                whole, single = np.isin(its.anchor, usual), np.isin(its.anchor, frequent)
                n = its.windows[single]
                first = np.repeat(its.first[single] - n.cumsum() + n, n) + np.arange(n.sum())
                shard = np.concatenate([its.anchor[whole], its.window_names[first]])
                name = np.concatenate([its.name[whole], its.window_names[first]])
                windows = np.concatenate([its.windows[whole], np.ones(len(first), np.int64)])
                text = np.concatenate([its.text[whole], np.repeat(its.text[single], n)])
                first = np.concatenate([its.first[whole], first])
                _, one, times = np.unique(name, return_index=True, return_counts=True)
                words = [its.slice(f, w + size - 1) for f, w in zip(first[one].tolist(), windows[one].tolist())]
                links = np.unique(np.stack([keys[text], name]), axis=1) if len(text) else np.zeros((2, 0), np.int64)
                more, none = len(links[0]), pa.nulls
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([pa.array(shard[one]), none(more, pa.int64())]),
                        pa.array(np.concatenate([name[one], links[1]])),
                        pa.concat_arrays([pa.array(words, pa.binary()), none(more, pa.binary())]),
                        pa.concat_arrays([pa.array(times.astype(np.int64)), none(more, pa.int64())]),
                        pa.concat_arrays([none(len(one), pa.int64()), pa.array(links[0])]),
                    ],
                    ["shard", "passage", "words", "times", "content"],
                )

    return rows


class SuffixAutomaton:
    """All substrings of some passages, with how often each occurs."""

    def __init__(self, passages: list[tuple[list[bytes], int]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]
        for words, times in passages:
            state = 0
            for word in words:
                state = self._extended(state, word)
                self.times[state] += times
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state for the shorter strings of ``target``, those that ``state`` and ``word`` reach."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._state({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def statistics(self, words: list[bytes]) -> Iterator[int]:
        """For each word of a known passage, the length of the longest suffix up to it that occurs twice or more."""
        state = 0
        for i, word in enumerate(words, 1):
            state = longest = self.next[state][word]
            while longest and self.times[longest] < 2:
                longest = self.link[longest]
            yield min(i, self.length[longest])


def repeated_windows(passages: list[tuple[list[bytes], int]], size: int) -> list[int]:
    """For each passage (words, times), the windows that occur more than once, as bits."""
    if len(passages) == 1 and (passages[0][1] > 1 or len(passages[0][0]) == size):
        words, times = passages[0]
        return [(1 << (len(words) - size + 1)) - 1 if times > 1 else 0]
    automaton = SuffixAutomaton(passages)
    return [
        sum(1 << (i - size + 1) for i, known in enumerate(automaton.statistics(words)) if known >= size) for words, _ in passages
    ]


def _streamed(size: int):
    """Task function: stream the passages of every shard through its automaton."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], ["passage", "windows"])

        inputs = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        for _, shard in groupby(inputs, key=lambda r: r[0]):
            passages: dict[int, tuple[list[bytes], int]] = {}
            for _, name, words, times in shard:
                known = passages.get(name)
                passages[name] = (known[0], known[1] + times) if known else (words.split(), times)
            verdicts = repeated_windows(list(passages.values()), size)
            found += [(name, bits) for name, bits in zip(passages, verdicts) if bits]
            if len(found) > 50_000:
                yield out()
                found.clear()
        yield out()

    return rows


def _kept(size: int):
    """Column function: the words of a text outside its repeated windows."""

    @F.arrow_udf("struct<n_words bigint, n_removed bigint, kept binary>")
    def kept(texts: pa.Array, names: pa.Array, windows: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        known, at = np.unique(names.flatten().to_numpy(zero_copy_only=False), return_index=True)
        bits = windows.flatten().to_numpy(zero_copy_only=False)[at]
        rows: list[list] = [[0, 0, []] for _ in texts]
        reached = dict.fromkeys(range(len(texts)), 0)
        for chunk in _blocks(texts, size):
            its = find_passages(chunk, size)
            repeated = np.zeros(len(its.ends) + 1, np.int64)
            if len(known) and len(its.first):
                place = np.minimum(np.searchsorted(known, its.name), len(known) - 1)
                for i in np.flatnonzero(known[place] == its.name).tolist():
                    hit = (bits[place[i]] >> np.arange(its.windows[i])) & 1
                    repeated[its.first[i] : its.first[i] + its.windows[i]] |= hit
                # Only windows inside one text are ever named, so one across texts has no match but by chance.
                single = np.isin(its.window_names, known)
                inside = np.zeros(len(single) + 1, np.int64)
                np.add.at(inside, its.first, 1)
                np.add.at(inside, its.first + its.windows, -1)
                repeated[: len(single)] |= single & (inside.cumsum()[:-1] > 0)
            cover = repeated.copy()
            cover[size:] -= repeated[:-size]
            covered = cover.cumsum()[: len(its.ends)] > 0
            for (number, words), start in zip(chunk, its.offsets.tolist()):
                row, gone = rows[number], covered[start : start + len(words)]
                row[2].append((words, gone))
        return _put_together(rows, size)

    return kept


def _put_together(rows: list[list], size: int) -> pa.Array:
    """Join the blocks of each text; a word shared by two blocks goes if either covers it."""
    results = []
    for _, _, blocks in rows:
        words, gone = blocks[0]
        for more, covered in blocks[1:]:
            both = np.zeros(len(words) + len(more) - size + 1, bool)
            both[: len(gone)] = gone
            both[len(words) - size + 1 :] |= covered
            words, gone = words + more[size - 1 :], both
        results.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone)) if gone.any() else b" ".join(words)))
    kinds = [pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*results) if results else [[]] * 3, kinds)], ["n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, its ``text`` without repeated passages.

    Every word is removed that a window of ``size`` words covers whose words
    also occur in a row elsewhere in ``docs``, in the same text included. All
    copies go. Words are runs of anything but ASCII blanks; ``kept`` joins them
    with single blanks. Null texts have no words. Texts are told apart by their
    content only, so null and repeated keys do no harm, and repeated rows count
    as copies. Input columns named like a result give way to it. An empty table
    gives an empty one.
    """
    results = ["n_words", "n_removed", "kept"]
    text, content = F.col("text").cast("binary"), F.xxhash64("text").alias("content")
    anchors = written(docs.select(content, _anchors(size)(text).alias("anchors")), "anchors").filter(F.size("anchors") > 0)
    counts = anchors.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    # Written, so that the join can split the rows of a very frequent anchor.
    repeated = written(counts.filter("count > 1").withColumn("many", F.col("count") > FREQUENT), "repeated-anchors")
    each = anchors.select("content", F.explode(F.array_distinct("anchors")).alias("anchor"))
    held = each.join(repeated, "anchor").groupBy("content")
    # A text's own anchors, so no list grows beyond its text.
    hits = held.agg(
        F.collect_set(F.when(~F.col("many"), F.col("anchor"))).alias("usual"),
        F.collect_set(F.when(F.col("many"), F.col("anchor"))).alias("frequent"),
    )
    found = written(
        docs.select(content, text.alias("text"))
        .join(hits, "content")
        .select("content", "text", "usual", "frequent")
        .mapInArrow(_candidates(size), "shard long, passage long, words binary, times long, content long"),
        "passages",
    )
    verdicts = (
        found.filter("words is not null")
        .select("shard", "passage", "words", "times")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_streamed(size), "passage long, windows long")
    )
    links = found.filter("content is not null").select("content", "passage").distinct()
    spans = links.join(verdicts, "passage").groupBy("content").agg(F.collect_list(F.struct("passage", "windows")).alias("spans"))
    others = [c for c in docs.columns if c.lower() not in results]
    whole = docs.select(F.struct(*others).alias("doc"), content).join(written(spans, "spans"), "content", "left")
    none = F.array().cast("array<bigint>")
    kept = _kept(size)(
        F.col("doc.text").cast("binary"), F.coalesce("spans.passage", none), F.coalesce("spans.windows", none)
    )
    return whole.select("doc", kept.alias("x")).select("doc.*", "x.n_words", "x.n_removed", F.col("x.kept").cast("string").alias("kept"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur twice in the corpus."""
    found = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
