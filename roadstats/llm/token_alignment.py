"""Aligns the tokens that two tokenizers make of the same texts, byte by byte.

A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B) cut a
text at different places. Where both end a token on the same byte, a group of
tokens ends. Within a group, an A and a B token are linked when their bytes
overlap, and the whole corpus tells how often each pair of ids is linked.

The decoded bytes of the tokens place the cuts, also where several tokens share
one character. Neither tokenizer joins characters across a single blank, so every
distinct word is aligned once per worker and texts are put together from words.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadstats.llm.common import read_documents
from roadstats.llm.tokens import tokenizer_path
from roadstats.sources.staged import written

#: Words and texts' links that one worker remembers before it starts anew.
CACHED_WORDS, CACHED_LINKS = 500_000, 8_000_000
TEXTS_AT_ONCE = 256
#: Most frequent pairs whose counts are sent to every worker (16 bytes each); the others are joined.
FREQUENT_PAIRS = 1 << 20
#: Pairs gathered by a task before they are summed.
GATHERED = 4_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
RESULTS = [*COUNTS, "n_best", "count_sum", "groups"]
#: A place where both tokenizers always end a token: before one blank or line feed between other characters.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level tokenizers write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Alignments of distinct words (with the blank before them), kept in arrays by number."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        alphabet = byte_alphabet()
        names = {i: token for token, i in self.a.get_vocab().items()}
        self.a_bytes = [bytes(alphabet.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{b_path} has pieces that cross the end of a word")
        self.a_sizes, self.b_sizes = (np.array([*map(len, known)]) for known in (self.a_bytes, self.b_bytes))
        #: Each id as text, followed by a comma or by the end of A's part, of a group or of a word.
        self.marked = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(pieces))) for mark in ",|;\n"]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        #: Pairs of all words in a row, and where those of each word begin
        self.links, self.first, self.n_links = np.zeros(1024, np.int64), np.zeros(1024, np.int64), 0
        #: n_a, n_b, n_groups, n_links, whether both give the word back, whether it has blanks at an edge
        self.facts = np.zeros((1024, 6), np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words, each with the blank or line feed before it."""
        a_ids = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # B adds a blank of its own, which takes the place of the word's or is dropped before a line feed.
        theirs = self.b.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        b_ids = [ids if w[0] == " " else ids[1:] for w, ids in zip(words, theirs)]
        start, whole = len(self.groups), [w.encode() for w in words]
        sound = range(len(words))
        if not b"".join(whole) == self._bytes(a_ids, self.a_bytes) == self._bytes(b_ids, self.b_bytes):
            sound = [i for i in sound if whole[i] == self._bytes(a_ids[i : i + 1], self.a_bytes) == self._bytes(b_ids[i : i + 1], self.b_bytes)]
        if start + len(words) > len(self.facts):
            self.facts = np.resize(self.facts, (2 * (start + len(words)), 6))
            self.first = np.resize(self.first, len(self.facts))
        facts = self.facts[start : start + len(words)]
        facts[:] = 0
        facts[:, 5] = [w[1:2].isspace() or w[-1].isspace() for w in words]
        self.number |= zip(words, range(start, start + len(words)))
        self.groups += [""] * len(words)
        if not sound:
            return
        ends = np.array([len(whole[i]) for i in sound]).cumsum()
        a, b = (np.fromiter(chain.from_iterable(ids[i] for i in sound), np.int64) for ids in (a_ids, b_ids))
        # The tokens' bytes in a row are the words in a row, so their lengths tell where each token ends.
        self._cut(a, b, self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(), np.array(sound), ends, start, facts)

    @staticmethod
    def _bytes(ids: list[list[int]], known: list[bytes]) -> bytes:
        return b"".join(map(known.__getitem__, chain.from_iterable(ids)))

    def _cut(self, a_ids, b_ids, a_at, b_at, rows, ends, start, facts) -> None:
        """Groups and links of many words in a row, whose tokens end on the given bytes."""
        in_a, in_b = np.zeros((2, ends[-1] + 1), bool)
        in_a[a_at], in_b[b_at] = True, True
        both, a_before, b_before = in_a & in_b, in_a.cumsum(), in_b.cumsum()
        # Between neighbouring ends, of whichever tokenizer, lie the bytes of exactly one linked pair.
        atoms = np.flatnonzero(in_a | in_b)
        links = a_ids[a_before[atoms - 1]] * len(self.b_bytes) + b_ids[b_before[atoms - 1]]
        cuts = both.cumsum()
        upto = [a_before[ends], b_before[ends], cuts[ends], np.searchsorted(atoms, ends, side="right")]
        facts[rows, :4] = np.diff(np.array(upto), axis=1, prepend=0).T
        facts[rows, 4] = 1
        self.first[start + rows] = self.n_links + upto[3] - facts[rows, 3]
        if self.n_links + len(links) > len(self.links):
            self.links = np.resize(self.links, 2 * (self.n_links + len(links)))
        self.links[self.n_links : self.n_links + len(links)] = links
        self.n_links += len(links)
        # A's ids of a group, then B's; a token is followed by a mark that tells what comes next.
        a_mark, b_mark = both[a_at] * 1, both[b_at] * 2
        b_mark[upto[1] - 1] = 3
        group = np.concatenate([2 * cuts[a_at - 1], 2 * cuts[b_at - 1] + 1])
        written = np.concatenate([a_ids, b_ids]) * 4 + np.concatenate([a_mark, b_mark])
        text = "".join(map(self.marked.__getitem__, written[np.argsort(group, kind="stable")].tolist()))
        for row, groups in zip((start + rows).tolist(), text.split("\n")):
            self.groups[row] = groups

    def links_of(self, words: np.ndarray) -> np.ndarray:
        """The linked pairs of the words with these numbers, one after another."""
        sizes = self.facts[words, 3]
        return self.links[np.repeat(self.first[words] - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())]

    def numbers(self, words: list[str]) -> np.ndarray:
        try:
            return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        except KeyError:
            self.learn(sorted(set(words).difference(self.number)))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    @staticmethod
    def words(text: str) -> list[str]:
        """The text's words at single blanks and line feeds, each with the one before it."""
        return [w if w[:1] == "\n" else f" {w}" for w in f" {text}".replace("\n", " \n").split(" ")[1:]]

    def prepare(self, texts: list[str]) -> None:
        """Learn the new words of many texts at once, which is faster than text by text."""
        if len(self.groups) > CACHED_WORDS or self.n_links > CACHED_LINKS:
            self.forget()
        new = {w for text in texts for w in self.words(text)}.difference(self.number)
        if new:
            self.learn(sorted(new))

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """(numbers of the words in order, their facts); None where the text has no tokens."""
        if not text:
            return None
        found = self.numbers(self.words(text))
        facts = self.facts[found]
        if facts[:, 5].any():  # runs of blanks: cut only where a single blank stands alone
            found = self.numbers(CUT.split(f" {text}"))
            facts = self.facts[found]
        return (found, facts) if facts[:, 4].all() else None


def worker_aligner(a_path: str, b_path: str) -> WordAligner:
    """The aligner of this Python worker, kept for the tasks that it runs next."""
    kept = vars(sys.modules.setdefault("_word_aligners", ModuleType("_word_aligners")))
    if (a_path, b_path) not in kept:
        kept[a_path, b_path] = WordAligner(a_path, b_path)
    return kept[a_path, b_path]


def aligned_row(aligner: WordAligner, text: str, digest: bool) -> tuple:
    """Counts, groups, and the distinct linked pairs of a text with their numbers."""
    found = aligner.align(text)
    if found is None:
        return 0, 0, 0, 0, "", b"", b""
    words, facts = found
    groups = ";".join(map(aligner.groups.__getitem__, words.tolist()))
    pairs, times = np.unique(aligner.links_of(words), return_counts=True)
    return (
        *facts[:, :4].sum(axis=0).tolist(),
        hashlib.sha256(groups.encode()).hexdigest() if digest else groups,
        pairs.astype("<u4").tobytes(),
        times.astype("<u4").tobytes(),
    )


def _aligned(a_path: str, b_path: str, digest: bool):
    """Column function: counts, groups and linked pairs of a text."""

    @F.arrow_udf("struct<n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary>")
    def align(texts: pa.Array) -> pa.Array:
        aligner, rows = worker_aligner(a_path, b_path), []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = [t or "" for t in texts[start : start + TEXTS_AT_ONCE].to_pylist()]
            aligner.prepare(part)
            rows += [aligned_row(aligner, text, digest) for text in part]
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
        columns = zip(*rows) if rows else [[]] * 7
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], [*COUNTS, "groups", "pairs", "times"]
        )

    return align


def _summed(codes: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(times), len(distinct)).astype(np.int64)


def _task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the pairs of a task's texts before they are shuffled."""
    codes, times, held = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(codes, times)], ["pair", "n"])

    for batch in batches:
        for pairs, seen in zip(batch["pairs"], batch["times"]):
            codes.append(np.frombuffer(pairs.as_py(), "<u4").astype(np.int64))
            times.append(np.frombuffer(seen.as_py(), "<u4").astype(np.int64))
            held += len(codes[-1])
            if held > GATHERED:
                both = _summed(codes, times)
                codes, times, held = [both[0]], [both[1]], 0
                if len(both[0]) > GATHERED // 2:
                    yield out()
                    codes, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    yield out()


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, n, best): links of each pair of ids, and whether no pair with its B id has more.

    ``pair`` is the A id times ``width``, the size of B's vocabulary, plus the B id.
    """
    counted = written(
        aligned.select("pairs", "times").mapInArrow(_task_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
        "token-pairs",
    )
    highest = counted.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("highest"))
    # One row for each id of B's vocabulary at most.
    marked = counted.join(F.broadcast(highest), F.col("pair") % width == F.col("b"))
    return marked.select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """Columns of ``docs`` but ``text``, with the alignment of each text's tokens.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    linked token pairs. ``groups`` holds the ids as ``a1,a2|b1;a3|b2,b3``, or
    their SHA-256 with ``digest``. ``count_sum`` adds up, over the links, how
    often the corpus links the same two ids, and ``n_best`` counts the links
    for which no other A id is linked more often with the B id.

    Texts that are null or empty, or that a tokenizer does not give back byte
    by byte, have zeros and empty ``groups``. Rows are judged one by one, so
    null and repeated keys do no harm. Input columns named like a result give
    way to it. An empty table gives an empty one.
    """
    width = SentencePieceProcessor(model_file=b_path).get_piece_size()
    if width * Tokenizer.from_file(a_path).get_vocab_size() > 1 << 32:
        raise ValueError("vocabularies too large for pairs of 32 bits")
    others = [c for c in docs.columns if c != "text" and c.lower() not in RESULTS]
    whole = F.struct(*others) if others else F.lit(None).cast("string")
    aligned = written(
        docs.select(whole.alias("doc"), _aligned(a_path, b_path, digest)("text").alias("x"))
        .select("doc", "x.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "aligned-texts",
    )
    counts = written(pair_counts(aligned, width), "pair-counts")
    top = counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))

    @F.arrow_udf("struct<n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>>")
    def valued(pairs: pa.Array, times: pa.Array) -> pa.Array:
        frequent, n, best = known.value
        rows = []
        for codes, seen in zip(pairs, times):
            codes = np.frombuffer(codes.as_py(), "<u4").astype(np.int64)
            seen = np.frombuffer(seen.as_py(), "<u4").astype(np.int64)
            if not len(codes):
                rows.append((0, 0, [], []))
                continue
            at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
            here = frequent[at] == codes
            at, ours = at[here], seen[here]
            rows.append((int(ours[best[at]].sum()), int((n[at] * ours).sum()), codes[~here], seen[~here]))
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n_best", "count_sum", "pairs", "times"]
        )

    sums = written(
        aligned.select("doc", *COUNTS, "groups", "row", valued("pairs", "times").alias("x")).select(
            "doc", *COUNTS, "groups", "row", "x.*"
        ),
        "valued-links",
    )
    rare = (
        sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x"))
        .select("row", "x.pairs", "x.times")
        .join(counts, F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    )
    total = sums.join(rare, "row", "left").select(
        "doc",
        *COUNTS,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups",
    )
    return total.select(*(["doc.*"] if others else []), *RESULTS)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document's tokens by a byte-level and a piece tokenizer."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), digest=True)
    return found.select("doc_id", *RESULTS[:-1], F.col("groups").alias("groups_sha256"))
