"""Token alignment against a plain version that works on whole texts and their bytes."""

import collections

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadstats.llm import token_alignment
from roadstats.llm.tokens import tokenizer_path

A, B = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
#: Made up for the test: blanks of all kinds, marks, several scripts and characters beyond both vocabularies.
TEXTS = [
    None, "", " ", "word", "word", "a  b", " lead", "trail ", "x\ny z\n\nq \n r", "\nfirst", "tab\tend", "It's 5.5%, don't!",
    "漢字 𐍈𐍈x é🎉 naïve…", "<|endoftext|> <s> </s> <0x41>", "ﬁ ▁ odd", "a▁b", "\r\n x", "no break 　wide", "\x1c x\x85y",
    "the cat and the dog and the cat " * 50, "𐍈" * 700,
]


def whole_text(text, a, b, a_bytes, b_bytes):
    """(A tokens, B tokens, groups, links) of a text by comparing the bytes of all tokens."""
    if not text:
        return [], [], [], []
    ours, theirs = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if not b"".join(a_bytes[i] for i in ours) == b"".join(b_bytes[i] for i in theirs) == (" " + text).encode():
        return [], [], [], []
    spans = []
    for ids, known in ((ours, a_bytes), (theirs, b_bytes)):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(known[i])))
            at += len(known[i])
        spans.append(found)
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = [([i for i, s, e in spans[0] if lo <= s < hi], [i for i, s, e in spans[1] if lo <= s < hi]) for lo, hi in zip([0, *ends], ends)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return ours, theirs, groups, links


def expected():
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    a_bytes = {i: bytes(alphabet.get(c, 63) for c in t) for t, i in a.get_vocab().items()}
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in range(b.get_piece_size()) for p in [b.id_to_piece(i)]]
    found = [whole_text(t, a, b, a_bytes, b_bytes) for t in TEXTS]
    counts = collections.Counter(link for *_, links in found for link in links)
    highest = collections.defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    rows = []
    for ours, theirs, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(counts[link] == highest[link[1]] for link in links)
        rows.append((len(ours), len(theirs), len(groups), len(links), best, sum(counts[link] for link in links), text))
    return rows


def check(spark):
    docs = spark.createDataFrame([(i if i else None, t, 7, 1 << 60) for i, t in enumerate(TEXTS)], "id long, text string, N_A int, pairs long")
    found = token_alignment.align_documents(docs, A, B)
    assert found.columns == ["id", "pairs", *token_alignment.RESULTS]
    rows = sorted(found.collect(), key=lambda r: r.id or 0)
    assert {r.pairs for r in rows} == {1 << 60}
    assert [tuple(r)[2:] for r in rows] == expected()


def test_alignment_is_that_of_whole_texts(spark):
    check(spark)


def test_counts_of_rare_pairs_are_joined(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 3)
    check(spark)


def test_every_link_is_counted(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    pairs = docs.select(token_alignment._aligned(A, B, False)("text").alias("x")).select("x.*")
    whole = {r.pair: r.n for r in pairs.mapInArrow(token_alignment._task_counts, "pair long, n long").groupBy("pair").sum("n").toDF("pair", "n").collect()}
    assert sum(whole.values()) == sum(r[3] for r in expected())


def test_tables_without_rows_or_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(empty, A, B).count() == 0
    only = spark.createDataFrame([("word",), (None,)], "text string")
    assert sorted(r.n_a for r in token_alignment.align_documents(only, A, B).collect()) == [0, 1]


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a word", "x"), (2, None, "x")], "doc_id long, text string, n_a string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(token_alignment.document_alignments(spark, str(tmp_path)).collect())
    assert rows[1].asDict() == {"doc_id": 2, **dict.fromkeys([*token_alignment.COUNTS, "n_best", "count_sum"], 0), "groups_sha256": ""}
    assert len(rows[0].groups_sha256) == 64
