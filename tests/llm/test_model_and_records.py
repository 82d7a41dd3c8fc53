"""Language model against plain counts, web-archive records, and token totals."""

import collections
import gzip
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadstats.llm import kneser_ney, token_rollups, warc_derivatives
from roadstats.session import fresh_dir


def _plain_model(texts):
    tokens = [t.encode().lower().split() + ["end"] for t in texts]
    words = collections.Counter(w for t in tokens for w in t)
    pairs = collections.Counter(p for t in tokens for p in zip(["start", *t], t))
    before = collections.Counter(b for _, b in pairs)

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(k, max(0.05, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]

    pair_off, word_off = discounts(pairs.values()), discounts(before.values())

    def chance(a, b):
        spare = sum(word_off[min(n, 3)] for n in before.values()) / len(pairs) / (len(words) + 1)
        alone = (before[b] - word_off[min(before[b], 3)]) / len(pairs) + spare
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return alone
        rest = sum(pair_off[min(n, 3)] for n in after)
        return (pairs[a, b] - pair_off[min(pairs[a, b], 3)] + rest * alone) / sum(after)

    return words, chance


def test_scores_match_plain_counts(spark):
    texts = ["the cat sat on the mat", "The dog sat", "", "a cat a dog a cat", "the cat the cat the dog"]
    model = kneser_ney.train(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), ranges=3)
    words, chance = _plain_model([*texts, ""])
    assert (model.tokens, model.types) == (sum(words.values()), len(words))
    assert sum(chance(b"the", w) for w in [*words, "new"]) == pytest.approx(1)
    asked = [*texts, "a bird sat on the dog", "zebra", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, score string")
    for r in kneser_ney.score_texts(docs, model).collect():
        tokens = (asked[r.doc_id] or "").encode().lower().split() + ["end"]
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["start", *tokens], tokens)))
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in words for w in tokens))
    empty = kneser_ney.train(docs.limit(0))
    assert {r.score for r in kneser_ney.score_texts(docs, empty).collect()} == {0.0}


def test_derivatives_name_their_source(spark):
    page = b"<html><head><title>A &amp; B</title><script>x()</script></head><body><p>One <b>two</b></p><a href='/n'>next</a></body></html>"
    http = lambda kind, body: b"HTTP/1.1 200 OK\r\nContent-Type: " + kind + b"\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + body
    rows = [
        (1, "<urn:uuid:1>", "http://h.example/d/", "2026-03-02T00:00:00Z", http(b"text/html", page)),
        (2, "<urn:uuid:2>", "http://h.example/i", None, http(b"image/png", b"\x89PNG")),
        (3, None, None, None, None),
        (4, "<urn:uuid:4>", "u", None, http(b"text/plain; charset=latin-1", "é".encode("latin-1"))),
    ]
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, warc_date string, message binary")
    found = warc_derivatives.as_warc(warc_derivatives.build_derivatives(responses, "page_id")).collect()
    kinds = {(r.page_id, r.record_type): r for r in found}
    assert set(kinds) == {(1, "metadata"), (1, "conversion"), (2, "metadata"), (3, "metadata"), (4, "metadata"), (4, "conversion")}
    text, facts = kinds[1, "conversion"], kinds[1, "metadata"]
    assert text.block == "One two\nnext" and kinds[4, "conversion"].block == "é"
    assert "title: A & B\r\n" in facts.block and "outlink: http://h.example/n\r\n" in facts.block
    assert text.refers_to == facts.refers_to == "<urn:uuid:1>" and text.source_headers["x-a"] == "1, 2"
    assert text.source_digest == warc_derivatives.digest(page) and text.block_digest == warc_derivatives.digest(b"One two\nnext")
    head, _, rest = bytes(text.record).partition(b"\r\n\r\n")
    written = bytes(facts.record)
    assert b"source-status: 200\r\nsource-header: content-type: text/html\r\nsource-header: x-a: 1, 2\r\n" in written
    assert f"source-payload-digest: {warc_derivatives.digest(page)}\r\n".encode() in written
    assert rest == b"One two\nnext\r\n\r\n" and b"Content-Length: 12" in head and b"WARC-Refers-To: <urn:uuid:1>" in head


def _derived(headers, body):
    """Text and metadata of a made-up response."""
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n\r\n" + body
    blocks = {row[1]: row for row in warc_derivatives.derive("<urn:uuid:1>", "http://h.example/", None, message)}
    assert blocks["metadata"][8] == warc_derivatives.digest(body)
    return blocks["conversion"][-1] if "conversion" in blocks else None, blocks["metadata"][-1]


def test_chunked_and_compressed_pages_are_read():
    page = b"<title>A</title><p>One two</p><a href='/n'>next</a>"
    chunked = lambda body: b"".join(b"%x;x=1\r\n%s\r\n" % (len(body[i : i + 20]), body[i : i + 20]) for i in range(0, len(body), 20)) + b"0\r\n\r\n"
    zipped = gzip.compress(page)
    packed = lambda codec: pa.compress(page, codec, asbytes=True)
    for headers, body in [
        (b"Transfer-Encoding: chunked", chunked(page)),
        (b"Transfer-Encoding: chunked", page),
        (b"Content-Encoding: gzip", zipped),
        (b"Content-Encoding: gzip", gzip.compress(page[:20]) + gzip.compress(page[20:])),
        (b"Content-Encoding: gzip", page),
        (b"Content-Encoding: utf-8", page),
        (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked(zipped)),
        (b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked", zipped),
        (b"Transfer-Encoding: gzip, chunked", chunked(zipped)),
        (b"Content-Encoding: deflate", zlib.compress(page)),
        (b"Content-Encoding: deflate", zlib.compress(page)[2:-4]),
        (b"Content-Encoding: br", packed("brotli")),
        (b"Content-Encoding: br", page),
        (b"Content-Encoding: zstd", packed("zstd")),
    ]:
        text, facts = _derived(headers, body)
        assert text == "One two\nnext", (headers, body)
        assert "title: A\r\n" in facts and "outlink: http://h.example/n\r\n" in facts and "broken" not in facts


def test_odd_pages_give_their_records(spark):
    """Made-up pages that parsers and decoders stumble over."""
    head = b"HTTP/1.1 200 OK\nContent-Type: text/html%s\n\n"
    page = b"<title>Page</title><p>before<svg><title>Icon</title></svg><![foo bar]>after"
    records = {r[1]: r[-1] for r in warc_derivatives.derive("r", "http://x/", None, head % b"" + page)}
    assert "title: Page\r\n" in records["metadata"] and "Icon" not in records["conversion"] and "before" in records["conversion"]
    for charset in (b"idna", b"undefined", b"hex", b"nonsense"):
        assert len(warc_derivatives.derive("r", None, None, head % (b"; charset=" + charset) + b"<p>text \xff")) == 2
    draw = random.Random(9)
    whole = bytearray(page + b"<!DOCTYPE html [<!ENTITY x 'y'>]><a href='http://[x'>&#xFFFFFFFF;&amp<!-- --><?php ?></script>" * 2)
    for _ in range(3000):
        damaged = bytearray(whole)
        for _ in range(draw.randint(1, 12)):
            damaged[draw.randrange(len(damaged))] = draw.choice(b"<>![]-&;#'\"= /?ax\x00\xff")
        assert warc_derivatives.derive("r", "http://x/", None, head % b"" + bytes(damaged))


def test_large_keys_beside_nulls_are_carried(spark):
    rows = [((1 << 60) + 1, None, None, None, None), (None, None, None, None, b"x")]
    responses = spark.createDataFrame(rows, "page long, record_id string, target_uri string, warc_date string, message binary")
    assert {r.page for r in warc_derivatives.build_derivatives(responses, "page").collect()} == {(1 << 60) + 1, None}


def test_broken_bodies_keep_what_can_be_read():
    # Made-up damage: bodies cut short, and bytes that are no compressed data.
    draw = random.Random(2)
    page = " ".join(str(draw.random()) for _ in range(30000)).encode()
    for coding, body in [("gzip", gzip.compress(page)), ("br", pa.compress(page, "brotli", asbytes=True)), ("zstd", pa.compress(page, "zstd", asbytes=True))]:
        text, facts = _derived(b"Content-Encoding: " + coding.encode(), body[: len(body) * 3 // 4])
        assert page.decode().startswith(text) and len(text) > len(page) // 2, coding
        assert f"payload-broken: {coding}\r\n" in facts
        text, facts = _derived(b"Content-Encoding: " + coding.encode(), b"\x01\x02\xff" * 50)
        assert text is None and f"payload-broken: {coding}\r\n" in facts
    text, facts = _derived(b"Transfer-Encoding: chunked", b"5\r\nOne t\r\n9\r\nwo")
    assert text == "One two" and "payload-broken: chunked\r\n" in facts


def test_totals_follow_changes_and_ignore_repeats(spark):
    totals = token_rollups.TokenTotals(spark, fresh_dir(spark, "test-totals"))
    assert totals.totals().count() == 0
    batch = lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, tokens long, old_tokens long")
    first = batch(("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None))
    assert totals.apply("one", first) and not totals.apply("one", first)
    assert totals.apply("two", batch(("a", "en", "v1", "revise", 7, 10), ("a", "en", "v1", "delete", 5, None), ("a", "en", "v2", "insert", 6, None)))
    got = {tuple(r) for r in totals.totals().collect()}
    assert got == {("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6), (None, None, "v1", 1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        totals.apply("three", batch(("a", "en", "v1", "move", 1, 1)))


def test_folded_totals_are_read_once_and_equal_a_plain_sum(spark):
    totals = token_rollups.TokenTotals(spark, fresh_dir(spark, "test-fold"))
    assert totals.fold() == 0
    schema = "source string, lang string, tokenizer string, change string, tokens long, old_tokens long"
    expected = collections.Counter()
    for number in range(5):
        rows = [(source, "en", "v1", "insert", number + 1, None) for source in ("a", None, "b")[: number % 3 + 1]]
        expected.update({source: tokens for source, *_, tokens, _ in rows})
        changes = spark.createDataFrame(rows, schema)
        assert totals.apply(f"batch-{number}", changes)
        if number % 2:
            assert totals.fold() == 2 and totals.fold() == 0
            assert not totals.apply(f"batch-{number}", changes)
    assert {row.source: row.tokens for row in totals.totals().collect()} == expected
    read = " ".join(totals.totals().inputFiles())
    assert "batch-4" in read and "batch-3" not in read and "upto=2" in read


def test_scores_leave_other_columns_as_they_are(spark):
    model = kneser_ney.train(spark.createDataFrame([("one two",)], "text string"), 2)
    docs = spark.sql("SELECT 'two one' text, timestamp'2026-03-02 10:00:00.123456' at, map(1, 'a') named, null score")
    row = kneser_ney.score_texts(docs, model).first()
    assert (row["at"].microsecond, row["named"], row["n_tokens"], row["n_known"]) == (123456, {1: "a"}, 3, 3)
    assert row["score"] < 0


def test_counts_above_32_bits_are_kept():
    large = np.array([1, (1 << 32) + 5])
    assert kneser_ney._compact(large).tolist() == large.tolist()
    assert kneser_ney._compact(large[:1]).dtype == np.dtype("<u4")
