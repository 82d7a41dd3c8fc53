"""Metadata and plain-text records derived from archived web responses.

Each WARC response record gives a metadata record, with what the server said
and where the page links to, and, if it holds text, a conversion record with
that text. Both name the response they come from and carry its date, URI and
payload digest, so a derivative can always be traced to its source.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
HIDDEN = {"script", "style", "template", "noscript", "svg"}
BLOCKS = set("address article aside blockquote br dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())
FIELDS = (
    "record_id string, record_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "source_status int, source_headers map<string,string>, source_digest string, block_digest string, block string"
)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    """The same response always gives derivatives of the same id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def read_http(message: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Status, headers with lower-case names, and body of an HTTP response; repeated headers are joined."""
    head, *rest = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    body = rest[0] if rest else b""
    first, *lines = re.split(r"\r?\n", head.decode("latin-1"))
    status = re.match(r"HTTP/\S+ (\d{3})\b", first)
    if not status:
        return None, {}, message
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return int(status[1]), headers, body


def _chunks(body: bytes) -> Iterator[bytes]:
    chunk = CHUNK.match(body)
    if not chunk:  # archives often join the chunks and keep the header
        yield body
        return
    while chunk and (size := int(chunk[1], 16)):
        end = chunk.end() + size
        yield body[chunk.end() : end]
        chunk = CHUNK.match(body, end)
    if not chunk:
        raise EOFError


def _inflated(body: bytes, coding: str) -> Iterator[bytes]:
    zipped = coding != "deflate"
    wrapped = body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0  # some servers send deflate without its header
    while body:
        stream, at = zlib.decompressobj(31 if zipped else 15 if wrapped else -15), 0
        while at < len(body) and not stream.eof:
            yield stream.decompress(body[at : at + 1024])
            at += 1024
        if not stream.eof:
            raise EOFError
        body = stream.unused_data + body[at:]
        if not zipped or body[:2] != b"\x1f\x8b":
            return


def _decompressed(body: bytes, coding: str) -> Iterator[bytes]:
    with pa.input_stream(pa.py_buffer(body), compression={"br": "brotli"}.get(coding, coding)) as stream:
        while piece := stream.read(1024):
            yield piece


CODINGS = {"chunked": lambda body, _: _chunks(body)}
CODINGS |= dict.fromkeys(("gzip", "x-gzip", "deflate"), _inflated) | dict.fromkeys(("br", "zstd"), _decompressed)


def read_body(headers: dict[str, str], body: bytes) -> tuple[bytes, list[str]]:
    """The content of a body, and the codings that could not be undone in full.

    Chunks are joined and compression is undone. Of a broken body, the part
    before the break is kept. Text that is plain although its headers name a
    compression stays as it is.
    """
    named = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    broken = []
    for coding in reversed([name.strip() for name in named]):
        if not body or coding in ("", "identity"):
            continue
        pieces: list[bytes] = []
        try:
            pieces.extend(CODINGS[coding](body, coding))
        except (KeyError, EOFError, OSError, zlib.error):
            if not any(pieces) and not re.search(rb"[\x00-\x08\x0e-\x1a]", body[:1024]):
                continue
            broken.append(coding)
        body = b"".join(pieces)
    return body, broken


class _Page(HTMLParser):
    """Visible text, title and links of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.text: list[str] = []
        self.title: list[str] = []
        self.links: list[str] = []
        self.base = ""
        self.hidden = ""
        self.in_title = False
        self.in_drawing = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        named = dict(attrs)
        if tag in HIDDEN and not self.hidden:
            self.hidden = tag
        if tag == "svg":
            self.in_drawing = True
        if tag == "title" and self.in_drawing:  # the name of a drawing, not of the page
            self.hidden = self.hidden or tag
        elif tag == "title":
            self.in_title = True
        if tag == "base":
            self.base = self.base or named.get("href") or ""
        elif tag in ("a", "area") and named.get("href"):
            self.links.append(named["href"])
        if tag in BLOCKS:
            self.text.append("\n")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.hidden:
            self.hidden = ""
        if tag == "title":
            self.in_title = False
        if tag == "svg":
            self.in_drawing = False
        if tag in BLOCKS:
            self.text.append("\n")

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title.append(data)
        elif not self.hidden:
            self.text.append(data)


def _tidy(parts: list[str]) -> str:
    lines = (" ".join(line.split()) for line in "".join(parts).split("\n"))
    return "\n".join(line for line in lines if line)


def _decoded(body: bytes, content_type: str) -> str:
    named = re.search(r"charset=[\"']?([\w-]+)", content_type) or re.search(rb"<meta[^>]{0,200}charset=[\"']?([\w-]+)", body[:2048])
    charset = named[1] if named else "utf-8"
    try:
        return body.decode(charset if isinstance(charset, str) else charset.decode(), "replace")
    except (LookupError, UnicodeError):  # no such charset, or one that only encodes
        return body.decode("utf-8", "replace")


def derive(record_id: str | None, target_uri: str | None, warc_date: str | None, message: bytes | None) -> list[tuple]:
    """The derived records of one response, as rows of ``FIELDS``."""
    status, headers, body = read_http(message or b"")
    source = digest(body)
    record_id = record_id or derived_id(f"{target_uri} {warc_date} {source}", "response")
    kind = headers.get("content-type", "").lower()
    facts, text = [("source-status", str(status))] if status else [], None
    facts += [("source-header", " ".join(f"{name}: {value}".split())) for name, value in headers.items()]
    facts += [("source-payload-digest", source), ("payload-length", str(len(body)))]
    body, broken = read_body(headers, body)
    facts += [("payload-broken", coding) for coding in broken]
    if body and ("html" in kind or not kind and b"<" in body[:1024]):
        page = _Page()
        try:
            page.feed(_decoded(body, kind))
            page.close()
        except (AssertionError, ValueError, IndexError):  # the parser gives up on some malformed markup
            facts.append(("payload-broken", "html"))
        text = _tidy(page.text)
        title = " ".join("".join(page.title).split())
        facts += [("title", title)] if title else []
        for link in dict.fromkeys(page.links):
            try:
                facts.append(("outlink", " ".join(urljoin(urljoin(target_uri or "", page.base), link).split())))
            except ValueError:  # not a URL
                facts.append(("outlink-unresolved", " ".join(link.split())))
    elif body and kind.startswith("text/"):
        text = _decoded(body, kind)
    records = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts))]
    if text is not None:
        records.append(("conversion", "text/plain; charset=utf-8", text))
    return [
        (derived_id(record_id, name), name, record_id, target_uri, warc_date, content, status, headers, source, digest(block.encode("utf-8", "replace")), block)
        for name, content, block in records
    ]


def build_derivatives(responses: DataFrame, key: str | None = None) -> DataFrame:
    """Metadata and conversion records of all ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` and
    ``message``, the HTTP response as received; ``key`` names one more column to
    carry along, and others are not read. Every response gives one metadata
    record, whose block also holds the status, headers and payload digest of the
    response. HTML and other text gives one conversion record as well; empty
    bodies and other types give none. Chunked and compressed bodies are read as
    their content, while digest and length are those of the payload as archived;
    ``payload-broken`` names a coding that could not be undone in full, or
    ``html`` where markup could not be read to its end. A response without an id is referred to
    by one made from its URI, date and payload. Repeated responses give
    repeated records. An empty table gives an empty table.
    """
    # As text, since pandas would round large numbers beside nulls.
    carried = (F.col(key) if key else F.lit(None)).cast("string")
    rows = responses.select(carried.alias("key"), "record_id", "target_uri", "warc_date", F.col("message").cast("binary").alias("message"))

    def derived(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["key", *(f.split()[0] for f in FIELDS.split(", "))]
        for part in parts:
            found = [(r.key, *out) for r in part.itertuples() for out in derive(r.record_id, r.target_uri, r.warc_date, r.message)]
            yield pd.DataFrame(found, columns=names).astype({"source_status": "Int32"})

    found = rows.mapInPandas(derived, f"key string, {FIELDS}")
    names = [f.split()[0] for f in FIELDS.split(", ")]
    return found.select(*([F.col("key").cast(responses.schema[key].dataType).alias(key)] if key else []), *names)


def as_warc(records: DataFrame) -> DataFrame:
    """``records`` with ``record``: each derivative as the bytes of a WARC/1.1 record."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Date", F.col("warc_date")),
        line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    return records.withColumn("record", F.concat(head, "block", F.lit("\r\n\r\n")).cast("binary"))
