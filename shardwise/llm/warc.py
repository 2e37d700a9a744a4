"""Derivatives of web archives: for each response record a metadata and a conversion record.

The conversion record holds the page's plain text, the metadata record its title, language and
links. Both name the response they come from, and keep its address, date, HTTP headers and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import map_slices

#: A head needs no place here: all else that shows text ends it, with or without its end tag.
_HIDDEN = {"script", "style", "noscript", "template"}
_BREAKS = {"p", "br", "div", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section", "nav", "header", "footer", "blockquote", "pre"}
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


class Page(HTMLParser):
    """Collects the visible text, title, language and links of a page."""

    def __init__(self, html: str, address: str):
        super().__init__(convert_charrefs=True)
        self.address, self.parts, self.links, self.language = address, [], [], None
        self.title, self.hidden, self.in_title = "", 0, False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "html":
            self.language = attrs.get("lang")
        if tag == "a" and attrs.get("href"):
            try:
                self.links.append(urljoin(self.address, attrs["href"]))
            except ValueError:  # not an address
                pass
        self.in_title = tag == "title" or self.in_title and tag != "body"
        if tag == "body":
            self.hidden = 0  # what the head left open ends with it
        elif tag in _HIDDEN:
            self.hidden += 1
        if tag in _BREAKS:
            self.parts.append("\n")

    def handle_endtag(self, tag):
        if tag == "title":
            self.in_title = False
        if tag in _HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        if tag in _BREAKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if self.in_title:
            self.title += data
        elif not self.hidden:
            self.parts.append(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as in browsers; unknown sections would be errors

    def updatepos(self, i, j):
        return j  # line numbers aren't needed, and counting them takes time

    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (lower-case names) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, {k.strip().lower(): v.strip() for k, s, v in (line.partition(":") for line in lines) if s}, body


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, source: dict, content_type: str, block: bytes) -> tuple[str, bytes]:
    """The id and the bytes of a record that derives from the response ``source``.

    The id follows from the source's id and the kind, so a repeated task writes the same record.
    """
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source["record_id"]} {kind}')}>"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", own),
        ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]),
        ("WARC-Date", source["date"]),
        ("WARC-Block-Digest", digest(block)),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields if v is not None)
    return own, b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def derive(source: dict) -> list[dict]:
    """Metadata and conversion record of one response."""
    status, headers, body = split_response(source["block"])
    charset = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        html = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = body.decode("utf-8", "replace")
    page = Page(html, source["target_uri"] or "")
    payload = digest(body)
    about = {"status": status, "http-headers": headers, "payload-digest": payload, "title": " ".join(page.title.split()), "language": page.language, "outlinks": page.links}
    text = page.text()
    rows = []
    for kind, content_type, block in (("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()), ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))):
        own, data = record(kind, source, content_type, block)
        rows.append({"warc_type": kind, "record_id": own, "refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"], "http_headers": list(headers.items()), "payload_digest": payload, "text": block.decode(), "member": gzip.compress(data, 6, mtime=0)})
    return rows


_FIELDS = {f: pa.string() for f in ("warc_type", "record_id", "refers_to", "target_uri", "date")} | {"http_headers": pa.map_(pa.string(), pa.string()), "payload_digest": pa.string(), "text": pa.string(), "member": pa.binary()}


def derivatives(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two records for each row of ``responses`` (``record_id, target_uri, date`` as in its WARC
    header, ``block`` the HTTP response).

    Returns the columns ``keep`` and ``warc_type, record_id, refers_to, target_uri, date,
    http_headers, payload_digest, text, member``. ``member`` is the whole record, compressed by
    itself: members written one after the other are a ``.warc.gz`` file. An empty block gives
    empty records; rows without a record id or block, to which nothing could refer, give none.
    Repeated rows give repeated records.
    """
    responses = responses.filter(F.col("record_id").isNotNull() & F.col("block").isNotNull())
    kept = [f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in keep]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sources = batch.select(["record_id", "target_uri", "date", "block"]).to_pylist()
        found = [derive(s) for s in sources]
        rows = [r for own in found for r in own]
        at = pa.array([i for i, own in enumerate(found) for _ in own], pa.int64())
        columns = [batch.column(c).take(at) for c in keep] + [pa.array([r[f] for r in rows], kind) for f, kind in _FIELDS.items()]
        return pa.RecordBatch.from_arrays(columns, [*keep, *_FIELDS])

    schema = ", ".join([*kept, *(f"{f} {'map<string,string>' if f == 'http_headers' else 'binary' if f == 'member' else 'string'}" for f in _FIELDS)])
    return map_slices(responses.select(*keep, *(c for c in ("record_id", "target_uri", "date", "block") if c not in keep)), work, schema, "block")
