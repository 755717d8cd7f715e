"""Derivatives of WARC responses: a metadata and a plain-text record for each, linked to their source."""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import zlib
from base64 import b32encode
from html import unescape
from uuid import UUID, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import column, with_computed
from clinispark.llm.html_tree import BLOCK, MARKUP, RAW, attributes, lines, one_line

#: Ids of derived records are hashed from their source's id under this name.
NAMESPACE = UUID("5f0c4f0e-9d0b-5c5a-8f6b-6d1d5a3f7e21")
VERSION = "WARC/1.1"
CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s"';>]+)""", re.I)
#: The size line of a chunk.
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
RECORD = "struct<record_type:string,record_id:string,refers_to:string,header:string,block:binary>"


def fields(text: str) -> dict[str, str]:
    """Header fields by name as written; a repeated field keeps all its values, comma-separated."""
    found: dict[str, str] = {}
    names: dict[str, str] = {}
    last = None
    for line in text.replace("\r\n", "\n").split("\n"):
        name, colon, value = line.partition(":")
        if last and line[:1] in (" ", "\t"):  # a folded line
            found[last] = f"{found[last]} {line.strip()}"
        elif colon and name.strip():
            last = names.setdefault(name.strip().lower(), name.strip())
            found[last] = f"{found[last]}, {value.strip()}" if last in found else value.strip()
    return found


def field(found: dict[str, str], name: str) -> str | None:
    """A header field, whatever the case of its name."""
    return next((v for k, v in found.items() if k.lower() == name.lower()), None)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _same_digest(data: bytes, given: str) -> bool | None:
    """Whether a labelled digest, in base 32 or hexadecimal, is that of the data; None if it can't be told."""
    kind, _, value = given.partition(":")
    if kind.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return None
    made = hashlib.new(kind.lower().replace("-", ""), data).digest()
    return value.lower() == made.hex() or value.upper().rstrip("=") == b32encode(made).decode().rstrip("=")


def page(html: str) -> tuple[str, dict]:
    """All text of a page, one line per block, and its title, language and links."""
    parts, found, at = [], {"title": None, "language": None, "links": []}, 0
    while markup := MARKUP.search(html, at):
        parts.append(html[at:markup.start()])
        at = markup.end()
        name = (markup[2] or "").lower()
        if name in RAW and not markup[1]:
            end = RAW[name].search(html, at)
            end = end.start() if end else len(html)
            if name == "title" and found["title"] is None:
                found["title"] = one_line(unescape(html[at:end]))
            at = end
        elif name in BLOCK or name == "br":
            parts.append("\n")
        if markup[3]:
            if name == "a" and (link := attributes(markup[3]).get("href")):
                found["links"].append(link)
            elif name == "html":
                found["language"] = attributes(markup[3]).get("lang")
    return "\n".join(lines(unescape("".join([*parts, html[at:]])))), found


def unchunked(body: bytes) -> bytes:
    """A body without its chunk sizes; as it is if it has none, and up to its end if it is cut off."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 * (body[at:at + 2] == b"\r\n")
    return b"".join(parts) if parts or size else body


def _inflated(data: bytes, bits: int) -> bytes | None:
    """All members of compressed data, as far as they can be read; None if nothing can."""
    parts = []
    while data:
        member = zlib.decompressobj(bits)
        try:
            for at in range(0, len(data), 1 << 14):  # what comes before damaged data is kept
                parts.append(member.decompress(data[at:at + (1 << 14)]))
                if member.eof:
                    data = member.unused_data + data[at + (1 << 14):]
                    break
            else:
                break
        except zlib.error:
            return b"".join(parts) or None
    return b"".join(parts)


def content(payload: bytes, http: dict[str, str]) -> bytes | None:
    """A payload without chunks and compression; None if its compression isn't gzip or deflate.

    Some crawlers store the plain body under the headers of the encoded one, so
    a body that is not encoded as its headers say is taken as it is.
    """
    codings = f"{field(http, 'Content-Encoding') or ''},{field(http, 'Transfer-Encoding') or ''}".lower().split(",")
    for coding in reversed([c.strip() for c in codings]):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip"):
            plain = _inflated(payload, 31)
            payload = payload if plain is None else plain
        elif coding == "deflate":  # with or without the zlib header
            plain = _inflated(payload, 15)
            plain = _inflated(payload, -15) if plain is None else plain
            payload = payload if plain is None else plain
        elif coding not in ("", "identity"):
            return None
    return payload


def _decoded(payload: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        name = codecs.lookup(named[1]).name if named else "utf-8"
        return payload.decode(name, "replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], key: str, content_type: str, block: bytes, other: str) -> dict:
    made = {"WARC-Type": kind, "WARC-Record-ID": _id(kind, key), "WARC-Refers-To": field(source, "WARC-Record-ID"),
            "WARC-Concurrent-To": other, "WARC-Target-URI": field(source, "WARC-Target-URI"),
            "WARC-Date": field(source, "WARC-Date"), "WARC-Warcinfo-ID": field(source, "WARC-Warcinfo-ID"),
            "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    header = "".join(f"{k}: {v}\r\n" for k, v in made.items() if v is not None)
    return {"record_type": kind, "record_id": made["WARC-Record-ID"], "refers_to": made["WARC-Refers-To"],
            "header": f"{VERSION}\r\n{header}", "block": block}


def _id(kind: str, key: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE, f'{kind} {key}')}>"


def derive(header: str | None, block: bytes | None) -> tuple[dict, dict | None]:
    """The metadata record of a response, and its conversion to text if it holds text."""
    source, block = fields(header or ""), block or b""
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    status, _, rest = http.decode("latin-1").partition("\r\n")
    http_fields = fields(rest)
    content_type = field(http_fields, "Content-Type") or ""
    plain = content(payload, http_fields)
    key = field(source, "WARC-Record-ID") or f"{field(source, 'WARC-Target-URI')} {digest(block)}"
    about = {"source": source, "http": {"status": status or None, "headers": http_fields}}
    given = field(source, "WARC-Payload-Digest")
    about["payload"] = {"length": len(payload), "digest": given or digest(payload),
                        "digest_holds": _same_digest(payload, given) if given else None}
    kind = content_type.partition(";")[0].strip().lower()
    conversion = None
    if plain is not None and (kind.startswith("text/") or kind in ("", "application/xhtml+xml")):
        text = _decoded(plain, content_type)
        if kind in ("", "text/html", "application/xhtml+xml"):
            text, about["html"] = page(text)
        conversion = _record("conversion", source, key, "text/plain; charset=utf-8", text.encode("utf-8", "replace"),
                             _id("metadata", key))
    metadata = _record("metadata", source, key, "application/json",
                       json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"),
                       _id("conversion", key) if conversion else None)
    return metadata, conversion


def derivatives(responses: DataFrame, header: str = "header", block: str = "block",
                keep: list[str] | None = None) -> DataFrame:
    """Return the derived records of each response, as rows of their own.

    ``header`` holds a record's WARC header lines and ``block`` what follows
    them: the HTTP status line, headers and payload.  Each response gives a
    ``metadata`` record (JSON: all source headers, HTTP status and headers, the
    payload's length and digest and whether that digest holds, title, language
    and links) and, if its payload is text, a ``conversion`` record with the
    text.  Both refer to the source and to each other; their ids depend on the
    source alone, so reruns agree.  Target, date and warcinfo id are the source's.

    New columns: ``record_type, record_id, refers_to, header, block``; the columns
    in ``keep`` (default: all others) come with them.  A null or empty response
    gives a metadata record and an empty text.  Chunked, gzip and deflate
    payloads are decoded for the text, while lengths and digests are those of
    the stored bytes; a payload in another compression gives metadata only.
    """
    def compute(headers, blocks):
        made = [derive(*x) for x in zip(headers.to_pylist(), blocks.to_pylist())]
        return [m for m, _ in made], [c for _, c in made]

    names = ("record_type", "record_id", "refers_to", "header", "block")
    kept = [c for c in responses.columns if c.lower() not in names and (keep is None or c in keep)]
    made = with_computed(responses, [header, block], compute, f"__metadata {RECORD}, __conversion {RECORD}", kept)
    records = made.select(*map(column, kept), F.explode(F.array("__metadata", "__conversion")).alias("__record"))
    return (records.where("__record is not null")
            .select(*map(column, kept), *(F.col(f"__record.{n}").alias(n) for n in names)))


def record_bytes(header: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    return F.concat(F.encode(header, "UTF-8"), F.lit(b"\r\n"), block, F.lit(b"\r\n\r\n"))
