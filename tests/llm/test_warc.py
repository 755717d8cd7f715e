import base64
import gzip
import hashlib
import json
import zlib

from clinispark.llm import warc

#: A made-up crawl response.
PAGE = ('<html lang="en"><title>A &amp; B</title><script>no()</script><body><p>One  <b>two</b><br>three'
        '<p>caf\xe9 <a href="/x?a=1&amp;b=2">link</a></body></html>')


def response(payload, kind="text/html; charset=latin-1", extra=""):
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
              f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest}\r\n")
    return header, f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n{extra}\r\n".encode() + payload


def test_linked_records(spark):
    rows = [(1, *response(PAGE.encode("latin-1")), "clash")]
    made = warc.derivatives(spark.createDataFrame(rows, "id int, header string, block binary, record_id string"))
    assert made.columns == ["id", "record_type", "record_id", "refers_to", "header", "block"]
    records = {r.record_type: r for r in made.collect()}
    text, about = records["conversion"], json.loads(records["metadata"].block)
    assert bytes(text.block).decode() == "One two\nthree\ncaf\xe9 link"
    assert about["html"] == {"title": "A & B", "language": "en", "links": ["/x?a=1&b=2"]}
    assert about["payload"]["digest_holds"] and about["http"]["status"] == "HTTP/1.1 200 OK"
    assert about["source"] == warc.fields(rows[0][1])
    for kind, other in (("conversion", "metadata"), ("metadata", "conversion")):
        header = warc.fields(records[kind].header)
        assert header["WARC-Refers-To"] == records[kind].refers_to == "<urn:uuid:1>"
        assert header["WARC-Concurrent-To"] == records[other].record_id
        assert header["WARC-Block-Digest"] == warc.digest(bytes(records[kind].block))
        assert header["WARC-Target-URI"] == "http://a.example/" and header["WARC-Date"] == "2024-01-01T00:00:00Z"
    written = made.where("record_type = 'conversion'").select(warc.record_bytes(made.header, made.block).alias("r"))
    head, _, rest = bytes(written.first().r).partition(b"\r\n\r\n")
    length = int(warc.fields(head.decode())["Content-Length"])
    assert rest[:length] == bytes(text.block) and rest[length:] == b"\r\n\r\n"


def test_odd_responses(spark):
    packed = response(gzip.compress(b"x"), extra="Content-Encoding: gzip\r\n")
    rows = [(1, None, None), (2, "", b""), (3, *response(b"\x00\x01", "image/png")), (4, *packed),
            (5, response(b"a")[0], response(b"other", "text/plain")[1]), (6, *response(b"<p " * 50_000))]
    got = {}
    for r in warc.derivatives(spark.createDataFrame(rows, "id int, header string, block binary")).collect():
        got.setdefault(r.id, {})[r.record_type] = bytes(r.block)
    assert [got[i].get("conversion") for i in range(1, 7)] == [b"", b"", None, b"x", b"other", b""]
    assert json.loads(got[5]["metadata"])["payload"]["digest_holds"] is False
    nothing = spark.createDataFrame([], "id int, header string, block binary")
    assert warc.derivatives(nothing).collect() == []


def test_text_of_encoded_bodies():
    page, raw = b"<p>Some text</p>" * 9, zlib.compressobj(wbits=-15)
    packed = gzip.compress(page[:64]) + gzip.compress(page[64:])
    chunked = b"".join(b"%X;x=1\r\n%s\r\n" % (len(p), p) for p in (packed[:30], packed[30:], b""))
    bodies = [(packed, "Content-Encoding: gzip\r\n"), (zlib.compress(page), "Content-Encoding: deflate\r\n"),
              (raw.compress(page) + raw.flush(), "Content-Encoding: deflate\r\n"),
              (b"90\r\n" + page + b"\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\n"),
              (chunked, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n"),
              (page, "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n")]  # decoded by the crawler
    for body, extra in bodies:
        metadata, text = warc.derive(*response(body, extra=extra))
        assert text["block"].decode() == "\n".join(["Some text"] * 9), extra
        assert json.loads(metadata["block"])["payload"] == {
            "length": len(body), "digest": warc.digest(body), "digest_holds": True}
    assert warc.derive(*response(b"?", extra="Content-Encoding: br\r\n"))[1] is None
