"""ARC files of both versions, made for the test, converted to WARC and read back."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from marquee.llm.archives import (arc_captures, header_value, read_arc, read_warc, warc_date,
                                  with_revisits, write_warc)

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def http(body: bytes, number: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + body


def arc(version: int, blocks: list[tuple[str, bytes]]) -> bytes:
    about = f"{version} 0 test\n{V1 if version == 1 else V2}\n".encode()
    parts = [f"filedesc://t.arc 0.0.0.0 20020101000000 text/plain {len(about)}\n".encode() + about]
    extra = " 200 - - 0 t.arc" if version == 2 else ""
    parts += [f"{url} 1.2.3.4 200201020304{'' if version == 1 else '05'} text/html{extra} {len(b)}\n".encode() + b
              for url, b in blocks]
    return b"\n".join(parts) + b"\n"


def test_conversion_round_trip(spark, scratch_dir):
    big, odd = b"same\n\nWARC/1.1\r\n\r\n" * 100, bytes(range(256)) * 5
    first = arc(1, [("http://a/x y", http(big, 1)), ("http://b", http(b"", 2)), ("dns:c", b"plain"),
                    ("http://d", http(odd, 3))])
    second = arc(2, [("http://e", http(big, 4)), ("http://f", http(b"tiny", 5)), ("http://g", http(b"tiny", 6)),
                     ("http://h", http(big, 0))])
    source = os.path.join(scratch_dir, "arc")
    os.mkdir(source)
    for name, content in (("one.arc", first), ("two.arc.gz", gzip.compress(second[:400]) + gzip.compress(second[400:]))):
        with open(os.path.join(source, name), "wb") as file:
            file.write(content)
    captures = with_revisits(read_arc(spark, source), header_value(F.col("head"), "X-Number").cast("int"))
    target = os.path.join(scratch_dir, "warc")
    write_warc(captures, target, records_per_file=3)
    rows = read_warc(spark, target).withColumn("n", header_value(F.col("head"), "x-number").cast("int")).collect()
    kinds = sorted(r.record_type for r in rows)
    assert kinds == ["resource"] + ["response"] * 5 + ["revisit"] * 2 + ["warcinfo"] * 2
    by_number = {r.n: r for r in rows if r.n is not None}
    kept = by_number[4]
    assert kept.record_type == "response"
    for n, body in ((0, big), (1, big), (2, b""), (3, odd), (4, big), (5, b"tiny"), (6, b"tiny")):
        row = by_number[n]
        assert row.payload_bytes == len(body) and row.payload_digest == hashlib.sha1(body).hexdigest()
        assert row.refers_to == (kept.record_id if n in (0, 1) else None)
    assert by_number[1].target_uri == "http://a/x y" and by_number[1].date == "2002-01-02T03:04:00Z"
    assert by_number[4].date == "2002-01-02T03:04:05Z"
    assert len({r.record_id for r in rows}) == len(rows)


def test_reading_goes_on_behind_damage():
    """Archives whose damage is made for the test: a header without length, lost bytes, a cut end."""
    pages = [("http://a", http(b"one", 1)), ("http://b", http(b"a b c d 7\nmore\n\n", 2)), ("http://c", http(b"last", 3))]
    content = arc(1, pages)
    whole = [r["target_uri"] for r in arc_captures("t", content)]
    assert whole[1:] == ["http://a", "http://b", "http://c"]

    length = b" %d\n" % len(pages[1][1])
    no_length = content.replace(b"text/html" + length, b"text/html ?\n")
    assert no_length != content
    found = list(arc_captures("t", no_length))
    assert [r["record_type"] for r in found] == ["warcinfo", "response", "metadata", "response"]
    assert found[-1]["target_uri"] == "http://c" and found[-1]["payload"] == b"last"
    lost = no_length.index(b"http://c") - no_length.index(b"http://b")
    assert found[2]["payload"] == b"t: %d bytes without a record header" % lost

    cut = list(arc_captures("t", content[:-3]))
    assert cut[-2]["payload"] == b"la" and cut[-1]["record_type"] == "metadata"
    assert b"lacks 2 of" in cut[-1]["payload"]
    tail = list(arc_captures("t", content + b"\nno length here\n"))
    assert len(tail) == len(whole) + 1 and tail[-1]["record_type"] == "metadata"
    assert len({r["record_id"] for r in tail}) == len(tail)
    assert list(arc_captures("t", b"")) == []
    assert warc_date("2002") == "1970-01-01T00:00:00Z"
