"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

An ARC file is a version block, which names the header fields of its records,
followed by records of one header line and a body of the declared length.  The
converter parses both header versions, synthesises what WARC asks for (record
ids, timestamps, types and payload digests) and writes repeated payloads once:
later copies become ``revisit`` records.

Archives are read whole, one per task at a time, as they are closed at a fixed
size when written.  Both plain and gzip-compressed files are read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REPEATED_BYTES = 1000  # shorter payloads are stored again every time
BATCH_BYTES = 8 << 20
RECORDS_PER_FILE = 10_000  # of WARC files, which are read whole
GZIP_LEVEL = "THREE"  # web pages: a third of the default level's time, files 5 % larger
VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
HTTP_END = re.compile(rb"\r?\n\r?\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = pa.schema([
    ("record_id", pa.string()), ("archive", pa.string()), ("record_type", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("ip_address", pa.string()),
    ("content_type", pa.string()), ("head", pa.binary()), ("payload", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
CAPTURE_DDL = ("record_id string, archive string, record_type string, target_uri string, "
               "date string, ip_address string, content_type string, head binary, "
               "payload binary, payload_bytes bigint, payload_digest string")

WARC_RECORD = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
    ("target_uri", pa.string()), ("date", pa.string()), ("head", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
WARC_RECORD_DDL = ("record_type string, record_id string, refers_to string, target_uri string, "
                   "date string, head binary, payload_bytes bigint, payload_digest string")


class _Unzipped(io.RawIOBase):
    """Content of a gzip file of one or many members, decompressed as it is read."""

    def __init__(self, data: bytes):
        self.data, self.at, self.inflater = memoryview(data), 0, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.inflater.eof:
                self.at -= len(self.inflater.unused_data)
                self.inflater = zlib.decompressobj(31)
            pending = self.inflater.unconsumed_tail
            if not pending:
                pending = self.data[self.at:self.at + (1 << 16)]
                self.at += len(pending)
            if not pending:
                return 0
            piece = self.inflater.decompress(pending, len(buffer))
            if piece:
                buffer[:len(piece)] = piece
                return len(piece)


def opened(content: bytes) -> io.BufferedIOBase:
    """A stream over an archive's content, unzipped where it is compressed."""
    if content[:2] == b"\x1f\x8b":
        return io.BufferedReader(_Unzipped(content), 1 << 16)
    return io.BytesIO(content)


def _next_line(stream: io.BufferedIOBase) -> bytes | None:
    """The next line that is not blank, or None at the end."""
    for line in iter(stream.readline, b""):
        if line.strip():
            return line.rstrip(b"\r\n")
    return None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Status line and headers with the blank line behind them, and the body."""
    end = HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def sha1_label(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_date(arc_date: str) -> str:
    """A 12- or 14-digit ARC timestamp in the form of WARC; the epoch if malformed."""
    digits = arc_date.ljust(14, "0") if len(arc_date) in (12, 14) and arc_date.isdigit() \
        else "19700101000000"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def _arc_header(line: bytes, fields: list[str], strict: bool) -> dict | None:
    """Fields of an ARC header line, or None if it has no length.

    A ``strict`` reading also asks for a URL and a full date, which tells headers from text.
    """
    text = line.decode("utf-8", "replace").strip("\r\n")
    names = VERSION_1 if text.startswith("filedesc://") else fields
    header = dict(zip(names, text.rsplit(" ", len(names) - 1)))
    if not re.fullmatch("[0-9]+", header.get("Archive-length", "")):
        return None
    whole = ":" in header["URL"] and re.fullmatch("[0-9]{12}(?:[0-9]{2})?", header.get("Archive-date", ""))
    return header if whole or not strict else None


def arc_captures(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file.

    Header fields follow the definition line of the version block, so version 1
    (5 fields) and version 2 (10 fields) are both understood.  Spaces in a URL
    are kept: the fields behind it are counted from the line's end.

    Where no header is found, reading goes on at the next line that is one for
    certain.  What was passed over, and a last record that is shorter than declared,
    is reported by a ``metadata`` record in its place.
    """
    stream = opened(content)
    fields, number, skipped = VERSION_1, 0, 0

    def record(kind: str, header: dict, head: bytes, payload: bytes) -> dict:
        nonlocal number
        number += 1
        return {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number - 1}')}",
            "archive": name, "record_type": kind, "target_uri": header.get("URL"),
            "date": warc_date(header.get("Archive-date", "")),
            "ip_address": header.get("IP-address"), "content_type": header.get("Content-type"),
            "head": head, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": sha1_label(payload)}

    def damage(what: str) -> dict:
        return record("metadata", {"Content-type": "text/plain"}, b"", f"{name}: {what}".encode())

    for line in iter(stream.readline, b""):
        if not skipped and not line.strip():
            continue
        header = _arc_header(line, fields, strict=skipped > 0)
        if header is None:
            skipped += len(line)
            continue
        if skipped:
            yield damage(f"{skipped} bytes without a record header")
            skipped = 0
        length = int(header["Archive-length"])
        block = stream.read(length)
        if line.startswith(b"filedesc://"):
            definition = [x.split() for x in block.decode("utf-8", "replace").split("\n")
                          if x.startswith("URL ")]
            fields = definition[0] if definition else fields
            yield record("warcinfo", header, b"", block)
        else:
            head, payload = split_http(block)
            yield record("response" if head else "resource", header, head, payload)
        if len(block) < length:
            yield damage(f"the record before lacks {length - len(block)} of {length} bytes")
    if skipped:
        yield damage(f"{skipped} bytes without a record header")


def _batches(records: Iterable[dict], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += size(record)
        if held >= BATCH_BYTES or len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content"))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files under ``path``, version blocks included."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _batches(arc_captures(name.as_py(), content.as_py()), CAPTURE,
                                    lambda r: len(r["payload"]))

    return _archives(spark, path).mapInArrow(parse, CAPTURE_DDL)


def header_value(head: Column, name: str) -> Column:
    """Value of an HTTP header field, or null where the head lacks it."""
    found = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def with_revisits(captures: DataFrame, prefer: Column | None = None,
                  least_bytes: int = LEAST_REPEATED_BYTES) -> DataFrame:
    """``captures`` with ``refers_to``: the record that holds the same payload.

    Among HTTP responses with equal payloads of at least ``least_bytes``, the one
    with the largest ``prefer`` (the latest, by default) keeps the payload, of
    equal ones that with the largest record id; the others become revisits of it.
    All other records have a null ``refers_to``.
    """
    rank = F.struct((F.col("date") if prefer is None else prefer).alias("first"), "record_id")
    repeated = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    kept = (captures.where(repeated).groupBy("payload_digest", "payload_bytes")
            .agg(F.max(rank)["record_id"].alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1").select("payload_digest", "payload_bytes", "kept"))
    joined = captures.join(kept, ["payload_digest", "payload_bytes"], "left")
    revisit = repeated & (F.col("kept") != F.col("record_id"))
    return joined.select(*captures.columns, F.when(revisit, F.col("kept")).alias("refers_to"))


def write_warc(captures: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write captures, with ``refers_to``, as gzip-compressed WARC 1.1 files under ``path``.

    A file holds at most ``records_per_file`` records.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def link(value: Column) -> Column:
        return F.concat(F.lit("<"), value, F.lit(">"))

    http = F.col("record_type").isin("response", "revisit")
    header = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        field("WARC-Record-ID", link(F.col("record_id"))),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-IP-Address", F.col("ip_address")),
        field("WARC-Payload-Digest", F.col("payload_digest")),
        # an extension field: revisits hold no payload to measure
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", link(F.col("refers_to"))),
                                 field("WARC-Profile", F.lit(REVISIT_PROFILE)))),
        field("Content-Type", F.when(http, "application/http; msgtype=response")
              .otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    record = F.concat(header.cast("binary"), block).cast("string")
    # a WARC record ends with two line breaks, which the text writer puts behind each row
    captures.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("zlib.compress.level", GZIP_LEVEL).option(
        "maxRecordsPerFile", records_per_file).text(path)


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, located by their declared lengths."""
    stream = opened(content)
    while (line := _next_line(stream)) is not None:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {line[:40]!r}")
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        head, payload = split_http(stream.read(int(header["content-length"])))
        revisit = header["warc-type"] == "revisit"
        digest = header.get("warc-payload-digest") if revisit else sha1_label(payload)
        yield {
            "record_type": header["warc-type"], "record_id": header["warc-record-id"].strip("<>"),
            "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
            "target_uri": header.get("warc-target-uri"), "date": header.get("warc-date"),
            "head": head,
            "payload_bytes": int(header["warc-payload-length"]) if revisit else len(payload),
            "payload_digest": base64.b32decode(digest.partition(":")[2]).hex()}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``; digests are hexadecimal SHA-1.

    Lengths and digests are those of the payload found in the file, and for
    revisits those of the payload they refer to.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(warc_records(content.as_py()), WARC_RECORD,
                                    lambda r: len(r["head"]))

    return _archives(spark, path).mapInArrow(parse, WARC_RECORD_DDL)
