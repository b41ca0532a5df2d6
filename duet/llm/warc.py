"""Web archives: write pages as WARC records and read archives back, past any damage."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


MIN_REVISIT_BYTES = 100  # smaller payloads are stored again rather than referred to

RECORDS = (
    "path string, offset long, size long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string")

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_CHUNK = 1 << 16
_OUTPUT_BYTES = 4 << 20


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


# Records are written as rows of Spark's text format, which ends each with a separator.  That is one NUL byte
# here: the last byte of an empty gzip member, whose other bytes end the row.
_ROW_END = _gzip(b"")[:-1]


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, first: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    kind = "response" if first is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    header = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
              "WARC-Target-URI: " + re.sub(r"\s", "%20", url or ""), "Content-Type: application/http;msgtype=response",
              f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if first is not None:
        header += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return _gzip("\r\n".join([*header, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n") + _ROW_END


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one gzipped WARC record per row of ``(page_id, url, html)`` to archives below the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is stored as response and the others as revisits of it; repeated
    rows of that page are responses too.  Null html is an empty payload.
    """
    digested = (pages.select("page_id", "url", "html").withColumn("digest", F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256)))
    shared = (digested.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    marked = digested.join(shared, "digest", "left").withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256).to_pylist()
                made = [_record(r["page_id"], r["url"], r["html"], r["digest"], r["first"], date) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    (marked.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").text(path))


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends; raises ValueError if any check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(_VERSION, at) or head_end < 0:
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    header = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not header.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start = head_end + 4
    stop = start + int(header["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("content length does not lead to the record's end")
    block = data[start:stop]
    method, _, digest = header.get("warc-block-digest", "").partition(":")
    if method == "sha256" and hashlib.sha256(block).hexdigest() != digest.lower():
        raise ValueError("block digest differs")
    payload = block
    size = None
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    revisit = header.get("warc-type") == "revisit"
    named = header.get("warc-payload-digest", "").rpartition(":")[2]
    return {"record_type": header.get("warc-type"), "record_id": header.get("warc-record-id", "").strip("<>"),
            "target_uri": header.get("warc-target-uri"), "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": named if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": size if revisit else len(payload), "payload": None if revisit else payload}, stop + 4


def _vouched(data: bytes, at: int, end: int) -> bool:
    """Whether the record between ``at`` and ``end`` names a digest of its block that holds."""
    head, _, rest = data[at:end].partition(b"\r\n\r\n")
    named = re.search(rb"(?im)^warc-block-digest:\s*(sha1|sha256):(\S+)", head)
    if not named:
        return False
    digest = hashlib.new(named[1].decode().lower(), rest[:-4]).digest()
    return named[2].upper() in (base64.b32encode(digest).rstrip(b"="), digest.hex().upper().encode())


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member that starts at ``at``, where reading ended, and what is wrong with it.

    Of a damaged member, the content is what comes out before the error.
    """
    reader, parts, end = zlib.decompressobj(31), [], at
    while not reader.eof:
        chunk = data[end:end + _CHUNK]
        if not len(chunk):
            return b"".join(parts), end, "compressed member is cut short"
        before = reader.copy()
        try:
            parts.append(reader.decompress(chunk))
        except zlib.error as error:
            try:
                for i in range(len(chunk)):
                    parts.append(before.decompress(chunk[i:i + 1]))
                    end += 1
            except zlib.error:
                pass
            return b"".join(parts), end, str(error)
        end += len(chunk)
    return b"".join(parts), end - len(reader.unused_data), None


def _within(content: bytes, damaged: bool) -> tuple[list[dict], str | None]:
    """Intact records of a member's content, gaps between them, and the first problem.

    Content of a damaged member can be wrong anywhere, so there a record's digest must vouch for it.
    """
    rows, at, lost, problem, first = [], 0, None, None, None
    while at < len(content):
        try:
            record, end = _parse(content, at)
            if damaged and not _vouched(content, at, end):
                raise ValueError("no digest vouches for a record of a damaged member")
        except ValueError as error:
            if lost is None:
                lost, problem = at, str(error)
                first = first or problem
            later = content.find(_VERSION, at + 1)
            at = later if later >= 0 else len(content)
            continue
        if lost is not None:
            rows.append({"record_type": "gap", "problem": f"{problem} (bytes {lost} to {at} of the member's content)"})
            lost = None
        rows.append(record)
        at = end
    if lost is not None:
        rows.append({"record_type": "gap", "problem": f"{problem} (bytes {lost} to {at} of the member's content)"})
    return rows, first


def _at(data: bytes, view: memoryview, at: int) -> tuple[list[dict], int, str | None]:
    """Rows read at ``at``, where they end, and the error if the member that holds them is damaged."""
    if not data.startswith(_MEMBER, at):
        record, end = _parse(data, at)
        return [record], end, None
    content, end, error = _member(view, at)
    rows, problem = _within(content, error is not None)
    if (error or problem) and all(row["record_type"] == "gap" for row in rows):
        raise ValueError(error or problem)
    return rows, end, error


def salvage(data: bytes) -> Iterator[dict]:
    """All intact records of an archive, and one row of type ``gap`` for each stretch that had to be skipped.

    After a failed check the search goes on at the next gzip member or version
    line that holds an intact record; everything before it is quarantined.  A
    member may hold many records: those around a bad one are kept, and so are
    those before the place where a damaged member cannot be read any further.
    Its gap covers the whole member.
    """
    view, at, lost, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            records, end, error = _at(data, view, at)
        except ValueError as error:
            if lost is None:
                if data[at:at + 2] == b"\r\n":  # padding between plain records
                    at += 2
                    continue
                lost, problem = at, str(error)
            later = _START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "size": at - lost, "record_type": "gap", "problem": problem}
            lost = None
        for record in records:
            if error is None or record["record_type"] != "gap":
                yield {"offset": at, "size": end - at, **record}
        if error is None:
            at = end
            continue
        lost, problem = at, error
        later = _START.search(data, at + 1)
        at = later.start() if later else len(data)
    if lost is not None:
        yield {"offset": lost, "size": len(data) - lost, "record_type": "gap", "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of every WARC file below ``path``, plain or gzipped.

    Each row tells the file and the byte range it came from.  A revisit has no
    payload but the digest and size of the one it refers to.  ``problem`` says why
    a gap was skipped.  Files are read whole, so they must stay below 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"path": name.as_py(), **row})
                    size += len(row.get("payload") or b"") + 500
                    if size > _OUTPUT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
