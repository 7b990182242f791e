"""WARC archives of web pages: written by Spark tasks, read from byte ranges.

Each record is a gzip member of its own, so reading can start anywhere.  A task looks in its
range for the gzip magic and decodes what follows; only a member that begins with a WARC
header is a record.  A record belongs to the range in which it starts, and is read to its
end even if that lies in the next range.

Pages with equal payloads are stored once: the page with the largest id keeps the payload,
the others become ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.files import create, opened
from tidepool.llm.store import saved

MAGIC = b"\x1f\x8b\x08"
RANGE = 32 << 20
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of an HTTP response, or of a revisit if it refers to another page."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    if url is not None:  # control characters would end the header line
        fields["WARC-Target-URI"] = "".join(f"%{ord(c):02X}" if c < " " else c for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)`` below ``folder``; returns ``(path, length)`` per file.

    The payload is ``html`` in UTF-8; null counts as empty.  Payloads under ``min_revisit_bytes``
    are never replaced by a revisit.  Rows that repeat the largest id of a payload are
    responses, all of them.  A page without an id is a response unless one with an id has its payload.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    own = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"),
                       F.sha1(html.cast("binary")).alias("digest"))
    repeated = saved(own.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                     .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    rows = own.join(repeated, "digest", "left").select("page_id", "url", "html", other.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            for page_id, url, text, refers_to in zip(*batch.columns):
                if file is None:
                    path, file = create(folder, ".warc.gz")
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = record(page_id.as_py(), url.as_py(), text.as_py().encode(), refers_to.as_py(), date)
                file.write(pack.compress(data) + pack.flush())
        if file is not None:
            length = file.tell()
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "length": length}])

    return saved(rows.mapInArrow(run, "path string, length bigint"), "warc-files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length)`` of the archives in a folder of any file system that Spark reads."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true")
            .load(folder).select("path", "length"))


class Ahead:
    """A file's bytes from some place on, each read once; what lies before the place in use is dropped."""

    def __init__(self, file: pa.NativeFile, start: int):
        file.seek(start)
        self.file, self.first, self.held = file, start, bytearray()

    def read(self, at: int, n: int = 16_384) -> bytes:
        """Up to ``n`` bytes from ``at``; none at the end of the file."""
        while len(self.held) < at - self.first + n and (more := self.file.read(CHUNK)):
            self.held += more
        return bytes(self.held[at - self.first:at - self.first + n])

    def drop(self, before: int) -> None:
        if before - self.first >= CHUNK:
            del self.held[:before - self.first]
            self.first = before


def _member(ahead: Ahead, at: int) -> tuple[bytes, int] | None:
    """The WARC record that starts at ``at`` and the place of its end; None if there is none."""
    unpack, parts, size = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        raw = ahead.read(at)
        if not raw:
            return None
        at += len(raw)
        try:
            parts.append(unpack.decompress(raw))
        except zlib.error:
            return None
        size += len(parts[-1])
        if size >= 7 and not b"".join(parts[:2]).startswith(b"WARC/1."):
            return None
    return b"".join(parts), at - len(unpack.unused_data)


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start from ``start`` up to ``end``."""
    at, ahead = start, Ahead(file, start)
    while at < end:
        ahead.drop(at)
        some = ahead.read(at)
        found = some.find(MAGIC)
        if found < 0:
            at += max(len(some) - len(MAGIC) + 1, 1)
        elif at + found < end:
            member = _member(ahead, at + found)
            if member is not None:
                yield member[0]
            at = member[1] if member else at + found + 1
        else:
            return


def header_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header.  Names are lower-cased, values may be continued on lines
    that start with white space, and bytes that are not UTF-8 are replaced."""
    fields, name = {}, None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parsed(data: bytes) -> dict:
    """The fields of ``RECORDS`` and the payload (None for a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    if fields.get("content-length", "").isdigit():
        block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = header_fields(http).get("content-length", "")
    page = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")).lstrip("-").isdigit() else None
    revisit = fields.get("warc-type") == "revisit"
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
            "refers_to": page("warc-refers-to"), "payload_bytes": int(size) if revisit and size.isdigit() else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload": None if revisit else payload}


def read_warc(files: DataFrame, range_bytes: int = RANGE, with_payload: bool = False) -> DataFrame:
    """The records of ``files(path, length)``, one row each; with ``payload`` if asked for.

    Length and digest of a response are those of the payload read; a revisit has them from
    its header.  Bytes that are no WARC record are skipped.
    """
    schema = RECORDS + ", payload binary" * with_payload
    names = [c.split()[0] for c in schema.split(", ")]
    types = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                       for n, t in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with opened(part["path"]) as file:
                    for data in records_in_range(file, part["start"], part["end"]):
                        row = parsed(data)
                        rows.append({n: row[n] for n in names})
                        held += len(data)
                        if len(rows) >= 5_000 or with_payload and held > RANGE:
                            yield pa.RecordBatch.from_pylist(rows, schema=types)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=types)

    last = F.greatest(F.col("length") - 1, F.lit(0))
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(range_bytes).cast("bigint"))).alias("start"))
    ranges = saved(ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")), "warc-ranges")
    return ranges.repartition(max(ranges.count(), 1), "path", "start").mapInArrow(run, schema)
