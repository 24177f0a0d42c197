"""Web archives: write pages as WARC records, and read archives of any size in parallel.

Every record is a gzip member of its own. A large file is cut into byte
ranges, and each task reads one: it looks for gzip magic, takes a candidate
for a record only if it decodes to a WARC header, and owns the records that
start inside its range, reading the last of them to its end.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.stored import stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 14
FILE_BYTES = 1 << 30
MAX_TASKS = 10_000
RECORDS = """path string, offset long, record_type string, record_id string, url string, refers_to string,
 payload_digest string, payload_bytes long, payload binary"""
NAMES = [part.split()[0] for part in RECORDS.split(",")]


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record holding an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'urn:page:unknown', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def find_repeats(pages: DataFrame, key: str, html: str, min_bytes: int) -> DataFrame:
    """Pages whose payload equals that of a page with a smaller id: (key, refers_to)."""
    payload = F.coalesce(html, F.lit(""))
    sums = pages.where(F.octet_length(payload) >= min_bytes).select(key, F.sha1(payload.cast("binary")).alias("sum"))
    sums = stored(sums, "payload-digests")
    firsts = sums.groupBy("sum").agg(F.min(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return sums.join(firsts, "sum").where(F.col(key) > F.col("refers_to")).select(key, "refers_to").distinct()


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder`` and return the files written: (path, records).

    Payloads are the html in UTF-8 (NULL: empty). Of equal payloads of at
    least ``min_bytes`` bytes, the one with the smallest key is a response
    and the others revisit it; rows that repeat a key are of the same type.
    Rows with a NULL key are left out. Only files in the returned list count:
    a task that was stopped may leave others behind.
    """
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html")).where("page_id IS NOT NULL")
    planned = pages.join(stored(find_repeats(pages, "page_id", "html", min_bytes), "revisits"), "page_id", "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        task = TaskContext.get()
        out, name, size, count, done = None, "", 0, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done):03d}.warc.gz"
                    out, size, count = system.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= FILE_BYTES:
                    out.close()
                    done, out = [*done, (name, count)], None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], ["path", "records"])

    return stored(planned.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records long"), "archive-files")


def parse(data: bytes) -> dict | None:
    """The fields of a decoded record; None if it isn't one."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        return None
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    size = fields.get("content-length", "")
    block = rest[: int(size)] if size.isdigit() else rest
    kind, given = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    out = {"record_type": kind, "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if kind == "revisit":
            sizes = [x.split(b":")[1].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            length = int(sizes[0]) if sizes and sizes[0].isdigit() else None
            return out | {"payload_digest": given or None, "payload_bytes": length, "payload": None}
    return out | {"payload_digest": digest(payload), "payload_bytes": len(payload), "payload": payload}


class Forward:
    """Reads a file from a position on, keeping what may still be needed, so that each byte is read once."""

    def __init__(self, source, size: int, start: int) -> None:
        self.source, self.size, self.first, self.held = source, size, start, b""
        source.seek(start)

    @property
    def end(self) -> int:
        return self.first + len(self.held)

    def read_on(self, keep: int) -> None:
        """Read further; bytes before ``keep`` are let go."""
        self.held = self.held[keep - self.first :] + self.source.read(min(READ_BYTES, self.size - self.end))
        self.first = keep

    def find(self, what: bytes, at: int) -> int:
        """The next position of ``what`` from ``at`` on, or -1."""
        while (found := self.held.find(what, at - self.first)) < 0:
            if self.end >= self.size:
                return -1
            at = max(at, self.end - len(what) + 1)
            self.read_on(at)
        return self.first + found


def read_member(file: Forward, start: int) -> tuple[dict | None, int]:
    """The record in the gzip member at ``start``, or None if there is none, and where the member ends."""
    packer, parts, at = zlib.decompressobj(31), [], start
    try:
        while not packer.eof and at < file.size:
            if at >= file.end:
                file.read_on(start)
            data = memoryview(file.held)[at - file.first :][:STEP_BYTES]
            parts.append(packer.decompress(data))
            at += len(data)
            if len(parts) == 1 and not b"WARC/".startswith(parts[0][:5]):
                return None, start
    except zlib.error:
        return None, start
    return (parse(b"".join(parts)), at - len(packer.unused_data)) if packer.eof else (None, start)


def read_range(source, size: int, start: int, end: int) -> Iterator[tuple[int, dict]]:
    """Records that start in [start, end) of a file of gzip members, with their offsets."""
    file, at = Forward(source, size, start), start
    while 0 <= (at := file.find(MAGIC, at)) < end:
        fields, after = read_member(file, at)
        if fields is None:
            at += 1
            continue
        yield at, fields
        at = after


def read(spark: SparkSession, paths: list[str], split_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """All records of gzipped archives, one row each; see ``RECORDS``.

    ``paths`` are files or folders. Damaged members are passed over up to the
    next record. A revisit has the digest and length of the payload it stands
    for. Without ``payloads`` that column is NULL.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n in ("offset", "payload_bytes") else pa.binary() if n == "payload" else pa.string()) for n in NAMES])
        for part in (row for b in batches for row in b.to_pylist()):
            system, name = fs.FileSystem.from_uri(part["path"])
            rows, held = [], 0
            with system.open_input_file(name) as source:
                for offset, fields in read_range(source, part["length"], part["start"], part["start"] + split_bytes):
                    held += len(fields["payload"] or b"") if payloads else 200
                    rows.append(fields | {"path": part["path"], "offset": offset} | ({} if payloads else {"payload": None}))
                    if held >= 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A range is a few bytes of description but much work, so each gets a task of its own.
    tasks = min(max(1, ranges.count()), MAX_TASKS)
    return ranges.repartition(tasks, "path", "start").mapInArrow(run, RECORDS)
