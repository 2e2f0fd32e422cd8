"""WARC archives: a writer with de-duplicated payloads and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every member it
meets; after one that fails it searches for the next member that starts a
record (or the next version line, in uncompressed files), goes on from there,
and reports the bytes it skipped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
VERSION_LINE = re.compile(rb"WARC/1\.[0-9]\r\n")
BLOCK = 1 << 20

RECORDS = (
    "path string, position bigint, n_bytes bigint, problem string, record_type string, record_id string,"
    " refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary"
)


def digest_of(payload: bytes) -> str:
    """Payload digest as archives write it: SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record: a response, or a revisit of ``refers_to`` that leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri and "".join(f"%{ord(c):02X}" if c <= " " else c for c in uri),
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, record_id: Column, uri: Column, text: Column, refers_to: Column) -> DataFrame:
    """Write one archive per task below ``folder`` and return ``path, n_records, n_bytes`` of each.

    ``folder`` must be shared by all executors. A retried task writes another
    file; the returned list, stored in ``folder`` too, names only those of tasks
    that ended, so nothing is read twice. NULL texts are archived as empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            batch: pa.RecordBatch | None = first
            while batch is not None:
                for rid, target, body, earlier in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(gzip.compress(record(rid, target, (body or "").encode(), earlier), 1, mtime=0))
                n += batch.num_rows
                batch = next(batches, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "n_records": [n], "n_bytes": [size]})

    rows = pages.select(record_id.alias("id"), uri.alias("uri"), text.alias("text"), refers_to.alias("refers_to"))
    listed = f"{folder}/written"
    rows.mapInArrow(write, "path string, n_records bigint, n_bytes bigint").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


class _Window:
    """Part of an open file, read on demand; bytes before ``start`` are forgotten."""

    def __init__(self, stream, start: int = 0):
        self.stream, self.start, self.data, self.ended = stream, start, bytearray(), False

    def more(self) -> bool:
        block = b"" if self.ended else self.stream.read(BLOCK)
        self.data += block
        self.ended = not block
        return bool(block)

    def forget(self, position: int) -> None:
        del self.data[: position - self.start]
        self.start = position


def _member(window: _Window) -> tuple[bytes, int]:
    """The record at the window's start and the bytes it takes; ValueError if it is damaged."""
    while len(window.data) < len(VERSION) and window.more():
        pass
    if window.data.startswith(MEMBER):
        unzip, out, at = zlib.decompressobj(31), [], 0
        while not unzip.eof:
            if at == len(window.data) and not window.more():
                raise ValueError("member is cut off")
            try:
                out.append(unzip.decompress(memoryview(window.data)[at:].tobytes()))
            except zlib.error as e:
                raise ValueError(f"member cannot be decompressed: {e}") from e
            at = len(window.data)
            if len(out) == 1 and not out[0].startswith(VERSION[: len(out[0])]):
                raise ValueError("member holds no record")
        return b"".join(out), at - len(unzip.unused_data)
    if not window.data.startswith(VERSION):
        raise ValueError("no record starts here")
    while (end := window.data.find(b"\r\n\r\n")) < 0:
        if not window.more():
            raise ValueError("header is cut off")
    length = end + 4 + int(_fields(bytes(window.data[:end])).get("content-length", "x")) + 4
    while len(window.data) < length and window.more():
        pass
    return bytes(window.data[:length]), min(length, len(window.data))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes) -> dict:
    """Fields and payload of a record; ValueError if its length or digest is wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not VERSION_LINE.match(head):
        raise ValueError("version line is damaged")
    fields = _fields(head)
    length = int(fields.get("content-length", "x"))
    if not gap or rest[length:] != b"\r\n\r\n":
        raise ValueError("block does not end where its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    if not revisit and digest and digest != digest_of(payload):
        raise ValueError("payload does not match its digest")
    n = int(_fields(http).get("content-length", len(payload))) if revisit else len(payload)
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "uri": fields.get("warc-target-uri"), "payload_bytes": n, "payload_digest": digest or digest_of(payload), "payload": payload,
    }


def _next_start(window: _Window) -> bool:
    """Move the window past its first byte to where the next record may start; False at the end of the file."""
    at = 1
    while True:
        found = [i for mark in (MEMBER, VERSION) if (i := window.data.find(mark, at)) >= 0]
        if found:
            window.forget(window.start + min(found))
            return True
        at = max(1, len(window.data) - len(VERSION) + 1)
        if not window.more():
            window.forget(window.start + len(window.data))
            return False
        window.forget(window.start + at - 1)
        at = 1


def salvage(stream) -> Iterator[dict]:
    """Every intact record of an open archive, and a row with ``problem`` for every gap between them."""
    window, gap, problem = _Window(stream), None, ""
    while window.data or window.more():
        at = window.start
        try:
            data, length = _member(window)
            found = _parse(data)
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            _next_start(window)
            continue
        if gap is not None:
            yield {"position": gap, "n_bytes": at - gap, "problem": problem}
            gap = None
        window.forget(at + length)
        yield {"position": at, "n_bytes": length, **found}
    if gap is not None:
        yield {"position": gap, "n_bytes": window.start - gap, "problem": problem}


def read_archives(archives: DataFrame, path: str = "path", payloads: bool = True) -> DataFrame:
    """Records of the archives that column ``path`` names, with the columns of ``RECORDS``.

    Rows with a ``problem`` are gaps: ``n_bytes`` from ``position`` on were
    unreadable and are left out. Files are streamed record by record. NULL paths
    are skipped; a missing file is an error.
    """
    columns = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(name if "://" in name or name.startswith("file:") else f"file://{name}")
                rows, size = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for row in salvage(stream):
                        rows.append({"path": name} | row)
                        size += len(row.get("payload") or b"") if payloads else 300
                        if size > 8 * BLOCK:
                            yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in names} for r in rows], schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([{k: r.get(k) for k in names} for r in rows], schema)

    wanted = archives.select(F.col(path)).filter(F.col(path).isNotNull())
    return wanted.repartition(wanted.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, columns)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder``; see ``write_archives`` for what is returned.

    Of pages with equal payloads the one with the smallest id becomes the
    response, the others revisit it. A page without an id is always a response.
    Repeated rows of that smallest id are all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.filter("n > 1").select("digest", "first")
    page = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    earlier = F.when(F.col("first") < F.col("page_id"), page("first"))
    return write_archives(rows.join(firsts, "digest", "left"), folder, page("page_id"), F.col("url"), F.col("html"), earlier)


def archived_pages(archives: DataFrame) -> DataFrame:
    """What the archives written by ``archive_pages`` say about each page, read back without the payloads."""
    number = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1)
    as_id = lambda c: F.when(number(c) != "", number(c).cast("bigint"))
    records = read_archives(archives, payloads=False).filter("problem is null")
    return records.select(
        as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        as_id("refers_to").alias("refers_to"), "path", "position",
    )
