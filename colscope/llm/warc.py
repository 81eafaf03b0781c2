"""Write web pages to WARC archives and read archives back in chunks."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smallest payload that is stored once for all pages that share it.
MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 16
#: An archive is closed, and the next one begun, after this many bytes.
ARCHIVE_BYTES = 1 << 28
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_SCHEMA = (
    "record_id string, page_id {}, record_type string, target_uri string, refers_to {}, payload_bytes long, "
    "chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, last boolean"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it; ``file:/x`` and ``file:///x`` are the same."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Decide for each page whether its record holds the payload or revisits another page's.

    Adds ``payload_digest`` (hex SHA-1), ``payload_bytes`` and ``refers_to`` (null for a
    response).  Only digests are grouped; each page's own text moves once, to its group.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "utf-8")
    known = pages.select(
        "page_id", "url", "html", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes")
    )
    large = known.where(F.col("payload_bytes") >= min_revisit_bytes)
    holders = large.groupBy("payload_digest").agg(F.max("page_id").alias("holder"))
    placed = known.join(holders, "payload_digest", "left")
    return placed.withColumn("refers_to", F.when(F.col("page_id") < F.col("holder"), F.col("holder"))).drop("holder")


def _header(row: dict) -> bytes:
    """The header lines of a page's record, ended by an empty line."""
    revisit = row["refers_to"] is not None
    uri = re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), row["url"] or "about:blank")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        "WARC-Date: 2000-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{row['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(_HTTP) + (0 if revisit else row['payload_bytes'])}",
        f"X-Payload-Length: {row['payload_bytes']}",
    ]
    if row["page_id"] is not None:
        lines.append(f"X-Page-ID: {row['page_id']}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"X-Refers-To-Page-ID: {row['refers_to']}")
    return "\r\n".join([*lines, "", ""]).encode()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one WARC record per page to new files in ``folder``; returns ``path, records, bytes`` per file.

    Each record is compressed on its own, so that readers can start at any of them.
    ``folder`` must be storage that all executors reach.  Every attempt of a task writes
    files with names of their own and only the files of the attempt that succeeded are
    returned, so a lost executor leaves no record missing or doubled; read the archives
    that are listed, not the folder.
    """

    def run(batches):
        system, place = _open(folder)
        out, path, records, size = None, None, 0, 0
        done = []
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch.column(name)[n].as_py() for name in ("page_id", "url", "refers_to", "payload_digest", "payload_bytes")}
                if out is None:
                    path, records, size = f"{place}/{uuid.uuid4()}.warc.gz", 0, 0
                    system.create_dir(place, recursive=True)
                    out = system.open_output_stream(path)
                body = b"" if row["refers_to"] is not None else batch.column("html")[n].as_buffer() or b""
                with gzip.GzipFile(fileobj=out, mode="wb", filename="", compresslevel=1) as record:
                    record.write(_header(row) + _HTTP)
                    view = memoryview(body)
                    for at in range(0, len(view), CHUNK_BYTES):
                        record.write(view[at : at + CHUNK_BYTES])
                    record.write(b"\r\n\r\n")
                records, size = records + 1, out.tell()
                if size >= archive_bytes:
                    out.close()
                    out = None
                    done.append((path, records, size))
        if out is not None:
            out.close()
            done.append((path, records, size))
        yield pa.RecordBatch.from_pylist(
            [{"path": p, "records": r, "bytes": b} for p, r, b in done],
            pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]),
        )

    written = plan_records(pages).mapInArrow(run, "path string, records long, bytes long")
    prefix = "" if "://" not in re.sub(r"^file:/+", "/", folder) else folder.split("://")[0] + "://"
    return written.withColumn("path", F.concat(F.lit(prefix), "path"))


def _records(stream):
    """Yield the headers of each record of an archive and a function that reads its block piece by piece."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode()
        left = int(headers["content-length"])

        def piece(size: int) -> bytes:
            nonlocal left
            data = stream.read(min(size, left))
            if left and not data:
                raise ValueError("the archive ends within a record")
            left -= len(data)
            return data

        yield headers, piece
        while left:
            piece(CHUNK_BYTES)


def _after_http_head(piece) -> bytes:
    """Read past the HTTP headers; returns the start of the payload read with them."""
    data = b""
    while b"\r\n\r\n" not in data:
        if not (more := piece(256)):
            return b""
        data += more
    return data.split(b"\r\n\r\n", 1)[1]


def read_chunks(archives: DataFrame, page_type: str = "bigint", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all ``archives`` (``path``) as a table of chunks.

    Each row holds ``chunk_bytes`` bytes of a payload (the last one fewer), numbered from
    0 by ``chunk_no``, with the length and the SHA-1 of the payload up to and including
    it.  The row marked ``last`` thus carries the digest of the whole payload, and no
    record is ever held in memory whole.  Empty payloads and revisits have one empty
    chunk; a revisit carries the digest and the length that its header states.
    """
    number = pa.int64() if page_type == "bigint" else pa.int32() if page_type == "int" else pa.string()
    schema = pa.schema(
        [("record_id", pa.string()), ("page_id", number), ("record_type", pa.string()), ("target_uri", pa.string()),
         ("refers_to", number), ("payload_bytes", pa.int64()), ("chunk_no", pa.int64()), ("chunk", pa.binary()),
         ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())]
    )
    to_page = str if number == pa.string() else int

    def chunks(headers, piece):
        revisit = headers["warc-type"] == "revisit"
        page, refers = headers.get("x-page-id"), headers.get("x-refers-to-page-id")
        row = {
            "record_id": headers["warc-record-id"].strip("<>"),
            "page_id": None if page is None else to_page(page),
            "record_type": headers["warc-type"],
            "target_uri": headers.get("warc-target-uri"),
            "refers_to": None if refers is None else to_page(refers),
            "payload_bytes": int(headers["x-payload-length"]),
        }
        if revisit:
            digest = headers["warc-payload-digest"].removeprefix("sha1:")
            yield row | {"chunk_no": 0, "chunk": b"", "bytes_so_far": row["payload_bytes"], "digest_so_far": digest, "last": True}
            return
        digest, total, ahead, number = hashlib.sha1(), 0, _after_http_head(piece), 0
        while True:
            while len(ahead) <= chunk_bytes and (more := piece(chunk_bytes)):
                ahead += more
            chunk, ahead = ahead[:chunk_bytes], ahead[chunk_bytes:]
            digest.update(chunk)
            total += len(chunk)
            yield row | {"chunk_no": number, "chunk": chunk, "bytes_so_far": total, "digest_so_far": digest.hexdigest(), "last": not ahead}
            if not ahead:
                return
            number += 1

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = _open(path)
                with system.open_input_stream(place, buffer_size=1 << 20) as raw:
                    for headers, piece in _records(_Lines(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw)):
                        for row in chunks(headers, piece):
                            held.append(row)
                            size += len(row["chunk"]) + 200
                            if size >= 1 << 22:
                                yield pa.RecordBatch.from_pylist(held, schema)
                                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("path").mapInArrow(run, CHUNK_SCHEMA.format(page_type, page_type))


class _Lines:
    """Read lines and byte counts from a stream that only reads byte counts."""

    def __init__(self, stream):
        self.stream, self.ahead = stream, b""

    def readline(self) -> bytes:
        while (end := self.ahead.find(b"\n")) < 0:
            if not (more := self.stream.read(CHUNK_BYTES)):
                break
            self.ahead += more
        end = end + 1 if end >= 0 else len(self.ahead)
        line, self.ahead = self.ahead[:end], self.ahead[end:]
        return line

    def read(self, size: int) -> bytes:
        if not self.ahead:
            self.ahead = self.stream.read(max(size, CHUNK_BYTES))
        data, self.ahead = self.ahead[:size], self.ahead[size:]
        return data
