"""Web pages as WARC archives, and archives as tables of record chunks.

Tasks write and read archives as streams through `pyarrow.fs`.  Reading gives a
row per chunk of a payload, with the record's id, the chunk's number and the digest
of the payload so far, so no record is ever held whole.  Of equal payloads one is
stored; the other records refer to it.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored.
SHARED_BYTES = 1000
CHUNK_BYTES = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "page_id long, record_type string, refers_to long, chunk int, data binary, "
    "bytes_so_far long, sha1_so_far string, last boolean"
)


def _record_id(page_id: int | None) -> str:
    """The page's id as a UUID; without one, a random UUID, which is no page's id."""
    number = uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % 2**128)
    return f"<urn:uuid:{number}>"


def _page_id(record_id: str) -> int | None:
    n = uuid.UUID(record_id[len("<urn:uuid:") : -1]).int
    n = n - 2**128 if n >= 2**127 else n
    return n if -(2**63) <= n < 2**63 else None


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Adds `refers_to`: of pages whose payloads are equal and have at least
    `SHARED_BYTES` bytes, the page with the largest id stores the payload (null)
    and the others name it.

    Only ids and digests are grouped, so a payload that very many pages share is
    one row per task before the shuffle.
    """
    pages = pages.withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    )
    small = pages.select("page_id", "digest", "size").where(F.col("size") >= SHARED_BYTES)
    keepers = (
        small.groupBy("digest", "size")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = small.join(keepers, ["digest", "size"]).where("page_id <> refers_to")
    once = revisits.select("page_id", "digest", "refers_to").distinct()
    return pages.join(once, ["page_id", "digest"], "left").drop("digest", "size")


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        # Every attempt of a task writes a file of its own; only files that the
        # finished tasks name are ever read.
        name = f"{uuid.uuid4().hex}.warc.gz"
        rows = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as raw:
            with gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0) as out:
                for batch in batches:
                    for i in range(batch.num_rows):
                        _write_record(out, date, *(batch[c][i] for c in range(4)))
                    rows += batch.num_rows
        yield pa.RecordBatch.from_pydict({"file": [name], "records": [rows]})

    return write


def _write_record(out, date: str, page_id, url, payload, refers_to) -> None:
    body = memoryview(payload.as_buffer())
    target = quote(url.as_py() or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")
    revisit = refers_to.is_valid
    http = HTTP_HEAD.format(len(body)).encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(page_id.as_py())}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(body))}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: {_record_id(refers_to.as_py())}",
            f"WARC-Profile: {REVISIT_PROFILE}",
        ]
    out.write("\r\n".join(head).encode() + b"\r\n\r\n" + http)
    if not revisit:
        for at in range(0, len(body), CHUNK_BYTES):
            out.write(body[at : at + CHUNK_BYTES])
    out.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of `page_id, url, payload` to archives in `folder`,
    one for each task; returns their names as `file`, with the number of `records`.

    `folder` must be on storage that all executors share.  Null payloads are
    empty, a null url becomes `about:blank`, and a null `page_id` comes back as null.
    Repeated rows are stored each on their own.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = mark_revisits(
        pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"),
            F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
        )
    ).select("page_id", "url", "payload", "refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows.mapInArrow(_writer(folder, date), "file string, records long")
    listing = posixpath.join(folder, "archives")
    written.write.parquet(listing)
    return pages.sparkSession.read.schema("file string, records long").parquet(listing)


def _records(stream) -> Iterator[dict]:
    """The chunk rows of one archive, in order."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should start here: {line[:80]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        left, size = int(head["content-length"]), 0
        while left and (line := stream.readline()):
            left -= len(line)
            if line == b"\r\n":
                break
            if line.lower().startswith(b"content-length:"):
                size = int(line.partition(b":")[2])
        if head["warc-type"] == "revisit":
            yield {
                "page_id": _page_id(head["warc-record-id"]), "record_type": "revisit",
                "refers_to": _page_id(head["warc-refers-to"]), "chunk": 0, "data": b"",
                "bytes_so_far": size, "last": True,
                "sha1_so_far": head["warc-payload-digest"].removeprefix("sha1:"),
            }
            stream.read(left + 4)
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise ValueError("the archive ends within a record")
            left -= len(data)
            done += len(data)
            digest.update(data)
            yield {
                "page_id": _page_id(head["warc-record-id"]), "record_type": head["warc-type"],
                "refers_to": None, "chunk": number, "data": data,
                "bytes_so_far": done, "sha1_so_far": digest.hexdigest(), "last": not left,
            }
            number += 1
            if not left:
                break
        stream.read(4)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The payloads in the archives that `archives.file` names, as chunk rows:
    `page_id, record_type, refers_to, chunk, data, bytes_so_far, sha1_so_far, last`.

    An empty payload has one empty chunk.  So has a revisit, with the size and digest
    of the payload that it refers to.  Every archive is read by a task of its own.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("chunk", pa.int32()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
        ("sha1_so_far", pa.string()), ("last", pa.bool_()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw:
                    held, size = [], 0
                    for row in _records(gzip.GzipFile(fileobj=raw)):
                        held.append(row)
                        size += len(row["data"])
                        if size >= 4 * CHUNK_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema)

    files = archives.select("file")
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, CHUNKS)


def record_payloads(chunks: DataFrame) -> DataFrame:
    """`page_id, payload_bytes, payload_digest, record_type, refers_to` of every
    record, where a revisit has the size and digest of the payload it refers to."""
    return chunks.where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"),
        F.col("sha1_so_far").alias("payload_digest"), "record_type", "refers_to",
    )
