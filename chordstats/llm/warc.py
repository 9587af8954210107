"""Web pages as WARC archives, and archives as a table of record chunks.

Tasks write compressed archives to shared storage and read them back as rows of record id and
chunk number.  Payloads pass through both ways in chunks with a running digest, so a task never
holds more than one chunk of an oversized payload beside the row it came from.
"""

from __future__ import annotations

import gzip
import re
from contextlib import ExitStack
from datetime import datetime, timezone
from hashlib import sha1
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import binary_rows, stored, table
from chordstats.session import work_dir

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 28
#: Equal payloads from this size on are stored once.
LEAST_SHARED_BYTES = 1_000
_RECORD_ID = "urn:x-page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("chunk", pa.int64()), ("content", pa.binary()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()), ("last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.string())])
_CHUNK_COLUMNS = ("record_id string, chunk long, content binary, bytes_so_far long, digest_so_far string, last boolean, "
                  "record_type string, refers_to string")


def _storage(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a shared folder, on an executor."""
    uri = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", uri))
    return FileSystem.from_uri(uri)


def _head(fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def _record(page_id, url, payload, refers_to, date: str):
    """Pieces of one WARC record."""
    view, digest = memoryview(payload), sha1()
    for start in range(0, len(view), CHUNK_BYTES):
        digest.update(view[start:start + CHUNK_BYTES])
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"{_RECORD_ID}{name}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest.hexdigest()}",
    }
    if refers_to is not None:
        yield _head(fields | {"WARC-Refers-To": f"<{_RECORD_ID}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD,
                              "X-Payload-Length": len(view), "Content-Length": 0})
    else:
        yield _head(fields | {"Content-Type": "application/http; msgtype=response",
                              "Content-Length": len(_HTTP) + len(view)})
        yield _HTTP
        for start in range(0, len(view), CHUNK_BYTES):
            yield view[start:start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` and return the ``archive`` files.

    Of equal payloads of at least ``least_shared_bytes`` only that of the largest page_id is
    stored, and the others refer to it.  Null html is an empty payload.  A retried task writes
    new files, and only files of finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.cast("binary").alias("payload"),
                        F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= least_shared_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    records = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.expr("if(page_id <=> original, null, original)").alias("refers_to"))

    def write(batches):
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        context, name, out, size, number = TaskContext.get(), None, None, 0, 0
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in (0, 1, 3)]
            for page_id, url, refers_to, payload in zip(*columns, binary_rows(batch.column(2)), strict=True):
                if out is None:
                    name = f"{context.partitionId():06d}-{context.taskAttemptId():010d}-{number:04d}.warc.gz"
                    raw, size, number = storage.open_output_stream(f"{root}/{name}", compression=None), 0, number + 1
                    out = raw
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as record:
                    for piece in _record(page_id, url, payload, refers_to, date):
                        size += record.write(piece)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(records.mapInArrow(write, "archive string"), "archive_list")


def _identifier(field: str | None) -> str | None:
    return None if field is None else field.strip("<>")


def _skip_http_header(stream, left: int) -> int:
    """Read up to the end of an HTTP header; returns how many bytes of the record are left."""
    while left:
        line = stream.readline(left)
        left -= len(line)
        if not line.strip():
            break
    return left


def _read_records(stream):
    """Yield a row per chunk of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields, name = {}, None
        while (line := stream.readline()).strip():
            if line[:1] in b" \t" and name:  # a folded line goes on with the field before
                fields[name] += " " + line.decode(errors="replace").strip()
                continue
            name, _, value = line.decode(errors="replace").partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
        left, kind = int(fields["content-length"]), fields["warc-type"]
        row = {"record_id": _identifier(fields["warc-record-id"]), "chunk": 0, "content": None, "last": True,
               "record_type": kind, "refers_to": _identifier(fields.get("warc-refers-to"))}
        if kind == "revisit":
            while left and (skipped := stream.read(min(left, CHUNK_BYTES))):
                left -= len(skipped)
            size = fields.get("x-payload-length")
            yield row | {"bytes_so_far": None if size is None else int(size),
                         "digest_so_far": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
            continue
        if fields.get("content-type", "").lower().startswith("application/http"):
            left = _skip_http_header(stream, left)
        digest, done = sha1(), 0
        while left or not row["chunk"]:
            content = stream.read(min(left, CHUNK_BYTES))
            if left and not content:
                raise EOFError("the archive ends within a record")
            left -= len(content)
            done += len(content)
            digest.update(content)
            yield row | {"content": content, "bytes_so_far": done, "digest_so_far": digest.hexdigest(), "last": not left}
            row["chunk"] += 1


def read_archives(archives: DataFrame) -> DataFrame:
    """Chunks of all records: ``record_id, chunk, content``, and length and SHA-1 digest so far.

    ``archives`` lists files of any origin, compressed or not.  ``record_type`` and ``refers_to`` are as
    the records state them.  Of requests and responses over HTTP the content begins after the header.
    A record's row marked ``last`` carries the figures of the whole payload.  Revisits have one
    row without content, with the figures of the payload they refer to, as far as the record has them.
    """
    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, name = _storage(path)
                with ExitStack() as files:
                    raw = files.enter_context(storage.open_input_stream(name, compression=None))
                    stream = files.enter_context(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else BufferedReader(raw))
                    rows, size = [], 0
                    for row in _read_records(stream):
                        rows.append(row)
                        size += len(row["content"] or b"") + 200
                        if size >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _CHUNKS)

    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(read, _CHUNK_COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and describe each one from what the archives hold."""
    archives = write_archives(table(spark, data_dir, "pages"), work_dir(spark, "warc"))

    def page(record: str):
        return F.regexp_extract(record, "^" + _RECORD_ID + "(-?[0-9]*)$", 1).try_cast("long")

    return read_archives(archives).where("last").select(
        page("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
