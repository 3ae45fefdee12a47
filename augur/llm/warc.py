"""Write pages to WARC archives and read archives of any size in parallel.

Archives hold one gzip member per record. Of pages with the same payload only one is
stored; the others are revisit records that refer to it.

The reader cuts archives into byte ranges. A task looks for the gzip magic from the start
of its range, accepts a candidate only if it decodes to a WARC header and is followed by
another member or the end of the file, and then goes from member to member. It owns
the records that start inside its range, so every record is read exactly once, however the
ranges fall.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.core.session import work_dir
from augur.llm.frames import map_batches, pick, stored
from augur.sources.tables import read_table

SPLIT_BYTES = 16 << 20
CHUNK_BYTES = 1 << 16
BATCH_BYTES = 16 << 20
MAGIC = b"\x1f\x8b\x08"
COMPRESSION = 4
RECORD = "<urn:x-page:{}>"
FIELDS = ["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "path", "position"]


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a plain path; Hadoop's ``file:/x`` counts too."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def record_bytes(key: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A compressed response record, or a revisit record without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {RECORD.format(key)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {RECORD.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the written archives (path, bytes, records).

    Of pages with equal payloads of ``least_revisit_bytes`` or more, that with the smallest
    key is a response, the others revisit it. A null page is empty. Repeated rows with one key
    are all written, as responses if theirs is the smallest key. Other columns are ignored.
    ``folder`` must be reachable from all executors. A task that is run again writes a
    new file; only files of finished tasks are returned.
    """
    pages = pick(pages, key=key, url=url, html=html).withColumn("html", F.coalesce("html", F.lit("")))
    digests = pages.where(F.octet_length("html") >= least_revisit_bytes).select("key", F.sha1("html").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    revisits = digests.join(first, "digest").where("key > first").select("key", "first").distinct()

    def to_files(batches):
        context = TaskContext.get()
        store, root = open_folder(folder)
        path = f"{root}/part-{context.partitionId():06}-{context.taskAttemptId()}.warc.gz"
        size = records = 0
        out = None
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for row in batch.to_pylist():
                refers_to = None if row["first"] is None else str(row["first"])
                name = "" if row["key"] is None else str(row["key"])
                data = record_bytes(name, row["url"], row["html"].encode(), refers_to, date)
                out.write(data)
                size, records = size + len(data), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{os.path.basename(path)}"], "bytes": [size],
                                              "records": [records]})

    return stored(map_batches(pages.join(revisits, "key", "left"), to_files, "path string, bytes long, records long"),
                  "archives")


class _Source:
    """A file read forward in chunks from a given position."""

    def __init__(self, file, position: int):
        self.file, self.position, self.data = file, position, b""
        file.seek(position)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK_BYTES)
        self.data += chunk
        return bool(chunk)

    def drop(self, n: int) -> None:
        self.data, self.position = self.data[n:], self.position + n


def _member(source: _Source) -> tuple[bytes, int] | None:
    """Content and compressed size of the gzip member at the source's position if it is a record."""
    unpacker, content, used, checked = zlib.decompressobj(31), [], 0, False
    try:
        while not unpacker.eof:
            if used >= len(source.data) and not source.more():
                return None
            content.append(unpacker.decompress(source.data[used:]))
            used = len(source.data)
            if not checked and sum(map(len, content)) >= 5:
                checked = True
                if not b"".join(content).startswith(b"WARC/"):
                    return None
    except zlib.error:
        return None
    size = used - len(unpacker.unused_data)
    while len(source.data) < size + len(MAGIC) and source.more():
        pass
    following = source.data[size:size + len(MAGIC)]
    return (b"".join(content), size) if checked and following in (b"", MAGIC) else None


def range_records(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and content of each record that starts in [start, end); skips damaged ones."""
    source = _Source(file, start)
    while source.position < end:
        at = source.data.find(MAGIC)
        if at < 0:
            source.drop(max(len(source.data) - len(MAGIC) + 1, 0))
            if not source.more():
                return
        elif at:
            source.drop(at)
        elif found := _member(source):
            yield source.position, found[0]
            source.drop(found[1])
        else:
            source.drop(1)


def parse_record(content: bytes) -> dict:
    """Fields of a record; the payload's size and digest are measured where it is stored."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    out = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"), "payload": payload}
    if out["record_type"] == "revisit":
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return out | {"payload": None, "payload_bytes": int(sizes[0]) if sizes else None,
                      "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]}
    return out | {"payload_bytes": len(payload),
                  "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Records of archives given as rows (path, bytes), in ranges of ``split_bytes``.

    Returns a row per record with its headers, the size and digest of its payload, its
    place in the archive and, if asked for, the payload. Bytes that are not part of a
    whole record are skipped. Empty archives have no rows.
    """
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes"),
                                                          F.lit(split_bytes).cast("long"))).alias("start"))
    tasks = max(int(ranges.count()), 1)
    ranges = ranges.repartition(tasks)
    names = [*FIELDS, *["payload"] * payloads]

    def to_records(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_folder(row["path"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for position, content in range_records(file, row["start"], row["start"] + split_bytes):
                        rows.append(parse_record(content) | {"path": row["path"], "position": position})
                        size += len(content)
                        if size > BATCH_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"payload_bytes": pa.int64(), "position": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
    sql = {"payload_bytes": "long", "position": "long", "payload": "binary"}
    return map_batches(ranges, to_records, ", ".join(f"{n} {sql.get(n, 'string')}" for n in names))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record."""
    archives = write_archives(read_table(spark, folder, "pages"), work_dir(spark, f"warc/{uuid.uuid4().hex}"))
    page = F.regexp_extract("record_id", r":([^:>]*)>$", 1).cast("long")
    target = F.regexp_extract("refers_to", r":([^:>]*)>$", 1).cast("long")
    return read_archives(archives, payloads=False).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", target.alias("refers_to"), "url",
        "path", "position")
