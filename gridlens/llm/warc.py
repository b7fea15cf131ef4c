"""Web archives: writing pages as gzipped WARC files, and reading such files in splits.

Each record is a gzip member of its own. A reading task owns the records that start inside its byte range: it looks for
gzip's magic bytes, takes a place for a record when what is decoded from there starts like a WARC header, and then
follows the members one by one, the last one beyond the range if need be. False magic inside compressed data fails to
decode and is passed over. So a file of any size is read by many tasks, each holding its range and one record.

Pages with equal payloads of at least REVISIT_BYTES are stored once; the others refer to it. Null payloads are empty.
Files go through pyarrow's file systems, so the folder may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.tables import read_table, saved
from gridlens.session import fresh_work_path

REVISIT_BYTES = 100
SPLIT_BYTES = 64 * 1024**2
MAGIC = b"\x1f\x8b\x08"
GZIP = 31
STEP = 1 << 14
BATCH_BYTES = 8 * 1024**2
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record(record_id: str, uri: str | None, payload: bytes, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """A WARC record of an HTTP response; with `refers_to`, a revisit record, which leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row of `pages` under `folder`; returns the files as (path, bytes).

    Of equal payloads, the row with the smallest `key` keeps the payload. A task that is repeated writes another file,
    and only files of tasks that succeeded are returned.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(uri).alias("uri"), text.alias("text"), F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    equal = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(saved(equal.select("digest", "first"), "equal-payloads"), "digest", "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    again = row["first"] is not None and row["first"] != row["id"]
                    body = b"" if again else row["text"].encode("utf-8")
                    first = f"urn:page:{row['first']}" if again else None
                    packer = zlib.compressobj(wbits=GZIP)
                    member = packer.compress(record(f"urn:page:{row['id']}", row["uri"], body, row["digest"], row["bytes"], first, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return saved(rows.mapInArrow(write, "path string, bytes bigint"), "archive-files")


def members(data: bytearray, more, start: int, end: int) -> Iterator[bytes]:
    """The decoded gzip members that start in [start, end) of `data` and hold a WARC record; `more()` reads on."""
    at = start
    while (at := data.find(MAGIC, at, end + len(MAGIC) - 1)) >= 0:
        unpacker, parts, head, place = zlib.decompressobj(GZIP), [], b"", at
        try:
            while not unpacker.eof:
                if place >= len(data):
                    tail = more()
                    if not tail:
                        break
                    data += tail
                parts.append(unpacker.decompress(bytes(data[place : place + STEP])))
                place = min(place + STEP, len(data))
                if len(head) < 5:
                    head = (head + parts[-1])[:5]
                    if not b"WARC/".startswith(head[:5]):
                        break
        except zlib.error:
            pass
        if unpacker.eof and head == b"WARC/":
            yield b"".join(parts)
            at = place - len(unpacker.unused_data)
        else:
            at += 1


def parsed(member: bytes) -> dict:
    """The fields of a record; the payload is what follows the HTTP header."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    lengths = [v for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.lower() == b"content-length"]
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": int(lengths[0]) if revisit and lengths else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the WARC files in `files` (path, bytes), read in ranges of `split_bytes`.

    Revisit records have a null payload, and the size of the payload that they stand for.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            files, name = _open(path)
            with files.open_input_file(name) as file:
                file.seek(start)
                # a magic number may begin in the range's last bytes
                data = bytearray(file.read(split_bytes))
                end = len(data)
                data += file.read(len(MAGIC) - 1)
                rows, size = [], 0
                for member in members(data, lambda: file.read(1 << 20), 0, end):
                    rows.append(parsed(member))
                    size += len(member)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under the shared work folder and list what the archives hold, page by page."""
    files = write_archives(read_table(spark, data_dir, "pages", "page_id", "url", "html"), fresh_work_path(spark, "archives"))

    def page(record_id: str) -> Column:
        return F.substring_index(record_id, ":", -1).cast("long")

    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1))
    return read_archives(files).select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
