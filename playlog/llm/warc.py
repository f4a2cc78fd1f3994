"""Web archives in WARC format with a two-level capture index.

Captures are sorted by URL with the host reversed, so a site's pages stand
together, and stored in compressed blocks. A sparse directory has the first and last
key of each block and its place. A lookup searches the directory, then reads the blocks
found there, each in one task, and just the records' ranges of the archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures in a block of the index.
BLOCK = 2000
#: Bytes of payload that a reading task holds before it hands them on.
HELD = 16 << 20
CAPTURES = "key string, page_id long, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def url_key(url: str) -> Column:
    """The URL with its host reversed and its scheme left out, such as ``org,example,www)/a?b``; empty for null."""
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, site, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_replace(url, site, "")), F.lit(""))


def plain_uri(path: str) -> str:
    """A folder as Spark names it, as Arrow names it: ``s3a`` and ``s3n`` are ``s3``, and ``dbfs:/`` is mounted at ``/dbfs``."""
    for scheme, plain in ((r"file:/+", "/"), (r"dbfs:/+", "/dbfs/"), (r"s3[an]://", "s3://")):
        path = re.sub(f"^{scheme}", plain, path)
    return path


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given as a path or URI."""
    return fs.FileSystem.from_uri(plain_uri(path))


def _record(page_id: int | None, url: str | None, refers_to: int | None, payload: bytes) -> bytes:
    """One gzipped WARC record. A revisit keeps the headers of the answer and leaves out its payload."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {json.dumps(url, ensure_ascii=False)[1:-1]}"] if url is not None else []),
        *([f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _parsed(record: bytes) -> dict:
    """The fields of a record. The payload of a revisit is null."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x[10:-1]) if x and len(x) > 11 else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": None if url is None else json.loads(f'"{url}"'),
        "record_type": kind,
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", answer)[1]),
        "payload_digest": digest,
        "payload": payload.decode() if kind == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) and index them.

    Of pages with equal payloads, that with the largest ``page_id`` is kept as the response
    and the others refer to it; rows that repeat that id are responses too. A null html is
    an empty payload. Each task writes an archive of its own; those of failed attempts
    are never indexed.
    """
    spark = pages.sparkSession
    payload = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_digest", F.sha1("html"))
    repeated = payload.groupBy("_digest").agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    rows = payload.join(repeated, "_digest", "left").select(url_key("url").alias("key"), "page_id", "url", refers.alias("refers_to"), "html")

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(f"{base}/archives")
        out, file, offset = None, f"{base}/archives/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            out = out or store.open_output_stream(file, compression=None)
            found = []
            for key, page_id, url, refers_to, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.write(record := _record(page_id, url, refers_to, text.encode()))
                found.append((key, page_id, file, offset, len(record)))
                offset += len(record)
            yield _batch(found, ["key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    rows.mapInArrow(archive, CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(CAPTURES).parquet(f"{folder}/captures")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(f"{base}/blocks")
        out, file, offset = None, f"{base}/blocks/{uuid.uuid4().hex}", 0
        for batch in batches:
            out = out or store.open_output_stream(file, compression=None)
            found = []
            for at in range(0, batch.num_rows, BLOCK):
                rows = [list(r.values()) for r in batch.slice(at, BLOCK).to_pylist()]
                out.write(block := zlib.compress(json.dumps(rows).encode()))
                found.append((rows[0][0], rows[-1][0], file, offset, len(block)))
                offset += len(block)
            yield _batch(found, ["first_key", "last_key", "file", "offset", "length"])
        if out:
            out.close()

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(blocks, "first_key string, last_key string, file string, offset long, length long").write.parquet(f"{folder}/index")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "offset": pa.int64(), "length": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds.get(n, pa.string())) for i, n in enumerate(names)], names)


def read_pages(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """The records of all captures of the given URLs (column ``url``), in no order.

    Repeated URLs count once. The wanted keys are sorted, so a task opens only the part of
    the directory between its first and last key. The blocks found there are dealt over
    the tasks, so the captures of one URL are read by as many tasks as they have blocks.
    """
    keys = urls.select(url_key("url").alias("key")).distinct().repartitionByRange("key").sortWithinPartitions("key")

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        index = ds.dataset(f"{base}/index", filesystem=store, format="parquet")
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            near = (ds.field("last_key") >= wanted[0]) & (ds.field("first_key") <= wanted[-1]) if wanted else ds.scalar(False)
            directory = sorted(tuple(r.values()) for r in index.to_table(["first_key", "last_key", "file", "offset", "length"], filter=near).to_pylist())
            last = [r[1] for r in directory]
            found = []
            for key in wanted:
                block = bisect_left(last, key)
                while block < len(directory) and directory[block][0] <= key:
                    found.append((key, *directory[block][2:]))
                    block += 1
                    if len(found) >= 10_000:
                        yield _batch(found, ["key", "file", "offset", "length"])
                        found = []
            yield _batch(found, ["key", "file", "offset", "length"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        opened = lru_cache(64)(store.open_input_file)

        def stored(file: str, offset: int, length: int) -> bytes:
            source = opened(file)
            source.seek(offset)
            return source.read(length)

        captures = lru_cache(1)(lambda *place: json.loads(zlib.decompress(stored(*place))))
        found, held = [], 0
        for batch in batches:
            for key, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = captures(*place)
                at = bisect_left(rows, key, key=lambda r: r[0])
                while at < len(rows) and rows[at][0] == key:
                    found.append(_parsed(stored(*rows[at][2:])))
                    held += found[-1]["payload_bytes"]
                    at += 1
                    if len(found) >= 1000 or held >= HELD:
                        yield pa.RecordBatch.from_pylist(found, RECORD_SCHEMA)
                        found, held = [], 0
        yield pa.RecordBatch.from_pylist(found, RECORD_SCHEMA)

    places = keys.mapInArrow(locate, "key string, file string, offset long, length long")
    # A fixed number of tasks: places are small, and Spark would otherwise join them into few tasks that read much
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "file", "offset").sortWithinPartitions("file", "offset", "key").mapInArrow(read, RECORDS)


RECORD_SCHEMA = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in (f.split(" ") for f in RECORDS.split(", "))])
