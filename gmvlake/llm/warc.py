"""Web captures as WARC records in a chunked record table.

A table is a Parquet folder of rows ``record_key``, ``record_id``, ``chunk``, ``chunks``, ``data``
and ``digest``. Each written record has a key of its own, also where pages share an id or have
none: the bytes of a record in order are the ``data`` of the chunks with its key, and
``digest`` is the SHA-256 of the payload up to the chunk's end. A payload of any size
is written and read chunk by chunk, and damage shows at the chunk that has it.

Of equal payloads only one is stored (a ``response`` record); the others are
``revisit`` records that name it and keep its HTTP head.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.llm.tables import broadcast_if_small, written

CHUNK_BYTES = 1 << 16

_SCHEMA = "record_key long, record_id long, chunk int, chunks int, data binary, digest string"
_END = b"\r\n\r\n"


def _name(record: int | None) -> str:
    return f"<urn:page:{'none' if record is None else record}>"


def _head(page: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """The WARC header and the HTTP head of one record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else size)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _name(refers_to)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _records(batches: Iterator[pa.RecordBatch], date: str, size: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_key", pa.int64()), ("record_id", pa.int64()), ("chunk", pa.int32()), ("chunks", pa.int32()), ("data", pa.binary()), ("digest", pa.string())])
    for batch in batches:
        rows, held = [], 0
        for key, page, url, html, digest, refers_to in zip(*batch.columns):
            key, page, payload = key.as_py(), page.as_py(), memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
            head = _head(page, url.as_py(), digest.as_py(), len(payload), refers_to.as_py(), date)
            if refers_to.is_valid:
                payload = payload[:0]
            chunks, sha = max(1, -(-len(payload) // size)), hashlib.sha256()
            for i in range(chunks):
                part = payload[i * size:(i + 1) * size]
                sha.update(part)
                rows.append((key, page, i, chunks, b"".join([head if i == 0 else b"", part, _END if i == chunks - 1 else b""]), sha.hexdigest()))
                held += len(part)
                if held >= 16 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def write(pages: DataFrame, path: str, least_shared: int = 100, chunk_bytes: int = CHUNK_BYTES, date: dt.datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new table at ``path``.

    Of payloads that are equal and have at least ``least_shared`` bytes, the one with
    the smallest ``page_id`` is stored and the others refer to it. A null ``html`` is an
    empty payload; a null ``page_id`` is stored in full. Rows with one ``page_id`` are records
    of their own, each with its payload. Other columns are ignored.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    sums = written(rows.where(F.octet_length("html") >= least_shared).select("page_id", "digest"), "payload-digests")
    first = written(sums.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                    .where("refers_to < last").drop("last"), "shared-payloads")
    again = written(sums.join(first, "digest").where("page_id > refers_to").select("page_id", F.xxhash64("digest").alias("payload"), "refers_to").distinct(), "revisits")
    (rows.withColumn("payload", F.xxhash64("digest")).join(broadcast_if_small(again), ["page_id", "payload"], "left")
     .select(F.monotonically_increasing_id().alias("record_key"), "page_id", "url", "html", "digest", "refers_to")
     .mapInArrow(partial(_records, date=stamp, size=chunk_bytes), _SCHEMA).write.parquet(path))


class RecordReader:
    """Reads one record from its bytes in parts, keeping only its head in memory."""

    def __init__(self) -> None:
        self.head, self.sha, self.left, self.size = b"", hashlib.sha256(), None, 0

    def feed(self, part: bytes) -> None:
        if self.left is None:
            self.head += part
            if self.head.count(_END) < 2:
                return
            warc, http, part = self.head.split(_END, 2)
            self.fields = dict(line.split(": ", 1) for text in (http, warc) for line in text.decode().split("\r\n")[1:])
            self.size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
            self.head, self.left = b"", 0 if self.fields["WARC-Type"] == "revisit" else self.size
        self.sha.update(memoryview(part)[:self.left])
        self.left -= min(self.left, len(part))

    def finish(self) -> tuple[int, str, str, int | None]:
        """Size and digest of the payload, type of the record, and the record that it refers to."""
        digest, kind = self.fields["WARC-Payload-Digest"].removeprefix("sha256:"), self.fields["WARC-Type"]
        if self.left or kind == "response" and self.sha.hexdigest() != digest:
            raise ValueError(f"record {self.fields['WARC-Record-ID']} is damaged")
        other = self.fields.get("WARC-Refers-To")
        return self.size, digest, kind, int(other.rpartition(":")[2][:-1]) if other else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    reader = RecordReader()
    for batch in batches:
        rows = []
        for record, chunk, chunks, data in zip(*(batch.column(c) for c in ("record_id", "chunk", "chunks", "data"))):
            reader.feed(data.as_buffer())
            if chunk.as_py() == chunks.as_py() - 1:
                rows.append((record.as_py(), *reader.finish()))
                reader = RecordReader()
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of a table: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Payloads are checked against their digests. Only records of several chunks are
    brought together by a shuffle.
    """
    table = spark.read.schema(_SCHEMA).parquet(path).drop("digest")
    kind = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    long = table.where("chunks > 1").repartition("record_key").sortWithinPartitions("record_key", "chunk")
    return table.where("chunks = 1").mapInArrow(_read, kind).unionByName(long.mapInArrow(_read, kind))
