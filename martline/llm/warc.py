"""WARC archives written from page tables and read back as a table of chunks.

Archives are gzip files that Spark's text source writes and reads, so they can lie in any
store Spark reaches. A record is one or more lines of such a file. The reader follows each
file's lines as a stream and emits a payload piece by piece, as rows of record id and chunk
number that carry the digest of all bytes so far. It never holds more than a chunk and a
line, however large the record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SCHEMA = """record_id string, record_type string, refers_to string, target_uri string,
    chunk_no long, data binary, end_offset long, digest_so_far string, last boolean,
    payload_bytes long, payload_digest string"""
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROWS_AT_ONCE = 256


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, null for that page itself.

    Payloads below ``min_bytes`` are never revisits. Digests are matched in a narrow table
    and the result joined by id, so many pages with one payload do not meet in one task.
    Rows that repeat an id all keep their payload if it is the smallest.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    narrow = (pages.filter(F.octet_length(payload) >= min_bytes)
              .select(F.col(id_col).alias("_id"), F.sha2(payload, 256).alias("_digest")))
    first = narrow.groupBy("_digest").agg(F.min("_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    again = (narrow.join(first.filter("_n > 1"), "_digest").filter(F.col("_id") != F.col("refers_to"))
             .select("_id", "refers_to").distinct())
    return pages.drop("refers_to").join(again, F.col(id_col) == F.col("_id"), "left").drop("_id")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
               payload_col: str = "html", crawled_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row below ``path``, which must not exist yet.

    A page that repeats another's payload becomes a revisit record without a body. Its
    HTTP header still tells the length. Null payloads are empty, null addresses left out,
    and blanks and control characters in addresses percent-encoded.
    """
    marked = mark_revisits(pages.select(id_col, uri_col, payload_col), id_col, payload_col)
    payload, revisit = F.coalesce(F.col(payload_col), F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, "").otherwise(payload)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    address = F.regexp_replace(F.regexp_replace(F.col(uri_col), " ", "%20"), r"[\x00-\x1F\x7F]", "%0A")
    lines = [F.lit("WARC/1.0"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name(id_col)), F.lit(f"WARC-Date: {crawled_at}"),
             F.concat(F.lit("WARC-Target-URI: "), address),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2(payload, 256)),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("refers_to"))),
             F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string"))]
    # concat_ws leaves nulls out; the writer ends each record with the last line feed
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, body, F.lit("\r\n\r"))
    marked.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


class RecordStream:
    """Turns the lines of WARC files, in order, into chunk rows."""

    def __init__(self, chunk_bytes: int):
        self.chunk_bytes = chunk_bytes
        self.head: dict[bytes, bytes] | None = None  # null between records
        self.left = 0

    def feed(self, line: bytes) -> Iterator[tuple]:
        """Take one line, its line feed included."""
        if self.left:  # in the record's block
            part, self.left = line[:self.left], max(0, self.left - len(line))
            yield from self._block(part)
        elif self.head is None:
            if line.startswith(b"WARC/"):
                self.head = {}
        elif line.strip():
            key, _, value = line.partition(b":")
            self.head[key.strip().lower()] = value.strip()
        else:
            self.left = int(self.head.get(b"content-length", 0))
            self.http = {} if self.head.get(b"content-type", b"").startswith(b"application/http") else None
            self.in_http, self.pending, self.sent, self.chunk = self.http is not None, bytearray(), 0, 0
            self.digest = hashlib.sha256()
            if not self.left:
                yield self._row(b"", True)

    def _block(self, part: bytes) -> Iterator[tuple]:
        if self.in_http:
            key, _, value = part.partition(b":")
            self.http[key.strip().lower()] = value.strip()
            self.in_http = bool(part.strip())
        else:
            self.pending += part
        while len(self.pending) > self.chunk_bytes:
            piece = bytes(self.pending[:self.chunk_bytes])
            del self.pending[:self.chunk_bytes]
            yield self._row(piece, False)
        if not self.left:
            yield self._row(bytes(self.pending), True)

    def _row(self, piece: bytes, last: bool) -> tuple:
        head = self.head
        text = lambda key: head[key].decode(errors="replace") if key in head else None
        self.digest.update(piece)
        self.sent += len(piece)
        digest, size, kind = self.digest.hexdigest(), self.sent, text(b"warc-type")
        if last and kind == "revisit":  # the header speaks for the body left out
            size = int((self.http or {}).get(b"content-length", size))
            digest = re.sub("^sha256:", "", text(b"warc-payload-digest") or digest)
        row = (text(b"warc-record-id"), kind, text(b"warc-refers-to"), text(b"warc-target-uri"), self.chunk,
               piece, self.sent, self.digest.hexdigest(), last, size if last else None, digest if last else None)
        self.chunk += 1
        if last:
            self.head, self.pending = None, bytearray()
        return row


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The payloads in the archives below ``path`` as rows of at most ``chunk_bytes``.

    Columns: see ``CHUNK_SCHEMA``. ``payload_bytes`` and ``payload_digest`` stand in a
    record's last row; an empty payload has one row. HTTP headers are not payload. For a
    revisit they describe the full payload it refers to. A gzip file is never split, so
    every stream starts at a record.
    """
    fields = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(),
                                        "boolean": pa.bool_()}[c.split()[1]]) for c in CHUNK_SCHEMA.split(",")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, rows, size = RecordStream(chunk_bytes), [], 0
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), fields.types)], schema=fields)
        for batch in batches:
            for line in batch.column(0):
                for row in stream.feed(line.as_py() + b"\n"):
                    rows.append(row)
                    size += len(row[5])
                    if len(rows) >= ROWS_AT_ONCE or size >= chunk_bytes:
                        yield pack()
                        rows, size = [], 0
        if rows:
            yield pack()

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, CHUNK_SCHEMA)


def page_id_of(record_id: Column) -> Column:
    """The page id in a record name that ``write_warc`` gave."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit(""))
