"""Web archive (WARC) files to and from a table of payload chunks.

A record's payload is a series of rows, each with the record's id, the number
of the chunk and its bytes. Neither writing nor reading ever holds a whole
payload: digests and sizes are carried on from chunk to chunk.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import by_size, stored
from sitelens.session import work_dir

CHUNK = 1 << 20
_READ = 1 << 18

CHUNKS = ("file string, record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, chunk long, data binary, bytes_so_far long, "
          "digest_so_far string, last boolean")
_CHUNKS_ARROW = pa.schema([
    ("file", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_length", pa.int64()), ("chunk", pa.int64()),
    ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def payload_chunks(records: DataFrame, payload: Column, size: int = CHUNK) -> DataFrame:
    """``records`` with a row for each ``size`` bytes of ``payload`` (a binary column).

    Adds ``payload_length``, ``chunk`` (from 0) and ``data``. A null or empty
    payload has one empty chunk. The chunks of a record follow each other.
    """
    content = F.coalesce(payload, F.lit(b""))
    length = F.octet_length(content)
    return (records.withColumn("payload_length", length.cast("long"))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(length / size), F.lit(1)).cast("int") - 1)))
            .withColumn("data", F.substring(content, F.col("chunk") * size + 1, F.lit(size))))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(record: dict) -> bytes:
    """The WARC and HTTP headers of a record. A revisit has the HTTP headers of its response and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_length']}\r\n\r\n".encode()
    response = record["record_type"] == "response"
    fields = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Target-URI": record["target_uri"], "WARC-Date": record["date"],
        "WARC-Payload-Digest": f"sha1:{_base32(bytes.fromhex(record['payload_sha1']))}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": None if response else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + response * record["payload_length"],
    }
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Writes records to gzipped WARC files in ``folder`` and returns their paths (column ``file``).

    Takes rows of :func:`payload_chunks` with ``record_id``, ``record_type``
    (``response`` or ``revisit``), ``target_uri``, ``date``, ``refers_to`` and
    ``payload_sha1`` (hexadecimal). Each task writes one file under a new name and reports
    it when it is complete. A task that is run again, after its executor was
    lost, writes another file, and only the reported ones count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, out, path = None, None, f"{folder}/{uuid4().hex}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, place = _open_store(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                if row["chunk"] == 0:
                    member, written = zlib.compressobj(1, wbits=31), 0
                    out.write(member.compress(_header(row)))
                if row["record_type"] == "response":
                    out.write(member.compress(row["data"]))
                written += len(row["data"])
                if written >= row["payload_length"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path]})

    return stored(chunks.mapInArrow(write, "file string"), "archive-list")


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class _Members:
    """The unpacked bytes of one gzip member after another, read in small parts."""

    def __init__(self, stream):
        self.stream, self.packed, self.ready = stream, b"", b""
        self.member = None

    def next_member(self) -> bool:
        """Goes on to the next member; False at the end of the file."""
        while self.read(_READ):
            pass
        self.packed = self.packed or self.stream.read(_READ)
        self.member = zlib.decompressobj(31) if self.packed else None
        return self.member is not None

    def _more(self) -> bool:
        if self.member is None or self.member.eof:
            return False
        packed = self.packed or self.stream.read(_READ)
        unpacked = self.member.decompress(packed, _READ)
        if not (packed or unpacked):
            raise ValueError("the archive ends inside a record")
        self.ready += unpacked
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def read(self, n: int) -> bytes:
        while len(self.ready) < n and self._more():
            pass
        out, self.ready = self.ready[:n], self.ready[n:]
        return out

    def headers(self) -> dict[str, str]:
        """The lines up to an empty one, by lower-case name; the first line is under ''."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0 and self._more():
            pass
        first, *lines = self.read(end + 4)[:-4].decode("utf-8", "replace").split("\r\n")
        return {"": first} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _record_chunks(path: str, size: int) -> Iterator[tuple]:
    store, place = _open_store(path)
    with store.open_input_stream(place, compression=None) as stream:
        members = _Members(stream)
        while members.next_member():
            warc = members.headers()
            http = members.headers()
            kind = warc["warc-type"]
            length = int(http["content-length"])
            left = length if kind == "response" else 0
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = members.read(min(size, left - done))
                digest.update(data)
                done += len(data)
                yield (path, warc["warc-record-id"].strip("<>"), kind, warc.get("warc-target-uri"),
                       warc.get("warc-refers-to", "").strip("<>") or None, warc["warc-payload-digest"].removeprefix("sha1:"),
                       length, chunk, data, done, _base32(digest.digest()), done >= left)
                chunk += 1
                if done >= left:
                    break
                if not data:
                    raise ValueError(f"a payload in {path} is shorter than its header says")


def read_archives(files: DataFrame, size: int = CHUNK) -> DataFrame:
    """The records of the WARC files in the column ``file``, in rows of up to ``size`` payload bytes.

    See ``CHUNKS`` for the columns. ``bytes_so_far`` and ``digest_so_far`` (SHA-1
    in base 32) cover the payload up to and including the row, so the ``last``
    row of a record has those of the whole. A revisit has one row without data.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for path in batch.column(0).to_pylist() for row in _record_chunks(path, size))
        for group in by_size(rows, lambda r: len(r[8]) + 400, 4 * size):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*group), _CHUNKS_ARROW)], schema=_CHUNKS_ARROW)

    return files.select("file").mapInArrow(read, CHUNKS)


def archive_pages(pages: DataFrame, folder: str, least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and returns the files' paths.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is stored; the others become revisit records that
    refer to it. A null ``html`` is an empty payload. Record ids are
    ``urn:page:`` and the page's id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("html"), F.sha1(payload).alias("sha1"))
    firsts = (hashed.where(F.octet_length("html") >= least_revisit).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("other")).where("first < other")
              .select("sha1", "first"))
    records = hashed.join(firsts, "sha1", "left")
    again = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    records = records.select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri", F.lit(date).alias("date"),
        F.when(again, F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to"),
        F.col("sha1").alias("payload_sha1"), "html")
    return write_archives(payload_chunks(records, F.col("html")).drop("html"), folder)


def archived_pages(spark, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archives ``pages``, reads the archives back and lists what they hold.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the id of the stored page, for revisits). Sizes and digests
    of stored pages are those of the bytes read.
    """
    files = archive_pages(pages, folder or work_dir(spark, "archives"))
    last = read_archives(files.repartition(max(1, files.count()))).where("last")

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    stored_page = F.col("record_type") == "response"
    return last.select(
        page("record_id").alias("page_id"),
        F.when(stored_page, F.col("bytes_so_far")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored_page, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
